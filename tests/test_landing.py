"""Landing-line parsers and line deduplication on small hand-built inputs."""

from __future__ import annotations

from tenure.operators import dedup as D
from tenure.sources import landing as L


def lines(spark, folder, texts):
    rows = [(i + 1, f"{folder}/f.txt", i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no bigint, line string")


def test_numeric_tokens(spark):
    df = lines(spark, "points", ["5.1,-2,1e3,.5,7,rose", "1,2,", "a,b", "3. ,4"])
    got = [r["features"] for r in L.numeric_tokens(df).orderBy("line_id").collect()]
    assert got == [[5.1, 0.5, 7.0], [1.0, 2.0], [], [4.0]]


def test_token_records(spark):
    # made-up token records for the test
    df = lines(spark, "tokens", ["1, abc,1.5,zzz\trest", "x,a,b", "0,polygenelubricants,晴😀,last",
                                 "1,only,", "0"])
    parsed = L.parse_token_lines(df).orderBy("line_id").collect()
    assert parsed[0]["label"] == 1 and parsed[0]["features"] == [96354.0, 48568.0]
    assert parsed[1]["reason"] == "label"
    assert parsed[2]["features"] == [-2147483648.0, 26978007.0]
    assert parsed[3]["features"] == [] and parsed[4]["features"] == []


def test_survival_lines(spark):
    good = "354.05,91.1,913.5,1,4,548.9,6.3,2,22698.5,1"
    df = lines(spark, "aft", [good, good + ",", "0," + good.split(",", 1)[1], good[:-1] + "2",
                              good.replace("91.1", "NaN"), good.replace("91.1", ""),
                              ",".join(good.split(",")[:9])])
    got = {r["line_id"]: r["reason"] for r in L.parse_survival_lines(df).collect()}
    assert got == {1: None, 2: "field_count", 3: "label", 4: "censor", 5: "number", 6: "number",
                   7: "field_count"}
    row = L.accepted(L.parse_survival_lines(df), ["label", "censor", "features"]).first()
    assert row["label"] == 354.05 and row["censor"] == 1.0 and len(row["features"]) == 8


def test_feed_rules(spark):
    # made-up feed lines for the test
    texts = ["customer,txn_id,date,amount", "", "C1,10,2023-02-28,5.5\r", "C1,11,2023-02-30,5",
             "C1,12,2023-13-01,5", "C1,13,2023/01/01,5", "C1,14,2023-01-01,n/a", "C1,15,2023-01-01,",
             "C1,16,2023-01-01,5,extra", "C1,17,2023-01-01", ",18,2023-01-01,5", "C1,x,2023-01-01,5",
             " C1 , 19 , 2023-01-02 , 7 ", "C1,10,2023-03-01,9"]
    parsed = L.parse_feed_lines(lines(spark, "feed", texts)).orderBy("line_id").collect()
    reasons = [(r["skipped"], r["reason"]) for r in parsed]
    assert reasons == [(True, None), (True, None), (False, None), (False, "date"), (False, "date"),
                       (False, "date"), (False, "amount"), (False, "amount"),
                       (False, "field_count"), (False, "field_count"), (False, "customer"),
                       (False, "txn_id"), (False, None), (False, None)]
    kept = L.first_line_per_txn(L.valid_feed(L.parse_feed_lines(lines(spark, "feed", texts))))
    got = {r["txn_id"]: (r["customer_id"], r["amount"], r["line_no"]) for r in kept.collect()}
    assert got == {10: ("C1", 5.5, 3), 19: (" C1 ", 7.0, 13)}


def test_libsvm_lines(spark):
    df = lines(spark, "libsvm", ["2.5 1:0.5 12:-1", "1 3:1 2:1", "1 13:1", "1 2:x", "-3"])
    got = {r["line_id"]: (r["reason"], r["features"]) for r in L.parse_libsvm_lines(df).collect()}
    assert got[1][1] == [0.5] + [0.0] * 10 + [-1.0]
    assert got[2][0] == "order" and got[3][0] == "index" and got[4][0] == "pair"
    assert got[5] == (None, [0.0] * 12)


def test_hourly_lines(spark):
    header = "instant,dteday,season,yr,mnth,hr,holiday,weekday,workingday,weathersit,temp,atemp,hum,windspeed,casual,registered,cnt"
    df = lines(spark, "hour", [header, "1,2023-07-21,3,0,7,4,0,5,1,1,0.82,0.76,0.83,0.31,3,12,15",
                               "2,2023-07-21,3,0,7,5,0,5,1,1,,0.77,0.5,0.13,3,11,14",
                               "3,2023-07-21,3,0,7,5,0,5,1,1,abc,0.77,0.5,0.13,3,11,14"])
    got = {r["line_id"]: (r["reason"], r["temp"], r["complete"])
           for r in L.parse_hourly_lines(df).collect()}
    assert 1 not in got
    assert got[2] == (None, 0.82, True) and got[3] == (None, None, False)
    assert got[4][0] == "temp"


def test_distinct_lines_keep_exact_text(spark):
    df = lines(spark, "notes", ["b", "a", "b", "", "a ", "A", ""])
    got = sorted(r["line"] for r in D.distinct_lines(df).collect())
    assert got == ["", "A", "a", "a ", "b"]
    copies = {r["line"]: r["copies"] for r in D.line_copies(df).collect()}
    assert copies[""] == 2 and copies["b"] == 2
    first = {r["line"]: r["first_line_id"] for r in D.first_occurrences(df).collect()}
    assert first == {"b": 1, "a": 2, "": 4, "a ": 5, "A": 6}


def test_points_and_iris(spark):
    df = lines(spark, "points", ["1e1,-2.5,NORTH", "1,2,", "1,2", "x,2,a"])
    got = {r["line_id"]: (r["reason"], r["features"], r["class"])
           for r in L.parse_point_lines(df).collect()}
    assert got[1] == (None, [10.0, -2.5], "NORTH")
    assert [got[i][0] for i in (2, 3, 4)] == ["class", "field_count", "number"]
    iris = lines(spark, "iris", ["5.1,3.4,1.5,0.1,setosa_x", "5.1,3.4,1.5,setosa_x"])
    got = L.parse_iris_lines(iris).orderBy("line_id").collect()
    assert got[0]["features"] == [5.1, 3.4, 1.5] and got[0]["class"] == "setosa_x"
    assert got[1]["reason"] == "field_count"
