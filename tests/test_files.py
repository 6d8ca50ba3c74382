"""File sources: landing text files become the line table the parsers read."""

from __future__ import annotations

import os

from tenure.sources import files as FS
from tenure.sources import landing as L


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as f:
        f.write(text)


def test_landing_files_number_lines_across_splits(spark, scratch):
    # made-up feed files for the test; a tiny split size forces several blocks per file
    write(f"{scratch}/land/feed/a.csv", "".join(f"C{i},{i},2024-01-01,{i}.5\n" for i in range(40)))
    write(f"{scratch}/land/feed/b.csv", "customer,txn_id,date,amount\r\nC9,100,2024-02-30,1\r\n\nC9,101,2024-03-01,2")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "128")
    try:
        lines = FS.read_landing_files(spark, f"{scratch}/land").orderBy("line_id").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [r["line_id"] for r in lines] == list(range(1, 45))
    a = [r for r in lines if r["file_name"] == "feed/a.csv"]
    assert [r["line_no"] for r in a] == list(range(1, 41))
    assert a[7]["line"] == "C7,7,2024-01-01,7.5"
    b = [r for r in lines if r["file_name"] == "feed/b.csv"]
    assert [(r["line_no"], r["line"]) for r in b] == [
        (1, "customer,txn_id,date,amount\r"), (2, "C9,100,2024-02-30,1\r"), (3, ""),
        (4, "C9,101,2024-03-01,2")]


def test_parsers_run_on_landing_files(spark, scratch):
    write(f"{scratch}/land/feed/x.csv", "C1,1,2024-01-01,5\nC1,2,2024-01-40,5\n")
    lines = FS.read_landing_files(spark, f"{scratch}/land")
    parsed = {r["line_no"]: r["reason"] for r in L.parse_feed_lines(lines).collect()}
    assert parsed == {1: None, 2: "date"}


def test_delimited_header_and_libsvm_readers(spark, scratch):
    write(f"{scratch}/d/part.txt", "a,1,2024-01-02\nb,2,2024-01-03\n")
    got = FS.read_delimited(spark, f"{scratch}/d", "k string, v int, d date").orderBy("k").collect()
    assert [(r["k"], r["v"], str(r["d"])) for r in got] == [("a", 1, "2024-01-02"), ("b", 2, "2024-01-03")]
    write(f"{scratch}/h/part.csv", "k,v\nx,1\ny,2\n")
    assert FS.read_with_header(spark, f"{scratch}/h", "k string, v int").count() == 2
    write(f"{scratch}/s/part.txt", "1.5 1:2 3:4\n-1 2:1\n")
    vecs = FS.read_libsvm(spark, f"{scratch}/s", 4).orderBy("label").collect()
    assert [list(r["features"].toArray()) for r in vecs] == [[0, 1, 0, 0], [2, 0, 4, 0]]


def test_markov_job_reads_text_files_like_the_table(spark, small_dir, scratch):
    from tenure.plans.feed import run_markov_job
    rows = (spark.read.parquet(f"{small_dir}/raw_lines.parquet")
            .where("file_name LIKE 'feed/%'").orderBy("line_id").collect())
    by_file = {}
    for r in rows:
        by_file.setdefault(r["file_name"], []).append(r["line"])
    for name, texts in by_file.items():
        write(f"{scratch}/land/{name}", "".join(t + "\n" for t in texts))
    from_table = run_markov_job(spark, f"{small_dir}/raw_lines.parquet", f"{scratch}/o1", f"{scratch}/q1")
    from_text = run_markov_job(spark, f"{scratch}/land", f"{scratch}/o2", f"{scratch}/q2", "text")
    assert sorted(map(tuple, from_table.collect())) == sorted(map(tuple, from_text.collect()))
    written = sorted(r["value"] for r in spark.read.text(f"{scratch}/o2").collect())
    assert written == sorted(f"{a},{b}\t{n}" for a, b, n in from_text.collect())
    q1 = sorted(map(tuple, spark.read.parquet(f"{scratch}/q1").select("file_name", "line_no", "reason").collect()))
    q2 = sorted(map(tuple, spark.read.parquet(f"{scratch}/q2").select("file_name", "line_no", "reason").collect()))
    assert q1 == q2


def test_feed_loader_skips_loaded_files_and_replays_idempotently(spark, scratch):
    from tenure.plans.feed import load_purchase_feed
    # made-up feed files for the test
    write(f"{scratch}/land/feed/a.csv", "C1,1,2024-01-01,5\nC1,2,2024-01-40,5\n")
    paths = (f"{scratch}/t", f"{scratch}/q", f"{scratch}/r")
    first = load_purchase_feed(spark, FS.read_landing_files(spark, f"{scratch}/land"), *paths)
    assert sorted(r["txn_id"] for r in first.collect()) == [1]
    write(f"{scratch}/land/feed/b.csv", "C2,1,2024-02-01,7\nC2,3,2024-02-02,8\n")
    lines = FS.read_landing_files(spark, f"{scratch}/land")
    second = load_purchase_feed(spark, lines, *paths)
    assert sorted((r["txn_id"], r["customer_id"]) for r in second.collect()) == [(1, "C1"), (3, "C2")]
    again = load_purchase_feed(spark, lines, *paths)
    assert again.count() == 2
    assert spark.read.parquet(paths[1]).count() == 1
