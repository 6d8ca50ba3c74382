"""Column expressions: JVM string hash, keyed randomness, splitting, state letters."""

from __future__ import annotations

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tenure.functions.randomness import keyed_normal, keyed_uniform
from tenure.functions.strings import java_string_hash, split_drop_trailing, split_keep_empty


def jvm_hash(s: str) -> int:
    """Brute-force version: 31*h + unit over UTF-16 code units, as a signed int."""
    data = s.encode("utf-16-be")
    h = 0
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i:i + 2], "big")) % 2 ** 32
    return h - 2 ** 32 if h >= 2 ** 31 else h


def test_java_string_hash_known_values(spark):
    df = spark.createDataFrame([("",), ("polygenelubricants",), ("晴😀",), ("a",)], "s string")
    got = [r[0] for r in df.select(java_string_hash(F.col("s"))).collect()]
    assert got == [0, -2147483648, 26978007, 97]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(max_size=30), min_size=1, max_size=40))
def test_java_string_hash_matches_brute_force(spark, words):
    df = spark.createDataFrame([(w,) for w in words], "s string")
    got = [r[0] for r in df.select(java_string_hash(F.col("s"))).collect()]
    assert got == [jvm_hash(w) for w in words]


def test_keyed_uniform_is_md5_prefix(spark):
    df = spark.createDataFrame([(42,), (7,)], "k bigint")
    got = [r[0] for r in df.select(keyed_uniform(F.col("k"), 11)).collect()]
    for key, u in zip((42, 7), got):
        h = int(hashlib.md5(f"11:{key}".encode()).hexdigest()[:8], 16)
        assert abs(u - (h + 0.5) / 2 ** 32) < 1e-15
    assert int(hashlib.md5(b"11:42").hexdigest()[:8], 16) == 3145335017


def test_keyed_normal_is_repeatable_and_standard(spark):
    df = spark.range(20000).withColumn("z", keyed_normal(F.col("id"), 42, 1))
    again = spark.range(20000).repartition(7).withColumn("z", keyed_normal(F.col("id"), 42, 1))
    a = {r["id"]: r["z"] for r in df.collect()}
    b = {r["id"]: r["z"] for r in again.collect()}
    assert a == b
    stats = df.agg(F.avg("z"), F.stddev("z")).first()
    assert abs(stats[0]) < 5 / 20000 ** 0.5
    assert abs(stats[1] - 1) < 0.05


def test_splits(spark):
    rows = [("a,b,,",), (",,,",), ("",), ("x",), ("1,,2",)]
    df = spark.createDataFrame(rows, "s string")
    drop = [r[0] for r in df.select(split_drop_trailing(F.col("s"))).collect()]
    keep = [r[0] for r in df.select(split_keep_empty(F.col("s"))).collect()]
    assert drop == [["a", "b"], [], [""], ["x"], ["1", "", "2"]]
    assert keep == [["a", "b", "", ""], ["", "", "", ""], [""], ["x"], ["1", "", "2"]]
