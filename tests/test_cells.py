"""Cell store merges on hand-built write logs."""

from __future__ import annotations

import datetime as dt

from tenure.operators import cells as C

T = dt.datetime
SCHEMA = "seq bigint, row_key string, family string, qualifier string, value string, ts timestamp, op string"


def log(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def cells_of(df):
    return {(r["row_key"], r["family"], r["qualifier"]): r["value"] for r in df.collect()}


def test_put_delete_get_sequence(spark):
    # made-up cell writes for the test (likewise below)
    writes = [(1, "r", "info", "q", "v1", T(2024, 1, 1), "put"),
              (2, "r", "info", "q", "v2", T(2024, 1, 2), "put")]
    requests = spark.createDataFrame([(100, "r", "info", "q")],
                                     "request_id bigint, row_key string, family string, qualifier string")
    got = C.lookup_cells(C.replay_cells(log(spark, writes)), requests).collect()
    assert [r["value"] for r in got] == ["v2"]
    writes.append((3, "r", None, None, None, T(2024, 1, 3), "delete"))
    assert C.lookup_cells(C.replay_cells(log(spark, writes)), requests).count() == 0
    writes.append((4, "r", "info", "q", "v3", T(2024, 1, 4), "put"))
    got = C.lookup_cells(C.replay_cells(log(spark, writes)), requests).collect()
    assert [r["value"] for r in got] == ["v3"]


def test_delete_scopes_and_order(spark):
    writes = [(1, "r", "info", "a", "1", T(2024, 1, 1), "put"),
              (2, "r", "info", "b", "", T(2024, 1, 1), "put"),
              (3, "r", "stats", "c", "3", T(2024, 1, 1), "put"),
              (4, "r", "info", None, None, T(2024, 1, 2), "delete"),
              (5, "r", "info", "b", "again", T(2024, 1, 3), "put"),
              (6, "r", "stats", "c", None, T(2024, 1, 4), "delete"),
              (7, "s", "tmp", "x", "bad", T(2024, 1, 1), "put"),
              (8, "s", "info", "x", "ok", T(2023, 12, 1), "put")]
    assert cells_of(C.replay_cells(log(spark, writes))) == {
        ("r", "info", "b"): "again", ("s", "info", "x"): "ok"}
    assert [r["seq"] for r in C.rejected_puts(log(spark, writes)).collect()] == [7]


def test_upsert_prefers_write_time_then_sequence(spark):
    writes = [(1, "r", "info", "a", "late-ts", T(2024, 5, 1), "put"),
              (2, "r", "info", "a", "early-ts", T(2024, 1, 1), "put"),
              (3, "r", "info", "b", "x", T(2024, 1, 1), "put"),
              (4, "r", "info", "b", "y", T(2024, 1, 1), "put"),
              (5, "R", "info", "a", "case", T(2024, 1, 1), "put")]
    got = cells_of(C.upsert_cells(log(spark, writes)))
    assert got == {("r", "info", "a"): "late-ts", ("r", "info", "b"): "y", ("R", "info", "a"): "case"}
    again = cells_of(C.upsert_cells(log(spark, writes + writes)))
    assert again == got


def test_snapshot_as_of_uses_write_time_order(spark):
    writes = [(1, "r", "info", "a", "v", T(2024, 1, 5), "put"),
              (2, "r", None, None, None, T(2024, 1, 1), "delete"),
              (3, "r", "info", "b", "w", T(2024, 8, 1), "put")]
    snap = cells_of(C.snapshot_as_of(log(spark, writes), T(2024, 7, 1)))
    assert snap == {("r", "info", "a"): "v"}
    replay = cells_of(C.replay_cells(log(spark, writes), ("seq",)))
    assert replay == {("r", "info", "b"): "w"}


def test_lookup_kinds(spark):
    writes = [(1, "r", "info", "a", "1", T(2024, 1, 1), "put"),
              (2, "r", "stats", "a", "2", T(2024, 1, 1), "put"),
              (3, "r", "info", "b", "3", T(2024, 1, 1), "put")]
    reqs = spark.createDataFrame([(1, "r", None, None), (2, "r", "info", None), (3, "r", None, "a"),
                                  (4, "r", "info", "b"), (5, "missing", None, None)],
                                 "request_id bigint, row_key string, family string, qualifier string")
    got = C.lookup_cells(C.replay_cells(log(spark, writes)), reqs)
    per = {}
    for r in got.collect():
        per.setdefault(r["request_id"], set()).add(r["value"])
    assert per == {1: {"1", "2", "3"}, 2: {"1", "3"}, 3: {"1", "2"}, 4: {"3"}}


def test_deletes_are_held_to_their_scope(spark):
    writes = log(spark, [(k, row, family, qualifier, "v", T(2024, 1, 1), "put") for k, (row, family, qualifier) in enumerate(
        [("r", "info", "a"), ("r", "info", "b"), ("r", "stats", "a"), ("s", "info", "a"), ("t", "info", "a")])] + [
        (8, "r", "info", "a", None, T(2023, 1, 1), "delete"), (9, "s", None, None, None, T(2023, 1, 1), "delete")])
    left = {scope: {k[0] + k[1][0] + k[2] for k in cells_of(C.delete_rows(C.upsert_cells(writes), writes, scope))}
            for scope in C.DELETE_SCOPES}
    assert left == {"row": {"tia"}, "family": {"rsa", "tia"}, "column": {"rib", "rsa", "tia"}}
