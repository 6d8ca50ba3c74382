"""Purchase sequences: the skew-safe neighbour operator, states and transitions."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from tenure.operators import purchases as P
from tenure.operators import sequences as S

D = dt.date


def edge_rows(spark):
    # made-up purchases for the test
    rows = [(1, "a", D(2020, 1, 1), 89.0), (2, "a", D(2020, 1, 30), 100.0),
            (3, "a", D(2020, 2, 29), 100.0), (4, "a", D(2020, 4, 28), 90.0),
            (5, "a", D(2020, 6, 27), 100.0), (6, "a", D(2020, 6, 27), 0.0),
            (7, "b", D(2020, 1, 1), 110.0), (8, "b", D(2020, 1, 2), 100.0)]
    return spark.createDataFrame(rows, "txn_id bigint, customer_id string, txn_date date, amount double")


def test_states_of_edge_cases(spark):
    seq = S.purchase_sequence(edge_rows(spark))
    states = {r["txn_id"]: r["state"] for r in S.purchase_states(seq).collect()}
    assert states == {1: "SL", 2: "ME", 3: "MG", 4: "LE", 5: "SG", 7: "SG"}


def test_transitions_of_edge_cases(spark):
    counts = S.transition_counts(S.purchase_sequence(edge_rows(spark)))
    got = {(r["from_state"], r["to_state"]): r["n"] for r in counts.collect()}
    assert got == {("SL", "ME"): 1, ("ME", "MG"): 1, ("MG", "LE"): 1, ("LE", "SG"): 1}


def test_neighbours_match_brute_force_with_a_hot_key(spark):
    rng = random.Random(5)
    rows = []
    for i in range(3000):
        # one customer holds about a third of the rows; others are spread out
        cust = "HOT" if rng.random() < 0.33 else f"c{rng.randrange(40):03d}"
        rows.append((i, cust, D(2021, 1, 1) + dt.timedelta(days=rng.randrange(400)),
                     float(rng.randrange(-5, 200))))
    df = spark.createDataFrame(rows, "txn_id bigint, customer_id string, txn_date date, amount double")
    got = S.ordered_neighbours(df, "customer_id", ["txn_date", "txn_id"], ["txn_id"], 2,
                               block_rows=97)
    got = {r["txn_id"]: (r["next1_txn_id"], r["next2_txn_id"]) for r in got.collect()}
    by_cust = {}
    for r in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        by_cust.setdefault(r[1], []).append(r[0])
    want = {}
    for ids in by_cust.values():
        for k, t in enumerate(ids):
            want[t] = (ids[k + 1] if k + 1 < len(ids) else None,
                       ids[k + 2] if k + 2 < len(ids) else None)
    assert got == want


def test_neighbours_in_ranges_cross_the_ends_of_small_ranges(spark):
    order = ["customer_id", "txn_date", "txn_id"]
    for ranges in (1, 3, 7, 20):
        found = S.neighbours_in_ranges(edge_rows(spark).repartitionByRange(ranges, *order), order[0], order[1:], ["txn_id"])
        want = S.ordered_neighbours(edge_rows(spark), order[0], order[1:], ["txn_id"])
        assert sorted(found.collect()) == sorted(want.select(*found.columns).collect())


def test_positions_are_consecutive(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"))
    pos = S.global_positions(df, ["k"]).collect()
    assert sorted((r["pos"], r["k"]) for r in pos) == [(i, i) for i in range(5000)]


def test_state_sequences_and_forecast(spark):
    seq = S.purchase_sequence(edge_rows(spark))
    lists = {r["customer_id"]: (r["n_purchases"], r["states"])
             for r in S.state_sequences(seq, block_rows=2).collect()}
    assert lists == {"a": (6, ["SL", "ME", "MG", "LE", "SG"]), "b": (2, ["SG"])}
    forecast = {r["customer_id"]: (r["last_state"], r["predicted_state"])
                for r in S.next_state_forecast(seq, S.transition_counts(seq)).collect()}
    assert forecast == {"a": ("SG", None), "b": ("SG", None)}


def test_latest_versions_keep_nulls_of_the_winner(spark):
    ts = dt.datetime
    rows = [(1, "c", D(2020, 1, 1), 5.0, "web", ts(2020, 1, 2)),
            (1, "c", D(2020, 1, 1), 5.0, "web", ts(2020, 1, 2)),
            (1, "c", None, None, None, ts(2020, 2, 1)),
            (2, "d", D(2020, 1, 3), 7.0, None, ts(2020, 1, 4))]
    df = spark.createDataFrame(rows, "txn_id bigint, customer_id string, txn_date date, "
                                     "amount double, channel string, loaded_at timestamp")
    got = {r["txn_id"]: tuple(r) for r in P.latest_versions(df, True).collect()}
    assert got[1][2:5] == (None, None, None) and got[1][6] == 2
    assert got[2][6] == 1
    copies = {(r["txn_id"], r["loaded_at"]): r["copies"] for r in P.exact_repeats(df).collect()}
    assert copies[(1, ts(2020, 1, 2))] == 2


def test_lifetimes_censor_last_purchase(spark):
    rows = {r["txn_id"]: (r["label"], r["censor"])
            for r in S.purchase_lifetimes(S.purchase_sequence(edge_rows(spark))).collect()}
    assert rows[1] == (29.0, 1.0)
    assert 5 not in rows and 6 not in rows
    assert rows[8] == ((D(2020, 6, 27) - D(2020, 1, 2)).days, 0.0)
