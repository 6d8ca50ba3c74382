"""Jobs compared with their reference SQL (DuckDB) over the shared tables.

Each pair is run on the mid-size tables and on the small table copy with
nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from tenure.plans import cells, feed, landing, profiles, purchases, stores, strict_load
from tenure.streaming import daily
from tests.oracle import assert_same

PAIRS = [
    (cells.upsert_cells, cells.UPSERT_CELLS_SQL),
    (cells.delete_cell_rows, cells.DELETE_CELL_ROWS_SQL),
    (cells.cell_store_replay, cells.CELL_STORE_REPLAY_SQL),
    (cells.cell_snapshot_as_of, cells.CELL_SNAPSHOT_AS_OF_SQL),
    (cells.lookup_cells, cells.LOOKUP_CELLS_SQL),
    (purchases.purchase_latest_versions, purchases.PURCHASE_LATEST_VERSIONS_SQL),
    (purchases.purchase_exact_dedup, purchases.PURCHASE_EXACT_DEDUP_SQL),
    (purchases.purchase_steps, purchases.PURCHASE_STEPS_SQL),
    (purchases.purchase_states, purchases.PURCHASE_STATES_SQL),
    (purchases.state_transition_counts, purchases.STATE_TRANSITION_COUNTS_SQL),
    (purchases.transition_probabilities, purchases.TRANSITION_PROBABILITIES_SQL),
    (purchases.next_state_forecast, purchases.NEXT_STATE_FORECAST_SQL),
    (purchases.customer_purchase_lifetimes, purchases.CUSTOMER_PURCHASE_LIFETIMES_SQL),
    (daily.purchase_daily_upsert, purchases.CURRENT_PURCHASE_TABLE_SQL),
    (landing.distinct_text_lines, landing.DISTINCT_TEXT_LINES_SQL),
    (landing.dedup_lines_job, landing.DEDUP_LINES_JOB_SQL),
    (landing.read_survival_lines, landing.READ_SURVIVAL_LINES_SQL),
    (landing.log_lifetime_label, landing.LOG_LIFETIME_LABEL_SQL),
    (landing.l1_normalize_features, landing.L1_NORMALIZE_FEATURES_SQL),
    (landing.write_scored_csv, landing.WRITE_SCORED_CSV_SQL),
    (landing.read_opening_lines, landing.READ_OPENING_LINES_SQL),
    (landing.read_point_lines, landing.READ_POINT_LINES_SQL),
    (landing.numeric_token_vectors, landing.NUMERIC_TOKEN_VECTORS_SQL),
    (landing.describe_hourly_features, landing.DESCRIBE_HOURLY_FEATURES_SQL),
    (landing.purchase_feed_rejects, landing.PURCHASE_FEED_REJECTS_SQL),
    (feed.purchase_feed_load, feed.PURCHASE_FEED_LOAD_SQL),
    (feed.markov_transition_job, feed.MARKOV_TRANSITION_JOB_SQL),
    (purchases.customer_state_sequences, purchases.CUSTOMER_STATE_SEQUENCES_SQL),
    (landing.decode_class_indices, landing.DECODE_CLASS_INDICES_SQL),
    (stores.register_view_query, stores.REGISTER_VIEW_QUERY_SQL),
    (stores.assemble_store_features, stores.ASSEMBLE_STORE_FEATURES_SQL),
    (stores.store_feature_quarantine, stores.STORE_FEATURE_QUARANTINE_SQL),
    (stores.unit_norm_columns, stores.UNIT_NORM_COLUMNS_SQL),
    (stores.index_district_labels, stores.INDEX_DISTRICT_LABELS_SQL),
    (stores.keyed_split, stores.KEYED_SPLIT_SQL),
    (stores.add_noise_columns, stores.ADD_NOISE_COLUMNS_SQL),
    (purchases.customer_sequence_likelihood, purchases.CUSTOMER_SEQUENCE_LIKELIHOOD_SQL),
    (purchases.state_forecast_backtest, purchases.STATE_FORECAST_BACKTEST_SQL),
    (purchases.next_purchase_plan, purchases.NEXT_PURCHASE_PLAN_SQL),
    (purchases.purchase_cohort_retention, purchases.PURCHASE_COHORT_RETENTION_SQL),
    (stores.store_survival_curve, stores.STORE_SURVIVAL_CURVE_SQL),
    (cells.delete_cells_by_scope, cells.DELETE_CELLS_BY_SCOPE_SQL),
    (cells.stored_cell_lookup, cells.STORED_CELL_LOOKUP_SQL),
    (cells.cell_put_rejects, cells.CELL_PUT_REJECTS_SQL),
    (landing.survival_line_rejects, landing.SURVIVAL_LINE_REJECTS_SQL),
    (landing.read_hourly_csv, landing.READ_HOURLY_CSV_SQL),
    (landing.read_libsvm_lines, landing.READ_LIBSVM_LINES_SQL),
    (landing.hashed_token_features, landing.HASHED_TOKEN_FEATURES_SQL),
    (landing.feature_line_rejects, landing.FEATURE_LINE_REJECTS_SQL),
    (strict_load.strict_file_load, strict_load.STRICT_FILE_LOAD_SQL),
    (profiles.row_profile_table, profiles.ROW_PROFILE_TABLE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root.rstrip('/')}/{folder}"
    assert_same(job(spark, data_dir), data_dir, sql)
