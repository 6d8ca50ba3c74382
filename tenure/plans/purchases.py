"""Purchase-log jobs: current versions, sequences, Markov model, lifetimes.

Every job reads the landed ``purchases`` table under ``data_dir``.  The
``*_SQL`` constants state the same results in DuckDB SQL over views named
after the tables; the test suite compares the Spark jobs against them.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenure.operators import purchases as P
from tenure.operators import sequences as S
from tenure.operators.survival import fit_aft, aft_parameter_table
from tenure.session import work_path
from tenure.sources.tables import read_table
from tenure.streaming.tables import write_batch


def _sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.purchase_sequence(P.current_purchases(read_table(spark, data_dir, "purchases")))


def purchase_latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current row per txn_id (latest loaded_at wins) with its version count, kept in a table of its own."""
    return upsert_purchase_versions(spark, read_table(spark, data_dir, "purchases"),
                                    work_path(spark, "purchase-versions"), 0)


def upsert_purchase_versions(spark: SparkSession, purchases: DataFrame, table_path: str, load_id) -> DataFrame:
    """Upsert one load of the purchase log into the table at ``table_path`` and return its current rows.

    The table keeps each load's distinct versions; loading the same ``load_id`` again replaces them.
    """
    write_batch(P.distinct_versions(purchases), table_path, load_id)
    return P.latest_versions(spark.read.parquet(table_path), with_version_count=True)


def purchase_exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct purchase rows with their number of copies; corrections stay separate."""
    return P.exact_repeats(read_table(spark, data_dir, "purchases"))


def purchase_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current purchase paired with the customer's next purchase."""
    return S.purchase_steps(_sequence(spark, data_dir))


def purchase_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-and-amount state of each consecutive purchase pair."""
    return S.purchase_states(_sequence(spark, data_dir))


def state_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Markov transition count matrix over all customers."""
    return S.transition_counts(_sequence(spark, data_dir))


def transition_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-normalised Markov transition probabilities."""
    return S.transition_probabilities(S.transition_counts(_sequence(spark, data_dir)))


def customer_state_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's ordered list of states."""
    return S.state_sequences(_sequence(spark, data_dir))


def next_state_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most likely next state per customer from the fitted counts."""
    seq = _sequence(spark, data_dir)
    return S.next_state_forecast(seq, S.transition_counts(seq))


def customer_purchase_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days to next purchase per purchase, last purchase censored at the data's end."""
    return S.purchase_lifetimes(_sequence(spark, data_dir))


def customer_churn_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weibull AFT fit of days-to-next-purchase on log purchase amount."""
    lifetimes = S.purchase_lifetimes(_sequence(spark, data_dir)).where(F.col("amount") > 0)
    data = VectorAssembler(inputCols=["log_amount"], outputCol="features").transform(
        lifetimes.withColumn("log_amount", F.log("amount")))
    model = fit_aft(data)
    return aft_parameter_table(spark, model, ["log_amount"])


def gap_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of purchase gaps per state."""
    return S.gap_quantiles(_sequence(spark, data_dir))


def approx_customers_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers per purchase month (HyperLogLog++, 1% rsd)."""
    current = P.latest_versions(read_table(spark, data_dir, "purchases")).where(
        F.col("txn_date").isNotNull())
    return (current.groupBy(F.trunc("txn_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_purchases"),
                 F.approx_count_distinct("customer_id", 0.01).alias("approx_customers")))


def customer_sequence_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean log likelihood of each customer's transitions; low values are unusual customers."""
    return S.sequence_likelihood(_sequence(spark, data_dir))


def state_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the next-state forecast is right on each customer's held-out last transition."""
    current = P.current_purchases(read_table(spark, data_dir, "purchases"))
    return S.forecast_backtest(S.purchase_sequence(current, lookahead=3))


def write_purchase_plan(spark: SparkSession, purchases: DataFrame, path: str) -> DataFrame:
    """Work out the purchase plan from a purchase log, write it as a table and return it."""
    S.purchase_plan(S.purchase_sequence(P.current_purchases(purchases))).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def next_purchase_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each customer should buy again, and who is overdue."""
    return write_purchase_plan(spark, read_table(spark, data_dir, "purchases"), work_path(spark, "purchase-plan"))


def purchase_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each month's new customers who buy in every later month."""
    current = P.latest_versions(read_table(spark, data_dir, "purchases"))
    return S.cohort_retention(current.where(F.col("txn_date").isNotNull()))


# ----------------------------------------------------------------------------- reference SQL

CURRENT_PURCHASES_SQL = """
cur AS (
  SELECT txn_id, customer_id, txn_date, amount, channel, loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY loaded_at DESC) AS rn
    FROM purchases) WHERE rn = 1
), steps AS (
  SELECT txn_id, customer_id, txn_date, amount,
         lead(txn_id) OVER w AS next_txn_id,
         lead(txn_date) OVER w AS next_date,
         lead(amount) OVER w AS next_amount,
         lead(txn_date, 2) OVER w AS next2_date,
         lead(amount, 2) OVER w AS next2_amount
  FROM cur WHERE txn_date IS NOT NULL AND amount IS NOT NULL
  WINDOW w AS (PARTITION BY customer_id ORDER BY txn_date, txn_id)
), states AS (
  SELECT *,
    CASE WHEN next_date IS NULL THEN NULL ELSE
      (CASE WHEN next_date - txn_date < 30 THEN 'S' WHEN next_date - txn_date < 60 THEN 'M' ELSE 'L' END) ||
      (CASE WHEN next_amount = 0 THEN (CASE WHEN amount < 0 THEN 'L' ELSE 'G' END)
            WHEN amount / next_amount < 0.9 THEN 'L'
            WHEN amount / next_amount < 1.1 THEN 'E' ELSE 'G' END) END AS state,
    CASE WHEN next2_date IS NULL THEN NULL ELSE
      (CASE WHEN next2_date - next_date < 30 THEN 'S' WHEN next2_date - next_date < 60 THEN 'M' ELSE 'L' END) ||
      (CASE WHEN next2_amount = 0 THEN (CASE WHEN next_amount < 0 THEN 'L' ELSE 'G' END)
            WHEN next_amount / next2_amount < 0.9 THEN 'L'
            WHEN next_amount / next2_amount < 1.1 THEN 'E' ELSE 'G' END) END AS next_state
  FROM steps
)"""

CURRENT_PURCHASE_TABLE_SQL = """
SELECT txn_id, customer_id, txn_date, amount, channel, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY loaded_at DESC) AS rn FROM purchases)
WHERE rn = 1
"""

PURCHASE_LATEST_VERSIONS_SQL = """
SELECT txn_id, customer_id, txn_date, amount, channel, loaded_at, n_versions FROM (
  SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY loaded_at DESC) AS rn,
         CAST(count(DISTINCT loaded_at) OVER (PARTITION BY txn_id) AS BIGINT) AS n_versions
  FROM purchases) WHERE rn = 1
"""

PURCHASE_EXACT_DEDUP_SQL = """
SELECT txn_id, customer_id, txn_date, amount, channel, loaded_at, CAST(count(*) AS BIGINT) AS copies
FROM purchases GROUP BY ALL
"""

PURCHASE_STEPS_SQL = f"""
WITH {CURRENT_PURCHASES_SQL}
SELECT txn_id, customer_id, txn_date, amount, next_txn_id,
       CAST(next_date - txn_date AS INTEGER) AS gap_days, next_amount FROM states
"""

PURCHASE_STATES_SQL = f"""
WITH {CURRENT_PURCHASES_SQL}
SELECT txn_id, customer_id, state FROM states WHERE state IS NOT NULL
"""

STATE_TRANSITION_COUNTS_SQL = f"""
WITH {CURRENT_PURCHASES_SQL}
SELECT state AS from_state, next_state AS to_state, CAST(count(*) AS BIGINT) AS n
FROM states WHERE next_state IS NOT NULL GROUP BY 1, 2
"""

TRANSITION_PROBABILITIES_SQL = f"""
WITH {CURRENT_PURCHASES_SQL}, counts AS (
  SELECT state AS from_state, next_state AS to_state, CAST(count(*) AS BIGINT) AS n
  FROM states WHERE next_state IS NOT NULL GROUP BY 1, 2)
SELECT from_state, to_state, n, n / sum(n) OVER (PARTITION BY from_state) AS probability FROM counts
"""

NEXT_STATE_FORECAST_SQL = f"""
WITH {CURRENT_PURCHASES_SQL}, counts AS (
  SELECT state AS from_state, next_state AS to_state, count(*) AS n
  FROM states WHERE next_state IS NOT NULL GROUP BY 1, 2
), best AS (
  SELECT from_state, arg_min(to_state, (-n, to_state)) AS predicted_state, max(n) / sum(n) AS probability
  FROM counts GROUP BY 1
), last AS (
  SELECT customer_id, arg_max(state, (txn_date, txn_id)) AS last_state
  FROM states WHERE state IS NOT NULL GROUP BY 1
)
SELECT customer_id, last_state, predicted_state, probability
FROM last LEFT JOIN best ON last.last_state = best.from_state
"""

CUSTOMER_PURCHASE_LIFETIMES_SQL = f"""
WITH {CURRENT_PURCHASES_SQL}, m AS (SELECT max(txn_date) AS last_day FROM states)
SELECT txn_id, customer_id, amount,
       CAST(coalesce(next_date, last_day) - txn_date AS DOUBLE) AS label,
       CASE WHEN next_date IS NULL THEN 0.0 ELSE 1.0 END AS censor
FROM states CROSS JOIN m WHERE coalesce(next_date, last_day) > txn_date
"""

CUSTOMER_STATE_SEQUENCES_SQL = f"""
WITH {CURRENT_PURCHASES_SQL}
SELECT customer_id, CAST(count(*) AS BIGINT) AS n_purchases,
       list(state ORDER BY txn_date, txn_id) FILTER (WHERE state IS NOT NULL) AS states
FROM states GROUP BY customer_id HAVING count(*) >= 2
"""

CUSTOMER_SEQUENCE_LIKELIHOOD_SQL = f"""
WITH {CURRENT_PURCHASES_SQL}, counts AS (
  SELECT state, next_state, count(*) AS n FROM states WHERE next_state IS NOT NULL GROUP BY 1, 2
), learned AS (SELECT state, next_state, ln(n / sum(n) OVER (PARTITION BY state)) AS log_p FROM counts)
SELECT customer_id, CAST(count(*) AS BIGINT) AS n_transitions, avg(log_p) AS mean_log_likelihood
FROM states JOIN learned USING (state, next_state) GROUP BY 1
"""

STATE_FORECAST_BACKTEST_SQL = f"""
WITH {CURRENT_PURCHASES_SQL}, transitions AS (
  SELECT state, next_state, row_number() OVER (PARTITION BY customer_id ORDER BY txn_date DESC, txn_id DESC) = 1 AS held
  FROM states WHERE next_state IS NOT NULL
), counts AS (SELECT state, next_state, count(*) AS n FROM transitions WHERE NOT held GROUP BY 1, 2
), best AS (SELECT state, arg_min(next_state, (-n, next_state)) AS predicted_state FROM counts GROUP BY 1
), tested AS (SELECT t.state AS from_state, predicted_state, coalesce(next_state = predicted_state, false) AS hit
              FROM transitions t LEFT JOIN best USING (state) WHERE held)
SELECT from_state, predicted_state, CAST(count(*) AS BIGINT) AS n_held_out,
       CAST(count(*) FILTER (WHERE hit) AS BIGINT) AS n_correct, count(*) FILTER (WHERE hit) / count(*) AS accuracy
FROM tested GROUP BY 1, 2
"""

NEXT_PURCHASE_PLAN_SQL = f"""
WITH {CURRENT_PURCHASES_SQL}, waits AS (
  SELECT state AS last_state, quantile_disc(next2_date - next_date, 0.5) AS wait_days
  FROM states WHERE next_state IS NOT NULL GROUP BY 1
), last AS (
  SELECT customer_id, max(txn_date) AS last_date, arg_max(state, (txn_date, txn_id)) FILTER (WHERE state IS NOT NULL) AS last_state
  FROM states GROUP BY 1 HAVING count(*) >= 2)
SELECT customer_id, last_date, last_state, CAST(wait_days AS INTEGER) AS wait_days,
       CAST(last_date + CAST(wait_days AS INTEGER) AS DATE) AS due_date,
       last_date + CAST(wait_days AS INTEGER) < (SELECT max(txn_date) FROM states) AS is_overdue
FROM last LEFT JOIN waits USING (last_state)
"""

PURCHASE_COHORT_RETENTION_SQL = f"""
WITH cur AS (SELECT customer_id, txn_date FROM ({CURRENT_PURCHASE_TABLE_SQL}) WHERE txn_date IS NOT NULL
), firsts AS (SELECT customer_id, date_trunc('month', min(txn_date)) AS cohort FROM cur GROUP BY 1
), sizes AS (SELECT cohort, count(*) AS n FROM firsts GROUP BY 1)
SELECT CAST(cohort AS DATE) AS cohort_month,
       CAST(date_diff('month', cohort, date_trunc('month', txn_date)) AS INTEGER) AS months_since,
       CAST(any_value(n) AS BIGINT) AS n_customers, CAST(count(DISTINCT customer_id) AS BIGINT) AS n_active,
       count(DISTINCT customer_id) / any_value(n) AS retention
FROM cur JOIN firsts USING (customer_id) JOIN sizes USING (cohort) GROUP BY cohort, 2
"""
