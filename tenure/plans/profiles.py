"""A typed table with one row per row key, made from the keyed cell store."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenure.operators.cells import replay_cells
from tenure.plans.cells import CELL_STORE_REPLAY_SQL
from tenure.plans.strict_load import NUMBER_SQL, typed_value
from tenure.session import work_path
from tenure.sources.tables import read_table

#: Family, qualifier and type of each column of the profile table.
PROFILE_CELLS = [
    ("info", "name", "string"), ("info", "email", "string"), ("info", "city", "string"), ("info", "tier", "string"),
    ("info", "phone", "string"), ("stats", "visits", "bigint"), ("stats", "spend", "double"),
    ("stats", "last_seen", "date"), ("stats", "score", "double"),
]


def typed_profiles(cells: DataFrame, columns: list[tuple[str, str, str]] = PROFILE_CELLS) -> DataFrame:
    """One row per row key with at least one of the cells in ``columns``, and ``misfits``.

    A missing cell, an empty one that is not text, and a value that does not fit its type are null; ``misfits`` lists
    the values of the last kind.
    """
    wanted = lambda family, qualifier: (F.col("family") == family) & (F.col("qualifier") == qualifier)
    known = F.lit(False)
    for family, qualifier, _ in columns:
        known = known | wanted(family, qualifier)
    # a store has one value per cell, so the largest is that value
    wide = cells.where(known).groupBy("row_key").agg(
        *[F.max(F.when(wanted(family, qualifier), F.col("value"))).alias(f"_{qualifier}") for family, qualifier, _ in columns])
    typed = wide.withColumns({qualifier: typed_value(F.col(f"_{qualifier}"), kind) for _, qualifier, kind in columns})
    values = F.array(*[F.struct(F.lit(family).alias("family"), F.lit(qualifier).alias("qualifier"), F.col(f"_{qualifier}").alias("value"),
                                F.col(qualifier).isNull().alias("is_null")) for family, qualifier, _ in columns])
    misfits = F.filter(values, lambda v: v["is_null"] & (v["value"] != ""))
    return typed.select("row_key", *[qualifier for _, qualifier, _ in columns], misfits.alias("misfits"))


def build_profiles(spark: SparkSession, writes: DataFrame, output_path: str) -> DataFrame:
    """Write ``profiles`` and ``quarantine`` (values that do not fit, with their cell's key) and return the profiles."""
    profiles = typed_profiles(replay_cells(writes)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        profiles.drop("misfits").write.parquet(f"{output_path}/profiles")
        (profiles.select("row_key", F.explode("misfits").alias("m")).select("row_key", "m.family", "m.qualifier", "m.value")
         .write.parquet(f"{output_path}/quarantine"))
    finally:
        profiles.unpersist()
    return spark.read.parquet(f"{output_path}/profiles")


def row_profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cells that survive all writes as a typed table with one row per row key."""
    return build_profiles(spark, read_table(spark, data_dir, "cell_writes"), work_path(spark, "profiles"))


# ----------------------------------------------------------------------------- reference SQL

ROW_PROFILE_TABLE_SQL = CELL_STORE_REPLAY_SQL.replace("\nSELECT * FROM store", "") + rf""", w AS (
  SELECT row_key, max(value) FILTER (family = 'info' AND qualifier = 'name') AS name,
    max(value) FILTER (family = 'info' AND qualifier = 'email') AS email, max(value) FILTER (family = 'info' AND qualifier = 'city') AS city,
    max(value) FILTER (family = 'info' AND qualifier = 'tier') AS tier, max(value) FILTER (family = 'info' AND qualifier = 'phone') AS phone,
    max(value) FILTER (family = 'stats' AND qualifier = 'visits') AS v, max(value) FILTER (family = 'stats' AND qualifier = 'spend') AS s,
    max(value) FILTER (family = 'stats' AND qualifier = 'last_seen') AS l, max(value) FILTER (family = 'stats' AND qualifier = 'score') AS c
  FROM store WHERE (family = 'info' AND qualifier IN ('name', 'email', 'city', 'tier', 'phone'))
    OR (family = 'stats' AND qualifier IN ('visits', 'spend', 'last_seen', 'score'))
  GROUP BY row_key)
SELECT row_key, name, email, city, tier, phone,
  CASE WHEN regexp_matches(v, '^[+-]?[0-9]+$') THEN TRY_CAST(v AS BIGINT) END AS visits,
  CASE WHEN {NUMBER_SQL.format('s')} THEN TRY_CAST(s AS DOUBLE) END AS spend,
  CASE WHEN regexp_matches(l, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN TRY_CAST(l AS DATE) END AS last_seen,
  CASE WHEN {NUMBER_SQL.format('c')} THEN TRY_CAST(c AS DOUBLE) END AS score
FROM w
"""
