"""Jobs over landing text (``raw_lines``): parsing, deduplication, describing.

Each job reads ``<data_dir>/raw_lines.parquet``, selects one landing folder
with a pushed-down prefix filter and parses lines with column expressions.
"""

from __future__ import annotations

from pyspark.ml.feature import IndexToString
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenure.operators import dedup as D
from tenure.operators import features as FE
from tenure.session import work_path
from tenure.sources import landing as L
from tenure.sources.files import read_lines
from tenure.sources.tables import read_table
from tenure.sources.writers import read_records_csv, write_lines, write_records_csv

SEASONS = {1: "spring", 2: "summer", 3: "autumn", 4: "winter"}
HOLIDAYS = {0: "workweek", 1: "holiday"}
WEEKDAYS = {0: "Sunday", 1: "Monday", 2: "Tuesday", 3: "Wednesday", 4: "Thursday",
            5: "Friday", 6: "Saturday"}
WORKING_DAYS = {0: "non-working day", 1: "working day"}
WEATHER = {1: "clear", 2: "cloudy", 3: "light rain", 4: "heavy rain"}
# Factors that undo the 0-1 scaling of temperature, felt temperature, humidity, wind.
MEASURE_SCALES = {"temp": ("temp", 41), "atemp": ("feels", 50), "hum": ("humidity", 100),
                  "windspeed": ("wind", 67)}


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_lines")


# ----------------------------------------------------------------------------- text lines

def distinct_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lines across all landing folders with their copy counts."""
    return D.line_copies(_lines(spark, data_dir))


def approx_distinct_lines_per_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts and estimated distinct lines per landing folder."""
    return D.approx_distinct_per_folder(_lines(spark, data_dir))


def dedup_lines(spark: SparkSession, lines: DataFrame, output_path: str,
                ordered: bool = False) -> DataFrame:
    """Write the distinct lines as text part files to a new folder; return them read back."""
    write_lines(D.distinct_lines(lines, ordered), output_path, cols=["line"])
    return read_lines(spark, output_path).select(F.col("value").alias("line"))


def dedup_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct note lines written to a fresh output folder."""
    notes = L.text_lines(_lines(spark, data_dir), "notes")
    return dedup_lines(spark, notes, work_path(spark, "distinct-notes"))


# ----------------------------------------------------------------------------- record readers

def read_survival_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid survival records: label, censor and eight features."""
    return L.accepted(L.parse_survival_lines(_lines(spark, data_dir)),
                      ["line_id", "label", "censor", "features"])


def survival_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined survival lines with the first rule they break."""
    return L.rejected(L.parse_survival_lines(_lines(spark, data_dir)))


def read_opening_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid opening records: store code, eight features and log-lifetime label."""
    return L.accepted(L.parse_opening_lines(_lines(spark, data_dir)),
                      ["line_id", "code", "features", "label"])


def opening_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined opening lines with the first rule they break."""
    return L.rejected(L.parse_opening_lines(_lines(spark, data_dir)))


def read_libsvm_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse labelled vectors as a label and a dense twelve-value array."""
    return L.accepted(L.parse_libsvm_lines(_lines(spark, data_dir)),
                      ["line_id", "label", "features"])


def libsvm_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined sparse-vector lines with the first rule they break."""
    return L.rejected(L.parse_libsvm_lines(_lines(spark, data_dir)))


def feature_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opening and sparse-vector lines that fail validation, with the first rule they break."""
    return opening_line_rejects(spark, data_dir).unionByName(libsvm_line_rejects(spark, data_dir))


def read_hourly_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed hourly rental rows (header lines skipped, empty fields null)."""
    cols = ["line_id"] + [name for name, _ in L.HOURLY_COLUMNS]
    return L.accepted(L.parse_hourly_lines(_lines(spark, data_dir)), cols)


def read_point_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-feature points with their class name as written."""
    return L.accepted(L.parse_point_lines(_lines(spark, data_dir)),
                      ["line_id", "features", "class"])


def numeric_token_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unsigned-decimal tokens of each point and iris line, as a vector."""
    return L.numeric_tokens(_lines(spark, data_dir), ("points", "iris"))


def hashed_token_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token records: integer label and JVM string hashes of the inner tokens."""
    return L.accepted(L.parse_token_lines(_lines(spark, data_dir)),
                      ["line_id", "label", "features"])


def log_lifetime_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid survival records with the label replaced by its natural log."""
    valid = read_survival_lines(spark, data_dir)
    return valid.select("line_id", F.log("label").alias("label"), "features")


def l1_normalize(features):
    """Divide an array by the sum of its absolute values; an all-zero array stays zero."""
    norm = F.aggregate(features, F.lit(0.0), lambda acc, x: acc + F.abs(x))
    return F.when(norm == 0, features).otherwise(F.transform(features, lambda x: x / norm))


def l1_normalize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival feature arrays divided by their L1 norm."""
    valid = read_survival_lines(spark, data_dir)
    return valid.select("line_id", l1_normalize(F.col("features")).alias("norm_features"))


def describe_hourly_rows(hourly: DataFrame) -> DataFrame:
    """Readable description of each complete hourly row; unknown codes are rejected."""
    def word(col, mapping):
        expr = None
        for k, v in mapping.items():
            expr = F.when(F.col(col) == k, v) if expr is None else expr.when(F.col(col) == k, v)
        return expr

    parts = [word("season", SEASONS),
             F.concat(F.lit("month "), F.col("mnth").cast("string")),
             F.concat(F.lit("hour "), F.col("hr").cast("string")),
             word("holiday", HOLIDAYS), word("weekday", WEEKDAYS),
             word("workingday", WORKING_DAYS), word("weathersit", WEATHER)]
    for col, (label, factor) in MEASURE_SCALES.items():
        parts.append(F.concat(F.lit(label + " "), (F.col(col) * factor).try_cast("bigint").cast("string")))
    described = hourly.select("line_id", "instant", F.array(*parts).alias("_parts"))
    return (described.where(F.forall("_parts", lambda p: p.isNotNull()))
            .select("line_id", "instant", F.array_join("_parts", ", ").alias("description")))


def describe_hourly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly rows rendered as text: coded features as words, measures rescaled."""
    parsed = L.parse_hourly_lines(_lines(spark, data_dir))
    complete = parsed.where(F.col("reason").isNull() & F.col("complete"))
    return describe_hourly_rows(complete)


def write_scored_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid survival records as CSV part files; return them read back."""
    path = work_path(spark, "survival-csv")
    write_records_csv(read_survival_lines(spark, data_dir), path, array_cols=["features"])
    return read_records_csv(spark, path,
                            "line_id bigint, label double, censor double, features string")


def class_index(df: DataFrame, input_col: str = "class", output_col: str = "class_index"):
    """Fit a frequency-ordered label index (descending count, ties alphabetical)."""
    return FE.index_labels(df, input_col, output_col)


def decode_class_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode index probes (i and i + 0.5) back to point class names by truncation."""
    points = read_point_lines(spark, data_dir)
    indexer = class_index(points)
    indexed = indexer.transform(points).select("class_index").distinct()
    probes = indexed.select(F.explode(F.array(F.col("class_index"),
                                              F.col("class_index") + 0.5)).alias("prediction"))
    decoder = IndexToString(inputCol="prediction", outputCol="predicted_class",
                            labels=indexer.labelsArray[0])
    return decoder.transform(probes).select("prediction", "predicted_class")


# ----------------------------------------------------------------------------- purchase feed

def purchase_feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines failing validation with the first rule they break."""
    parsed = L.parse_feed_lines(_lines(spark, data_dir))
    return (parsed.where(~F.col("skipped") & F.col("reason").isNotNull())
            .select("line_id", "file_name", "line_no", "line", "reason"))


def parsed_feed_purchases(lines: DataFrame) -> DataFrame:
    """Typed purchases from feed lines: one row per txn_id from its first valid line."""
    return L.first_line_per_txn(L.valid_feed(L.parse_feed_lines(lines)))


# ----------------------------------------------------------------------------- reference SQL

DISTINCT_TEXT_LINES_SQL = """
SELECT line, CAST(count(*) AS BIGINT) AS copies FROM raw_lines GROUP BY line
"""

STREAMING_DISTINCT_LINES_SQL = """
SELECT line, min(line_id) AS first_line_id FROM raw_lines WHERE file_name LIKE 'notes/%' GROUP BY line
"""

DEDUP_LINES_JOB_SQL = """
SELECT DISTINCT line FROM raw_lines WHERE file_name LIKE 'notes/%'
"""

_NUM = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"

_SURVIVAL_SQL = f"""
WITH f AS (SELECT line_id, string_split(line, ',') AS a FROM raw_lines WHERE file_name LIKE 'aft/%'),
v AS (SELECT line_id, a FROM f WHERE len(a) = 10
      AND len(list_filter(a, lambda x: NOT regexp_matches(x, {_NUM}))) = 0
      AND CAST(a[1] AS DOUBLE) > 0 AND CAST(a[10] AS DOUBLE) IN (0, 1))
"""

READ_SURVIVAL_LINES_SQL = _SURVIVAL_SQL + """
SELECT line_id, CAST(a[1] AS DOUBLE) AS label, CAST(a[10] AS DOUBLE) AS censor,
       list_transform(a[2:9], lambda x: CAST(x AS DOUBLE)) AS features FROM v
"""

LOG_LIFETIME_LABEL_SQL = _SURVIVAL_SQL + """
SELECT line_id, ln(CAST(a[1] AS DOUBLE)) AS label,
       list_transform(a[2:9], lambda x: CAST(x AS DOUBLE)) AS features FROM v
"""

L1_NORMALIZE_FEATURES_SQL = _SURVIVAL_SQL + """, g AS (
  SELECT line_id, list_transform(a[2:9], lambda x: CAST(x AS DOUBLE)) AS f FROM v)
SELECT line_id, CASE WHEN list_sum(list_transform(f, lambda x: abs(x))) = 0 THEN f
  ELSE list_transform(f, lambda x: x / list_sum(list_transform(f, lambda y: abs(y)))) END AS norm_features FROM g
"""

WRITE_SCORED_CSV_SQL = _SURVIVAL_SQL + """
SELECT line_id, CAST(a[1] AS DOUBLE) AS label, CAST(a[10] AS DOUBLE) AS censor,
       '[' || array_to_string(list_transform(a[2:9], lambda x: CAST(CAST(x AS DOUBLE) AS VARCHAR)), ',') || ']'
         AS features FROM v
"""

READ_OPENING_LINES_SQL = f"""
WITH f AS (SELECT line_id, string_split(line, ',') AS a FROM raw_lines WHERE file_name LIKE 'opening/%')
SELECT line_id, a[1] AS code, list_transform(a[2:9], lambda x: CAST(x AS DOUBLE)) AS features,
       CAST(a[10] AS DOUBLE) AS label
FROM f WHERE len(a) = 11 AND len(list_filter(a[2:10], lambda x: NOT regexp_matches(x, {_NUM}))) = 0
"""

READ_POINT_LINES_SQL = f"""
WITH f AS (SELECT line_id, string_split(line, ',') AS a FROM raw_lines WHERE file_name LIKE 'points/%')
SELECT line_id, [CAST(a[1] AS DOUBLE), CAST(a[2] AS DOUBLE)] AS features, a[3] AS class
FROM f WHERE len(a) = 3 AND regexp_matches(a[1], {_NUM}) AND regexp_matches(a[2], {_NUM})
  AND length(a[3]) > 0
"""

NUMERIC_TOKEN_VECTORS_SQL = r"""
SELECT line_id, list_transform(list_filter(string_split(regexp_replace(line, ',+$', ''), ','),
         lambda x: regexp_matches(x, '^([0-9]+(\.[0-9]+)?|\.[0-9]+)$')), lambda x: CAST(x AS DOUBLE)) AS features
FROM raw_lines WHERE file_name LIKE 'points/%' OR file_name LIKE 'iris/%'
"""

FEED_LINES_SQL = r"""
WITH t AS (SELECT line_id, file_name, line_no, line, regexp_replace(line, '\r$', '') AS s
           FROM raw_lines WHERE file_name LIKE 'feed/%'),
p AS (SELECT *, string_split(s, ',') AS a FROM t WHERE s <> '' AND s <> 'customer,txn_id,date,amount'),
c AS (SELECT *,
  CASE WHEN len(a) <> 4 THEN 'field_count'
       WHEN length(a[1]) = 0 THEN 'customer'
       WHEN NOT regexp_matches(trim(a[2], ' '), '^[+-]?[0-9]+$') OR TRY_CAST(trim(a[2], ' ') AS BIGINT) IS NULL THEN 'txn_id'
       WHEN NOT regexp_matches(trim(a[3], ' '), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
            OR TRY_CAST(trim(a[3], ' ') AS DATE) IS NULL THEN 'date'
       WHEN NOT regexp_matches(trim(a[4], ' '), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN 'amount'
  END AS reason FROM p)
"""

PURCHASE_FEED_REJECTS_SQL = FEED_LINES_SQL + """
SELECT line_id, file_name, line_no, line, reason FROM c WHERE reason IS NOT NULL
"""

DESCRIBE_HOURLY_FEATURES_SQL = r"""
WITH f AS (SELECT line_id, string_split(line, ',') AS a FROM raw_lines
           WHERE file_name LIKE 'hour/%' AND line_no > 1),
v AS (SELECT line_id, CAST(a[1] AS BIGINT) AS instant, CAST(a[3] AS INT) AS season, CAST(a[5] AS INT) AS mnth,
        CAST(a[6] AS INT) AS hr, CAST(a[7] AS INT) AS holiday, CAST(a[8] AS INT) AS weekday,
        CAST(a[9] AS INT) AS workingday, CAST(a[10] AS INT) AS weathersit,
        CAST(a[11] AS DOUBLE) AS temp, CAST(a[12] AS DOUBLE) AS atemp, CAST(a[13] AS DOUBLE) AS hum,
        CAST(a[14] AS DOUBLE) AS windspeed
      FROM f WHERE len(a) = 17 AND len(list_filter(a, lambda x: x = '')) = 0
        AND len(list_filter(a[3:10] || a[15:17] || [a[1]], lambda x: NOT regexp_matches(x, '^[+-]?[0-9]+$'))) = 0
        AND len(list_filter(a[11:14], lambda x: NOT regexp_matches(x, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'))) = 0
        AND regexp_matches(a[2], '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND TRY_CAST(a[2] AS DATE) IS NOT NULL),
d AS (SELECT line_id, instant,
  [CASE season WHEN 1 THEN 'spring' WHEN 2 THEN 'summer' WHEN 3 THEN 'autumn' WHEN 4 THEN 'winter' END,
   'month ' || mnth, 'hour ' || hr,
   CASE holiday WHEN 0 THEN 'workweek' WHEN 1 THEN 'holiday' END,
   CASE weekday WHEN 0 THEN 'Sunday' WHEN 1 THEN 'Monday' WHEN 2 THEN 'Tuesday' WHEN 3 THEN 'Wednesday'
                WHEN 4 THEN 'Thursday' WHEN 5 THEN 'Friday' WHEN 6 THEN 'Saturday' END,
   CASE workingday WHEN 0 THEN 'non-working day' WHEN 1 THEN 'working day' END,
   CASE weathersit WHEN 1 THEN 'clear' WHEN 2 THEN 'cloudy' WHEN 3 THEN 'light rain' WHEN 4 THEN 'heavy rain' END,
   'temp ' || CAST(trunc(temp * 41) AS BIGINT), 'feels ' || CAST(trunc(atemp * 50) AS BIGINT),
   'humidity ' || CAST(trunc(hum * 100) AS BIGINT), 'wind ' || CAST(trunc(windspeed * 67) AS BIGINT)] AS parts
  FROM v)
SELECT line_id, instant, array_to_string(parts, ', ') AS description FROM d
WHERE len(list_filter(parts, lambda x: x IS NULL)) = 0
"""

DECODE_CLASS_INDICES_SQL = f"""
WITH f AS (SELECT string_split(line, ',') AS a FROM raw_lines WHERE file_name LIKE 'points/%'),
v AS (SELECT a[3] AS class FROM f WHERE len(a) = 3 AND regexp_matches(a[1], {_NUM})
        AND regexp_matches(a[2], {_NUM}) AND length(a[3]) > 0),
idx AS (SELECT class, row_number() OVER (ORDER BY count(*) DESC, class) - 1 AS i FROM v GROUP BY class)
SELECT CAST(i AS DOUBLE) AS prediction, class AS predicted_class FROM idx
UNION ALL
SELECT i + 0.5 AS prediction, class AS predicted_class FROM idx
"""

SURVIVAL_LINE_REJECTS_SQL = f"""
SELECT * FROM (
  SELECT line_id, file_name, line_no, line,
    CASE WHEN len(a) <> 10 THEN 'field_count'
         WHEN len(list_filter(a, lambda x: NOT regexp_matches(x, {_NUM}))) > 0 THEN 'number'
         WHEN NOT (CAST(a[1] AS DOUBLE) > 0) THEN 'label'
         WHEN CAST(a[10] AS DOUBLE) NOT IN (0, 1) THEN 'censor' END AS reason
  FROM (SELECT *, string_split(line, ',') AS a FROM raw_lines WHERE file_name LIKE 'aft/%'))
WHERE reason IS NOT NULL
"""

_INT = "'^[+-]?[0-9]+$'"
_HOURLY_INT_FIELDS = [(3, "season"), (4, "yr"), (5, "mnth"), (6, "hr"), (7, "holiday"), (8, "weekday"),
                      (9, "workingday"), (10, "weathersit"), (15, "casual"), (16, "registered"), (17, "cnt")]
_HOURLY_DOUBLE_FIELDS = [(11, "temp"), (12, "atemp"), (13, "hum"), (14, "windspeed")]

READ_HOURLY_CSV_SQL = f"""
WITH f AS (SELECT line_id, string_split(line, ',') AS a FROM raw_lines
           WHERE file_name LIKE 'hour/%' AND line_no > 1),
v AS (SELECT * FROM f WHERE len(a) = 17
  AND (a[1] = '' OR regexp_matches(a[1], {_INT}))
  AND (a[2] = '' OR (regexp_matches(a[2], '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') AND TRY_CAST(a[2] AS DATE) IS NOT NULL))
  AND {" AND ".join(f"(a[{i}] = '' OR regexp_matches(a[{i}], {_INT}))" for i, _ in _HOURLY_INT_FIELDS)}
  AND {" AND ".join(f"(a[{i}] = '' OR regexp_matches(a[{i}], {_NUM}))" for i, _ in _HOURLY_DOUBLE_FIELDS)})
SELECT line_id, CAST(NULLIF(a[1], '') AS BIGINT) AS instant, CAST(NULLIF(a[2], '') AS DATE) AS dteday,
  {", ".join(f"CAST(NULLIF(a[{i}], '') AS INTEGER) AS {n}" for i, n in _HOURLY_INT_FIELDS[:8])},
  {", ".join(f"CAST(NULLIF(a[{i}], '') AS DOUBLE) AS {n}" for i, n in _HOURLY_DOUBLE_FIELDS)},
  {", ".join(f"CAST(NULLIF(a[{i}], '') AS INTEGER) AS {n}" for i, n in _HOURLY_INT_FIELDS[8:])}
FROM v
"""

READ_LIBSVM_LINES_SQL = f"""
WITH f AS (SELECT line_id, string_split(line, ' ') AS t FROM raw_lines WHERE file_name LIKE 'libsvm/%'),
q AS (SELECT line_id, t[1] AS lab, t[2:] AS pairs,
        list_transform(t[2:], lambda x: TRY_CAST(split_part(x, ':', 1) AS INTEGER)) AS idx,
        list_transform(t[2:], lambda x: TRY_CAST(split_part(x, ':', 2) AS DOUBLE)) AS val FROM f),
ok AS (SELECT * FROM q WHERE regexp_matches(lab, {_NUM})
  AND len(list_filter(pairs, lambda x: NOT regexp_matches(x, '^[0-9]+:[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$'))) = 0
  AND len(list_filter(idx, lambda i: i < 1 OR i > 12)) = 0
  AND (len(idx) < 2 OR len(list_filter(range(2, len(idx) + 1), lambda k: idx[k] <= idx[k - 1])) = 0))
SELECT line_id, CAST(lab AS DOUBLE) AS label,
  [coalesce(list_sum(list_transform(range(1, len(idx) + 1), lambda k: CASE WHEN idx[k] = j THEN val[k] ELSE 0.0 END)), 0.0)
   FOR j IN range(1, 13)] AS features
FROM ok
"""

# The JVM string hash in SQL: UTF-16 code units (surrogate pairs above U+FFFF), folded as h = 31h + u.
_UTF16_HASH_SQL = """(list_reduce(list_prepend(0::BIGINT, flatten(list_transform(list_filter(string_split({tok}, ''), lambda c: c <> ''),
    lambda c: CASE WHEN unicode(c) > 65535
                   THEN [55296 + ((unicode(c) - 65536) >> 10), 56320 + ((unicode(c) - 65536) & 1023)]
                   ELSE [unicode(c)] END))), lambda h, u: (h * 31 + u) % 4294967296))"""

HASHED_TOKEN_FEATURES_SQL = f"""
WITH t AS (SELECT line_id, replace(split_part(line, chr(9), 1), ' ', '') AS x
           FROM raw_lines WHERE file_name LIKE 'tokens/%'),
s AS (SELECT line_id, CASE WHEN x <> '' AND regexp_replace(x, ',+$', '') = '' THEN []::VARCHAR[]
                           ELSE string_split(regexp_replace(x, ',+$', ''), ',') END AS tokens FROM t),
v AS (SELECT line_id, tokens FROM s
      WHERE regexp_matches(tokens[1], {_INT}) AND TRY_CAST(tokens[1] AS INTEGER) IS NOT NULL)
SELECT line_id, CAST(tokens[1] AS INTEGER) AS label,
  list_transform(CASE WHEN len(tokens) >= 3 THEN tokens[2:len(tokens) - 1] ELSE []::VARCHAR[] END,
    lambda tok: CAST(CASE WHEN {_UTF16_HASH_SQL.format(tok="tok")} >= 2147483648
                          THEN {_UTF16_HASH_SQL.format(tok="tok")} - 4294967296
                          ELSE {_UTF16_HASH_SQL.format(tok="tok")} END AS DOUBLE)) AS features
FROM v
"""

_FINITE = "coalesce(regexp_matches({0}, " + _NUM + ") AND isfinite(TRY_CAST({0} AS DOUBLE)), false)"

FEATURE_LINE_REJECTS_SQL = f"""
WITH o AS (SELECT *, string_split(line, ',') AS a FROM raw_lines WHERE file_name LIKE 'opening/%'),
s AS (SELECT *, string_split(line, ' ') AS t FROM raw_lines WHERE file_name LIKE 'libsvm/%'),
i AS (SELECT *, list_transform(t[2:], lambda x: TRY_CAST(split_part(x, ':', 1) AS HUGEINT)) AS idx FROM s),
r AS (
  SELECT line_id, file_name, line_no, line, CASE WHEN len(a) IS DISTINCT FROM 11 THEN 'field_count'
    WHEN len(list_filter(a[2:9], lambda x: NOT {_FINITE.format('x')})) > 0 THEN 'feature'
    WHEN NOT {_FINITE.format('a[10]')} THEN 'label' END AS reason FROM o
  UNION ALL
  SELECT line_id, file_name, line_no, line, CASE WHEN NOT {_FINITE.format('t[1]')} THEN 'label'
    WHEN len(list_filter(t[2:], lambda x: NOT (regexp_matches(x, '^-?[0-9]+:[^:]*$')
      AND {_FINITE.format("split_part(x, ':', 2)")}))) > 0 THEN 'pair'
    WHEN len(list_filter(idx, lambda k: k IS NULL OR k < 1 OR k > 12)) > 0 THEN 'index'
    WHEN len(idx) > 1 AND len(list_filter(range(2, len(idx) + 1), lambda k: idx[k] <= idx[k - 1])) > 0 THEN 'order' END FROM i)
SELECT * FROM r WHERE reason IS NOT NULL
"""
