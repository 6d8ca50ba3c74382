"""URL filter by path templates of each host.

Rules for hosts and paths decide first.  Their verdicts, and for pages without a rule the labels of the document
whose number ends the path, are the labels from which the rest is judged: the paths of each host form a tree, in which segments that few of a node's pages share become a wildcard.
A template is pooled with all of its host whose shares of blocked labels do not differ significantly from its own;
the pooled share is smoothed towards that of the host, and the host's towards a neutral prior, so that a host
without labels is allowed.  A template is rejected if its smoothed share of blocked pages is high enough.

Rows: a null url, or one without "://", has an empty host and path and is judged with the others like it;
repeated urls are judged each; an empty table gives an empty result.  A document with several labels is blocked if
one of them says so; null labels are ignored.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tenure.session import work_path

WILDCARD = "*"


class UrlRule(NamedTuple):
    """A verdict for a host, its subdomains, and the paths that start as ``target`` goes on after the host."""

    verdict: str
    target: str


class TemplateSettings(NamedTuple):
    """The share and number of pages that keep a segment, and the bounds of a verdict."""

    least_share: float = 0.05
    least_pages: int = 5
    similar_z: float = 2.0
    prior: float = 0.5
    prior_weight: float = 10.0
    reject_purity: float = 0.8


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case (A-Z) and path of a url."""
    found = F.coalesce(url.cast("string"), F.lit(""))
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(found, pattern, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(found, pattern, 2)


def longest_rule(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """Target and verdict of the longest rule that fits, or null."""
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.target)):
        name, slash, rest = rule.target.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        chosen = F.when(fits, F.struct(F.lit(rule.target).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def add_templates(pages: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Add ``template``: the host and path with every segment that varies as a wildcard.

    Each level of the tree is written by itself and holds only the pages whose paths reach it.
    """
    folder = work_path(pages.sparkSession, "url-templates")
    size, step = F.size("__segments"), 0
    rows = pages.withColumns({"template": F.col("host"), "__segments": F.array_remove(F.split("path", "/"), "")})
    schema = StructType([*rows.schema, StructField("tree_done", IntegerType()), StructField("tree_step", IntegerType())])

    def stored(found: DataFrame) -> DataFrame:
        """Rows with templates of up to ``step`` segments; those with no further ones are done."""
        (found.withColumn("tree_done", (size <= step).cast("int")).write.partitionBy("tree_done")
         .parquet(f"{folder}/tree_step={step}"))
        return pages.sparkSession.read.schema(schema).parquet(folder).where(F.col("tree_step") == step)

    rows = stored(rows)
    while True:
        here = rows.where(size >= step).withColumn("__segment", F.coalesce(F.get("__segments", F.lit(step)), F.lit("")))
        going_on = rows.where("tree_done = 0").groupBy("template").agg(F.count(F.lit(1)).alias("n"))
        if going_on.where(F.col("n") >= settings.least_pages).isEmpty():
            break  # too few pages go on anywhere to keep a segment, so all that are left vary
        counts = here.groupBy("template", "__segment").agg(F.count(F.lit(1)).alias("n"))
        totals = counts.groupBy("template").agg(F.sum("n").alias("total"))
        kept = (counts.where((F.col("n") >= settings.least_pages) & (F.col("__segment") != "")).join(totals, "template")
                .where(F.col("n") >= settings.least_share * F.col("total"))
                .select("template", "__segment", F.lit(True).alias("__kept")).checkpoint())
        longer = F.concat("template", F.lit("/"), F.when(F.col("__kept"), F.col("__segment")).otherwise(WILDCARD))
        found = (here.where("tree_done = 0").join(kept, ["template", "__segment"], "left")
                 .withColumn("template", longer).select(*schema.names[:-2]))
        step += 1
        rows = stored(found)
    every = pages.sparkSession.read.schema(schema).parquet(folder).where((F.col("tree_done") == 1) | (F.col("tree_step") == step))
    rest = F.repeat(F.lit(f"/{WILDCARD}"), F.greatest(size - step, F.lit(0)))
    return every.withColumn("template", F.concat("template", rest)).drop("__segments", "tree_done", "tree_step")


def judge_templates(pages: DataFrame, settings: TemplateSettings) -> DataFrame:
    """For each template whether it is rejected, from pages with ``host``, ``template`` and ``blocked`` (1, 0 or null).

    Templates of a host with about the same number of labels and share of blocked ones are compared with the others as
    one, by their averages, so that a host of any size has at most a few thousand of these groups.
    """
    rate = lambda bad, n, prior: (F.col(bad) + settings.prior_weight * prior) / (F.col(n) + settings.prior_weight)
    templates = pages.groupBy("host", "template").agg(F.count("blocked").alias("n"), F.coalesce(F.sum("blocked"), F.lit(0)).alias("bad"))
    some = F.greatest("n", F.lit(1))
    templates = templates.withColumns({"size": F.when(F.col("n") > 0, F.floor(2 * F.log2(some))).otherwise(-1),
                                       "share": F.round(50 * F.col("bad") / some).cast("int")})

    def similar(a: Column, b: Column) -> Column:
        pooled = (a["each_bad"] + b["each_bad"]) / (a["each_n"] + b["each_n"])
        error = F.sqrt(pooled * (1 - pooled) * (1 / a["each_n"] + 1 / b["each_n"]))
        return F.abs(a["each_bad"] / a["each_n"] - b["each_bad"] / b["each_n"]) <= settings.similar_z * error

    groups = templates.groupBy("host", "size", "share").agg(
        F.sum("n").alias("n"), F.sum("bad").alias("bad"), F.avg("n").alias("each_n"), F.avg("bad").alias("each_bad"))
    group = F.struct("n", "bad", "each_n", "each_bad")
    hosts = groups.groupBy("host").agg(F.sum("n").alias("host_n"), F.sum("bad").alias("host_bad"),
                                       F.collect_list(F.when(F.col("n") > 0, group)).alias("others"))
    alike = F.when(F.col("n") > 0, F.filter("others", lambda other: similar(other, group))).otherwise(F.slice("others", 1, 0))
    total = lambda name: F.aggregate("alike", F.lit(0).cast("long"), lambda sum_, x: sum_ + x[name])
    pools = groups.join(hosts, "host").withColumn("alike", alike).select(
        "host", "size", "share", "host_n", "host_bad", total("n").alias("pool_n"), total("bad").alias("pool_bad")).checkpoint()
    host_rate = rate("host_bad", "host_n", F.lit(settings.prior))
    purity = F.when(F.col("pool_n") < F.col("host_n"), rate("pool_bad", "pool_n", host_rate)).otherwise(host_rate)
    return templates.join(pools, ["host", "size", "share"]).select(
        "template", (purity >= settings.reject_purity).alias("rejected"), purity.alias("purity"))


def add_document_labels(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Fill ``blocked`` where it is null from the label of the document whose number is the last segment of the path."""
    number = F.when(F.col("blocked").isNull(), F.regexp_extract("path", r"/([0-9]+)/*$", 1).try_cast("long"))
    nobody = -1 - F.pmod(F.xxhash64("page_id", "path"), F.lit(2**31))  # spreads the pages that need no label
    known = (labels.where("doc_id >= 0 AND blocked IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("__number"))
             .agg(F.max(F.col("blocked").cast("int")).alias("__label")).checkpoint())
    return (pages.withColumn("__number", F.coalesce(number, nobody)).join(known, "__number", "left")
            .withColumn("blocked", F.coalesce("blocked", "__label")).drop("__number", "__label"))


def judge_urls(pages: DataFrame, rules: list[UrlRule], settings: TemplateSettings = TemplateSettings(),
               labels: DataFrame | None = None) -> DataFrame:
    """Return page_id, host, path, rule, verdict, template and purity for every page.

    ``labels`` has a doc_id and whether that document is ``blocked``.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    ruled = parts.withColumn("__rule", longest_rule(F.col("host"), F.col("path"), rules))
    blocked = F.when(F.col("__rule").isNotNull(), (F.col("__rule.verdict") == "block").cast("int"))
    judged = ruled.withColumn("blocked", blocked)
    if labels is not None:
        judged = add_document_labels(judged, labels)
    rows = add_templates(judged, settings)
    verdict = F.coalesce("__rule.verdict", F.when(F.col("rejected"), "block").otherwise("allow"))
    return rows.join(judge_templates(rows, settings).checkpoint(), "template", "left").select(
        "page_id", "host", "path", F.col("__rule.rule").alias("rule"), verdict.alias("verdict"), "template", "purity")
