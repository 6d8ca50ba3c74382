"""Jobs over the tables of a folder, one per operator, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from tenure.llm import decontamination, hard_negatives, language, language_model, manifest, near_duplicates, packing, personal_data, quality, sharding, token_counts, toxicity, url_templates
from tenure.session import work_path
from tenure.sources.tables import read_table

SHARDS = 40
WINDOW_TOKENS = 1024
TOKEN_LIMIT = 4096
LANGUAGE_MODEL_ORDER = 3


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 4096."""
    return token_counts.count_tokens(documents(spark, data_dir), tokenizer_file("piece_bpe_32k.model"), TOKEN_LIMIT)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens in sequences of at most 1024, with a checksum of each piece's ids."""
    return packing_digest(documents(spark, data_dir))


def packing_digest(docs: DataFrame) -> DataFrame:
    """Pack documents and describe each piece by its place and a checksum of its ids."""
    pieces = packing.tokenise_pieces(docs, tokenizer_file("byte_bpe_50k.json"), WINDOW_TOKENS)
    pieces = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens").checkpoint()
    return packing.pack_pieces(pieces, WINDOW_TOKENS)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, from profiles learned on three quarters of them."""
    docs = documents(spark, data_dir)
    fold = language.fold_of(F.col("doc_id"), 4)
    profiles = language.learn_profiles(docs.where(fold != 2))
    return language.identify(docs, profiles, "doc_id").select(
        "doc_id", F.coalesce(fold == 2, F.lit(False)).alias("held_out"), "lang_pred", "score")


def score_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, from labels of two thirds of the labelled ones."""
    docs, fold = documents(spark, data_dir), language.fold_of(F.col("doc_id"), 3)
    model = toxicity.fit_toxicity(docs, read_table(spark, data_dir, "labels").where(fold != 1))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", F.coalesce(fold == 1, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document's text and the verdict of the quality rules."""
    judged = quality.judge(documents(spark, data_dir)).select("doc_id", "quality.*")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & F.col("kept")).alias("kept"))


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in benchmark passages, with a digest of the items concerned."""
    found = decontamination.find_contamination(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


#: Verdicts for hosts with their subdomains, and for paths below them.
URL_RULES = [
    url_templates.UrlRule("allow", "org/"), url_templates.UrlRule("block", "example.org/es/"),
    url_templates.UrlRule("block", "example.org/en/1"), url_templates.UrlRule("allow", "com/fr/"),
    url_templates.UrlRule("block", "com/de/"),
]


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's url is allowed, by the rules or by its path template; toxic and poor documents are to be blocked."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", ((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("blocked"))
    return url_templates.judge_urls(read_table(spark, data_dir, "pages"), URL_RULES, labels=labels)


def reshard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move all documents from one shard per source to 40 of near equal size, and describe the written rows."""
    docs = documents(spark, data_dir).select("doc_id", "text", F.regexp_extract("source", r"(\d+)$", 1).try_cast("long").alias("old_shard"))
    planned = sharding.plan_shards(docs, "old_shard", SHARDS)
    path = work_path(spark, "shards")
    sharding.write_shards(planned, "old_shard", path, all_shards=True)
    return sharding.read_shards(spark, path, planned.schema).select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("bytes").alias("law"),
        F.col("shard").cast("int").alias("shard"), "slot", F.lit(None).cast("int").alias("grown_shard"))


def link_near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and number of near duplicates of every document (five words, similarity of 0.8)."""
    return near_duplicates.link_near_duplicates(documents(spark, data_dir))


def score_with_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model of three-word runs and under word counts, learned on six sevenths of them."""
    docs, fold = documents(spark, data_dir), language.fold_of(F.col("doc_id"), 7)
    model = language_model.fit_language_model(docs.where(fold != 2), LANGUAGE_MODEL_ORDER)
    scores = language_model.score_texts(docs, model).checkpoint()
    model.delete()
    return scores.select("doc_id", F.coalesce(fold == 2, F.lit(False)).alias("held_out"), "n_tokens", "n_known",
                         F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def verify_document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle manifest of all documents by language, checked after one more character is claimed for every seventh."""
    docs = documents(spark, data_dir)
    digest = lambda n_chars: manifest.row_digest(*(F.col(c) for c in ("doc_id", "source", "lang")), n_chars, F.col("text"))
    changed = (language.fold_of(F.col("doc_id"), 7) == 0) & F.col("n_chars").isNotNull()
    checked = F.when(changed, digest(F.col("n_chars").cast("decimal(38,0)") + 1))
    rows = manifest.build_manifest(docs, "doc_id", F.col("lang"), digest(F.col("n_chars")), checked)
    siblings = F.translate(F.array_join("proof", ""), "<>", "")
    return rows.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings.cast("binary"), 256).alias("proof_sha256"),
                       "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def mine_embedding_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding; every seventh has a wrong label on purpose."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label").cast("long") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine_hard_negatives(read_table(spark, data_dir, "embeddings"), F.col("vec_id"), F.col("embedding"), label,
                                              is_anchor=F.col("vec_id") % 100 == 0)


def find_document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document, found by patterns and by a tagger learned from them."""
    docs = documents(spark, data_dir)
    found = personal_data.find_personal_data(docs, personal_data.fit_personal_data(docs), "doc_id")
    place = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    listed = lambda spans: F.array_join(F.transform(spans, place), ",")
    by_pattern = F.filter("spans", lambda s: s["by_pattern"])
    count = lambda kind: F.size(F.filter(by_pattern, lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in personal_data.KINDS],
                        F.sha2(listed(by_pattern).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
