"""Operators on texts against plain versions, with odd rows.  All texts are made up for the tests."""

from __future__ import annotations

import math
import os
import re
import string
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tenure.llm import (decontamination, language, language_model, near_duplicates, packing, quality, sharding, token_counts,
                        toxicity, url_templates)

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SCHEMA = "doc_id long, text string, lang string, size string, n string, key string, items string"


def make_texts() -> list[tuple]:
    rng = np.random.default_rng(1)
    word = lambda: "".join(rng.choice(list("abcdeé"), rng.integers(1, 6)))
    base = [" ".join(word() for _ in range(n)) for n in (3, 9, 40, 41, 60, 80, 3000)]
    near = [base[4] + " tail", "Head " + base[4]]
    texts = [None, "", " ", "\n\n", "x", "12 #$%", "a  b  c\t d", "<|endoftext|> a", *base, *near, base[2], base[2],
             base[3] + "\n" + base[3], base[5].upper(), "日本語の文章 です", "the " * 50]
    rows = [(i, t, None, "s", "n", "k", "i") for i, t in enumerate(texts)]
    return rows + [rows[8], (None, "x y z", "en", "s", "n", "k", "i"), (None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def texts():
    return make_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def same(rows, want) -> bool:
    return sorted(map(tuple, rows), key=str) == sorted(want, key=str)


def test_token_counts_are_those_of_the_library(docs, empty, texts):
    import sentencepiece
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    want = [(r[0], len((r[1] or "").encode()), n := len(model.encode(r[1] or "")), n > 50) for r in texts]
    assert same(token_counts.count_tokens(docs, path, 50).collect(), want)
    assert token_counts.count_tokens(empty, path, 50).count() == 0


def test_packing_keeps_every_id_once_in_full_windows(docs, empty, texts):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, window = Tokenizer.from_file(path), 64
    pieces = packing.tokenise_pieces(docs, path, window).checkpoint()
    rows = packing.pack_pieces(pieces, window).collect()
    want = Counter()
    for r in texts:
        ids = np.array([*library.encode(r[1] or "", add_special_tokens=False).ids, 0], "<u4")
        want.update((r[0], s, ids[s:s + window].tobytes()) for s in range(0, len(ids), window))
    assert Counter((r["doc_id"], r["start"], bytes(r["ids"])) for r in rows) == want
    filled: dict = {}
    for r in sorted(rows, key=lambda r: r["offset"]):
        assert r["offset"] == filled.get(r["sequence_id"], 0)
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    assert sorted(filled) == list(range(len(filled))) and max(filled.values()) <= window
    assert packing.pack_pieces(packing.tokenise_pieces(empty, path, window), window).count() == 0


def test_near_duplicates_match_a_comparison_of_all_pairs(docs, empty, texts):
    def shingles(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = [shingles(r[1]) for r in texts]
    near = lambda a, b: bool(a and b) and len(a & b) >= 0.8 * len(a | b)
    links = [sum(near(a, b) for k, b in enumerate(sets) if k != i) for i, a in enumerate(sets)]
    got = near_duplicates.link_near_duplicates(docs).collect()
    assert same([(r["doc_id"], r["n_links"]) for r in got if r["doc_id"] is not None],
                [(r[0], n) for r, n in zip(texts, links) if r[0] is not None])
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    left = [shingles(r["text"]) for r in kept.collect()]
    assert not any(near(a, b) for i, a in enumerate(left) for b in left[:i])
    assert near_duplicates.link_near_duplicates(empty).count() == near_duplicates.keep_one_of_each(empty).count() == 0


def test_large_bucket_meets_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CHUNK_CLASSES", 8)
    words = [f"w{k}" for k in range(200)]
    rows = [(i, " ".join(words[:i] + ["new"] + words[i:])) for i in range(60)]
    got = near_duplicates.link_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["class_id"], r["n_links"]) for r in got} == {(0, 59)}


def test_pruning_drops_fewer_pairs_at_the_threshold_than_the_bands_miss():
    step, agree = near_duplicates.BAND_VALUES, near_duplicates.THRESHOLD
    same = [math.comb(step, k) * agree**k * (1 - agree)**(step - k) for k in range(step + 1)]
    chance, dropped = np.ones(1), 0.0  # of each number of agreements so far
    for least in near_duplicates.least_agreements():
        chance = np.convolve(chance, same)
        dropped += chance[:least].sum()
        chance[:least] = 0
    assert dropped < (1 - agree**step)**near_duplicates.BANDS


def test_quality_measures_match_a_plain_version(docs, empty, texts):
    def plain(text):
        text = text or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = Counter(tuple(w[i:i + 8]) for i in range(len(w) - 7))
        covered = {k for i in range(len(w) - 7) if windows[tuple(w[i:i + 8])] > 1 for k in range(i, i + 8)}
        return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)

    got = quality.judge(docs).select("doc_id", *(f"quality.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")))
    assert same(got.collect(), [(r[0], *plain(r[1])) for r in texts])
    assert quality.keep_good(docs).columns == docs.columns and quality.keep_good(empty).count() == 0


def test_benchmark_windows_match_a_plain_search(spark, docs, empty, texts, monkeypatch):
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    words = lambda t: re.findall(pattern, (t or "").translate(LOWER))
    items = [(1, " ".join(texts[10][1].split()[5:20])), (2, texts[12][1].upper()), (3, "日本語の文章 です"), (4, None), (5, ""),
             (6, " ".join(texts[10][1].split()[5:20])), (None, texts[11][1])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows: dict = {}
    for i, t in items:
        w = words(t)
        for k in range(max(1, len(w) - 9) if w and i is not None else 0):
            windows.setdefault(tuple(w[k:k + 10]), set()).add(str(i))

    def plain(text):
        w, hit, found = words(text), set(), set()
        for k in range(len(w)):
            for n in {len(x) for x in windows}:
                if k + n <= len(w) and (own := windows.get(tuple(w[k:k + n]))):
                    hit |= set(range(k, k + n))
                    found |= own
        return len(w), len(hit), sorted(found)

    want = [(r[0], *plain(r[1])) for r in texts]
    assert same(decontamination.find_contamination(docs, benchmark).collect(), want)
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 500)
    monkeypatch.setattr(decontamination, "BROADCAST_WORDS", 0)
    assert same(decontamination.find_contamination(docs, benchmark).collect(), want)
    assert decontamination.keep_clean(docs, benchmark).count() == sum(not w[2] for w in want)
    assert decontamination.keep_clean(docs, benchmark.limit(0)).count() == len(texts)
    assert decontamination.find_contamination(empty, benchmark).count() == 0


def test_pair_model_is_a_distribution_and_scores_like_a_plain_version(spark, docs, empty, monkeypatch):
    monkeypatch.setattr(language_model, "PART_BYTES", 4000)
    model = language_model.fit_language_model(docs, order=2)
    rows = language_model.score_texts(docs, model).collect()
    tokens = [w for r in docs.collect() for w in [*re.findall(r"[^\x20\x09-\x0D]+", (r["text"] or "").translate(LOWER)), "\n"]]
    count = Counter(tokens)
    assert (model.tokens, model.size) == (len(tokens), len(count))
    assert sum(r["base_score"] for r in rows) == pytest.approx(
        sum(n * math.log10((n + 1) / (len(tokens) + len(count) + 1)) for n in count.values()))
    # after "a", all known next tokens and an unseen one share the whole probability
    words = [w for w in count if w != "\n"]
    probe = spark.createDataFrame([(i, t) for i, t in enumerate(["a", *(f"a {w}" for w in words), "a unseen"])], "doc_id long, text string")
    score = {r["doc_id"]: r["score"] for r in language_model.score_texts(probe, model).collect()}
    end = {r["doc_id"]: r["score"] for r in language_model.score_texts(probe.withColumn("text", F.regexp_replace("text", "^a ", "")), model).collect()}
    assert all(x < 0 for x in [*score.values(), *end.values()])
    model.delete()
    assert not os.path.exists(model.folder)
    nothing = language_model.fit_language_model(empty)
    assert [r["score"] for r in language_model.score_texts(docs.limit(2), nothing).collect()] == [0.0, 0.0]
    assert language_model.score_texts(empty, nothing).count() == 0


def plain_kneser_ney(texts: list, order: int):
    """log10 probability of a text, straight from the definition with dictionaries."""
    tokens = lambda t: ["<start>", *re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOWER)), "<end>"]
    raw = Counter(tuple(w[i - n + 1:i + 1]) for w in map(tokens, texts) for n in range(1, order + 1) for i in range(max(n - 1, 1), len(w)))
    count = {order: {g: n for g, n in raw.items() if len(g) == order}}
    for n in range(order - 1, 0, -1):
        count[n] = Counter(g[1:] for g in count[n + 1])
        count[n].update({g: c for g, c in raw.items() if len(g) == n and g[0] == "<start>"})
    discount = {n: language_model._discounts(np.array([sum(c == k for c in count[n].values()) for k in (1, 2, 3, 4)])) for n in count}
    follows = {}
    for n in count:
        for g, c in count[n].items():
            follows.setdefault(g[:-1], []).append(c)

    def chance(context, word):
        n = len(context) + 1
        lower = chance(context[1:], word) if context else 1 / (len(count[1]) + 1)
        if context not in follows:
            return lower
        cut, c = discount[n], count[n].get((*context, word), 0)
        return (max(c - cut[min(c, 3)], 0) + sum(cut[min(x, 3)] for x in follows[context]) * lower) / sum(follows[context])

    def score(text):
        w = tokens(text)
        return sum(math.log10(chance(tuple(w[max(i - order + 1, 0):i]), w[i])) for i in range(1, len(w)))
    return score


@pytest.mark.parametrize("order", [2, 3, 4])
def test_language_model_of_any_order_matches_the_definition(spark, docs, texts, monkeypatch, order):
    monkeypatch.setattr(language_model, "PART_BYTES", 4000)
    model = language_model.fit_language_model(docs, order)
    plain = plain_kneser_ney([r[1] for r in texts], order)
    probes = [*(r[1] for r in texts), "a b unseen a b", "the the unseen the the the", "a  b  c d", "unseen"]
    got = language_model.score_texts(spark.createDataFrame(list(enumerate(probes)), "doc_id long, text string"), model).collect()
    model.delete()
    assert {r["doc_id"]: r["score"] for r in got} == pytest.approx({i: plain(t) for i, t in enumerate(probes)})


def test_language_profiles(spark, docs, empty):
    taught = spark.createDataFrame(
        [("en", "the cat and the dog were in the house that they had"), ("de", "der hund und die katze sind nicht in dem haus"),
         (None, "le chat"), ("en", None)], "lang string, text string")
    profiles = language.learn_profiles(taught)
    assert profiles.languages == ["de", "en"]
    probe = spark.createDataFrame([(1, "The dog and the house"), (2, "die katze und der hund"), (3, "1 2 #"), (4, None)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in language.identify(probe, profiles, "doc_id").collect()}
    assert [got[i]["lang_pred"] for i in (1, 2, 3, 4)] == ["en", "de", "und", "und"]
    assert all(0 <= r["score"] <= 1 for r in got.values())
    assert language.keep_identified(docs, profiles).columns == docs.columns
    assert language.identify(docs, language.learn_profiles(empty), "doc_id").where("lang_pred != 'und'").count() == 0


def test_counterfactuals_lower_false_alarms_on_group_names(spark, empty):
    rng = np.random.default_rng(3)
    rows, labels = [], []
    for i in range(600):
        toxic = i % 3 == 0
        group = "women " if rng.random() < (0.8 if toxic else 0.1) else ""
        rows.append((i, f"the {group}are {'vile' if toxic and i % 2 else 'here'} {rng.choice(['now', 'today', 'again'])}"))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labelled = spark.createDataFrame([*labels, (None, 1), (5, None), (10**6, 1)], "doc_id long, toxic int")
    neutral = spark.createDataFrame([(1, "the women are here now"), (2, "the are vile"), (3, None)], "doc_id long, text string")
    score = lambda model: {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(neutral, model).collect()}
    plain, fair = (score(toxicity.fit_toxicity(docs, labelled, pull=p)) for p in (0.0, 50.0))
    assert fair[1] < plain[1] - 0.1 and fair[2] > 0.7 and 0 < fair[3] < 1
    assert toxicity.score_toxicity(empty, toxicity.fit_toxicity(empty, labelled)).count() == 0


def test_flow_moves_the_fewest_bytes(spark, docs, scratch):
    flow = sharding.min_cost_flow({0: 10, 1: 2, None: 3}, {0: 5, 1: 5, 2: 5}, lambda i, j: float(i != j))
    assert sum(flow.values()) == 15 and sum(n for (i, j), n in flow.items() if i == j) == 7
    old = docs.withColumn("old", F.when(F.col("doc_id") < 12, 0).cast("long")).select("doc_id", "text", "old")
    planned = sharding.plan_shards(old, "old", 4)
    sharding.write_shards(planned, "old", f"{scratch}/shards", all_shards=True)
    rows = sharding.read_shards(spark, f"{scratch}/shards", planned.schema).collect()
    assert same([(r["doc_id"], r["text"]) for r in rows], [(r["doc_id"], r["text"]) for r in docs.collect()])
    for shard in {r["shard"] for r in rows}:
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    nothing = sharding.plan_shards(old.limit(0), "old", 4)
    sharding.write_shards(nothing, "old", f"{scratch}/none", all_shards=True)
    assert sharding.read_shards(spark, f"{scratch}/none", nothing.schema).count() == 0


def test_url_rules_and_templates(spark):
    rules = [url_templates.UrlRule("allow", "org/"), url_templates.UrlRule("block", "a.org/x/"), url_templates.UrlRule("block", "bad.com/ads/")]
    urls = [(1, "https://WWW.a.org/x/1?q"), (2, "http://a.org/y"), (3, None), (4, "no host"), (5, "http://aorg/x/"),
            *((100 + i, f"http://bad.com/ads/{i}") for i in range(60)), (6, "http://bad.com/other/1#t"), (7, "http://good.com/a/1")]
    got = {r["page_id"]: r for r in url_templates.judge_urls(spark.createDataFrame(urls, "page_id long, url string"), rules).collect()}
    assert len(got) == len(urls)
    assert (got[1]["host"], got[1]["path"], got[1]["rule"], got[1]["verdict"]) == ("www.a.org", "/x/1", "a.org/x/", "block")
    assert (got[2]["rule"], got[2]["verdict"]) == ("org/", "allow")
    assert (got[3]["host"], got[4]["path"], got[5]["rule"]) == ("", "", None)
    assert (got[6]["verdict"], got[6]["rule"], got[7]["verdict"]) == ("block", None, "allow")
    assert url_templates.judge_urls(spark.createDataFrame([], "page_id long, url string"), rules).count() == 0


def test_templates_without_a_rule_are_judged_by_document_labels(spark):
    urls = [(i, f"http://site.com/{'bad' if i < 40 else 'good'}/{i}") for i in range(100)]
    labels = spark.createDataFrame([*((i, i < 40) for i in range(1, 90)), (None, True), (50, None)], "doc_id long, blocked boolean")
    got = url_templates.judge_urls(spark.createDataFrame(urls, "page_id long, url string"), [], labels=labels).collect()
    assert {r["page_id"] for r in got if r["verdict"] == "block"} == set(range(40)) and len(got) == 100


def test_similar_templates_are_judged_together(spark):
    urls = [*((i, f"http://site.com/s{i % 8}/{i}") for i in range(40)), *((i, f"http://site.com/good/{i}") for i in range(40, 100))]
    labels = spark.createDataFrame([(i, i < 40) for i in range(100)], "doc_id long, blocked boolean")
    got = url_templates.judge_urls(spark.createDataFrame(urls, "page_id long, url string"), [], labels=labels).collect()
    assert {r["page_id"] for r in got if r["verdict"] == "block"} == set(range(40))


def plain_templates(paths: list[str], least: int = 5, share: float = 0.05) -> list[str]:
    """Templates of one host's paths by walking its tree page by page."""
    segments = [[s for s in path.split("/") if s] for path in paths]
    found = ["h.com"] * len(paths)
    for level in range(max(map(len, segments))):
        counts = Counter((t, s[level] if len(s) > level else "") for t, s in zip(found, segments) if len(s) >= level)
        totals = Counter()
        for (template, _), n in counts.items():
            totals[template] += n
        keep = {key for key, n in counts.items() if n >= least and n >= share * totals[key[0]]}
        found = [t if len(s) <= level else f"{t}/{s[level] if (t, s[level]) in keep else '*'}" for t, s in zip(found, segments)]
    return found


def test_templates_equal_a_walk_through_the_tree(spark):
    paths = [f"/{'ab'[i % 2]}/{i % 7}/{i}" for i in range(150)] + ["", "/", "/a", "/a//0/", "/a/0"] * 3 + ["/t" * 12] * 5 + ["/u" * 30]
    pages = spark.createDataFrame([(i, "h.com", path) for i, path in enumerate(paths)], "page_id long, host string, path string")
    got = {r["page_id"]: r["template"] for r in url_templates.add_templates(pages, url_templates.TemplateSettings()).collect()}
    assert [got[i] for i in range(len(paths))] == plain_templates(paths) and len(got) == len(paths)


def test_templates_tell_deep_paths_apart(spark):
    urls = [(i, f"http://site.com/a/b/c/{'ads' if i < 40 else 'news'}/{i}") for i in range(100)] + [(100, "http://site.com" + "/x" * 300)]
    labels = spark.createDataFrame([(i, i < 40) for i in range(100)], "doc_id long, blocked boolean")
    got = {r["page_id"]: r for r in url_templates.judge_urls(
        spark.createDataFrame(urls, "page_id long, url string"), [], labels=labels).collect()}
    assert {i for i, r in got.items() if r["verdict"] == "block"} == set(range(40))
    assert (got[0]["template"], got[99]["template"]) == ("site.com/a/b/c/ads/*", "site.com/a/b/c/news/*")


def test_near_duplicate_classes_are_the_connected_groups(docs, texts):
    sets = {}
    for i, text, *_ in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets.setdefault(i, {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    sets.pop(None)
    group = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and len(a & b) >= 0.8 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    got = near_duplicates.link_near_duplicates(docs).where("doc_id is not null").collect()
    assert {r["doc_id"]: r["class_id"] for r in got} == group


@pytest.mark.parametrize("most", [0, 60])
def test_token_counts_join_what_is_not_broadcast(docs, monkeypatch, most):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    want = token_counts.count_tokens(docs, path, 50).collect()
    monkeypatch.setattr(token_counts, "BROADCAST_ROWS", most)
    assert same(token_counts.count_tokens(docs, path, 50).collect(), want)


def test_resharding_renames_columns_that_clash(spark, scratch):
    docs = spark.createDataFrame([(i, f"text {i}", i % 3, i, "x") for i in range(50)], "doc_id long, text string, shard long, size long, slot string")
    planned = sharding.plan_shards(docs, "shard", 4)
    assert planned.columns == ["doc_id", "text", "old_shard", "old_size", "old_slot", "size", "shard"]
    sharding.write_shards(planned, "old_shard", f"{scratch}/clash", all_shards=True)
    rows = sharding.read_shards(spark, f"{scratch}/clash", planned.schema).collect()
    assert sorted((r["doc_id"], r["old_size"], r["old_slot"]) for r in rows) == [(i, i, "x") for i in range(50)]
