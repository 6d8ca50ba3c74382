"""Patterns against plain regular expressions, and what the tagger adds.  All personal data is made up for the tests."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tenure.llm import personal_data, tagger

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_matches(text: str) -> list[tuple[str, int, int]]:
    return [(kind, *m.span()) for kind, pattern in PLAIN.items() for m in re.finditer(pattern, text)
            if kind == "email" or personal_data.is_valid(kind, m.group())]


def card(rng) -> str:
    number = "".join(map(str, rng.integers(0, 10, 15)))
    return next(number + d for d in "0123456789" if personal_data.passes_luhn(number + d))


@pytest.fixture(scope="module")
def docs(spark):
    rng = np.random.default_rng(8)
    word = lambda: "".join(rng.choice(list("abdenorst"), rng.integers(2, 8)))
    value = [lambda: f"{word()}.{rng.integers(10, 99)}@{word()}.example.com", lambda: ".".join(map(str, rng.integers(0, 255, 4))),
             lambda: card(rng), lambda: f"+1 ({rng.integers(200, 999)}) 555-{rng.integers(1000, 9999)}"]
    texts = [" ".join([*(word() for _ in range(30)), *([value[i % 4]()] if i % 5 else [str(rng.integers(1, 99))]), *(word() for _ in range(20))])
             for i in range(600)]
    odd = [None, "", "@", "no data", "9" * 3000, "x" * 100_000 + "@a.b", "é" * 50 + " 10.0.0.1", f"both {card(rng)} {card(rng)} here", "1.2.3.999"]
    rows = [(i, t, "s") for i, t in enumerate(texts + odd)]
    return spark.createDataFrame([*rows, rows[3], (None, "1.1.1.1", None)], "doc_id long, text string, kind string")


def test_luhn():
    assert personal_data.passes_luhn("4539578763621486") and not personal_data.passes_luhn("4539578763621487")


def test_patterns_find_what_plain_expressions_find():
    rng = np.random.default_rng(2)
    for _ in range(20_000):
        text = "".join(rng.choice(list("a@.1 -+()%2"), rng.integers(0, 40)))
        assert personal_data.match_patterns(text)[0] == plain_matches(text)


def test_reconciling_takes_the_best_set_over_all_windows():
    spans = [(0, 0, 5, 3.0), (0, 4, 9, 4.0), (0, 9, 12, 1.0), (0, 0, 5, 2.0), (1, 8, 11, 1.5)]
    assert personal_data.reconcile(spans) == [(0, 0, 5), (1, 8, 11)]
    assert personal_data.reconcile([]) == []


def test_gradients_are_those_of_the_loss():
    rng = np.random.default_rng(0)
    model = tagger.fit_tagger(["ab 12"], [[("a", 3, 5)]], ("a", "b"), steps=1, hidden=4, embedding=3)
    for name in ("next", "first"):
        model.weights[name] = np.maximum(model.weights[name], -2)
    windows, tags = np.array([[5, 9, 20, 33, 7], [8, 4, 17, 0, 0]], np.int16), rng.integers(0, 5, (2, 5))
    _, slopes = model.gradients(windows, tags)
    for name, weight in model.weights.items():
        direction = rng.standard_normal(weight.shape).astype(np.float32)
        losses = []
        for step in (0.01, -0.01):
            model.weights[name] = weight + np.float32(step) * direction
            losses.append(model.gradients(windows, tags)[0])
        model.weights[name] = weight
        assert (losses[0] - losses[1]) / 0.02 == pytest.approx(float((slopes[name] * direction).sum()), rel=0.03, abs=0.01)


def test_the_tagger_adds_what_the_patterns_miss(spark, docs):
    model = personal_data.fit_personal_data(docs)
    rows = personal_data.find_personal_data(docs, model, "doc_id").join(docs.select("doc_id", "text").distinct(), "doc_id").collect()
    assert len(rows) == 610
    added = {}
    for r in rows:
        assert [(s.kind, s.start, s.end) for s in r.spans if s.by_pattern] == plain_matches(r.text or "")
        for s in r.spans:
            if not s.by_pattern:
                added.setdefault(r.doc_id, []).append(r.text[s.start:s.end])
    both = next(r for r in rows if (r.text or "").startswith("both"))
    assert added.pop(both.doc_id) == both.text.split()[1:3] and len(added) <= 3


def test_without_anything_to_learn_from_only_patterns_count(spark, docs):
    plain = docs.where("text = 'no data'")
    assert personal_data.fit_personal_data(plain) is None and personal_data.fit_personal_data(docs.limit(0)) is None
    assert personal_data.find_personal_data(plain, None, "doc_id").collect()[0].spans == []
    assert personal_data.find_personal_data(docs.where(F.lit(False)), None, "doc_id").count() == 0
