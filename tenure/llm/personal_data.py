"""Personal data in texts: patterns for what has a fixed form, and a learned tagger for what they miss.

The patterns find e-mail addresses, network addresses, card numbers and phone numbers.  What they find labels the
excerpts from which the tagger learns, partly rewritten in other common forms (numbers in groups, phones without
their country).  Its overlapping windows are decoded one by one and reconciled over the whole text: of all spans
that windows propose, those that do not overlap and together score highest remain.  A proposed span counts only if
it is a valid value of its kind, does not cut a word, and touches nothing that a pattern found.

Every kind has a digit or an @, so windows without either are not decoded.

Rows: a null text is empty; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from tenure.llm.batches import bound_batches, text_slices, with_text
from tenure.llm.tagger import WINDOW, Tagger, encode, fit_tagger

KINDS = ("email", "ip", "card", "phone")
#: Excerpts that the tagger learns from, at most.
EXCERPTS = 3000
_STRIDE = WINDOW // 2
_SPANS = "array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9]++(?:[ -][0-9]++)*+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(number: str) -> bool:
    """Whether the last digit is the check digit of those before it."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in number[-2::-2]]
    return (sum(map(int, number[::-2])) + sum(doubled)) % 10 == 0


def is_valid(kind: str, text: str) -> bool:
    """Whether a text can be a value of its kind."""
    if kind == "email":
        return re.fullmatch(r"[^@\s]+@[^@\s]+\.[^@\s]+", text) is not None
    if kind == "ip":
        parts = text.split(".")
        return len(parts) == 4 and all(p.isascii() and p.isdigit() and len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in parts)
    number = digits(text)
    return 16 <= len(number) <= 19 and passes_luhn(number) if kind == "card" else 8 <= len(number) <= 15


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right; each @ is looked at once, so that long words cost no more than short ones."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and _LOCAL.match(text, start - 1):
            start -= 1
        domain = _DOMAIN.match(text, at + 1)
        if domain and start < at:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", at + 1)


def match_patterns(text: str) -> tuple[list[tuple[str, int, int]], list[tuple[int, int]]]:
    """The valid matches of every pattern by kind and start, and the places of those that are not valid."""
    found = [("email", a, b) for a, b in _emails(text)]
    for kind, pattern in (("ip", _IP), ("card", _CARD), ("phone", _PHONE)):
        found += [(kind, *m.span()) for m in pattern.finditer(text)]
    valid = [s for s in found if s[0] == "email" or is_valid(s[0], text[s[1]:s[2]])]
    return valid, [s[1:] for s in found if s not in valid]


def _excerpts(text: str) -> Iterator[tuple[str, list[tuple[str, int, int]]]]:
    """Surroundings of digits and @ with the spans in them, where no pattern leaves a doubt."""
    valid, failed = match_patterns(text)
    doubtful = [(a, b) for a, b in failed if len(digits(text[a:b])) >= 7 and not any(s < b and a < e for _, s, e in valid)]
    end = 0
    for anchor in re.finditer("[0-9@]", text):
        if anchor.start() < end:
            continue
        start = max(0, anchor.start() - WINDOW // 3)
        end = start + WINDOW
        whole = [(k, a - start, b - start) for k, a, b in valid if a >= start and b <= end]
        cut = any(a < end and b > start and not (a >= start and b <= end) for _, a, b in valid)
        if not cut and not any(a < end and b > start for a, b in doubtful):
            yield text[start:end], [s for s in whole if not any(o is not s and o[1] < s[2] and s[1] < o[2] for o in whole)]


def _other_form(kind: str, text: str, rng: np.random.Generator) -> str:
    """The same kind of value with new digits, in one of its common forms."""
    text = re.sub("[0-9]", lambda _: str(rng.integers(0, 10)), text)
    number, form = digits(text), rng.integers(0, 4)
    if kind == "card" and form < 2:
        return "- "[form].join(number[i:i + 4] for i in range(0, len(number), 4))
    if kind == "phone" and form < 3 and len(number) > 9:
        parts = number[-10:-7], number[-7:-4], number[-4:]
        return ["({}) {}-{}", "{}-{}-{}", "{}.{}.{}"][form].format(*parts)
    return text


def _rewritten(text: str, spans: list[tuple[str, int, int]], rng: np.random.Generator) -> tuple[str, list[tuple[str, int, int]]]:
    """An excerpt with other values, now and then two in a row, and with less text around them."""
    spans = sorted(spans, key=lambda s: s[1])
    done = int(rng.integers(0, spans[0][1] + 1))
    last = int(rng.integers(spans[-1][2], len(text) + 1))
    out, moved = "", []
    for kind, start, end in spans:
        out += text[done:start]
        for again in range(1 + (rng.random() < 0.2)):
            out += " " * again
            value = _other_form(kind, text[start:end], rng)
            moved.append((kind, len(out), len(out) + len(value)))
            out += value
        done = end
    return (out + text[done:last])[:WINDOW], [s for s in moved if s[2] <= WINDOW]


def learn_from(excerpts: list[tuple[str, list[tuple[str, int, int]]]], examples: int = 4000, seed: int = 7) -> Tagger | None:
    """The tagger that excerpts and rewritten forms of them teach; None if no excerpt has a span."""
    labelled, rng = [e for e in excerpts if e[1]], np.random.default_rng(seed)
    if not labelled:
        return None
    excerpts = excerpts + [_rewritten(*labelled[n % len(labelled)], rng) for n in range(max(examples - len(excerpts), len(labelled)))]
    return fit_tagger([t for t, _ in excerpts], [s for _, s in excerpts], KINDS, seed=seed)


def fit_personal_data(documents: DataFrame, excerpts: int = EXCERPTS, seed: int = 7) -> Tagger | None:
    """Learn the tagger from at most so many different excerpts, chosen by hash; None if no pattern finds anything."""
    bound_batches(documents.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            part = part.filter(pc.fill_null(pc.match_substring_regex(part.column("text"), "[0-9@]"), False))
            found = [(t, [{"kind": k, "start": a, "end": b} for k, a, b in s]) for text in part.column("text").to_pylist() for t, s in _excerpts(text)]
            yield pa.RecordBatch.from_arrays([pa.array([t for t, _ in found], pa.string()), pa.array([s for _, s in found], _LABELLED)],
                                             names=["excerpt", "spans"])

    rows = with_text(documents, "text").mapInArrow(cut, "excerpt string, spans array<struct<kind: string, start: int, end: int>>")
    chosen = rows.groupBy("excerpt").agg(F.first("spans").alias("spans")).orderBy(F.xxhash64("excerpt"), "excerpt").limit(excerpts)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        taught = [(r["excerpt"], [tuple(s.values()) for s in r["spans"]]) for batch in batches for r in batch.to_pylist()]
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(learn_from(taught, seed=seed))])], names=["model"])

    return pickle.loads(chosen.coalesce(1).mapInArrow(learn, "model binary").first().model)


_LABELLED = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def _windows(codes: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """First characters of the windows that hold a digit or an @; any two neighbours overlap by half."""
    last = anchors // _STRIDE
    return np.unique(np.concatenate([last, np.maximum(last - 1, 0)])) * _STRIDE


def reconcile(spans: list[tuple[int, int, int, float]]) -> list[tuple[int, int, int]]:
    """Of spans (kind, start, end, score) those that do not overlap and together score highest.

    A span that several windows propose has the sum of their scores.
    """
    together: dict[tuple[int, int, int], float] = {}
    for *span, score in spans:
        together[tuple(span)] = together.get(tuple(span), 0.0) + score
    order = sorted(together, key=lambda s: (s[2], s[1], s[0]))
    ends, best, taken = [s[2] for s in order], [0.0], []
    for n, span in enumerate(order):
        before = int(np.searchsorted(ends[:n], span[1], "right"))
        taken.append(best[before] + together[span] > best[n])
        best.append(max(best[n], best[before] + together[span]))
    out, n = [], len(order)
    while n:
        if taken[n - 1]:
            out.append(order[n - 1])
            n = int(np.searchsorted(ends[:n - 1], order[n - 1][1], "right"))
        else:
            n -= 1
    return out[::-1]


def propose(texts: list[str], model: Tagger, batch: int = 1024) -> list[list[tuple[str, int, int]]]:
    """Spans that the tagger sees in each text."""
    codes = [encode(t) for t in texts]
    places = []
    for row, code in enumerate(codes):
        anchors = np.flatnonzero(((code >= 17) & (code <= 26)) | (code == 33))  # 0 to 9, @
        places += [(row, int(start)) for start in _windows(code, anchors)]
    found: list[list[tuple[int, int, int, float]]] = [[] for _ in texts]
    for k in range(0, len(places), batch):
        part = places[k:k + batch]
        windows = np.zeros((len(part), WINDOW), np.int16)
        for window, (row, start) in zip(windows, part):
            here = codes[row][start:start + WINDOW]
            window[:len(here)] = here
        tags, scores = model.decode(windows)
        for n in np.flatnonzero((tags % 2 == 1).any(axis=1)).tolist():
            (row, start), line = part[n], tags[n]
            for a in np.flatnonzero(line % 2 == 1).tolist():
                b = a + 1
                while b < WINDOW and line[b] == line[a] + 1:
                    b += 1
                # a span at the edge may be cut; the next window has it whole
                if (a or not start) and (b < WINDOW or start + b == len(codes[row])) and start + b <= len(codes[row]):
                    found[row].append((int(line[a]) // 2, start + a, start + b, float(scores[n, a:b].sum())))
    return [[(model.kinds[k], a, b) for k, a, b in reconcile(spans)] for spans in found]


def _cuts_word(text: str, at: int) -> bool:
    return 0 < at < len(text) and text[at - 1].isalnum() and text[at].isalnum()


def find_personal_data(documents: DataFrame, model: Tagger | None, *keep: str) -> DataFrame:
    """The named columns and ``spans``: kind, start, end (exclusive) and whether a pattern found it, by kind and start."""
    bound_batches(documents.sparkSession)
    frame = with_text(documents, "text", *keep)

    def spans_of(texts: list[str]) -> Iterator[list[dict]]:
        for text, proposed in zip(texts, propose(texts, model) if model else [[]] * len(texts)):
            valid, _ = match_patterns(text)
            spans = [(k, a, b, True) for k, a, b in valid]
            taken = sorted((a, b) for _, a, b in valid)
            for kind, a, b in proposed:
                if is_valid(kind, text[a:b]) and not _cuts_word(text, a) and not _cuts_word(text, b) and not any(
                        s < b and a < e for s, e in taken):
                    spans.append((kind, a, b, False))
            spans.sort(key=lambda s: (KINDS.index(s[0]), s[1]))
            yield [dict(zip(("kind", "start", "end", "by_pattern"), s)) for s in spans]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            rows = np.flatnonzero(pc.fill_null(pc.match_substring_regex(part.column("text"), "[0-9@]"), False).to_numpy(zero_copy_only=False))
            out: list[list[dict]] = [[]] * part.num_rows
            for row, spans in zip(rows.tolist(), spans_of(part.column("text").take(pa.array(rows)).to_pylist())):
                out[row] = spans
            yield pa.RecordBatch.from_arrays([*[part.column(c) for c in keep], pa.array(out, _FOUND)], names=[*keep, "spans"])

    columns = ", ".join(f"`{c}` {documents.schema[c].dataType.simpleString()}" for c in keep)
    return frame.mapInArrow(search, f"{columns}, spans {_SPANS}")


_FOUND = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_pattern", pa.bool_())]))
