"""Personal data in text: fixed patterns, and a semi-Markov conditional random field beside them.

The patterns find e-mail and IP addresses, card and phone numbers; what they find
always counts.  The random field looks at whole candidate spans instead of single
tokens: their digits, separators, check digits and neighbours.  Dynamic programming
over spans of at most ``MAX_TOKENS`` tokens chooses boundaries and types of a passage
together.  It learns from the patterns' findings in the commonest passage shapes of
the collection, and adds spans that look like them but that a pattern misses.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from math import exp, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sociolab.llm.texts import count_kind, map_texts, read_table, span_text

KINDS = ("email", "ip", "card", "phone")
MAX_TOKENS = 16
# Shapes of passages used for training, the commonest first: the only bounded sample here.
TRAINING_SHAPES = 150
STEPS = 40

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TOKEN = re.compile(r"[A-Za-z]+|[0-9]+|\s+|[^\sA-Za-z0-9]")
_CORE = re.compile(r"[0-9@]")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    values = [int(d) for d in reversed(digits)]
    return sum(v if i % 2 == 0 else 2 * v - 9 * (v > 4) for i, v in enumerate(values)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> list[tuple[int, int]]:
    """Goes from @ to @ and looks back from each, so long runs without one cost nothing."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            found.append((start, free))
        at = text.find("@", max(at + 1, free))
    return found


def find_patterns(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of what the fixed patterns find, in order of start and then of ``KINDS``."""
    found = [(s, 0, e) for s, e in _emails(text)]
    if _CORE.search(text):
        found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 14 and 14 <= len(digits := _digits(m[0])) <= 19 and passes_luhn(digits):
                found.append((m.start(), 2, m.end()))
        found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return [(s, e, KINDS[k]) for s, k, e in sorted(found)]


def find_passages(text: str) -> list[tuple[int, int]]:
    """Stretches of neighbouring words that have a digit or an @; nothing else can hold a candidate."""
    found: list[tuple[int, int]] = []
    end = 0
    while (m := _CORE.search(text, end)) is not None:
        start = m.start()
        while start > end and not text[start - 1].isspace():
            start -= 1
        end = m.end()
        while end < len(text) and not text[end].isspace():
            end += 1
        if found and start - found[-1][1] == 1:
            start = found.pop()[0]
        found.append((start, end))
    return found


def shape(passage: str) -> str:
    """The kinds of data in the passage, and the passage with letters and digits made alike."""
    alike = re.sub(r"[a-z]+", "a", re.sub(r"[A-Z]+", "A", re.sub(r"[^\x00-\x7F]+", "é", re.sub(r"[0-9]", "9", passage))))
    return " ".join([*(kind for _, _, kind in find_patterns(passage)), alike])


@dataclass
class Candidates:
    """Tokens of several passages in a row, and the candidate spans among them."""

    ends: np.ndarray  # end of each token in its passage
    passage: np.ndarray  # passage of each token
    plain: np.ndarray  # what speaks for a token being no part of a span
    first: np.ndarray  # first token of each span
    last: np.ndarray  # the token after it
    features: np.ndarray


def list_candidates(passages: list[str]) -> Candidates:
    tokens = [_TOKEN.findall(p) for p in passages]
    flat = [t for own in tokens for t in own]
    owner = np.repeat(np.arange(len(passages)), [len(own) for own in tokens])
    kinds = "a0 @.+-()"
    kind = np.array([0 if t[0].isalpha() and t[0].isascii() else 1 if "0" <= t[0] <= "9" else 2 if t.isspace() else kinds.find(t) % 10 for t in flat],
                    dtype=np.int64)
    size = np.array([len(t) for t in flat], dtype=np.int64)
    # running sums: letters' tokens, digits, blanks, @, dots, plus signs, dashes, brackets, others; digit tokens
    sums = np.zeros((len(flat) + 1, 11), dtype=np.int64)
    for k in range(10):
        sums[1:, k] = np.cumsum(np.where(kind == k, size if k == 1 else 1, 0))
    sums[1:, 10] = np.cumsum(kind == 1)
    firsts, lasts = [], []
    place = np.arange(len(flat))
    edge = np.isin(kind, (0, 1, 5, 7))
    for n in range(1, MAX_TOKENS + 1):
        start = place[:max(0, len(flat) - n + 1)]
        ok = (owner[start] == owner[start + n - 1]) & edge[start] & (kind[start + n - 1] < 2)
        inner = sums[start + n] - sums[start]
        ok &= (inner[:, 3] == 1) | (inner[:, 3] == 0) & (inner[:, 1] >= 4)
        firsts.append(start[ok])
        lasts.append(start[ok] + n)
    first, last = np.concatenate(firsts), np.concatenate(lasts)
    c = (sums[last] - sums[first]).astype(np.int64)
    digits, only = c[:, 1], c[:, 0] + c[:, 3] + c[:, 9] == 0
    before = np.where((first > 0) & (owner[np.maximum(first - 1, 0)] == owner[first]), kind[np.maximum(first - 1, 0)], 2)
    after_at = np.minimum(last, max(len(flat) - 1, 0))
    after = np.where((last < len(flat)) & (owner[after_at] == owner[first]), kind[after_at], 2)
    check = np.zeros(len(first), dtype=bool)
    for i in np.flatnonzero(only & (digits >= 14) & (digits <= 19) & (c[:, 4] + c[:, 5] + c[:, 7] + c[:, 8] == 0)):
        check[i] = passes_luhn(_digits("".join(flat[first[i]:last[i]])))
    quad = only & (c[:, 4] == 3) & (c[:, 10] == 4) & (last - first == 7)
    for i in np.flatnonzero(quad):
        quad[i] = all(len(t) < 4 and int(t) < 256 for t in flat[first[i]:last[i]:2])
    features = np.stack([
        np.ones(len(first)), c[:, 3] == 1, (c[:, 3] == 1) & (c[:, 4] > 0) & (c[:, 2] == 0), kind[first] == 5, only, quad, check, c[:, 2] > 0,
        (digits >= 10) & (digits <= 15), (digits >= 14) & (digits <= 19), digits > 19, digits < 10, np.isin(before, (0, 1, 4, 5, 6)),
        np.isin(after, (0, 1)), (after == 4) | (after == 6), c[:, 9] > 0, (kind[first] == 5) & only & (digits >= 10) & (digits <= 15),
        (last - first) / MAX_TOKENS], axis=1).astype(float)
    ends = np.cumsum(size)
    starts = np.concatenate([[0], np.cumsum([len(p) for p in passages])[:-1]]).astype(np.int64) if passages else np.zeros(0, np.int64)
    plain = np.stack([np.ones(len(flat)), kind == 1, kind == 3], axis=1).astype(float)
    return Candidates(ends - starts[owner], owner, plain, first, last, features)


def _log_add(a: float, b: float) -> float:
    """log(exp(a) + exp(b)) of two plain numbers."""
    high, low = (a, b) if a > b else (b, a)
    return high + log1p(exp(low - high))


class SpanField:
    """Weights of the random field: per span feature and kind, per plain token, and for spans that touch."""

    def __init__(self, width: int = 18):
        self.spans, self.plain, self.touch = np.zeros((width, len(KINDS))), np.zeros(3), 0.0

    def _arcs(self, c: Candidates) -> tuple[np.ndarray, np.ndarray]:
        """Scores of spans by kind and of plain tokens."""
        return c.features @ self.spans, c.plain @ self.plain

    def decode(self, passages: list[str]) -> list[list[tuple[int, int, str]]]:
        """Best segmentation of each passage: start, end and kind of its spans."""
        c = list_candidates(passages)
        result: list[list[tuple[int, int, str]]] = [[] for _ in passages]
        if not len(c.first):
            return result
        spans, plain = self._arcs(c)
        best, kind = spans.max(axis=1).tolist(), spans.argmax(axis=1).tolist()
        first = c.first.tolist()
        by_end: dict[int, list[int]] = {}
        for i, end in enumerate(c.last.tolist()):
            by_end.setdefault(end, []).append(i)
        edges = np.searchsorted(c.passage, np.arange(len(passages) + 1)).tolist()
        for p in sorted(set(c.passage[c.first].tolist())):
            low, high = edges[p], edges[p + 1]
            # best score up to each token, by whether a span ends there; and how it came about
            free, ended, came = {low: 0.0}, {low: -1e300}, {}
            for at in range(low + 1, high + 1):
                free[at] = max(free[at - 1], ended[at - 1]) + float(plain[at - 1])
                ended[at] = -1e300
                for i in by_end.get(at, ()):
                    score = best[i] + max(free[first[i]], ended[first[i]] + self.touch)
                    if score > ended[at]:
                        ended[at], came[at] = score, i
            at, in_span = high, ended[high] > free[high]
            while at > low:
                if in_span:
                    i = came[at]
                    at = first[i]
                    begin = int(c.ends[at - 1]) if at > low else 0
                    result[p].append((begin, int(c.ends[c.last[i] - 1]), KINDS[kind[i]]))
                    in_span = ended[at] + self.touch > free[at]
                else:
                    at -= 1
                    in_span = ended[at] > free[at]
            result[p].reverse()
        return result

    def gradient(self, c: Candidates, gold: dict[tuple[int, int], int]) -> tuple[float, np.ndarray, np.ndarray, float]:
        """Log-likelihood of the ``gold`` spans (tokens to kind) and its gradient, by forward and backward sums."""
        spans, plain = self._arcs(c)
        n, low, tokens = len(c.ends), -1e300, plain.tolist()
        arcs: list[list[int]] = [[] for _ in range(n + 1)]
        for i, end in enumerate(c.last.tolist()):
            arcs[end].append(i)
        peak = spans.max(axis=1, initial=low)
        total = (peak + np.log(np.exp(spans - peak[:, None]).sum(axis=1))).tolist()
        first, last = c.first.tolist(), c.last.tolist()
        free, ended = [0.0] + [low] * n, [low] * (n + 1)
        for at in range(1, n + 1):
            free[at] = _log_add(free[at - 1], ended[at - 1]) + tokens[at - 1]
            for i in arcs[at]:
                ended[at] = _log_add(ended[at], total[i] + _log_add(free[first[i]], ended[first[i]] + self.touch))
        # scores from a token to the end, by whether a span has just ended there
        after_free, after_span = [low] * n + [0.0], [low] * n + [0.0]
        for at in range(n, 0, -1):
            step = tokens[at - 1] + after_free[at]
            after_free[at - 1] = _log_add(after_free[at - 1], step)
            after_span[at - 1] = _log_add(after_span[at - 1], step)
            for i in arcs[at]:
                step = total[i] + after_span[at]
                after_free[first[i]] = _log_add(after_free[first[i]], step)
                after_span[first[i]] = _log_add(after_span[first[i]], step + self.touch)
        whole = _log_add(free[n], ended[n])
        d_spans, touch = np.zeros_like(self.spans), 0.0
        token = np.exp(np.logaddexp(free[:-1], ended[:-1]) + plain + after_free[1:] - whole)
        ahead, begins = np.array(total) + np.array(after_span)[c.last] - whole, c.first
        touching = np.exp(np.array(ended)[begins] + self.touch + ahead)
        share = np.exp(np.array(free)[begins] + ahead) + touching
        d_spans -= c.features.T @ (share[:, None] * np.exp(spans - np.array(total)[:, None]))
        touch -= float(touching.sum())
        score, covered, ends = 0.0, np.zeros(n, dtype=bool), {e for _, e in gold}
        for i in range(len(first)):
            k = gold.get((first[i], last[i]))
            if k is not None:
                d_spans[:, k] += c.features[i]
                score += spans[i, k]
                covered[first[i]:last[i]] = True
                if first[i] in ends:
                    touch, score = touch + 1, score + self.touch
        return score + plain[~covered].sum() - whole, d_spans, ((~covered) - token) @ c.plain, touch

    def fit(self, passages: list[str], steps: int = STEPS) -> SpanField:
        """Learn from what the patterns find in the passages; overlapping findings are left out."""
        examples = []
        for passage in passages:
            c = list_candidates([passage])
            tokens = {(int(c.ends[a - 1]) if a else 0, int(c.ends[b - 1])): (a, b) for a, b in zip(c.first.tolist(), c.last.tolist(), strict=True)}
            found = find_patterns(passage)
            apart = all(a[1] <= b[0] for a, b in zip(found, found[1:]))
            if len(c.first) and apart and all((s, e) in tokens for s, e, _ in found):
                examples.append((c, {tokens[s, e]: KINDS.index(k) for s, e, k in found}))
        # step sizes shrink per weight with the gradients seen so far
        seen = [np.full_like(self.spans, 1e-6), np.full(3, 1e-6), 1e-6]
        for _ in range(steps if examples else 0):
            sums = [-0.01 * self.spans, -0.01 * self.plain, -0.01 * self.touch]
            for c, gold in examples:
                sums = [a + b for a, b in zip(sums, self.gradient(c, gold)[1:], strict=True)]
            seen = [s + g * g for s, g in zip(seen, sums, strict=True)]
            self.spans, self.plain, self.touch = (w + g / np.sqrt(s) for w, g, s in
                                                  zip((self.spans, self.plain, self.touch), sums, seen, strict=True))
        return self


def train_field(documents: DataFrame, limit: int = TRAINING_SHAPES, text: str = "text") -> SpanField:
    """Fit the field on one example of each of the ``limit`` commonest passage shapes of all texts."""
    def make():
        def passages(texts):
            found = [[t[s:e] for s, e in find_passages(t) if e - s <= 120] for t in texts]
            return [[[{"shape": shape(p), "passage": p} for p in own] for own in found]]
        return passages

    kind = pa.list_(pa.struct([("shape", pa.string()), ("passage", pa.string())]))
    listed = map_texts(documents.select(text), make, [("_p", "array<struct<shape:string,passage:string>>", kind)], text)
    common = (listed.select(F.inline("_p")).groupBy("shape").agg(F.count("*").alias("n"), F.min("passage").alias("passage"))
              .orderBy(F.desc("n"), "shape").limit(limit))
    return SpanField().fit([r["passage"] for r in common.collect()])


def find_all(texts: list[str], field: SpanField) -> list[list[tuple[int, int, str]]]:
    """Pattern findings of each text, and the field's spans that overlap none of them."""
    places = [(i, s, e) for i, t in enumerate(texts) for s, e in find_passages(t)]
    results = [find_patterns(t) for t in texts]
    extra: list[list[tuple[int, int, str]]] = [[] for _ in texts]
    for (i, s, _), spans in zip(places, field.decode([texts[i][s:e] for i, s, e in places]), strict=True):
        extra[i] += [(s + a, s + b, k) for a, b, k in spans]
    for i, spans in enumerate(extra):
        base = results[i]
        taken, at = [], 0
        for a, b, k in spans:
            while at < len(base) and base[at][1] <= a:
                at += 1
            if not any(s < b and a < e for s, e, _ in base[at:at + 8]):
                taken.append((a, b, k))
        results[i] = sorted(base + taken, key=lambda s: (s[0], KINDS.index(s[2])))
    return results


def find_personal_data(documents: DataFrame, field: SpanField, text: str = "text") -> DataFrame:
    """Add ``base_spans`` (patterns) and ``spans`` (all) to each row: start, end and kind, in characters.

    A null text counts as empty.  Repeated rows are searched each; existing columns of
    these names are replaced.
    """
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))

    def make():
        def search(texts):
            def rows(found):
                return [[{"start": s, "end": e, "kind": k} for s, e, k in own] for own in found]
            return rows(find_patterns(t) for t in texts), rows(find_all(texts, field))
        return search

    ddl = "array<struct<start:int,end:int,kind:string>>"
    return map_texts(documents, make, [("base_spans", ddl, kind), ("spans", ddl, kind)], text)


def mask(text: str, spans: list[tuple[int, int, str]]) -> str:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    parts, done = [], 0
    for start, end, kind in spans:
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def mask_personal_data(documents: DataFrame, field: SpanField, text: str = "text") -> DataFrame:
    """The same rows with personal data masked in ``text``; a null text stays null."""
    def make():
        return lambda texts: [[mask(t, spans) for t, spans in zip(texts, find_all(texts, field), strict=True)]]

    masked = map_texts(documents, make, [("_masked", "string", pa.string())], text)
    return masked.withColumn(text, F.when(F.col(text).isNotNull(), F.col("_masked"))).select(*documents.columns)


def run_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_personal_data(documents, train_field(documents))
    return found.select("doc_id", *[count_kind("base_spans", k).alias(f"n_{k}") for k in KINDS],
                        F.sha2(span_text("base_spans"), 256).alias("base_sha256"), span_text("spans").alias("spans"))
