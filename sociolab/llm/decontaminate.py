"""Find passages of benchmark items in training documents with a generalised suffix automaton.

The automaton holds every word sequence that occurs in any item.  Streaming a
document's words through it tracks the longest item passage that ends at each
word, in time that does not depend on the number of items.  A match of ``window``
words marks those words; an item with fewer words must match whole.

Only stretches whose neighbouring words also stand next to each other in some item
are streamed: outside them no match of two words exists.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sociolab.llm.texts import map_texts, read_table

WINDOW = 13
# A document is contaminated if at least one in so many of its words is part of a match.
COVERAGE = 20
# Benchmark text held by one automaton; a larger benchmark is searched in several passes.
BLOCK_BYTES = 16_000_000

# Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if chr(c).isalnum() or c > 127 else 32 for c in range(256))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def split_words(text: str) -> list[bytes]:
    return text.encode().translate(_FOLD).split()


class SuffixAutomaton:
    """All passages of the items, and which items have each window."""

    def __init__(self, items: Iterable[tuple[str, str]], window: int = WINDOW):
        self.window, self.ids = window, {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        sequences = [(name, [self.ids.setdefault(w, len(self.ids)) for w in split_words(text)]) for name, text in items]
        sequences = [(name, words) for name, words in sequences if words]
        ends = []
        for _, words in sequences:
            state = 0
            for word in words:
                state = self._extend(state, word)
            ends.append(state)
        self.shortest = min([window, *(len(words) for _, words in sequences)])
        pairs = {a * len(self.ids) + b for _, words in sequences for a, b in zip(words, words[1:])}
        self.pairs = np.array(sorted(pairs), dtype=np.int64)
        # states of whole windows, and of short items, with the items they stand for
        self.items: dict[int, set[str]] = {}
        for (name, words), end in zip(sequences, ends, strict=True):
            if len(words) < window:
                self.items.setdefault(end, set()).add(name)
            else:
                for _, state in self._windows(words):
                    self.items.setdefault(state, set()).add(name)
        short = {end for (_, words), end in zip(sequences, ends, strict=True) if len(words) < window}
        # the longest short item that ends wherever a state's passages end
        self.short_end = [-1] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.short_end[state] = state if state in short else self.short_end[self.link[state]]

    def _extend(self, last: int, word: int) -> int:
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._clone(last, word, known)
        state = len(self.next)
        self.next.append({})
        self.length.append(self.length[last] + 1)
        self.link.append(0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last >= 0:
            known = self.next[last][word]
            self.link[state] = known if self.length[known] == self.length[last] + 1 else self._clone(last, word, known)
        return state

    def _clone(self, last: int, word: int, known: int) -> int:
        copy = len(self.next)
        self.next.append(dict(self.next[known]))
        self.length.append(self.length[last] + 1)
        self.link.append(self.link[known])
        self.link[known] = copy
        while last >= 0 and self.next[last].get(word) == known:
            self.next[last][word] = copy
            last = self.link[last]
        return copy

    def _stream(self, words: Iterable[int]) -> Iterator[tuple[int, int, int]]:
        """Place, state and length of the longest item passage that ends at each word."""
        state, size = 0, 0
        for place, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                size = self.length[state]
            if word in self.next[state]:
                state, size = self.next[state][word], size + 1
            yield place, state, size

    def _windows(self, words: Iterable[int]) -> Iterator[tuple[int, int]]:
        for place, state, size in self._stream(words):
            if size >= self.window:
                while self.length[self.link[state]] >= self.window:
                    state = self.link[state]
                yield place, state

    def matches(self, words: list[int]) -> Iterator[tuple[int, int, int]]:
        """``(start, end, state)`` of every window and every whole short item among the words."""
        for place, state, size in self._stream(words):
            short = self.short_end[state] if size == self.length[state] else self.short_end[self.link[state]]
            if size >= self.window:
                while self.length[self.link[state]] >= self.window:
                    state = self.link[state]
                yield place - self.window + 1, place + 1, state
            while short > 0:
                yield place - self.length[short] + 1, place + 1, short
                short = self.short_end[self.link[short]]

    def search(self, texts: list[str]) -> list[tuple[int, list[tuple[int, int]], set[str]]]:
        """Per text: its number of words, the stretches of hit words, and the items found."""
        split = [split_words(t) for t in texts]
        ids = np.fromiter((self.ids.get(w, -1) for words in split for w in (*words, b"")), dtype=np.int64)
        starts = np.cumsum([0, *(len(words) + 1 for words in split)])
        result = [(len(words), [], set()) for words in split]
        if not len(self.pairs) and self.shortest > 1 or not self.ids:
            return result
        codes = ids[:-1] * len(self.ids) + ids[1:]
        known = np.zeros(len(codes), dtype=bool)
        if len(self.pairs):
            at = np.minimum(np.searchsorted(self.pairs, codes), len(self.pairs) - 1)
            known = (self.pairs[at] == codes) & (ids[:-1] >= 0) & (ids[1:] >= 0)
        joined = np.concatenate([[False], known])  # whether a word continues the one before it
        first = np.flatnonzero((ids >= 0) & ~joined)
        last = np.flatnonzero((ids >= 0) & ~np.concatenate([joined[1:], [False]])) + 1
        long = last - first >= self.shortest
        for a, b in zip(first[long].tolist(), last[long].tolist(), strict=True):
            spans: list[list[int]] = []
            found: set[int] = set()
            for start, end, state in self.matches(ids[a:b].tolist()):
                found.add(state)
                while spans and start <= spans[-1][1]:
                    start = min(start, spans.pop()[0])
                spans.append([start, end])
            if spans:
                text = int(np.searchsorted(starts, a, side="right")) - 1
                result[text][1].extend((a + s - int(starts[text]), a + e - int(starts[text])) for s, e in spans)
                for state in found:
                    result[text][2].update(self.items[state])
        return result


_latest: dict[str, SuffixAutomaton] = {}


def built_automaton(name: str, items: Broadcast, window: int) -> SuffixAutomaton:
    """The automaton of a block of items, built once per worker process; only the latest is kept."""
    if name not in _latest:
        _latest.clear()
        _latest[name] = SuffixAutomaton(items.value, window)
    return _latest[name]


def _blocks(benchmark: DataFrame, item: str, text: str, limit: int) -> Iterator[list[tuple[str, str]]]:
    """The items in blocks of bounded size; the whole benchmark is never held at once."""
    block, size = [], 0
    for row in benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("")), F.coalesce(text, F.lit(""))).toLocalIterator():
        if block and size + len(row[1]) > limit:
            yield block
            block, size = [], 0
        block.append((row[0], row[1]))
        size += len(row[1])
    yield block


def find_contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, coverage: int = COVERAGE,
                       text: str = "text", item: str = "item_id", item_text: str = "text",
                       block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add what of each text also stands in the benchmark.

    ``n_words``; ``hit_spans``, the stretches of hit words (first, end); ``items``, the
    sorted ids of the items with a match; ``n_hit``; and ``contaminated``: at least one
    hit, and at least one word in ``coverage`` hit.  Null texts have no words, items
    without words match nothing, an item without an id counts as "".  Repeated rows are
    judged each; existing columns of these names are replaced.
    """
    spans, items = "array<struct<start:int,end:int>>", "array<string>"
    spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    names = []
    marked = documents
    for i, block in enumerate(_blocks(benchmark, item, item_text, block_bytes)):
        shared = documents.sparkSession.sparkContext.broadcast(block)

        def make(shared=shared, name=uuid.uuid4().hex):
            automaton = built_automaton(name, shared, window)

            def search(texts):
                found = automaton.search(texts)
                return ([n for n, _, _ in found], [[{"start": s, "end": e} for s, e in spans] for _, spans, _ in found],
                        [sorted(items) for _, _, items in found])
            return search

        names.append((f"_spans{i}", f"_items{i}"))
        marked = map_texts(marked, make, [("n_words", "long", pa.int64()), (f"_spans{i}", spans, spans_type),
                                          (f"_items{i}", items, pa.list_(pa.string()))], text)
    # stretches of several automata may overlap: walk them in order and count each word once
    merged = F.array_sort(F.flatten(F.array(*[s for s, _ in names])))
    folded = F.aggregate(merged, F.lit(None).cast(f"struct<done:{spans},start:int,end:int>"), lambda acc, s: F.when(
        acc.isNull(), F.struct(F.array().cast(spans).alias("done"), s["start"].alias("start"), s["end"].alias("end"))).when(
        s["start"] <= acc["end"], F.struct(acc["done"].alias("done"), acc["start"].alias("start"), F.greatest(acc["end"], s["end"]).alias("end"))
    ).otherwise(F.struct(F.concat(acc["done"], F.array(F.struct(acc["start"].alias("start"), acc["end"].alias("end")))).alias("done"),
                         s["start"].alias("start"), s["end"].alias("end"))),
        lambda acc: F.when(acc.isNull(), F.array().cast(spans)).otherwise(
            F.concat(acc["done"], F.array(F.struct(acc["start"].alias("start"), acc["end"].alias("end"))))))
    marked = marked.withColumns({
        "hit_spans": F.col(names[0][0]) if len(names) == 1 else folded,
        "items": F.array_sort(F.array_distinct(F.flatten(F.array(*[i for _, i in names]))))})
    marked = marked.withColumn("n_hit", F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]))
    return marked.withColumn("contaminated", (F.col("n_hit") > 0) & (coverage * F.col("n_hit") >= F.col("n_words"))).drop(
        *[n for pair in names for n in pair])


def cut_words(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the characters from the first to the last word of each stretch."""
    places = [m.span() for m in _WORD.finditer(text)]
    edges = [0, *(x for a, b in spans for x in (places[a][0], places[b - 1][1])), len(text)]
    return "".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Only the documents that are not contaminated, unchanged."""
    marked = find_contamination(documents.withColumn("_row", F.struct(*documents.columns)).select(
        "_row", F.col(options.get("text", "text"))), benchmark, **options)
    return marked.where(~F.col("contaminated")).select("_row.*")


def remove_contamination(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the contaminated documents and cut what else stands in the benchmark out of the others."""
    text = options.get("text", "text")
    marked = find_contamination(documents.withColumn("_row", F.struct(*documents.columns)).select("_row", F.col(text)), benchmark, **options)
    # only texts with a hit travel to Python
    cut = F.udf(lambda value, spans: None if value is None else cut_words(value, spans), "string")
    left = F.coalesce(cut(F.when(F.col("n_hit") > 0, F.col(text)), "hit_spans"), F.col(text))
    return marked.where(~F.col("contaminated")).select("_row.*", left.alias("_left")).withColumn(text, F.col("_left")).drop("_left")


def run_benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of which benchmark items, and how much of them."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_contamination(documents, read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
