"""Remove every passage that also stands somewhere else, exactly and byte by byte.

A byte goes if it lies in a string of ``length`` bytes that starts at a second place
as well, in the same or another text.  To compare only strings that can be equal,
each window of ``length`` bytes is filed under the smallest hash among its short
grams: equal windows have equal smallest grams.  Consecutive windows with the same
smallest gram form a run, about one per 200 bytes of text, and only these runs are
shuffled.  A run seen twice in full needs no further look.  For grams shared by
different runs, the bytes around them are fetched, and the suffixes that start in
them are merge-sorted, with comparisons by prefix hashes and binary search;
neighbours that agree in ``length`` bytes are repeats, once their bytes are compared.
A gram around which very many different texts stand, such as the edge of a common
passage, would not fit in one task: its windows are counted by a 128-bit hash.
"""

from __future__ import annotations

import hashlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sociolab.llm.suffixes import HashedText
from sociolab.llm.texts import blocks, complete_groups, map_texts, read_table, store

LENGTH = 400
GRAM = 32
SEGMENT = 1 << 20
# Different runs of one gram that one task sorts; the windows of more frequent grams are counted by Spark instead.
RUNS_PER_TASK = 4_000
# Odd multipliers of the polynomial hashes.
BASE = 0x9E3779B97F4A7C15
SECOND_BASE = 0xC2B2AE3D27D4EB4F


def window_hashes(data: np.ndarray, length: int, base: int = BASE) -> np.ndarray:
    """Polynomial hash, modulo 2**64, of each window of ``length`` bytes, from hashes of doubled length."""
    count = len(data) - length + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    power = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    power ^= power >> np.uint64(32)
    result, done, size = np.zeros(count, dtype=np.uint64), 0, 1
    while True:
        if length & size:
            result = result * np.uint64(pow(base, size, 2**64)) + power[done:done + count]
            done += size
        if done == length:
            return result
        power = power[:-size] * np.uint64(pow(base, size, 2**64)) + power[size:]
        size *= 2


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each window of ``width`` values, from running minima within blocks of that width."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[:len(values)] = values
    grid = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(grid, axis=1).ravel()
    return np.minimum(ahead[:count], behind[width - 1:width - 1 + count])


def find_runs(data: np.ndarray, ends: np.ndarray, length: int = LENGTH, gram: int = GRAM) -> tuple[np.ndarray, ...]:
    """Runs of windows with the same smallest gram, over texts that lie one after another in ``data``.

    ``ends`` has each text's end.  Returns the first and last window start, the
    gram's hash, and whether the gram occurs more than once in the run, as it does
    in periodic text.
    """
    found = []
    for low in range(0, max(len(data) - length + 1, 0), SEGMENT):
        part = data[low:low + SEGMENT + length - 1]
        hashes = window_hashes(part, gram)
        hashes ^= hashes >> np.uint64(29)
        hashes *= np.uint64(0xBF58476D1CE4E5B9)
        places = np.arange(len(hashes), dtype=np.uint64)
        # high bits order by hash, low bits give the place; the leftmost of equal grams wins
        place = (_smallest(hashes & ~np.uint64(0x1FFFFF) | places, length - gram + 1) & np.uint64(0x1FFFFF)).astype(np.int64)
        starts = np.arange(low, low + len(place))
        inside = ends[np.searchsorted(ends, starts, side="right")] - starts >= length
        smallest = np.where(inside, hashes[place], 0)
        new = np.concatenate([[True], (smallest[1:] != smallest[:-1]) | (inside[1:] != inside[:-1])])
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(place)) - 1
        real = inside[first]
        first, last = first[real], last[real]
        found.append((first + low, last + low, smallest[first].view(np.int64), place[first] != place[last]))
    if not found:
        return np.zeros(0, int), np.zeros(0, int), np.zeros(0, np.int64), np.zeros(0, bool)
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def list_runs(texts: DataFrame, length: int, text: str) -> DataFrame:
    """One row per run: ``gram``, ``first`` and ``last`` window start in the text, ``own`` repeats, hash of its bytes."""
    kind = pa.struct([("first", pa.int64()), ("last", pa.int64()), ("gram", pa.int64()), ("own", pa.bool_()), ("bytes", pa.int64())])

    def make():
        def runs(values):
            offsets, parts = [0], []
            for block in blocks(values, 200_000):
                encoded = [v.encode() for v in block]
                whole = b"".join(encoded)
                ends = np.cumsum([len(e) for e in encoded])
                first, last, gram, own = find_runs(np.frombuffer(whole, dtype=np.uint8), ends, length)
                inner = np.searchsorted(ends, first, side="right")
                bytes_ = np.array([xxhash.xxh3_64_intdigest(whole[a:b]) for a, b in
                                   zip(first.tolist(), (last + length).tolist(), strict=True)], dtype=np.uint64)
                begin = np.concatenate([[0], ends])[inner]
                parts.append(pa.StructArray.from_arrays(
                    [pa.array(first - begin), pa.array(last - begin), pa.array(gram), pa.array(own), pa.array(bytes_.view(np.int64))],
                    fields=list(kind)))
                offsets += (offsets[-1] + np.cumsum(np.bincount(inner, minlength=len(block)))).tolist()
            return [pa.ListArray.from_arrays(pa.array(offsets, type=pa.int32()), pa.concat_arrays(parts))]
        return runs

    field = ("_runs", "array<struct<first:long,last:long,gram:long,own:boolean,bytes:long>>", pa.list_(kind))
    return map_texts(texts, make, [field], text).select("digest", F.inline("_runs"))


def _windows(table: pa.Table, length: int) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Contents of runs one after another, where each begins, and run and place of every window."""
    texts = table.column("content").to_pylist()
    sizes = np.array([len(t) for t in texts])
    begin = np.cumsum(sizes) - sizes
    counts = sizes - length + 1
    owner = np.repeat(np.arange(len(texts)), counts)
    starts = np.arange(len(owner)) + np.repeat(begin - np.cumsum(counts) + counts, counts)
    return b"".join(texts), begin, owner, starts


def _stretches(table: pa.Table, length: int):
    """Per run of complete grams: the stretches of its windows that stand at a second place."""
    gram = table.column("gram").to_numpy()
    whole, begin, owner, starts = _windows(table, length)
    found, base = None, BASE
    while found is None:  # another base after a collision
        hashed = HashedText(whole, length, base)
        # equal windows have the same smallest gram and begin alike
        bucket = hashed.hash(starts, GRAM) ^ gram[owner].view(np.uint64)
        found, base = hashed.repeats(starts, bucket), base + 2
    if len(found):
        owner = np.searchsorted(begin, found, side="right") - 1
        new = np.append(True, (np.diff(owner) != 0) | (np.diff(found) != 1))
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(owner)) - 1
        rows = owner[first]
        yield pa.RecordBatch.from_arrays(
            [pa.array(gram[rows]), table.column("bytes").combine_chunks().take(pa.array(rows)), pa.array(found[first] - begin[rows]),
             pa.array(found[last] - begin[rows])], names=["gram", "bytes", "from", "to"])


def _hash_windows(table: pa.Table, length: int) -> pa.RecordBatch:
    """One row per window of the runs, with two independent hashes of its bytes."""
    whole, begin, owner, starts = _windows(table, length)
    data = np.frombuffer(whole, dtype=np.uint8)
    hashes = [pa.array(window_hashes(data, length, base)[starts].view(np.int64)) for base in (BASE, SECOND_BASE)]
    keys = [table.column(c).combine_chunks().take(pa.array(owner)) for c in ("gram", "bytes")]
    return pa.RecordBatch.from_arrays([*keys, pa.array(starts - begin[owner]), *hashes], names=["gram", "bytes", "from", "h1", "h2"])


def repeated_spans(texts: DataFrame, length: int = LENGTH, text: str = "text",
                   runs_per_task: int = RUNS_PER_TASK) -> DataFrame:
    """``digest`` and ``spans`` (start, end in bytes, may overlap) of the texts with repeated strings.

    ``texts`` has one row per document with the ``digest`` of its content.
    """
    every = store(list_runs(texts, length, text))
    # most grams occur once: only runs of the others go on
    repeated = every.groupBy("gram").agg(F.count("*").alias("_n"), F.max("own").alias("_own")).where("_n > 1 or _own").select("gram")
    runs = store(every.join(repeated, "gram", "left_semi"))
    seen = runs.groupBy("gram", "bytes").agg(
        F.count("*").alias("times"), F.max("own").alias("own"), F.min(F.struct("digest", "first", "last")).alias("at"))
    grams = (seen.groupBy("gram").agg(F.count("*").alias("runs"), F.max("own").alias("own"))
             .where("runs > 1 or own").select("gram", (F.col("runs") > runs_per_task).alias("frequent")))
    wanted = store(seen.join(grams, "gram").select("at.digest", "frequent", F.struct("gram", "bytes", "at.first", "at.last").alias("run")))
    whole_texts = texts.groupBy("digest").agg(F.first(text).alias("_text"))

    def contents(runs: DataFrame) -> DataFrame:
        listed = runs.groupBy("digest").agg(F.collect_list("run").alias("_wanted"))
        return whole_texts.join(listed, "digest").select(F.inline(F.expr(
            f"transform(_wanted, w -> struct(w.gram, w.bytes, substring(cast(_text as binary), "
            f"cast(w.first + 1 as int), cast(w.last - w.first + {length} as int)) as content))")))

    def compare(batches):
        for table in complete_groups(batches, ["gram"], rows=2_000):
            yield from _stretches(table, length)

    def spread(batches):
        for batch in batches:
            for begin in range(0, batch.num_rows, 1_000):
                yield _hash_windows(pa.Table.from_batches([batch.slice(begin, 1_000)]), length)

    partial = (contents(wanted.where("not frequent")).repartition("gram").sortWithinPartitions("gram")
               .mapInArrow(compare, "gram long, bytes long, from long, to long"))
    # part of the same plan, so that the texts are shuffled once for all branches
    windows = contents(wanted.where("frequent")).mapInArrow(spread, "gram long, bytes long, from long, h1 long, h2 long")
    common = windows.groupBy("h1", "h2").agg(F.count("*").alias("_n")).where("_n > 1").select("h1", "h2")
    partial = partial.unionByName(windows.join(common, ["h1", "h2"]).select("gram", "bytes", "from", F.col("from").alias("to")))
    whole = seen.where("times > 1").select("gram", "bytes", F.lit(0).cast("long").alias("from"),
                                           (F.col("at.last") - F.col("at.first")).alias("to"))
    found = partial.unionByName(whole).groupBy("gram", "bytes").agg(F.collect_list(F.struct("from", "to")).alias("_found"))
    return (runs.join(found, ["gram", "bytes"])
            .select("digest", F.expr(f"transform(_found, f -> struct(first + f.from as start, first + f.to + {length} as end))").alias("_s"))
            .groupBy("digest").agg(F.flatten(F.collect_set("_s")).alias("spans")))


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Union of spans; touching ones become one."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def remove_repeated(documents: DataFrame, length: int = LENGTH, text: str = "text", with_kept: bool = False) -> DataFrame:
    """Add ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256`` (and ``kept``, the bytes left) to each row.

    A null text counts as empty.  Repeated rows and copies lose all of a text of at
    least ``length`` bytes: no first copy is spared.  Text shorter than that stays.
    """
    names = ["digest", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
    plain = documents.drop(*names).withColumn(text, F.coalesce(text, F.lit("")))
    rows = plain.withColumn("digest", F.substring(F.unhex(F.sha2(text, 256)), 1, 16))
    texts = rows.select("digest", text).where(F.octet_length(text) >= length)
    spans = repeated_spans(texts, length, text)

    def cut(batches):
        for batch in batches:
            out = []
            for value, found in zip(batch.column(1), batch.column(2), strict=True):
                data, merged = value.as_py().encode(), merge_spans([(s["start"], s["end"]) for s in found.as_py()])
                edges = [0, *(x for span in merged for x in span), len(data)]
                kept = b"".join(data[a:b] for a, b in list(pairwise(edges))[::2])
                out.append((len(data) - len(kept), len(merged), hashlib.sha256(kept).hexdigest(), kept if with_kept else None))
            columns = list(zip(*out, strict=True)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, type=t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string(), pa.binary()), strict=True))],
                names=["digest", "_removed", "_spans", "_sha", "_kept"])

    # the texts are shuffled once: this exchange is the one that the search for repeats reads
    cuts = (texts.groupBy("digest").agg(F.first(text).alias("_text")).join(spans, "digest").select("digest", "_text", "spans")
            .mapInArrow(cut, "digest binary, _removed long, _spans long, _sha string, _kept binary"))
    rows = rows.withColumns({"n_bytes": F.octet_length(text).cast("long"), "_whole": F.sha2(text, 256)})
    if not with_kept:
        rows = rows.drop(text)
    joined = rows.join(cuts, "digest", "left")
    joined = joined.withColumns({
        "n_removed": F.coalesce("_removed", F.lit(0)), "n_spans": F.coalesce("_spans", F.lit(0)),
        "kept_sha256": F.coalesce("_sha", "_whole")})
    if with_kept:
        joined = joined.withColumn("kept", F.coalesce("_kept", F.col(text).cast("binary")))
    return joined.drop("digest", "_whole", "_removed", "_spans", "_sha", "_kept")


def run_repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document once strings of 400 bytes that stand elsewhere too are gone."""
    return remove_repeated(read_table(spark, data_dir, "documents").select("doc_id", "text"))
