"""Pack tokenised documents into as few fixed-length training sequences as possible.

Only the number of documents of each length matters for a packing, so the plan is
made from the length histogram, which has at most ``capacity`` rows however many
documents there are.  Documents above a third of the capacity are matched first:
at most two of them fit in one sequence, and each is paired with the longest one
that still fits.  Shorter documents then go, longest first, to the sequence with
the smallest gap that holds them.  The plan maps runs of equally long documents
to runs of sequences; Spark numbers the documents of each length and looks up
their places.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sociolab.llm.texts import map_texts, read_table
from sociolab.llm.tokens import load_encoder, vocabulary_path
from sociolab.session import ensure_checkpoint_dir

CAPACITY = 2048
END_OF_DOCUMENT = 0
# Documents numbered together by one task: a length that a third of all documents share is split into such blocks.
ROWS_PER_BLOCK = 50_000


def plan_packing(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Place ``histogram[length]`` items of each length into sequences of ``capacity``.

    Returns runs ``(length, first rank, first sequence, items per sequence, offset)``:
    from that rank on, items of the length go to consecutive sequences, so many to
    each, starting at the offset.  Placing a length empties it or uses up a gap, and
    each use at least halves the gap, so the number of runs is bounded by about
    ``capacity * log2(capacity)``, whatever the counts are.
    """
    left = {length: n for length, n in histogram.items() if n > 0}
    if left and (min(left) < 1 or max(left) > capacity):
        raise ValueError("lengths must lie between 1 and the capacity")
    placed = dict.fromkeys(left, 0)
    runs: list[tuple[int, int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = {}  # gap: [(first sequence, sequences)]
    sizes: list[int] = []  # the gaps in use, sorted
    opened = 0

    def place(length, items, sequence, per_sequence, offset):
        runs.append((length, placed[length], sequence, per_sequence, offset))
        placed[length] += items
        left[length] -= items
        if not left[length]:
            del left[length]

    def keep(gap, sequence, count):
        if gap and count:
            if gap not in gaps:
                gaps[gap] = []
                insort(sizes, gap)
            gaps[gap].append((sequence, count))

    large = sorted(length for length in left if 3 * length > capacity)
    while large:
        a = large[-1]
        k = bisect_left(large, capacity - a + 1) - 1  # the longest that fits beside it
        if k >= 0 and large[k] == a and left[a] == 1:
            k -= 1
        b = large[k] if k >= 0 else None
        if b is None:
            n = left[a]
            place(a, n, opened, 1, 0)
            keep(capacity - a, opened, n)
        elif b == a:
            n = left[a] // 2
            place(a, 2 * n, opened, 2, 0)
            keep(capacity - 2 * a, opened, n)
        else:
            n = min(left[a], left[b])
            place(a, n, opened, 1, 0)
            place(b, n, opened, 1, a)
            keep(capacity - a - b, opened, n)
        opened += n
        large = [length for length in large if length in left]

    for length in sorted(left, reverse=True):
        while length in left:
            i = bisect_left(sizes, length)
            if i == len(sizes):
                count = -(-left[length] // (capacity // length))
                keep(capacity, opened, count)
                opened += count
                continue
            gap = sizes[i]
            sequence, count = gaps[gap].pop()
            if not gaps[gap]:
                del gaps[gap], sizes[i]
            per = gap // length
            full = min(count, left[length] // per)
            if full:
                place(length, full * per, sequence, per, capacity - gap)
                keep(gap - per * length, sequence, full)
                keep(gap, sequence + full, count - full)
            else:
                rest = left[length]
                place(length, rest, sequence, rest, capacity - gap)
                keep(gap - rest * length, sequence, 1)
                keep(gap, sequence + 1, count - 1)
    return runs


def cut_documents(documents: DataFrame, vocabulary: str, capacity: int = CAPACITY, text: str = "text",
                  with_ids: bool = False) -> DataFrame:
    """Encode each text, append the end-of-document id and cut what exceeds ``capacity``.

    One row per piece, with the other columns of ``documents`` but the text:
    ``piece``, ``start`` (ids before it), ``length``, ``ids_crc32`` and, if asked
    for, ``ids``.  All pieces of a document but the first have full length.  A null
    or empty text is one piece that holds only the end-of-document id.
    """
    def make():
        encoder = load_encoder(vocabulary)

        def cut(texts):
            pieces = []
            for value in texts:
                ids = np.append(encoder.encode(value), np.uint32(END_OF_DOCUMENT)).astype("<u4")
                first = len(ids) % capacity or capacity
                starts = [0, *range(first, len(ids), capacity)]
                pieces.append([{"piece": i, "start": s, "length": e - s, "ids_crc32": zlib.crc32(ids[s:e].tobytes())}
                               | ({"ids": ids[s:e].astype("i4")} if with_ids else {})
                               for i, (s, e) in enumerate(zip(starts, [*starts[1:], len(ids)], strict=True))])
            return [pieces]
        return cut

    kind = [("piece", "int", pa.int32()), ("start", "long", pa.int64()), ("length", "long", pa.int64()),
            ("ids_crc32", "long", pa.int64())] + [("ids", "array<int>", pa.list_(pa.int32()))] * with_ids
    field = ("_pieces", f"array<struct<{','.join(f'{n}:{ddl}' for n, ddl, _ in kind)}>>",
             pa.list_(pa.struct([(n, k) for n, _, k in kind])))
    kept = documents.drop(*[n for n, _, _ in kind])
    return map_texts(kept, make, [field], text).drop(text).select("*", F.inline("_pieces")).drop("_pieces")


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of at most ``capacity``.

    ``pieces`` must be stored (a table or a checkpoint): it is read several times.
    Equal lengths are numbered block by block, so no task holds all pieces of a
    frequent length.
    """
    blocks = pieces.count() // rows_per_block + 1
    keys = [c for c, kind in pieces.dtypes if not kind.startswith(("map", "array", "variant"))]
    pieces = pieces.withColumn("_block", F.pmod(F.xxhash64(*keys), F.lit(blocks)))
    counts = pieces.groupBy("length", "_block").agg(F.count("*").alias("_n"))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    before = Window.partitionBy("length").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    inside = Window.partitionBy("length", "_block").orderBy(*keys)
    ranked = (pieces.withColumn("_rank", F.row_number().over(inside) - 1)
              .join(counts, ["length", "_block"])
              .withColumn("_rank", F.col("_rank") + F.col("_before")).drop("_block", "_before"))

    runs = np.array(sorted(plan_packing(histogram, capacity)) or np.zeros((0, 5)), dtype=np.int64)
    firsts = runs[:, 0] << 44 | runs[:, 1]

    def locate(batches):
        for batch in batches:
            length, rank = (batch.column(batch.schema.get_field_index(c)).to_numpy() for c in ("length", "_rank"))
            run = runs[np.searchsorted(firsts, length << 44 | rank, side="right") - 1]
            nth = rank - run[:, 1]
            arrays = [c for c, f in zip(batch.columns, batch.schema, strict=True) if f.name != "_rank"]
            yield pa.RecordBatch.from_arrays(
                [*arrays, pa.array(run[:, 2] + nth // run[:, 3]), pa.array(run[:, 4] + nth % run[:, 3] * length)],
                names=[f.name for f in batch.schema if f.name != "_rank"] + ["sequence_id", "offset"])

    schema = ranked.drop("_rank").schema.add("sequence_id", "long").add("offset", "long")
    return ranked.mapInArrow(locate, schema)


def pack_documents(documents: DataFrame, vocabulary: str, capacity: int = CAPACITY, text: str = "text",
                   with_ids: bool = False) -> DataFrame:
    """Cut and pack whole documents; one row per piece with its sequence and place there.

    Repeated rows are packed each.  An empty table gives an empty result.
    Existing columns named like a new one are replaced.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    pieces = cut_documents(documents.drop("sequence_id", "offset"), vocabulary, capacity, text, with_ids)
    return place_pieces(pieces.checkpoint(), capacity)


def run_best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document, packed into sequences of 2,048 tokens."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    packed = pack_documents(documents, vocabulary_path())
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
