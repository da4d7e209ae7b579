"""Shared helper: apply a function to the whole texts of a table, block by block."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sociolab.session import checkpoint_dir

# Texts handed to a function at once: bounds the arrays a task builds from them.
# A single longer text is still passed whole.
BLOCK_CHARS = 1_500_000


def read_table(spark, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def store(df: DataFrame) -> DataFrame:
    """Write a table to a new folder in the shared checkpoint folder and read it back.

    Unlike ``checkpoint()`` this compresses the columns; use it for large tables that
    are read several times.
    """
    folder = f"{checkpoint_dir(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def blocks(texts: list[str], limit: int = BLOCK_CHARS) -> Iterator[list[str]]:
    """Split a list into runs of texts of at most ``limit`` characters together."""
    block, size = [], 0
    for text in texts:
        if block and size + len(text) > limit:
            yield block
            block, size = [], 0
        block.append(text)
        size += len(text)
    if block:
        yield block


def map_texts(df: DataFrame, make: Callable[[], Callable], fields: list[tuple[str, str, pa.DataType]],
              text: str = "text") -> DataFrame:
    """Append columns computed from each row's whole text.

    ``make()`` runs once per partition and returns a function from a list of
    texts to one list or array of values per field.  A null text is passed as an
    empty one.  The other columns pass through untouched; one that has the name
    of a new column is replaced.
    """
    names = [name for name, _, _ in fields]
    df = df.drop(*[n for n in names if n != text])
    kept = [f for f in df.schema.fields if f.name not in names]
    added = [T.StructField(name, T.StructType.fromDDL(f"x {ddl}")[0].dataType) for name, ddl, _ in fields]

    def run(batches):
        function = make()
        for batch in batches:
            source = batch.column(batch.schema.get_field_index(text))
            done = 0
            while done < batch.num_rows:
                # take rows until the block is full, without decoding the rest yet
                taken, size = [], 0
                while done + len(taken) < batch.num_rows and (not taken or size < BLOCK_CHARS):
                    value = source[done + len(taken)].as_py() or ""
                    taken.append(value)
                    size += len(value)
                part = batch.slice(done, len(taken))
                arrays = [part.column(part.schema.get_field_index(f.name)) for f in kept]
                arrays += [values if isinstance(values, pa.Array) else pa.array(values, type=kind) for values, (_, _, kind) in zip(function(taken), fields, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, names=[f.name for f in kept] + names)
                done += len(taken)

    return df.mapInArrow(run, T.StructType(kept + added))


def complete_groups(batches: Iterable[pa.RecordBatch], keys: list[str], rows: int = 0) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``keys`` so that no group is cut.

    Each table has all rows of its groups, and at least ``rows`` rows unless it is the last.
    """
    waiting: list[pa.RecordBatch] = []
    for batch in (b.slice(i, rows or b.num_rows) for b in batches for i in range(0, b.num_rows, rows or b.num_rows or 1)):
        waiting.append(batch)
        table = pa.Table.from_batches(waiting)
        if table.num_rows <= rows:
            continue
        # the last group may go on in the next batch
        last = None
        for key in keys:
            column = table.column(key)
            differs = pc.not_equal(column, column[-1])
            last = differs if last is None else pc.or_(last, differs)
        others = pc.sum(last).as_py() or 0
        if others:
            yield table.slice(0, others)
            waiting = table.slice(others).combine_chunks().to_batches()
    if waiting:
        yield pa.Table.from_batches(waiting)


def span_text(spans, kinds=None):
    """``kind:start:end`` of each span (of the given kinds), joined by commas."""
    if kinds:
        spans = F.filter(spans, lambda s: s["kind"].isin(list(kinds)))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans, kind: str):
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
