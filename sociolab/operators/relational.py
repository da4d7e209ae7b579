"""General table operations used across the study's jobs.

Small, composable DataFrame helpers: renaming from a dictionary, choosing
columns by pattern, pivots to wide and long form, recoding, reverse coding,
row-wise reductions, stacking with padding, chained outer merges, membership
joins, windows that respect gaps, first/last rows per key, dense indexes,
survey-export header stripping, and split writes.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sociolab.operators.ranks import seeded_key

# Seconds between the SPSS calendar origin (1582-10-14) and the Unix epoch.
SPSS_EPOCH_OFFSET = 12219379200


def rename_columns(df: DataFrame, mapping: dict, prefix: str = "") -> DataFrame:
    """Rename listed columns (unlisted names are kept) and optionally prefix every name."""
    return df.select(*[F.col(f"`{c}`").alias(prefix + mapping.get(c, c)) for c in df.columns])


def select_matching(df: DataFrame, pattern: str | None = None, first: str | None = None,
                    last: str | None = None) -> DataFrame:
    """Columns whose name matches ``pattern``, or the range from ``first`` to ``last``."""
    cols = df.columns
    if pattern is not None:
        chosen = [c for c in cols if re.search(pattern, c)]
    else:
        chosen = cols[cols.index(first): cols.index(last) + 1]
    return df.select(*[F.col(f"`{c}`") for c in chosen])


def pivot_wide(df: DataFrame, keys: list[str], on: str, values: list, agg: str = "count",
               value: str | None = None, prefix: str = "", fill: int | None = 0) -> DataFrame:
    """Count, presence or sum pivot with explicit pivot values and prefixed names."""
    g = df.groupBy(*keys).pivot(on, values)
    if agg == "count":
        out = g.count()
    elif agg == "presence":
        out = g.agg(F.lit(1))
    elif agg == "sum":
        out = g.agg(F.sum(value))
    else:
        raise ValueError("agg must be count, presence or sum")
    out = out.select(*keys, *[F.col(f"`{v}`").alias(f"{prefix}{v}") for v in values])
    return out.fillna(fill, [f"{prefix}{v}" for v in values]) if fill is not None else out


def to_long(df: DataFrame, ids: list[str], values: list[str], name: str = "variable", value: str = "value") -> DataFrame:
    """Melt the ``values`` columns into rows."""
    return df.unpivot(ids, values, name, value)


def recode(df: DataFrame, pattern: str, mapping: dict, cast: str | None = None) -> DataFrame:
    """Map values of every column matching ``pattern``; unmapped values become null."""
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    out = df
    for c in df.columns:
        if re.search(pattern, c):
            mapped = F.try_element_at(lookup, F.col(c))
            out = out.withColumn(c, mapped.cast(cast) if cast else mapped)
    return out


def reverse_code(c, top: int) -> Column:
    """``abs(x - top) + 1``: the reversed answer on a 1..top scale."""
    col = F.col(c) if isinstance(c, str) else c
    return F.abs(col - F.lit(top)) + F.lit(1)


def row_sum(cols: Iterable[str], skip_nulls: bool = False) -> Column:
    parts = [F.coalesce(F.col(c), F.lit(0)) if skip_nulls else F.col(c) for c in cols]
    return reduce(lambda a, b: a + b, parts)


def row_non_null(cols: Iterable[str]) -> Column:
    return reduce(lambda a, b: a + b, [F.col(c).isNotNull().cast("int") for c in cols])


def row_mean(cols: Iterable[str], skip_nulls: bool = False) -> Column:
    cols = list(cols)
    if skip_nulls:
        return F.try_divide(row_sum(cols, True), row_non_null(cols))
    return row_sum(cols) / float(len(cols))


def label(rules: list[tuple[Column, str]], default=None) -> Column:
    """First matching label; a null test gives null, as a rule that cannot be decided."""
    expr = None
    for cond, name in rules:
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise(default) if default is not None else expr


def append(frames: list[DataFrame], tag: str | None = None, names: list[str] | None = None) -> DataFrame:
    """Union by name with missing columns padded; optionally tag each row with its source."""
    if tag:
        frames = [f.withColumn(tag, F.lit(n)) for f, n in zip(frames, names)]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def merge_sources(frames: dict[str, DataFrame], key: list[str], source: str = "source") -> DataFrame:
    """Chained full outer joins on ``key``; ``source`` names the first frame holding the row."""
    out = None
    tags = []
    for name, df in frames.items():
        flag = f"_in_{name}"
        df = df.withColumn(flag, F.lit(name))
        tags.append(flag)
        out = df if out is None else out.join(df, key, "full")
    return out.withColumn(source, F.coalesce(*[F.col(t) for t in tags])).drop(*tags)


def keep_matching(df: DataFrame, other: DataFrame, key: list[str]) -> DataFrame:
    return df.join(other.select(*key), key, "left_semi")


def drop_matching(df: DataFrame, other: DataFrame, key: list[str]) -> DataFrame:
    return df.join(other.select(*key), key, "left_anti")


def flag_matching(df: DataFrame, other: DataFrame, key: list[str], out: str = "listed",
                  yes: int = 1, no: int = 2) -> DataFrame:
    marks = other.select(*key).distinct().withColumn("_hit", F.lit(True))
    return df.join(marks, key, "left").withColumn(out, F.when(F.col("_hit"), yes).otherwise(no)).drop("_hit")


def previous_value(df: DataFrame, keys: list[str], order: str, col: str, out: str) -> DataFrame:
    """Value in exactly ``order - 1``; null after a gap or when that step has several rows."""
    w = Window.partitionBy(*keys).orderBy(order).rangeBetween(-1, -1)
    return df.withColumn(out, F.when(F.count(F.lit(1)).over(w) == 1, F.max(col).over(w)))


def group_size(df: DataFrame, keys: list[str], out: str = "group_size") -> DataFrame:
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))
    return df.join(sizes, keys)


def running_total(df: DataFrame, keys: list[str], order: str, delta: str, start: str | None = None,
                  out: str = "total") -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    base = F.coalesce(F.col(start), F.lit(0)) if start else F.lit(0)
    return df.withColumn(out, base + F.sum(delta).over(w))


def keep_one(df: DataFrame, keys: list[str], order: list[str], which: str = "last", count: str | None = None) -> DataFrame:
    """First or last row per key by the ``order`` columns (which must break ties), optionally with the row count.

    A max or min over a struct keeps this a partial aggregation, so no group
    is sorted or gathered in one task.
    """
    pick = F.max if which == "last" else F.min
    row = F.struct(*[F.col(c) for c in df.columns]).alias("_row")
    best = df.groupBy(*keys).agg(pick(F.struct(*[F.col(o) for o in order], row)).alias("_b"),
                                 F.count(F.lit(1)).alias("_n"))
    out = best.select("_b._row.*", "_n")
    return out.withColumnRenamed("_n", count) if count else out.drop("_n")


def dense_index(df: DataFrame, keys: list[str], col: str, out: str = "index") -> DataFrame:
    """Sorted 1-based rank of ``col`` within ``keys`` (distinct values share a rank)."""
    distinct = df.select(*keys, col).distinct()
    ranked = distinct.withColumn(out, F.dense_rank().over(Window.partitionBy(*keys).orderBy(col)))
    return df.join(ranked, keys + [col])


def sample_rows(df: DataFrame, key: list[str], n: int = 5, seed: int = 1) -> DataFrame:
    """``n`` rows chosen by a seeded hash of the key: reproducible whatever the row order."""
    return df.withColumn("_h", seeded_key(seed, *key)).orderBy("_h", *key).limit(n).drop("_h")


def drop_metadata_rows(df: DataFrame, file_col: str, order: str, columns: list[str] | None = None) -> DataFrame:
    """Drop each export's leading rows up to and including the row whose cells all start with ``{``.

    The marker row is located per file with a ``min`` over the order column;
    files without one keep all their rows except the first (the header copy
    of partial exports).  The positions, one row per file, are sent to all tasks, so that
    the rows of a large file stay spread over them.
    """
    cols = columns or [c for c in df.columns if c not in (file_col, order)]
    is_marker = reduce(lambda a, b: a & b, [F.coalesce(F.col(c).cast("string").startswith("{"), F.lit(False)) for c in cols])
    marks = df.groupBy(file_col).agg(F.min(F.when(is_marker, F.col(order))).alias("_mark"),
                                     F.min(order).alias("_first"))
    j = df.join(F.broadcast(marks), file_col)
    keep = F.when(F.col("_mark").isNotNull(), F.col(order) > F.col("_mark")).otherwise(F.col(order) > F.col("_first"))
    return j.filter(keep).drop("_mark", "_first")


def write_split(df: DataFrame, path: str, by: list[str], fmt: str = "csv") -> None:
    """One output folder per value of ``by`` (for example per arm or per country)."""
    w = df.write.partitionBy(*by)
    (w.option("header", True).csv(path) if fmt == "csv" else w.parquet(path))


def from_spss_seconds(c) -> Column:
    """Seconds since 1582-10-14 to a zone-less timestamp."""
    col = F.col(c) if isinstance(c, str) else c
    return F.timestamp_seconds(col - F.lit(SPSS_EPOCH_OFFSET)).cast("timestamp_ntz")


def elapsed(start, end, unit_seconds: float = 60.0) -> Column:
    """Time between two timestamps in a named unit (seconds per unit)."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("SECOND", s, e) / F.lit(float(unit_seconds))


def split_name(c) -> tuple[Column, Column]:
    """``Last, First`` split into trimmed last and first names."""
    parts = F.split(F.col(c) if isinstance(c, str) else c, ",")
    return F.trim(F.get(parts, 0)), F.trim(F.get(parts, 1))
