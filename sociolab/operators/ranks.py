"""Global positions, seeded shuffles and short ids without a global window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here a range-partitioned sort gives ordered partitions; each row's position
inside its partition comes from ``monotonically_increasing_id`` and the
partition's start comes from a prefix sum over the per-partition counts, a
table with one row per partition that is broadcast back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sociolab.session import ensure_checkpoint_dir

_ROW_BITS = 33
_ROW_MASK = (1 << _ROW_BITS) - 1


def positions(df: DataFrame, order: list, out: str = "position") -> DataFrame:
    """Add a 0-based, gap-free position in the order of ``order``.

    ``order`` must be a total order (add a unique tie-breaker column).
    """
    ensure_checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    ordered = ordered.withColumn("_part", F.shiftright("_mid", _ROW_BITS)).withColumn(
        "_row", F.col("_mid").bitwiseAND(F.lit(_ROW_MASK)))
    # pin the sorted layout once, so counting and numbering see the same partitions
    ordered = ordered.checkpoint()
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_start"))
    # one row per partition of the sort: small by construction
    joined = ordered.join(F.broadcast(offsets), "_part")
    return joined.withColumn(out, F.coalesce(F.col("_start"), F.lit(0)) + F.col("_row")).drop(
        "_mid", "_part", "_row", "_start")


def positions_within(df: DataFrame, groups: list[str], order: list, out: str = "position") -> DataFrame:
    """0-based gap-free position inside each group, safe when one group holds most rows.

    Positions are global positions over ``groups + order`` minus the group's
    first global position, so no task has to hold a whole group.
    """
    ranked = positions(df, [F.col(g) for g in groups] + list(order), "_global")
    starts = ranked.groupBy(*groups).agg(F.min("_global").alias("_gstart"), F.count(F.lit(1)).alias("_gsize"))
    return ranked.join(starts, groups).withColumn(out, F.col("_global") - F.col("_gstart")).drop("_global", "_gstart")


def seeded_key(seed: int, *cols) -> Column:
    """A reproducible pseudo-random 64-bit key derived from ``seed`` and the given columns."""
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) if isinstance(c, str) else c for c in cols])


_BASE36_SPACE = 36 ** 6


def _affine_params(seed: int) -> tuple[int, int]:
    """Multiplier coprime to 36^6 and an offset, both derived from the seed."""
    x = (int(seed) * 6364136223846793005 + 1442695040888963407) % (1 << 64)
    a = (x >> 11) % _BASE36_SPACE
    a = a - a % 6 + 1  # not divisible by 2 or 3, hence coprime to 36^6
    b = (x >> 3) % _BASE36_SPACE
    return a, b


def short_id(number, seed: int) -> Column:
    """Six characters from 0-9 and A-Z, one-to-one in ``number`` for numbers below 36^6.

    An affine map with a multiplier coprime to 36^6 permutes the id space, so
    different numbers never share an id for the same seed.
    """
    a, b = _affine_params(seed)
    n = F.col(number) if isinstance(number, str) else number
    mixed = F.pmod(n.cast("decimal(38,0)") * F.lit(a) + F.lit(b), F.lit(_BASE36_SPACE)).cast("long")
    return F.lpad(F.upper(F.conv(mixed.cast("string"), 10, 36)), 6, "0")


def cumulative_sums(df: DataFrame, groups: list[str], order: str, cols: list[str], prefix: str = "before_") -> DataFrame:
    """Sums of ``cols`` over the rows of the same group that come strictly earlier in ``order``.

    ``order`` must be unique within a group.  A range-partitioned sort splits
    even a single huge group over many tasks; partition totals (one row per
    partition and group) are prefix-summed by a small window and joined
    back.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*[F.col(g) for g in groups], F.col(order)).withColumn("_part", F.spark_partition_id()).checkpoint()
    totals = ordered.groupBy("_part", *groups).agg(*[F.sum(c).alias(f"_t_{c}") for c in cols])
    w = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", *groups, *[F.sum(f"_t_{c}").over(w).alias(f"_o_{c}") for c in cols])
    inside = Window.partitionBy("_part", *groups).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    out = ordered.join(offsets, ["_part", *groups])
    for c in cols:
        out = out.withColumn(prefix + c, F.coalesce(F.sum(c).over(inside), F.lit(0)) + F.coalesce(F.col(f"_o_{c}"), F.lit(0)))
    return out.drop("_part", *[f"_o_{c}" for c in cols])
