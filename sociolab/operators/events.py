"""Pivoting the long key/value log into one row per event.

A game-log event is spread over several rows, one per key.  Grouping by
``(session, id)`` collapses them; exact repeated rows collapse for free, so no
separate ``distinct`` shuffle is needed.  Conditional aggregates keep the pivot
in Spark's hash aggregate with map-side partial aggregation, and because the
grouping key includes the event id, a session holding a large share of all
rows still spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sociolab.functions.columns import parse_ts


def event_stamp():
    """Aggregate: an event's earliest readable stamp, or any of its stamps if none can be read.

    Rows of one event may differ, as single rows are malformed or skewed.  Readable
    stamps sort as text in order of time.
    """
    readable = F.when(parse_ts("datetime").isNotNull(), F.col("datetime"))
    return F.coalesce(F.min(readable), F.min("datetime")).alias("datetime")


def pivot_events(rows: DataFrame, keys: Iterable[str] = (), rename: dict | None = None,
                 with_ts: bool = False) -> DataFrame:
    """One row per ``(session, id)`` with ``game``, ``event``, ``datetime`` and one column per key.

    ``rows`` must carry ``session``, ``game`` and the raw log columns.  A key
    that the event lacks, or whose value is null, gives a null column.
    """
    rename = rename or {}
    aggs = [F.min("game").alias("game"), F.min("event").alias("event"), event_stamp()]
    for key in keys:
        aggs.append(F.max(F.when(F.col("data_name") == key, F.col("data_value"))).alias(rename.get(key, key)))
    out = rows.groupBy("session", "id").agg(*aggs)
    if with_ts:
        out = out.withColumn("ts", parse_ts("datetime"))
    return out


def event_attrs(rows: DataFrame) -> DataFrame:
    """One row per ``(session, id)`` with all its keys in an ``attrs`` map.

    Null values stay as null map values; repeated rows count once.
    """
    entries = F.array_sort(F.collect_set(F.struct(F.col("data_name"), F.col("data_value"))))
    return rows.groupBy("session", "id").agg(
        F.min("event").alias("event"),
        event_stamp(),
        F.map_from_entries(entries).alias("attrs"),
    )
