"""Loading and auditing the raw game log before analysis.

``log_ingest`` turns the long key/value log into a typed, deduplicated event
table and sets aside rows whose stamp cannot be read.  ``late_row_audit``
counts the log's defects per session.  ``event_view`` pivots chosen event
types into one row per event with all their keys in a map.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sociolab.functions.columns import parse_ts, session_of
from sociolab.operators.events import event_attrs
from sociolab.session import new_output_dir
from sociolab.sources.logs import read_log, typed_log, with_session
from sociolab.sources.tables import LOG_COLUMNS, require_columns

# Events per bucket when computing running maxima in id order.
ID_BUCKET = 4096


def log_ingest(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(events, quarantine)``: typed distinct rows, and raw rows whose stamp does not parse."""
    return typed_log(log)


def write_event_table(events: DataFrame, quarantine: DataFrame, out_dir: str) -> None:
    """Event table partitioned by game, and the quarantined rows beside it."""
    events.write.partitionBy("game").parquet(os.path.join(out_dir, "events"))
    quarantine.write.parquet(os.path.join(out_dir, "quarantine"))


def event_view(log: DataFrame, event_types=None) -> DataFrame:
    """One row per event of the chosen types with its parsed stamp and a key/value map."""
    rows = log
    if event_types is not None:
        rows = rows.filter(F.col("event").isin(list(event_types)))
    rows = rows.withColumn("session", session_of("log_file"))
    ev = event_attrs(rows)
    return ev.select("session", F.col("id").alias("event_id"), "event", parse_ts("datetime").alias("ts"), "attrs")


def running_max_before(events: DataFrame, key: str, order: str, value: str, out: str) -> DataFrame:
    """Maximum of ``value`` over earlier rows (by ``order``) of the same ``key``.

    Computed in buckets of ``ID_BUCKET`` consecutive order values: per-bucket
    maxima are combined by a small window over buckets, and only one bucket's
    rows are ever sorted together, so a huge key does not land in one task.
    """
    b = events.withColumn("_bucket", F.floor(F.col(order) / ID_BUCKET))
    per_bucket = b.groupBy(key, "_bucket").agg(F.max(value).alias("_bmax"))
    earlier = per_bucket.withColumn("_prior", F.max("_bmax").over(
        Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))).drop("_bmax")
    inside = F.max(value).over(Window.partitionBy(key, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1))
    b = b.withColumn("_inside", inside).join(earlier, [key, "_bucket"])
    return b.withColumn(out, F.greatest("_inside", "_prior")).drop("_bucket", "_inside", "_prior")


def late_row_audit(log: DataFrame) -> DataFrame:
    """Per session: raw and repeated rows, bad stamps, null values, late events and the largest id."""
    require_columns(log, LOG_COLUMNS, "game log")
    raw = with_session(log.select(*LOG_COLUMNS))
    counts = raw.groupBy("session").agg(F.count(F.lit(1)).alias("rows"), F.max("id").alias("max_id"))
    distinct = raw.distinct().withColumn("_ts", parse_ts("datetime"))
    d = distinct.groupBy("session").agg(
        F.count(F.lit(1)).alias("_distinct"),
        F.count_if(F.col("_ts").isNull()).alias("bad_stamps"),
        F.count_if(F.col("data_value").isNull()).alias("null_values"))
    ev = distinct.filter(F.col("_ts").isNotNull()).groupBy("session", "id").agg(
        F.min("_ts").alias("_first"), F.max("_ts").alias("_last"))
    ev = running_max_before(ev, "session", "id", "_last", "_before")
    late = ev.groupBy("session").agg(F.count_if(F.col("_first") < F.col("_before")).alias("late_events"))
    out = counts.join(d, "session").join(late, "session", "left")
    return out.select("session", "rows", (F.col("rows") - F.col("_distinct")).alias("repeated"), "bad_stamps",
                      "null_values", F.coalesce("late_events", F.lit(0)).cast("long").alias("late_events"), "max_id")


def run_log_ingest(spark, data_dir, out_dir=None):
    """Write the event table by game and the quarantine beside it; return the events."""
    out_dir = out_dir or new_output_dir(spark, "events")
    events, quarantine = log_ingest(read_log(spark, data_dir))
    write_event_table(events, quarantine, out_dir)
    written = spark.read.schema(events.schema).parquet(os.path.join(out_dir, "events"))
    return written.select(*events.columns)


def run_event_view(spark, data_dir):
    return event_view(read_log(spark, data_dir))


def run_late_row_audit(spark, data_dir):
    return late_row_audit(read_log(spark, data_dir))
