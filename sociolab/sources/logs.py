"""The game event log: a long key/value table with one row per key of an event.

Rows sharing ``(log_file, id)`` form one event; ``id`` gives replay order within
a file.  A *session* is the file's base name without ``.csv``, and the folder
(``Experiment<g>`` or ``Overflow<g>``) names the game.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sociolab.functions.columns import game_of, game_of_strict, parse_ts, session_of
from sociolab.sources.tables import LOG_COLUMNS, read_table, require_columns


def read_log(spark: SparkSession, data_dir: str, table: str = "game_log") -> DataFrame:
    """Raw log rows with the six required columns checked and selected."""
    return read_table(spark, data_dir, table, LOG_COLUMNS)


def with_session(log: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``session`` and ``game`` derived from ``log_file``."""
    return log.withColumn("session", session_of("log_file")).withColumn(
        "game", game_of_strict("log_file") if strict else game_of("log_file"))


def game_rows(log: DataFrame, games, events=None, keys=None) -> DataFrame:
    """Rows of the given games (and event types and keys), with session and game added.

    Events and keys are compared first, on the raw columns: that reaches the Parquet scan
    and leaves few paths to take apart.
    """
    if events is not None:
        log = log.filter(F.col("event").isin(list(events)))
    if keys is not None:
        log = log.filter(F.col("data_name").isin(list(keys)))
    games = [games] if isinstance(games, int) else list(games)
    # the folder of game 1 ends in "1/"
    log = log.filter(reduce(or_, [F.col("log_file").contains(f"{g}/") for g in games]))
    return with_session(log).filter(F.col("game").isin(games))


def typed_log(log: DataFrame) -> DataFrame:
    """Typed, deduplicated event rows plus the rows whose stamp cannot be read.

    Returns ``(events, quarantine)``.  Exact repeated rows count once.  A
    ``log_file`` outside a game folder fails the job.
    """
    require_columns(log, LOG_COLUMNS, "game log")
    distinct = log.select(*LOG_COLUMNS).distinct()
    parsed = distinct.withColumn("ts", parse_ts("datetime"))
    good = parsed.filter(F.col("ts").isNotNull()).select(
        session_of("log_file").alias("session"),
        game_of_strict("log_file").alias("game"),
        F.col("id").alias("event_id"),
        "event", "ts", "data_name", "data_value")
    bad = parsed.filter(F.col("ts").isNull()).select(*LOG_COLUMNS)
    return good, bad


# Columns of a game server's export, in the order of its header.
EXPORT_SCHEMA = "id string, event string, datetime string, `data name` string, `data value` string"


def read_event_logs(spark: SparkSession, folder: str, pattern: str = "e*[0-9].csv", recursive: bool = True) -> DataFrame:
    """Game-server CSV exports in ``folder`` (one file per session) as one long log table.

    Values keep their text, with separators, quotes, line breaks and outer white space; an
    empty one is null.  (Where a file's own lines end in CR LF, such breaks within values
    become LF.)  Each row carries its file's path relative to ``folder`` as
    ``log_file``, so sessions and games derive from it as for the Parquet log.  Only files
    matching ``pattern`` are read, and a file with another header fails the job.  As values
    may hold line breaks, each file is read by one task.
    """
    raw = (spark.read.schema(EXPORT_SCHEMA).option("header", True).option("enforceSchema", False).option("escape", '"').option("multiLine", True)
           .option("pathGlobFilter", pattern).option("recursiveFileLookup", recursive).csv(folder))
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    # the part of the path that follows the folder, whatever the scheme in front of it
    below = folder.split("://")[-1].removeprefix("file:").rstrip("/") + "/"
    return raw.select(F.substr(path, F.locate(below, path) + len(below)).alias("log_file"), F.col("id").try_cast("long").alias("id"), "event", "datetime",
                      F.nullif("data name", F.lit("")).alias("data_name"), F.nullif("data value", F.lit("")).alias("data_value"))


def import_log_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Events of all session exports in a folder, with session, game and date from names such as ``e1_2017-07-01_000001.csv``.

    Game and date are null where the name has no such number or date.  Repeated rows stay.
    """
    session = F.regexp_replace(F.substring_index("log_file", "/", -1), r"\.csv$", "")
    parts = F.split(session, "_")
    day = F.get(parts, F.lit(1))
    return read_event_logs(spark, folder).select(
        session.alias("session"), F.regexp_replace(parts[0], "^e", "").try_cast("int").alias("game"),
        F.when(day.rlike(r"^\d{4}-\d{2}-\d{2}$"), day.try_cast("date")).alias("exp_date"),
        F.col("id").alias("event_id"), "event", "datetime", "data_name", "data_value")


def arm_of(path="log_file") -> F.Column:
    """Incentive arm named in a path (``control`` or ``treatment``); other paths fail the job."""
    p = F.col(path) if isinstance(path, str) else path
    arm = F.when(p.contains("treatment"), "treatment").when(p.contains("control"), "control")
    return F.when(arm.isNotNull(), arm).otherwise(F.raise_error(F.concat(F.lit("no arm in path: "), F.coalesce(p, F.lit("NULL")))))
