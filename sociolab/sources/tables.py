"""Reading input tables and writing result tables.

Inputs are Parquet (or CSV with a header) under one folder, one file or folder
per table.  Readers select only the columns a job needs so that Parquet scans
prune columns and receive pushed-down filters.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns every raw game-log row carries.
LOG_COLUMNS = ("log_file", "id", "event", "datetime", "data_name", "data_value")


def table_path(data_dir: str, name: str) -> str:
    parquet = os.path.join(data_dir, f"{name}.parquet")
    if "://" in data_dir or os.path.exists(parquet):
        return parquet
    return os.path.join(data_dir, name)


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: Iterable[str] | None = None) -> DataFrame:
    """Read table ``name`` from ``data_dir``; optionally check and keep only ``columns``."""
    df = spark.read.parquet(table_path(data_dir, name))
    if columns is not None:
        columns = list(columns)
        require_columns(df, columns, name)
        df = df.select(*columns)
    return df


def read_csv_table(spark: SparkSession, path: str, schema=None, sep: str = ",") -> DataFrame:
    """Delimited file with a header row; quoted fields may hold the separator."""
    reader = spark.read.option("header", True).option("sep", sep).option("escape", '"').option("multiLine", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def require_columns(df: DataFrame, columns: Iterable[str], what: str = "input") -> None:
    """Fail fast when an input lacks columns a job needs."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required columns: {', '.join(missing)}")


def rule_violations(df: DataFrame, rules: dict) -> dict:
    """Count rows breaking each named rule (a boolean Column that must hold) in one pass."""
    row = df.agg(*[F.count_if(~F.coalesce(rule, F.lit(False))).alias(name) for name, rule in rules.items()]).first()
    return row.asDict()


def require_rules(df: DataFrame, rules: dict, what: str = "input") -> None:
    bad = {k: v for k, v in rule_violations(df, rules).items() if v}
    if bad:
        raise ValueError(f"{what} breaks rules: {bad}")


def write_table(df: DataFrame, path: str, columns: list[str] | None = None,
                order: list[str] | None = None, fmt: str = "parquet",
                partition_by: list[str] | None = None) -> None:
    """Write a result table with a fixed column order and, optionally, sorted rows.

    Sorting uses a range-partitioned global sort, so the written part files are
    in order without funnelling the data through one task.  CSV output writes
    nulls as empty fields.
    """
    if columns is not None:
        df = df.select(*columns)
    if order:
        df = df.orderBy(*[F.col(c).asc_nulls_last() for c in order])
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", True).option("nullValue", "").option("emptyValue", "").csv(path)
    else:
        writer.parquet(path)


def write_and_read(df: DataFrame, path: str, order: list[str] | None = None) -> DataFrame:
    """Write a result table (sorted by ``order``) to a new path and return what was written."""
    write_table(df, path, order=order)
    return df.sparkSession.read.schema(df.schema).parquet(path)
