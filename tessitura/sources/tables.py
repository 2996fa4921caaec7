"""Parquet table scans and writes.

Scans are plain ``spark.read.parquet`` so Catalyst pushes filters and column
pruning into the reader; nothing here materialises a table on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def require_columns(df: DataFrame, columns, table: str = "input") -> DataFrame:
    """Fail early, naming the missing columns, before a job does any work."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{table} lacks required columns: {', '.join(missing)}")
    return df


def write_table(df: DataFrame, folder: str, name: str, mode: str = "overwrite",
                fmt: str = "parquet", partition_by=None) -> str:
    """Bulk write (append, or overwrite as truncate-and-reload); returns the path."""
    path = f"{folder.rstrip('/')}/{name}"
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def evolve_schema(df: DataFrame, defaults: dict) -> DataFrame:
    """Add missing columns with default values; existing columns are kept."""
    from pyspark.sql import functions as F

    missing = {k: F.lit(v) for k, v in defaults.items() if k not in df.columns}
    return df.withColumns(missing) if missing else df
