"""Session defaults shared by the command line, tests and timing runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "tessitura", extra: dict | None = None) -> SparkSession:
    """A session with adaptive execution on and the UI off.

    ``spark.sql.shuffle.partitions`` should be sized to the data: about one
    partition per 128-256 MB of shuffled data on a cluster.  Adaptive execution
    coalesces small partitions and splits skewed join partitions at run time.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    value = spark.sparkContext.getCheckpointDir()
    if value:
        return value
    return spark.conf.get("spark.checkpoint.dir", None) or None


def output_dir(spark: SparkSession) -> str | None:
    """Where jobs publish the tables they write (``tessitura.output.dir``)."""
    return spark.conf.get("tessitura.output.dir", None) or None


def computed_once(df: DataFrame) -> DataFrame:
    """``df`` read from a copy in the checkpoint folder, for tables used by several jobs; without such a folder, ``df``."""
    return df.checkpoint() if df.sparkSession.sparkContext.getCheckpointDir() else df
