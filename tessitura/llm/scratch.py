"""Intermediate tables that all executors can read, so that a lost executor costs no work."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tessitura.session import checkpoint_dir

#: Spark's setting to delete a query's shuffle files when it ends.
DELETE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """The checkpoint folder of the cluster; a temporary one only for a session on one machine."""
    folder = checkpoint_dir(spark)
    if folder is None:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        folder = tempfile.mkdtemp(prefix="tessitura-")
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


class Scratch:
    """Writes intermediate tables to a folder of its own and deletes those that are used up."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = f"{shared_folder(spark)}/tessitura-{uuid.uuid4().hex}"
        self._tables: list[tuple[DataFrame, str]] = []

    def save(self, table: DataFrame) -> DataFrame:
        """Writes the table and returns it as read back, which cuts its lineage.

        The shuffle files of this step are deleted once it is written, so that the executors' disks never hold those of several steps.
        """
        path, before = f"{self.folder}/{len(self._tables)}", self.spark.conf.get(DELETE_SHUFFLES)
        self.spark.conf.set(DELETE_SHUFFLES, "true")
        try:
            table.write.parquet(path)
        finally:
            self.spark.conf.set(DELETE_SHUFFLES, before)
        saved = self.spark.read.schema(table.schema).parquet(path)
        self._tables.append((saved, path))
        return saved

    def drop(self, saved: DataFrame) -> None:
        """Deletes a table written by this object that no later step reads."""
        jvm = self.spark._jvm
        path = jvm.org.apache.hadoop.fs.Path(next(path for table, path in self._tables if table is saved))
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
