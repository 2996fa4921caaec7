"""Reaction upkeep as a restartable Structured Streaming job.

The reaction log is read with ``readStream``; each micro-batch is validated,
de-duplicated by ``seq`` and applied in ``foreachBatch`` to versioned snapshots
of the reaction state, favourite counters, liked playlists and favourite lists.
A batch writes its snapshots under ``v=<batch id>`` and then a commit marker;
a batch whose marker exists is skipped, so a restart after a stop resumes from
Spark's checkpoint without losing or double-applying events.  Reaction state
never expires, so there is no watermark.  An event whose seq is not above the
last one applied to its (user, target) does not change flags and is routed to
the rejects of the order-sensitive updates.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tessitura.catalog import Catalog
from tessitura.plans import reactions as R
from tessitura.session import checkpoint_dir, output_dir
from tessitura.sources.tables import table_path

STATE_KEYS = ["user_id", "target_type", "target_id"]


def _latest(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    try:
        versions = spark.read.parquet(f"{root}/commits").select(F.max("batch_id")).first()[0]
    except AnalysisException:
        return None
    if versions is None:
        return None
    try:
        return spark.read.parquet(f"{root}/{name}/v={versions}")
    except AnalysisException:
        return None


def _committed(spark: SparkSession, root: str, batch_id: int) -> bool:
    try:
        return spark.read.parquet(f"{root}/commits").filter(F.col("batch_id") == batch_id).limit(1).count() > 0
    except AnalysisException:
        return False


def _mark_stale(checked: DataFrame, state: DataFrame) -> DataFrame:
    """Checked events; valid ones that come after a later event of the same user and target get the reason out_of_order."""
    last = state.select(*STATE_KEYS, F.col("last_seq").alias("_applied"))
    stale = F.when(F.col("seq") <= F.col("_applied"), "out_of_order")
    return checked.join(last, STATE_KEYS, "left").withColumn("reason", F.coalesce("reason", stale)).select(*checked.columns)


class ReactionUpkeep:
    """``foreachBatch`` handler applying one micro-batch to versioned snapshots under ``root``."""

    def __init__(self, cat: Catalog, root: str):
        self.cat = cat
        self.root = root
        self.users = cat.raw("user_account").select("user_id")
        self.targets = R.known_targets(cat)

    def _write(self, df: DataFrame, name: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/{name}/v={batch_id}")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if _committed(spark, self.root, batch_id):
            return
        state = _latest(spark, self.root, "state")
        checked = R.check_events(batch, self.users, self.targets)
        checked = (checked if state is None else _mark_stale(checked, state)).persist()
        try:
            self._apply(spark, checked, state, batch_id)
        finally:
            checked.unpersist()

    def _apply(self, spark: SparkSession, checked: DataFrame, state: DataFrame | None, batch_id: int) -> None:
        self._write(checked.filter(F.col("reason").isNotNull()), "rejects", batch_id)
        in_order = checked.filter(F.col("reason").isNull()).drop("reason")
        self._write(R.fold_reactions(in_order) if state is None else R.merge_reaction_state(state, in_order), "state", batch_id)

        counters = _latest(spark, self.root, "counters")
        starts = (R.start_counts(self.cat) if counters is None else
                  counters.select("target_type", "target_id", F.col("final_count").alias("start_count"))
                  .unionByName(R.start_counts(self.cat).join(counters.select("target_type", "target_id"),
                                                             ["target_type", "target_id"], "left_anti")))
        step = R.counter_updates(in_order, starts)
        if counters is not None:
            original = counters.select("target_type", "target_id", F.col("start_count").alias("_orig"))
            step = step.join(original, ["target_type", "target_id"], "left").withColumn(
                "start_count", F.coalesce("_orig", "start_count")).drop("_orig")
            step = counters.join(step.select("target_type", "target_id"), ["target_type", "target_id"],
                                 "left_anti").unionByName(step)
        self._write(step, "counters", batch_id)

        headers = _latest(spark, self.root, "playlist_header") or self.cat.raw("playlist_header")
        entries = _latest(spark, self.root, "playlist_entry") or self.cat.raw("playlist_entry")
        base = (headers.agg(F.max("playlist_id")).first()[0] or 0) + 1
        liked = R.liked_playlists(headers)
        items = R.sync_liked_items(headers, entries, in_order, base).persist()
        emptied = liked.join(items.select("playlist_id").distinct(), "playlist_id", "left_anti")
        created = (items.select("user_id", "playlist_id").distinct()
                   .join(headers.select("playlist_id"), "playlist_id", "left_anti")
                   .select("playlist_id", F.col("user_id").alias("owner_user_id"),
                           F.lit("Titres liké").alias("playlist_name")))
        new_headers = (headers.join(emptied.select("playlist_id"), "playlist_id", "left_anti")
                       .unionByName(created, allowMissingColumns=True))
        new_entries = (entries.join(liked.select("playlist_id"), "playlist_id", "left_anti")
                       .unionByName(items.drop("user_id"), allowMissingColumns=True))
        self._write(new_headers, "playlist_header", batch_id)
        self._write(new_entries, "playlist_entry", batch_id)
        items.unpersist()

        favorites = _latest(spark, self.root, "favorite") or self.cat.raw("favorite_list").select(
            "user_id", "user_favorite_tracks")
        self._write(R.sync_favorite_lists(favorites, in_order), "favorite", batch_id)

        spark.createDataFrame([(batch_id,)], "batch_id bigint").write.mode("append").parquet(f"{self.root}/commits")


def _default_root(spark: SparkSession) -> str:
    base = output_dir(spark) or checkpoint_dir(spark)
    if base:
        return f"{base.rstrip('/')}/reaction_stream"
    if spark.sparkContext.master.startswith("local["):
        return tempfile.mkdtemp(prefix="reaction-stream-")
    raise ValueError("set spark.checkpoint.dir or tessitura.output.dir to a shared folder")


def _is_file(spark: SparkSession, path: str) -> bool:
    """Whether the path is a file rather than a folder, on any file system that Spark reads."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(target).isFile()


def stream_reactions(spark, source, root: str | None = None, log_path: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume the reaction log as a stream until it is exhausted; return the reaction state.

    ``root`` holds the stream checkpoint and the snapshot versions; running the
    job again with the same ``root`` resumes where it stopped.
    """
    cat = Catalog.of(spark, source)
    root = (root or _default_root(spark)).rstrip("/")
    path = log_path or table_path(cat.source, "reaction_log")
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        # A single-file log: stream its folder, keeping only that file.
        path, _, name = path.rpartition("/")
        reader = reader.option("pathGlobFilter", name)
    query = (reader.parquet(path).writeStream
             .foreachBatch(ReactionUpkeep(cat, root))
             .option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    state = _latest(spark, root, "state")
    if state is None:
        state = spark.createDataFrame([], "user_id bigint, target_type string, target_id bigint, liked boolean, "
                                          "disliked boolean, favorite boolean, created_at timestamp_ntz, "
                                          "updated_at timestamp_ntz")
    return state.select(*R.STATE_COLUMNS)
