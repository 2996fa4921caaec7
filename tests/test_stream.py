import os

from pyspark.sql import functions as F

from tessitura import Catalog
from tessitura.plans import reactions
from tessitura.streaming.reactions import _mark_stale, stream_reactions


def test_stream_in_pieces_with_restart_equals_batch(spark, data_dir, scratch_dir):
    source = os.path.join(data_dir, "sf0.001")
    log = spark.read.parquet(os.path.join(source, "reaction_log.parquet"))
    pieces = os.path.join(scratch_dir, "log")
    # Split the log into seq ranges, one file each, delivered in two runs.
    bounds = log.agg(F.min("seq"), F.max("seq")).first()
    step = (bounds[1] - bounds[0]) // 3 + 1
    for i in range(3):
        lo = bounds[0] + i * step
        log.filter((F.col("seq") >= lo) & (F.col("seq") < lo + step)).coalesce(1).write.parquet(
            os.path.join(pieces, f"part={i}"))
    root = os.path.join(scratch_dir, "stream")
    first = os.path.join(scratch_dir, "first")
    os.makedirs(first)
    os.symlink(os.path.join(pieces, "part=0"), os.path.join(first, "part=0"))
    stream_reactions(spark, source, root=root, log_path=first, max_files_per_trigger=1)
    for i in (1, 2):
        os.symlink(os.path.join(pieces, f"part={i}"), os.path.join(first, f"part={i}"))
    streamed = stream_reactions(spark, source, root=root, log_path=first, max_files_per_trigger=1)
    batch = reactions.apply_reactions(spark, Catalog(spark, source))
    cols = reactions.STATE_COLUMNS
    got = sorted(tuple(r) for r in streamed.select(*cols).collect())
    want = sorted(tuple(r) for r in batch.select(*cols).collect())
    assert got == want

    headers, entries = newest_snapshot(spark, root, "playlist_header"), newest_snapshot(spark, root, "playlist_entry")
    liked = entries.join(reactions.liked_playlists(headers), "playlist_id")
    order = lambda table: sorted(tuple(r) for r in table.select("user_id", "position", "track_id").collect())
    assert order(liked) == order(reactions.sync_liked_playlists(spark, source))


def newest_snapshot(spark, root, name):
    """The newest snapshot of a table that the stream has written."""
    newest = spark.read.parquet(f"{root}/commits").agg(F.max("batch_id")).first()[0]
    return spark.read.parquet(f"{root}/{name}/v={newest}")


def test_a_repeated_like_keeps_its_place(spark):
    headers = spark.createDataFrame([(5, 1, "Titres liké")], "playlist_id long, owner_user_id long, playlist_name string")
    entries = spark.createDataFrame([(5, 9, 0)], "playlist_id long, track_id long, position int")
    likes = lambda *rows: spark.createDataFrame([(1, "track", t, q, "like", v) for t, q, v in rows],
                                                "user_id long, target_type string, target_id long, seq long, action string, value boolean")
    tracks = lambda items: [r.track_id for r in items.orderBy("position").collect()]
    first = reactions.sync_liked_items(headers, entries, likes((1, 1, True), (2, 2, True)), 100)
    assert tracks(first) == [9, 1, 2]
    held = first.drop("user_id")
    assert tracks(reactions.sync_liked_items(headers, held, likes((1, 3, True)), 100)) == [9, 1, 2]
    assert tracks(reactions.sync_liked_items(headers, held, likes((1, 3, False), (1, 4, True)), 100)) == [9, 2, 1]
    # An item from before the log keeps its place when it is liked again, and loses it when it is removed.
    assert tracks(reactions.sync_liked_items(headers, entries, likes((1, 1, True), (9, 2, True)), 100)) == [9, 1]
    assert tracks(reactions.sync_liked_items(headers, held, likes((9, 3, True)), 100)) == [9, 1, 2]
    assert tracks(reactions.sync_liked_items(headers, held, likes((9, 3, False), (9, 4, True)), 100)) == [1, 2, 9]


def test_events_older_than_the_state_are_marked_once(spark):
    checked = spark.createDataFrame([(1, 7, "track", 5, None), (3, 7, "track", 5, None), (1, 7, "album", 5, None), (2, 7, "track", 5, "bad_action")],
                                    "seq long, user_id long, target_type string, target_id long, reason string")
    state = spark.createDataFrame([(7, "track", 5, 2)], "user_id long, target_type string, target_id long, last_seq long")
    found = {(r.seq, r.target_type): r.reason for r in _mark_stale(checked, state).collect()}
    assert found == {(1, "track"): "out_of_order", (3, "track"): None, (1, "album"): None, (2, "track"): "bad_action"}
