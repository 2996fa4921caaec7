"""The reaction log: validation, current flags, counters, liked playlists, favourite lists.

The log is a change log with a unique ``seq`` per event (redeliveries repeat a
seq).  Order-sensitive results follow ``seq``, never ``ts``.  Everything is an
aggregation keyed by (user, target) or by target, combined map-side; the
favourite counter's floor-at-zero rule is computed as an associative scan over
seq chunks, so a target receiving a tenth of all events is split across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessitura.catalog import BUILT_TABLES, Catalog
from tessitura.functions.text import is_blank, trim_space

TARGET_TYPES = ("track", "album", "artist")
ACTIONS = ("like", "dislike", "favorite")
REASONS = ("bad_type", "bad_action", "null_value", "unknown_user", "unknown_target")
LIKED_PLAYLIST_NAME = "titres liké"
EVENT_COLUMNS = ["seq", "ts", "user_id", "target_type", "target_id", "action", "value"]
SCAN_CHUNK = 100_000


def known_targets(cat: Catalog) -> DataFrame:
    """(target_type, target_id) of every track, kept album and artist."""
    tracks = cat.raw("track_export").select(F.lit("track").alias("target_type"), F.col("track_id").alias("target_id"))
    albums = cat.table("albums").select(F.lit("album").alias("target_type"), F.col("album_id").alias("target_id"))
    artists = cat.raw("artist_export").select(F.lit("artist").alias("target_type"), F.col("artist_id").alias("target_id"))
    return tracks.unionByName(albums).unionByName(artists).distinct()


def _well_formed() -> Column:
    """Whether an event has a known type and action, and a value."""
    return F.coalesce(F.col("target_type").isin(*TARGET_TYPES) & F.col("action").isin(*ACTIONS) & F.col("value").isNotNull(), F.lit(False))


def _one_per_seq(events: DataFrame) -> DataFrame:
    """Well-formed events without redeliveries.

    Types and actions are numbers meanwhile, as Spark hashes rows of numbers but sorts rows with texts.
    """
    words = {"target_type": F.array(*map(F.lit, TARGET_TYPES)), "action": F.array(*map(F.lit, ACTIONS))}
    coded = events.withColumns({name: F.array_position(known, F.col(name)).cast("int") for name, known in words.items()})
    return coded.dropDuplicates(["seq"]).withColumns({name: F.element_at(known, F.col(name)) for name, known in words.items()})


def check_events(events: DataFrame, users: DataFrame, targets: DataFrame) -> DataFrame:
    """One row per seq with ``reason``: the first failing rule, NULL when valid."""
    events = events.select(*EVENT_COLUMNS)
    users = users.select("user_id").distinct().withColumn("_user", F.lit(True))
    targets = targets.withColumn("_target", F.lit(True)).hint("shuffle_hash")
    formed = (_one_per_seq(events.where(_well_formed())).join(users, "user_id", "left").join(targets, ["target_type", "target_id"], "left")
              .withColumn("reason", F.when(F.col("_user").isNull(), "unknown_user").when(F.col("_target").isNull(), "unknown_target")))
    malformed = events.where(~_well_formed()).dropDuplicates(["seq"]).withColumn(
        "reason", F.when(~F.col("target_type").isin(*TARGET_TYPES) | F.col("target_type").isNull(), "bad_type")
        .when(~F.col("action").isin(*ACTIONS) | F.col("action").isNull(), "bad_action").otherwise("null_value"))
    return formed.select(*EVENT_COLUMNS, "reason").unionByName(malformed)


def build_checked_reactions(cat: Catalog) -> DataFrame:
    return check_events(cat.raw("reaction_log"), cat.raw("user_account"), known_targets(cat))


def build_valid_reactions(cat: Catalog) -> DataFrame:
    return cat.table("checked_reactions").filter(F.col("reason").isNull()).drop("reason")


def build_reaction_rejects(cat: Catalog) -> DataFrame:
    return cat.table("checked_reactions").filter(F.col("reason").isNotNull())


def validate_reactions(spark, source) -> DataFrame:
    """Rejected events with the first rule they break; valid events are published separately."""
    cat = Catalog.of(spark, source)
    if cat.output:
        cat.publish("reaction_valid", cat.table("valid_reactions"))
        cat.publish("reaction_reason_counts",
                    cat.table("checked_reactions").groupBy(F.coalesce("reason", F.lit("valid")).alias("reason"))
                    .agg(F.count(F.lit(1)).alias("events")))
    return cat.publish("reaction_rejects", cat.table("reaction_rejects"))


# ---------------------------------------------------------------- flags
def _flags(action: Column, value: Column) -> dict[str, Column]:
    return {"liked": F.when(action == "like", value).otherwise(F.lit(False)),
            "disliked": F.when(action == "dislike", value).otherwise(F.lit(False)),
            "favorite": F.when(action == "dislike", F.lit(False)).otherwise(value)}


def fold_reactions(events: DataFrame) -> DataFrame:
    """Current flags per (user, target): the last event by seq sets all three."""
    return events.groupBy("user_id", "target_type", "target_id").agg(
        *(F.max_by(flag, "seq").alias(name) for name, flag in _flags(F.col("action"), F.col("value")).items()),
        F.min_by("ts", "seq").cast("timestamp_ntz").alias("created_at"),
        F.max_by("ts", "seq").cast("timestamp_ntz").alias("updated_at"), F.max("seq").alias("last_seq"))


def merge_reaction_state(state: DataFrame, events: DataFrame) -> DataFrame:
    """Apply a later piece of the log to a state folded from the earlier pieces."""
    keys = ["user_id", "target_type", "target_id"]
    new = fold_reactions(events)
    old = state.select(*keys, F.col("created_at").alias("_old_created"))
    merged = new.join(old, keys, "left").withColumn("created_at", F.coalesce("_old_created", "created_at")).drop("_old_created")
    return state.join(new.select(*keys), keys, "left_anti").unionByName(merged.select(*state.columns))


def build_reaction_state(cat: Catalog) -> DataFrame:
    """The valid log folded.  Redeliveries don't change it, and users and targets are looked up once per pair."""
    state = fold_reactions(cat.raw("reaction_log").where(_well_formed()))
    return (state.join(cat.raw("user_account").select("user_id"), "user_id", "left_semi")
            .join(known_targets(cat).hint("shuffle_hash"), ["target_type", "target_id"], "left_semi").select(*state.columns))


STATE_COLUMNS = ["user_id", "target_type", "target_id", "liked", "disliked", "favorite",
                 "created_at", "updated_at"]


def apply_reactions(spark, source) -> DataFrame:
    """Fold the valid reaction log into current like, dislike and favourite flags."""
    cat = Catalog.of(spark, source)
    return cat.publish("user_reaction", cat.table("reaction_state").select(*STATE_COLUMNS))


# ---------------------------------------------------------------- counters
def floored_counter(steps: DataFrame, key: list[str], chunk: int = SCAN_CHUNK) -> DataFrame:
    """Per key: total of ``step`` and the minimum running sum, in ``seq`` order.

    (sum, min prefix sum) combine associatively over consecutive seq chunks, so
    each chunk is scanned independently and chunks are then combined per key.
    """
    part = steps.withColumn("_chunk", F.floor(F.col("seq") / chunk))
    w = Window.partitionBy(*key, "_chunk").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    per_chunk = (part.withColumn("_run", F.sum("step").over(w))
                 .groupBy(*key, "_chunk").agg(F.sum("step").alias("_s"), F.min("_run").alias("_m")))
    before = Window.partitionBy(*key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    combined = per_chunk.withColumn("_prefix", F.coalesce(F.sum("_s").over(before), F.lit(0)) + F.col("_m"))
    return combined.groupBy(*key).agg(F.sum("_s").alias("total_step"), F.min("_prefix").alias("min_running"))


def start_counts(cat: Catalog) -> DataFrame:
    return (cat.table("tracks").select(F.lit("track").alias("target_type"), F.col("track_id").alias("target_id"),
                                       F.col("track_favorites").alias("start_count"))
            .unionByName(cat.table("albums").select(F.lit("album").alias("target_type"), F.col("album_id").alias("target_id"),
                                                    F.col("album_favorites").alias("start_count")))
            .unionByName(cat.table("artists").select(F.lit("artist").alias("target_type"), F.col("artist_id").alias("target_id"),
                                                     F.col("artist_favorites").alias("start_count"))))


def counter_updates(events: DataFrame, starts: DataFrame) -> DataFrame:
    """Final favourite counters: +1/-1 per favourite event, floored at 0 after every step."""
    steps = (events.filter(F.col("action") == "favorite")
             .select("target_type", "target_id", "seq",
                     F.when(F.col("value"), F.lit(1)).otherwise(F.lit(-1)).alias("step")))
    scan = floored_counter(steps, ["target_type", "target_id"])
    df = scan.join(starts, ["target_type", "target_id"], "left")
    x0 = F.coalesce(F.col("start_count"), F.lit(0))
    final = F.col("total_step") + F.greatest(x0, -F.col("min_running"))
    return df.select("target_type", "target_id", x0.cast("bigint").alias("start_count"),
                     final.cast("bigint").alias("final_count"))


def favorite_counters(spark, source) -> DataFrame:
    """Favourite counters of tracks, albums and artists after the log, never below zero."""
    cat = Catalog.of(spark, source)
    df = counter_updates(cat.table("valid_reactions"), start_counts(cat))
    if cat.output:
        updated = df.select("target_type", "target_id", "final_count")
        for kind, table, key, col in (("track", "tracks", "track_id", "track_favorites"),
                                      ("album", "albums", "album_id", "album_favorites"),
                                      ("artist", "artists", "artist_id", "artist_favorites")):
            upd = updated.filter(F.col("target_type") == kind).select(F.col("target_id").alias(key), "final_count")
            base = cat.table(table).join(upd, key, "left")
            cat.publish(BUILT_TABLES[table], base.withColumn(col, F.coalesce("final_count", col)).drop("final_count"))
    return df


# ---------------------------------------------------------------- liked playlists
def liked_playlists(headers: DataFrame) -> DataFrame:
    """Each owner's liked-tracks playlist (smallest id when several)."""
    named = headers.filter(F.lower(trim_space("playlist_name")) == LIKED_PLAYLIST_NAME)
    return named.filter(F.col("owner_user_id").isNotNull()).groupBy(F.col("owner_user_id").alias("user_id")).agg(
        F.min("playlist_id").alias("playlist_id"))


def _after_moves(held: DataFrame, events: DataFrame, added: Column, removed: Column) -> DataFrame:
    """What track events leave of the items that users hold: user_id, item, moved (whether an event names it) and places.

    ``held`` has user_id, item, position and add_seq.  Items that no event removes keep their places.  Others that are
    added, and not removed again, have one place with the seq of the first such event.
    """
    keys, item_type = ["user_id", "item"], held.schema["item"].dataType
    moves = (events.where("target_type = 'track'").where(added | removed)
             .select("user_id", F.col("target_id").cast(item_type).alias("item"), "seq", added.alias("added")))
    last_remove = F.max(F.when(~F.col("added"), F.col("seq"))).over(Window.partitionBy(*keys))
    later = F.col("added") & (F.col("last_remove").isNull() | (F.col("seq") > F.col("last_remove")))
    decided = (moves.withColumn("last_remove", last_remove).groupBy(*keys)
               .agg(F.max("last_remove").alias("last_remove"), F.min(F.when(later, F.col("seq"))).alias("add_seq"), F.lit(True).alias("moved")))
    start = held.groupBy(*keys).agg(F.collect_list(F.struct(F.col("position").cast("long").alias("position"), "add_seq")).alias("held"))
    new = F.array(F.struct(F.lit(None).cast("long").alias("position"), "add_seq"))
    kept = F.when(F.col("last_remove").isNull(), F.col("held"))
    return start.join(decided, keys, "full").select(
        *keys, F.coalesce("moved", F.lit(False)).alias("moved"), F.coalesce(kept, F.when(F.col("add_seq").isNotNull(), new)).alias("places"))


def sync_liked_items(headers: DataFrame, entries: DataFrame, events: DataFrame,
                     new_id_base: int) -> DataFrame:
    """Final liked-playlist items with dense positions; new playlists get ``base + user_id``.

    Items that no event removes keep their place, also if they are liked again.  Others follow in the order in which
    they were added.  ``add_seq`` tells which event did so, and is null for items from before the log; entries
    that carry it from earlier events make a log applied in pieces give the order of the whole log.
    """
    liked = liked_playlists(headers)
    if "add_seq" not in entries.columns:
        entries = entries.withColumn("add_seq", F.lit(None).cast("bigint"))
    held = entries.join(liked, "playlist_id").select("user_id", F.col("track_id").alias("item"), "position", "add_seq")
    like, value = F.col("action") == "like", F.col("value")
    items = (_after_moves(held, events, like & value, (like & ~value) | ((F.col("action") == "dislike") & value))
             .select("user_id", F.col("item").alias("track_id"), F.inline("places")).join(liked, "user_id", "left"))
    w = Window.partitionBy("user_id").orderBy(F.col("add_seq").isNotNull(), F.coalesce("add_seq", "position"), "track_id")
    return items.select("user_id", F.coalesce("playlist_id", F.lit(new_id_base) + F.col("user_id")).alias("playlist_id"), "track_id",
                        (F.row_number().over(w) - 1).cast("int").alias("position"), "add_seq")


def sync_liked_playlists(spark, source) -> DataFrame:
    """Each user's liked-tracks playlist after the log: created on demand, emptied ones removed."""
    cat = Catalog.of(spark, source)
    headers = cat.raw("playlist_header")
    base = headers.agg(F.max("playlist_id")).first()[0]
    items = sync_liked_items(headers, cat.raw("playlist_entry"), cat.table("valid_reactions"),
                             (base or 0) + 1)
    if cat.output:
        liked = liked_playlists(headers)
        emptied = liked.join(items.select("playlist_id").distinct(), "playlist_id", "left_anti")
        survivors = headers.join(emptied.select("playlist_id"), "playlist_id", "left_anti")
        created = (items.select("user_id", "playlist_id").distinct()
                   .join(headers.select("playlist_id"), "playlist_id", "left_anti")
                   .select("playlist_id", F.col("user_id").alias("owner_user_id"),
                           F.lit("Titres liké").alias("playlist_name"),
                           F.lit(None).cast("string").alias("playlist_description"),
                           F.current_timestamp().cast("timestamp_ntz").alias("created_at"),
                           F.lit(None).cast("int").alias("playlist_num_tracks")))
        cat.publish("playlist_header", survivors.unionByName(created.select(*headers.columns), allowMissingColumns=True))
        others = cat.raw("playlist_entry").join(liked.select("playlist_id"), "playlist_id", "left_anti")
        cat.publish("playlist_entry", others.unionByName(items.select("playlist_id", "track_id", "position")))
    return items.drop("add_seq")


# ---------------------------------------------------------------- favourite lists
def sync_favorite_lists(favorites: DataFrame, events: DataFrame) -> DataFrame:
    """Stored favourite-track text lists after the log: a like appends, other track events remove."""
    parts = (favorites.where("user_id is not null")
             .select("user_id", F.posexplode(F.split(F.coalesce("user_favorite_tracks", F.lit("")), ",")).alias("position", "item"))
             .where(~is_blank("item")).withColumn("add_seq", F.lit(None).cast("bigint")))
    like = (F.col("action") == "like") & F.col("value")
    place = F.struct(F.col("add_seq").isNotNull().alias("added"), F.coalesce("add_seq", "position").alias("place"), "item")
    lists = (_after_moves(parts, events, like, ~like).select("user_id", "item", "moved", F.inline_outer("places"))
             .groupBy("user_id").agg(F.bool_or("moved").alias("_touched"), F.array_sort(F.collect_list(
                 F.when(F.coalesce("add_seq", "position").isNotNull(), place))).alias("_items")))
    new = F.array_join(F.transform("_items", lambda s: s["item"]), ",")
    return favorites.select("user_id", "user_favorite_tracks").join(lists, "user_id", "full").select(
        "user_id", F.when(F.col("_touched"), new).otherwise(F.col("user_favorite_tracks")).alias("user_favorite_tracks"))


def sync_favorite_tracks(spark, source) -> DataFrame:
    """Each user's stored favourite-track list after the track events of the log."""
    cat = Catalog.of(spark, source)
    favorites = cat.raw("favorite_list")
    df = sync_favorite_lists(favorites, cat.table("valid_reactions"))
    if cat.output:
        updated = favorites.drop("user_favorite_tracks").join(df, "user_id", "right")
        cat.publish("favorite", updated)
    return df
