"""Batch changes to the catalogue: backfills, recounts, cascading deletes, playlist creation.

Each job takes the current tables and a request built from the data, and
returns the rows it changed or a per-table summary.  Row-at-a-time writes become
set operations: anti joins remove dependants, unions append, windows number.
When the session names an output folder the new snapshots are written there.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessitura.catalog import BUILT_TABLES, Catalog
from tessitura.functions.text import comma_integers, integer_text, is_blank, trim_space
from tessitura.operators.rows import upsert
from tessitura.plans.load import TEMPORAL_COLUMNS, known_track_ids
from tessitura.plans.survey import DEFAULT_AS_OF

FAVORITES_PLAYLIST_NAME = "Mes favoris"


def renumber_zero_positions(entries: DataFrame) -> DataFrame:
    """Rows at position 0 get 0, 1, 2 ... by track id within their playlist; others keep theirs."""
    w = Window.partitionBy("playlist_id", (F.col("position") == 0).alias("_zero")).orderBy("track_id")
    numbered = F.when(F.col("position") == 0, F.row_number().over(w) - 1).otherwise(F.col("position"))
    return entries.select("playlist_id", "track_id", numbered.cast("int").alias("position"))


def backfill_positions(spark, source) -> DataFrame:
    """Number never-numbered playlist items by track id within their playlist."""
    cat = Catalog.of(spark, source)
    return cat.publish("playlist_entry", renumber_zero_positions(cat.raw("playlist_entry")))


def refresh_child_counts(spark, source) -> DataFrame:
    """Recounted tracks per album (from credits) and per playlist (from items), with stored counts."""
    cat = Catalog.of(spark, source)
    album_counts = cat.table("credits").groupBy("album_id").agg(F.countDistinct("track_id").alias("counted"))
    albums = cat.table("albums").join(album_counts, "album_id", "left").select(
        F.lit("album").alias("parent_type"), F.col("album_id").alias("parent_id"),
        F.col("album_tracks").cast("bigint").alias("stored"),
        F.coalesce("counted", F.lit(0)).cast("bigint").alias("counted"))
    item_counts = cat.raw("playlist_entry").groupBy("playlist_id").agg(F.countDistinct("track_id").alias("counted"))
    playlists = cat.raw("playlist_header").join(item_counts, "playlist_id", "left").select(
        F.lit("playlist").alias("parent_type"), F.col("playlist_id").alias("parent_id"),
        F.col("playlist_num_tracks").cast("bigint").alias("stored"),
        F.coalesce("counted", F.lit(0)).cast("bigint").alias("counted"))
    out = albums.unionByName(playlists)
    if cat.output:
        for kind, name, table, key, column in (
                ("album", BUILT_TABLES["albums"], cat.table("albums"), "album_id", "album_tracks"),
                ("playlist", "playlist_header", cat.raw("playlist_header"), "playlist_id", "playlist_num_tracks")):
            counted = out.filter(F.col("parent_type") == kind).select(F.col("parent_id").alias(key), "counted")
            new = F.col("counted").cast(table.schema[column].dataType)
            cat.publish(name, table.join(counted, key).withColumn(column, new).select(*table.columns))
    return out


def _affected(df: DataFrame, name: str, flag) -> DataFrame:
    return df.select(F.lit(name).alias("table_name"), F.coalesce(flag, F.lit(False)).alias("_hit"))


def _summary(parts: list[DataFrame], column: str) -> DataFrame:
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("table_name").agg(F.count_if("_hit").cast("bigint").alias(column))


def delete_banned_users(spark, source) -> DataFrame:
    """Remove banned users and their favourites, profiles and reactions; orphan their playlists."""
    cat = Catalog.of(spark, source)
    accounts = cat.raw("user_account")
    banned = (accounts.filter(F.lower(trim_space("user_status")) == "banned")
              .select("user_id").distinct().withColumn("_banned", F.lit(True)))
    tables = {
        "user_account": (accounts, "user_id"),
        "favorite_list": (cat.raw("favorite_list"), "user_id"),
        "taste_profile": (cat.raw("taste_profile"), "user_id"),
        "reaction_log": (cat.raw("reaction_log"), "user_id"),
        "playlist_header": (cat.raw("playlist_header"), "owner_user_id"),
    }
    parts = []
    for name, (df, key) in tables.items():
        flags = banned.withColumnRenamed("user_id", key)
        parts.append(_affected(df.select(key).join(flags, key, "left"), name, F.col("_banned")))
    if cat.output:
        for name, (df, key) in tables.items():
            gone = banned.select(F.col("user_id").alias(key))
            if name == "playlist_header":
                kept = df.join(gone.withColumn("_gone", F.lit(True)), key, "left").withColumn(
                    key, F.when(F.col("_gone").isNull(), F.col(key))).drop("_gone").select(*df.columns)
            else:
                kept = df.join(gone, key, "left_anti")
            cat.publish(name, kept)
    return _summary(parts, "rows_affected")


def stamp_created_dates(spark, source, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Creation dates of albums and tracks, the missing ones stamped with ``as_of``."""
    cat = Catalog.of(spark, source)
    stamp = F.lit(as_of).cast("date")
    albums = cat.table("albums").select(
        F.lit("album").alias("entity"), F.col("album_id").alias("id"),
        F.coalesce("album_date_created", stamp).alias("date_created"),
        F.col("album_date_created").isNull().alias("stamped"))
    tracks = cat.table("tracks").select(
        F.lit("track").alias("entity"), F.col("track_id").alias("id"),
        F.coalesce("track_date_created", stamp).alias("date_created"),
        F.col("track_date_created").isNull().alias("stamped"))
    if cat.output:
        cat.publish("album", cat.table("albums").withColumn("album_date_created",
                                                            F.coalesce("album_date_created", stamp)))
        cat.publish("tracks", cat.table("tracks").withColumn("track_date_created",
                                                             F.coalesce("track_date_created", stamp)))
    return albums.unionByName(tracks)


def merge_survey_into_accounts(spark, source) -> DataFrame:
    """Account age and location patched from the linked survey answers when those are present."""
    from tessitura.plans.survey import age_years

    cat = Catalog.of(spark, source)
    answers = cat.raw("survey_response").select(
        F.col("response_id").alias("user_id_form"),
        age_years(F.when(~is_blank("q_age"), F.lower("q_age"))).alias("_age"),
        F.when(~is_blank("q_place"), trim_space("q_place")).alias("_place"))
    df = cat.raw("user_account").join(answers, "user_id_form", "left")
    out = df.select(
        "user_id",
        F.coalesce("_age", "user_age").cast("int").alias("user_age"),
        F.coalesce("_place", "user_location").alias("user_location"),
        (F.col("_age").isNotNull() | F.col("_place").isNotNull()).alias("patched"))
    if cat.output:
        patched = cat.raw("user_account").drop("user_age", "user_location").join(
            out.drop("patched"), "user_id")
        cat.publish("user_account", patched)
    return out


def favorite_playlist_items(favorites: DataFrame, users: DataFrame, tracks: DataFrame,
                            new_id_base: int) -> tuple[DataFrame, DataFrame]:
    """New 'Mes favoris' playlists (headers, items) from stored favourite-track lists."""
    lists = favorites.join(users.select("user_id"), "user_id", "left_semi").select(
        "favorite_id", "user_id",
        F.posexplode(F.split(F.coalesce("user_favorite_tracks", F.lit("")), ",")).alias("position", "part"))
    parsed = lists.withColumn("track_id", integer_text("part"))
    requests = (parsed.filter(F.col("track_id").isNotNull()).select("favorite_id", "user_id").distinct()
                .withColumn("playlist_id", F.lit(new_id_base) + F.col("favorite_id")))
    items = (parsed.join(tracks.select("track_id"), "track_id", "left_semi")
             .groupBy("favorite_id", "track_id").agg(F.min("position").alias("position"))
             .join(requests, "favorite_id")
             .select("user_id", "playlist_id", "track_id", F.col("position").cast("int").alias("position")))
    return requests, items


def create_favorite_playlists(spark, source) -> DataFrame:
    """A 'Mes favoris' playlist per user with favourite tracks, items at their list positions."""
    cat = Catalog.of(spark, source)
    headers = cat.raw("playlist_header")
    base = (headers.agg(F.max("playlist_id")).first()[0] or 0) + 1
    requests, items = favorite_playlist_items(cat.raw("favorite_list"), cat.raw("user_account"),
                                              cat.table("tracks"), base)
    if cat.output:
        new_headers = requests.select(
            "playlist_id", F.col("user_id").alias("owner_user_id"),
            F.lit(FAVORITES_PLAYLIST_NAME).alias("playlist_name"),
            F.lit(None).cast("string").alias("playlist_description"),
            F.current_timestamp().cast("timestamp_ntz").alias("created_at"),
            F.lit(None).cast("int").alias("playlist_num_tracks"))
        cat.publish("playlist_header", headers.unionByName(new_headers, allowMissingColumns=True))
        cat.publish("playlist_entry", cat.raw("playlist_entry").unionByName(
            items.select("playlist_id", "track_id", "position")))
    return items


def takedown_track_from_playlists(spark, source) -> DataFrame:
    """Remove the most-listed track from every playlist, deleting playlists left empty."""
    cat = Catalog.of(spark, source)
    entries = cat.raw("playlist_entry")
    target = (entries.groupBy("track_id").agg(F.count(F.lit(1)).alias("_n"))
              .orderBy(F.col("_n").desc(), F.col("track_id").asc()).limit(1)
              .select(F.col("track_id").alias("_target")))
    flagged = entries.join(F.broadcast(target), entries["track_id"] == target["_target"], "left")
    per_playlist = flagged.groupBy("playlist_id").agg(
        F.max("_target").alias("track_id"),
        F.count_if(F.col("_target").isNull()).cast("bigint").alias("remaining_items"))
    out = per_playlist.filter(F.col("track_id").isNotNull()).withColumn(
        "deleted", F.col("remaining_items") == 0)
    if cat.output:
        cat.publish("playlist_entry", flagged.filter(F.col("_target").isNull()).drop("_target"))
        emptied = out.filter("deleted").select("playlist_id")
        cat.publish("playlist_header", cat.raw("playlist_header").join(emptied, "playlist_id", "left_anti"))
    return out.select("playlist_id", "track_id", "remaining_items", "deleted")


def _key_rows(df: DataFrame, name: str, removed: DataFrame, key: str = "track_id") -> DataFrame:
    hits = removed.withColumnRenamed("track_id", key)
    return _affected(df.select(key).join(hits, key, "left"), name, F.col("_removed"))


def delete_unplayable_tracks(spark, source) -> DataFrame:
    """Delete tracks without an audio file and every row that depends on them."""
    cat = Catalog.of(spark, source)
    removed = (cat.table("tracks").filter(F.col("track_file").isNull())
               .select("track_id").withColumn("_removed", F.lit(True)))
    known_audio = cat.raw("audio_analysis").join(known_track_ids(cat), "track_id", "left_semi")
    any_temporal = F.lit(False)
    for c in TEMPORAL_COLUMNS:
        any_temporal = any_temporal | (F.col(c).isNotNull() & ~F.isnan(c))
    social = ["social_features_song_currency", "social_features_song_hotttnesss"]
    any_social = F.lit(False)
    for c in social:
        any_social = any_social | (F.col(c).isNotNull() & ~F.isnan(c))
    reactions = cat.table("reaction_state").filter(F.col("target_type") == "track").select(
        F.col("target_id").alias("track_id"))
    favorites = cat.raw("favorite_list").select("favorite_id", "user_favorite_tracks")
    fav_hits = (favorites.select("favorite_id", F.explode(comma_integers("user_favorite_tracks")).alias("track_id"))
                .join(removed, "track_id").select("favorite_id").distinct().withColumn("_removed", F.lit(True)))
    parts = [
        _key_rows(cat.table("tracks"), "tracks", removed),
        _key_rows(cat.raw("playlist_entry"), "playlist_entry", removed),
        _key_rows(cat.table("track_genres"), "track_genre", removed),
        _key_rows(cat.table("licenses"), "license", removed),
        _key_rows(cat.table("publishers"), "publisher", removed, key="publisher_id"),
        _key_rows(known_audio.filter(any_social).select("track_id").distinct(), "song_social_score", removed),
        _key_rows(known_audio.select("track_id").distinct(), "song_rank", removed),
        _key_rows(known_audio.select("track_id").distinct(), "audio", removed),
        _key_rows(known_audio.filter(any_temporal).select("track_id").distinct(), "temporal_features", removed),
        _key_rows(known_audio.select("track_id").distinct(), "audio_vectors", removed),
        _key_rows(cat.table("credits"), "credits", removed),
        _key_rows(reactions, "user_reaction", removed),
        _affected(favorites.join(fav_hits, "favorite_id", "left"), "favorite", F.col("_removed")),
    ]
    if cat.output:
        gone = removed.select("track_id")
        for table in ("tracks", "track_genres", "licenses", "publishers", "song_scores", "song_ranks", "audio",
                      "temporal_features", "audio_vectors", "track_vectors", "credits"):
            key = "publisher_id" if table == "publishers" else "track_id"
            cat.publish(BUILT_TABLES.get(table, table), cat.table(table).join(gone.withColumnRenamed("track_id", key), key, "left_anti"))
        cat.publish("playlist_entry", cat.raw("playlist_entry").join(gone, "track_id", "left_anti"))
        state = cat.table("reaction_state")
        cat.publish("user_reaction", state.join(
            gone.select(F.lit("track").alias("target_type"), F.col("track_id").alias("target_id")),
            ["target_type", "target_id"], "left_anti"))
        elements = (cat.raw("favorite_list").select("favorite_id", F.posexplode(F.split(
            F.coalesce("user_favorite_tracks", F.lit("")), ",")).alias("pos", "part"))
            .withColumn("track_id", integer_text("part")).join(gone.withColumn("_gone", F.lit(True)), "track_id", "left")
            .filter(F.col("_gone").isNull())
            .groupBy("favorite_id").agg(F.array_sort(F.collect_list(F.struct("pos", "part"))).alias("_p")))
        rebuilt = elements.select("favorite_id", F.array_join(F.transform("_p", lambda s: s["part"]), ",").alias("_new"))
        changed = fav_hits.join(rebuilt, "favorite_id", "left").withColumn("_new", F.coalesce("_new", F.lit("")))
        fav = cat.raw("favorite_list").join(changed, "favorite_id", "left")
        cat.publish("favorite", fav.withColumn("user_favorite_tracks", F.when(F.col("_removed").isNotNull(), F.col("_new"))
                                               .otherwise(F.col("user_favorite_tracks"))).drop("_new", "_removed"))
    return _summary(parts, "rows_removed")


# ---------------------------------------------------------------- new deliveries
def refresh_tracks(cat: Catalog, stored: DataFrame, delivery: DataFrame) -> DataFrame:
    """What a newer delivery of loaded tracks inserts or changes: track_id, change, changed_columns.

    Both tables have one row per track and the same columns.  Delivered rows overwrite stored ones whole, NULLs
    included; tracks that the delivery lacks stay.
    """
    columns = sorted(c for c in stored.columns if c != "track_id")
    old = stored.select("track_id", F.struct(*columns).alias("old"))
    differing = F.array_compact(F.array(*(F.when(~F.col(c).eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in columns)))
    change = F.when(F.col("old").isNull(), "inserted").when(F.size(differing) > 0, "updated").otherwise("unchanged")
    compared = delivery.join(old, "track_id", "left").select(
        "track_id", change.alias("change"), F.when(F.col("old").isNull(), F.array().cast("array<string>")).otherwise(differing).alias("changed_columns"))
    if cat.output:
        cat.publish("tracks", upsert(stored, delivery, "track_id", order="track_id"))
        cat.publish("track_refresh_counts", compared.groupBy("change").agg(F.count("*").alias("tracks")))
    return compared.where("change != 'unchanged'")
