"""Playlist, favourite and quiz upkeep for many requests at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessitura.catalog import Catalog
from tessitura.functions.text import integer_text, trim_space
from tessitura.operators.rows import keep_last
from tessitura.plans.reactions import LIKED_PLAYLIST_NAME, liked_playlists

#: Playlists created before this time are deleted by :func:`delete_playlists`.
DELETE_BEFORE = "2025-01-01 00:00:00"
QUIZ_SECONDS = 10
FLAGS = ("liked", "disliked", "favorite")


def _parts(text: str) -> Column:
    """The non-blank, trimmed parts of a comma-separated list; none for a null list."""
    trimmed = F.transform(F.split(F.coalesce(F.col(text), F.lit("")), ","), trim_space)
    return F.filter(trimmed, lambda part: part != "")


def _numbered(key: str, *order: str) -> Column:
    return F.row_number().over(Window.partitionBy(key).orderBy(*order)).cast("int")


def reaction_lookup(spark, source) -> DataFrame:
    """Like, dislike and favourite flags of every playlist owner's tracks and every stored favourite.

    Asks for each (user, type, id) once; all flags are false where the user never reacted.
    """
    cat = Catalog.of(spark, source)
    favorites = cat.raw("favorite_list")
    ask = lambda rows, user, kind, target: rows.select(
        F.col(user).alias("user_id"), F.lit(kind).alias("target_type"), target.cast("bigint").alias("target_id"))
    tracks = ask(cat.raw("playlist_header").join(cat.raw("playlist_entry"), "playlist_id"), "owner_user_id", "track", F.col("track_id"))
    albums = ask(favorites, "user_id", "album", integer_text(F.col("user_favorite_album").cast("string")))
    artists = ask(favorites.select("user_id", F.explode(_parts("user_favorite_artist")).alias("part")),
                  "user_id", "artist", integer_text("part"))
    asked = tracks.unionByName(albums).unionByName(artists).dropna().distinct()
    keys = asked.columns
    return (asked.join(cat.table("reaction_state").select(*keys, *FLAGS), keys, "left")
            .select(*keys, *(F.coalesce(flag, F.lit(False)).alias(flag) for flag in FLAGS)))


def append_playlist_tracks(spark, source) -> DataFrame:
    """Adds the tracks a user listened to to their newest playlist, and creates one where there is none.

    Tracks in the playlist, repeats and unknown tracks are skipped.  Playlists that gain tracks are
    renumbered from 0, earlier items first; returns their items.
    """
    cat = Catalog.of(spark, source)
    headers, entries = cat.raw("playlist_header"), cat.raw("playlist_entry")
    new_id = (headers.agg(F.max("playlist_id")).first()[0] or 0) + 1
    newest = headers.where("owner_user_id is not null").groupBy(F.col("owner_user_id").alias("user_id")).agg(
        F.max_by("playlist_id", F.struct("created_at", -F.col("playlist_id"))).alias("owned"))
    listened = (cat.table("taste_profiles").join(cat.raw("user_account"), "user_id", "left_semi")
                .select("user_id", F.posexplode("listened_tracks").alias("place", "track_id"))
                .groupBy("user_id", "track_id").agg(F.min("place").alias("place"))
                .join(cat.table("tracks"), "track_id", "left_semi"))
    added = (listened.join(newest, "user_id", "left")
             .select("user_id", F.coalesce("owned", F.col("user_id") + new_id).alias("playlist_id"), "track_id",
                     F.col("place").alias("position"), F.col("owned").isNull().alias("created"))
             .join(entries, ["playlist_id", "track_id"], "left_anti"))
    gaining = added.select("user_id", "playlist_id", "created").distinct()
    earlier = entries.join(gaining, "playlist_id")
    items = earlier.select("user_id", "playlist_id", "track_id", "position", F.lit(False).alias("added")).unionByName(
        added.select("user_id", "playlist_id", "track_id", "position", F.lit(True).alias("added")))
    items = items.withColumn("position", _numbered("playlist_id", "added", "position", "track_id") - 1)
    if cat.output:
        others = entries.join(gaining, "playlist_id", "left_anti")
        cat.publish("playlist_entry", others.unionByName(items.select("playlist_id", "track_id", "position"), allowMissingColumns=True))
        created = gaining.where("created").select(
            "playlist_id", F.col("user_id").alias("owner_user_id"), F.current_timestamp().cast("timestamp_ntz").alias("created_at"))
        cat.publish("playlist_header", headers.unionByName(created, allowMissingColumns=True))
    return items.select("user_id", "playlist_id", "track_id", "position", "added")


def replace_playlist_tracks(spark, source) -> DataFrame:
    """Makes every liked-tracks playlist hold its owner's stored favourite tracks, in their order.

    A list with an unknown or a repeated track fails as a whole and is reported; its playlist keeps its
    items.  Returns the items of all playlists asked for.
    """
    cat = Catalog.of(spark, source)
    entries = cat.raw("playlist_entry")
    lists = keep_last(cat.raw("favorite_list"), "user_id", "favorite_id", columns=["user_favorite_tracks"])
    parts = (lists.join(liked_playlists(cat.raw("playlist_header")), "user_id")
             .select("playlist_id", F.posexplode(_parts("user_favorite_tracks")).alias("position", "part"))
             .withColumn("track_id", integer_text("part")))
    known = cat.table("tracks").select("track_id", F.lit(True).alias("known"))
    wanted = parts.join(known, "track_id", "left")
    repeated = wanted.groupBy("playlist_id", "track_id").agg(F.count("*").alias("n"), F.first("known").alias("known"))
    reason = F.when(F.count_if(F.col("known").isNull()) > 0, "unknown track").when(F.max("n") > 1, "repeated track")
    requests = repeated.groupBy("playlist_id").agg(reason.alias("reason"))
    new = wanted.join(requests.where("reason is null"), "playlist_id", "left_semi").select(
        "playlist_id", "track_id", "position", F.lit(True).alias("replaced"))
    old = entries.join(requests.where("reason is not null"), "playlist_id", "left_semi").select(
        "playlist_id", "track_id", "position", F.lit(False).alias("replaced"))
    if cat.output:
        others = entries.join(requests.where("reason is null"), "playlist_id", "left_anti")
        cat.publish("playlist_entry", others.unionByName(new.drop("replaced"), allowMissingColumns=True))
        cat.publish("playlist_request_rejects", requests.where("reason is not null"))
    return new.unionByName(old)


def delete_playlists(spark, source, before: str = DELETE_BEFORE) -> DataFrame:
    """Deletes old playlists with their items, and counts what goes.

    With a liked-tracks playlist, its owner's reactions to its tracks go too, and the tracks leave the
    owner's favourite list.
    """
    cat = Catalog.of(spark, source)
    headers, entries, favorites = cat.raw("playlist_header"), cat.raw("playlist_entry"), cat.raw("favorite_list")
    state = cat.table("reaction_state")
    gone = headers.where(F.col("created_at") < F.lit(before).cast("timestamp_ntz"))
    liked = gone.where((F.lower(trim_space("playlist_name")) == LIKED_PLAYLIST_NAME) & F.col("owner_user_id").isNotNull())
    cleared = (liked.select("playlist_id", F.col("owner_user_id").alias("user_id")).join(entries, "playlist_id")
               .select("playlist_id", "user_id", "track_id").distinct())
    reactions = state.where("target_type = 'track'").withColumnRenamed("target_id", "track_id")
    listed = favorites.select("user_id", F.explode(F.split("user_favorite_tracks", ",")).alias("part"))
    in_lists = cleared.withColumn("part", F.col("track_id").cast("string")).join(listed, ["user_id", "part"])
    count = lambda rows, name: rows.groupBy("playlist_id").agg(F.count("*").alias(name))
    result = gone.select("playlist_id").distinct()
    for rows, name in ((entries, "items_deleted"), (cleared.join(reactions, ["user_id", "track_id"]), "reactions_deleted"),
                       (in_lists, "favorites_deleted")):
        result = result.join(count(rows, name), "playlist_id", "left")
    if cat.output:
        cat.publish("playlist_header", headers.join(gone, "playlist_id", "left_anti"))
        cat.publish("playlist_entry", entries.join(gone, "playlist_id", "left_anti"))
        lost = cleared.select("user_id", F.lit("track").alias("target_type"), F.col("track_id").alias("target_id"))
        cat.publish("user_reaction", state.join(lost, lost.columns, "left_anti"))
        per_user = cleared.groupBy("user_id").agg(F.collect_set(F.col("track_id").cast("string")).alias("lost"))
        left = F.array_join(F.filter(F.split("user_favorite_tracks", ","), lambda part: ~F.array_contains("lost", part)), ",")
        cat.publish("favorite", favorites.join(per_user, "user_id", "left").withColumn(
            "user_favorite_tracks", F.when(F.col("lost").isNull(), F.col("user_favorite_tracks")).otherwise(left)).select(*favorites.columns))
    return result.fillna(0)


def save_favorites(spark, source) -> DataFrame:
    """Replaces the stored favourite tracks, artists and genres of every user with a taste profile.

    Genres are stored as the smallest id with the profile's genre as title.  Users without a profile keep
    their lists.  Returns the lists of all users who have any stored.
    """
    cat = Catalog.of(spark, source)
    favorites = cat.raw("favorite_list")
    lists = ["user_favorite_tracks", "user_favorite_artist", "user_favorite_genre"]
    profiles = cat.table("taste_profiles").join(cat.raw("user_account"), "user_id", "left_semi")
    titles = cat.table("genres").groupBy(F.lower(trim_space("genre_title")).alias("title")).agg(F.min("genre_id").alias("genre_id"))
    genres = (profiles.select("user_id", F.posexplode("user_favorite_genres").alias("place", "name"))
              .withColumn("title", F.lower(trim_space("name"))).join(titles, "title")
              .groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("place", "genre_id"))).alias("found")))
    joined = lambda ids: F.coalesce(F.array_join(ids, ","), F.lit(""))
    requests = profiles.join(genres, "user_id", "left").select(
        "user_id", F.struct(joined(F.col("listened_tracks").cast("array<string>")).alias(lists[0]), F.lit("").alias(lists[1]),
                            joined(F.col("found.genre_id").cast("array<string>")).alias(lists[2])).alias("new"))
    chosen = [F.when(F.col("new").isNotNull(), F.col(f"new.{c}")).otherwise(F.col(c)).alias(c) for c in lists]
    if cat.output:
        changed = favorites.join(requests, "user_id", "left").select(*(c for c in favorites.columns if c not in lists), *chosen)
        new_id = (favorites.agg(F.max("favorite_id")).first()[0] or 0) + 1
        created = requests.join(favorites, "user_id", "left_anti").select((F.col("user_id") + new_id).alias("favorite_id"), "user_id", "new.*")
        cat.publish("favorite", changed.unionByName(created, allowMissingColumns=True).select(*favorites.columns))
    stored = keep_last(favorites, "user_id", "favorite_id", columns=lists)
    return stored.join(requests, "user_id", "full").select("user_id", *chosen)


def stored_quizzes(cat: Catalog) -> tuple[DataFrame, DataFrame]:
    """A quiz for each playlist of a known user that holds loaded tracks: the headers, and the tracks in order."""
    headers = cat.raw("playlist_header").join(
        cat.raw("user_account").select(F.col("user_id").alias("owner_user_id")), "owner_user_id", "left_semi")
    items = cat.raw("playlist_entry").join(cat.table("tracks"), "track_id", "left_semi")
    totals = items.groupBy("playlist_id").agg(F.count("*").cast("int").alias("total_tracks"))
    quizzes = headers.join(totals, "playlist_id").select(
        F.col("playlist_id").alias("quiz_id"), F.col("owner_user_id").alias("user_id"), F.col("playlist_name").alias("quiz_name"), "created_at",
        "total_tracks", F.lit(QUIZ_SECONDS).alias("difficulty"), F.lit(0).alias("score"))
    tracks = items.select(F.col("playlist_id").alias("quiz_id"), _numbered("playlist_id", "position", "track_id").alias("track_order"),
                          "track_id", F.lit(False).alias("is_guessed"))
    return quizzes, tracks.join(quizzes, "quiz_id", "left_semi")


def record_quizzes(spark, source) -> DataFrame:
    """Stores a quiz for each playlist of a known user: a header with score 0, and its tracks in order."""
    cat = Catalog.of(spark, source)
    quizzes, tracks = stored_quizzes(cat)
    if cat.output:
        cat.publish("quiz", quizzes)
        cat.publish("quiz_track", tracks)
    return quizzes.select("quiz_id", "user_id", "total_tracks").join(tracks, "quiz_id").select(
        "quiz_id", "user_id", "track_order", "track_id", "total_tracks", "is_guessed")
