"""Stored quizzes: each user's history with scores, and every quiz with its playable tracks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessitura.catalog import Catalog
from tessitura.plans.playlists import stored_quizzes

UNKNOWN_ARTIST = "Artiste inconnu"
MEDIA_FOLDER, MEDIA_URL = "music/", "https://files.example/music/"


def quiz_history(spark, source) -> DataFrame:
    """Every user's quizzes, newest first.  The score is the number of the quiz's tracks that the user likes."""
    cat = Catalog.of(spark, source)
    quizzes, tracks = stored_quizzes(cat)
    liked = (cat.table("reaction_state").where("target_type = 'track' and liked")
             .select("user_id", F.col("target_id").alias("track_id")))
    scores = (tracks.join(quizzes.select("quiz_id", "user_id"), "quiz_id").join(liked, ["user_id", "track_id"])
              .groupBy("quiz_id").agg(F.count("*").cast("int").alias("likes")))
    place = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("created_at"), "quiz_id")).cast("bigint")
    return quizzes.join(scores, "quiz_id", "left").select(
        "user_id", place.alias("rank"), "quiz_id", "quiz_name", F.col("difficulty").alias("difficulty_seconds"),
        F.coalesce("likes", "score").alias("score"), "total_tracks", "created_at")


def quiz_details(spark, source, base_url: str = MEDIA_URL) -> DataFrame:
    """One row per quiz with its tracks in order, each with title, credited artists and the address of its file."""
    cat = Catalog.of(spark, source)
    quizzes, tracks = stored_quizzes(cat)
    names = (cat.table("credits").join(cat.table("artists").select("artist_id", "artist_name"), "artist_id").groupBy("track_id")
             .agg(F.array_join(F.sort_array(F.collect_list("artist_name")), ", ").alias("names")))
    artist = F.when(F.col("names") != "", F.col("names")).otherwise(UNKNOWN_ARTIST)
    file = F.col("track_file")
    url = F.when(file.startswith(MEDIA_FOLDER), F.concat(F.lit(base_url), F.substr(file, F.lit(len(MEDIA_FOLDER) + 1)))).otherwise(file)
    shown = (tracks.join(cat.table("tracks").select("track_id", "track_title", "track_file"), "track_id").join(names, "track_id", "left")
             .groupBy("quiz_id").agg(F.sort_array(F.collect_list(F.struct(
                 "track_order", "track_id", F.col("track_title").alias("title"), artist.alias("artist"), url.alias("url")))).alias("tracks")))
    return quizzes.join(shown, "quiz_id").select("quiz_id", "quiz_name", "user_id", "tracks")
