"""Feature views: one row per track, album, artist or user, joined once.

Credits are aggregated per track, album or artist *before* joining the entity,
so every join is one-to-one (no fan-out followed by a re-aggregation).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessitura.catalog import Catalog
from tessitura.functions.text import sorted_join
from tessitura.plans.load import AUDIO_FEATURES


def named_credits(cat: Catalog, credits: DataFrame | None = None) -> DataFrame:
    """All or some credits with the loaded album title and artist name (NULL when unknown)."""
    albums = cat.table("albums").select("album_id", "album_title")
    artists = cat.table("artists").select("artist_id", "artist_name")
    credits = cat.table("credits") if credits is None else credits
    return credits.join(albums, "album_id", "left").join(artists, "artist_id", "left")


def build_credit_summary(cat: Catalog) -> DataFrame:
    return summarise_credits(named_credits(cat))


def summarise_credits(credits: DataFrame) -> DataFrame:
    """Per credited track: distinct album/artist ids and names, and the first of each.

    "First" compares ids as decimal text, so album 10 comes before album 2.
    """
    per_track = credits.groupBy("track_id").agg(
        F.collect_set(F.col("album_id").cast("string")).alias("_album_ids"),
        F.collect_set("album_title").alias("_album_titles"),
        F.collect_set(F.col("artist_id").cast("string")).alias("_artist_ids"),
        F.collect_set("artist_name").alias("_artist_names"),
        F.min(F.col("album_id").cast("string")).alias("_first_album"),
        F.min(F.col("artist_id").cast("string")).alias("_first_artist"),
        F.min("artist_id").alias("smallest_artist_id"),
    )
    return per_track.select(
        "track_id",
        sorted_join("_album_ids", ",").alias("album_ids"),
        sorted_join("_album_titles", ", ").alias("album_titles"),
        sorted_join("_artist_ids", ",").alias("artist_ids"),
        sorted_join("_artist_names", ", ").alias("artist_names"),
        F.col("_first_album").cast("bigint").alias("first_album_id"),
        F.col("_first_artist").cast("bigint").alias("first_artist_id"),
        "smallest_artist_id",
    )


TRACK_FEATURE_COLUMNS = [
    "track_id", "track_title", "track_duration", "track_genre_top", "track_genres",
    "track_listens", "track_favorites", "track_bit_rate", "track_number", "track_file",
    "album_ids", "album_titles", "artist_ids", "artist_names", *AUDIO_FEATURES,
    "song_currency", "song_hotttnesss", "song_currency_rank", "song_hotttnesss_rank",
]


def build_track_features(cat: Catalog) -> DataFrame:
    credits = cat.table("credit_summary").select("track_id", "album_ids", "album_titles",
                                                 "artist_ids", "artist_names")
    df = (cat.table("tracks")
          .join(credits, "track_id", "left")
          .join(cat.table("audio"), "track_id", "left")
          .join(cat.table("song_scores"), "track_id", "left")
          .join(cat.table("song_ranks"), "track_id", "left"))
    return df.select(*TRACK_FEATURE_COLUMNS)


def track_features(spark, source) -> DataFrame:
    """One feature row per track: fields, credited albums and artists, audio, scores, ranks."""
    return Catalog.of(spark, source).table("track_features")


def album_artists(cat: Catalog, credits: DataFrame) -> DataFrame:
    """Per album of some credits, the distinct names of its artists."""
    artists = cat.table("artists").select("artist_id", "artist_name")
    return (credits.select("album_id", "artist_id").distinct().join(artists, "artist_id")
            .groupBy("album_id").agg(sorted_join(F.collect_set("artist_name"), ", ").alias("artists")))


def build_album_features(cat: Catalog) -> DataFrame:
    names = album_artists(cat, cat.table("credits"))
    return cat.table("albums").join(names, "album_id", "left").select(
        "album_id", "album_title", "album_type", "album_tracks", "album_listens",
        "album_favorites", "album_image_file", "album_date_released", "album_tags", "artists")


def album_features(spark, source) -> DataFrame:
    """One row per album with the distinct names of its credited artists."""
    return Catalog.of(spark, source).table("album_features")


def artist_features(spark, source) -> DataFrame:
    """One row per artist: fields, three scores, three ranks and distinct credited tracks."""
    cat = Catalog.of(spark, source)
    counts = cat.table("credits").groupBy("artist_id").agg(
        F.countDistinct("track_id").alias("num_tracks"))
    df = (cat.table("artists")
          .join(cat.table("artist_scores"), "artist_id", "left")
          .join(counts, "artist_id", "left"))
    return df.select(
        "artist_id", "artist_name", "artist_tags", "artist_location", "artist_associated_labels",
        "artist_active_year_begin", "artist_active_year_end", "artist_favorites",
        "artist_discovery", "artist_familiarity", "artist_hotttnesss",
        "artist_discovery_rank", "artist_familiarity_rank", "artist_hotttnesss_rank",
        F.coalesce("num_tracks", F.lit(0)).cast("bigint").alias("num_tracks"))


def user_features(spark, source) -> DataFrame:
    """One row per account with its stored favourite lists (NULL when it has none)."""
    cat = Catalog.of(spark, source)
    fav = cat.raw("favorite_list").select(
        "user_id", "user_favorite_tracks", "user_favorite_album", "user_favorite_artist",
        "user_favorite_language")
    return cat.raw("user_account").join(fav, "user_id", "left").select(
        "user_id", "user_firstname", "user_lastname", "user_age", "user_location",
        "user_favorite_tracks", "user_favorite_album", "user_favorite_artist",
        "user_favorite_language")
