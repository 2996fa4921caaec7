"""Search, type-ahead, genre lists, name resolution and catalogue counts.

Searches run many terms at once.  The term list is derived from the catalogue
(the first word of every artist name, four characters or more), so the work
grows with the data; matching is an n-gram equi-join (see
:mod:`tessitura.operators.substring`), ranking a pre-limited window per term.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessitura.catalog import Catalog
from tessitura.functions.text import sorted_join
from tessitura.operators.rows import top_k
from tessitura.operators.substring import substring_join

MIN_TERM_LENGTH = 4


def search_terms(cat: Catalog) -> DataFrame:
    """Distinct lower-cased first words of artist names, at least four characters long."""
    first = F.lower(F.regexp_extract(F.col("artist_name"), r"^\s*(\S+)", 1))
    return (cat.table("artists").select(first.alias("term"))
            .filter(F.length("term") >= MIN_TERM_LENGTH).distinct())


def search_tracks(spark, source, terms: DataFrame | None = None, limit: int = 10) -> DataFrame:
    """Per term, up to ``limit`` tracks whose title, artist name or album title contains it.

    A track's credit rows pass individually, so only the matching credits'
    names are listed unless the title itself matched.
    """
    cat = Catalog.of(spark, source)
    terms = search_terms(cat) if terms is None else terms
    tracks = cat.table("tracks").select("track_id", "track_title", "track_duration", "track_genre_top")
    credits = cat.table("credits")
    artists = cat.table("artists").select("artist_id", "artist_name")
    albums = cat.table("albums").select("album_id", "album_title")
    rows = (tracks.join(credits, "track_id", "left")
            .join(artists, "artist_id", "left").join(albums, "album_id", "left"))
    by_title = substring_join(terms, tracks.select("track_id", "track_title"), "track_title")
    by_artist = substring_join(terms, artists, "artist_name")
    by_album = substring_join(terms, albums, "album_title")
    passing = (rows.join(by_title.select("term", "track_id"), "track_id")
               .unionByName(rows.join(by_artist.select("term", "artist_id"), "artist_id"))
               .unionByName(rows.join(by_album.select("term", "album_id"), "album_id"))
               .dropDuplicates(["term", "track_id", "artist_id", "album_id"]))
    grouped = passing.groupBy("term", "track_id").agg(
        F.first("track_title").alias("track_title"),
        F.first("track_duration").alias("track_duration"),
        F.first("track_genre_top").alias("track_genre_top"),
        sorted_join(F.collect_set("artist_name"), ", ").alias("artist_names"),
        sorted_join(F.collect_set("album_title"), ", ").alias("album_titles"))
    ranked = top_k(grouped, "term", [F.col("track_id").asc()], limit)
    return ranked.select("term", "track_id", "track_title", "track_duration", "track_genre_top",
                         "artist_names", "album_titles")


def search_titles(spark, source, terms: DataFrame | None = None, k: int = 10) -> DataFrame:
    """Per term, the best title matches: tracks with an audio vector first, then shorter titles."""
    cat = Catalog.of(spark, source)
    terms = search_terms(cat) if terms is None else terms
    vectors = cat.table("audio_vectors").select("track_id", F.lit(True).alias("has_vector"))
    tracks = (cat.table("tracks").select("track_id", "track_title")
              .join(vectors, "track_id", "left")
              .withColumn("has_vector", F.coalesce("has_vector", F.lit(False))))
    matches = substring_join(terms, tracks, "track_title")
    ranked = top_k(matches, "term", [F.col("has_vector").desc(), F.length("track_title").asc(),
                                     F.col("track_id").asc()], k)
    return ranked.select("term", "rank", "track_id", "track_title", "has_vector")


def suggest_names(spark, source, terms: DataFrame | None = None, k: int = 15) -> DataFrame:
    """Type-ahead: per term and entity, the most popular names containing the term literally."""
    cat = Catalog.of(spark, source)
    terms = search_terms(cat) if terms is None else terms
    entities = [
        ("track", cat.table("tracks").select(F.col("track_id").alias("id"),
                                             F.col("track_title").alias("name"),
                                             F.col("track_listens").alias("popularity"))),
        ("artist", cat.table("artists").select(F.col("artist_id").alias("id"),
                                               F.col("artist_name").alias("name"),
                                               F.col("artist_favorites").alias("popularity"))),
        ("album", cat.table("albums").select(F.col("album_id").alias("id"),
                                             F.col("album_title").alias("name"),
                                             F.col("album_listens").alias("popularity"))),
    ]
    matches = None
    for entity, df in entities:
        m = substring_join(terms, df, "name", literal=True).withColumn("entity", F.lit(entity))
        matches = m if matches is None else matches.unionByName(m)
    ranked = top_k(matches, ["term", "entity"],
                   [F.col("popularity").desc_nulls_last(), F.col("id").asc()], k)
    return ranked.select("term", "entity", "rank", "id", "name", "popularity")


def primary_genres(spark, source) -> DataFrame:
    """Distinct genre titles some track uses, exactly, as its top genre."""
    cat = Catalog.of(spark, source)
    used = cat.table("tracks").select(F.col("track_genre_top").alias("genre_title"))
    return (cat.table("genres").select("genre_title")
            .join(used, "genre_title", "left_semi").distinct())


def secondary_genres(spark, source) -> DataFrame:
    """Distinct titles of genres named in any track's genre id list."""
    cat = Catalog.of(spark, source)
    return (cat.table("genres").join(cat.table("track_genres"), "genre_id", "left_semi")
            .select("genre_title").filter(F.col("genre_title").isNotNull()).distinct())


def resolve_album_titles(spark, source) -> DataFrame:
    """Every album title resolved to its smallest album id, with the number of namesakes."""
    albums = Catalog.of(spark, source).table("albums")
    return (albums.filter(F.col("album_title").isNotNull()).groupBy("album_title")
            .agg(F.min("album_id").alias("album_id"), F.count(F.lit(1)).alias("namesakes")))


def vector_coverage(spark, source) -> DataFrame:
    """Loaded tracks with an audio vector, as a count and a percentage (0 with no tracks)."""
    cat = Catalog.of(spark, source)
    flagged = cat.table("tracks").select("track_id").join(
        cat.table("audio_vectors").select("track_id", F.lit(1).alias("v")), "track_id", "left")
    agg = flagged.agg(F.count(F.lit(1)).alias("total_tracks"), F.count("v").alias("with_vector"))
    pct = F.coalesce(F.round(F.try_divide(F.col("with_vector") * 100.0, F.col("total_tracks")), 2), F.lit(0.0))
    return agg.select("total_tracks", "with_vector", pct.alias("pct"))


def catalog_stats(spark, source) -> DataFrame:
    """Nine catalogue counts in one pass over a union of narrow projections."""
    cat = Catalog.of(spark, source)
    kinds = (cat.raw("user_account").select(F.lit("users").alias("kind"), F.col("user_status").alias("status"))
             .unionByName(cat.table("tracks").select(F.lit("tracks").alias("kind"), F.lit(None).cast("string").alias("status")))
             .unionByName(cat.table("albums").select(F.lit("albums").alias("kind"), F.lit(None).cast("string").alias("status")))
             .unionByName(cat.table("artists").select(F.lit("artists").alias("kind"), F.lit(None).cast("string").alias("status")))
             .unionByName(cat.raw("playlist_header").select(F.lit("playlists").alias("kind"), F.lit(None).cast("string").alias("status")))
             .unionByName(cat.table("genres").select(F.lit("genres").alias("kind"), F.lit(None).cast("string").alias("status"))))
    is_user = F.col("kind") == "users"
    return kinds.agg(
        F.count_if(is_user).alias("users"),
        F.count_if(is_user & (F.col("status") == "admin")).alias("admins"),
        F.count_if(is_user & (F.col("status") == "super_admin")).alias("super_admins"),
        F.count_if(is_user & (F.col("status") == "banned")).alias("banned"),
        F.count_if(F.col("kind") == "tracks").alias("tracks"),
        F.count_if(F.col("kind") == "albums").alias("albums"),
        F.count_if(F.col("kind") == "artists").alias("artists"),
        F.count_if(F.col("kind") == "playlists").alias("playlists"),
        F.count_if(F.col("kind") == "genres").alias("genres"))
