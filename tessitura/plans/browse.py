"""Browsing queries: pages of tracks, artists, albums and genres, and detail records.

Global pages take the top rows with a distributed take-ordered and rank only
those; per-parent pages (an artist's tracks, a genre's credits) rank with
``row_number`` filtered by a literal, which Spark pre-limits per partition
before the shuffle, so a genre holding a third of all tracks stays cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessitura.catalog import Catalog
from tessitura.operators.rows import page, top_k
from tessitura.plans.views import album_artists, named_credits, summarise_credits


def _on_page(credits: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """The credits of the rows of a page, of which there are no more than the page's limit."""
    return credits.join(F.broadcast(rows.select(key)), key, "left_semi")


def list_tracks(spark, source, limit: int = 50, offset: int = 0) -> DataFrame:
    """Tracks by listens, most listened first (unknown listens first), with the total."""
    cat = Catalog.of(spark, source)
    tracks = cat.table("tracks").select("track_id", "track_title", "track_listens")
    out = page(tracks, [F.col("track_listens").desc_nulls_first(), F.col("track_id").asc()], limit, offset)
    names = summarise_credits(named_credits(cat, _on_page(cat.table("credits"), out, "track_id")))
    return out.join(names, "track_id", "left").select("rank", "track_id", "track_title", "track_listens", "artist_names",
                      "album_titles", "total")


def track_details(spark, source) -> DataFrame:
    """Detail record of every track: genre titles and its first album and first artist."""
    cat = Catalog.of(spark, source)
    titles = (cat.table("track_genres")
              .join(cat.table("genres").select("genre_id", "genre_title"), "genre_id")
              .groupBy("track_id").agg(F.array_sort(F.collect_list("genre_title")).alias("genre_titles")))
    firsts = cat.table("credit_summary").select("track_id", "first_album_id", "first_artist_id")
    albums = cat.table("albums").select(F.col("album_id").alias("first_album_id"),
                                        F.col("album_title").alias("first_album_title"))
    artists = cat.table("artists").select(F.col("artist_id").alias("first_artist_id"),
                                          F.col("artist_name").alias("first_artist_name"))
    df = (cat.table("tracks").select("track_id", "track_title", "track_listens", "track_duration")
          .join(titles, "track_id", "left")
          .join(firsts, "track_id", "left")
          .join(albums, "first_album_id", "left")
          .join(artists, "first_artist_id", "left"))
    return df.select(
        "track_id", "track_title", "track_listens", "track_duration",
        F.coalesce("genre_titles", F.array().cast("array<string>")).alias("genre_titles"),
        "first_album_id", "first_album_title", "first_artist_id", "first_artist_name")


def list_artists(spark, source, limit: int = 50, offset: int = 0) -> DataFrame:
    """Artists by favourites, most favourited first, with the total artist count."""
    artists = Catalog.of(spark, source).table("artists").select(
        "artist_id", "artist_name", "artist_favorites")
    out = page(artists, [F.col("artist_favorites").desc_nulls_first(), F.col("artist_id").asc()],
               limit, offset)
    return out.select("rank", "artist_id", "artist_name", "artist_favorites", "total")


def artist_tracks(spark, source, limit: int = 50, offset: int = 0) -> DataFrame:
    """Per artist, a page of its credited (track, album) pairs by listens, with its track count."""
    cat = Catalog.of(spark, source)
    pairs = cat.table("credits").select("artist_id", "track_id", "album_id").distinct()
    totals = pairs.groupBy("artist_id").agg(F.countDistinct("track_id").alias("total"))
    rows = (pairs.join(cat.table("tracks").select("track_id", "track_title", "track_listens"), "track_id")
            .join(cat.table("albums").select("album_id", "album_title"), "album_id", "left"))
    ranked = top_k(rows, "artist_id", [F.col("track_listens").desc_nulls_first(),
                                       F.col("track_id").asc(), F.col("album_id").asc()],
                   limit, offset=offset)
    return ranked.join(totals, "artist_id").select(
        "artist_id", "rank", "track_id", "album_id", "track_title", "track_listens",
        "album_title", "total")


def list_albums(spark, source, title: str | None = None, limit: int = 50,
                offset: int = 0) -> DataFrame:
    """Albums newest release first, optionally by a case-blind title substring, with the total."""
    cat = Catalog.of(spark, source)
    albums = cat.table("albums").select("album_id", "album_title", "album_date_released")
    if title is not None:
        albums = albums.filter(F.col("album_title").ilike(F.lit(f"%{title}%")))
    out = page(albums, [F.col("album_date_released").desc_nulls_first(), F.col("album_id").asc()], limit, offset)
    return out.join(album_artists(cat, _on_page(cat.table("credits"), out, "album_id")), "album_id", "left").select("rank", "album_id", "album_title", "album_date_released", "artists", "total")


def album_tracks(spark, source, limit: int = 50, offset: int = 0) -> DataFrame:
    """Per album, a page of its credits by track number then title, with co-credited artists."""
    cat = Catalog.of(spark, source)
    credits = named_credits(cat).select("album_id", "track_id", "artist_id", "artist_name")
    per_track = credits.groupBy("album_id", "track_id").agg(
        F.array_sort(F.collect_set("artist_name")).alias("track_artists"))
    totals = credits.groupBy("album_id").agg(F.count(F.lit(1)).alias("total"))
    rows = (credits.join(cat.table("tracks").select("track_id", "track_number", "track_title"), "track_id")
            .join(per_track, ["album_id", "track_id"]))
    ranked = top_k(rows, "album_id", [F.col("track_number").asc_nulls_last(),
                                      F.col("track_title").asc_nulls_last(),
                                      F.col("track_id").asc(), F.col("artist_id").asc()],
                   limit, offset=offset)
    return ranked.join(totals, "album_id").select(
        "album_id", "rank", "track_id", "artist_id", "track_number", "track_title",
        "track_artists", "total")


def list_genres(spark, source, limit: int = 500, offset: int = 0) -> DataFrame:
    """Genres by stored track count, largest first, with the total genre count."""
    genres = Catalog.of(spark, source).table("genres").select(
        "genre_id", "genre_title", "genre_parent_id", "genre_color", "tracks")
    out = page(genres, [F.col("tracks").desc_nulls_first(), F.col("genre_id").asc()], limit, offset)
    return out.select("rank", "genre_id", "genre_title", "genre_parent_id", "genre_color",
                      "tracks", "total")


def genre_tracks(spark, source, limit: int = 50, offset: int = 0) -> DataFrame:
    """Per genre, a page of the credits of its tracks by listens; uncredited tracks count in the total."""
    cat = Catalog.of(spark, source)
    bridge = cat.table("track_genres")
    totals = bridge.groupBy("genre_id").agg(F.countDistinct("track_id").alias("total"))
    rows = (bridge.join(named_credits(cat), "track_id")
            .join(cat.table("tracks").select("track_id", "track_title", "track_listens"), "track_id"))
    ranked = top_k(rows, "genre_id", [F.col("track_listens").desc_nulls_first(),
                                      F.col("track_id").asc(), F.col("album_id").asc(),
                                      F.col("artist_id").asc()], limit, offset=offset)
    return ranked.join(totals, "genre_id").select(
        "genre_id", "rank", "track_id", "album_id", "artist_id", "track_title", "track_listens",
        "artist_name", "album_title", "total")
