"""Load jobs: raw catalogue exports to keyed, typed catalogue tables.

Each export is text, with a ``line_no`` giving its position in the export file.
"First row wins" and "last row wins" follow ``line_no`` (never the scan order),
through ``min_by``/``max_by`` aggregations that combine map-side.  Parent checks
are left joins to de-duplicated parent keys.

Builders (``build_*``) take a :class:`Catalog` and return lazy DataFrames; the
jobs (``load_*``) take ``(spark, source)``, publish what they write when the
session names an output folder, and return the loaded table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessitura.catalog import Catalog
from tessitura.functions import text as T
from tessitura.operators.references import check_references, count_by
from tessitura.operators.rows import keep_first, keep_last
from tessitura.sources.files import read_csv_headed
from tessitura.sources.tables import require_columns, write_table

AUDIO_FEATURES = ["acousticness", "danceability", "energy", "instrumentalness",
                  "liveness", "speechiness", "tempo", "valence"]
TEMPORAL_COLUMNS = [f"temporal_features_{i:03d}" for i in range(224)]
AUDIO_VECTOR_SIZE = 224

GENRE_COLUMNS = ["genre_id", "line_no", "genre_parent_id", "genre_title", "genre_handle",
                 "genre_color", "top_level", "n_tracks"]
TRACK_COLUMNS = ["track_id", "line_no", "album_id", "artist_id", "track_title", "track_duration",
                 "track_genre_top", "track_genres", "track_listens", "track_favorites",
                 "track_interest", "track_date_recorded", "track_date_created", "track_composer",
                 "track_lyricist", "track_tags", "track_number", "track_bit_rate",
                 "track_language_code", "track_file", "track_image_file"]
ALBUM_COLUMNS = ["album_id", "line_no", "album_handle", "album_title", "album_type", "album_tracks",
                 "album_information", "album_favorites", "album_image_file", "album_listens",
                 "album_comments", "album_date_released", "album_date_created", "album_engineer",
                 "album_producer", "tags"]
ARTIST_COLUMNS = ["artist_id", "line_no", "artist_name", "artist_bio", "artist_related_projects",
                  "artist_favorites", "artist_image_file", "artist_active_year_begin",
                  "artist_active_year_end", "artist_location", "artist_website", "artist_latitude",
                  "artist_longitude", "artist_associated_labels", "artist_members", "tags"]


# ---------------------------------------------------------------- genres
def genres_from_export(raw: DataFrame) -> DataFrame:
    require_columns(raw, GENRE_COLUMNS, "genre_export")
    first = keep_first(raw, "genre_id", "line_no")
    return first.select(
        "genre_id", "genre_parent_id", "genre_title", "genre_handle", "genre_color",
        F.coalesce(T.trim_space("top_level") != F.lit("0"), F.lit(True)).alias("top_level"),
        T.integer_text("n_tracks").alias("tracks"),
    )


def build_genres(cat: Catalog) -> DataFrame:
    return genres_from_export(cat.raw("genre_export"))


def load_genres(spark, source) -> DataFrame:
    """Genre table: first export row per genre id; ``top_level`` false only for '0'."""
    cat = Catalog.of(spark, source)
    return cat.publish("genre", cat.table("genres"))


# ---------------------------------------------------------------- tracks
_TRACK_STRINGS = ["track_title", "track_duration", "track_genre_top", "track_genres",
                  "track_listens", "track_favorites", "track_interest", "track_date_recorded",
                  "track_date_created", "track_composer", "track_lyricist", "track_tags",
                  "track_number", "track_bit_rate", "track_language_code"]


def tracks_from_export(raw: DataFrame) -> DataFrame:
    require_columns(raw, TRACK_COLUMNS, "track_export")
    first = F.min_by(F.struct(*[F.col(c) for c in _TRACK_STRINGS]), "line_no").alias("f")
    last = F.max_by(F.struct("track_file", "track_image_file"), "line_no").alias("l")
    rows = raw.groupBy("track_id").agg(first, last)
    c = {name: T.clean_string(F.col(f"f.{name}")) for name in _TRACK_STRINGS}
    return rows.select(
        "track_id",
        c["track_title"].alias("track_title"),
        T.minutes_seconds(c["track_duration"]).alias("track_duration"),
        c["track_genre_top"].alias("track_genre_top"),
        T.integer_list(c["track_genres"]).alias("track_genres"),
        T.integer_text(c["track_listens"]).alias("track_listens"),
        T.integer_text(c["track_favorites"]).alias("track_favorites"),
        T.decimal_text(c["track_interest"]).alias("track_interest"),
        T.parse_date(c["track_date_recorded"], "yyyy-MM-dd").alias("track_date_recorded"),
        T.parse_date(c["track_date_created"], "yyyy-MM-dd HH:mm:ss").alias("track_date_created"),
        c["track_composer"].alias("track_composer"),
        c["track_lyricist"].alias("track_lyricist"),
        T.quoted_items(c["track_tags"]).alias("track_tags"),
        T.integer_text(c["track_number"], "int").alias("track_number"),
        T.integer_text(c["track_bit_rate"]).alias("track_bit_rate"),
        c["track_language_code"].alias("track_language_code"),
        T.clean_string(F.col("l.track_file")).alias("track_file"),
        T.clean_string(F.col("l.track_image_file")).alias("track_image_file"),
    )


def build_tracks(cat: Catalog) -> DataFrame:
    return tracks_from_export(cat.raw("track_export"))


def load_tracks(spark, source) -> DataFrame:
    """Track table: one typed row per track, first row wins except file paths (last wins)."""
    cat = Catalog.of(spark, source)
    return cat.publish("tracks", cat.table("tracks"))


def known_track_ids(cat: Catalog) -> DataFrame:
    """Ids of every track in the export (the parent set of per-track feature tables)."""
    return cat.raw("track_export").select("track_id").distinct()


# ---------------------------------------------------------------- albums
def album_load_from_export(raw: DataFrame) -> DataFrame:
    """Every album row with a ``reject`` flag: id, comments or listens not integer text."""
    require_columns(raw, ALBUM_COLUMNS, "album_export")
    bad = (T.integer_text("album_id").isNull() | T.integer_text("album_comments").isNull()
           | T.integer_text("album_listens").isNull())
    return raw.withColumn("rejected", bad)


def build_album_load(cat: Catalog) -> DataFrame:
    return album_load_from_export(cat.raw("album_export"))


def albums_from_kept(kept: DataFrame) -> DataFrame:
    typed = kept.withColumn("album_key", T.integer_text("album_id"))
    first = keep_first(typed, "album_key", "line_no", columns=ALBUM_COLUMNS)
    return first.select(
        F.col("album_key").alias("album_id"),
        "album_handle", "album_title", "album_type",
        T.integer_text("album_tracks").alias("album_tracks"),
        T.clean_rich_text("album_information").alias("album_information"),
        T.integer_text("album_favorites").alias("album_favorites"),
        "album_image_file",
        T.integer_text("album_listens").alias("album_listens"),
        F.col("tags").alias("album_tags"),
        T.parse_date("album_date_released", *T.US_DATE_PATTERNS).alias("album_date_released"),
        T.parse_date("album_date_created", *T.US_DATE_PATTERNS).alias("album_date_created"),
        "album_engineer", "album_producer",
    )


def build_albums(cat: Catalog) -> DataFrame:
    return albums_from_kept(cat.table("album_load").filter(~F.col("rejected")))


def build_album_rejects(cat: Catalog) -> DataFrame:
    return cat.table("album_load").filter(F.col("rejected")).drop("rejected")


def load_albums(spark, source) -> DataFrame:
    """Album table: malformed rows quarantined, then the first row per id with clean text."""
    cat = Catalog.of(spark, source)
    if cat.output:
        cat.publish("album_rejects", cat.table("album_rejects"))
        counts = cat.table("album_load").groupBy(
            F.when(F.col("rejected"), "rejected").otherwise("kept").alias("outcome")
        ).agg(F.count(F.lit(1)).alias("rows"))
        cat.publish("album_load_counts", counts)
    return cat.publish("album", cat.table("albums"))


# ---------------------------------------------------------------- artists
_ARTIST_STRINGS = [c for c in ARTIST_COLUMNS if c not in ("artist_id", "line_no")]


def artists_from_export(raw: DataFrame) -> DataFrame:
    require_columns(raw, ARTIST_COLUMNS, "artist_export")
    first = keep_first(raw, "artist_id", "line_no", columns=_ARTIST_STRINGS)
    c = {n: T.clean_string(F.col(n), T.ARTIST_TAG_PATTERN) for n in _ARTIST_STRINGS}
    return first.select(
        "artist_id",
        c["artist_name"].alias("artist_name"),
        c["artist_bio"].alias("artist_bio"),
        c["artist_related_projects"].alias("artist_related_projects"),
        T.integer_text(c["artist_favorites"]).alias("artist_favorites"),
        c["artist_image_file"].alias("artist_image_file"),
        T.year_or_us_date(c["artist_active_year_begin"]).alias("artist_active_year_begin"),
        T.year_or_us_date(c["artist_active_year_end"]).alias("artist_active_year_end"),
        c["artist_location"].alias("artist_location"),
        c["artist_website"].alias("artist_website"),
        T.decimal_text(c["artist_latitude"]).alias("artist_latitude"),
        T.decimal_text(c["artist_longitude"]).alias("artist_longitude"),
        c["artist_associated_labels"].alias("artist_associated_labels"),
        c["artist_members"].alias("artist_members"),
        c["tags"].alias("artist_tags"),
    )


def build_artists(cat: Catalog) -> DataFrame:
    return artists_from_export(cat.raw("artist_export"))


def load_artists(spark, source) -> DataFrame:
    """Artist table: first row per id; HTML stripped; years, coordinates and counters parsed."""
    cat = Catalog.of(spark, source)
    return cat.publish("artist", cat.table("artists"))


# ---------------------------------------------------------------- audio
_SONG_SCORES = {"song_currency": "social_features_song_currency",
                "song_hotttnesss": "social_features_song_hotttnesss"}
_SONG_RANKS = {"song_currency_rank": "ranks_song_currency_rank",
               "song_hotttnesss_rank": "ranks_song_hotttnesss_rank"}


def build_audio_facts(cat: Catalog) -> DataFrame:
    """One pass over the analysis rows of known tracks for the three narrow per-track tables.

    Audio features come from the first row, song scores from the first row
    having a score (``min_by`` skips rows whose ordering value is NULL), song
    ranks from the last row.
    """
    rows = _known_audio(cat)
    has_score = F.lit(False)
    for c in _SONG_SCORES.values():
        has_score = has_score | T.nan_to_null(c).isNotNull()
    return rows.groupBy("track_id").agg(
        F.min_by(F.struct(*[F.col(f"audio_features_{f}").alias(f) for f in AUDIO_FEATURES]), "line_no").alias("audio"),
        F.min_by(F.struct(*[F.col(src).alias(dst) for dst, src in _SONG_SCORES.items()]),
                 F.when(has_score, F.col("line_no"))).alias("scores"),
        F.max_by(F.struct(*[F.col(src).alias(dst) for dst, src in _SONG_RANKS.items()]), "line_no").alias("ranks"))


def build_audio(cat: Catalog) -> DataFrame:
    facts = cat.table("audio_facts")
    return facts.select("track_id", *[T.decimal_text(F.col(f"audio.{f}")).alias(f) for f in AUDIO_FEATURES])


def audio_skipped(cat: Catalog) -> DataFrame:
    """Audio rows naming a track absent from the track export."""
    return cat.raw("audio_analysis").join(known_track_ids(cat), "track_id", "left_anti")


def load_audio(spark, source) -> DataFrame:
    """Eight audio features of known tracks as doubles; unknown tracks skipped and counted."""
    cat = Catalog.of(spark, source)
    if cat.output:
        cat.publish("audio_skipped_count",
                    audio_skipped(cat).agg(F.count(F.lit(1)).alias("skipped_rows")))
    return cat.publish("audio", cat.table("audio"))


# ---------------------------------------------------------------- licences, publishers
def build_licenses(cat: Catalog) -> DataFrame:
    return cat.raw("track_export").select(
        "line_no", "track_id",
        T.blank_to_null("license_title").alias("license_title"),
        T.blank_to_null("license_url").alias("license_url"))


def load_licenses(spark, source) -> DataFrame:
    """One licence row per export row, repeated tracks included."""
    cat = Catalog.of(spark, source)
    return cat.publish("license", cat.table("licenses"))


def build_publishers(cat: Catalog) -> DataFrame:
    named = cat.raw("track_export").select(
        "track_id", "line_no", T.trim_space("track_publisher").alias("publisher_name")
    ).filter(F.col("publisher_name") != "")
    first = keep_first(named, "track_id", "line_no", columns=["publisher_name"])
    return first.select(F.col("track_id").alias("publisher_id"), "publisher_name")


def load_publishers(spark, source) -> DataFrame:
    """Publisher names; the publisher id is the track id of the first naming row."""
    cat = Catalog.of(spark, source)
    return cat.publish("publisher", cat.table("publishers"))


# ---------------------------------------------------------------- CSV import
def import_tracks_csv(spark, path: str, output: str | None = None) -> DataFrame:
    """A track export as CSV with several header rows, as text but for the ids; rows with too many fields are reported."""
    rows, rejects = read_csv_headed(spark, path, "track_id")
    if output:
        write_table(rejects, output, "track_import_rejects")
    return rows.withColumns({c: F.col(c).cast("bigint") for c in ("track_id", "line_no") if c in rows.columns})


# ---------------------------------------------------------------- credits
def build_credit_links(cat: Catalog) -> DataFrame:
    links = cat.raw("track_export").select(
        "line_no",
        T.integer_text("artist_id").alias("artist_id"),
        T.integer_text("album_id").alias("album_id"),
        "track_id")
    return check_references(links, [
        ("album_id", cat.table("albums"), "album_id", "album"),
        ("artist_id", cat.raw("artist_export"), "artist_id", "artist"),
    ], reason_col="reason")


def build_credits(cat: Catalog) -> DataFrame:
    valid, _ = cat.table("credit_links")
    return valid.select("artist_id", "album_id", "track_id").distinct()


def build_credit_rejects(cat: Catalog) -> DataFrame:
    _, rejected = cat.table("credit_links")
    return rejected


def load_credits(spark, source) -> DataFrame:
    """Artist-album-track credits whose album and artist exist; others rejected with a reason."""
    cat = Catalog.of(spark, source)
    if cat.output:
        rejected = cat.publish("credit_rejects", cat.table("credit_rejects"))
        valid, _ = cat.table("credit_links")
        counts = count_by(rejected, "reason").unionByName(
            valid.agg(F.lit("accepted").alias("reason"), F.count(F.lit(1)).alias("rows")))
        cat.publish("credit_counts", counts)
    return cat.publish("artist_album_track", cat.table("credits"))


def build_track_genres_table(cat: Catalog) -> DataFrame:
    pairs = cat.table("tracks").select("track_id", F.explode("track_genres").alias("genre_id"))
    known = cat.raw("genre_export").select("genre_id").distinct()
    return pairs.join(known, "genre_id", "left_semi").select("track_id", "genre_id").distinct()


def build_track_genres(spark, source) -> DataFrame:
    """Track-genre bridge from each loaded track's genre id list; unknown ids dropped."""
    cat = Catalog.of(spark, source)
    return cat.publish("track_genre", cat.table("track_genres"))


# ---------------------------------------------------------------- scores, ranks, vectors
def _known_audio(cat: Catalog) -> DataFrame:
    return cat.raw("audio_analysis").join(known_track_ids(cat), "track_id", "left_semi")


def build_song_scores(cat: Catalog) -> DataFrame:
    facts = cat.table("audio_facts").filter(F.col("scores").isNotNull())
    return facts.select("track_id", *[F.col(f"scores.{c}").alias(c) for c in _SONG_SCORES])


def load_song_scores(spark, source) -> DataFrame:
    """Two song scores per known track; all-missing rows dropped; first remaining row wins."""
    cat = Catalog.of(spark, source)
    return cat.publish("song_social_score", cat.table("song_scores"))


def build_song_ranks(cat: Catalog) -> DataFrame:
    return cat.table("audio_facts").select("track_id", *[F.col(f"ranks.{c}").alias(c) for c in _SONG_RANKS])


def load_song_ranks(spark, source) -> DataFrame:
    """Two song ranks per known track; the last row wins, NULLs included."""
    cat = Catalog.of(spark, source)
    return cat.publish("song_rank", cat.table("song_ranks"))


_ARTIST_SCORE_SOURCES = {
    "artist_discovery": "social_features_artist_discovery",
    "artist_familiarity": "social_features_artist_familiarity",
    "artist_hotttnesss": "social_features_artist_hotttnesss",
    "artist_discovery_rank": "ranks_artist_discovery_rank",
    "artist_familiarity_rank": "ranks_artist_familiarity_rank",
    "artist_hotttnesss_rank": "ranks_artist_hotttnesss_rank",
}


def build_artist_scores(cat: Catalog) -> DataFrame:
    first_rows = keep_first(cat.raw("track_export").select("track_id", "line_no", "artist_id"),
                            "track_id", "line_no")
    track_artist = first_rows.select("track_id", T.integer_text("artist_id").alias("artist_id")).join(
        cat.raw("artist_export").select("artist_id").distinct(), "artist_id", "left_semi")
    rows = cat.raw("audio_analysis").select("track_id", "line_no", *_ARTIST_SCORE_SOURCES.values())
    rows = rows.join(track_artist, "track_id")
    last = keep_last(rows, "artist_id", "line_no", columns=list(_ARTIST_SCORE_SOURCES.values()))
    return last.select("artist_id", *[F.col(src).alias(dst) for dst, src in _ARTIST_SCORE_SOURCES.items()])


def load_artist_scores(spark, source) -> DataFrame:
    """Artist scores and ranks from the last analysis row of any of the artist's tracks."""
    cat = Catalog.of(spark, source)
    df = cat.table("artist_scores")
    if cat.output:
        cat.publish("artist_social_score", df.select("artist_id", *list(_ARTIST_SCORE_SOURCES)[:3]))
        cat.publish("artist_rank", df.select("artist_id", *list(_ARTIST_SCORE_SOURCES)[3:]))
    return df


def build_temporal_features(cat: Catalog) -> DataFrame:
    any_value = F.lit(False)
    for c in TEMPORAL_COLUMNS:
        any_value = any_value | T.nan_to_null(c).isNotNull()
    rows = _known_audio(cat).filter(any_value)
    return keep_first(rows, "track_id", "line_no", columns=TEMPORAL_COLUMNS)


def load_temporal_features(spark, source) -> DataFrame:
    """The 224 temporal values per known track; all-missing rows dropped; first row wins."""
    cat = Catalog.of(spark, source)
    return cat.publish("temporal_features", cat.table("temporal_features"))


def build_audio_vectors(cat: Catalog) -> DataFrame:
    last = keep_last(_known_audio(cat), "track_id", "line_no", columns=TEMPORAL_COLUMNS)
    vector = F.array(*[F.coalesce(T.nan_to_null(c), F.lit(0.0)) for c in TEMPORAL_COLUMNS])
    return last.select("track_id", vector.alias("audio_vector"))


def load_audio_vectors(spark, source) -> DataFrame:
    """One zero-filled 224-value vector per known track; the last row wins."""
    cat = Catalog.of(spark, source)
    df = cat.table("audio_vectors")
    df = df.withColumn("audio_vector", F.when(F.size("audio_vector") == AUDIO_VECTOR_SIZE, F.col("audio_vector"))
                       .otherwise(F.raise_error(F.lit("audio vector of wrong length"))))
    return cat.publish("temporal_features_vectors", df)


# ---------------------------------------------------------------- taste profiles
def taste_profiles_from_export(raw: DataFrame) -> DataFrame:
    require_columns(raw, ["user_id", "line_no"], "taste_profile")
    cols = [c for c in raw.columns if c not in ("user_id", "line_no")]
    first = keep_first(raw, "user_id", "line_no", columns=cols)
    genres = F.filter(F.transform(F.split("user_favorite_genre", ";"), T.trim_space),
                      lambda g: g != "")
    return first.select(
        "user_id",
        T.integer_text("user_age", "int").alias("user_age"),
        T.integer_text("user_listening_duration", "int").alias("user_listening_duration"),
        "user_average_duration", "user_status", "user_favorite_hour",
        genres.alias("user_favorite_genres"),
        T.quoted_items("user_favorite_languages").alias("user_favorite_languages"),
        T.quoted_items("user_favorite_platforms").alias("user_favorite_platforms"),
        "user_gender", "user_job", "user_tags",
        T.integer_list("listened_tracks").alias("listened_tracks"),
    )


def build_taste_profiles(cat: Catalog) -> DataFrame:
    return taste_profiles_from_export(cat.raw("taste_profile"))


def load_taste_profiles(spark, source) -> DataFrame:
    """Replace the taste-profile table: first row per user, packed lists decoded."""
    cat = Catalog.of(spark, source)
    return cat.publish("user_fake", cat.table("taste_profiles"))
