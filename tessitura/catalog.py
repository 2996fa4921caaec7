"""A catalogue: raw export tables in one folder plus the tables loaded from them.

Loaded tables (``tracks``, ``albums``, ``credits`` ...) are built lazily by the
load jobs and memoised per catalogue, so a query that needs tracks three times
builds one DataFrame and Spark reuses the exchange.  When the session names an
output folder (``tessitura.output.dir``), jobs publish what they write there and
continue from the written table, which also cuts lineage.
"""

from __future__ import annotations

import importlib

from pyspark.sql import DataFrame, SparkSession

from tessitura.session import output_dir
from tessitura.sources.tables import read_table, write_table

# Loaded table name -> "module:function" building it from a Catalog.
_BUILDERS = {
    "genres": "tessitura.plans.load:build_genres",
    "tracks": "tessitura.plans.load:build_tracks",
    "album_load": "tessitura.plans.load:build_album_load",
    "albums": "tessitura.plans.load:build_albums",
    "album_rejects": "tessitura.plans.load:build_album_rejects",
    "artists": "tessitura.plans.load:build_artists",
    "audio_facts": "tessitura.plans.load:build_audio_facts",
    "audio": "tessitura.plans.load:build_audio",
    "licenses": "tessitura.plans.load:build_licenses",
    "publishers": "tessitura.plans.load:build_publishers",
    "credit_links": "tessitura.plans.load:build_credit_links",
    "credits": "tessitura.plans.load:build_credits",
    "credit_rejects": "tessitura.plans.load:build_credit_rejects",
    "track_genres": "tessitura.plans.load:build_track_genres_table",
    "song_scores": "tessitura.plans.load:build_song_scores",
    "song_ranks": "tessitura.plans.load:build_song_ranks",
    "artist_scores": "tessitura.plans.load:build_artist_scores",
    "temporal_features": "tessitura.plans.load:build_temporal_features",
    "audio_vectors": "tessitura.plans.load:build_audio_vectors",
    "taste_profiles": "tessitura.plans.load:build_taste_profiles",
    "survey_users": "tessitura.plans.survey:build_survey_users",
    "checked_reactions": "tessitura.plans.reactions:build_checked_reactions",
    "valid_reactions": "tessitura.plans.reactions:build_valid_reactions",
    "reaction_rejects": "tessitura.plans.reactions:build_reaction_rejects",
    "reaction_state": "tessitura.plans.reactions:build_reaction_state",
    "track_vectors": "tessitura.plans.recommend:build_track_vectors",
    "credit_summary": "tessitura.plans.views:build_credit_summary",
    "track_features": "tessitura.plans.views:build_track_features",
    "album_features": "tessitura.plans.views:build_album_features",
}


# Loaded table name -> table name written by the catalogue build.
BUILT_TABLES = {
    "genres": "genre", "albums": "album", "album_rejects": "album_rejects", "artists": "artist",
    "tracks": "tracks", "licenses": "license", "publishers": "publisher", "audio": "audio",
    "credits": "artist_album_track", "credit_rejects": "credit_rejects", "track_genres": "track_genre",
    "song_scores": "song_social_score", "song_ranks": "song_rank", "artist_scores": "artist_scores",
    "temporal_features": "temporal_features", "audio_vectors": "temporal_features_vectors",
    "taste_profiles": "user_fake",
}


class Catalog:
    """Raw exports in ``source`` and the catalogue tables derived from them.

    With ``built`` (a folder written by the catalogue build), loaded tables are
    read from there instead of being derived again from the raw exports.
    """

    def __init__(self, spark: SparkSession, source: str, output: str | None = None,
                 built: str | None = None):
        self.spark = spark
        self.source = source.rstrip("/")
        self.output = output if output is not None else output_dir(spark)
        self.built = built.rstrip("/") if built else None
        self._memo: dict[str, DataFrame] = {}

    @classmethod
    def of(cls, spark: SparkSession, source) -> "Catalog":
        return source if isinstance(source, Catalog) else cls(spark, source)

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source, name)

    def table(self, name: str) -> DataFrame:
        if name not in self._memo and self.built and name in BUILT_TABLES:
            self._memo[name] = self.spark.read.parquet(f"{self.built}/{BUILT_TABLES[name]}")
        if name not in self._memo:
            module, func = _BUILDERS[name].split(":")
            self._memo[name] = getattr(importlib.import_module(module), func)(self)
        return self._memo[name]

    def pin(self, name: str, df: DataFrame) -> None:
        """Use ``df`` (for example a written copy) as loaded table ``name`` from now on."""
        self._memo[name] = df

    def publish(self, name: str, df: DataFrame, fmt: str = "parquet") -> DataFrame:
        """Write ``df`` as table ``name`` when an output folder is set, and read it back."""
        if not self.output:
            return df
        path = write_table(df, self.output, name, fmt=fmt)
        return self.spark.read.format(fmt).load(path)
