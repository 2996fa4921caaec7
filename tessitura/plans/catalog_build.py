"""Build the whole catalogue from the raw exports, parents first, with rejects and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessitura.catalog import BUILT_TABLES, Catalog
from tessitura.plans.survey import clean_answers, preferences_from_responses, survey_users_from_responses
from tessitura.sources.tables import write_table

# Output table name -> loaded table, in load order (parents before children).
LOAD_ORDER = [(BUILT_TABLES[t], t) for t in (
    "genres", "albums", "album_rejects", "artists", "tracks", "licenses", "publishers", "audio",
    "credits", "credit_rejects", "track_genres", "song_scores", "song_ranks", "artist_scores",
    "temporal_features", "audio_vectors", "taste_profiles")]


def build_catalog(spark, source, out: str | None = None) -> DataFrame:
    """Clean and load every export into ``out`` (or the session's output folder); per-table row counts.

    Each table is written once and the next ones read the written parents, so
    lineage stays short.  Without an output folder the counts are computed on
    the lazily loaded tables.
    """
    cat = Catalog.of(spark, source)
    target = out or cat.output
    responses = cat.raw("survey_response")
    extra = {
        "survey_clean": clean_answers(responses),
        "survey_users": survey_users_from_responses(responses),
        "survey_user_preferences": preferences_from_responses(responses),
    }
    counts = []
    for name, table in LOAD_ORDER:
        df = cat.table(table)
        if target:
            path = write_table(df, target, name)
            df = spark.read.parquet(path)
            cat.pin(table, df)
        counts.append(df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows")))
    for name, df in extra.items():
        if target:
            df = spark.read.parquet(write_table(df, target, name))
        counts.append(df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows")))
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    if target:
        write_table(result, target, "load_counts")
    return result
