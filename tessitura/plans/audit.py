"""An audit of the references between tables: which ids are named but don't exist."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessitura.catalog import Catalog
from tessitura.functions.text import comma_integers, integer_text, trim_space


def one_id(column: str) -> Column:
    """The id in a column as an array; empty if there is none."""
    return F.array_compact(F.array(integer_text(column)))


def listed_ids(column: str) -> Column:
    """The different ids of a comma-separated list, with or without brackets."""
    return F.array_distinct(comma_integers(F.regexp_replace(trim_space(column), r"^\[|\]$", "")))


def parent_id(column: str) -> Column:
    """As ``one_id``, where 0 stands for no parent."""
    return F.filter(one_id(column), lambda i: i != 0)


#: Table -> column -> what it names, and how its ids are read.
REFERENCES = {
    "audio_analysis": {"track_id": ("track", one_id)},
    "playlist_entry": {"track_id": ("track", one_id), "playlist_id": ("playlist", one_id)},
    "taste_profile": {"listened_tracks": ("track", listed_ids), "user_id": ("user", one_id)},
    "favorite_list": {"user_favorite_tracks": ("track", listed_ids), "user_favorite_artist": ("artist", listed_ids),
                      "user_favorite_album": ("album", listed_ids), "user_favorite_genre": ("genre", listed_ids), "user_id": ("user", one_id)},
    "track_export": {"artist_id": ("artist", one_id), "album_id": ("album", one_id), "track_genres": ("genre", listed_ids)},
    "artist_embedding": {"artist_id": ("artist", one_id)},
    "genre_export": {"genre_parent_id": ("genre", parent_id)},
    "playlist_header": {"owner_user_id": ("user", one_id)},
    "user_account": {"user_id_form": ("survey answer", one_id)},
}


def existing_ids(cat: Catalog) -> DataFrame:
    """kind and id of everything that can be named."""
    tables = {"track": (cat.raw("track_export"), "track_id"), "artist": (cat.raw("artist_export"), "artist_id"),
              "album": (cat.table("albums"), "album_id"), "genre": (cat.raw("genre_export"), "genre_id"),
              "user": (cat.raw("user_account"), "user_id"), "playlist": (cat.raw("playlist_header"), "playlist_id"),
              "survey answer": (cat.raw("survey_response"), "response_id")}
    return reduce(DataFrame.unionByName, (df.select(F.lit(kind).alias("kind"), F.col(key).alias("id")) for kind, (df, key) in tables.items())).distinct()


def named_ids(cat: Catalog) -> DataFrame:
    """One row per table row and reference: reference (table.column), kind and ids, in one pass over each table."""
    def of_table(table, columns):
        each = [F.struct(F.lit(f"{table}.{column}").alias("reference"), F.lit(kind).alias("kind"), read(column).alias("ids"))
                for column, (kind, read) in columns.items()]
        return cat.raw(table).select(F.explode(F.array(*each)).alias("r")).select("r.*")
    return reduce(DataFrame.unionByName, (of_table(*item) for item in REFERENCES.items()))


def audit_references(spark, source) -> DataFrame:
    """Every id that a table names but that doesn't exist, with the number of rows naming it.

    With an output folder, ``reference_checks`` tells for each reference how many rows were checked, and how many of
    them name a missing id.
    """
    cat = Catalog.of(spark, source)
    named, existing = named_ids(cat), existing_ids(cat)
    counts = named.select("reference", "kind", F.explode("ids").alias("id")).groupBy("reference", "kind", "id").agg(F.count("*").alias("row_count"))
    missing = cat.publish("missing_references", counts.join(existing, ["kind", "id"], "left_anti").select("reference", F.col("id").alias("missing_id"), "row_count"))
    if cat.output:
        rows = named.withColumn("row", F.monotonically_increasing_id())
        faulty = (rows.select("reference", "row", F.explode("ids").alias("missing_id")).join(missing, ["reference", "missing_id"], "left_semi")
                  .groupBy("reference", "row").agg(F.lit(1).alias("n")).groupBy("reference").agg(F.count("*").alias("rows_with_missing")))
        checks = named.groupBy("reference").agg(F.count("*").alias("rows_checked")).join(faulty, "reference", "left")
        cat.publish("reference_checks", checks.fillna(0, ["rows_with_missing"]))
    return missing
