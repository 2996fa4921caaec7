"""Exports for downstream tools: quoted CSV of the track view, JSON lines of track details."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tessitura.catalog import Catalog
from tessitura.functions.text import flat_list
from tessitura.plans.browse import track_details
from tessitura.sources.files import nan_to_null_deep, write_csv, write_json_lines


def _target(cat: Catalog, path: str | None, name: str) -> str | None:
    if path:
        return path
    return f"{cat.output}/{name}" if cat.output else None


def export_tracks_csv(spark, source, path: str | None = None) -> DataFrame:
    """The track feature view as CSV: header, every field quoted, NULL token, arrays as JSON."""
    cat = Catalog.of(spark, source)
    df = cat.table("track_features")
    target = _target(cat, path, "tracks_csv")
    if target:
        write_csv(df, target)
    return df.select("track_id", "track_title", "track_listens", "album_ids", "artist_names")


def export_track_json(spark, source, path: str | None = None) -> DataFrame:
    """Track detail records as JSON lines, NaN turned to null at every depth, nulls kept."""
    cat = Catalog.of(spark, source)
    df = nan_to_null_deep(track_details(spark, cat))
    target = _target(cat, path, "track_details_json")
    if target:
        write_json_lines(df, target)
    return df.select("track_id", "track_title", "genre_titles", "first_album_id", "first_artist_id")


def flatten_list_literals(spark, source) -> DataFrame:
    """The track export with list literals as comma-separated text and all other text trimmed."""
    cat = Catalog.of(spark, source)
    export = cat.raw("track_export")
    return cat.publish("track_export_flat", export.select(*(flat_list(c).alias(c) if kind == "string" else c for c, kind in export.dtypes)))
