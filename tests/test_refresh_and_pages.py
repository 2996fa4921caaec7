"""Merging deliveries of tracks, and pages whose rows are named after they are ranked."""

from pyspark.sql import functions as F

from tessitura.catalog import Catalog
from tessitura.plans import browse
from tessitura.plans.maintenance import refresh_tracks


def test_refresh_names_what_changes(spark, scratch_dir):
    form = "track_id long, track_title string, track_genres array<long>, track_file string"
    stored = spark.createDataFrame([(1, "a", [1, 2], None), (2, "b", [1, 2], "x"), (3, "c", None, "x"), (4, "d", None, "x")], form)
    delivery = spark.createDataFrame([(1, "a", [1, 2], None), (2, None, [2, 1], "x"), (3, "c", None, None), (9, None, None, None)], form)
    cat = Catalog(spark, "none", output=scratch_dir)
    found = sorted(tuple(r) for r in refresh_tracks(cat, stored, delivery).collect())
    assert found == [(2, "updated", ["track_genres", "track_title"]), (3, "updated", ["track_file"]), (9, "inserted", [])]
    written = spark.read.parquet(f"{scratch_dir}/tracks")
    assert sorted(map(tuple, written.collect())) == [(1, "a", [1, 2], None), (2, None, [2, 1], "x"), (3, "c", None, None), (4, "d", None, "x"), (9, None, None, None)]
    assert refresh_tracks(Catalog(spark, "none"), written, delivery).count() == 0
    counts = spark.read.parquet(f"{scratch_dir}/track_refresh_counts")
    assert {r.change: r.tracks for r in counts.collect()} == {"inserted": 1, "updated": 2, "unchanged": 1}


def test_pages_equal_the_ranked_views(spark, data_dir):
    cat = Catalog(spark, f"{data_dir}/odd")
    tracks, albums = cat.table("track_features"), cat.table("album_features")
    for found, view, order in (
            (browse.list_tracks(spark, cat, 30, 5), tracks, [F.desc_nulls_first("track_listens"), F.asc("track_id")]),
            (browse.list_albums(spark, cat, None, 30, 5), albums, [F.desc_nulls_first("album_date_released"), F.asc("album_id")])):
        columns = [c for c in found.columns if c not in ("rank", "total")]
        want = [tuple(r) for r in view.orderBy(*order).select(columns).limit(35).collect()][5:]
        rows = found.orderBy("rank").collect()
        assert [tuple(r[c] for c in columns) for r in rows] == want and {r.total for r in rows} == {view.count()}
