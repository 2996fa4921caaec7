"""Jobs over the generated catalogue tables (smallest scale and the odd copy)."""

import os

import pytest
from pyspark.sql import functions as F

from tessitura import Catalog
from tessitura.plans import browse, load, reactions, recommend, search


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def source(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_dir.rstrip("/")), request.param)
    return path


def test_loaded_tables_are_keyed(spark, source):
    cat = Catalog(spark, source)
    for table, key in [("genres", ["genre_id"]), ("tracks", ["track_id"]), ("albums", ["album_id"]),
                       ("artists", ["artist_id"]), ("audio", ["track_id"]), ("credits", ["artist_id", "album_id", "track_id"]),
                       ("audio_vectors", ["track_id"]), ("taste_profiles", ["user_id"])]:
        df = cat.table(table)
        assert df.count() == df.select(*key).distinct().count(), table
    assert cat.table("audio_vectors").filter(F.size("audio_vector") != 224).count() == 0


def test_albums_kept_plus_rejected_is_input(spark, source):
    cat = Catalog(spark, source)
    loaded = cat.table("album_load")
    assert loaded.filter(~F.col("rejected")).count() + cat.table("album_rejects").count() == cat.raw("album_export").count()


def test_track_first_row_but_last_file(spark, source):
    cat = Catalog(spark, source)
    raw = cat.raw("track_export")
    dup = raw.groupBy("track_id").count().filter("count > 1").select("track_id").limit(1).collect()
    if not dup:
        pytest.skip("no repeated track")
    tid = dup[0].track_id
    rows = raw.filter(F.col("track_id") == tid).orderBy("line_no").collect()
    got = cat.table("tracks").filter(F.col("track_id") == tid).first()
    assert got.track_listens == load.tracks_from_export(raw.filter(F.col("line_no") == rows[0].line_no)).first().track_listens
    last_file = rows[-1].track_file
    assert got.track_file == (None if last_file is None or not last_file.strip() else last_file)


def test_pages_and_totals(spark, source):
    cat = Catalog(spark, source)
    out = browse.list_tracks(spark, cat).collect()
    n = cat.table("tracks").count()
    assert len(out) == min(50, n) and {r.total for r in out} <= {n}
    assert [r.rank for r in out] == list(range(1, len(out) + 1))


def test_reaction_state_one_row_per_key(spark, source):
    cat = Catalog(spark, source)
    state = reactions.apply_reactions(spark, cat)
    assert state.count() == state.select("user_id", "target_type", "target_id").distinct().count()
    valid = cat.table("valid_reactions").count()
    rejected = cat.table("reaction_rejects").count()
    assert valid + rejected == cat.raw("reaction_log").select("seq").distinct().count()


def test_recommendations_exclude_seeds(spark, source):
    cat = Catalog(spark, source)
    recs = recommend.similar_tracks(spark, cat)
    seeds = recommend.favorite_track_seeds(cat)
    assert recs.join(seeds, ["user_id", "track_id"]).count() == 0
    assert recs.groupBy("user_id").count().filter("count > 10").count() == 0


def test_queries_over_a_built_catalog_match(spark, data_dir, scratch_dir):
    from tessitura.plans import catalog_build

    source = os.path.join(data_dir, "sf0.001")
    out = os.path.join(scratch_dir, "built")
    counts = {r.table_name: r.rows for r in catalog_build.build_catalog(spark, source, out=out).collect()}
    assert counts["tracks"] == Catalog(spark, source).table("tracks").count()
    built = Catalog(spark, source, built=out)
    fresh = Catalog(spark, source)
    a = sorted(tuple(r) for r in browse.track_details(spark, built).collect())
    b = sorted(tuple(r) for r in browse.track_details(spark, fresh).collect())
    assert a == b
