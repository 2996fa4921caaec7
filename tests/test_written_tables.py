from pyspark.sql import functions as F

from tessitura.catalog import Catalog
from tessitura.operators.substring import substring_join
from tessitura.plans import maintenance, reactions, text


def test_deleted_tracks_leave_no_trace(spark, data_dir, scratch_dir):
    cat = Catalog(spark, f"{data_dir}/sf0.001", output=scratch_dir)
    gone = {r[0] for r in cat.table("tracks").where("track_file is null").select("track_id").collect()}
    favorites = cat.raw("favorite_list").limit(2).select("favorite_id").collect()
    only_gone = F.when(F.col("favorite_id") == favorites[0][0], F.lit(str(min(gone)))).otherwise(F.col("user_favorite_tracks"))
    raw, changed = cat.raw, cat.raw("favorite_list").withColumn("user_favorite_tracks", only_gone)
    cat.raw = lambda name: changed if name == "favorite_list" else raw(name)
    maintenance.delete_unplayable_tracks(spark, cat)
    built = Catalog(spark, f"{data_dir}/sf0.001", built=scratch_dir)
    for name in ("tracks", "credits", "track_genres", "temporal_features", "audio_vectors", "audio"):
        assert gone.isdisjoint(r[0] for r in built.table(name).select("track_id").collect()), name
    left = {r[0]: r[1] for r in spark.read.parquet(f"{scratch_dir}/favorite").select("favorite_id", "user_favorite_tracks").collect()}
    assert left[favorites[0][0]] == ""


def test_counters_reach_the_catalogue(spark, data_dir, scratch_dir):
    cat = Catalog(spark, f"{data_dir}/sf0.001", output=scratch_dir)
    want = {r.target_id: r.final_count for r in reactions.favorite_counters(spark, cat).where("target_type = 'album'").collect()}
    albums = Catalog(spark, f"{data_dir}/sf0.001", built=scratch_dir).table("albums").collect()
    assert want and all(a.album_favorites == want[a.album_id] for a in albums if a.album_id in want)


def test_refreshed_counts_are_in_the_tables(spark, data_dir, scratch_dir):
    counted = maintenance.refresh_child_counts(spark, Catalog(spark, f"{data_dir}/sf0.001", output=scratch_dir))
    want = {r.parent_id: r.counted for r in counted.where("parent_type = 'playlist'").collect()}
    found = spark.read.parquet(f"{scratch_dir}/playlist_header").collect()
    assert {r.playlist_id: r.playlist_num_tracks for r in found} == want


def test_artists_are_embedded_once(spark, data_dir, scratch_dir):
    cat = Catalog(spark, f"{data_dir}/sf0.001", output=scratch_dir)
    first = text.embed_missing_artists(spark, cat)
    assert text.latest_embeddings(cat)[1] == 1
    again = text.embed_missing_artists(spark, cat)
    assert text.latest_embeddings(cat)[1] == 2 and again.exceptAll(first).count() == 0


def test_terms_with_wildcards_and_short_terms(spark):
    titles = ["Blue Moon", "moonlight", "A", "", None, "50% off", "x_y"]
    terms = ["moon", "b%moon", "%o", "a", "%", "_", "50\\%", "zz", "o%f"]
    found = substring_join(spark.createDataFrame([(t,) for t in terms], "term string"), spark.createDataFrame([(t,) for t in titles], "title string"), "title")
    pairs = {(r.term, r.title) for r in found.collect()}
    assert {t for term, t in pairs if term == "moon"} == {"Blue Moon", "moonlight"}
    assert {t for term, t in pairs if term == "b%moon"} == {"Blue Moon"}
    assert {t for term, t in pairs if term == "50\\%"} == {"50% off"} == {t for term, t in pairs if term == "o%f"}
    assert {t for term, t in pairs if term == "%"} == set(titles) - {None}
    assert found.count() == len(pairs)
