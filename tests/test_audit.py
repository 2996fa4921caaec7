"""The audit of references on rows worked out by hand."""

from tessitura.catalog import Catalog
from tessitura.plans.audit import audit_references

TABLES = {
    "track_export": ("track_id long, artist_id string, album_id string, track_genres string",
                     [(1, "7", " 5.0 ", "[1, 2, 2]"), (1, "8", "6", "2"), (2, "8,7", None, "[]"), (3, "x", "", "[1, y, 3.0]")]),
    "artist_export": ("artist_id long", [(7,)]),
    "genre_export": ("genre_id long, genre_parent_id long", [(1, 0), (1, 4), (5, None)]),
    "audio_analysis": ("track_id long", [(1,), (9,), (9,)]),
    "artist_embedding": ("artist_id long", [(7,), (70,)]),
    "user_account": ("user_id long, user_id_form long", [(1, None), (2, 30), (3, 31)]),
    "survey_response": ("response_id long", [(30,)]),
    "taste_profile": ("user_id long, listened_tracks string", [(4, "[9, 9, 1]"), (1, None)]),
    "favorite_list": ("user_id long, user_favorite_tracks string, user_favorite_artist string, user_favorite_album long, user_favorite_genre string",
                      [(1, "1,9", "7, 71", 5, "1"), (1, "", None, 6, "2,1")]),
    "playlist_header": ("playlist_id long, owner_user_id long", [(10, 1), (11, None), (12, 5)]),
    "playlist_entry": ("playlist_id long, track_id long", [(10, 1), (13, 1), (13, 9)]),
}


def test_missing_ids_and_row_counts(spark, scratch_dir):
    cat = Catalog(spark, "none", output=scratch_dir)
    cat.raw = lambda name: spark.createDataFrame(TABLES[name][1], TABLES[name][0])
    cat.pin("albums", spark.createDataFrame([(5,)], "album_id long"))
    assert sorted(tuple(r) for r in audit_references(spark, cat).collect()) == [
        ("artist_embedding.artist_id", 70, 1), ("audio_analysis.track_id", 9, 2),
        ("favorite_list.user_favorite_album", 6, 1), ("favorite_list.user_favorite_artist", 71, 1),
        ("favorite_list.user_favorite_genre", 2, 1), ("favorite_list.user_favorite_tracks", 9, 1),
        ("genre_export.genre_parent_id", 4, 1), ("playlist_entry.playlist_id", 13, 2), ("playlist_entry.track_id", 9, 1),
        ("playlist_header.owner_user_id", 5, 1), ("taste_profile.listened_tracks", 9, 1), ("taste_profile.user_id", 4, 1),
        ("track_export.album_id", 6, 1), ("track_export.artist_id", 8, 1), ("track_export.track_genres", 2, 2), ("track_export.track_genres", 3, 1),
        ("user_account.user_id_form", 31, 1)]
    checks = {r.reference: (r.rows_checked, r.rows_with_missing) for r in spark.read.parquet(f"{scratch_dir}/reference_checks").collect()}
    assert len(checks) == 17 and checks["track_export.track_genres"] == (4, 3) and checks["artist_embedding.artist_id"] == (2, 1)
