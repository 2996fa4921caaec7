"""Playlist, favourite and quiz jobs on rows worked out by hand."""

from datetime import datetime

import pytest

from tessitura.catalog import Catalog
from tessitura.plans import playlists

OLD, NEW = datetime(2024, 5, 1), datetime(2025, 5, 1)


@pytest.fixture()
def cat(spark, scratch_dir):
    """A catalogue with tracks 1 to 5; user 1 owns playlists 10 (liked, old) and 11, user 2 playlist 12 (liked)."""
    made = lambda rows, schema: spark.createDataFrame(rows, schema)
    raw = {
        "playlist_header": made([(10, 1, " Titres liké", OLD), (11, 1, "Mix", NEW), (12, 2, "titres liké", NEW), (13, None, "", OLD)],
                                "playlist_id long, owner_user_id long, playlist_name string, created_at timestamp_ntz"),
        "playlist_entry": made([(10, 1, 0), (10, 2, 1), (11, 3, 7), (11, 1, 3), (12, 4, 0), (13, 9, 0)],
                               "playlist_id long, track_id long, position int"),
        "user_account": made([(1,), (2,), (3,)], "user_id long"),
        "favorite_list": made([(1, 1, "2,5,2, 1", "7,x", None, 70), (2, 2, "5, 4", None, " 8", None)],
                              "favorite_id long, user_id long, user_favorite_tracks string, user_favorite_artist string, "
                              "user_favorite_genre string, user_favorite_album long"),
    }
    catalog = Catalog(spark, "none", output=scratch_dir)
    catalog.raw = raw.__getitem__
    catalog.pin("tracks", made([(i,) for i in range(1, 6)], "track_id long"))
    catalog.pin("genres", made([(4, "Rock "), (3, "rock"), (9, "Jazz")], "genre_id long, genre_title string"))
    catalog.pin("taste_profiles", made([(1, [3, 5, 5, 99, 2], ["Jazz", "ROCK", "none"]), (3, [4], []), (8, [1], [])],
                                       "user_id long, listened_tracks array<long>, user_favorite_genres array<string>"))
    catalog.pin("reaction_state", made([(1, "track", 2, True, False, False), (2, "track", 1, True, False, True), (1, "artist", 7, False, False, True)],
                                       "user_id long, target_type string, target_id long, liked boolean, disliked boolean, favorite boolean"))
    return catalog


def rows(table):
    return sorted(tuple(r) for r in table.collect())


def written(cat, name):
    return cat.spark.read.parquet(f"{cat.output}/{name}")


def test_lookup_gives_false_without_a_reaction(spark, cat):
    found = {r[:3]: r[3:] for r in rows(playlists.reaction_lookup(spark, cat))}
    assert found.pop((1, "track", 2)) == (True, False, False)
    assert found.pop((1, "artist", 7)) == (False, False, True)
    assert set(found) == {(1, "track", 1), (1, "track", 3), (2, "track", 4), (1, "album", 70)}
    assert set(found.values()) == {(False, False, False)}


def test_append_renumbers_and_creates(spark, cat):
    found = rows(playlists.append_playlist_tracks(spark, cat))
    assert found == [(1, 11, 1, 0, False), (1, 11, 2, 3, True), (1, 11, 3, 1, False), (1, 11, 5, 2, True), (3, 17, 4, 0, True)]
    headers, entries, raw = written(cat, "playlist_header"), written(cat, "playlist_entry"), cat.raw
    assert entries.count() == 9 and headers.where("playlist_id = 17 and owner_user_id = 3").count() == 1
    cat.output, cat.raw = None, lambda name: {"playlist_header": headers, "playlist_entry": entries}.get(name) or raw(name)
    assert rows(playlists.append_playlist_tracks(spark, cat)) == []


def test_replace_fails_as_a_whole(spark, cat):
    assert rows(playlists.replace_playlist_tracks(spark, cat)) == [(10, 1, 0, False), (10, 2, 1, False), (12, 4, 1, True), (12, 5, 0, True)]
    assert rows(written(cat, "playlist_request_rejects")) == [(10, "repeated track")]
    assert written(cat, "playlist_entry").count() == 7


def test_delete_clears_the_owners_reactions_and_favorites(spark, cat):
    assert rows(playlists.delete_playlists(spark, cat)) == [(10, 2, 1, 2), (13, 1, 0, 0)]
    assert {r[0] for r in rows(written(cat, "playlist_entry"))} == {r[0] for r in rows(written(cat, "playlist_header"))} == {11, 12}
    assert [r[:3] for r in rows(written(cat, "user_reaction"))] == [(1, "artist", 7), (2, "track", 1)]
    assert rows(written(cat, "favorite").select("user_id", "user_favorite_tracks")) == [(1, "5, 1"), (2, "5, 4")]


def test_save_replaces_all_three_lists(spark, cat):
    want = {1: ("3,5,5,99,2", "", "9,3"), 2: ("5, 4", None, " 8"), 3: ("4", "", "")}
    assert {r[0]: tuple(r[1:]) for r in playlists.save_favorites(spark, cat).collect()} == want
    columns = ["user_id", "user_favorite_tracks", "user_favorite_artist", "user_favorite_genre", "user_favorite_album"]
    stored = {r[0]: tuple(r[1:]) for r in written(cat, "favorite").select(columns).collect()}
    assert stored == {user: (*lists, 70 if user == 1 else None) for user, lists in want.items()}


def test_quizzes_number_their_tracks(spark, cat):
    assert rows(playlists.record_quizzes(spark, cat)) == [
        (10, 1, 1, 1, 2, False), (10, 1, 2, 2, 2, False), (11, 1, 1, 1, 2, False), (11, 1, 2, 3, 2, False), (12, 2, 1, 4, 1, False)]
    assert {(r.quiz_id, r.total_tracks, r.score) for r in written(cat, "quiz").collect()} == {(10, 2, 0), (11, 2, 0), (12, 1, 0)}
