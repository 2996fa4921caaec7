"""Quiz pages, weekly charts and the audit of likes on rows worked out by hand."""

import math
import random
from datetime import date, datetime

import pytest

from tessitura.catalog import Catalog
from tessitura.plans import quizzes


@pytest.fixture()
def cat(spark):
    made = lambda rows, schema: spark.createDataFrame(rows, schema)
    raw = {
        "playlist_header": made([(10, 1, "Titres liké", datetime(2024, 1, 1)), (11, 1, None, datetime(2024, 2, 1)), (12, 1, "", datetime(2024, 2, 1)), (13, 9, "x", datetime(2024, 1, 1))],
                                "playlist_id long, owner_user_id long, playlist_name string, created_at timestamp_ntz"),
        "playlist_entry": made([(10, 1, 5), (10, 2, 0), (11, 3, 0), (11, 99, 0), (12, 4, 0), (12, 1, 0), (13, 1, 0)], "playlist_id long, track_id long, position int"),
        "user_account": made([(1,), (2,)], "user_id long"),
        "favorite_list": made([(1, 1, "1, 4,1,x")], "favorite_id long, user_id long, user_favorite_tracks string"),
    }
    catalog = Catalog(spark, "none")
    catalog.raw = raw.__getitem__
    catalog.pin("tracks", made([(1, "One", "music/1.mp3"), (2, None, "Music/2"), (3, "Three", None), (4, "Four", "music/")],
                               "track_id long, track_title string, track_file string"))
    catalog.pin("artists", made([(7, "Zed"), (8, "élan"), (9, None), (6, "")], "artist_id long, artist_name string"))
    catalog.pin("credits", made([(8, 1, 1), (7, 1, 1), (7, 2, 1), (9, 1, 2), (6, 1, 4)], "artist_id long, album_id long, track_id long"))
    catalog.pin("reaction_state", made([(1, "track", 1, True, None), (1, "track", 2, False, None), (1, "album", 4, True, None), (2, "track", 3, True, None)],
                                       "user_id long, target_type string, target_id long, liked boolean, updated_at timestamp_ntz"))
    monday, sunday = datetime(2024, 1, 8), datetime(2024, 1, 14, 23, 59)
    catalog.pin("valid_reactions", made(
        [(1, monday, 1, "track", 1, "like", True), (2, sunday, 2, "track", 1, "like", True), (3, sunday, 1, "track", 2, "like", True),
         (4, sunday, 1, "track", 2, "like", True), (5, datetime(2024, 1, 15), 1, "track", 2, "like", True), (6, monday, 2, "track", 3, "like", False),
         (7, datetime(2024, 1, 29), 2, "track", 2, "like", True), (8, monday, 2, "album", 3, "like", True), (9, datetime(2024, 1, 15), 2, "track", 1, "favorite", True)],
        "seq long, ts timestamp_ntz, user_id long, target_type string, target_id long, action string, value boolean"))
    return catalog


def test_history_is_newest_first(spark, cat):
    found = sorted(tuple(r)[:7] for r in quizzes.quiz_history(spark, cat).collect())
    assert found == [(1, 1, 11, None, 10, 0, 1), (1, 2, 12, "", 10, 1, 2), (1, 3, 10, "Titres liké", 10, 1, 2)]


def test_details_name_artists_and_addresses(spark, cat):
    found = {r.quiz_id: [tuple(t) for t in r.tracks] for r in quizzes.quiz_details(spark, cat, "https://m.example/").collect()}
    assert found == {
        10: [(1, 2, None, "Artiste inconnu", "Music/2"), (2, 1, "One", "Zed, Zed, élan", "https://m.example/1.mp3")],
        11: [(1, 3, "Three", "Artiste inconnu", None)],
        12: [(1, 1, "One", "Zed, Zed, élan", "https://m.example/1.mp3"), (2, 4, "Four", "Artiste inconnu", "https://m.example/")]}
