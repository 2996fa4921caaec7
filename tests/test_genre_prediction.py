"""Top genres predicted for made-up tracks whose lists, tags or sound tell them."""

import random

import pytest

from tessitura.catalog import Catalog
from tessitura.plans.genre_prediction import predict_missing_genres
from tessitura.plans.load import AUDIO_FEATURES

TRACKS = "track_id long, track_genre_top string, track_genres array<long>, track_tags array<string>"
GENRES = ["Rock", "Folk", "Jazz"]


def catalogue(spark, tracks, audio, output=""):
    cat = Catalog(spark, "none", output=output)
    cat.pin("tracks", spark.createDataFrame(tracks, TRACKS))
    cat.pin("genres", spark.createDataFrame([(1, 0), (2, 0), (3, None), (11, 1), (12, 2), (13, 3), (14, 2)], "genre_id long, genre_parent_id long"))
    cat.pin("audio", spark.createDataFrame(audio, "track_id long, " + ", ".join(f"{name} double" for name in AUDIO_FEATURES)))
    return cat


def test_genres_follow_lists_tags_and_sound(spark, scratch_dir):
    rng = random.Random(2)
    tracks, audio, true = [], [], {}
    for i in range(600):
        g, told_by = i % 3, rng.choice(["list", "tag", "sound"])
        true[i] = GENRES[g].lower()
        top = rng.choice([GENRES[g]] * 4 + [f" {GENRES[g].upper()} "]) if i % 5 else rng.choice([None, " "])
        tracks.append((i, top, [11 + g, 99, 99] if told_by == "list" else None, [f"{GENRES[g]}y", None] if told_by == "tag" else []))
        if told_by == "sound":
            audio.append((i, *[g * 0.3 + 0.1] * 6, 80.0 + 40 * g, None))
    # Genre 14 is in no list learnt from, but its parent's other children are.
    tracks.append((1000, None, [14], None))
    tracks.append((1001, None, None, None))
    found = {r.track_id: r for r in predict_missing_genres(spark, catalogue(spark, tracks, audio, scratch_dir)).collect()}
    without = {i for i, top, *_ in tracks if not (top or "").strip()}
    held_out = {i for i, r in found.items() if r.held_out}
    assert set(found) - held_out == without and 20 < len(held_out) < 80
    assert {r.predicted_genre for r in found.values()} <= set(GENRES)
    assert found[1000].predicted_genre == "Folk"
    assert all(found[i].predicted_genre.lower() == true[i] for i in found if i < 1000)
    quality = spark.read.parquet(f"{scratch_dir}/genre_prediction_quality").first()
    assert (quality.tracks, quality.share_right) == (len(held_out), pytest.approx(1.0))


def test_nothing_to_learn_from(spark):
    assert predict_missing_genres(spark, catalogue(spark, [(1, None, [11], None)], [])).count() == 0
    assert predict_missing_genres(spark, catalogue(spark, [], [])).count() == 0
