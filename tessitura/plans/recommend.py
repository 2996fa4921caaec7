"""Recommendations for every user at once: content vectors, similar tracks and artists,
audio neighbours, genre charts, nearest taste profile, quiz filters.

Requests are tables (all users, all favourite tracks), not single calls.  Exact
nearest-neighbour work goes through :func:`blockwise_top_k`; charts are
group-by aggregations with a pre-limited ``row_number``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessitura.catalog import Catalog
from tessitura.functions.text import comma_integers
from tessitura.operators.code_search import nearest_by_codes
from tessitura.operators.rows import top_k
from tessitura.operators.vector_search import CosineScorer, blockwise_top_k

GENRE_BUCKETS = 16
DURATION_SCALE = 600.0
BIT_RATE_SCALE = 320.0


# ---------------------------------------------------------------- content vectors
def genre_buckets(genre_top, buckets: int = GENRE_BUCKETS):
    """0/1 flags: token t sets bucket ``int(md5(t)[:8], 16) % buckets``."""
    tokens = F.filter(F.split(F.regexp_replace(F.lower(F.coalesce(genre_top, F.lit(""))), ",", " "), r"\s+"),
                      lambda t: t != "")
    hashed = F.transform(tokens, lambda t: F.pmod(F.conv(F.substring(F.md5(t), 1, 8), 16, 10).cast("bigint"),
                                                  F.lit(buckets)))
    return [F.when(F.array_contains(hashed, F.lit(b).cast("bigint")), 1.0).otherwise(0.0) for b in range(buckets)]


def content_vector(duration, bit_rate, genre_top, buckets: int = GENRE_BUCKETS):
    d = F.least(F.coalesce(duration, F.lit(0)) / DURATION_SCALE, F.lit(1.0))
    b = F.least(F.coalesce(bit_rate, F.lit(0)) / BIT_RATE_SCALE, F.lit(1.0))
    return F.array(d.cast("double"), b.cast("double"), *genre_buckets(genre_top, buckets))


def build_track_vectors(cat: Catalog) -> DataFrame:
    return cat.table("tracks").select(
        "track_id", content_vector(F.col("track_duration"), F.col("track_bit_rate"),
                                   F.col("track_genre_top")).alias("vector"))


def track_vectors(spark, source) -> DataFrame:
    """The 18-value content vector of every track: duration, bit rate, hashed genre tokens."""
    cat = Catalog.of(spark, source)
    return cat.publish("track_vectors", cat.table("track_vectors"))


def mean_vector(df: DataFrame, key: str, vector: str, dim: int) -> DataFrame:
    """Element-wise mean of the vectors of each key (repeats weigh as often as they occur)."""
    return df.groupBy(key).agg(F.array(*[F.avg(F.col(vector)[i]) for i in range(dim)]).alias("profile"))


def favorite_track_seeds(cat: Catalog) -> DataFrame:
    """(user_id, track_id) per element of each stored favourite-track list, repeats kept."""
    return cat.raw("favorite_list").select(
        "user_id", F.explode(comma_integers("user_favorite_tracks")).alias("track_id"))


def cosine(a: str, b: str, dim: int) -> Column:
    """Cosine of two array columns of a known length; 0 where one is all zero."""
    dot = lambda x, y: reduce(add, (F.col(x)[i] * F.col(y)[i] for i in range(dim)))
    norms = F.sqrt(dot(a, a)) * F.sqrt(dot(b, b))
    return F.when(norms > 0, dot(a, b) / norms).otherwise(0.0)


def similar_tracks(spark, source, k: int = 10) -> DataFrame:
    """Per user, the ``k`` tracks closest in content to the mean of their favourite tracks.

    Many tracks share a vector, so users are compared with the different vectors only.  A vector stands for its tracks
    in the order of their ids and is named by the first.  Of the vectors without a favourite track of
    the user, the best ``k`` hold the best ``k`` tracks; those with one are looked at besides.
    """
    cat = Catalog.of(spark, source)
    dim, vectors = 2 + GENRE_BUCKETS, cat.table("track_vectors")
    different = vectors.groupBy("vector").agg(F.min("track_id").alias("first_track"))
    seeds = favorite_track_seeds(cat).join(vectors, "track_id")
    profiles = mean_vector(seeds, "user_id", "vector", dim)
    own = (seeds.select("user_id", "track_id", "vector").distinct().join(different, "vector")
           .groupBy("user_id", "first_track", "vector").agg(F.count("*").alias("held")))
    requests = profiles.join(own.groupBy("user_id").agg(F.collect_list("first_track").alias("held_vectors")), "user_id")
    best = blockwise_top_k(requests, different, CosineScorer("profile", "vector", decimals=4), k,
                           request_key="user_id", candidate_key="first_track", exclude_col="held_vectors")
    chosen = best.select("user_id", "first_track", "score", F.lit(0).alias("held")).unionByName(
        own.join(profiles, "user_id").select("user_id", "first_track", F.round(cosine("profile", "vector", dim), 4).alias("score"), "held"))
    most = own.agg(F.max("held")).first()[0] or 0
    tracks = top_k(vectors.join(different, "vector").select("first_track", "track_id"), "first_track", [F.asc("track_id")], k + most, rank_col="place")
    found = (chosen.join(tracks, "first_track").where(F.col("place") <= k + F.col("held"))
             .join(seeds.select("user_id", "track_id"), ["user_id", "track_id"], "left_anti"))
    ranked = top_k(found, "user_id", [F.desc("score"), F.asc("track_id")], k)
    artists = cat.table("credit_summary").select("track_id", F.col("smallest_artist_id").alias("artist_id"))
    return ranked.join(artists, "track_id", "left").select("user_id", "rank", "track_id", "score", "artist_id")


def recommend_tracks(spark, source, k: int = 10) -> DataFrame:
    """Similar tracks per user, then without the tracks the user currently dislikes."""
    cat = Catalog.of(spark, source)
    disliked = cat.table("reaction_state").filter((F.col("target_type") == "track") & F.col("disliked")).select(
        "user_id", F.col("target_id").alias("track_id"))
    return similar_tracks(spark, cat, k).join(disliked, ["user_id", "track_id"], "left_anti")


# ---------------------------------------------------------------- audio neighbours
def nonzero_audio_vectors(cat: Catalog) -> DataFrame:
    return cat.table("audio_vectors").filter(
        F.aggregate("audio_vector", F.lit(0.0), lambda acc, x: acc + x * x) > 0)


def nearest_by_audio(spark, source, k: int = 5) -> DataFrame:
    """For every favourite track with an audio vector, its ``k`` nearest tracks by cosine distance."""
    cat = Catalog.of(spark, source)
    vectors = nonzero_audio_vectors(cat)
    seeds = (favorite_track_seeds(cat).select(F.col("track_id").alias("seed_track_id")).distinct()
             .join(vectors.withColumnRenamed("track_id", "seed_track_id"), "seed_track_id"))
    best = blockwise_top_k(seeds, vectors, CosineScorer("audio_vector", "audio_vector", decimals=6, distance=True),
                           k, request_key="seed_track_id", candidate_key="track_id", exclude_self=True)
    return best.select("seed_track_id", "rank", "track_id", F.col("score").alias("distance"))


# ---------------------------------------------------------------- charts
def _chart(rows: DataFrame, group: list[str], k: int) -> DataFrame:
    agg = rows.groupBy(*group, "track_title").agg(
        F.coalesce(F.sum("track_listens"), F.lit(0)).alias("total_listens"),
        F.coalesce(F.sum("track_favorites"), F.lit(0)).alias("total_favorites"))
    agg = agg.withColumn("score", F.col("total_listens") + F.col("total_favorites"))
    return top_k(agg, group, [F.col("score").desc(), F.col("track_title").asc()], k)


def top_by_primary_genre(spark, source, k: int = 5) -> DataFrame:
    """Five most popular titles per top genre: summed listens plus favourites, namesakes merged."""
    tracks = Catalog.of(spark, source).table("tracks").filter(
        F.col("track_genre_top").isNotNull() & F.col("track_title").isNotNull())
    ranked = _chart(tracks.withColumnRenamed("track_genre_top", "genre"), ["genre"], k)
    return ranked.select("genre", "rank", "track_title", "total_listens", "total_favorites", "score")


def top_by_any_genre(spark, source, k: int = 5) -> DataFrame:
    """Five most popular titles among tracks whose genre list contains each genre."""
    cat = Catalog.of(spark, source)
    tracks = cat.table("tracks").filter(F.col("track_title").isNotNull()).select(
        "track_title", "track_listens", "track_favorites",
        F.explode(F.array_distinct("track_genres")).alias("genre_id"))
    rows = tracks.join(cat.table("genres").select("genre_id", "genre_title"), "genre_id")
    ranked = _chart(rows, ["genre_id", "genre_title"], k)
    return ranked.select("genre_id", "genre_title", "rank", "track_title", "total_listens",
                         "total_favorites", "score")


# ---------------------------------------------------------------- taste profiles
class TasteScorer:
    """0.4 age closeness + 0.3 genre Jaccard + 0.3 language Jaccard, rounded to 6 places."""

    request_columns = ["user_age", "user_favorite_genres", "user_favorite_languages"]
    candidate_columns = request_columns
    decimals = 6
    descending = True

    def __init__(self, min_age, max_age):
        self.min_age = min_age
        self.max_age = max_age

    @staticmethod
    def _jaccard(a: pd.Series, b: pd.Series) -> Callable[[slice], np.ndarray]:
        """Jaccard indexes of a slice of ``a`` with all of ``b``; each different set of ``b`` is compared once."""
        sa, sb = ([frozenset(x) if x is not None else frozenset() for x in side] for side in (a, b))
        different = {s: i for i, s in enumerate(dict.fromkeys(sb))}
        which = np.array([different[s] for s in sb])
        vocab = {v: i for i, v in enumerate(sorted(frozenset().union(*different)))}

        def flags(sets) -> np.ndarray:
            out = np.zeros((len(sets), max(len(vocab), 1)))
            for row, s in zip(out, sets):
                row[[vocab[v] for v in s if v in vocab]] = 1.0
            return out
        mb = flags(different)

        def of(part: slice) -> np.ndarray:
            inter = flags(sa[part]) @ mb.T
            union = np.array([len(s) for s in sa[part]])[:, None] + mb.sum(1)[None, :] - inter
            return np.take(np.where(union > 0, inter / np.where(union > 0, union, 1.0), 0.0), which, axis=1)
        return of

    def scores(self, req: pd.DataFrame, cand: pd.DataFrame) -> Callable[[slice], np.ndarray]:
        ra, ca = (pd.to_numeric(side["user_age"], errors="coerce").to_numpy(dtype=float) for side in (req, cand))
        ages, which = np.unique(ca, return_inverse=True)
        genres = self._jaccard(req["user_favorite_genres"], cand["user_favorite_genres"])
        langs = self._jaccard(req["user_favorite_languages"], cand["user_favorite_languages"])

        def of(part: slice) -> np.ndarray:
            if self.max_age is None or self.max_age == self.min_age:
                age = np.ones((len(ra[part]), len(ages)))
            else:
                age = 1.0 - np.abs(ra[part, None] - ages[None, :]) / float(self.max_age - self.min_age)
            age = np.where(np.isnan(ra[part])[:, None] | np.isnan(ages)[None, :], 0.0, age)
            out = np.take(0.4 * age, which, axis=1)
            out += 0.3 * genres(part)
            out += 0.3 * langs(part)
            return out
        return of

    def score(self, req: pd.DataFrame, cand: pd.DataFrame) -> np.ndarray:
        return self.scores(req, cand)(slice(None))


def nearest_user(spark, source) -> DataFrame:
    """For every taste profile, the most similar other profile and that user's listened tracks."""
    cat = Catalog.of(spark, source)
    profiles = cat.table("taste_profiles")
    lo, hi = profiles.agg(F.min("user_age"), F.max("user_age")).first()
    cols = ["user_id", *TasteScorer.request_columns]
    best = blockwise_top_k(
        profiles.select(*cols),
        profiles.select(F.col("user_id").alias("nearest_user_id"), *TasteScorer.request_columns),
        TasteScorer(lo, hi), 1, request_key="user_id", candidate_key="nearest_user_id",
        exclude_self=True)
    tracks = profiles.select(F.col("user_id").alias("nearest_user_id"), F.col("listened_tracks").alias("tracks"))
    return best.join(tracks, "nearest_user_id").select("user_id", "nearest_user_id",
                                                       F.col("score").alias("similarity"), "tracks")


# ---------------------------------------------------------------- quiz filters
POPULARITY = ("low", "medium", "high")
TRACK_TYPES = ("instrumental", "spoken", "vocal")


def playable_tracks(cat: Catalog) -> DataFrame:
    return cat.table("tracks").filter(F.col("track_file").isNotNull() & (F.col("track_file") != ""))


def quiz_classes(cat: Catalog) -> DataFrame:
    """Playable tracks with their popularity class and the vocal types they pass."""
    audio = cat.table("audio").select("track_id", "instrumentalness", "speechiness")
    listens = F.col("track_listens")
    popularity = (F.when(listens < 1000, "low").when(listens < 5000, "medium").when(listens >= 5000, "high"))
    inst, speech = F.col("instrumentalness"), F.col("speechiness")
    types = F.array_compact(F.array(
        F.when(inst >= 0.5, F.lit("instrumental")),
        F.when(speech >= 0.5, F.lit("spoken")),
        F.when((inst < 0.5) & (speech < 0.5), F.lit("vocal"))))
    return (playable_tracks(cat).join(audio, "track_id", "left")
            .select("track_id", "track_genre_top", popularity.alias("popularity"),
                    F.explode(types).alias("track_type"))
            .filter(F.col("popularity").isNotNull()))


def quiz_genres(cat: Catalog) -> DataFrame:
    return (cat.table("genres").filter(F.coalesce(F.col("genre_parent_id"), F.lit(0)) == 0)
            .select(F.col("genre_title").alias("genre")).filter(F.col("genre").isNotNull()).distinct())


def filter_quiz_tracks(spark, source) -> DataFrame:
    """For the grid of (top genre, popularity, vocal type) requests, every playable track passing it."""
    from tessitura.operators.substring import substring_join

    cat = Catalog.of(spark, source)
    classes = quiz_classes(cat)
    by_genre = substring_join(quiz_genres(cat).withColumnRenamed("genre", "term"),
                              classes, "track_genre_top", literal=True)
    return by_genre.select(F.col("term").alias("genre"), "popularity", "track_type", "track_id")


def nearest_by_audio_approx(spark, source, k: int = 5) -> DataFrame:
    """About the ``k`` nearest tracks by audio vector for every track with a vector, with unrounded distances."""
    vectors = nonzero_audio_vectors(Catalog.of(spark, source)).select(F.col("track_id").alias("id"), F.col("audio_vector").alias("vector"))
    return nearest_by_codes(vectors, k).select(F.col("seed").alias("seed_track_id"), F.col("id").alias("track_id"), "distance")
