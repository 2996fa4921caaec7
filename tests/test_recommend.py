import numpy as np
from pyspark.sql import functions as F

from tessitura.catalog import Catalog
from tessitura.operators.vector_search import CosineScorer, blockwise_top_k, round_half_up
from tessitura.plans.recommend import TasteScorer, content_vector, nearest_by_audio_approx, similar_tracks


def test_content_vector_example(spark):
    df = spark.createDataFrame([(300, 256000, "Rock"), (None, None, None)], "d bigint, b bigint, g string")
    rows = df.select(content_vector(F.col("d"), F.col("b"), F.col("g")).alias("v")).collect()
    v = rows[0].v
    assert v[:2] == [0.5, 1.0] and v[2 + 4] == 1.0 and sum(v[2:]) == 1.0
    assert rows[1].v == [0.0] * 18


def test_cosine_of_mean_profile(spark):
    reqs = spark.createDataFrame([(1, [1.0, 0.5])], "user_id bigint, profile array<double>")
    cands = spark.createDataFrame([(9, [1.0, 1.0]), (8, [0.0, 0.0])], "track_id bigint, vector array<double>")
    out = blockwise_top_k(reqs, cands, CosineScorer("profile", "vector", decimals=4), 5,
                          request_key="user_id", candidate_key="track_id").orderBy("rank").collect()
    assert [(r.track_id, r.score) for r in out] == [(9, 0.9487), (8, 0.0)]


def test_blockwise_matches_brute_force(spark):
    rng = np.random.default_rng(0)
    req = rng.normal(size=(37, 5))
    cand = np.round(rng.normal(size=(300, 5)), 1)
    cand[7] = cand[3]
    reqs = spark.createDataFrame([(i, req[i].tolist(), [int(i % 300)]) for i in range(37)],
                                 "rid bigint, v array<double>, banned array<bigint>")
    cands = spark.createDataFrame([(j, cand[j].tolist()) for j in range(300)], "cid bigint, w array<double>")
    got = blockwise_top_k(reqs, cands, CosineScorer("v", "w", decimals=4), 6, request_key="rid",
                          candidate_key="cid", exclude_col="banned", request_chunk=8, candidate_block=64)
    got = {(r.rid, r.rank): (r.cid, r.score) for r in got.collect()}
    norms = np.linalg.norm(req, axis=1)[:, None] * np.linalg.norm(cand, axis=1)[None, :]
    scores = round_half_up(req @ cand.T / norms, 4)
    for i in range(37):
        order = sorted((j for j in range(300) if j != i % 300), key=lambda j: (-scores[i, j], j))[:6]
        for rank, j in enumerate(order, 1):
            assert got[(i, rank)] == (j, scores[i, j])


def test_round_half_up_matches_spark(spark):
    values = [0.12345, 0.00005, -0.00015, 2.5e-5, 0.987654321]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    want = [r[0] for r in df.select(F.round("v", 4)).collect()]
    assert round_half_up(np.array(values), 4).tolist() == want


def test_taste_similarity_example():
    import pandas as pd

    scorer = TasteScorer(16, 60)
    req = pd.DataFrame({"user_age": [20], "user_favorite_genres": [["Rap", "Pop"]], "user_favorite_languages": [["FR"]]})
    cand = pd.DataFrame({"user_age": [31, None], "user_favorite_genres": [["Rap"], []], "user_favorite_languages": [["FR"], None]})
    s = scorer.score(req, cand)
    assert round(float(s[0, 0]), 6) == 0.75
    assert float(s[0, 1]) == 0.0


def test_audio_neighbours_are_found_at_any_size(spark, scratch_dir):
    for n in (500, 3000):
        vectors = np.random.default_rng(n).standard_normal((n, 224))
        spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "track_id long, audio_vector array<double>").write.parquet(
            f"{scratch_dir}/{n}/temporal_features_vectors")
        found = nearest_by_audio_approx(spark, Catalog(spark, scratch_dir, built=f"{scratch_dir}/{n}")).collect()
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        distances = 1 - unit @ unit.T
        assert max(abs(r.distance - distances[r.seed_track_id, r.track_id]) for r in found) < 1e-9
        np.fill_diagonal(distances, np.inf)
        nearest = {(i, int(j)) for i, row in enumerate(np.argsort(distances)[:, :5]) for j in row}
        assert len(found) == 5 * n and {(r.seed_track_id, r.track_id) for r in found} == nearest


def test_similar_tracks_equal_comparison_of_all_tracks(spark):
    rng = np.random.default_rng(6)
    kinds = np.concatenate((np.zeros((1, 18)), rng.integers(0, 3, (12, 18)) / 2, np.eye(18)[:3], 2 * np.eye(18)[:1]))
    vectors = {int(i): kinds[rng.integers(len(kinds))] for i in rng.permutation(400)[:200]}
    lists = {u: [int(i) for i in rng.choice(400, rng.integers(0, 60))] for u in range(30)}
    lists |= {90: [i for i, v in vectors.items() if (v == kinds[3]).all()], 91: sorted(vectors)[:-4]}
    cat = Catalog(spark, "none")
    cat.raw = {"favorite_list": spark.createDataFrame([(u, ", ".join(map(str, ids))) for u, ids in lists.items()], "user_id long, user_favorite_tracks string")}.__getitem__
    cat.pin("track_vectors", spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()], "track_id long, vector array<double>"))
    cat.pin("credit_summary", spark.createDataFrame([(i, i + 1) for i in vectors if i % 2], "track_id long, smallest_artist_id long"))
    want = []
    for user, ids in lists.items():
        known = [vectors[i] for i in ids if i in vectors]
        if known:
            profile, others = np.mean(known, axis=0), sorted(set(vectors) - set(ids))
            norms = np.array([np.linalg.norm(vectors[i]) for i in others]) * np.linalg.norm(profile)
            dots = np.array([vectors[i] @ profile for i in others])
            scores = round_half_up(np.where(norms > 0, dots / np.where(norms > 0, norms, 1), 0), 4)
            best = sorted(zip(-scores, others))[:10]
            want += [(user, rank, i, -score + 0.0, i + 1 if i % 2 else None) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(tuple(r) for r in similar_tracks(spark, cat).collect()) == sorted(want)
