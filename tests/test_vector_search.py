"""Exact search in large blocks, against sorting all scores."""

import numpy as np
import pandas as pd

from tessitura.operators.vector_search import best_columns, blockwise_top_k, round_half_up
from tessitura.plans.recommend import TasteScorer
from tessitura.plans.text import OverlapScorer


def test_best_columns_equal_sorting_all():
    rng = np.random.default_rng(2)
    ranked = rng.integers(0, 30_000, (9, 9000)) / 7e4
    ranked[0], ranked[1, 5:], ranked[2, ::2] = 0.25, -np.inf, -np.inf
    weights = rng.integers(1, 9, 9000)
    rounded = np.where(np.isfinite(ranked), round_half_up(np.where(np.isfinite(ranked), ranked, 0), 2), -np.inf)
    for k in (1, 10, 200):
        want = [(row, col) for row in range(9) for col in np.lexsort((np.arange(9000), -rounded[row]))[:k] if np.isfinite(ranked[row, col])]
        rows, cols, values = best_columns(ranked, k, 2)
        assert list(zip(rows, cols)) == want and (values == rounded[rows, cols]).all()
        enough = [(row, col) for row, col in want if weights[rounded[row] > rounded[row, col]].sum() < k]
        assert list(zip(*best_columns(ranked, k, 2, weights=weights)[:2])) == enough


def test_candidates_are_copied_for_few_chunks_of_requests(spark):
    class GroupSize:
        """Made up for the test: the score is the number of requests that a task compares."""

        request_columns, candidate_columns, descending, decimals = [], [], True, None

        def scores(self, req, cand):
            return lambda part: np.full((len(req.iloc[part]), len(cand)), float(len(req)))

    found = blockwise_top_k(spark.range(3000).toDF("a"), spark.range(10).toDF("b"), GroupSize(), 1, request_key="a", candidate_key="b")
    assert {r.score for r in found.collect()} == {3000.0}


def test_shared_words_are_counted_by_hash():
    made = lambda *sets: pd.DataFrame({"words": [np.array(s, dtype="int64") for s in sets]})
    scores = OverlapScorer("words").scores(made([1, -2, 3], [9]), made([3, 1], [5], [-2]))
    assert scores(slice(0, 2)).tolist() == [[2, 0, 1], [0, 0, 0]] and scores(slice(1, 2)).tolist() == [[0, 0, 0]]


def test_likeness_of_tastes_by_slices():
    rng = np.random.default_rng(1)
    some = lambda: None if rng.random() < 0.1 else [str(i) for i in rng.choice(6, rng.integers(0, 5))]
    users = pd.DataFrame({"user_age": [None if rng.random() < 0.2 else int(rng.integers(16, 60)) for _ in range(40)],
                          "user_favorite_genres": [some() for _ in range(40)], "user_favorite_languages": [some() for _ in range(40)]})
    found = TasteScorer(16, 60).scores(users.iloc[:10], users)
    jaccard = lambda a, b: len(set(a or []) & set(b or [])) / (len(set(a or []) | set(b or [])) or 1)
    want = [[0.4 * (0 if np.isnan(a.user_age - b.user_age) else 1 - abs(a.user_age - b.user_age) / 44) + 0.3 * jaccard(a.user_favorite_genres, b.user_favorite_genres)
             + 0.3 * jaccard(a.user_favorite_languages, b.user_favorite_languages) for b in users.itertuples()] for a in users.iloc[:10].itertuples()]
    assert np.allclose(np.vstack([found(slice(0, 4)), found(slice(4, 10))]), want, atol=1e-12)
