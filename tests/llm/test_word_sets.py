import random

import pyarrow as pa
import pytest

from tessitura.llm.word_sets import word_sets


def changed(rng, words, vocabulary, similarity):
    """The words with a few dropped, added or replaced."""
    words = list(words)
    for _ in range(rng.randint(0, max(1, int(len(words) * (1 - similarity))))):
        kind = rng.random()
        if kind < 0.4 and len(words) > 1:
            words.pop(rng.randrange(len(words)))
        elif kind < 0.7:
            words.append(rng.choice(vocabulary))
        else:
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
    return words


@pytest.mark.parametrize("similarity", [0.8, 0.9, 0.6, 0.35])
def test_similar_sets_share_a_signature(similarity):
    rng, vocabulary = random.Random(1), [f"w{i}" for i in range(400)]
    lines = []
    for n in [*range(1, 40)] * 6 + [60, 100, 200] * 4:
        lines.append(rng.sample(vocabulary, n))
        lines.append(changed(rng, lines[-1], vocabulary, similarity))
    n, _, _, signatures = word_sets(pa.array([" ".join(line) for line in lines]), similarity)
    sets, signatures = [set(line) for line in lines], [set(s) for s in signatures.to_pylist()]
    assert n.to_pylist() == [len(s) for s in sets]
    similar = [(i, j) for i in range(len(sets)) for j in range(i) if len(sets[i] & sets[j]) >= similarity * len(sets[i] | sets[j]) - 1e-9]
    assert len(similar) > 100
    assert all(signatures[i] & signatures[j] for i, j in similar)


def test_lines_with_a_rare_word_in_common_share_no_signature():
    rng = random.Random(2)
    lines = [" ".join(["rareword", *(f"w{w}" for w in rng.sample(range(5000), 40))]) for _ in range(200)]
    signatures = [set(s) for s in word_sets(pa.array(lines), 0.8)[3].to_pylist()]
    assert sum(bool(signatures[i] & signatures[j]) for i in range(200) for j in range(i)) < 200
