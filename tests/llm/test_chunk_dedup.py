import random

import pytest

from tessitura.llm import chunk_dedup


def plain_removal(rows, least):
    """Walks through the documents in order and drops runs of chunks that were seen before."""
    seen, out = set(), []
    for i, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        data, start, runs = (text or "").encode(), 0, []
        for end in chunk_dedup.chunk_ends(data):
            if data[start:end] in seen:
                runs = runs[:-1] + [(runs[-1][0], end)] if runs and runs[-1][1] == start else runs + [(start, end)]
            seen.add(data[start:end])
            start = end
        runs = [(a, b) for a, b in runs if b - a >= least or b - a == len(data)]
        left = b"".join(data[a:b] for a, b in zip([0] + [b for _, b in runs], [a for a, _ in runs] + [len(data)]))
        out.append((i, None if text is None else left.decode(), len(data) - len(left)))
    return sorted(out, key=str)


@pytest.mark.parametrize("least", [0, chunk_dedup.LEAST_REMOVED])
def test_equals_a_walk_through_the_documents(spark, docs, least):
    rng = random.Random(8)
    words = ["é" * rng.randint(1, 3) + "".join(rng.choices("abcdefgh", k=rng.randint(1, 9))) for _ in range(3000)]
    passages = [" ".join(rng.choices(words, k=60)) for _ in range(9)]
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(0, 90)) + [rng.choice(passages)] * rng.randint(0, 2) + rng.choices(words, k=9))) for i in range(120)]
    rows += [(500, None), (501, ""), (502, "short"), (503, "short"), (None, rows[3][1]), (504, " ".join(passages) * 200)]
    found = chunk_dedup.remove_repeated_chunks(docs(rows).repartition(5), least).collect()
    assert sorted(map(tuple, found), key=str) == plain_removal(rows, least)
