import random

import numpy as np
import xxhash

from tessitura.llm import simhash
from tessitura.llm.components import connected_components
from tessitura.llm.scratch import Scratch


def plain_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(ids, linked):
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_fingerprint():
    for text in [None, "", " \n", "One", "one two", "Ä B c d\x1fe f", "the the the the the", "a b c d e f g h " * 50]:
        assert simhash.fingerprint(text) == plain_fingerprint(text)


def test_keys_meet_for_every_two_bit_change():
    rng = np.random.default_rng(1)
    for base in rng.integers(0, 1 << 63, 12, dtype=np.uint64).tolist() + [0, (1 << 64) - 1]:
        near = [base] + [base ^ (1 << i) ^ (1 << j) for i in range(64) for j in range(i, 64)] + [base ^ (1 << i) for i in range(64)]
        rows, keys = simhash.golay_keys(np.array(near, np.uint64))
        own = keys[rows == 0]
        assert set(rows[np.isin(keys, own)]) == set(range(len(near)))


def test_groups_equal_comparison_of_all_pairs(spark, docs):
    rng = random.Random(3)
    rows = []
    for i in range(150):
        words = [rng.choice("abcdefgh") * rng.randint(1, 4) for _ in range(60)]
        for k in range(3):
            rows.append((1000 - len(rows), " ".join(words)))
            words[rng.randrange(60)] = "new"
    rows += [(5000, None), (5001, ""), (2, "x"), (3, "X")]
    prints = {i: plain_fingerprint(t) for i, t in rows}
    want = components(prints, [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2])
    found = {r.doc_id: (r.fp % (1 << 64), r.component_id) for r in simhash.near_duplicates(docs(rows)).collect()}
    assert found == {i: (prints[i], want[i]) for i in prints}
    assert len(set(want.values())) < len(prints) - 20


def test_repeated_rows_and_empty_table(spark, docs):
    found = simhash.near_duplicates(docs([(4, "a b"), (4, "a b"), (None, "a b")])).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in found) == [(0, 4), (4, 4), (4, 4)]
    assert simhash.near_duplicates(docs([])).count() == 0


def test_components_of_long_chains(spark):
    rng = random.Random(2)
    edges = [(i, i + 1) for i in range(300) if i % 100] + [(1000, i) for i in range(1001, 1100)]
    edges = [e if rng.random() < 0.5 else e[::-1] for e in edges]
    want = components({i for e in edges for i in e}, edges)
    found = connected_components(spark.createDataFrame(edges, "a long, b long"), Scratch(spark)).collect()
    assert {r.node: r.root for r in found} == {i: r for i, r in want.items() if i != r}
