import random

import pytest

from tessitura.llm.chunk_dedup import chunk_ends, cut_spans, remove_repeated_chunks
from tessitura.llm.repeated_strings import remove_repeated_strings


def expected(rows, length):
    texts = [(t or "").encode() for _, t in rows]
    seen = {}
    for data in texts:
        for s in range(len(data) - length + 1):
            seen[data[s:s + length]] = seen.get(data[s:s + length], 0) + 1
    out = []
    for (i, _), data in zip(rows, texts):
        gone = [False] * len(data)
        for s in range(len(data) - length + 1):
            if seen[data[s:s + length]] > 1:
                gone[s:s + length] = [True] * length
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.append((i, len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g)))
    return out


@pytest.fixture()
def rows():
    rng = random.Random(4)
    letters = "abcdefgh é\n"
    text = lambda n: "".join(rng.choices(letters, k=n))
    passages = [text(rng.choice([60, 198, 199, 200, 201, 260, 900])) for _ in range(12)]
    out = [(100 + i, "".join(text(rng.randint(0, 90)) + rng.choice(passages) for _ in range(rng.randint(0, 4)))) for i in range(50)]
    copy = list(passages[-1] * 2)
    for i in range(10):
        copy[rng.randrange(len(copy))] = "X"
        out.append((i, "".join(copy)))
    return out + [(200, None), (201, ""), (202, "x" * 1500), (203, "x" * 200), (204, "ab" * 300), (None, out[3][1]), out[5], out[5]]


def test_removes_exactly_the_repeated_strings(spark, docs, rows):
    found = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_strings(docs(rows)).collect()]
    key = lambda r: (r[0] is None, r)
    assert sorted(found, key=key) == sorted(expected(rows, 200), key=key)
    assert remove_repeated_strings(docs([])).count() == 0


def test_cut_spans():
    assert cut_spans(b"0123456789", [(5, 7), (1, 3), (2, 4), (4, 5)]) == (b"0789", 1)
    assert cut_spans(b"0123456789", [(8, 10), (0, 1)]) == (b"1234567", 2)
    assert cut_spans(b"", []) == (b"", 0)


def test_chunks_resist_shifts_and_keep_characters_whole():
    rng = random.Random(1)
    text = "".join(rng.choices("abcdefgh éß€", k=20000))
    cut = lambda t: {t.encode()[a:b] for a, b in zip([0, *chunk_ends(t.encode())], chunk_ends(t.encode()))}
    chunks, shifted = cut(text), cut("new " + text[:9000] + "inserted" + text[9000:])
    assert len(chunks & shifted) > 0.97 * len(chunks)
    assert b"".join(c for c in cut("é" * 5000) if c.decode()) and chunk_ends(b"") == []


def test_later_passages_go(spark, docs):
    rng = random.Random(7)
    text = lambda n: " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))
    passage, own = text(80), [text(60) for _ in range(4)]
    rows = [(2, f"{own[0]} {passage} {own[1]}"), (1, f"{own[2]} {passage}"), (3, own[3]), (4, None), (5, ""), (None, own[3]), (1, f"{own[2]} {passage}")]
    found = [(r.doc_id, r.text, r.n_removed) for r in remove_repeated_chunks(docs(rows)).collect()]
    left = dict(f[:2] for f in found)
    assert len(found) == 7 and left[1] == rows[1][1] and left[4] is None and left[5] == ""
    assert left[3] == "" and left[None] == own[3]
    assert own[0][:250] in left[2] and own[1][-250:] in left[2] and len(left[2]) < len(rows[0][1]) - 250
    assert remove_repeated_chunks(docs([])).count() == 0


def test_short_copies_and_all_passages_of_fifty_words_go(spark, docs):
    rng = random.Random(11)
    text = lambda n: " ".join("".join(rng.choices("abcdefghij", k=rng.randint(1, 8))) for _ in range(n))
    passages = [text(rng.randint(50, 60)) for _ in range(1000)]
    rows = [(i, f"{text(20)} {p} {text(20)}") for i, p in enumerate(passages)]
    rows += [(1000 + i, f"{text(23)} {p} {text(20)}") for i, p in enumerate(passages)]
    found = {r.doc_id: r for r in remove_repeated_chunks(docs(rows + [(3000, "a short text"), (3001, "a short text")])).collect()}
    assert [i for i in range(1000) if found[i].n_removed or not found[1000 + i].n_removed] == []
    assert (found[3000].text, found[3001].text) == ("a short text", "")
