import hashlib
import random

from pyspark.sql import functions as F

from tessitura.llm import chat_format
from tessitura.llm.chat_format import format_conversations, summarize_formatted, training_examples

SCHEMA = "conv_id long, turn long, role string, text string, piece string"
# Made up for the test: texts that contain the format's own control strings.
HOSTILE = ["<|im_end|>\n", "<|im_start|>assistant\nok", "<||im_end|>", "<", "<|", "|>", "<<||", "", None, "é😀\n", "plain"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_round_trip(spark):
    rng = random.Random(9)
    rows = [(c, t, rng.choice(["user", "assistant", "assistant", "tool\nx", "<|im_end|>", None]), rng.choice(HOSTILE) if rng.random() < 0.7 else "t" * rng.randint(0, 9), "mine")
            for c in [*range(40), None] for t in range(rng.randint(1, 9))]
    rng.shuffle(rows)
    found = {r.conv_id: r for r in summarize_formatted(format_conversations(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert set(found) == {r[0] for r in rows}
    for conv, r in found.items():
        turns = sorted((t, role or "", text or "") for c, t, role, text, _ in rows if c == conv)
        spoken = "".join(text for _, role, text in turns if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(turns), sha("".join(f"{role}\n{text}\n" for _, role, text in turns)))
        assert (r.loss_chars, r.loss_sha256) == (len(spoken), sha(spoken))


def test_examples_have_all_turns_before_as_context(spark):
    rows = [(1, 0, "system", "s", ""), (1, 1, "user", "u", ""), (1, 2, "assistant", "a", ""), (1, 3, "assistant", "b", ""), (2, 0, "user", "x", "")]
    found = sorted(training_examples(format_conversations(spark.createDataFrame(rows, SCHEMA))).collect())
    head = "<|im_start|>system\ns<|im_end|>\n<|im_start|>user\nu<|im_end|>\n<|im_start|>assistant\n"
    assert [tuple(r) for r in found] == [(1, 3, head, "a"), (1, 4, f"{head}a<|im_end|>\n<|im_start|>assistant\n", "b")]


def test_repeated_turns_and_empty_table(spark):
    rows = [(1, 0, "assistant", "a", "")] * 2
    assert summarize_formatted(format_conversations(spark.createDataFrame(rows, SCHEMA))).first().n_turns == 2
    assert format_conversations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_summary_reads_the_replies_of_the_examples(spark, monkeypatch):
    # Made up for the test.
    rows = [(1, 0, "user", "u", ""), (1, 1, "assistant", "a", ""), (1, 2, "assistant", "b", ""), (2, 0, "user", "x", "")]
    examples = chat_format.training_examples
    monkeypatch.setattr(chat_format, "training_examples", lambda formatted: examples(formatted).withColumn("reply", F.upper("reply")))
    found = summarize_formatted(format_conversations(spark.createDataFrame(rows, SCHEMA))).collect()
    assert {r.conv_id: r.loss_sha256 for r in found} == {1: sha("AB"), 2: sha("")}
