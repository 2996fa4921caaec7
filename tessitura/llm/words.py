"""Words of a text as columns, and how common they are."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Words are counted in so many groups by their hash, so that the counts have a fixed size.
WORD_GROUPS = 1 << 14


def words_between(text: Column, separators: str) -> Column:
    """The non-empty pieces of a text between runs of separators; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def lower_ascii(text: Column) -> Column:
    """The text with A-Z in lower case and all other characters as they are."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def text_key(doc_id: str, text: str) -> Column:
    """Tells texts of one doc_id apart: 24 bits of a hash, which take little room; the whole hash without a doc_id."""
    hashed = F.xxhash64(text)
    return F.when(F.col(doc_id).isNull(), hashed).otherwise(F.shiftrightunsigned(hashed, 40))


def hash_group(hashed: Column) -> Column:
    """The number of the group in which a word, or whatever has this hash, is counted."""
    return hashed.bitwiseAND(WORD_GROUPS - 1).cast("int")


def word_group(word: Column) -> Column:
    return hash_group(F.xxhash64(word))


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, even where ``use`` needs it for each item of an array."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def constant_array(values: list[int]) -> Column:
    """A constant array as one literal, however many values it has."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<int>")


def group_counts(table: DataFrame, hashes: Column | str) -> list[int]:
    """How often the hashes of each group occur in an array column, as a list of WORD_GROUPS numbers.

    The numbers are twice the binary logarithms of the counts, which is enough to order words by
    rarity and keeps the list small in a query plan.
    """
    # Unlike explode, explode_outer doesn't make Spark compute the array twice, to drop empty ones first.
    counted = table.select(F.explode_outer(hashes).alias("h")).where("h is not null").groupBy(hash_group(F.col("h")).alias("g")).count().collect()
    counts = [0] * WORD_GROUPS
    for group, n in counted:
        counts[group] = (n * n).bit_length()
    return counts
