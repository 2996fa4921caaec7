"""Signatures of sets of words: two similar sets have one in common, and few others do.

The words of a set are dealt by their hash into so many groups that similar sets, which differ in few words, must agree
in some of them whole.  A signature is the hash of one group.  If sets with k groups differ in d words at most, they share
k - d groups or more, so each set needs only the first d + 1 of its groups in an order common to all sets.  That order puts
groups with many and long words first, as hardly any other set has the same ones.

How many groups there are depends on the size class of the larger set.  A set that may resemble ones of the next class has
signatures for both.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: So many sets are handled at once: their number takes 12 bits, the hash of a word the other 52.
SETS = 1 << 12
HASH_BITS = 52
#: The lowest bits of a word's hash hold its length, up to 15 bytes.
LENGTH = 15
#: Sets with more words than this have a wide pattern.
NARROW = 48


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def _starts(*keys: np.ndarray) -> np.ndarray:
    """Where runs of equal keys begin."""
    new = np.ones(len(keys[0]), dtype=bool)
    if len(new):
        new[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(new)


def _hashes(words: pa.Array) -> np.ndarray:
    """Hashes of non-empty words, with their lengths in the lowest bits."""
    offsets = np.frombuffer(words.buffers()[1], dtype=np.int32)[words.offset:words.offset + len(words) + 1]
    text = np.frombuffer(words.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    starts, lengths = offsets[:-1] - offsets[0], np.diff(offsets)
    factors = _mixed(np.arange(1, lengths.max() + 1, dtype=np.uint64)) | np.uint64(1)
    place = np.arange(len(text), dtype=np.int32) - np.repeat(starts, lengths)
    sums = np.add.reduceat((text + np.uint64(1)) * factors[place], starts)
    return (_mixed(sums) >> np.uint64(64 - HASH_BITS + 4) << np.uint64(4)) | np.minimum(lengths, LENGTH).astype(np.uint64)


def _step(similarity: float) -> float:
    """How many times larger the sets of the next class may be: so many that no set resembles ones of the class after it."""
    return max(2.0, 1 / similarity)


def _chosen_groups(row: np.ndarray, word: np.ndarray, n: np.ndarray, size_class: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Sets (by row) and their signatures for pairs whose larger set is of the given class."""
    apart, size = (1 - similarity) / (1 + similarity), np.floor(_step(similarity) ** size_class + 1e-9)
    differing = np.floor((n + np.minimum(np.floor(n / similarity + 1e-9), size)) * apart + 1e-6)
    most = np.floor(2 * size * apart + 1e-6)
    groups = np.where(most == 0, 1, most + 1 + np.maximum(3, most // 3)).astype(np.uint64)
    group = ((word >> np.uint64(HASH_BITS - 32)) * groups[row]) >> np.uint64(32)
    start = _starts(row, group)
    of, place = row[start], group[start] * np.uint64(64) + size_class[row[start]].astype(np.uint64)
    signature = _mixed(np.add.reduceat(_mixed(word), start) + _mixed(place))
    length = np.minimum(np.add.reduceat(word & np.uint64(LENGTH), start), np.uint64(255))
    order = np.argsort(of.astype(np.uint64) << np.uint64(HASH_BITS) | (np.uint64(255) - length) << np.uint64(HASH_BITS - 8) | signature >> np.uint64(72 - HASH_BITS))
    chosen = order[np.arange(len(of)) - np.searchsorted(of, of) <= differing[of]]
    # Sets with too few words in too few groups also need some of their empty groups, which come last in the common order.
    filled = np.bincount(of, minlength=len(n))
    missing = np.where(filled > 0, np.maximum(differing + 1 - filled, 0), 0)
    empty = [(i, g) for i in np.flatnonzero(missing)
             for g in np.setdiff1d(np.arange(groups[i], dtype=np.uint64), group[start][of == i])[:int(missing[i])]]
    rows, places = (np.array([e[k] for e in empty], dtype=t) for k, t in ((0, np.int64), (1, np.uint64)))
    blank = _mixed(_mixed(places * np.uint64(64) + size_class[rows].astype(np.uint64)))
    return np.concatenate([of[chosen], rows]), np.concatenate([signature[chosen], blank])


def word_sets(lines: pa.Array, similarity: float) -> tuple[pa.Array, pa.Array, pa.Array, pa.Array]:
    """For up to ``SETS`` lines: how many different words each has, two bit patterns of these, and the set's signatures.

    Words stand between ASCII white space.  Each word flips one bit, so patterns differ in no more bits than sets in words.
    Long lines would fill 64 bits, so they have a pattern of 256 bits as well, which is null for others.
    """
    split = pc.ascii_split_whitespace(lines)
    row, words = pc.list_parent_indices(split), pc.list_flatten(split)
    written = pc.greater(pc.binary_length(words), 0)
    row, words = row.filter(written).to_numpy().astype(np.uint64), words.filter(written)
    n, wide = np.zeros(len(lines), dtype=np.int64), np.zeros((4, len(lines)), dtype=np.uint64)
    rows, signatures = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    if len(words):
        key = np.sort(row << np.uint64(HASH_BITS) | _hashes(words))
        key = key[_starts(key)]
        row, word = (key >> np.uint64(HASH_BITS)).astype(np.int64), key & np.uint64((1 << HASH_BITS) - 1)
        n = np.bincount(row, minlength=len(lines))
        quarter = word >> np.uint64(HASH_BITS - 2)
        first = _starts(row, quarter)
        wide[quarter[first], row[first]] = np.bitwise_xor.reduceat(np.uint64(1) << (word >> np.uint64(4) & np.uint64(63)), first)
        step = _step(similarity)
        size_class = np.ceil(np.log(np.maximum(n, 1)) / np.log(step) - 1e-9).astype(np.int64)
        found = [_chosen_groups(row, word, n, size_class, similarity)]
        larger = (np.floor(n / similarity + 1e-9) > np.floor(step ** size_class + 1e-9))[row]
        if larger.any():
            found.append(_chosen_groups(row[larger], word[larger], n, size_class + 1, similarity))
        rows, signatures = (np.concatenate(parts) for parts in zip(*found))
        order = np.argsort(rows, kind="stable")
        rows, signatures = rows[order], signatures[order]
    offsets = np.searchsorted(rows, np.arange(len(lines) + 1)).astype(np.int32)
    patterns = pa.StructArray.from_arrays([pa.array(bits.view(np.int64)) for bits in wide], [f"w{i}" for i in range(4)], mask=pa.array(n <= NARROW))
    narrow = pa.array(np.bitwise_xor.reduce(wide).view(np.int64))
    return pa.array(n.astype(np.int32)), narrow, patterns, pa.ListArray.from_arrays(offsets, pa.array(signatures.view(np.int64)))
