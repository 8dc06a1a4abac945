"""Suffix arrays by induced sorting, with each step done on whole numpy arrays.

A suffix is S-type if it is smaller than the next one, else L-type. The leftmost S-type
suffixes of each run are sorted by the substrings between them; all others are then
induced from them, bucket by bucket.
"""

from __future__ import annotations

import numpy as np

# Larger than every byte of UTF-8 text and its separators.
_END = 0xFF


def _smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is S-type. An equal run has the type of its last byte; the last suffix is L-type."""
    size = len(text)
    change = np.full(size, size - 1, np.int32)
    change[:-1] = np.where(text[1:] != text[:-1], np.arange(size - 1, dtype=np.int32), np.int32(size - 1))
    change = np.minimum.accumulate(change[::-1])[::-1]
    return np.append(text, 0)[change] < np.append(text, 0)[np.minimum(change + 1, size)]


def _dense(keys: np.ndarray) -> tuple[np.ndarray, int]:
    _, ranks = np.unique(keys, return_inverse=True)
    return ranks, int(ranks.max(initial=-1)) + 1


def _name_substrings(text: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, int]:
    """Rank the substrings from each start to the next one, that included.

    Where one is the beginning of another, the longer goes on with an L-type byte and is
    smaller. Only the last, which the end of the text cuts off, sorts before what it begins.
    """
    lengths = np.append(starts[1:] + 1, len(text)) - starts
    closed = np.append(starts[1:] + 1, 2 * len(text) + 16) - starts
    padded = np.append(text, np.zeros(16, np.uint8))
    names, chunk, mine = np.zeros(len(starts), np.int64), 0, np.arange(len(starts))
    while len(mine):
        words = np.zeros(len(mine), np.uint64)
        for k in range(chunk, chunk + 8):
            byte = padded[np.minimum(starts[mine] + k, len(text))]
            words = words << np.uint64(8) | np.where(k < closed[mine], byte, _END).astype(np.uint64)
        ranks, _ = _dense(words)
        names = names * (len(mine) + 2)
        names[mine] += ranks + 1
        names, count = _dense(names)
        chunk += 8
        mine = mine[lengths[mine] >= chunk]
    return names, count


def _sort_names(names: np.ndarray, count: int, depth: int) -> np.ndarray:
    """Order of the suffixes of ``names`` by their first ``depth`` names, doubling the sorted part each time."""
    step = 1
    while count < len(names) and step < depth:
        following = np.zeros(len(names), np.int64)
        following[:-step] = names[step:] + 1
        names, count = _dense(names * (count + 1) + following)
        step *= 2
    return np.argsort(names, kind="stable")


def _deal(buckets: list[list[np.ndarray]], text: np.ndarray, places: np.ndarray, own: int) -> np.ndarray:
    """Append places to their byte's bucket in order; return those of the bucket at hand."""
    if not len(places):
        return places
    first = text[places]
    order = np.argsort(first, kind="stable")
    places, first = places[order], first[order]
    edges = np.flatnonzero(np.diff(first, prepend=-1, append=256).astype(bool))
    mine = places[:0]
    for a, b in zip(edges, edges[1:], strict=False):
        buckets[first[a]].append(places[a:b])
        if first[a] == own:
            mine = places[a:b]
    return mine


def suffix_array(text: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Start positions of all suffixes of ``text`` (uint8), sorted by at least their first ``depth`` bytes.

    ``text`` must be shorter than 2**31 bytes.
    """
    size = len(text)
    if size < 2:
        return np.arange(size)
    text_ = text.astype(np.int16)
    small = _smaller_than_next(text_)
    leftmost = np.flatnonzero(small[1:] & ~small[:-1]).astype(np.int32) + np.int32(1)
    if len(leftmost):
        # Starts are at least two bytes apart.
        names, count = _name_substrings(text, leftmost)
        leftmost = leftmost[_sort_names(names, count, (depth or 2 * size) // 2 + 1)]

    seeds: list[list[np.ndarray]] = [[] for _ in range(256)]
    large: list[list[np.ndarray]] = [[] for _ in range(256)]
    less: list[list[np.ndarray]] = [[] for _ in range(256)]
    _deal(seeds, text_, leftmost, -1)
    _deal(large, text_, np.array([size - 1], np.int32), -1)

    def before(places: np.ndarray, kind: bool) -> np.ndarray:
        places = places[places > 0] - 1
        return places[small[places] == kind]

    for byte in range(256):
        batch = np.concatenate(large[byte]) if large[byte] else leftmost[:0]
        while len(batch):
            batch = _deal(large, text_, before(batch, False), byte)
        for batch in seeds[byte]:
            _deal(large, text_, before(batch, False), byte)
    for byte in range(255, -1, -1):
        batch = np.concatenate(less[byte]) if less[byte] else leftmost[:0]
        while len(batch):
            batch = _deal(less, text_, before(batch, True), byte)
        if large[byte]:
            _deal(less, text_, before(np.concatenate(large[byte])[::-1], True), byte)
    parts = []
    for byte in range(256):
        parts += large[byte] + [x[::-1] for x in reversed(less[byte])]
    return np.concatenate(parts)


def repeats_previous(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For each position, in text order, whether its suffix shares ``length`` bytes with the one sorted before it."""
    previous = np.full(len(text), -1)
    previous[order[1:]] = order[:-1]
    padded = np.append(text, np.zeros(length + 8, np.uint8))
    words = np.ndarray((len(padded) - 7,), np.uint64, padded, strides=(1,))
    same = np.flatnonzero((previous >= 0) & (np.maximum(previous, np.arange(len(text))) + length <= len(text)))
    for k in [*range(0, length - 7, 8), max(length - 8, 0)]:
        same = same[words[same + k] == words[previous[same] + k]]
    out = np.zeros(len(text), bool)
    out[same] = True
    return out
