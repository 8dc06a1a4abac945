"""Words, lines and their hashes for whole Arrow batches of text, computed with numpy.

A text is handled as UTF-8 bytes. A word is a run of bytes other than space and
``\\t\\n\\v\\f\\r``. Null texts count as empty. Batches are cut into pieces of about
``PIECE_BYTES``, so memory follows the longest single text, not the batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

PIECE_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_SPARK_TYPES = {pa.int64(): "bigint", pa.float64(): "double", pa.bool_(): "boolean", pa.string(): "string", pa.binary(): "binary"}
_SPARK_TYPES |= {pa.list_(pa.int64()): "array<bigint>", pa.list_(pa.list_(pa.int64())): "array<array<bigint>>"}

_STEP = np.uint64(0x9E3779B97F4A7C15)


_LETTERS = np.full(256, 0x20, np.uint8)
_LETTERS[ord("a") : ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_LETTERS[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
_LETTERS[0x80:] = np.arange(0x80, 0x100)
_LETTERS_AND_DIGITS = _LETTERS.copy()
_LETTERS_AND_DIGITS[ord("0") : ord("9") + 1] = np.arange(ord("0"), ord("9") + 1)


class Texts:
    """Consecutive texts of a batch: their joined bytes and where each begins."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """The text that each byte position lies in."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text number of every word."""
        inside = ~SPACE[self.data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        begins = self.offsets[:-1][np.diff(self.offsets) > 0]
        first[begins] = inside[begins]
        ends = self.offsets[1:][np.diff(self.offsets) > 0] - 1
        last[ends] = inside[ends]
        starts = np.flatnonzero(first)
        return starts, np.flatnonzero(last) + 1, self.owner(starts)

    def sums(self, per_byte: np.ndarray) -> np.ndarray:
        """Sum of a value per byte over each text."""
        total = np.concatenate(([0], np.cumsum(per_byte, dtype=np.int64)))
        return total[self.offsets[1:]] - total[self.offsets[:-1]]


def pieces(column: pa.Array, limit: int = PIECE_BYTES) -> Iterator[Texts]:
    """The column's texts in order, in pieces of at most ``limit`` bytes or one text."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, where, what = column.buffers()
    ends = np.frombuffer(where, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(what, np.uint8) if what else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + limit, "right")) - 1)
        to = min(to, len(column))
        yield Texts(data[ends[at] : ends[to]], ends[at : to + 1] - ends[at])
        at = to


def accented_capitals(raw: np.ndarray) -> np.ndarray:
    """Where the second byte of each capital from \u00c0 to \u00de lies."""
    return np.flatnonzero((raw[:-1] == 0xC3) & (raw[1:] >= 0x80) & (raw[1:] <= 0x9E) & (raw[1:] != 0x97)) + 1


def folded(raw: np.ndarray, digits: bool = True, accents: bool = True) -> np.ndarray:
    """Letters and, if wanted, digits; all other ASCII becomes spaces. Positions stay the same.

    A-Z are lower-cased, and so are accented capitals unless ``accents`` is false.
    """
    data = (_LETTERS_AND_DIGITS if digits else _LETTERS)[raw]
    if accents:
        data[accented_capitals(raw)] += 0x20
    return data


def scramble(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def powers(count: int) -> np.ndarray:
    """The first ``count`` powers of the hash base, modulo 2**64."""
    out = np.full(max(count, 1), _STEP, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each non-empty byte range; equal bytes give equal hashes anywhere."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    if len(starts) > 1 and (total := int(lengths.sum())) > 4 * PIECE_BYTES:
        half = min(max(int(np.searchsorted(np.cumsum(lengths), total // 2)), 1), len(starts) - 1)
        return np.concatenate([range_hashes(data, starts[:half], ends[:half]), range_hashes(data, starts[half:], ends[half:])])
    begin = np.cumsum(lengths) - lengths
    within = np.arange(int(lengths.sum())) - np.repeat(begin, lengths)
    values = data[within + np.repeat(starts, lengths)].astype(np.uint64)
    values += np.uint64(1)
    values *= powers(int(lengths.max()))[within]
    return scramble(np.add.reduceat(values, begin))


def window_hashes(words: np.ndarray, owners: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the windows of ``size`` words that stay within one text."""
    count = len(words) - size + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    mixed = np.zeros(count, np.uint64)
    for k, factor in enumerate(powers(size + 1)[1:]):
        mixed += words[k : k + count] * factor
    at = np.flatnonzero(owners[:count] == owners[size - 1 :])
    return at, scramble(mixed[at])


def repeats(keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For keys within the same text: which are found twice or more, and which come after the first."""
    order = np.argsort(keys ^ scramble(owners.astype(np.uint64) + np.uint64(1)), kind="stable")
    sorted_keys, sorted_owners = keys[order], owners[order]
    same = (sorted_keys[1:] == sorted_keys[:-1]) & (sorted_owners[1:] == sorted_owners[:-1])
    several, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    several[order[1:]] = same
    later[order[1:]] = same
    several[order[:-1]] |= same
    return several, later


def text_column(text: Column, fields: dict[str, pa.DataType], compute: Callable[[Texts], dict[str, np.ndarray]]) -> Column:
    """A struct per text holding ``fields``, computed piece by piece from whole texts.

    The column is marked nondeterministic only so that Spark evaluates it once
    per row, however many of its fields a query uses.
    """
    ddl = ", ".join(f"{name}: {_SPARK_TYPES[kind]}" for name, kind in fields.items())

    def run(column: pa.Array) -> pa.Array:
        found = [compute(texts) for texts in pieces(column)]
        columns = [pa.array(np.concatenate([x[name] for x in found]), kind) if found else pa.array([], kind) for name, kind in fields.items()]
        return pa.StructArray.from_arrays(columns, names=list(fields))

    return arrow_udf(run, f"struct<{ddl}>").asNondeterministic()(text)
