"""Repetition and symbol counts of whole texts, used by the quality operators."""

from __future__ import annotations

import numpy as np

from featurewatch.llm.text_bytes import Texts, range_hashes, repeats, window_hashes

WINDOW = 8
# Characters that mark up, price or template text rather than prose.
SYMBOLS = "#*$%&|<>"

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(SYMBOLS.encode())] = True
_UPPER = np.zeros(256, bool)
_UPPER[ord("A") : ord("Z") + 1] = True
_LETTER = _UPPER.copy()
_LETTER[ord("a") : ord("z") + 1] = True
_LETTER[0xC3:0xF5] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[ord("0") : ord("9") + 1] = True
_MARK = np.zeros(256, bool)
_MARK[list(b"!?;:\"'()[]{}=/\\_~@^`+")] = True
_STOP = np.zeros(256, bool)
_STOP[list(b".,")] = True

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SHAPES = ["n_lines", "n_distinct_words", "n_upper", "n_letters", "n_digits", "n_marks", "n_stops"]


def base_counts(texts: Texts) -> tuple[dict[str, np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """The counts named in ``COUNTS`` per text, and each word's hash and text number.

    ``n_dup_lines`` counts lines holding a word that equal an earlier line;
    ``n_repeat_words`` counts words inside 8-word windows found twice or more.
    """
    count = len(texts)
    starts, ends, owners = texts.words()
    words = range_hashes(texts.data, starts, ends)
    inside = np.zeros(len(texts.data) + 1, np.int8)
    inside[starts] = 1
    inside[ends] -= 1
    in_word = np.cumsum(inside[:-1]).astype(bool)
    starts_char = (texts.data & 0xC0) != 0x80

    line_ends = np.union1d(np.flatnonzero(texts.data == 0x0A), texts.offsets[1:])
    line_starts = np.concatenate(([0], line_ends[:-1] + (texts.data[line_ends[:-1]] == 0x0A)))
    # A text's end closes a line even where the next text begins.
    before = np.searchsorted(starts, line_starts), np.searchsorted(starts, line_ends)
    worded = (before[1] > before[0]) & (line_ends > line_starts)
    line_starts, line_ends = line_starts[worded], line_ends[worded]
    line_owners = texts.owner(line_starts)
    _, later = repeats(range_hashes(texts.data, line_starts, line_ends), line_owners)

    at, windows = window_hashes(words, owners, WINDOW)
    several, _ = repeats(windows, owners[at])
    cover = np.zeros(len(words) + 1, np.int64)
    np.add.at(cover, at[several], 1)
    np.add.at(cover, at[several] + WINDOW, -1)
    repeated = np.cumsum(cover[:-1]) > 0
    counts = {
        "n_words": np.bincount(owners, minlength=count),
        "word_chars": texts.sums(in_word & starts_char),
        "n_symbols": texts.sums(_SYMBOL[texts.data]),
        "n_dup_lines": np.bincount(line_owners[later], minlength=count),
        "n_repeat_words": np.bincount(owners[repeated], minlength=count),
        "n_lines": np.bincount(line_owners, minlength=count),
    }
    return counts, (words, owners)


def all_counts(texts: Texts) -> dict[str, np.ndarray]:
    """``base_counts`` with the letter, case, digit and punctuation counts named in ``SHAPES``."""
    counts, (words, owners) = base_counts(texts)
    _, later = repeats(words, owners)
    return counts | {
        "n_distinct_words": np.bincount(owners[~later], minlength=len(texts)),
        "n_upper": texts.sums(_UPPER[texts.data]),
        "n_letters": texts.sums(_LETTER[texts.data]),
        "n_digits": texts.sums(_DIGIT[texts.data]),
        "n_marks": texts.sums(_MARK[texts.data]),
        "n_stops": texts.sums(_STOP[texts.data]),
    }
