"""Counts and hashes of whole texts against plain Python."""

import re
from collections import Counter

import pyarrow as pa
import pytest

from featurewatch.llm.text_bytes import pieces
from featurewatch.llm.text_statistics import COUNTS, base_counts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [None, "", " ", "\n\n", "a\n a\na\n\na", "x " * 40, "é ü   z\x0b\x0c1\n\r\nq\r\nq\r", "ab", "ab\n", "\nab", "#1 *a* <b>|　$"]


def expected(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
    covered = {j for k in range(len(words) - 7) if windows[tuple(words[k : k + 8])] > 1 for j in range(k, k + 8)}
    return [len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)]


@pytest.mark.parametrize("limit", [1, 3, 1 << 20])
def test_counts_match_plain_python_in_pieces_of_any_size(limit):
    found = []
    for texts in pieces(pa.array(ODD_TEXTS * 2), limit):
        counts, _ = base_counts(texts)
        found += zip(*(counts[name].tolist() for name in COUNTS), strict=True)
    assert [list(row) for row in found] == [expected(text) for text in ODD_TEXTS * 2]
