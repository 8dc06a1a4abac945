"""Find secrets in text: fixed patterns, then compression novelty for the unlisted ones.

The patterns find assigned credentials, access keys and long hexadecimal strings.
Beyond them, a long string near a sensitive word is a secret if zstandard, primed with
common identifiers, can hardly shorten it given the text around it.

Spans count code points, ends excluded. Null and empty texts have no spans; repeated
rows get equal results. The work grows with a text's length, however often it names secrets.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from itertools import accumulate

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurewatch.llm.text_bytes import Texts, text_column

ASSIGN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGN_HINTS = ("passw", "secret", "token", "api")
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
MIN_VALUE = 6
KINDS = ("assign", "access", "hex", "novel")

# Words that make a nearby string suspicious, and how far before it they may stand.
SENSITIVE = r"password|passwd|secret|token|api_?key|credential|authorization|bearer|private|signature|session"
REACH = 48
MIN_CANDIDATE = 16
RUN = rf"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{MIN_CANDIDATE},}}"
CANDIDATE = rf"(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z]){RUN}"
# Characters on each side that a candidate is compressed with, and the share of it that must remain.
AROUND = 512
INCOMPRESSIBLE = 0.75
# Words common in configuration files, code and logs; strings made of them are not secrets.
IDENTIFIERS = (
    "access account address admin application authorization bearer branch bucket build cache certificate class "
    "client cluster commit config connection console container content context cookie create credential data "
    "database default delete deploy description development directory domain email enabled encoding endpoint "
    "environment error event example expires export false file filter folder format function gateway group handler "
    "header host http https identifier image import index input instance integer interface internal issuer json key "
    "language length license local location login logger manager master message metadata method module name network "
    "null number object option output package page param password path permission policy port prefix private process "
    "production profile project property protocol provider proxy public query queue reference region release remote "
    "replace request resource response result return role route sample schema script secret security select server "
    "service session setting signature source staging static status storage string subject system table target "
    "template test thread time timeout token true type update upload user username value version window worker "
    "0123456789 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 2020 2021 2022 2023 2024 2025"
)

Span = tuple[int, int, int]


class Scanner:
    """Finds the spans of one text after another."""

    def __init__(self) -> None:
        self.assign = re.compile(ASSIGN, re.IGNORECASE | re.ASCII)
        self.access, self.hex = re.compile(ACCESS), re.compile(HEX)
        self.sensitive = re.compile(SENSITIVE, re.IGNORECASE | re.ASCII)
        self.run, self.candidate = re.compile(RUN), re.compile(CANDIDATE)
        known = zstandard.ZstdCompressionDict(IDENTIFIERS.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.packer = zstandard.ZstdCompressor(level=9, dict_data=known, write_content_size=False)

    def base(self, text: str) -> list[Span]:
        """``(start, kind, end)`` of the pattern matches, in order."""
        lowered = text.lower()
        spans = []
        if any(hint in lowered for hint in ASSIGN_HINTS):
            # Matches with a short value are dropped only after the search has passed them.
            spans = [(m.start(), 0, m.end()) for m in self.assign.finditer(text) if len(m[2]) >= MIN_VALUE]
        if "AKIA" in text:
            spans += [(m.start(), 1, m.end()) for m in self.access.finditer(text)]
        spans += [(m.start(), 2, m.end()) for m in self.hex.finditer(text)]
        return sorted(spans)

    def novelty(self, text: str, start: int, end: int) -> float:
        """Compressed bytes that the string adds to its surroundings, per byte of it."""
        before, after = text[max(0, start - AROUND) : start], text[end : end + AROUND]
        around = (after + before).encode()
        added = len(self.packer.compress(around + text[start:end].encode())) - len(self.packer.compress(around))
        return added / (end - start)

    def novel(self, text: str, base: list[Span]) -> list[Span]:
        """Incompressible strings near sensitive words that no base span touches."""
        found: dict[int, int] = {}
        for word in self.sensitive.finditer(text):
            # A string that begins within reach shows its first characters there.
            for run in self.run.finditer(text, word.end(), word.end() + REACH + MIN_CANDIDATE):
                if run.start() not in found:
                    whole = self.candidate.match(text, run.start())
                    found[run.start()] = whole.end() if whole else run.start()
        starts = [start for start, _, _ in base]
        reached = list(accumulate((end for _, _, end in base), max, initial=0))
        free = [(a, b) for a, b in found.items() if a < b and reached[bisect_left(starts, b)] <= a]
        return [(a, 3, b) for a, b in sorted(free) if self.novelty(text, a, b) >= INCOMPRESSIBLE]


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _redacted(text: str, spans: list[Span], mask: str) -> str:
    kept, at = [], 0
    for start, _, end in sorted(spans):
        if start >= at:
            kept += [text[at:start], mask]
        at = max(at, end)
    return "".join(kept) + text[at:]


def secrets_of(text: Column, mask: str | None = None) -> Column:
    """Per text: counts of each pattern, ``base_spans`` and all ``spans``; with a ``mask`` also the ``redacted`` text.

    ``redacted`` is null where nothing was found.
    """
    names = ["n_assign", "n_access", "n_hex", "base_spans", "spans"] + ["redacted"] * (mask is not None)

    def compute(texts: Texts) -> dict[str, np.ndarray]:
        scanner, rows = Scanner(), []
        data, ends = texts.data.tobytes(), texts.offsets.tolist()
        for a, b in zip(ends, ends[1:], strict=False):
            content = data[a:b].decode()
            base = scanner.base(content)
            spans = sorted(base + scanner.novel(content, base))
            row = [*(sum(kind == k for _, kind, _ in base) for k in range(3)), _listed(base), _listed(spans)]
            rows.append(row + ([_redacted(content, spans, mask) if spans else None] if mask is not None else []))
        return {name: np.array([row[k] for row in rows], np.int64 if k < 3 else object) for k, name in enumerate(names)}

    return text_column(text, {name: pa.int64() if k < 3 else pa.string() for k, name in enumerate(names)}, compute)


def find_secrets(documents: DataFrame) -> DataFrame:
    """``doc_id``, counts and spans of every document; ``base_sha256`` identifies the pattern spans."""
    found = documents.select("doc_id", secrets_of(F.col("text")).alias("_found")).select("doc_id", "_found.*")
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def redact_secrets(documents: DataFrame, mask: str = "[secret]") -> DataFrame:
    """All documents and columns, with every secret in ``text`` replaced by ``mask``."""
    columns = [F.col(f"`{c}`") for c in documents.columns]
    scanned = documents.select(F.struct(*columns).alias("_row"), secrets_of(F.col("text"), mask)["redacted"].alias("_redacted"))
    return scanned.select(*[F.coalesce("_redacted", "_row.text").alias(c) if c == "text" else F.col(f"_row.`{c}`") for c in documents.columns])
