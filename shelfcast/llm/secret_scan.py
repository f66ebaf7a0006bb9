"""Finding secrets in texts: fixed patterns, then windows of high entropy.

Three patterns catch secrets by their form: values assigned to a name such as
``password``, cloud access keys, and long hexadecimal strings. Other keys have
no form, but their characters are spread more evenly than those of words. So
every long unbroken string is a candidate, and a window slides over it. The
Shannon entropy of the characters under the window follows from their counts,
and one step changes only two of them. Each character class has its own
threshold, as 16 different digits can't spread as far as 64. A key may be joined
to a name, as in ``id=9F86``, so the parts between separators are scored by
their own class, too. Candidates that
match the allow-list (plain words, numbers, separators, public identifiers) are
harmless and not scored.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from shelfcast.llm.arrow import annotate, utf8

# Kinds of the fixed patterns, in the order in which ties are listed.
ASSIGN, ACCESS, HEX, ENTROPY = "assign", "access", "hex", "entropy"
KINDS = (ASSIGN, ACCESS, HEX, ENTROPY)

_ASSIGNED = re.compile(
    r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
_ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
_HEX_RUN = re.compile(r"[0-9a-f]{16,}")
_ASSIGNED_NAMES = (b"passw", b"secret", b"token", b"api")  # one is in every match of _ASSIGNED


@dataclass(frozen=True)
class EntropyRule:
    """What counts as a random-looking string."""

    window: int = 20
    # Least bits per character, by character class.
    thresholds: tuple[tuple[str, str, float], ...] = (
        ("decimal", r"[0-9]+", math.inf),
        ("hexadecimal", r"[0-9A-Fa-f]+", 3.0),
        ("alphanumeric", r"[0-9A-Za-z]+", 3.7),
        ("base64", r"[0-9A-Za-z+/_=-]+", 3.8),
    )
    # Harmless long strings: one word in one case, hyphenated or joined words, UUIDs.
    allowed: tuple[str, ...] = (
        r"[A-Z]?[a-z]+",
        r"[A-Z]+",
        r"(?:[A-Z]?[a-z]+[-_/=+]+)+[A-Za-z]*",
        r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}",
    )


class EntropyScan:
    def __init__(self, rule: EntropyRule):
        size = rule.window
        self._size = size
        self._candidates = re.compile(rf"[0-9A-Za-z+/_=-]{{{size},}}").finditer
        self._parts = re.compile(rf"[0-9A-Za-z]{{{size},}}").finditer
        self._classes = [(re.compile(p).fullmatch, limit) for _, p, limit in rule.thresholds]
        self._allowed = re.compile("|".join(f"(?:{p})" for p in rule.allowed)).fullmatch
        self._weight = [0.0] + [n * math.log2(n) for n in range(1, size + 1)]

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Parts of candidates that windows above the threshold cover."""
        found = []
        for match in self._candidates(text):
            candidate, start = match.group(), match.start()
            if self._allowed(candidate):
                continue
            spans = self._scored(candidate, start)
            parts = [m for m in self._parts(candidate) if len(m[0]) < len(candidate)]
            for part in parts:
                if not self._allowed(part[0]):
                    spans += self._scored(part[0], start + part.start())
            found += _joined(spans) if parts else spans
        return found

    def _scored(self, text: str, offset: int) -> list[tuple[int, int]]:
        limit = next((limit for fits, limit in self._classes if fits(text)), math.inf)
        return self._covered(text, offset, limit)

    def _covered(self, text: str, offset: int, limit: float) -> list[tuple[int, int]]:
        size, weight = self._size, self._weight
        # Entropy of a window: log2(size) - sum(n * log2(n)) / size over its counts n.
        most = (math.log2(size) - limit) * size + 1e-9
        counts: dict[str, int] = {}
        total = 0.0
        found: list[tuple[int, int]] = []
        for end, character in enumerate(text, 1):
            n = counts.get(character, 0)
            counts[character] = n + 1
            total += weight[n + 1] - weight[n]
            if end > size:
                gone = text[end - size - 1]
                n = counts[gone]
                counts[gone] = n - 1
                total += weight[n - 1] - weight[n]
            if end >= size and total <= most:
                start = offset + end - size
                if found and start <= found[-1][1]:
                    found[-1] = (found[-1][0], offset + end)
                else:
                    found.append((start, offset + end))
        return found


def _joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, with those that overlap or touch made one."""
    found: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if found and start <= found[-1][1]:
            found[-1] = (found[-1][0], max(end, found[-1][1]))
        else:
            found.append((start, end))
    return found


def scan_text(raw: bytes, entropy: EntropyScan) -> list[tuple[int, int, int]]:
    """Secrets of one text as (start, kind number, end), in order, in code points.

    A random-looking part that a fixed pattern already covers is not repeated.
    """
    text = raw.decode()
    found = []
    lowered = raw.lower()
    if any(name in lowered for name in _ASSIGNED_NAMES):
        found += [(m.start(), 0, m.end()) for m in _ASSIGNED.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS_KEY.finditer(text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end()) for m in _HEX_RUN.finditer(text)]
    known = [(start, end) for start, _, end in found]
    for start, end in entropy.spans(text):
        if not any(start < b and a < end for a, b in known):
            found.append((start, 3, end))
    return sorted(found)


SECRETS = ArrayType(
    StructType(
        [
            StructField("kind", StringType()),
            StructField("start", LongType()),
            StructField("end", LongType()),
        ]
    )
)
_ARROW_SECRETS = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


def find_secrets(
    df: DataFrame, rule: EntropyRule = EntropyRule(), drop: tuple[str, ...] = ()
) -> DataFrame:
    """Add ``secrets``: the spans of each whole ``text``, sorted by start and kind.

    NULL and empty texts have an empty list, repeated rows equal lists. A
    column named ``secrets`` is replaced; columns in ``drop`` are left out.
    """

    def make():
        entropy = EntropyScan(rule)

        def compute(texts: pa.Array) -> list[pa.Array]:
            rows = [
                [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in scan_text(raw, entropy)]
                for raw in utf8(texts)
            ]
            return [pa.array(rows, _ARROW_SECRETS)]

        return compute

    return annotate(df, "text", make, [StructField("secrets", SECRETS)], drop)
