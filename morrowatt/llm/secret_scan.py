"""Detect credentials in text using three known regex patterns and an entropy check on other key-like strings."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from morrowatt.llm.frames import apply_text_udf, expand_struct
from morrowatt.llm.hashing import runs
from morrowatt.llm.ragged import Ragged, coverage_mask


class KnownPattern(NamedTuple):
    """A regex rule. Capture ``group`` of each leftmost match is a secret if its length is at least ``min_length``."""

    kind: str
    pattern: str
    group: int
    min_length: int


class CharacterClass(NamedTuple):
    """An entropy threshold for candidates that match ``pattern``.

    Any ``window`` consecutive characters with at least ``min_bits`` of entropy per character are flagged.
    """

    kind: str
    pattern: str
    window: int
    min_bits: float


KNOWN_PATTERNS = (
    KnownPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    KnownPattern("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    KnownPattern("hex", r"[0-9a-f]{32,}", 0, 32),
)

CANDIDATE_PATTERN = r"[A-Za-z0-9+/_-]{20,}"

# A candidate belongs to the first matching class. Each threshold is a low quantile of the entropy of a random window:
# about 0.6% of mixed-case alphanumeric windows fall below it, and about 3% in the other classes.
# Single-case alphabetic strings have no class of their own, since entropy cannot distinguish them from long words.
CHARACTER_CLASSES = (
    CharacterClass("entropy_digits", r"[0-9]+", 20, 2.6),
    CharacterClass("entropy_hex", r"[0-9a-f]+|[0-9A-F]+", 20, 3.0),
    CharacterClass("entropy_base36", r"(?=.*[0-9])(?:[0-9a-z]+|[0-9A-Z]+)", 20, 3.5),
    CharacterClass(
        "entropy_base64", r"(?=.*[0-9]).+|(?=.*[a-z])(?=.*[A-Z]{2}).+", 20, 3.6
    ),
)

# Candidates that match any of these are false positives: UUIDs, published checksums, placeholders, sequential
# characters, and paths or identifiers made of whole words and numbers.
ALLOW_LIST = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"^sha(1|256|384|512)-",
    r"(?i)example|placeholder|changeme|dummy",
    r"(?i)0123456789|1234567890|abcdefghij",
    r"^[/_-]*+(([A-Z]?[a-z]++|[A-Z]++|v?[0-9]++)([/_-]++|$)){2,}+$",
)

_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})


def window_entropies(characters: np.ndarray, window: int) -> np.ndarray:
    """Compute the Shannon entropy, in bits per character, of each sliding window of ``window`` characters.

    The entropy is ``log2(window) - sum(c * log2(c)) / window`` over the character counts ``c``. Each step increments
    one count and decrements another, so the sum is updated incrementally instead of being recomputed.
    """
    stride = len(characters) + window
    keys = characters.astype(np.int64) * stride + np.arange(len(characters))
    sorted_keys = np.sort(keys)
    rank = np.searchsorted(sorted_keys, keys)
    count_before_add = rank - np.searchsorted(sorted_keys, keys - window + 1)
    count_after_remove = np.searchsorted(sorted_keys, keys + window) - rank - 1

    counts = np.arange(1, window + 1)
    increments = np.diff(counts * np.log2(counts), prepend=0)
    deltas = increments[count_before_add]
    deltas[window:] -= increments[count_after_remove[:-window]]
    return np.log2(window) - deltas.cumsum()[window - 1 :] / window


@dataclass(frozen=True)
class SecretScanner:
    """Detect and redact secrets. The allow list suppresses only entropy findings, never known-pattern findings.

    A known-pattern finding spans only the secret. With ``whole_matches`` it spans the entire regex match, such as
    the name and operator before an assigned value.
    """

    classes: Sequence[CharacterClass] = CHARACTER_CLASSES
    allow_list: Sequence[str] = ALLOW_LIST
    whole_matches: bool = False

    def scan(self, docs: DataFrame) -> DataFrame:
        """Add ``secrets``: the kind, start and end of each finding, as zero-based, end-exclusive code point offsets.

        Findings are sorted by start, with known patterns first on ties, in definition order. A high-entropy span
        covered by known-pattern findings is not reported again. Null and empty texts have no findings. All rows,
        including duplicates, and other columns are preserved, without a shuffle.
        """

        def scan_texts(texts: pa.Array) -> pa.Array:
            return pa.StructArray.from_arrays(
                [pa.array(self._find_all(texts), pa.list_(_SPAN_TYPE))], ["secrets"]
            )

        return expand_struct(
            docs,
            apply_text_udf(
                scan_texts,
                "secrets array<struct<kind: string, start: long, end: long>>",
            ),
        )

    def redact(self, docs: DataFrame, mask: str = "<SECRET>") -> DataFrame:
        """Add ``redacted_text``, replacing each group of overlapping findings with a single ``mask``."""

        def redact_texts(texts: pa.Array) -> pa.Array:
            text_findings = zip(texts.to_pylist(), self._find_all(texts))
            return pa.array(
                [
                    "".join(_mask_spans(text, spans, mask))
                    for text, spans in text_findings
                ],
                pa.string(),
            )

        return docs.withColumn("redacted_text", apply_text_udf(redact_texts, "string"))

    def _find_all(self, texts: pa.Array) -> list[list[tuple[str, int, int]]]:
        findings = [[] for _ in range(len(texts))]
        for kind, pattern, group, min_length in KNOWN_PATTERNS:
            for row, text in _iter_matching_texts(pattern, texts):
                matches = (
                    match
                    for match in re.finditer(pattern, text, re.ASCII)
                    if len(match[group]) >= min_length
                )
                findings[row] += [
                    (kind, *match.span(0 if self.whole_matches else group))
                    for match in matches
                ]
        for row, text in _iter_matching_texts(CANDIDATE_PATTERN, texts):
            starts, ends = (
                np.array([span[1:] for span in findings[row]], np.int64)
                .reshape(-1, 2)
                .T
            )
            is_covered = coverage_mask(starts, ends, len(text))
            findings[row] += [
                span
                for span in self._random_stretches(text)
                if not is_covered[span[1] : span[2]].all()
            ]
        return [sorted(spans, key=lambda span: span[1]) for spans in findings]

    def _random_stretches(self, text: str) -> Iterator[tuple[str, int, int]]:
        for match in re.finditer(CANDIDATE_PATTERN, text):
            candidate = match[0]
            char_class = next(
                (c for c in self.classes if re.fullmatch(c.pattern, candidate)), None
            )
            if char_class is None or any(
                re.search(pattern, candidate) for pattern in self.allow_list
            ):
                continue
            entropies = window_entropies(
                np.frombuffer(candidate.encode(), np.uint8), char_class.window
            )
            starts = np.flatnonzero(entropies >= char_class.min_bits)
            flags = Ragged.of_sizes(
                coverage_mask(starts, starts + char_class.window, len(candidate)),
                [len(candidate)],
            )
            for start, end in zip(*runs(flags)):
                yield char_class.kind, match.start() + start, match.start() + end


def _iter_matching_texts(pattern: str, texts: pa.Array) -> Iterator[tuple[int, str]]:
    """Prefilter the batch with Arrow's linear-time regex engine, returning ``(row, text)`` for each matching text."""
    row_indices = pc.indices_nonzero(pc.match_substring_regex(texts, pattern))
    return zip(row_indices.to_pylist(), texts.take(row_indices).to_pylist())


def _mask_spans(
    text: str, spans: list[tuple[str, int, int]], mask: str
) -> Iterator[str]:
    cursor = 0
    for _, start, end in spans:
        if start >= cursor:
            yield text[cursor:start] + mask
        cursor = max(cursor, end)
    yield text[cursor:]
