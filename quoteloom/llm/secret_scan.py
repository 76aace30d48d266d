"""Detect credentials in text using known patterns and character entropy."""

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quoteloom.llm.steps import document_id, map_batches, unicode_text

Span = tuple[int, int]


@dataclass(frozen=True)
class SecretPattern:
    """A regex rule that flags matches whose ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    min_length: int
    group: int = 0

    def spans(self, match: re.Match) -> list[Span]:
        return [match.span()] if len(match[self.group]) >= self.min_length else []


@dataclass(frozen=True)
class CharacterClass:
    """A rule that flags windows of ``alphabet`` with at least ``min_bits`` entropy per character."""

    kind: str
    alphabet: str
    window: int
    min_bits: float

    @property
    def pattern(self) -> str:
        """The regex for candidates: runs of at least ``window`` characters from the alphabet."""
        return f"[{self.alphabet}]{{{self.window},}}"

    def spans(self, match: re.Match) -> list[Span]:
        """Return the merged spans of a candidate's high-entropy windows."""
        merged_spans: list[Span] = []
        for start, entropy in enumerate(
            iter_window_entropies(match[0], self.window), match.start()
        ):
            if entropy >= self.min_bits:
                span_start = (
                    merged_spans.pop()[0]
                    if merged_spans and merged_spans[-1][1] >= start
                    else start
                )
                merged_spans.append((span_start, start + self.window))
        return merged_spans


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
        group=2,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}", min_length=20),
    SecretPattern("hex", "[0-9a-f]{24,}", min_length=24),
)

# Each threshold is about two standard deviations below the entropy of a random window.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "0-9A-Fa-f", window=24, min_bits=3.1),
    CharacterClass("entropy_upper", "A-Z0-9", window=20, min_bits=3.5),
    CharacterClass("entropy_mixed", "A-Za-z0-9+/_-", window=24, min_bits=4.0),
    CharacterClass("entropy_mixed_short", "A-Za-z0-9+/_-", window=20, min_bits=3.7),
)

# High-entropy false positives: words and paths of words or numbers, camel-case identifiers,
# UUIDs, Subresource Integrity hashes, placeholders and alphabet or digit sequences.
ALLOW_LIST = (
    r"(?:(?:[A-Z]?[a-z]*+|[A-Z]++)[0-9]*+(?:[+/_-]|$))++",
    r"[a-z]*+(?:[A-Z][a-z]{2,}+)++",
    r"(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}",
    r"sha(?:1|256|384|512)-.*",
    r"(?i).*(?:example|placeholder|changeme|redacted|xxxxxx).*",
    r"(?i).*(?:abcdefghij|0123456789).*",
)


def find_secrets(
    documents: DataFrame,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Return ``doc_id`` and ``secrets``, an array of ``(kind, start, end)``, for each input row.

    Offsets are in code points and the end is exclusive. Spans are ordered by start, then by kind:
    `SECRET_PATTERNS` first, then ``char_classes``. An entropy span is skipped if an earlier span
    contains it or its candidate fully matches a pattern in ``allow_list``. Matches of
    `SECRET_PATTERNS` are never suppressed.

    Texts are scanned in full, without a shuffle. A null or empty text gives an empty array. Rows
    with a null or duplicate ``doc_id`` are scanned normally, and other columns are ignored.
    """
    allow_patterns = [re.compile(pattern, re.ASCII) for pattern in allow_list]

    def scan_batch(batch: pa.RecordBatch) -> list:
        spans_by_row: list[list[tuple[str, int, int]]] = [
            [] for _ in range(batch.num_rows)
        ]
        for rule in SECRET_PATTERNS:
            for row_idx, text in _iter_matching_texts(batch["text"], rule.pattern):
                for match in re.finditer(rule.pattern, text, re.ASCII):
                    spans_by_row[row_idx] += [
                        (rule.kind, *span) for span in rule.spans(match)
                    ]
        for char_class in char_classes:
            for row_idx, text in _iter_matching_texts(
                batch["text"], char_class.pattern
            ):
                max_ends = _compute_max_span_ends(spans_by_row[row_idx], len(text))
                for match in re.finditer(char_class.pattern, text):
                    if not any(
                        pattern.fullmatch(match[0]) for pattern in allow_patterns
                    ):
                        new_spans = [
                            span
                            for span in char_class.spans(match)
                            if max_ends[span[0]] < span[1]
                        ]
                        spans_by_row[row_idx] += [
                            (char_class.kind, *span) for span in new_spans
                        ]
        return [
            batch["doc_id"],
            [sorted(spans, key=lambda span: span[1]) for spans in spans_by_row],
        ]

    schema = "doc_id long, secrets array<struct<kind: string, start: int, end: int>>"
    return map_batches(
        documents.select(document_id(), unicode_text()), scan_batch, schema
    )


def iter_window_entropies(candidate: str, window: int) -> Iterator[float]:
    """Yield the Shannon entropy, in bits per character, of each sliding window from left to right.

    The entropy is ``log2(window) - sum(c * log2(c)) / window`` over the character counts. Each step
    updates two counts, so it takes constant time. The sum uses fixed point to avoid rounding drift.
    """
    scale = 1 << 40
    terms = [
        round(count * math.log2(count or 1) * scale) for count in range(window + 1)
    ]
    counts = dict.fromkeys(candidate, 0)
    total = 0
    for index, char_in in enumerate(candidate):
        total += terms[counts[char_in] + 1] - terms[counts[char_in]]
        counts[char_in] += 1
        if index >= window - 1:
            yield math.log2(window) - total / (scale * window)
            char_out = candidate[index - window + 1]
            total += terms[counts[char_out] - 1] - terms[counts[char_out]]
            counts[char_out] -= 1


def _iter_matching_texts(texts: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    """Return each matching row's index and text. Arrow filters without creating Python strings."""
    row_indexes = pc.indices_nonzero(pc.match_substring_regex(texts, pattern))
    return zip(row_indexes.to_pylist(), texts.take(row_indexes).to_pylist())


def _compute_max_span_ends(
    spans: list[tuple[str, int, int]], text_length: int
) -> np.ndarray:
    """For each text position, return the maximum end of the spans starting at or before it."""
    ends = np.zeros(text_length, np.int32)
    for _, start, end in spans:
        ends[start] = max(ends[start], end)
    return np.maximum.accumulate(ends)
