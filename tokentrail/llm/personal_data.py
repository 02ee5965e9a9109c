"""Detect and redact personal data (PII) by scoring candidate spans with boosted trees.

Strict pattern matches for addresses and numbers are always reported. Looser patterns generate
overlapping candidates, which the trees score by format and context. Candidates that meet the
calibrated threshold for their kind are accepted in descending score order, skipping any that
overlap an accepted candidate. A candidate may overlap a strict match only to extend one of the same
kind, such as an email address with accented characters.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tokentrail.llm.boosting import BoostedTrees, fit_trees
from tokentrail.llm.personal_examples import generate_synthetic_examples
from tokentrail.llm.personal_spans import (
    KINDS,
    PREFILTER_PATTERN,
    Span,
    find_candidate_spans,
    find_strict_spans,
    extract_features,
)
from tokentrail.llm.runtime import sample_excerpts, with_text_columns

SPANS_SCHEMA = "spans array<struct<kind string, start long, end long, score double, certain boolean>>"
FINDING_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "score": pa.float64(),
        "certain": pa.bool_(),
    }
)
CANDIDATES_PER_CALL = 4096
# Each character is labelled with the kind index of its strict match, or one of these sentinels.
FREE, TAKEN = -1, -2


class Finding(NamedTuple):
    kind: str
    start: int
    end: int
    score: float
    certain: bool


@dataclass(frozen=True)
class Detector:
    trees: BoostedTrees
    thresholds: dict[str, float]

    def _likely(self, text: str) -> Iterator[Finding]:
        for spans in batched(find_candidate_spans(text), CANDIDATES_PER_CALL):
            features = np.array([extract_features(text, span) for span in spans], float)
            for span, score in zip(
                spans, self.trees.probabilities(features).tolist(), strict=True
            ):
                if score >= self.thresholds[span.kind]:
                    yield Finding(*span, score, False)

    def find(self, text: str) -> list[Finding]:
        findings = [Finding(*span, 1.0, True) for span in find_strict_spans(text)]
        char_labels = np.full(len(text), FREE, np.int8)
        for finding in findings:
            char_labels[finding.start : finding.end] = KINDS.index(finding.kind)
        for finding in sorted(
            self._likely(text), key=lambda f: (-f.score, f.start, -f.end)
        ):
            span_labels = char_labels[finding.start : finding.end]
            if set(span_labels.tolist()) - {KINDS.index(finding.kind)} == {FREE}:
                span_labels[:] = TAKEN
                findings.append(finding)
        return sorted(findings, key=lambda f: (KINDS.index(f.kind), f.start))

    def find_all(self, texts: pa.Array) -> list[list[Finding]]:
        prefilter_mask = pc.match_substring_regex(texts, PREFILTER_PATTERN).to_pylist()
        return [
            self.find(texts[idx].as_py()) if matched else []
            for idx, matched in enumerate(prefilter_mask)
        ]


def _select_threshold(
    scores: np.ndarray, labels: np.ndarray, miss_cost: float
) -> float:
    """Return the lowest-cost threshold, breaking ties by distance to the theoretical optimum."""
    theoretical_optimum = 1 / (1 + miss_cost)

    def compute_cost(threshold: float) -> tuple[float, float]:
        predicted = scores >= threshold
        false_negatives = (labels & ~predicted).sum()
        false_positives = (predicted & ~labels).sum()
        return miss_cost * false_negatives + false_positives, abs(
            threshold - theoretical_optimum
        )

    return float(min(np.linspace(0.1, 0.9, 17), key=compute_cost))


def fit_detector(
    examples: Iterable[tuple[str, list[Span]]], miss_cost: float = 3.0
) -> Detector:
    """Fit a detector on fully labelled texts, holding out every fourth text for calibration.

    `miss_cost` is the cost of a false negative relative to a false positive.
    """
    candidates = [
        (extract_features(text, span), span in spans, span.kind, idx % 4 == 3)
        for idx, (text, spans) in enumerate(examples)
        for span in find_candidate_spans(text)
    ]
    if not candidates:
        raise ValueError("The examples hold nothing that could be personal data")
    features, labels, kinds, held_out = map(np.array, zip(*candidates, strict=True))
    features = features.astype(float)
    trees = fit_trees(features[~held_out], labels[~held_out]).calibrated(
        features[held_out], labels[held_out]
    )
    scores, labels, kinds = (
        trees.probabilities(features[held_out]),
        labels[held_out],
        kinds[held_out],
    )
    thresholds = {
        kind: _select_threshold(scores[kinds == kind], labels[kinds == kind], miss_cost)
        for kind in KINDS
    }
    return Detector(trees, thresholds)


def train_detector(
    docs: DataFrame, examples: int = 4000, sample_rows: int = 200
) -> Detector:
    """Train a detector for an unlabelled corpus on `examples` synthetic texts.

    Context words for the synthetic values come from excerpts of at most `sample_rows` documents.
    """
    texts_df = docs.select(col("text").cast("string")).dropna()
    sample = sample_excerpts(texts_df, sample_rows, chars=500)
    return fit_detector(
        generate_synthetic_examples(sample["text"].to_pylist(), examples)
    )


def find_personal_data(docs: DataFrame, detector: Detector) -> DataFrame:
    """Add or replace `spans` with all findings in each row's full text, sorted by kind and start.

    Null or empty texts have no findings. `certain` marks strict matches, which may overlap across
    kinds. Ties between candidates are broken by earliest start, then longest span. Only the `text`
    column is read.
    """
    return with_text_columns(
        docs,
        lambda texts: [pa.array(detector.find_all(texts), pa.list_(FINDING_TYPE))],
        SPANS_SCHEMA,
    )


def _redact_text(text: str, findings: list[Finding]) -> str:
    parts, cursor = [], 0
    for finding in sorted(findings, key=lambda f: f.start):
        if finding.start >= cursor:
            parts += [text[cursor : finding.start], f"[{finding.kind.upper()}]"]
        cursor = max(cursor, finding.end)
    return "".join([*parts, text[cursor:]])


def redact(docs: DataFrame, detector: Detector) -> DataFrame:
    """Add or replace `redacted`, masking each finding as `[KIND]`. Null texts become empty."""

    def redact_chunk(texts: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                map(_redact_text, texts.to_pylist(), detector.find_all(texts)),
                pa.string(),
            )
        ]

    return with_text_columns(docs, redact_chunk, "redacted string")
