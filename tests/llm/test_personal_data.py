"""PII detection and redaction tests. All addresses, numbers and credentials are synthetic."""

import hashlib
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_edge_case_rows,
    documents,
    generate_text,
    collect_records,
)
from tokentrail.llm import queries
from tokentrail.llm.boosting import fit_trees
from tokentrail.llm.personal_data import find_personal_data, redact, train_detector
from tokentrail.llm.personal_examples import generate_synthetic_examples
from tokentrail.llm.personal_spans import (
    PREFILTER_PATTERN,
    find_candidate_spans,
    find_strict_spans,
)

FRAGMENTS = [
    *"@.-+ ()a1:é",
    "255",
    "256",
    "0007",
    ".1.2",
    "4111 1111",
    "11111111",
    "x.y",
    "[at]",
]
fuzz_texts = st.lists(st.sampled_from(FRAGMENTS), max_size=24).map("".join)


def reference_regex_matches(text: str) -> list[tuple]:
    def extract_digits(value: str) -> list[int]:
        return [int(char) for char in value if char.isdigit()]

    def is_valid_card(value: str) -> bool:
        weighted = (
            digit * (1 + i % 2)
            for i, digit in enumerate(reversed(extract_digits(value)))
        )
        return (
            13 <= len(extract_digits(value)) <= 19
            and sum(n - 9 * (n > 9) for n in weighted) % 10 == 0
        )

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) < 256,
        ),
        ("card", r"[0-9]([ -]?[0-9])+", is_valid_card),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    ]
    matches = (
        (kind, match, is_valid)
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match, is_valid in matches if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def detector(spark):
    return train_detector(documents(spark, make_edge_case_rows()))


@settings(max_examples=2000, deadline=None, database=None)
@given(fuzz_texts)
def test_linear_time_patterns_match_reference_regexes(text):
    assert find_strict_spans(text) == reference_regex_matches(text)
    assert re.search(PREFILTER_PATTERN, text) or not [
        *find_strict_spans(text),
        *find_candidate_spans(text),
    ]


def test_trees_learn_feature_interaction_and_are_calibrated():
    rng = np.random.default_rng(0)
    features = rng.random((12_000, 3))
    true_probs = np.where((features[:, 0] > 0.3) ^ (features[:, 1] > 0.6), 0.9, 0.2)
    labels = rng.random(len(features)) < true_probs
    trees = fit_trees(features[:8000], labels[:8000], 20, 3).calibrated(
        features[8000:], labels[8000:]
    )
    assert np.abs(trees.probabilities(features) - true_probs).mean() < 0.05


def test_detector_has_high_recall_and_precision_on_unseen_examples(detector):
    examples = list(
        generate_synthetic_examples(
            [generate_text(random.Random(1), 500, "south")], 500, seed=99
        )
    )
    expected = {(text, span) for text, spans in examples for span in spans}
    detected = {
        (text, finding[:3]): finding.certain
        for text, _ in examples
        for finding in detector.find(text)
    }
    model_spans = {span for span, is_strict in detected.items() if not is_strict}
    assert len(detected.keys() & expected) >= 0.98 * len(expected)
    assert len(model_spans & expected) >= 0.97 * len(model_spans)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Please call 555-0134 before noon", [("phone", "555-0134")]),
        ("Your order 555-0134 has left", []),
        ("He paid with 4000123412341235 twice", [("card", "4000123412341235")]),
        ("The tracking no. 4000123412341235 is void", []),
        (f'Set token = "{"3fa9" * 10}" first', [("secret", "3fa9" * 10)]),
        (f"Fixed in commit {'3fa9' * 10} today", []),
        (
            "Ask jo.doe [at] example [dot] org now",
            [("email", "jo.doe [at] example [dot] org")],
        ),
        ("Born 1984-03-12, at 10:21:33, version 2.0.", []),
    ],
)
def test_context_disambiguates_identical_formats(detector, text, expected):
    assert [
        (finding.kind, text[finding.start : finding.end])
        for finding in detector.find(text)
    ] == expected


@pytest.mark.parametrize("unit", ["a", "1", "1.", "a.", "a@", "+1 ", "1-", "a:"])
def test_detection_scales_linearly_on_repetitive_input(detector, unit):
    def measure_cpu_time(repeats: int) -> float:
        start_time = time.thread_time()
        detector.find_all(pa.array([unit * repeats + "@ 1"]))
        return time.thread_time() - start_time

    assert measure_cpu_time(40_000) < 40 * measure_cpu_time(4000) + 1


def test_detects_all_strict_matches_in_sample_and_ignores_plain_text(spark, sample_dir):
    docs = queries.read_documents(spark, sample_dir)
    for row in collect_records(
        queries.personal_data(spark, sample_dir).join(docs, "doc_id")
    ):
        spans = reference_regex_matches(row["text"])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        for kind in ("email", "ip", "card", "phone"):
            assert row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
        assert set(serialized_spans) <= set(row["spans"].split(","))
        assert bool(row["spans"]) == bool(
            spans or re.search(r"(?i)[0-9a-f]{16}", row["text"])
        )


def test_handles_edge_case_rows_and_conflicting_columns(spark, detector):
    rows = make_edge_case_rows() + [(9, "\U0001f600 " * 50_000 + "jo@example.org")]
    actual = collect_records(
        find_personal_data(
            documents(spark, rows, "spans", *CONFLICTING_COLUMNS), detector
        )
    )
    email_span = {
        "kind": "email",
        "start": 100_000,
        "end": 100_014,
        "score": 1,
        "certain": True,
    }
    assert len(actual) == len(rows)
    assert all(row["spans"] == [email_span] * (row["doc_id"] == 9) for row in actual)


def test_redact_merges_overlapping_spans(spark, detector):
    rows = [(1, "at jo@10.1.2.3.example, or 10.1.2.4!"), (2, None)]
    redacted = collect_records(
        redact(documents(spark, rows), detector).orderBy("doc_id")
    )
    assert [row["redacted"] for row in redacted] == ["at [EMAIL], or [IP]!", ""]


def test_handles_empty_table(spark):
    empty_df = documents(spark, [])
    assert find_personal_data(
        empty_df, train_detector(empty_df, examples=200)
    ).isEmpty()
