import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    SYLLABLES,
    make_edge_case_rows,
    documents,
    generate_text,
    collect_records,
)
from tokentrail.llm import language, queries
from tokentrail.llm.language import identify, train_identifier
from tokentrail.llm.runtime import sample_excerpts


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    langs = ["north"] * 600 + ["south"] * 60 + ["east"] * 30
    rows = [(None, generate_text(rng, 40, lang), lang) for lang in langs]
    return train_identifier(documents(spark, rows), sample_rows=150)


def predict(model, texts: list[str]) -> list[tuple]:
    return list(
        zip(*(column.to_pylist() for column in model.predict(pa.array(texts), 0.65)))
    )


def test_identifies_and_keeps_held_out_sample_documents(spark, sample_dir):
    labelled_df = queries.languages(spark, sample_dir).join(
        queries.read_documents(spark, sample_dir), "doc_id"
    )
    held_out = collect_records(labelled_df.filter("held_out"))
    assert len(held_out) > 200
    assert np.mean([row["lang_pred"] == row["lang"] for row in held_out]) >= 0.99
    assert not any(row["rejected"] for row in held_out if row["n_chars"] > 100)


def test_learns_rare_language_from_small_sample(model):
    rng = random.Random(2)
    langs = [*SYLLABLES] * 20
    predictions = predict(
        model, [generate_text(rng, 10, lang).upper() for lang in langs]
    )
    assert [(lang, rejected) for lang, _, rejected in predictions] == [
        (lang, False) for lang in langs
    ]


def test_unknown_scripts_are_rejected(model):
    predictions = predict(
        model,
        ["αυτό είναι ένα ελληνικό κείμενο", "これは日本語の文章です", "xzw wxy fgh"],
    )
    assert all(lang in SYLLABLES and rejected for lang, _, rejected in predictions)


def test_scores_are_calibrated_with_20_percent_label_noise(spark):
    rng = random.Random(3)
    pairs = [("north", "south"), ("south", "north")] * 1000
    rows = [
        (None, generate_text(rng, 30, pair[0]), pair[rng.random() < 0.2])
        for pair in pairs
    ]
    noisy_model = train_identifier(documents(spark, rows))
    scores = [
        score
        for _, score, _ in predict(
            noisy_model, [generate_text(rng, 30) for _ in range(100)]
        )
    ]
    assert np.mean(scores) == pytest.approx(0.8, abs=0.08)


def test_prediction_uses_full_text_and_ignores_other_rows_in_batch(model):
    rng = random.Random(4)
    text = f"{generate_text(rng, 3000, 'south')} {generate_text(rng, 30_000, 'north')}"
    assert predict(model, [text])[0][0] == "north"
    assert predict(model, ["да", text, ""])[1] == predict(model, [text])[0]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = make_edge_case_rows()
    docs = documents(spark, rows, "score", "count", *CONFLICTING_COLUMNS)
    records = collect_records(identify(docs, train_identifier(docs)))
    assert len(records) == len(rows)
    for row in records:
        if not any(map(str.isalpha, row["text"] or "")):
            assert (row["lang_pred"], row["score"], row["rejected"]) == ("und", 0, True)
        else:
            assert (
                row["lang_pred"] == (row["lang"] or "north") and 0 < row["score"] <= 1
            )


def test_untrained_model_rejects_only_texts_without_letters(spark):
    empty_df = documents(spark, [])
    untrained_model = train_identifier(empty_df)
    assert identify(empty_df, untrained_model).isEmpty()
    assert predict(untrained_model, ["word", "42"]) == [
        ("und", 0, False),
        ("und", 0, True),
    ]


def test_duplicates_do_not_shrink_per_language_training_sample(spark, monkeypatch):
    samples = []

    def spy_sample_excerpts(*args):
        samples.append(sample_excerpts(*args))
        return samples[-1]

    monkeypatch.setattr(language, "sample_excerpts", spy_sample_excerpts)
    rng = random.Random(9)
    rows = [
        (None, generate_text(rng, 40, lang), lang)
        for lang in ["north"] * 30 + ["south"] * 30
    ]
    train_identifier(documents(spark, rows + rows[-1:] * 2000), sample_rows=60)
    assert sorted(samples[0]["text"].to_pylist()) == sorted(row[1] for row in rows)
