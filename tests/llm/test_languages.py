"""Tests for language identification accuracy and rejection on held-out texts in synthetic languages."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlake.llm import languages
from fleetlake.llm.corpus import read_table
from fleetlake.llm.languages import fit_language_model, ngram_counts
from tests.comparing import plan_of, collect_rows
from tests.llm.building import EDGE_CASE_TEXTS, documents, generate_text

SCHEMA = "doc_id LONG, text STRING, lang STRING"
# One language uses two scripts, and a few documents are deliberately mislabelled.
LABELS = {"north": "aa", "south": "bb", "east": "bb"}
LABELLED_DOCS = [
    *(
        (n, generate_text(n, 20 + n, style), label)
        for style, label in LABELS.items()
        for n in range(80)
    ),
    *((n, generate_text(n, 60, "south"), "aa") for n in range(100, 102)),
    *((None, text, label) for text in EDGE_CASE_TEXTS[:5] for label in ("cc", None)),
    (200, "καλημέρα κόσμε", None),
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        documents(spark, LABELLED_DOCS + LABELLED_DOCS[:3], SCHEMA),
        examples_per_language=70,
    )


def collect_predictions(spark, model, texts: list[str | None]) -> list[dict]:
    predictions_df = documents(spark, [*enumerate(texts)]).select(
        "doc_id", model.predict()
    )
    assert "Exchange" not in plan_of(predictions_df)
    return [
        prediction
        for _, prediction in sorted(
            collect_rows(predictions_df), key=lambda row: row[0]
        )
    ]


def test_counts_all_ngrams_regardless_of_hash_batch_size(monkeypatch):
    text = "ab " * 70_000
    features, counts = ngram_counts(text)
    assert (
        (np.diff(features) > 0).all()
        and counts.sum() == 3 * len(text)
        and counts.max() == 70_000
    )
    monkeypatch.setattr(languages, "_HASHED_AT_ONCE", 1_000)
    assert np.array_equal(ngram_counts(text), (features, counts))


def test_each_language_has_multiple_unit_norm_centroids(model):
    assert set(model.languages) == {"aa", "bb"} and 1 < model.languages.count("bb") <= 4
    assert np.allclose(np.linalg.norm(model.centroids, axis=0), 1, atol=1e-4)


def test_predicts_language_for_unseen_texts_of_any_length(spark, model):
    cases = [
        (generate_text(-n_words, n_words, style), label)
        for style, label in LABELS.items()
        for n_words in (3, 10, 300, 30_000)
    ]
    cases.append((f"{generate_text(1, 100, 'south')} {generate_text(2, 1_000)}", "aa"))
    for (_, label), prediction in zip(
        cases, collect_predictions(spark, model, [text for text, _ in cases])
    ):
        assert (prediction["lang"], prediction["rejected"]) == (
            label,
            False,
        ) and 0 < prediction["score"] <= 1


def test_unknown_scripts_are_rejected_and_texts_without_letters_are_undetermined(
    spark, model
):
    unknown_texts = [
        "καλημέρα κόσμε, τι κάνεις σήμερα",
        "今日は良い天気ですね",
        "xkcd vwvw zzkp fxwv kpxz",
    ]
    *unknown_predictions, null, empty, digits = collect_predictions(
        spark, model, [*unknown_texts, None, "", "12 + 3 😀"]
    )
    assert all(
        prediction["rejected"] and prediction["lang"] in model.languages
        for prediction in unknown_predictions
    )
    assert (
        null
        == empty
        == digits
        == {"lang": "und", "score": 0.0, "distance": 1.0, "rejected": True}
    )


def test_rejects_unseen_language_in_known_script(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents").filter(
        F.col("text").rlike(r"\p{L}")
    )
    rejected = fit_language_model(
        docs.withColumn("lang", F.nullif("lang", F.lit("de")))
    ).predict()["rejected"]
    rejection_rates = dict(
        collect_rows(
            docs.select("lang", rejected.cast("int").alias("rejected"))
            .groupBy("lang")
            .avg()
        )
    )
    assert rejection_rates.pop("de") > 0.95 and max(rejection_rates.values()) < 0.01


def test_model_fitted_on_empty_input_rejects_no_text(spark):
    model = fit_language_model(documents(spark, [], SCHEMA))
    assert collect_predictions(spark, model, ["words"]) == [
        {"lang": "und", "score": 0.0, "distance": 1.0, "rejected": False}
    ]
    assert collect_predictions(spark, model, []) == []
