"""Test quality metrics against a pure-Python reference, and learned rules on held-out examples."""

import random
import re
from collections import Counter

import numpy as np

from fleetlake.llm.decision_lists import Condition, learn_rules
from fleetlake.llm.quality import evaluate_quality, learn_quality_rules
from tests.building import create_df
from tests.comparing import assert_same_rows, plan_of, collect_rows
from tests.llm.building import documents, make_edge_case_rows, generate_text

LABEL_SCHEMA = "doc_id LONG, quality INT"
BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_base_metrics(text: str) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeats = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    counts = (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        repeats,
    )
    return *counts, len(words) < 50 or 2 * repeats > len(words)


def generate_mixed_quality_text(seed: int) -> str:
    """Generate text, deliberately corrupting it when ``seed % 5`` is 0 or 1."""
    words = generate_text(seed, 60 + seed % 40).split()
    return {0: " | ".join(words), 1: " ".join(f"{word} {word}" for word in words)}.get(
        seed % 5, " ".join(words)
    )


def test_base_metrics_match_reference(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(["a", "b", "é😀", "#", " ", " ", "\n", "\v", " "], k=n * 5))
        for n in range(80)
    ]
    half_repeated = [
        f"{generate_text(1, 15)} {generate_text(2, words)} {generate_text(1, 15)}"
        for words in (29, 30)
    ]
    rows = [
        *enumerate(
            [
                *random_texts,
                *half_repeated,
                generate_text(3, 49),
                generate_text(3, 50),
                "a a a a",
                "ha " * 40_000,
            ]
        ),
        *make_edge_case_rows(),
    ]
    result = evaluate_quality(documents(spark, rows), [])
    expected = [
        (doc_id, *metrics, not metrics[-1])
        for doc_id, text in rows
        for metrics in [reference_base_metrics(text or "")]
    ]
    assert_same_rows(result.select("doc_id", *BASE_METRIC_COLUMNS, "kept"), expected)


def test_conjunctions_are_recovered_from_noisy_labels():
    rng = np.random.default_rng(1)
    features = dict(zip("abcd", rng.random((4, 6_000))))
    true_labels = (features["a"] > 0.7) & (features["b"] <= 0.4) | (features["c"] > 0.9)
    noisy_labels = true_labels ^ (rng.random(6_000) < 0.03)
    rules = learn_rules(
        {name: values[:3_000] for name, values in features.items()},
        noisy_labels[:3_000],
    )
    predicted = np.any(
        [
            np.all([condition.holds(features) for condition in rule], axis=0)
            for rule in rules
        ],
        axis=0,
    )
    assert (predicted == true_labels)[3_000:].mean() > 0.99 and sum(
        map(len, rules)
    ) <= 6
    assert learn_rules(features, rng.random(6_000) < 0.1) == []


def test_learned_rules_reject_unseen_low_quality_text_without_python_udfs_or_shuffle(
    spark,
):
    docs = documents(
        spark,
        [
            *((seed, generate_mixed_quality_text(seed)) for seed in range(300)),
            *make_edge_case_rows(),
        ],
    )
    labels = [
        *((seed, int(seed % 5 > 1)) for seed in range(150)),
        (0, 1),
        (None, 0),
        (151, None),
        (921, 1),
        (5_000, 0),
    ]
    result = evaluate_quality(
        docs,
        learn_quality_rules(
            docs, create_df(spark, labels, LABEL_SCHEMA), max_examples=100
        ),
    )
    assert not re.search("Python|Arrow|Exchange", plan_of(result))
    assert_same_rows(
        result.filter("doc_id < 300").select("doc_id", "kept"),
        [(n, n % 5 > 1) for n in range(300)],
    )


def test_reports_first_matching_rule(spark):
    many_symbols = Condition("symbols_per_word", True, 0.3)
    short_words = Condition("mean_word_length", False, 5.0)
    result = evaluate_quality(
        documents(
            spark,
            [
                (0, generate_mixed_quality_text(0)),
                (1, "a b"),
                (2, generate_mixed_quality_text(2)),
            ],
        ),
        [(many_symbols, short_words), (short_words,)],
    )
    assert_same_rows(
        result.select("doc_id", "failed_rule"),
        [
            (0, "symbols_per_word > 0.3 AND mean_word_length <= 5.0"),
            (1, "mean_word_length <= 5.0"),
            (2, None),
        ],
    )


def test_empty_input_returns_no_rules_and_no_rows(spark):
    assert (
        learn_quality_rules(documents(spark, []), create_df(spark, [], LABEL_SCHEMA))
        == []
    )
    assert collect_rows(evaluate_quality(documents(spark, []), [])) == []
