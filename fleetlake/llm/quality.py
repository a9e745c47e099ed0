"""Filter documents by quality using two fixed rules and a decision list learned from labelled data.

Statistics and rules are built-in Spark expressions, so filtering needs no Python UDFs or shuffles.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.columns import expand_struct
from fleetlake.llm.corpus import id_column, text_column
from fleetlake.llm.decision_lists import Rule, first_match, learn_rules
from fleetlake.llm.text_statistics import text_statistics

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Features available to rules, as (numerator, denominator) fields of ``text_statistics``.
RATIOS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "mean_word_length": ("word_chars", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "doubled_word_share": ("n_doubled_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
    "stops_per_word": ("n_stops", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
}


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> list[Rule]:
    """Learn rules that reject documents similar to those with ``quality`` 0 in ``labels``.

    Trains on at most ``max_examples`` labelled documents, sampled by id hash, then filtered to those
    that pass the fixed rules. Labels with a null id, null quality or no matching document are ignored.
    If an id has several labels, the lowest is used. Returns no rules unless the training data contains
    both classes.
    """
    id_hash = F.xxhash64("doc_id")
    sampled_labels = (
        labels.select(id_column(), F.col("quality").cast("int"))
        .dropna()
        .groupBy("doc_id")
        .agg((F.min("quality") == 0).alias("is_poor"))
        .join(docs.select(id_column()), "doc_id", "left_semi")
        .orderBy(id_hash, "doc_id")
        .limit(max_examples)
    )
    examples = (
        docs.select(id_column(), text_column())
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "is_poor")
        .agg(F.max("text").alias("text"))
        .select(
            id_hash.alias("lot"),
            "is_poor",
            expand_struct(text_statistics(F.col("text"))),
        )
        .filter(~_fails_fixed_rules())
        .select("lot", "is_poor", *_ratio_features().values())
    )
    _, is_poor, *features = (
        np.array(sorted(examples.collect()), dtype=float)
        .reshape(-1, len(examples.columns))
        .T
    )
    return learn_rules(dict(zip(RATIOS, features)), is_poor > 0)


def evaluate_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each row's ``doc_id``, ``text_statistics`` and quality check results.

    ``base_failed`` is true if the text has fewer than ``MIN_WORDS`` words or more than ``MAX_REPEAT_PERCENT``
    percent of them are repeats. ``failed_rule`` is the description of the first matching rule, or
    null. ``kept`` is true if both checks pass.

    Null text is treated as empty and fails. Text is never truncated. Rows are evaluated independently,
    including duplicates and null ids. Other columns are ignored; empty input produces empty output.
    """
    return (
        docs.select(id_column(), expand_struct(text_statistics(text_column())))
        .withColumns(
            {
                "base_failed": _fails_fixed_rules(),
                "failed_rule": first_match(rules, _ratio_features()),
            }
        )
        .withColumn("kept", ~F.col("base_failed") & F.isnull("failed_rule"))
    )


def _fails_fixed_rules() -> Column:
    word_count = F.col("n_words")
    return (word_count < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * word_count
    )


def _ratio_features() -> dict[str, Column]:
    return {
        name: F.col(numer) / F.greatest(denom, F.lit(1))
        for name, (numer, denom) in RATIOS.items()
    }
