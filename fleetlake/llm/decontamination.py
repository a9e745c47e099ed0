"""Detect benchmark contamination in documents by word n-gram matching.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A window is
a word n-gram of a benchmark item, or the whole item if it has fewer than n words. The lookup tables
are broadcast, so documents are read once and not shuffled. A benchmark too large for one table is
hash-partitioned into several, each of which requires a separate pass.
"""

import string
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.arrays import let
from fleetlake.functions.columns import union_all
from fleetlake.llm.corpus import DOCUMENT_KEY, select_keyed_rows
from fleetlake.llm.tasks import broadcast_cached_factory
from fleetlake.llm.wu_manber import PhraseSearch

# Maximum total size of the windows in a single broadcast.
TABLE_BYTES = 64 << 20

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_NORMALIZATION_TABLE = bytes(
    value if value > 0x7F or chr(value).isalnum() else ord(" ") for value in range(256)
).lower()
_MATCH_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "hit_words": pa.list_(pa.int32()),
        "item_ids": pa.list_(pa.string()),
    }
)
_MATCH_DDL = "n_words LONG, hit_words ARRAY<INT>, item_ids ARRAY<STRING>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    table_bytes: int = TABLE_BYTES,
) -> DataFrame:
    """Search every row's ``text`` for the windows of ``benchmark``, a table of ``item_id`` and ``text``.

    Returns ``doc_id``, ``n_words``, ``hit_words`` (zero-based positions of the words covered by a
    matching window) and ``item_ids`` (ids of the matching items, as sorted strings).

    Null text has no words in either input, and long texts are never truncated. Items with a null id
    contribute to ``hit_words`` but not ``item_ids``, and duplicate items are listed once. Every row of
    ``docs`` produces a result, including duplicates and rows with a null id. Other columns are ignored.
    An empty benchmark matches nothing, and empty ``docs`` gives empty output.
    """
    return _with_matches(docs, benchmark, window_words, table_bytes).select(
        F.col("row.doc_id").alias("doc_id"),
        "n_words",
        *(F.array_sort(column).alias(column) for column in ("hit_words", "item_ids")),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    table_bytes: int = TABLE_BYTES,
) -> DataFrame:
    """Return the rows where ``find_contamination`` finds no match, preserving all columns."""
    return (
        _with_matches(docs, benchmark, window_words, table_bytes)
        .filter(F.size("hit_words") == 0)
        .select("row.*")
    )


def _with_matches(
    docs: DataFrame, benchmark: DataFrame, window_words: int, table_bytes: int
) -> DataFrame:
    windows = _extract_windows(benchmark, window_words)
    total_bytes = (
        windows.select(
            F.sum(F.octet_length(F.concat_ws(" ", *windows.columns)))
        ).first()[0]
        or 1
    )
    n_tables = -(-total_bytes // table_bytes)
    table_id = F.pmod(F.xxhash64(*windows.columns), F.lit(n_tables))
    matchers = (_build_matcher(windows.filter(table_id == i)) for i in range(n_tables))
    first_pass, *other_passes = (
        select_keyed_rows(docs)
        .withColumn("match", matcher(F.col("row.text")))
        .select(*DOCUMENT_KEY, "row", "match.*")
        for matcher in matchers
    )
    if not other_passes:
        return first_pass

    array_cols = ("hit_words", "item_ids")
    other_matches = (
        union_all(other_passes)
        .filter(F.size("hit_words") > 0)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            *(
                F.flatten(F.collect_set(column)).alias(f"more_{column}")
                for column in array_cols
            )
        )
    )
    merged_cols = {
        column: F.coalesce(F.array_union(column, f"more_{column}"), column)
        for column in array_cols
    }
    return first_pass.join(other_matches, list(DOCUMENT_KEY), "left").withColumns(
        merged_cols
    )


def _extract_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return one row per ``window`` of each item, with ``item_id`` cast to string."""

    def build_windows(words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - window_words + 1, F.lit(1))
        )
        return F.transform(
            starts, lambda start: F.array_join(F.slice(words, start, window_words), " ")
        )

    lowercased = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    windows = F.explode(
        let(F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0), build_windows)
    )
    return benchmark.select(
        windows.alias("window"), F.col("item_id").cast("string")
    ).filter(F.col("window") != "")


class _WindowIndex:
    """A phrase search index that maps a table's windows to their benchmark item ids."""

    def __init__(self, table: pa.Table):
        self._search = PhraseSearch(table["window"].combine_chunks().cast(pa.binary()))
        self._item_ids = table["item_ids"].combine_chunks()

    def match(self, text: bytes | None) -> tuple[int, list[int], list[str]]:
        words = (text or b"").translate(_NORMALIZATION_TABLE).split()
        windows, hit_words = set(), set()
        for window, start, stop in self._search.occurrences(words):
            windows.add(window)
            hit_words.update(range(start, stop))
        item_ids = {
            item_id for window in windows for item_id in self._item_ids[window].as_py()
        }
        return len(words), sorted(hit_words), sorted(item_ids)


def _build_matcher(windows: DataFrame) -> Callable[[Column], Column]:
    """Build a function that matches a text column against ``windows``. The caller must ensure they fit in a broadcast."""
    table = (
        windows.groupBy("window")
        .agg(F.collect_set("item_id").alias("item_ids"))
        .toArrow()
    )
    get_index = broadcast_cached_factory(
        windows.sparkSession, _WindowIndex, table.combine_chunks()
    )

    def match_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [get_index().match(text.as_py()) for text in texts], _MATCH_TYPE
        )

    # Mark the UDF nondeterministic so Spark does not evaluate it once for a filter and again for the projection.
    match_udf = F.arrow_udf(match_batch, _MATCH_DDL).asNondeterministic()
    return lambda text: match_udf(text.cast("string").cast("binary"))
