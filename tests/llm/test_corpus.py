"""Tests that texts are read in a deterministic order across task retries."""

from fleetlake.llm.chunk_dedup import remove_repeated_passages
from fleetlake.llm.corpus import (
    select_keyed_texts,
    read_table,
    select_deterministic_texts,
)
from fleetlake.llm.line_dedup import remove_repeated_lines
from tests.comparing import assert_same_rows, plan_of
from tests.llm.building import documents, make_edge_case_rows, generate_text


def test_file_backed_texts_are_not_materialized(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    assert (
        select_deterministic_texts(docs.filter("text != ''")).inputFiles()
        == docs.inputFiles()
    )


def test_shuffled_texts_are_materialized(spark):
    docs = documents(spark, make_edge_case_rows()).repartition("doc_id")
    materialized_df = select_deterministic_texts(docs)
    assert materialized_df.inputFiles() and "Exchange" not in plan_of(materialized_df)
    assert_same_rows(materialized_df, select_keyed_texts(docs))


def test_deduplicates_text_in_shuffled_documents(spark):
    docs = documents(
        spark, [(doc_id, generate_text("copied", 80)) for doc_id in range(3)]
    ).repartition("doc_id")
    for operator in (remove_repeated_lines, remove_repeated_passages):
        assert_same_rows(
            operator(docs).select("doc_id", "text"),
            [(0, generate_text("copied", 80)), (1, ""), (2, "")],
        )
