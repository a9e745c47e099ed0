"""Tests for the built-in jobs and the pipeline, using sample tables and synthetic cases."""

import html
import re
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from fleetlake.llm import jobs, jobs_sql
from fleetlake.llm.__main__ import main
from fleetlake.workspace import materialize
from tests.comparing import (
    query_duckdb,
    assert_matches_sql,
    assert_same_rows,
    collect_dicts,
    collect_rows,
)
from tests.llm.building import documents, token_ids, tokenizer
from tests.llm.test_near_duplicates import fingerprint
from tests.llm.test_packing import assert_contiguous_packing

SCHEMA = "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG"


def checksum(ids: list[int]) -> int:
    return zlib.crc32(b"".join(token_id.to_bytes(4, "little") for token_id in ids))


@pytest.fixture(scope="module")
def sample_ids(sample_dir):
    texts = query_duckdb(
        "SELECT doc_id, text FROM documents ORDER BY doc_id", sample_dir
    )
    return {doc_id: token_ids(text) for doc_id, text in texts}


def test_html_extraction_matches_article_elements(spark, sample_dir):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "<(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    pages = query_duckdb("SELECT page_id, url, html FROM pages", sample_dir)
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert_same_rows(jobs.html_extraction(spark, sample_dir), expected)


def test_fingerprints_are_hexadecimal_and_duplicates_share_a_component(
    spark, sample_dir
):
    result = {
        doc_id: rest
        for doc_id, *rest in collect_rows(jobs.simhash_near_dedup(spark, sample_dir))
    }
    duplicates = query_duckdb(
        "SELECT list(doc_id), text FROM documents GROUP BY text HAVING count(*) > 1",
        sample_dir,
    )
    assert duplicates
    for doc_ids, text in duplicates:
        assert all(
            result[doc_id]
            == [f"{fingerprint(text) % 2**64:016x}", result[min(doc_ids)][1]]
            for doc_id in doc_ids
        )


def test_token_files_contain_every_document(spark, sample_dir, sample_ids):
    expected, start = [], 0
    for doc_id, ids in sample_ids.items():
        expected.append((doc_id, start, len(ids) + 1, checksum([*ids, 0])))
        start += len(ids) + 1
    assert_same_rows(jobs.token_output(spark, sample_dir), expected)


def test_packing_sequence_count_is_near_optimal(spark, sample_dir, sample_ids):
    pieces = collect_dicts(jobs.best_fit_packing(spark, sample_dir))
    total_tokens = sum(len(ids) + 1 for ids in sample_ids.values())
    assert (
        sum(piece["length"] for piece in pieces) == total_tokens
        and assert_contiguous_packing(pieces, 1024) < 1.01 * total_tokens / 1024
    )
    for piece in pieces:
        assert piece["ids_crc32"] == checksum(
            [*sample_ids[piece["doc_id"]], 2][piece["start"] :][: piece["length"]]
        )


def test_cli_writes_token_counts_that_sum_to_document_totals(
    spark, sample_dir, sample_ids, tmp_path
):
    main(["token_counts", sample_dir, str(tmp_path / "counts")], spark)
    totals_df = (
        spark.read.parquet(str(tmp_path / "counts")).groupBy("doc_id").sum("n_tokens")
    )
    assert_same_rows(
        totals_df, [(doc_id, len(ids)) for doc_id, ids in sample_ids.items()]
    )


def test_decontamination_matches_reference_sql(spark, sample_dir):
    assert assert_matches_sql(
        jobs.benchmark_decontamination(spark, sample_dir),
        jobs_sql.BENCHMARK_DECONTAMINATION,
        sample_dir,
    )


def test_language_id_is_accurate_with_few_rejections_on_held_out_data(
    spark, sample_dir
):
    labels = dict(query_duckdb("SELECT doc_id, lang FROM documents", sample_dir))
    held_out = [
        row
        for row in collect_dicts(jobs.language_id(spark, sample_dir))
        if row["held_out"]
    ]
    assert {row["doc_id"] for row in held_out} == {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    correct = [
        row
        for row in held_out
        if row["lang_pred"] == labels[row["doc_id"]] and not row["rejected"]
    ]
    assert len(correct) > 0.95 * len(held_out)


def test_quality_rules_match_reference_sql_and_labels(spark, sample_dir):
    quality_df = materialize(jobs.quality_rules(spark, sample_dir))
    assert assert_matches_sql(
        quality_df.drop("kept", "failed_rule"),
        jobs_sql.BASE_QUALITY_STATISTICS,
        sample_dir,
    )
    predictions = dict(
        collect_rows(quality_df.filter("NOT base_failed").select("doc_id", "kept"))
    )
    label_matches = [
        predictions[doc_id] == label
        for doc_id, label in query_duckdb(
            "SELECT doc_id, quality FROM labels", sample_dir
        )
        if doc_id in predictions
    ]
    assert sum(label_matches) > 0.98 * len(label_matches)


@pytest.mark.overlapped
@pytest.mark.parametrize(
    "job",
    [
        jobs.substring_dedup,
        jobs.simhash_near_dedup,
        jobs.token_output,
        jobs.line_dedup,
        jobs.best_fit_packing,
        jobs.token_counts,
        jobs.benchmark_decontamination,
        jobs.language_id,
        jobs.quality_rules,
    ],
)
def test_all_null_input_produces_one_row_per_input_row(spark, tmp_path, job):
    data_dir = tmp_path / job.__name__
    schemas = {
        "documents": SCHEMA,
        "benchmark": "item_id LONG, text STRING",
        "labels": "doc_id LONG, quality INT",
    }
    for name, schema in schemas.items():
        documents(spark, [(), ()], schema).write.parquet(
            str(data_dir / f"{name}.parquet")
        )
    assert [row[0] for row in collect_rows(job(spark, str(data_dir)))] == [None, None]
