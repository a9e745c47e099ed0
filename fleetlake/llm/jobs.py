"""Predefined jobs, each running one operator over full tables loaded by name from a data directory.

The tables are ``documents`` (doc_id, text, lang), ``pages`` (page_id, url, html), ``benchmark``
(item_id, text) and ``labels`` (doc_id, quality).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.chunk_dedup import remove_repeated_passages
from fleetlake.llm.corpus import read_table
from fleetlake.llm.decontamination import find_contamination
from fleetlake.llm.languages import fit_language_model
from fleetlake.llm.line_dedup import remove_repeated_lines
from fleetlake.llm.main_text import extract_main_text
from fleetlake.llm.near_duplicates import find_near_duplicate_groups
from fleetlake.llm.packing import tokenize_and_split, pack_pieces
from fleetlake.llm.quality import evaluate_quality, learn_quality_rules
from fleetlake.llm.token_counts import count_section_tokens, line_sections
from fleetlake.llm.token_files import read_token_files, write_token_files
from fleetlake.llm.tokenizing import ID_TYPE, vocabulary_path
from fleetlake.workspace import new_checkpoint_path

SEQUENCE_TOKENS = 1024
# End-of-document token ids for token files and packed sequences.
FILE_END_ID, SEQUENCE_END_ID = 0, 2


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen earlier in the corpus and return each document with its removed spans."""
    n_removed_chars = F.aggregate(
        "removed_spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.end - span.start,
    )
    deduped_df = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return deduped_df.select(
        "doc_id", "text", n_removed_chars.alias("n_removed_chars"), "removed_spans"
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, dropping boilerplate."""
    pages_df = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_output(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write the corpus as token files and read back each document's offset, token count and checksum.

    If ``path`` is omitted, the files are written to a new path in the cluster's shared directory.
    """
    path = path or new_checkpoint_path(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"), path, vocabulary_path(), FILE_END_ID
    )
    n_tokens = (F.octet_length("ids") / ID_TYPE.itemsize).cast("long")
    tokens_df = read_token_files(spark, path)
    return tokens_df.select(
        "doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines from each document that are exact or near duplicates of earlier lines in the corpus."""
    deduped_df = remove_repeated_lines(
        read_table(spark, data_dir, "documents"), removed_column="removed_lines"
    )
    return deduped_df.select(
        "doc_id", "text", F.size("removed_lines").cast("long").alias("n_removed_lines")
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into training sequences and return each piece's position and token id checksum."""
    docs_df = read_table(spark, data_dir, "documents")
    pieces_df = tokenize_and_split(
        docs_df, vocabulary_path(), SEQUENCE_END_ID, SEQUENCE_TOKENS
    )
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per line, tokenizing each line in the context of its whole document."""
    return count_section_tokens(
        read_table(spark, data_dir, "documents"), line_sections(), vocabulary_path()
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, count the words that overlap benchmark passages and the benchmark items matched."""
    contamination_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the 25% ``held_out`` split."""
    docs_df = read_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    prediction = fit_language_model(docs_df.filter(~held_out)).predict()
    return docs_df.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("predicted")
    ).select(
        "doc_id",
        "held_out",
        F.col("predicted.lang").alias("lang_pred"),
        "predicted.score",
        "predicted.distance",
        "predicted.rejected",
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic statistics and whether it passes the fixed rules and those learned from labels."""
    docs_df = read_table(spark, data_dir, "documents")
    quality_df = evaluate_quality(
        docs_df, learn_quality_rules(docs_df, read_table(spark, data_dir, "labels"))
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return quality_df.select(
        "doc_id", *count_columns, "base_failed", "kept", "failed_rule"
    )
