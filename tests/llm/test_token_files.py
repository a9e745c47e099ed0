"""Test lossless round trips through the rANS codec and token files."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from fleetlake.llm import rans, token_files
from fleetlake.llm.token_files import read_token_files, write_token_files
from fleetlake.llm.tokenizing import vocabulary_path
from fleetlake.session import temporary_settings
from tests.comparing import assert_same_rows, plan_of, collect_rows
from tests.llm.building import (
    documents,
    make_edge_case_rows,
    generate_text,
    token_ids,
    unpack_token_ids,
)


def make_skewed_ids_and_coder(count: int) -> tuple[np.ndarray, rans.RansCodec]:
    ids = np.minimum(np.random.default_rng(count).zipf(1.2, count), 100_000).astype(
        np.uint32
    )
    distinct_ids, counts = np.unique(ids, return_counts=True)
    return ids, rans.RansCodec(distinct_ids, rans.normalize_frequencies(counts))


@pytest.mark.parametrize(
    "count", [1, 2, 17, rans.BLOCK_IDS - 1, rans.BLOCK_IDS, 2 * rans.BLOCK_IDS + 1]
)
def test_codec_round_trips_token_ids(count):
    ids, codec = make_skewed_ids_and_coder(count)
    assert codec.decode(codec.encode(ids), count).tolist() == ids.tolist()


def test_codec_round_trips_extremely_rare_ids():
    frequencies = rans.normalize_frequencies(np.array([1, 10**13, 1]))
    codec = rans.RansCodec(np.arange(3), frequencies)
    ids = np.array([0, 2, 1] * 50)
    assert frequencies.tolist() == [1, rans.TOTAL_FREQUENCY - 2, 1]
    assert codec.decode(codec.encode(ids), len(ids)).tolist() == ids.tolist()


def test_payload_size_is_close_to_entropy_bound():
    ids, codec = make_skewed_ids_and_coder(8 * rans.BLOCK_IDS)
    counts = np.unique(ids, return_counts=True)[1]
    assert (
        len(codec.encode(ids).payload)
        < 1.02 * -(counts * np.log2(counts / len(ids))).sum() / 8
    )


def test_corruption_is_detected_and_isolated_to_one_block():
    ids, codec = make_skewed_ids_and_coder(3 * rans.BLOCK_IDS)
    payload, checkpoints, checksums = codec.encode(ids)
    # Flip one bit in the first block to simulate corruption.
    corrupted = payload[:500] + bytes([payload[500] ^ 1]) + payload[501:]
    with pytest.raises(rans.CorruptBlockError, match=r"\[0\]"):
        codec.decode(rans.EncodedBlocks(corrupted, checkpoints, checksums), len(ids))
    middle_block = codec.decode(
        rans.EncodedBlocks(corrupted, checkpoints[1:2], checksums[1:2]), rans.BLOCK_IDS
    )
    assert middle_block.tolist() == ids[rans.BLOCK_IDS : 2 * rans.BLOCK_IDS].tolist()


def test_edge_case_rows_round_trip_in_order_across_shards_and_frames(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(token_files, "FRAME_TEXT_BYTES", 3_000)
    rows = [
        *make_edge_case_rows(),
        *((n, generate_text(n, n % 90)) for n in range(200, -5, -1)),
    ]
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            documents(spark, rows), str(tmp_path), vocabulary_path(), end_id=0
        )
    result = read_token_files(spark, str(tmp_path))
    sorted_rows = sorted(collect_rows(result), key=lambda row: row[1])

    assert "Exchange" not in plan_of(result)
    assert_same_rows(
        [(row[0], unpack_token_ids(row[2])) for row in sorted_rows],
        [(n, [*token_ids(text), 0]) for n, text in rows],
    )
    assert [row[0] for row in sorted_rows] == [
        *sorted(n for n, _ in rows if n is not None),
        None,
    ]
    assert [row[1] for row in sorted_rows] == np.cumsum(
        [0, *(len(row[2]) // 4 for row in sorted_rows[:-1])]
    ).tolist()
    shards = [
        pq.read_table(path)["doc_ids"].to_pylist()
        for path in sorted(tmp_path.glob("frames/*/*.parquet"))
    ]
    assert len(shards) == 3 and all(len(frames) > 1 for frames in shards)
    assert [doc_id for frames in shards for frame in frames for doc_id in frame] == [
        row[0] for row in sorted_rows
    ]


def test_empty_input_writes_empty_output_that_is_not_overwritten(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), vocabulary_path(), end_id=0)
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(
            documents(spark, [(1, "later")]), str(tmp_path), vocabulary_path(), end_id=0
        )
    assert collect_rows(read_token_files(spark, str(tmp_path))) == []
