"""Test fingerprints and near-duplicate groups against a reference SimHash and brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from fleetlake.llm.near_duplicates import (
    drop_near_duplicates,
    find_hamming_edges,
    find_near_duplicate_groups,
)
from fleetlake.llm.simhash import majority_bits
from fleetlake.session import temporary_settings
from fleetlake.tuning import BLOCK_ROWS
from tests.building import create_df
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.building import (
    documents,
    find_connected_components,
    make_edge_case_rows,
    generate_text,
)


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_simhash(hashes: list[int]) -> int:
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    return signed(
        reference_simhash(
            [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
        )
    )


@pytest.mark.parametrize("kind", [np.uint32, np.uint64])
def test_bit_is_set_only_by_strict_majority(kind):
    rng = np.random.default_rng(1)
    groups = [
        rng.integers(np.iinfo(kind).max, size=size, dtype=kind)
        for size in (0, 1, 2, 255, 256, 0, 700, 0)
    ]
    groups.append(np.full(600, np.iinfo(kind).max, dtype=kind))
    result = majority_bits(np.concatenate(groups), np.array(list(map(len, groups))))
    assert result.tolist() == [reference_simhash(group.tolist()) for group in groups]


@pytest.mark.overlapped
@pytest.mark.parametrize(("max_bits", "segments"), [(3, 2), (4, 3), (2, 4)])
def test_connected_components_match_brute_force_even_in_oversized_buckets(
    spark, max_bits, segments
):
    rng = random.Random(segments)
    hashes = [rng.getrandbits(64) for _ in range(8)]
    for _ in range(400):
        parent = rng.choice([hashes[0], rng.choice(hashes)])
        hashes.append(
            parent ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    fingerprints = sorted(set(map(signed, hashes)))
    with temporary_settings(spark, {BLOCK_ROWS.key: "8"}):
        edges = collect_rows(
            find_hamming_edges(
                create_df(spark, list(zip(fingerprints)), "fingerprint LONG"),
                max_bits,
                segments,
            )
        )
    expected = find_connected_components(
        fingerprints,
        (pair for pair in combinations(fingerprints, 2) if distance(*pair) <= max_bits),
    )
    assert (
        find_connected_components(fingerprints, edges) == expected
        and 8 < len(set(expected.values())) < len(fingerprints) - 50
    )


def test_groups_and_retained_rows_match_brute_force_with_edge_cases(spark):
    rows = [
        (n, f"{generate_text(n % 4, 400)} {generate_text(n, n % 5)}") for n in range(40)
    ]
    rows += [
        (40, rows[0][1].upper().replace(" ", "\t\n")),
        (None, rows[1][1]),
        *make_edge_case_rows(),
    ]
    fingerprints = [fingerprint(text) for _, text in rows]
    groups = find_connected_components(
        fingerprints,
        (pair for pair in combinations(fingerprints, 2) if distance(*pair) <= 3),
    )
    id_fingerprints = [
        (doc_id, fp)
        for (doc_id, _), fp in zip(rows, fingerprints)
        if doc_id is not None
    ]
    min_ids = {
        group: min(
            (doc_id for doc_id, fp in id_fingerprints if fp in group), default=None
        )
        for group in groups.values()
    }
    docs = documents(spark, rows)
    assert any(len(group) > 1 for group in min_ids)
    assert_same_rows(
        find_near_duplicate_groups(docs),
        [(row[0], fp, min_ids[groups[fp]]) for row, fp in zip(rows, fingerprints)],
    )

    retained_rows = collect_rows(drop_near_duplicates(docs))
    assert set(retained_rows) <= set(collect_rows(docs))
    assert_same_rows([row[:1] for row in retained_rows], zip(min_ids.values()))


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(find_near_duplicate_groups(documents(spark, []))) == []
