"""Tests that the grid-based SimHash search finds the same connected components as an all-pairs comparison."""

from __future__ import annotations

import random
from collections.abc import Iterable

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tastemill.llm import simhash
from tastemill.llm.bloom import BLOOM_BYTES
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    make_random_text,
    split_words,
)
from tests.settings import LARGE_SCALE_CONF, configured


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def brute_force_fingerprint(text: str | None) -> int:
    words = split_words(
        "".join(char.lower() if char.isascii() else char for char in text or "")
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def components(nodes: Iterable[int], edges: Iterable[tuple]) -> dict[int, set[int]]:
    members = {node: {node} for node in nodes}
    for src, dst in edges:
        if members[src] is not members[dst]:
            members |= dict.fromkeys(merged := members[src] | members[dst], merged)
    return members


def find_pairs_within_distance(
    fingerprints: list[int], max_distance: int
) -> list[tuple]:
    bits = np.array(fingerprints).view(np.uint64)
    return [
        (fingerprints[a], fingerprints[b])
        for a, b in np.argwhere(np.bitwise_count(bits[:, None] ^ bits) <= max_distance)
    ]


def brute_force_near_duplicates(rows: list[tuple]) -> list[tuple]:
    fingerprints = [brute_force_fingerprint(row[1]) for row in rows]
    members = components(fingerprints, find_pairs_within_distance(fingerprints, 3))
    results = []
    for row, fingerprint in zip(rows, fingerprints):
        member_ids = [
            other_row[0]
            for other_row, other_fingerprint in zip(rows, fingerprints)
            if other_fingerprint in members[fingerprint]
        ]
        results.append(
            (
                row[0],
                fingerprint,
                min(set(member_ids) - {None}, default=None),
                len(member_ids),
            )
        )
    return results


def flip_random_bits(rng: random.Random, bits: int, n: int, among: int = 64) -> int:
    return bits ^ sum(1 << 63 - position for position in rng.sample(range(among), n))


def test_near_duplicates_match_brute_force_on_edge_cases(odd_docs):
    assert_same_rows(
        simhash.find_simhash_duplicates(odd_docs),
        brute_force_near_duplicates(EDGE_CASE_ROWS),
    )


def test_near_duplicates_match_brute_force_on_edit_chains(spark, as_if_huge):
    rng, rows = random.Random(1), []
    for seed in range(8):
        words = make_random_text(seed, 500).split()
        for _ in range(12):
            words[rng.randrange(len(words))] = "EDIT"
            rows.append((rng.randrange(10**6), " ".join(words)))
    expected = brute_force_near_duplicates(rows)
    assert 8 < len({row[2] for row in expected}) < len(rows) / 2
    assert_same_rows(
        simhash.find_simhash_duplicates(make_documents(spark, rows)), expected
    )


@pytest.mark.parametrize("distance", [0, 1, 3, 5])
def test_components_match_brute_force_at_distance_threshold(spark, distance):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(1_000)]
    neighbours = [
        flip_random_bits(rng, centre, distance + i % 2)
        for i, centre in enumerate(centres)
    ]
    fingerprints = sorted({to_signed_int64(bits) for bits in centres + neighbours})
    edges = simhash.find_hamming_edges(
        spark.createDataFrame(zip(fingerprints), "fingerprint BIGINT"), distance
    )
    assert components(fingerprints, collect_rows(edges)) == components(
        fingerprints, find_pairs_within_distance(fingerprints, distance)
    )


@pytest.mark.parametrize("block_points", [1_000, 10])
def test_dense_cluster_components_match_brute_force_with_fewer_edges(
    spark, block_points
):
    rng = random.Random(2)
    fingerprints = sorted(
        {
            to_signed_int64(flip_random_bits(rng, 0, rng.randint(0, 9), among=22))
            for _ in range(1_200)
        }
    )
    with configured(
        spark, {**LARGE_SCALE_CONF, simhash.BLOCK_POINTS.key: block_points}
    ):
        edges = collect_rows(
            simhash.find_hamming_edges(
                spark.createDataFrame(zip(fingerprints), "fingerprint BIGINT"), 3
            ).distinct()
        )
    pairs = find_pairs_within_distance(fingerprints, 3)
    assert (
        components(fingerprints, edges) == components(fingerprints, pairs)
        and len(edges) < len(pairs) / 2
    )


def test_embedding_encodes_segment_bit_counts_in_unary(spark):
    embedded_df = (
        spark.range(200)
        .select(F.xxhash64("id").alias("bits"))
        .select("bits", simhash.embed(F.col("bits")))
    )
    for bits, embedding in embedded_df.collect():
        assert all(
            embedding >> shift & 3 == 2 ** (bits >> shift & 3).bit_count() - 1
            for shift in range(0, 64, 2)
        )


@pytest.mark.parametrize("n_points", [10**3, 10**8, 10**11])
def test_grid_masks_tolerate_three_bit_differences_at_any_scale(n_points):
    rng = random.Random(3)
    masks = simhash.grid_masks(n_points, 3)
    differences = [flip_random_bits(rng, 0, 3) for _ in range(500)]
    assert all(
        any(mask & difference == 0 for mask in masks) for difference in differences
    )


def test_dedup_keeps_one_unmodified_row_per_component(odd_docs):
    deduped_df = simhash.drop_simhash_duplicates(odd_docs)
    assert deduped_df.dtypes == odd_docs.dtypes and set(
        collect_rows(deduped_df)
    ) <= set(collect_rows(odd_docs))
    expected = {
        (doc_id, fingerprint)
        for doc_id, fingerprint, component_id, _ in brute_force_near_duplicates(
            EDGE_CASE_ROWS
        )
        if doc_id == component_id
    }
    assert_same_rows(
        [(row[0], brute_force_fingerprint(row[1])) for row in collect_rows(deduped_df)],
        expected,
    )


def test_empty_input_returns_empty_output(no_docs):
    assert (
        simhash.find_simhash_duplicates(no_docs).isEmpty()
        and simhash.drop_simhash_duplicates(no_docs).isEmpty()
    )


def test_dedup_result_is_unchanged_when_bloom_filter_is_too_large_to_broadcast(
    spark, odd_docs
):
    expected = collect_rows(simhash.drop_simhash_duplicates(odd_docs))
    with configured(spark, {BLOOM_BYTES.key: 0}):
        assert_same_rows(simhash.drop_simhash_duplicates(odd_docs), expected)
