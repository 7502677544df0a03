import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from keelwatch.llm import pigeonring, queries
from keelwatch.llm.components import connected_components
from keelwatch.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    simhash,
)
from keelwatch.operators import staging
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    make_df,
    generate_text,
    split_words,
)
from tests.support import index_by_key, records, read_table_records


def fingerprint_by_brute_force(text):
    words = split_words(ascii_lower(text))
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> np.uint64(bit) & np.uint64(1)).sum()) > len(hashes)
    )


def find_connected_components(edges):
    component_by_node = {}
    for a, b in edges:
        if b not in component_by_node.get(a, ()):
            merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
                b, frozenset([b])
            )
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def find_near_duplicate_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= max_distance
    ]


@pytest.mark.parametrize(
    "text",
    [*EDGE_CASE_TEXTS, "A b c", "a b c d", generate_text(0, 70_000)],
    ids=lambda text: repr(text)[:12],
)
def test_fingerprints_match_brute_force(text):
    assert simhash((text or "").encode()) % 2**64 == fingerprint_by_brute_force(text)


def test_pairs_within_three_bits_share_a_bucket_and_pass_its_chain_filter():
    flipped_bits = (
        bits for count in range(4) for bits in combinations(range(64), count)
    )
    differences = np.array(
        [sum(1 << bit for bit in bits) for bits in flipped_bits], np.uint64
    )
    is_found = np.zeros(len(differences), bool)
    masks = pigeonring.index_masks(3)
    for chain_start, mask in masks:
        candidates = np.flatnonzero(differences & np.uint64(mask) == 0)
        matches = pigeonring.filter_candidates(
            differences[candidates],
            np.full(len(candidates), chain_start),
            pigeonring.chain_masks(3),
            3,
        )
        is_found[candidates[matches]] = True
    assert is_found.all() and [mask.bit_count() for _, mask in masks] == [32] * 20


@given(st.sets(st.integers(0, 63), max_size=9), st.integers(0, 7))
def test_filter_keeps_exactly_the_candidates_within_hamming_distance(
    bits, max_distance
):
    difference = sum(1 << bit for bit in bits)
    chains = pigeonring.chain_masks(max_distance)
    chain_starts = np.array(
        [
            start
            for start, mask in pigeonring.index_masks(max_distance)
            if not difference & mask
        ],
        np.int64,
    )
    matches = pigeonring.filter_candidates(
        np.full(len(chain_starts), difference, np.uint64),
        chain_starts,
        chains,
        max_distance,
    )
    assert bool(len(matches)) == (len(bits) <= max_distance)


@pytest.mark.parametrize(("distance", "bucket_rows"), [(3, 256), (3, 8), (5, 32)])
def test_edges_yield_same_components_as_all_pairs_comparison(
    spark, distance, bucket_rows
):
    rng = random.Random(0)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(4))]
    noisy_bits = rng.sample(range(64), 26)
    fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(noisy_bits, rng.randint(0, 7)))
        for centre in centres * 130
    }
    fingerprints_df = make_df(
        spark,
        [(value - (value >> 63 << 64),) for value in fingerprints],
        "fingerprint bigint",
    )
    edge_rows = records(
        pigeonring.find_near_duplicate_edges(fingerprints_df, distance, bucket_rows)
    )
    edges = [(row["a"] % 2**64, row["b"] % 2**64) for row in edge_rows]
    assert find_connected_components(edges) == find_connected_components(
        find_near_duplicate_pairs(fingerprints, distance)
    )


def test_finds_components_of_path_and_star_graphs_without_broadcasts(
    spark, monkeypatch
):
    monkeypatch.setattr(staging, "BROADCAST_BYTES", -1)
    edges = [
        *((n, n + 1) for n in range(150)),
        *((-1, -n) for n in range(2, 300)),
        (900, 901),
        (901, 900),
    ]
    roots = index_by_key(
        connected_components(
            make_df(spark, [*edges, (999, 999)], "a bigint, b bigint")
        ),
        "node",
    )
    assert find_connected_components(
        (node, row["root"]) for node, row in roots.items()
    ) == find_connected_components(edges)
    assert len({row["root"] for row in roots.values()}) == 3


def test_deduplication_keeps_one_row_per_group(spark):
    long_text = generate_text(1, 20_000)
    rows = [
        (7, long_text),
        (5, long_text.upper() + " more"),
        (5, long_text.upper() + " more"),
        (None, long_text),
        (3, None),
        (4, " "),
    ]
    docs_df = documents(
        spark, [*rows, (8, generate_text(2, 50)), (None, generate_text(3, 50))]
    )
    groups = [
        tuple(row.values())
        for row in records(find_near_duplicate_groups(docs_df).drop("fingerprint"))
    ]
    expected = [
        (7, 5, 4),
        (5, 5, 4),
        (5, 5, 4),
        (None, 5, 4),
        (3, 3, 2),
        (4, 3, 2),
        (8, 8, 1),
        (None, None, 1),
    ]
    assert sorted(groups, key=str) == sorted(expected, key=str)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(str(row["doc_id"]) for row in records(deduplicated_df)) == [
        "3",
        "5",
        "8",
        "None",
    ]
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0


def test_near_duplicates_query_matches_brute_force(spark, dirty):
    fingerprints = {
        row["doc_id"]: fingerprint_by_brute_force(row["text"])
        for row in read_table_records(dirty, "documents")
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    component_ids = {
        doc_id: min(component)
        for component in find_connected_components(edges)
        for doc_id in component
    }
    actual = index_by_key(queries.near_duplicates(spark, dirty), "doc_id")
    assert {
        doc_id: (row["fingerprint"], row["component_id"])
        for doc_id, row in actual.items()
    } == {
        doc_id: (f"{value:016x}", component_ids.get(doc_id, doc_id))
        for doc_id, value in fingerprints.items()
    }
