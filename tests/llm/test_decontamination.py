import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keelwatch.llm import queries, queries_sql, wu_manber
from keelwatch.llm.decontamination import (
    BENCHMARK_CHUNK_BYTES,
    drop_contaminated,
    find_contamination,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    make_df,
    generate_text,
)
from tests.support import assert_same_rows, records, run_sql

LONG_ITEM = generate_text("item", 30)
SHORT_ITEM = "What is 2+2?"
BENCHMARK_ITEMS = [
    (9, LONG_ITEM),
    (10, LONG_ITEM),
    (10, LONG_ITEM),
    (2, SHORT_ITEM),
    (None, "ÉCOLE"),
    (4, None),
    (5, "?!"),
]
THIRTEEN_WORD_EXCERPT = " ".join(LONG_ITEM.split()[5:18])
TEXTS = [
    *EDGE_CASE_TEXTS,
    LONG_ITEM.upper().replace(" ", ",\n "),
    " ".join(LONG_ITEM.split()[:12]),
    " ".join(LONG_ITEM.split()[12:24]),
    f"{generate_text(1, 247)} {THIRTEEN_WORD_EXCERPT}",
    f"{generate_text(1, 248)} {THIRTEEN_WORD_EXCERPT}",
    f"what is 2 2 {LONG_ITEM} WHAT-IS-2-2 and what is 22",
    f"{generate_text(2, 200_000)} {LONG_ITEM}",
]
ROWS = [*enumerate(TEXTS), (6, TEXTS[6]), (None, SHORT_ITEM)]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return make_df(spark, items, "item_id bigint, text string")


def contamination_by_brute_force(doc_id, text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in BENCHMARK_ITEMS:
        item_words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(item_text)
        )
        ngram_size = min(13, len(item_words))
        ngrams = {
            tuple(item_words[i : i + ngram_size])
            for i in range(len(item_words) - ngram_size + 1)
        } - {()}
        for i in (
            i for i in range(len(words)) if tuple(words[i : i + ngram_size]) in ngrams
        ):
            hit_positions.update(range(i, i + ngram_size))
            item_ids.add("" if item_id is None else str(item_id))
    spans = zip(
        sorted(i for i in hit_positions if i - 1 not in hit_positions),
        sorted(i + 1 for i in hit_positions if i + 1 not in hit_positions),
    )
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "n_hit": len(hit_positions),
        "spans": [{"start": start, "stop": stop} for start, stop in spans],
        "items": sorted(item_ids),
        "contaminated": bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    }


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 3), min_size=13, max_size=40),
    st.integers(1, 13),
    st.integers(0, 700),
    st.integers(0),
)
def test_search_finds_all_occurrences(source, pattern_length, text_length, seed):
    text = np.concatenate(
        [np.random.default_rng(seed).integers(0, 4, text_length), source[seed % 13 :]]
    )
    source, offsets = np.array(source), np.arange(len(source) - pattern_length + 1)
    tables = wu_manber.build_tables(source, offsets, pattern_length)
    matches = zip(*wu_manber.search(tables, text))
    actual = [
        (i, offset)
        for i, pattern in matches
        for offset in wu_manber.get_pattern_offsets(tables, [pattern])
    ]
    patterns = [source[offset : offset + pattern_length].tolist() for offset in offsets]
    windows = [text[i : i + pattern_length].tolist() for i in range(len(text))]
    expected = [
        (i, offset)
        for i, window in enumerate(windows)
        for offset in offsets
        if window == patterns[offset]
    ]
    assert sorted(actual) == expected


def test_shift_table_skips_most_positions(monkeypatch):
    tables = wu_manber.build_tables(np.arange(1, 501), np.arange(488), 13)
    probes = []
    original_hash = wu_manber._hash
    monkeypatch.setattr(
        wu_manber,
        "_hash",
        lambda text, positions, count: probes.append(len(positions))
        or original_hash(text, positions, count),
    )
    wu_manber.search(tables, np.random.default_rng(0).integers(0, 500, 100_000))
    assert sum(probes) < 15_000


def test_hash_collisions_are_resolved_by_exact_comparison(monkeypatch):
    monkeypatch.setattr(wu_manber, "_MULTIPLIER", np.uint64(0))
    tables = wu_manber.build_tables(np.array([1, 2, 3, 4]), np.arange(2), 3)
    assert wu_manber.search(tables, np.array([2, 3, 4, 1, 2, 4, 1, 2, 3]))[
        0
    ].tolist() == [0, 6]


@pytest.mark.parametrize("part_bytes", [BENCHMARK_CHUNK_BYTES, 150])
def test_contamination_matches_brute_force_regardless_of_chunk_size(spark, part_bytes):
    actual_df = find_contamination(
        documents(spark, ROWS), benchmark(spark), part_bytes=part_bytes
    )
    assert_same_rows(actual_df, [contamination_by_brute_force(*row) for row in ROWS])


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    input_df = documents(spark, ROWS)
    clean_df = drop_contaminated(input_df, benchmark(spark))
    assert clean_df.columns == input_df.columns
    assert sorted(row["doc_id"] for row in records(clean_df)) == [
        0,
        1,
        2,
        3,
        4,
        7,
        8,
        10,
        12,
    ]


def test_handles_empty_corpus_and_empty_benchmark(spark):
    assert find_contamination(documents(spark, []), benchmark(spark)).count() == 0
    assert drop_contaminated(
        documents(spark, ROWS), benchmark(spark, [])
    ).count() == len(ROWS)


def test_query_matches_reference_sql(spark, dirty):
    expected = run_sql(dirty, queries_sql.BENCHMARK_CONTAMINATION)
    assert any(row["contaminated"] for row in expected)
    assert_same_rows(queries.benchmark_contamination(spark, dirty), expected)
