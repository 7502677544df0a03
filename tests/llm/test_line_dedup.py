import random
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keelwatch.llm import line_dedup, queries
from keelwatch.llm.line_dedup import (
    dedup_lines,
    edit_distance,
    find_duplicate_lines,
    generate_variants,
)
from keelwatch.llm.repeated_keys import find_duplicate_key_records
from keelwatch.operators.staging import create_literal_df
from tests.llm.support import documents, generate_text, split_words
from tests.support import assert_same_rows, index_by_key, records, read_table_records

WORD_LISTS = st.lists(st.sampled_from([b"a", b"b", b"c"]), min_size=3, max_size=7)


@pytest.fixture
def configure(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


def levenshtein(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def duplicates_by_brute_force(rows, max_edits, min_words):
    lines = [
        (doc_id, i, split_words(line))
        for doc_id, text in sorted(rows)
        for i, line in enumerate(text.split("\n"))
    ]
    for index, (doc_id, line, words) in enumerate(lines):
        for source_doc_id, source_line, source_words in lines[:index] if words else []:
            max_distance = (
                max_edits if min(len(words), len(source_words)) >= min_words else 0
            )
            if (
                abs(len(words) - len(source_words)) <= max_distance
                and (distance := levenshtein(words, source_words)) <= max_distance
            ):
                source = {"source_doc_id": source_doc_id, "source_line": source_line}
                yield {"doc_id": doc_id, "line": line, **source, "distance": distance}
                break


@settings(max_examples=500, deadline=None)
@given(WORD_LISTS, WORD_LISTS, st.integers(0, 2))
def test_variants_match_iff_within_max_edits_and_blocking_has_no_false_negatives(
    left, right, max_edits
):
    distance = levenshtein(left, right)
    right_variants = generate_variants(right, max_edits)
    left_variants = generate_variants(left, max_edits)
    has_match = any(
        key == right_key and n_deleted <= edit_budget
        for key, _, edit_budget in left_variants
        for right_key, n_deleted, _ in right_variants
    )
    assert has_match == (distance <= max_edits)
    assert edit_distance(left, right, max_edits) == min(distance, max_edits + 1)
    segment_keys = [
        set(line_dedup._segment_keys(words, max_edits, 3)) for words in (left, right)
    ]
    class_keys = [
        set(line_dedup._class_keys(words, max_edits)) for words in (left, right)
    ]
    assert distance > max_edits or (
        segment_keys[0] & segment_keys[1] and class_keys[0] & class_keys[1]
    )


@pytest.mark.parametrize("max_edits", [1, 2])
def test_duplicate_lines_match_brute_force(spark, max_edits):
    rng = random.Random(max_edits)
    lines = [
        rng.choice([" ", "\t "]).join(rng.choices("abcé", k=rng.randint(0, 10)))
        for _ in range(240)
    ]
    rows = [(doc_id, "\n".join(lines[doc_id::40])) for doc_id in range(40)]
    duplicates_df = find_duplicate_lines(
        documents(spark, rows), max_edits=max_edits, min_words=4
    )
    assert_same_rows(duplicates_df, list(duplicates_by_brute_force(rows, max_edits, 4)))


@settings(max_examples=1000, deadline=None)
@given(WORD_LISTS, WORD_LISTS, st.integers(0, 3))
def test_restricting_edits_to_branch_points_preserves_matches(left, right, max_edits):
    prefix_len, suffix_len = (
        len(set(a) & set(b))
        for a, b in zip(
            line_dedup._prefix_suffix_hashes(left),
            line_dedup._prefix_suffix_hashes(right),
        )
    )
    left_variants, right_variants = (
        generate_variants(words, max_edits, [prefix_len, -1 - suffix_len])
        for words in (left, right)
    )
    has_match = any(
        key == right_key and n_deleted <= edit_budget
        for key, _, edit_budget in left_variants
        for right_key, n_deleted, _ in right_variants
    )
    assert has_match == (levenshtein(left, right) <= max_edits)


def test_long_lines_with_two_word_edits_are_duplicates_by_default(spark):
    rows = []
    for size in (106, 20_000):
        words = generate_text(size, size).split()
        replaced = [*words[:20], "one", *words[21:-30], "two", *words[-29:]]
        shifted = [*words[:9], *words[10:-9], "three", *words[-9:]]
        rows += [
            (size + n, " ".join(line))
            for n, line in enumerate([words, replaced, shifted])
        ]
    duplicates = index_by_key(
        find_duplicate_lines(documents(spark, rows)),
        "doc_id",
        "source_doc_id",
        "distance",
    )
    assert duplicates.keys() == {
        (size + n, size, 2) for size in (106, 20_000) for n in (1, 2)
    }


def test_templated_lines_reference_first_occurrence(spark):
    rows = [
        (n, f"This page was viewed {n} times today\n{generate_text(n, 9)}")
        for n in range(3000)
    ]
    duplicates = records(find_duplicate_lines(documents(spark, rows)))
    assert len(duplicates) == 2999 and {
        (row["line"], row["source_doc_id"], row["distance"]) for row in duplicates
    } == {(0, 0, 1)}


def test_finds_duplicate_keys_within_and_across_batches_in_one_shuffle(spark):
    keys = np.random.default_rng(0).integers(-400_000, 400_000, 600_000)
    keys[::9] = 7
    dtype = np.dtype([("key", "i8"), ("id", "i4")])

    def to_records(batch):
        ids = batch["id"].to_numpy()
        return np.asarray(np.rec.fromarrays([keys[ids], ids], dtype))

    duplicates_df = find_duplicate_key_records(
        spark.range(len(keys)), to_records, dtype
    )
    assert (
        duplicates_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    assert np.array_equal(
        np.sort(duplicates_df.toArrow()["id"]), np.flatnonzero(counts[inverse] > 1)
    )
    assert find_duplicate_key_records(
        spark.range(9), lambda batch: np.empty(0, dtype), dtype
    ).isEmpty()


def test_small_batch_emits_about_one_row_per_shuffle_partition(
    spark, configure, monkeypatch
):
    configure("spark.sql.shuffle.partitions", 100)
    df_class, mapped_dfs = type(spark.range(0)), []
    original_map_in_arrow = df_class.mapInArrow
    monkeypatch.setattr(
        df_class,
        "mapInArrow",
        lambda *args: mapped_dfs.append(original_map_in_arrow(*args)) or mapped_dfs[-1],
    )
    dtype = np.dtype([("key", "i8")])
    find_duplicate_key_records(
        spark.range(8_000, numPartitions=4),
        lambda batch: batch["id"].to_numpy().view(dtype),
        dtype,
    )
    assert mapped_dfs[0].count() <= 4 * 110


def test_finds_duplicate_keys_when_runs_arrive_in_different_batches(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    dtype = np.dtype([("key", "i8"), ("id", "i4")])
    keys = np.random.default_rng(1).integers(0, 90_000, 60_000)
    keys[::5] = np.iinfo(np.int64).min
    blocks = np.asarray(np.rec.fromarrays([keys, np.arange(len(keys))], dtype)).reshape(
        12, -1
    )
    duplicates_df = find_duplicate_key_records(
        spark.range(12, numPartitions=2),
        lambda batch: blocks[batch["id"]].ravel(),
        dtype,
    )
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    assert np.array_equal(
        np.sort(duplicates_df.toArrow()["id"]), np.flatnonzero(counts[inverse] > 1)
    )


@pytest.mark.parametrize("stretch", [1, 7, 10_000])
def test_branch_points_match_brute_force_regardless_of_batch_size(
    spark, configure, stretch
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", stretch)
    rng = random.Random(stretch)
    lines = sorted(
        {
            tuple(rng.choices(["a", "aé", "éa"], [8, 1, 1], k=rng.randint(1, 14)))
            for _ in range(150)
        }
    )
    lines_df = create_literal_df(
        spark, enumerate(map(" ".join, lines)), "number bigint, words string"
    )
    actual = index_by_key(line_dedup._with_branch_points(lines_df), "number")
    for line_number, line in enumerate(lines):
        prefix_branches = {
            len(commonprefix([line, other])) for other in lines if other != line
        }
        suffix_branches = {
            -1 - len(commonprefix([line[::-1], other[::-1]]))
            for other in lines
            if other != line
        }
        assert sorted(actual[line_number]["forks"]) == sorted(
            {0, -1, *prefix_branches, *suffix_branches}
        )


def test_whitespace_variants_are_exact_duplicates(spark):
    rows = [
        (n, f"one{separator}two")
        for n, separator in enumerate([" ", "  ", "\t", "\v", "\f", "\r"])
    ]
    duplicates = index_by_key(
        find_duplicate_lines(documents(spark, rows)),
        "doc_id",
        "source_doc_id",
        "distance",
    )
    assert duplicates.keys() == {(n, 0, 0) for n in range(1, 6)}


def test_removes_only_duplicate_lines(spark):
    long_line = generate_text(0, 30_000)
    rows = [
        (1, f"Hello\n\n{long_line}\nHello"),
        (2, f"\n{long_line} more\n \nHullo\r\n"),
        (3, " Hello\r"),
        (4, None),
        (5, ""),
    ]
    input_df = documents(spark, [*rows, rows[0], (None, "Hello\nHullo")])
    deduped_df = dedup_lines(input_df)
    assert deduped_df.columns == [*input_df.columns, "removed"]
    actual = [
        (row["doc_id"], row["text"], [entry["line"] for entry in row["removed"]])
        for row in records(deduped_df)
    ]
    first_doc = (1, f"Hello\n\n{long_line}", [3])
    expected = [
        first_doc,
        first_doc,
        (2, "\n \nHullo\r\n", [1]),
        (3, "", [0]),
        (4, None, []),
        (5, "", []),
    ]
    assert sorted(actual, key=str) == [*expected, (None, "Hello\nHullo", [])]
    assert dedup_lines(documents(spark, [])).count() == 0


def test_query_removes_all_exact_duplicates_and_keeps_most_first_occurrences(
    spark, dirty
):
    deduped_by_id = index_by_key(queries.deduplicated_lines(spark, dirty), "doc_id")
    seen, n_near_duplicates = set(), 0
    for row in sorted(
        read_table_records(dirty, "documents"), key=lambda row: row["doc_id"]
    ):
        removed, lines = deduped_by_id[row["doc_id"]]["removed_lines"], (
            row["text"] or ""
        ).split("\n")
        assert (deduped_by_id[row["doc_id"]]["text"] or "") == "\n".join(
            x for i, x in enumerate(lines) if i not in removed
        )
        for i, words in enumerate(tuple(split_words(line)) for line in lines):
            assert not words or words not in seen or i in removed
            n_near_duplicates += i in removed and words not in seen
            seen.add(words)
    assert 0 < n_near_duplicates < 0.03 * len(seen)
