import os
import struct
import zlib
from collections import Counter
from itertools import accumulate, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from keelwatch.llm import grammar, queries, tokenizer
from keelwatch.llm.token_shards import AS_STORED, BY_ID, TokenFolder
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_same_rows, records, read_table_records

TOKENIZER_PATH = Path(os.environ["TOKENIZER_DIR"], tokenizer.DEFAULT_FILE)
LIBRARY = Tokenizer.from_file(str(TOKENIZER_PATH))
CACHING = tokenizer.ByteLevelTokenizer(TOKENIZER_PATH.read_text())
CHARACTERS = " \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u3000'.,!<|>s1é×漢😀"
FRAGMENTS = [*CHARACTERS, "  ", "'ll", "word", " the", "<|endoftext|>"]
ID_LISTS = st.lists(
    st.tuples(st.lists(st.integers(0, 3), max_size=6), st.integers(1, 9)), max_size=25
).map(
    lambda phrases: np.array(
        [token_id for phrase, repeats in phrases for token_id in phrase * repeats],
        np.int64,
    )
)


def reference_token_ids(text):
    return LIBRARY.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=25).map(
            "".join
        ),
        max_size=6,
    )
)
def test_piecewise_encoding_matches_whole_text_encoding(texts):
    ids, offsets = CACHING.encode(pa.array(["ignored", *texts])[1:])
    assert [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])] == [
        reference_token_ids(text) for text in texts
    ]


def test_cache_eviction_does_not_change_results(monkeypatch):
    monkeypatch.setattr(tokenizer, "CACHE_BYTES", 3000)
    for seed in [0, 1, 0, 2, 1, 1]:
        assert CACHING.encode(pa.array([generate_text(seed, 100)]))[
            0
        ].tolist() == reference_token_ids(generate_text(seed, 100))
    assert sum(map(len, CACHING._pieces)) <= 200


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        tokenizer.broadcast_tokenizer(
            spark, str(TOKENIZER_PATH.with_name("word_bpe_49k.json"))
        )


@settings(deadline=None, max_examples=300)
@given(ID_LISTS, st.integers(2, 4), st.integers(-3, 200), st.integers(0, 300))
def test_grammar_round_trips_any_range_and_replaces_all_frequent_pairs(
    ids, min_uses, start, stop
):
    rules = grammar.compress(ids, min_uses)
    assert grammar.expand(rules).tolist() == ids.tolist()
    assert (
        grammar.expand(rules, start, stop).tolist()
        == ids[max(start, 0) : stop].tolist()
    )
    sequence = rules.sequence.tolist()
    pair_counts = Counter(
        pair for pair in zip(sequence, sequence[1:]) if pair[0] != pair[1]
    )
    for symbol, run in groupby(sequence):
        pair_counts[symbol, symbol] += len(list(run)) // 2
    assert max(pair_counts.values(), default=0) < min_uses


def test_repeated_passages_compress_to_about_one_copy():
    ids = np.tile(np.random.default_rng(0).integers(0, 50_000, 1000), 200)
    rules = grammar.compress(ids)
    assert len(rules.left) < 1100 and len(rules.sequence) < 30
    assert rules.lengths.max() > 1000


def test_compresses_ids_too_large_for_single_sort_key():
    ids = np.tile([5, 2**24, 7], 20_000)
    rules = grammar.compress(ids)
    assert len(rules.sequence) < 30 and (grammar.expand(rules) == ids).all()


@given(st.lists(st.integers(0, 2**33), max_size=30))
def test_packing_round_trip(values):
    assert grammar.unpack(grammar.pack(np.array(values, np.int64))).tolist() == values


def test_token_folder_reads_back_documents_and_token_windows(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed % 7, 40) for seed in range(60)),
        "ha " * 400_000,
    ]
    rows = [(None, "no id"), (-5, "twice"), (-5, "twice"), *enumerate(texts)]
    folder = TokenFolder(spark, str(tmp_path / "tokens")).write(
        documents(spark, rows[::-1]), 2, shard_tokens=500
    )
    expected = [[*reference_token_ids(text), 2] for _, text in rows]
    offsets = accumulate(map(len, expected), initial=0)
    assert sorted(records(folder.documents()), key=lambda row: row["start"]) == [
        {"doc_id": doc_id, "start": start, "n_tokens": len(ids), "ids": ids}
        for (doc_id, _), start, ids in zip(rows, offsets, expected)
    ]
    assert folder.shards().count() > 8
    stream = [token_id for ids in expected for token_id in ids]
    for start, stop in [
        (0, 1),
        (333, 4444),
        (len(stream) - 3, len(stream) + 9),
        (7, 7),
    ]:
        chunks = sorted(
            records(folder.window(start, stop)), key=lambda row: row["start"]
        )
        assert [token_id for chunk in chunks for token_id in chunk["ids"]] == stream[
            start:stop
        ]
    with pytest.raises(AnalysisException, match="already exists"):
        folder.write(documents(spark, rows), 2)


def test_handles_custom_sort_order_and_invalid_utf8(spark, tmp_path):
    docs_df = spark.range(3).select(
        F.col("id").alias("doc_id"), (-F.col("id")).alias("rank")
    )
    docs_df = docs_df.withColumn("text", F.unhex(F.lit("61ff")).cast("string"))
    actual = records(
        TokenFolder(spark, str(tmp_path))
        .write(docs_df, 9, order_by=["rank"])
        .documents()
        .orderBy("start")
    )
    assert [(row["doc_id"], row["ids"]) for row in actual] == [
        (n, [*reference_token_ids("a\ufffd"), 9]) for n in (2, 1, 0)
    ]


@pytest.mark.parametrize("split_bytes", [4096, 2**27])
def test_preserves_stored_order_regardless_of_file_partitioning(
    spark, tmp_path, split_bytes
):
    # The largest file is read first, and there are more files than tasks.
    rows_per_file = {**dict.fromkeys(range(40), 2), 40: 0, 99_999: 150, 100_000: 3}
    rows, input_dir = [], tmp_path / "documents"
    input_dir.mkdir()
    for part_number, n_rows in rows_per_file.items():
        file_rows = [
            {"doc_id": i * 37 % 101, "text": generate_text(i, 20)}
            for i in range(len(rows), len(rows) + n_rows)
        ]
        table = pa.Table.from_pylist(
            file_rows, pa.schema({"doc_id": pa.int64(), "text": pa.string()})
        )
        pq.write_table(
            table, input_dir / f"part-{part_number:05d}.parquet", row_group_size=10
        )
        rows += file_rows
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    folder = TokenFolder(session, str(tmp_path / "tokens"))
    folder.write(
        session.read.parquet(str(input_dir)), 2, order_by=AS_STORED, shard_tokens=500
    )

    actual = sorted(records(folder.documents()), key=lambda row: row["start"])
    assert [row["doc_id"] for row in actual] == [row["doc_id"] for row in rows]
    stream = [
        token_id for row in rows for token_id in [*reference_token_ids(row["text"]), 2]
    ]
    chunks = sorted(
        records(folder.window(100, len(stream) - 5)), key=lambda row: row["start"]
    )
    assert [token_id for chunk in chunks for token_id in chunk["ids"]] == stream[100:-5]


def test_preserves_partition_order_for_non_file_input(spark, tmp_path):
    docs_df = spark.range(24, 0, -1, 12).select(
        F.col("id").alias("doc_id"), F.lit("a").alias("text")
    )
    actual = records(
        TokenFolder(spark, str(tmp_path))
        .write(docs_df, 2, order_by=AS_STORED)
        .documents()
        .orderBy("start")
    )
    assert [(row["doc_id"], row["start"]) for row in actual] == [
        (24 - i, 2 * i) for i in range(24)
    ]


@pytest.mark.parametrize("order_by", [BY_ID, AS_STORED])
def test_empty_table_yields_empty_stream(spark, tmp_path, order_by):
    assert (
        TokenFolder(spark, str(tmp_path))
        .write(documents(spark, []), 2, order_by=order_by)
        .documents()
        .count()
        == 0
    )


def test_token_stream_query_matches_reference_tokenizer(spark, dirty):
    expected, start = [], 0
    for row in sorted(
        read_table_records(dirty, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = [*reference_token_ids(row["text"]), 2]
        checksum = zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        expected.append(
            {
                "doc_id": row["doc_id"],
                "start": start,
                "n_tokens": len(ids),
                "ids_crc32": checksum,
            }
        )
        start += len(ids)
    assert_same_rows(queries.token_stream(spark, dirty), expected)
