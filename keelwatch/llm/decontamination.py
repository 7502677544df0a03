"""Detect evaluation benchmark contamination in training documents using word-level Wu-Manber search.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased, so punctuation and formatting do
not affect matching. The patterns are the benchmark's *n-grams*: any ``window`` consecutive words of an item, or the
entire item if it is shorter. A document word is a *hit* if it lies inside a matched n-gram.

The benchmark is split into chunks of bounded size, and each chunk's search tables are broadcast. In the usual case of a
single chunk, the corpus is scanned once with no shuffle. Each additional chunk requires another scan.

Edge cases: a null text has no words, and an item without words has no n-grams. Items that share an ID count as one, and
a null ID is treated as the empty string. Every document row gets a result, including duplicates. Long texts are not
truncated, empty input gives an empty result, and extra columns are ignored. An empty benchmark matches nothing.
"""

import math
from collections.abc import Sequence
from itertools import chain, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelwatch.functions.numeric import total
from keelwatch.functions.randomness import fingerprint
from keelwatch.llm import wu_manber
from keelwatch.llm.tables import passthrough_columns, materialize, restore_columns
from keelwatch.llm.texts import concatenated_ranges, apply_text_kernel, utf8
from keelwatch.operators.staging import union_all

NGRAM_SIZE = 13
MIN_HIT_PERCENT = 5
# A chunk's search tables are about seven times the size of its text.
BENCHMARK_CHUNK_BYTES = 16 * 2**20

_MATCH_SCHEMA = "struct<n_words: bigint, spans: array<struct<start: bigint, stop: bigint>>, items: array<string>>"
_NORMALIZATION_TABLE = bytes(
    code if code > 0x7F or chr(code).isalnum() else 0x20 for code in range(256)
).lower()
_OOV_ID = 0


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = NGRAM_SIZE,
    min_hit_percent: float = MIN_HIT_PERCENT,
    part_bytes: int = BENCHMARK_CHUNK_BYTES,
) -> DataFrame:
    """Search ``documents`` (doc_id, text) for n-grams from ``benchmark`` (item_id, text).

    Returns doc_id, n_words, n_hit, ``spans`` (zero-based, half-open ranges of matched words), ``items`` (the sorted
    string IDs of matched items) and ``contaminated`` (true if any words match and they make up at least
    ``min_hit_percent`` percent of the document).
    """
    texts = documents.select("doc_id", "text")
    return restore_columns(
        _with_matches(texts, benchmark, window, part_bytes), texts, "found"
    ).select(
        "doc_id",
        "found.n_words",
        _count_matched_words().alias("n_hit"),
        "found.spans",
        "found.items",
        _is_contaminated(min_hit_percent).alias("contaminated"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = NGRAM_SIZE,
    min_hit_percent: float = MIN_HIT_PERCENT,
    part_bytes: int = BENCHMARK_CHUNK_BYTES,
) -> DataFrame:
    """Drop the documents that :func:`find_contamination` flags as contaminated."""
    documents_with_matches = _with_matches(documents, benchmark, window, part_bytes)
    return restore_columns(
        documents_with_matches.where(~_is_contaminated(min_hit_percent)), documents
    )


def _count_matched_words() -> Column:
    return F.aggregate(
        "found.spans",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span.stop - span.start,
    )


def _is_contaminated(min_hit_percent: float) -> Column:
    return (_count_matched_words() > 0) & (
        100 * _count_matched_words() >= min_hit_percent * F.col("found.n_words")
    )


def _with_matches(
    documents: DataFrame, benchmark: DataFrame, ngram_size: int, part_bytes: int
) -> DataFrame:
    """Return each document's passthrough columns and a ``found`` struct of its benchmark matches."""
    if ngram_size < 1:
        raise ValueError("A window has at least one word")
    items = benchmark.select(
        utf8("item_id").cast("string").alias("item"), utf8("text").alias("text")
    ).distinct()
    total_bytes = items.agg(
        total(F.octet_length("item") + F.octet_length("text") + 8)
    ).first()[0]
    n_chunks = math.ceil(total_bytes / part_bytes)
    if n_chunks <= 1:
        return documents.select(
            *passthrough_columns(documents),
            _match_benchmark_chunk(items, ngram_size).alias("found"),
        )

    digest = fingerprint(utf8("text")).alias("digest")
    item_chunk = F.pmod(F.xxhash64("item", "text"), n_chunks)
    scans = []
    for chunk_id in range(n_chunks):
        scan = documents.select(
            digest,
            _match_benchmark_chunk(
                items.where(item_chunk == chunk_id), ngram_size
            ).alias("found"),
        )
        scans.append(
            materialize(scan, "benchmark-hits").where(
                F.lit(chunk_id == 0) | (F.size("found.spans") > 0)
            )
        )
    merged_matches = F.struct(
        F.max("found.n_words").alias("n_words"),
        _merge_spans(F.flatten(F.collect_set("found.spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("found.items")))).alias(
            "items"
        ),
    )
    matches_by_digest = materialize(
        union_all(scans).groupBy("digest").agg(merged_matches.alias("found")),
        "findings",
    )
    return documents.select(*passthrough_columns(documents), digest).join(
        matches_by_digest, "digest"
    )


def _merge_spans(spans: Column) -> Column:
    """Sort spans and merge those that are adjacent or overlapping."""

    def merge_span(acc: Column, span: Column) -> Column:
        last_span = F.try_element_at(acc, F.lit(-1))
        extended_span = last_span.withField(
            "stop", F.greatest(last_span.stop, span.stop)
        )
        merged_spans = F.array_append(F.slice(acc, 1, F.size(acc) - 1), extended_span)
        return F.when(span.start <= last_span.stop, merged_spans).otherwise(
            F.array_append(acc, span)
        )

    return F.aggregate(
        F.array_sort(spans),
        F.array().cast("array<struct<start: bigint, stop: bigint>>"),
        merge_span,
    )


def _match_benchmark_chunk(items: DataFrame, ngram_size: int) -> Column:
    """Broadcast the index of one benchmark chunk and return a column of its matches in ``text``."""
    chunk = items.toArrow().to_pydict()
    broadcast_index = items.sparkSession.sparkContext.broadcast(
        _index_items(chunk["item"], chunk["text"], ngram_size)
    )
    return apply_text_kernel(
        lambda texts: _search_texts(texts, **broadcast_index.value),
        _MATCH_SCHEMA,
        "text",
    )


def _index_items(names: Sequence[str], texts: Sequence[bytes], ngram_size: int) -> dict:
    """Encode the items' words as integer IDs and build search tables for each n-gram length."""
    vocabulary: dict[bytes, int] = {}
    encoded_items = [
        [
            vocabulary.setdefault(word, len(vocabulary) + 1)
            for word in _split_words(text)
        ]
        for text in texts
    ]
    item_lengths = np.array([len(item) for item in encoded_items], np.int64)
    word_ids = np.fromiter(chain.from_iterable(encoded_items), np.int32)
    item_ends = np.cumsum(item_lengths)
    ngram_lengths = np.minimum(item_lengths, ngram_size)
    tables = []
    for length in np.unique(ngram_lengths[ngram_lengths > 0]).tolist():
        length_mask = ngram_lengths == length
        ngram_starts = concatenated_ranges(
            (item_ends - item_lengths)[length_mask],
            item_lengths[length_mask] - length + 1,
        )
        tables.append(tuple(wu_manber.build_tables(word_ids, ngram_starts, length)))
    return {
        "vocabulary": vocabulary,
        "tables": tables,
        "names": names,
        "item_ends": item_ends,
    }


def _search_texts(
    texts: list[bytes],
    vocabulary: dict[bytes, int],
    tables: list[tuple],
    names: Sequence[str],
    item_ends: np.ndarray,
) -> list[dict]:
    """Search all texts as one sequence, with an out-of-vocabulary separator after each so no match spans two texts."""
    words_by_text = [_split_words(text) for text in texts]
    delimited_words = chain.from_iterable(
        chain(words, (b"",)) for words in words_by_text
    )
    word_ids = np.fromiter(
        map(vocabulary.get, delimited_words, repeat(_OOV_ID)), np.int32
    )
    text_offsets = np.r_[0, np.cumsum([len(words) + 1 for words in words_by_text])]

    is_hit = np.zeros(len(word_ids), bool)
    matched_items = [set() for _ in texts]
    for table in map(wu_manber.PatternTables._make, tables):
        match_starts, patterns = wu_manber.search(table, word_ids)
        for offset in range(table.length):
            is_hit[match_starts + offset] = True
        bounds = np.searchsorted(match_starts, text_offsets)
        for text_index in np.flatnonzero(np.diff(bounds)):
            pattern_offsets = wu_manber.get_pattern_offsets(
                table, patterns[bounds[text_index] : bounds[text_index + 1]]
            )
            matched_items[text_index].update(
                names[i]
                for i in np.unique(np.searchsorted(item_ends, pattern_offsets, "right"))
            )

    results = [
        {"n_words": len(words), "spans": [], "items": sorted(item_ids)}
        for words, item_ids in zip(words_by_text, matched_items)
    ]
    spans = np.flatnonzero(np.diff(is_hit, prepend=False)).reshape(-1, 2)
    text_indices = np.searchsorted(text_offsets, spans[:, 0], "right") - 1
    for text_index, (start, stop) in zip(
        text_indices.tolist(), (spans - text_offsets[text_indices, None]).tolist()
    ):
        results[text_index]["spans"].append({"start": start, "stop": stop})
    return results


def _split_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()
