"""Exact and near-duplicate line removal using a deletion-neighbourhood join.

Text is split into lines on line feeds, and lines are split into words on ASCII whitespace. An edit inserts, deletes or
substitutes one word. A line is removed if any earlier line, ordered by doc_id and line number, has the same words, or
if both have at least ``min_words`` words and are within ``max_edits`` of each other. Without that minimum, any two very
short lines would match.

Two lines are within that distance if and only if deleting words from both yields the same *variant*, where a deletion
at the same position in both counts as one substitution (Bocek et al. 2007). Those positions remain in the variant as
wildcards. Equal variants therefore imply a match, so each line is joined only to the earliest line of a variant,
however many lines share it. The edit distance is then verified on the words, so hash collisions never remove a line.

Each line has many variants, so they are generated only for candidate lines. If a line is split into ``max_edits + 1``
segments, at least one is unchanged after ``max_edits`` edits, so lines that share no segment can be filtered out.
A second pigeonhole filter is applied to the distinct lines, with their words bucketed into classes by hash.

Edit positions are pruned too. The first edit between two lines can be placed at the end of their common prefix, and the
last at the start of their common suffix. A line has few such *branch points* regardless of its length, and trying only
those misses no matches.

Edge cases: blank lines are always kept, and null text stays null. Rows with the same id are treated as copies of one
document and get the same result. Rows with a null id cannot be ordered, so they are unchanged and cause no removals.
Long lines are not truncated, empty input gives empty output, and extra columns pass through.
"""

from bisect import bisect_left
from collections.abc import Iterable, Sequence
from itertools import accumulate, chain, combinations, pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from keelwatch.functions.numeric import all_of
from keelwatch.functions.randomness import fingerprint
from keelwatch.llm.repeated_keys import find_duplicate_key_records
from keelwatch.llm.tables import passthrough_columns, materialize, restore_columns
from keelwatch.llm.texts import concatenated_ranges, slice_bounds, utf8
from keelwatch.operators.staging import stage_lookup

MAX_EDITS = 2
MIN_WORDS = 6

_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
_REMOVAL_SCHEMA = (
    "struct<line: int, source_doc_id: bigint, source_line: int, distance: int>"
)
_CHUNK_SCHEMA = "number bigint, way int, stretch bigint, before array<int>, after array<int>, stems array<bigint>"
_WILDCARD_HASH = np.uint64(1)
_SLICE_BYTES = 2**17
_KEYED_LINE_DTYPE = np.dtype([("key", "i8"), ("doc_id", "i8"), ("line", "i4")])
_VARIANT_DTYPE = np.dtype(
    [("key", "i8"), ("number", "i8"), ("deleted", "i1"), ("spare", "i1")]
)


def dedup_lines(
    documents: DataFrame, *, max_edits: int = MAX_EDITS, min_words: int = MIN_WORDS
) -> DataFrame:
    """Return all ``documents`` (doc_id, text) with duplicate lines dropped from ``text`` and listed in ``removed``.

    The entries of ``removed`` come from :func:`find_duplicate_lines`. Other columns, such as a stored length, are not
    updated.
    """
    duplicates = find_duplicate_lines(
        documents, max_edits=max_edits, min_words=min_words
    )
    removal = F.struct("line", "source_doc_id", "source_line", "distance")
    df = documents.select(*passthrough_columns(documents), "doc_id", "text")
    df = df.join(_collect_by_document(duplicates, removal, "removed"), "doc_id", "left")

    def drop_duplicate_lines(lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), F.col("removed.line")
        )
        return F.array_join(
            F.transform(retained_indices, lambda index: lines[index]), "\n"
        )

    text = F.when(F.isnull("removed"), F.col("text")).otherwise(
        F.transform(_lines("text"), drop_duplicate_lines)[0]
    )
    removed = F.coalesce("removed", F.array().cast(f"array<{_REMOVAL_SCHEMA}>"))
    return restore_columns(
        df.withColumns({"text": text, "removed": removed}), documents, "text", "removed"
    )


def find_duplicate_lines(
    documents: DataFrame, *, max_edits: int = MAX_EDITS, min_words: int = MIN_WORDS
) -> DataFrame:
    """Return one row per duplicate line: doc_id, zero-based ``line``, its earliest match and their edit distance.

    Two edits are practical at any line length. Each extra edit multiplies a line's variant count by roughly its length.
    """
    if not 0 <= max_edits < min_words:
        raise ValueError(
            "Lines that are compared approximately need more words than there are edits"
        )
    texts = documents.select(F.col("doc_id").cast("bigint"), "text").where(
        F.isnotnull("doc_id")
    )
    encoded = texts.select("doc_id", utf8("text").alias("text")).sortWithinPartitions(
        "doc_id"
    )
    candidates = find_duplicate_key_records(
        encoded,
        lambda batch: _batch_segment_keys(batch, max_edits, min_words),
        _KEYED_LINE_DTYPE,
    )
    lines = materialize(_fetch_lines(texts, candidates), "shared-lines")
    distinct_lines = materialize(
        lines.groupBy("words").agg(F.min("place").alias("first")), "distinct-lines"
    )
    sources = distinct_lines.join(
        _find_earliest_near_duplicates(distinct_lines, max_edits, min_words),
        "first",
        "left",
    ).select(
        _content_hash(),
        F.coalesce("source", "first").alias("source"),
        F.zeroifnull("distance").alias("distance"),
    )
    duplicates = (
        lines.select("place", _content_hash())
        .join(sources, "content")
        .where(F.col("source") < F.col("place"))
    )
    return duplicates.select(
        "place.*",
        F.col("source.doc_id").alias("source_doc_id"),
        F.col("source.line").alias("source_line"),
        "distance",
    )


def generate_variants(
    words: Sequence[bytes], max_edits: int, branch_points: Sequence[int] | None = None
) -> set[tuple[int, int, int]]:
    """Return (hash, deletion count excluding wildcards, remaining edit budget) for each variant of a line.

    ``branch_points`` are the word indices at which other lines diverge from this one, negative when compared from the
    end. Defaults to all indices.
    """
    _, *columns = _generate_batch_variants(
        [words],
        max_edits,
        [range(-len(words), len(words)) if branch_points is None else branch_points],
    )
    return set(zip(*(column.tolist() for column in columns)))


def edit_distance(left: Sequence[bytes], right: Sequence[bytes], limit: int) -> int:
    """Return the edit distance between two sequences, or ``limit + 1`` if it exceeds the limit."""
    prefix_len = next((i for i, (a, b) in enumerate(zip(left, right)) if a != b), None)
    if prefix_len is None:
        return min(abs(len(left) - len(right)), limit + 1)
    if limit == 0:
        return 1
    steps = ((1, 1), (1, 0), (0, 1))
    return 1 + min(
        edit_distance(left[prefix_len + a :], right[prefix_len + b :], limit - 1)
        for a, b in steps
    )


def _generate_batch_variants(
    lines: Iterable[Sequence[bytes]],
    max_edits: int,
    branch_points: Iterable[Sequence[int]],
) -> list[np.ndarray]:
    """Return the :func:`generate_variants` output for a batch of lines as columns, preceded by a line index column.

    A variant's hash is the sum of its (word, position) hashes, so any range hashes to a difference of prefix sums.
    """
    hashes, by_edit_count = [], [([], []) for _ in range(max_edits + 1)]
    for line_id, (words, line_branch_points) in enumerate(zip(lines, branch_points)):
        hashes.append(np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)))
        for positions in _candidate_edit_positions(
            len(words), max_edits, line_branch_points
        ):
            line_ids, edit_positions = by_edit_count[len(positions)]
            line_ids.append(line_id)
            edit_positions += positions
    offsets, hashes = np.cumsum([0, *map(len, hashes)]), np.concatenate(hashes)
    word_positions = np.arange(len(hashes)) - np.repeat(offsets[:-1], np.diff(offsets))
    prefix_sums = [
        np.append(np.uint64(0), _placed(hashes, word_positions - n_deleted).cumsum())
        for n_deleted in range(max_edits + 1)
    ]

    results = []
    for n_edits, (line_ids, edit_positions) in enumerate(by_edit_count):
        line_ids, edit_positions = np.array(line_ids, int), np.array(
            edit_positions, int
        ).reshape(len(line_ids), n_edits)
        line_start = offsets[line_ids]
        line_end = offsets[line_ids + 1]
        for wildcard_mask in product((False, True), repeat=n_edits):
            variant_hashes, start, n_deleted = (
                np.zeros(len(line_ids), np.uint64),
                line_start,
                0,
            )
            for position, is_wildcard in zip(edit_positions.T, wildcard_mask):
                variant_hashes += (
                    prefix_sums[n_deleted][line_start + position]
                    - prefix_sums[n_deleted][start]
                )
                variant_hashes += (
                    _placed(_WILDCARD_HASH, position - n_deleted) if is_wildcard else 0
                )
                start, n_deleted = line_start + position + 1, n_deleted + (
                    not is_wildcard
                )
            variant_hashes += (
                prefix_sums[n_deleted][line_end] - prefix_sums[n_deleted][start]
            )
            counts = (
                np.full(len(line_ids), count, np.int8)
                for count in (n_deleted, max_edits - n_edits)
            )
            results.append((line_ids, variant_hashes.view(np.int64), *counts))
    return [np.concatenate(column) for column in zip(*results)]


def _placed(hashes: np.ndarray | np.uint64, positions: np.ndarray) -> np.ndarray:
    """Mix each word hash with its position using SplitMix64 (Steele et al. 2014)."""
    mixed = hashes + positions.astype(np.uint64) * 0x9E3779B97F4A7C15
    mixed = (mixed ^ mixed >> 30) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ mixed >> 27) * 0x94D049BB133111EB
    return mixed ^ mixed >> 31


def _candidate_edit_positions(
    n_words: int, max_edits: int, branch_points: Sequence[int]
) -> set[tuple[int, ...]]:
    """Return the combinations of word positions that a match can edit.

    A run of inserted words starts at a branch point, but need not end at one.
    """
    first_edits = [i for i in branch_points if 0 <= i < n_words]
    last_edits = [n_words + i for i in branch_points if -n_words <= i < 0]
    pairs = [
        (first, last)
        for first in first_edits
        for last in [first + 1, *last_edits]
        if first < last < n_words
    ]
    outer_edits = [
        positions
        for positions in [(), *zip(first_edits + last_edits), *pairs]
        if len(positions) <= max_edits
    ]
    if max_edits <= 2:
        return set(outer_edits)
    inner_edits = chain(
        [()],
        *(combinations(range(n_words), count) for count in range(1, max_edits - 1)),
    )
    return {
        tuple(sorted({*outer, *inner}))
        for outer, inner in product(outer_edits, inner_edits)
    }


def _lines(text_col: str) -> Column:
    """Split text into lines, wrapped in a single-element array so that a lambda over it evaluates the split once."""
    return F.array(F.split(text_col, "\n"))


def _content_hash() -> Column:
    return fingerprint("words").alias("content")


def _collect_by_document(df: DataFrame, entries: Column, output_col: str) -> DataFrame:
    """Collect sorted, distinct entries per document, with a shuffle hash join hint to avoid sorting the texts."""
    collected = df.groupBy("doc_id").agg(
        F.sort_array(F.collect_set(entries)).alias(output_col)
    )
    return materialize(collected, f"{output_col}-lines").hint("shuffle_hash")


def _fetch_lines(texts: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the ``place`` and whitespace-normalized ``words`` of each line in ``locations`` (doc_id, line)."""

    def select_lines(lines: Column) -> Column:
        return F.transform(
            "wanted",
            lambda index: F.struct(
                index.alias("line"), F.get(lines, index).alias("content")
            ),
        )

    joined = texts.join(
        _collect_by_document(locations, F.col("line"), "wanted"), "doc_id"
    )
    is_normalized = all_of(
        ~F.col("content").contains(space) for space in ("  ", *"\t\v\f\r")
    )
    words = F.trim(
        F.when(is_normalized, F.col("content")).otherwise(
            F.regexp_replace("content", _WHITESPACE_PATTERN, " ")
        )
    )
    lines = joined.select(
        "doc_id", F.inline(F.transform(_lines("text"), select_lines)[0])
    )
    return lines.select(F.struct("doc_id", "line").alias("place"), words.alias("words"))


def _hash_words(content: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes and the word offset of each line. The final offset is the total word count.

    Only a word's length and its first and last eight bytes are hashed. Collisions only produce extra candidates.
    """
    padded = b" " + content + b"\n" + b" " * 8
    byte_values = np.frombuffer(padded, np.uint8)
    byte_windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
    is_space = (byte_values == 0x20) | (byte_values >= 0x09) & (byte_values <= 0x0D)
    starts, stops = (np.flatnonzero(np.diff(is_space)) + 1).reshape(-1, 2).T.copy()
    lengths = stops - starts
    hashes = byte_windows[starts] << np.maximum(64 - 8 * lengths, 0).view(np.uint64)
    long_words = np.flatnonzero(lengths > 8)
    hashes[long_words] += _placed(
        byte_windows[stops[long_words] - 8], lengths[long_words]
    )
    return _placed(hashes, lengths), np.append(
        0, np.searchsorted(starts, np.flatnonzero(byte_values == 0x0A))
    )


def _batch_segment_keys(
    batch: pa.RecordBatch, max_edits: int, min_words: int
) -> np.ndarray:
    """Return the segment keys of every line in a batch of documents."""
    results = []
    for batch_slice in slice_bounds(batch["text"], _SLICE_BYTES):
        texts = batch["text"][batch_slice].to_pylist()
        line_counts = np.array([text.count(b"\n") + 1 for text in texts])
        line_ids, keys = _pieces(b"\n".join(texts), max_edits, min_words)
        locations = batch["doc_id"][batch_slice].to_numpy().repeat(
            line_counts
        ), concatenated_ranges(np.zeros_like(line_counts), line_counts)
        results.append((keys, *(column[line_ids] for column in locations)))
    return np.asarray(
        np.rec.fromarrays(
            [np.concatenate(column) for column in zip(*results)], _KEYED_LINE_DTYPE
        )
    )


def _segment_keys(words: list[bytes], max_edits: int, min_words: int) -> list[int]:
    """Return the segment keys of a single line. See :func:`_pieces`."""
    return _pieces(b" ".join(words), max_edits, min_words)[1].tolist()


def _pieces(
    content: bytes, max_edits: int, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the line index and key of each segment, for every valid shift and length of the shorter matching line.

    The first unedited segment shifts by at most the number of segments before it, and relative to the end of the line
    by at most the number of segments after it (Li et al. 2011).
    """
    hashes, offsets = _hash_words(content)
    word_counts = np.diff(offsets)
    n_segments = max_edits + 1
    short_lines = np.flatnonzero((0 < word_counts) & (word_counts < min_words))
    segments = [
        (
            short_lines,
            offsets[short_lines],
            offsets[short_lines + 1],
            np.zeros_like(short_lines),
        )
    ]
    for length_diff in range(n_segments):
        line_ids = np.flatnonzero(word_counts - length_diff >= min_words)
        line_start = offsets[line_ids]
        length = word_counts[line_ids] - length_diff
        for segment in range(n_segments):
            start = line_start + length * segment // n_segments
            stop = line_start + length * (segment + 1) // n_segments
            n_remaining = max_edits - segment
            for shift in range(
                max(-segment, length_diff - n_remaining),
                min(segment, length_diff + n_remaining) + 1,
            ):
                segments.append(
                    (
                        line_ids,
                        start + shift,
                        stop + shift,
                        length * n_segments + segment,
                    )
                )
    line_ids, start, stop, label = map(np.concatenate, zip(*segments))
    # The words of a segment are weighted 1, 3, 5 and so on.
    weights = 2 * np.arange(len(hashes), dtype=np.uint64) + 1
    prefix_sums, weighted_sums = (
        np.append(np.uint64(0), terms.cumsum()) for terms in (hashes, hashes * weights)
    )
    segment_sums = (
        weighted_sums[stop]
        - weighted_sums[start]
        - 2 * start.view(np.uint64) * (prefix_sums[stop] - prefix_sums[start])
    )
    return line_ids, _placed(segment_sums, label).view(np.int64)


def _batch_class_keys(batch: pa.RecordBatch, max_edits: int) -> np.ndarray:
    """Return the class keys of every line in a batch."""
    line_batches = (
        batch["words"][batch_slice].to_pylist()
        for batch_slice in slice_bounds(batch["words"], _SLICE_BYTES)
    )
    keys = np.concatenate(
        [_class_pair_hashes(b"\n".join(lines), max_edits) for lines in line_batches]
    )
    locations = (
        batch[name].to_numpy().repeat(keys.shape[1]) for name in ("doc_id", "line")
    )
    return np.asarray(np.rec.fromarrays([keys.ravel(), *locations], _KEYED_LINE_DTYPE))


def _class_keys(words: list[bytes], max_edits: int) -> list[int]:
    """Return the class keys of a single line. See :func:`_class_pair_hashes`."""
    return _class_pair_hashes(b" ".join(words), max_edits)[0].tolist()


def _class_pair_hashes(content: bytes, max_edits: int) -> np.ndarray:
    """Return one key per line and pair of word classes, derived from the sum of their word hashes.

    An edit affects at most two classes, so at least one pair is unchanged after ``max_edits`` edits.
    """
    hashes, offsets = _hash_words(content)
    n_lines = len(offsets) - 1
    n_classes = 2 * max_edits + 2
    sums = np.zeros(n_lines * n_classes, np.uint64)
    np.add.at(
        sums,
        np.arange(0, len(sums), n_classes).repeat(np.diff(offsets))
        + (hashes % n_classes).view(np.int64),
        hashes,
    )
    sums, (left, right) = sums.reshape(n_lines, n_classes), np.triu_indices(
        n_classes, 1
    )
    return _placed(sums[:, left] + sums[:, right], np.arange(len(left))).view(np.int64)


def _prefix_suffix_hashes(words: Sequence[bytes]) -> list[list[int]]:
    """Return the hashes of a line's word prefixes and of its word suffixes, shortest first."""
    return [
        list(
            accumulate(
                sequence,
                lambda acc, word: xxh3_64_intdigest(word, acc) >> 1,
                initial=seed,
            )
        )[1:]
        for seed, sequence in enumerate((words, words[::-1]))
    ]


def _common_prefix_length(left: bytes, right: bytes) -> int:
    """Count the words in the common prefix of two lines. Every word must be followed by a space."""
    size = min(len(left), len(right))
    difference = int.from_bytes(left[:size]) ^ int.from_bytes(right[:size])
    return left.count(b" ", 0, size - (difference.bit_length() + 7) // 8)


def _find_chunk_branch_points(batch: pa.RecordBatch, direction: int) -> pa.RecordBatch:
    """Find each line's branch points, ascending, against the lines ``before`` and ``after`` it in a sorted chunk.

    The common prefix length of two sorted lines is the minimum over the adjacent pairs between them. The first and
    last lines also get their prefix hashes in ``stems``.
    """

    def accumulate_branch_points(prefix_lengths: list[int]) -> list[list[int]]:
        return list(
            accumulate(
                prefix_lengths,
                lambda acc, length: [*acc[: bisect_left(acc, length)], length],
                initial=[],
            )
        )

    lines = batch["words"].to_pylist()
    prefix_lengths = [_common_prefix_length(*pair) for pair in pairwise(lines)]
    prefix_hashes = [None] * len(lines)
    for boundary in (0, -1):
        prefix_hashes[boundary] = _prefix_suffix_hashes(
            lines[boundary].split()[:: -1 if direction else 1]
        )[direction]
    return pa.record_batch(
        {
            "number": batch["number"],
            "way": np.full(len(lines), direction, np.int32),
            "stretch": pa.repeat(batch["number"][0], len(lines)),
            "before": pa.array(
                accumulate_branch_points(prefix_lengths), pa.list_(pa.int32())
            ),
            "after": pa.array(
                accumulate_branch_points(prefix_lengths[::-1])[::-1],
                pa.list_(pa.int32()),
            ),
            "stems": pa.array(prefix_hashes, pa.list_(pa.int64())),
        }
    )


def _find_boundary_branch_points(chunks: DataFrame) -> DataFrame:
    """Find the branch points of each chunk's first and last lines against the lines of all chunks."""
    branch_point = F.col("at") + 1
    prefixes = chunks.select("*", F.posexplode("stems").alias("at", "stem")).select(
        "way",
        "stretch",
        "stem",
        F.when(F.size("before") == 0, branch_point).alias("of_first"),
        F.when(F.size("after") == 0, branch_point).alias("of_last"),
        F.coalesce(F.get("stems", branch_point), F.lit(-1)).alias("longer"),
        (
            F.array_contains("before", branch_point)
            | F.array_contains("after", branch_point)
        ).alias("parts"),
    )
    is_branching = F.max("parts") | (F.min("longer") < F.max("longer"))
    branching_prefixes = (
        prefixes.groupBy("stem")
        .agg(is_branching.alias("parts"))
        .where("parts")
        .select("stem")
    )
    matched = prefixes.join(stage_lookup(branching_prefixes), "stem", "left_semi")
    return matched.groupBy("way", "stretch").agg(
        *(F.collect_set(name).alias(name) for name in ("of_first", "of_last"))
    )


def _with_branch_points(lines: DataFrame) -> DataFrame:
    """Add a ``forks`` column of branch points: both ends, and each word where another line leaves a shared prefix.

    Lines must be distinct and have a ``number``. Sorting makes lines with a common prefix adjacent, so any prefix that
    crosses a chunk boundary belongs to the chunk's first or last line. Only those two are compared across chunks.
    Suffixes are handled the same way on the reversed lines.
    """

    def build_sorted_chunks(direction: int) -> DataFrame:
        words = utf8(F.concat(F.reverse("words") if direction else "words", F.lit(" ")))
        sorted_lines = lines.select("number", words.alias("words")).orderBy("words")
        return sorted_lines.mapInArrow(
            lambda batches: (
                _find_chunk_branch_points(batch, direction) for batch in batches
            ),
            _CHUNK_SCHEMA,
        )

    def inherit_branch_points(boundary_col: str, side_col: str) -> Column:
        shared = F.filter(
            boundary_col, lambda point: point <= F.coalesce(F.get(side_col, 0), point)
        )
        return F.coalesce(shared, F.array().cast("array<int>"))

    chunks = materialize(
        build_sorted_chunks(0).union(build_sorted_chunks(1)), "sorted-lines"
    )
    joined = chunks.join(
        stage_lookup(_find_boundary_branch_points(chunks)), ["way", "stretch"], "left"
    )
    branch_points = F.concat(
        F.lit([0]),
        "before",
        "after",
        inherit_branch_points("of_first", "before"),
        inherit_branch_points("of_last", "after"),
    )
    for direction, name in enumerate(("from_start", "from_end")):
        direction_points = joined.where(F.col("way") == direction).select(
            "number", F.array_distinct(branch_points).alias(name)
        )
        lines = lines.join(direction_points, "number")
    all_branch_points = F.concat(
        "from_start", F.transform("from_end", lambda point: -1 - point)
    )
    return lines.withColumn("forks", all_branch_points).drop("from_start", "from_end")


def _find_candidate_lines(
    distinct_lines: DataFrame, max_edits: int, min_words: int
) -> DataFrame:
    """Return lines of at least ``min_words`` words that share a class key, with a ``number`` ordered by ``first``."""
    # Most of these lines shared a segment only with their exact duplicates, or with otherwise unrelated lines.
    long_lines = distinct_lines.where(
        F.size(F.split("words", " ", min_words)) == min_words
    )
    sorted_lines = long_lines.select(
        "first.*", utf8("words").alias("words")
    ).sortWithinPartitions("doc_id", "line")
    candidates = find_duplicate_key_records(
        sorted_lines,
        lambda batch: _batch_class_keys(batch, max_edits),
        _KEYED_LINE_DTYPE,
    )
    locations = candidates.select("doc_id", "line").distinct().orderBy("doc_id", "line")
    numbered = locations.select(
        F.struct("doc_id", "line").alias("first"),
        F.monotonically_increasing_id().alias("number"),
    )
    return materialize(
        long_lines.join(numbered.hint("shuffle_hash"), "first"), "similar-lines"
    )


def _find_earliest_near_duplicates(
    distinct_lines: DataFrame, max_edits: int, min_words: int
) -> DataFrame:
    """Return each near-duplicate line's ``first`` location, its earliest match (``source``) and their edit distance."""

    def build_variant_records(batch: pa.RecordBatch) -> np.ndarray:
        words = map(bytes.split, batch["words"].to_pylist())
        row_indices, keys, n_deleted, remaining_edits = _generate_batch_variants(
            words, max_edits, batch["forks"].to_pylist()
        )
        return np.asarray(
            np.rec.fromarrays(
                [
                    keys,
                    batch["number"].to_numpy()[row_indices],
                    n_deleted,
                    remaining_edits,
                ],
                _VARIANT_DTYPE,
            )
        )

    @F.arrow_udf("int")
    def edit_distance_udf(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = zip(left.to_pylist(), right.to_pylist())
        return pa.array(
            [edit_distance(a.split(" "), b.split(" "), max_edits) for a, b in pairs],
            pa.int32(),
        )

    lines = _find_candidate_lines(distinct_lines, max_edits, min_words)
    annotated_lines = _with_branch_points(lines).select(
        "number", utf8("words").alias("words"), "forks"
    )
    variant_records = find_duplicate_key_records(
        annotated_lines.sortWithinPartitions("number"),
        build_variant_records,
        _VARIANT_DTYPE,
    )

    # A line with n edits remaining matches the lines that produce the same variant with at most n deletions.
    earliest_by_budget = (
        F.min(F.when(F.col("deleted") <= budget, F.col("number")))
        for budget in range(max_edits + 1)
    )
    shared_variants = materialize(
        variant_records.withColumnRenamed("key", "variant"), "shared-variants"
    )
    groups = shared_variants.groupBy("variant").agg(
        F.array(*earliest_by_budget).alias("earliest"), F.max("spare").alias("spare")
    )
    source_number = F.get("earliest", F.col("spare").cast("int"))
    earliest = materialize(
        groups.where(source_number.isNotNull()).drop("spare"), "earliest-lines"
    )
    candidate_pairs = (
        shared_variants.join(earliest, "variant")
        .select("number", source_number.alias("source_number"))
        .where(F.col("source_number") < F.col("number"))
        .distinct()
    )
    sources = lines.select("number", "first", "words").toDF(
        "source_number", "source", "source_words"
    )
    scored_pairs = (
        candidate_pairs.join(lines, "number")
        .join(sources, "source_number")
        .withColumn("distance", edit_distance_udf("words", "source_words"))
    )
    earliest_match = F.min(
        F.when(F.col("distance") <= max_edits, F.struct("source", "distance"))
    )
    return (
        scored_pairs.groupBy("first")
        .agg(earliest_match.alias("best"))
        .select("first", "best.*")
    )
