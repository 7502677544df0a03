"""Store a corpus as a single stream of token ids in Re-Pair compressed shards that support random access.

Documents are partitioned into *parts*: contiguous ranges whose names sort in document order. One task encodes each
part, buffering whole documents into a *shard* of about half a million ids and compressing it before starting the next.
A token folder holds two Parquet tables, so Spark's commit protocol handles task failures and any file system works:

- ``shards``: one row per shard with its position (part, offset), documents (doc_ids, doc_lengths) and grammar.
  The grammar's four arrays are serialized with :func:`keelwatch.llm.grammar.pack`.
- ``parts``: one row per part with its start offset in the stream. This table is written last.

Edge cases: null text is treated as empty and produces only the end id. Invalid UTF-8 is encoded as U+FFFD. Each row is
a separate document, so duplicates are preserved. Sort ties are broken by the text hash, and nulls sort first.
Long texts are not truncated, an empty table produces an empty stream, and extra columns are ignored.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keelwatch.functions.numeric import as_column
from keelwatch.llm import grammar
from keelwatch.llm.texts import slice_bounds, utf8
from keelwatch.llm.tokenizer import ByteLevelTokenizer, broadcast_tokenizer
from keelwatch.operators.staging import choose_join_hint

SHARD_TOKENS = 2**19
BY_ID, AS_STORED = ("doc_id",), ()

_ARRAYS = ("left", "right", "lengths", "sequence")
_SHARD_SCHEMA = """
    part string, offset bigint, n_tokens bigint, min_doc_id bigint, max_doc_id bigint,
    doc_ids array<bigint>, doc_lengths array<bigint>,
    n_terminals int, left binary, right binary, lengths binary, sequence binary
"""
_PART_SCHEMA = "part string, part_start bigint, part_tokens bigint"
# Shard rows are large, so check the row group size after every row. Dictionary encoding gives no benefit here.
_FILE_OPTIONS = {
    "parquet.block.size": 8 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
}
_ENCODE_BATCH_BYTES = 6 * 2**20


class TokenFolder:
    """Reader and writer for a token stream stored in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def write(
        self,
        documents: DataFrame,
        end_id: int,
        *,
        tokenizer_file: str | None = None,
        specials_as_text: bool = False,
        order_by: Sequence[str] = BY_ID,
        shard_tokens: int = SHARD_TOKENS,
    ) -> "TokenFolder":
        """Tokenize and write ``documents`` (doc_id, text), appending ``end_id`` to each.

        The folder must not already contain a stream. ``order_by=AS_STORED`` avoids a shuffle: rows read from a single
        table keep their write order, and computed rows keep their partition order.
        """
        get_tokenizer = broadcast_tokenizer(
            self.spark, tokenizer_file, specials_as_text=specials_as_text
        )
        schema = to_arrow_schema(StructType.fromDDL(_SHARD_SCHEMA))

        def compress_parts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, part_documents in groupby(
                _encode_documents(batches, get_tokenizer, end_id), itemgetter(0)
            ):
                offset = 0
                for shard in _group_into_shards(part_documents, shard_tokens):
                    row = _compress_shard(shard) | {"offset": offset}
                    offset += row["n_tokens"]
                    yield pa.RecordBatch.from_pylist([row], schema)

        partitioned, part_name = _partition_documents(documents, order_by)
        texts = partitioned.select(
            part_name.alias("part"),
            F.col("doc_id").cast("bigint"),
            utf8(F.make_valid_utf8("text")).alias("text"),
        )
        texts.mapInArrow(compress_parts, _SHARD_SCHEMA).write.options(
            **_FILE_OPTIONS
        ).parquet(f"{self.folder}/shards")

        # The unpartitioned window sees only one row per task or file split of the write above.
        sizes = (
            self.shards().groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
        )
        start = F.sum("part_tokens").over(Window.orderBy("part")) - F.col("part_tokens")
        sizes.select("part", start.alias("part_start"), "part_tokens").write.parquet(
            f"{self.folder}/parts"
        )
        return self

    def shards(self) -> DataFrame:
        """Read the ``shards`` table."""
        return self.spark.read.schema(_SHARD_SCHEMA).parquet(f"{self.folder}/shards")

    def documents(self) -> DataFrame:
        """Return one row per document with ``doc_id``, ``start`` (stream offset), ``n_tokens`` and ``ids``."""
        return self.summaries("ids array<bigint>", lambda ids: ids)

    def summaries(
        self, column_ddl: str, summarize: Callable[[np.ndarray], object]
    ) -> DataFrame:
        """Like :meth:`documents`, but replace ``ids`` with ``summarize(ids)``, named and typed by ``column_ddl``."""
        schema_ddl = f"doc_id bigint, start bigint, n_tokens bigint, {column_ddl}"
        schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

        def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard in _rows(batches):
                starts = np.cumsum(shard["doc_lengths"]) - shard["doc_lengths"]
                values = [
                    summarize(ids)
                    for ids in np.split(
                        grammar.expand(_unpack_grammar(shard)), starts[1:]
                    )
                ]
                yield pa.record_batch(
                    [
                        shard["doc_ids"],
                        shard["start"] + starts,
                        shard["doc_lengths"],
                        values,
                    ],
                    schema,
                )

        return self._placed(self.shards()).mapInArrow(decode, schema_ddl)

    def window(self, start: int, stop: int) -> DataFrame:
        """Return the token ids in the range ``[start, stop)`` as one row (start, ids) per overlapping shard.

        Only the parts that overlap the range are read, and only the grammar rules that overlap it are expanded.
        """
        schema_ddl = "start bigint, ids array<bigint>"
        schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

        def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard in _rows(batches):
                ids = grammar.expand(
                    _unpack_grammar(shard),
                    start - shard["start"],
                    stop - shard["start"],
                )
                yield pa.record_batch([[max(start, shard["start"])], [ids]], schema)

        def filter_overlapping(
            df: DataFrame, start_col: str, size_col: str
        ) -> DataFrame:
            return df.where(
                F.greatest(start_col, F.lit(start))
                < F.least(F.col(start_col) + F.col(size_col), F.lit(stop))
            )

        min_part, max_part = (
            filter_overlapping(self._parts(), "part_start", "part_tokens")
            .agg(F.min("part"), F.max("part"))
            .first()
        )
        shards = self._placed(
            self.shards().where(F.col("part").between(min_part, max_part))
        )
        return filter_overlapping(shards, "start", "n_tokens").mapInArrow(
            decode, schema_ddl
        )

    def _parts(self) -> DataFrame:
        return self.spark.read.schema(_PART_SCHEMA).parquet(f"{self.folder}/parts")

    def _placed(self, shards: DataFrame) -> DataFrame:
        parts = self._parts()
        joined = shards.join(parts.hint(choose_join_hint(parts)), "part")
        return joined.withColumn("start", F.col("part_start") + F.col("offset"))


def _partition_documents(
    documents: DataFrame, order_by: Sequence[str]
) -> tuple[DataFrame, Column]:
    """Return the documents with each part's rows contiguous and ordered, plus an expression for the part name."""
    partition_id = F.format_string("%010d", F.spark_partition_id())
    if not order_by:
        # Spark assigns file splits to tasks by size, so write order must be recovered from file names and offsets.
        # Sort by name length first: a longer name has more digits in its file number and comes later.
        file_name = F.input_file_name()
        return documents, F.format_string(
            "%05d %s %020d %s",
            F.length(file_name),
            file_name,
            F.input_file_block_start(),
            partition_id,
        )
    sort_keys = [*map(as_column, order_by), F.xxhash64("text")]
    projected = documents.select(
        *map(as_column, dict.fromkeys([*order_by, "doc_id", "text"]))
    )
    return (
        projected.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys),
        partition_id,
    )


def _encode_documents(
    batches: Iterable[pa.RecordBatch],
    get_tokenizer: Callable[[], ByteLevelTokenizer],
    end_id: int,
) -> Iterator[tuple[int, int | None, np.ndarray]]:
    """Yield (part, doc_id, token ids) for each document, with ``end_id`` appended to the token ids."""
    for batch in batches:
        for bounds in slice_bounds(batch["text"], _ENCODE_BATCH_BYTES):
            rows = batch[bounds]
            ids, offsets = get_tokenizer().encode(rows["text"])
            doc_tokens = np.split(
                np.insert(ids, offsets[1:], end_id),
                offsets[1:-1] + np.arange(1, len(rows)),
            )
            yield from zip(
                rows["part"].to_pylist(), rows["doc_id"].to_pylist(), doc_tokens
            )


def _group_into_shards(
    documents: Iterable[tuple], shard_tokens: int
) -> Iterator[list[tuple]]:
    shard, n_tokens = [], 0
    for document in documents:
        shard.append(document)
        n_tokens += len(document[-1])
        if n_tokens >= shard_tokens:
            yield shard
            shard, n_tokens = [], 0
    if shard:
        yield shard


def _compress_shard(shard: list[tuple]) -> dict:
    parts, doc_ids, doc_tokens = zip(*shard)
    lengths = [len(tokens) for tokens in doc_tokens]
    non_null_ids = [doc_id for doc_id in doc_ids if doc_id is not None]
    compressed = grammar.compress(np.concatenate(doc_tokens))
    return {
        "part": parts[0],
        "n_tokens": sum(lengths),
        "min_doc_id": min(non_null_ids, default=None),
        "max_doc_id": max(non_null_ids, default=None),
        "doc_ids": doc_ids,
        "doc_lengths": lengths,
        "n_terminals": compressed.n_terminals,
    } | {name: grammar.pack(getattr(compressed, name)) for name in _ARRAYS}


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(index, 1).to_pylist()[0]
        for batch in batches
        for index in range(len(batch))
    )


def _unpack_grammar(shard: dict) -> grammar.Grammar:
    return grammar.Grammar(
        shard["n_terminals"], *(grammar.unpack(shard[name]) for name in _ARRAYS)
    )
