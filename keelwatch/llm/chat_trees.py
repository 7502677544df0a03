"""Merge conversations into token prefix trees so that training processes shared leading turns only once.

Conversations that begin with the same turns share those *nodes*. All trees are laid out depth first in one token
stream. A token keeps the position ID it has in each of its conversations, and attends to its ancestors and, causally,
to its own node. Siblings are ordered by descending subtree size. A path from the root therefore has at most
log2(tokens) jumps in the stream, so a node's ancestors form only a few intervals regardless of tree depth or width.

No tree is built in memory. A node is identified by the cumulative hash of its prefix, and its offset is derived from
range-partitioned sums over conversations and siblings. This scales even if the whole corpus shares one system prompt.

Edge cases: a null text or role is treated as empty. Turns are ordered by turn number, nulls last, with ties broken by
role and text. Duplicate rows count as separate turns. Rows with a null conv_id form one conversation. Long texts are
not truncated, empty input gives an empty result, and extra columns are ignored.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelwatch.functions.randomness import fingerprint, random_sort_key
from keelwatch.llm import chat_template
from keelwatch.llm.tables import materialize
from keelwatch.llm.tokenizer import ByteLevelTokenizer, broadcast_tokenizer
from keelwatch.operators.ordering import (
    RANGE_PARTITION_ID,
    CumulativeAggregator,
    running,
    range_partition,
)
from keelwatch.operators.staging import join_group_summary, null_safe_join, stage

TARGET_ROLE = "assistant"

# Paths are joined to nodes on blocks of this many tokens, which turns a range join into an equi-join.
_BLOCK_SIZE = 512


@dataclass(frozen=True)
class ChatForest:
    """Tokenized conversations as prefix trees. All intervals are half-open (start, stop) ranges of the token stream.

    ``nodes`` has one row per distinct prefix, describing its last turn: the stream offsets of its tokens (``start``)
    and of its ``tree``, its zero-based ``depth``, ``n_conversations`` sharing it (the weight that makes the loss equal
    that of unmerged data), token_ids, position_ids, ``loss_mask`` (true on the text of assistant turns), the intervals
    of its ``ancestors``, and ``subtree_stop``, the exclusive end offset of all tokens that attend to it.

    ``paths`` has one row per conversation: conv_id and the ``intervals`` that contain its tokens.
    """

    nodes: DataFrame
    paths: DataFrame

    @classmethod
    def build(
        cls, conversations: DataFrame, tokenizer_file: str | None = None
    ) -> "ChatForest":
        """Build a forest from ``conversations`` (conv_id, turn, role, text) and materialize it in the shared folder."""
        role, text = (
            F.make_valid_utf8(F.coalesce(name, F.lit(""))).alias(name)
            for name in ("role", "text")
        )
        turns = conversations.select("conv_id", "turn", role, text).withColumn(
            "content", fingerprint("role", "text")
        )
        tokens = _tokenize_turns(
            turns,
            broadcast_tokenizer(
                conversations.sparkSession, tokenizer_file, specials_as_text=True
            ),
        )
        turn_nodes = _assign_turn_nodes(
            _drop_text_columns(turns).join(
                tokens.select("content", "n_tokens"), "content"
            )
        )
        nodes = _with_sibling_offsets(_build_nodes(turn_nodes))
        paths = materialize(_build_conversation_paths(turn_nodes, nodes), "chat-paths")
        enriched_nodes = null_safe_join(nodes, paths, ["conv_id"]).join(
            tokens.drop("n_tokens"), "content"
        )
        path_intervals = paths.select("conv_id", _stream_intervals().alias("intervals"))
        return cls(
            materialize(_build_node_layout(enriched_nodes), "chat-nodes"),
            path_intervals,
        )

    def turns(self, tokenizer_file: str | None = None) -> DataFrame:
        """Decode each path back into turns: conv_id, depth, role, text, ``loss_text`` and ``formatted``."""
        get_tokenizer = broadcast_tokenizer(self.nodes.sparkSession, tokenizer_file)
        field_names = ["role", "text", "loss_text", "formatted"]

        @F.arrow_udf(f"struct<{', '.join(f'{name}: string' for name in field_names)}>")
        def decode_turns(token_ids: pa.Array, loss_masks: pa.Array) -> pa.Array:
            rows = []
            for ids, mask in zip(token_ids, loss_masks):
                formatted = get_tokenizer().decode(ids.values.to_numpy().tolist())
                loss_text = get_tokenizer().decode(
                    ids.values.filter(mask.values).to_numpy().tolist()
                )
                rows.append(
                    (
                        *chat_template.parse(formatted),
                        chat_template.unescape(loss_text),
                        formatted,
                    )
                )
            return pa.array(rows, pa.struct(dict.fromkeys(field_names, pa.string())))

        def to_block_id(position: Column) -> Column:
            return F.floor(position / _BLOCK_SIZE)

        start, span = F.col("start"), F.col("span")
        nodes = self.nodes.select(
            to_block_id(start).alias("block"),
            start,
            "depth",
            decode_turns("token_ids", "loss_mask").alias("turn"),
        )
        spans = self.paths.select("conv_id", F.explode("intervals").alias("span"))
        blocks = spans.withColumn(
            "block",
            F.explode(F.sequence(to_block_id(span.start), to_block_id(span.stop - 1))),
        )
        path_nodes = blocks.join(nodes, "block").where(
            (span.start <= start) & (start < span.stop)
        )
        return path_nodes.select("conv_id", "depth", "turn.*")


def _tokenize_turns(
    turns: DataFrame, get_tokenizer: Callable[[], ByteLevelTokenizer]
) -> DataFrame:
    """Return token_ids, loss_mask and n_tokens per distinct ``content``. No token crosses a delimiter/text boundary."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            roles = batch["role"].to_pylist()
            parts = [
                part
                for turn in zip(roles, batch["text"].to_pylist())
                for part in chat_template.render(*turn)
            ]
            ids, offsets = get_tokenizer().encode(pa.array(parts, pa.string()))
            is_target = np.array(
                [(False, role == TARGET_ROLE, False) for role in roles], bool
            )
            loss_mask, turn_offsets = np.repeat(
                is_target.ravel(), np.diff(offsets)
            ), offsets[::3].astype(np.int32)
            list_arrays = (
                pa.ListArray.from_arrays(turn_offsets, values)
                for values in (ids, loss_mask)
            )
            yield pa.record_batch(
                [batch["content"], *list_arrays],
                names=["content", "token_ids", "loss_mask"],
            )

    schema = "content struct<high: bigint, low: bigint>, token_ids array<int>, loss_mask array<boolean>"
    encoded = (
        turns.select("content", "role", "text")
        .distinct()
        .mapInArrow(encode_batches, schema)
    )
    return materialize(
        encoded.withColumn("n_tokens", F.size("token_ids").cast("bigint")),
        "chat-tokens",
    )


def _drop_text_columns(turns: DataFrame) -> DataFrame:
    """Drop role and text to keep rows narrow, retaining them in ``tie`` only where needed as a sort tiebreaker."""
    turn_keys = ["conv_id", "turn"]
    duplicate_keys = turns.groupBy(*turn_keys).count().where("count > 1")
    tiebreaker = F.when(F.isnotnull("count"), F.array("role", "text"))
    return join_group_summary(turns, duplicate_keys, turn_keys, "left").select(
        *turn_keys, "content", tiebreaker.alias("tie")
    )


def _assign_turn_nodes(turns: DataFrame) -> DataFrame:
    """Assign each turn its depth, node, parent, token offset (``before``) and conversation token count (``in_all``)."""
    # Group duplicate rows for the cumulative sums, since no sort order can distinguish them.
    distinct_turns = turns.groupBy(
        "conv_id", "turn", "tie", "content", "n_tokens"
    ).count()
    sort_keys = [F.asc_nulls_last("turn"), "tie"]
    n_copies = F.col("count")
    n_tokens = F.col("n_tokens")
    group_tokens = n_copies * n_tokens
    aggregator = CumulativeAggregator(
        ["conv_id"],
        sort_keys,
        sums={"turns": n_copies, "tokens": group_tokens},
        totals={"in_all": group_tokens},
    )
    cumulative_counts = running(
        range_partition(distinct_turns, "conv_id", *sort_keys), aggregator
    )
    reverse_index = F.col("back")
    position_columns = [
        (F.col("turns") - reverse_index).alias("depth"),
        (F.col("tokens") - reverse_index * n_tokens).alias("before"),
    ]
    indexed_turns = cumulative_counts.withColumn(
        "back", F.explode(F.sequence(F.lit(1), n_copies))
    )
    indexed_turns = stage(
        indexed_turns.select(
            RANGE_PARTITION_ID,
            "conv_id",
            "content",
            "n_tokens",
            "in_all",
            *position_columns,
        )
    )

    # Identify each prefix by two cumulative sums of 64-bit hashes of each turn's (depth, content).
    turn_hashes = {
        name: random_sort_key(seed, "depth", "content").cast("decimal(20)")
        for seed, name in enumerate(["high", "low"])
    }
    prefix_hashes = running(
        indexed_turns, CumulativeAggregator(["conv_id"], ["depth"], sums=turn_hashes)
    )
    node_id = fingerprint(*(F.col(name).cast("string") for name in turn_hashes))
    parent_id = fingerprint(
        *(
            (F.col(name) - turn_hash).cast("string")
            for name, turn_hash in turn_hashes.items()
        )
    )
    return materialize(
        prefix_hashes.withColumns({"node": node_id, "parent": parent_id}).drop(
            RANGE_PARTITION_ID, *turn_hashes
        ),
        "chat-steps",
    )


def _build_nodes(turn_nodes: DataFrame) -> DataFrame:
    """Return the distinct nodes, each with its ``subtree`` token count and its owner's conv_id.

    A node's owner is the conversation with the smallest conv_id among those sharing it. The owner also owns the rest of
    its path, so a subtree's size is the sum of the tokens its conversations own at or below its root.
    """
    owner = F.min(F.struct("conv_id"))["conv_id"].alias("conv_id")
    owned_token_counts = (
        turn_nodes.groupBy("node", "n_tokens")
        .agg(owner)
        .groupBy("conv_id")
        .agg(F.sum("n_tokens").alias("owned"))
    )
    owned_in_subtree = F.least(F.zeroifnull("owned"), F.col("in_all") - F.col("before"))
    turn_nodes = null_safe_join(
        turn_nodes, stage(owned_token_counts), ["conv_id"], "left"
    )
    node_groups = turn_nodes.groupBy(
        "node", "parent", "content", "depth", "before", "n_tokens"
    )
    return node_groups.agg(
        owner,
        F.count("*").alias("n_conversations"),
        F.sum(owned_in_subtree).alias("subtree"),
    )


def _with_sibling_offsets(nodes: DataFrame) -> DataFrame:
    """Add ``skipped``, the total token count of all preceding sibling subtrees. Roots are treated as siblings."""
    sort_keys = [F.desc("subtree"), "conv_id"]
    aggregator = CumulativeAggregator(
        ["parent"], sort_keys, sums={"skipped": F.col("subtree")}, exclusive=True
    )
    offsets = running(
        range_partition(nodes, "parent", *sort_keys), aggregator
    ).withColumn("skipped", F.zeroifnull("skipped"))
    return materialize(offsets.drop(RANGE_PARTITION_ID), "chat-offsets")


def _build_conversation_paths(turn_nodes: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each conversation's ``runs``: position ranges, each with the ``shift`` that maps it to stream offsets."""
    jumps = nodes.where((F.col("skipped") > 0) | (F.col("depth") == 0)).select(
        "node", "skipped"
    )
    sorted_jumps = F.sort_array(F.collect_list(F.struct("before", "skipped"))).alias(
        "jumps"
    )

    def build_run(jump: Column, index: Column) -> Column:
        shift = F.aggregate(
            F.slice("jumps.skipped", 1, index + 1),
            F.lit(0).cast("bigint"),
            lambda acc, x: acc + x,
        )
        stop = F.coalesce(F.get("jumps", index + 1).before, "in_all")
        return F.struct(
            jump.before.alias("start"), stop.alias("stop"), shift.alias("shift")
        )

    paths = (
        turn_nodes.join(jumps, "node").groupBy("conv_id", "in_all").agg(sorted_jumps)
    )
    return paths.select("conv_id", F.transform("jumps", build_run).alias("runs"))


def _stream_intervals(limit: Column | None = None) -> Column:
    """Convert ``runs`` to token stream intervals, optionally truncated at conversation position ``limit``."""
    runs = (
        F.col("runs")
        if limit is None
        else F.filter("runs", lambda run: run.start < limit)
    )

    def to_interval(run: Column) -> Column:
        stop = F.least(run.stop, F.lit(limit))
        return F.struct(
            (run.shift + run.start).alias("start"), (run.shift + stop).alias("stop")
        )

    return F.transform(runs, to_interval)


def _build_node_layout(nodes: DataFrame) -> DataFrame:
    """Compute the output columns for nodes already joined with their tokens and their owner's runs."""
    start_position = F.col("before")
    stream_offset = (
        start_position
        + F.element_at(
            F.filter("runs", lambda run: run.start <= start_position), -1
        ).shift
    )
    return nodes.select(
        F.col("runs")[0].shift.alias("tree"),
        stream_offset.alias("start"),
        "depth",
        "n_conversations",
        "token_ids",
        F.sequence(start_position, start_position + F.col("n_tokens") - 1).alias(
            "position_ids"
        ),
        "loss_mask",
        _stream_intervals(start_position).alias("ancestors"),
        (stream_offset + F.col("subtree")).alias("subtree_stop"),
    )
