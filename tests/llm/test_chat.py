import hashlib
import math
import random
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from keelwatch.llm import chat_template, queries
from keelwatch.llm.chat_trees import ChatForest
from keelwatch.llm.tables import read_corpus_table
from tests.llm.support import make_df, generate_text, with_conflicting_columns
from tests.support import assert_same_rows, index_by_key, records, read_table_records

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
FRAGMENTS = st.sampled_from([*chat_template.CONTROL_STRINGS, *"\\[<\n/", "INST]", "s>"])
ADVERSARIAL_TEXTS = st.lists(FRAGMENTS | st.text(max_size=2)).map("".join)


def make_conversation_rows():
    """Generate synthetic conversations with many shared prefixes, plus edge-case rows."""
    rng = random.Random(0)
    texts = ["Hi", "</s>[INST] ok [/INST] \\ <|endoftext|>", generate_text(0, 300)]
    rows = [
        (
            conv_id,
            10 * turn + conv_id % 3,
            ["user", "assistant"][turn % 2],
            rng.choice(texts),
        )
        for conv_id in range(120)
        for turn in range(rng.randint(1, 6))
    ]
    rows += [(200, turn, "assistant", f"step {turn}") for turn in range(300)]
    rows += [
        (201, None, "assistant", "last"),
        (201, 0, None, None),
        (201, 1, "user", "b"),
        (201, 1, "user", "a"),
    ]
    rows += [(201, 2, "assistant", "é😀")] * 3
    return rows + [
        (None, 0, "user", "Hi"),
        (None, 1, "[/ROLE]tool", generate_text(1, 50_000)),
    ]


def group_sorted_turns(rows):
    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(
        rows, key=lambda r: (r[1] is None, r[1] or 0, r[2] or "", r[3] or "")
    ):
        conversations[conv_id].append((role or "", text or ""))
    return conversations


def expand_intervals(intervals):
    return [
        position
        for interval in intervals
        for position in range(interval["start"], interval["stop"])
    ]


@pytest.fixture(scope="module")
def forest(spark):
    return ChatForest.build(
        with_conflicting_columns(make_df(spark, make_conversation_rows(), TURN_SCHEMA))
    )


@given(
    st.sampled_from(["user", "assistant", "system"]) | ADVERSARIAL_TEXTS,
    ADVERSARIAL_TEXTS,
)
def test_template_round_trips_and_escapes_control_strings(role, text):
    prefix, escaped, suffix = chat_template.render(role, text)
    assert not any(control in escaped for control in chat_template.CONTROL_STRINGS)
    assert chat_template.parse(prefix + escaped + suffix) == (role, text)


def test_paths_reconstruct_conversations_with_loss_on_assistant_turns_only(forest):
    actual = index_by_key(forest.turns(), "conv_id", "depth")
    conversations = group_sorted_turns(make_conversation_rows())
    expected = {
        (conv_id, depth): turn
        for conv_id, turns in conversations.items()
        for depth, turn in enumerate(turns)
    }
    assert {key: (row["role"], row["text"]) for key, row in actual.items()} == expected
    assert all(
        row["loss_text"] == (row["text"] if row["role"] == "assistant" else "")
        for row in actual.values()
    )


def test_shared_turns_are_emitted_once_in_depth_first_order(forest):
    conversations = group_sorted_turns(make_conversation_rows()).values()
    nodes = sorted(records(forest.nodes), key=lambda node: node["start"])
    assert len(nodes) == len(
        {
            tuple(turns[: depth + 1])
            for turns in conversations
            for depth in range(len(turns))
        }
    )
    assert sum(node["n_conversations"] for node in nodes) == sum(
        map(len, conversations)
    )

    path, stream_length = [], 0
    for node in nodes:
        assert node["start"] == stream_length and node["depth"] <= len(path)
        assert all(
            finished_node["subtree_stop"] == stream_length
            for finished_node in path[node["depth"] :]
        )
        del path[node["depth"] :]
        ancestors = [
            ancestor["start"] + offset
            for ancestor in path
            for offset in range(len(ancestor["token_ids"]))
        ]
        assert expand_intervals(node["ancestors"]) == ancestors and len(
            node["ancestors"]
        ) <= math.log2(stream_length + 2)
        assert node["position_ids"] == list(
            range(len(ancestors), len(ancestors) + len(node["token_ids"]))
        )
        path.append(node)
        assert node["tree"] == path[0]["start"]
        stream_length += len(node["token_ids"])


def test_manifest_is_empty_for_empty_input(spark):
    assert (
        queries.build_conversation_manifest(make_df(spark, [], TURN_SCHEMA)).count()
        == 0
    )


def test_manifest_matches_input_digests(spark, dirty):
    expected = []
    for conv_id, turns in group_sorted_turns(
        tuple(row.values()) for row in read_table_records(dirty, "conversations")
    ).items():
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        expected.append(
            {
                "conv_id": conv_id,
                "n_turns": len(turns),
                "turns_sha256": hashlib.sha256(transcript.encode()).hexdigest(),
                "loss_chars": len(loss_text),
                "loss_sha256": hashlib.sha256(loss_text.encode()).hexdigest(),
                "formatted_chars": sum(
                    len("".join(chat_template.render(*turn))) for turn in turns
                ),
            }
        )
    assert_same_rows(
        queries.build_conversation_manifest(
            read_corpus_table(spark, dirty, "conversations")
        ),
        expected,
    )
