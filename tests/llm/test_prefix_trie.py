"""All chat turns here are made up for the tests."""

import random
from collections import Counter

import pytest

from tallyhall.llm import prefix_trie as tries
from tallyhall.llm.prefix_trie import (
    encode_turns,
    build_prefix_trie,
    build_trie_from_steps,
)
from tests.llm.tries import build_reference_trie, turns_by_conversation

EDGE_CASE_TURNS = [
    (-7, None, None, None),
    (-7, None, "user", "no number"),
    (-7, -(2**63), "user", "lowest number"),
    (2**62, 0, "user", "😀 é" * 50_000),
    (2**62 + 1, 0, "user", "😀 é" * 50_000),
    (5000, 1, "user", "twice"),
    (5000, 1, "user", "twice"),
    (5001, 3, "user", "b"),
    (5001, 3, "user", "a"),
    (5001, 3, "assistant", "z"),
    (5002, 0, "assistant", "z"),
    (5002, 9, "user", "a"),
    (5003, 0, "ab", "c"),
    (5004, 0, "a", "bc"),
    (5005, 0, "", ""),
    (None, 0, "user", "in no conversation"),
]


def generate_branching_conversations(seed, num_conversations, max_turns):
    rng = random.Random(seed)
    return [
        (
            conv_id,
            2 * turn,
            ("user", "assistant")[turn % 2],
            rng.choices(["yes", "no", "maybe so"], [8, 2, 1])[0],
        )
        for conv_id in rng.sample(range(1000), num_conversations)
        for turn in range(rng.randint(1, max_turns))
    ]


def collect_nodes(trie):
    return sorted(map(tuple, trie.collect()))


@pytest.mark.parametrize("stretch_turns", [64, 3, 1])
def test_matches_reference_trie_for_any_chunk_size(table, stretch_turns):
    rows = generate_branching_conversations(stretch_turns, 300, 10) + EDGE_CASE_TURNS
    trie = build_prefix_trie(
        table(rows, "conversations", ["step", "place", "path", "depth"]),
        stretch_turns=stretch_turns,
    )
    assert collect_nodes(trie) == build_reference_trie(turns_by_conversation(rows))


def test_conversations_diverge_after_long_shared_prefix(table):
    lengths = {4: 300, 3: 256, 9: 300, 1: 128}
    rows = [
        (c, i, "user", f"{i}{'!' * (c == 9 and i == 270)}")
        for c, n in lengths.items()
        for i in range(n)
    ]
    assert collect_nodes(
        build_prefix_trie(table(rows, "conversations"))
    ) == build_reference_trie(turns_by_conversation(rows))


def test_heavily_duplicated_conversation_is_distributed_across_shards(
    table, monkeypatch
):
    rows = [
        (conv_id, 0, "user", "hello") for conv_id in range(1000, 61_000)
    ] + generate_branching_conversations(0, 50, 4)
    shard_sizes = Counter()
    build_skeleton = tries._skeleton

    def record_shard_sizes(paths, stretch_turns):
        skeleton = build_skeleton(paths, stretch_turns)
        shard_sizes.update(
            skeleton.shard_of(bytes(row.path), row.conv_id) for row in paths.collect()
        )
        return skeleton

    monkeypatch.setattr(tries, "_skeleton", record_shard_sizes)
    assert collect_nodes(
        build_prefix_trie(table(rows, "conversations"))
    ) == build_reference_trie(turns_by_conversation(rows))
    assert max(shard_sizes.values()) < 0.6 * shard_sizes.total()


def test_conversations_without_turns_end_at_the_root(spark, table):
    conv_ids = spark.createDataFrame([(8,), (3,)], "conv_id bigint")
    assert collect_nodes(
        build_trie_from_steps(encode_turns(table([], "conversations")), conv_ids)
    ) == build_reference_trie({3: (), 8: ()})


def test_empty_table_returns_no_nodes(table):
    assert collect_nodes(build_prefix_trie(table([], "conversations"))) == []
