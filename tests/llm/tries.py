"""Pure-Python reference implementation of the conversation prefix trie."""

import hashlib
from collections import defaultdict


def turns_by_conversation(rows) -> dict[int, tuple]:
    """Return each conversation's (role, text) pairs in turn order."""
    grouped_turns = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            grouped_turns[conv_id].append(
                (turn is not None, turn or 0, role or "", text or "")
            )
    return {
        conv_id: tuple(turn[2:] for turn in sorted(turns))
        for conv_id, turns in grouped_turns.items()
    }


def build_reference_trie(conversations: dict[int, tuple]) -> list[tuple]:
    """Compute the expected row for every trie node by brute force."""
    conv_ids = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            conv_ids[turns[:depth]].append(conv_id)
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])

    def get_subtree(node):
        return [
            node,
            *(subnode for child in children[node] for subnode in get_subtree(child)),
        ]

    rows = []
    for node, ids in conv_ids.items():
        terminal_ids = ",".join(
            str(conv_id) for conv_id in ids if conversations[conv_id] == node
        )
        num_leaves = sum(not children[subnode] for subnode in get_subtree(node))
        saved_chars = sum(
            (len(conv_ids[subnode]) - 1) * len(subnode[-1][1])
            for subnode in get_subtree(node)
            if subnode
        )
        parent_id = conv_ids[node[:-1]][0] if node else None
        digest = hashlib.sha256(terminal_ids.encode()).hexdigest()
        rows.append(
            (
                ids[0],
                len(node),
                parent_id,
                len(ids),
                len(children[node]),
                num_leaves,
                saved_chars,
                digest,
            )
        )
    return sorted(rows)
