"""Sharded trie aggregation: a skeleton of nodes that may span shards, and a per-shard traversal for the rest.

A path is a sequence of steps, each a 16-byte turn identifier followed by a 4-byte turn length.
The first step instead holds the identifier of the path's parent node and that node's segment
index, where a segment spans ``stretch_turns`` turns.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

NAME_BYTES = 16
STEP_BYTES = NAME_BYTES + 4

# A shard emits the ids that terminate at a skeleton node in runs of this size.
_IDS_PER_RUN = 4096

# Node number of the virtual parent of the skeleton's roots.
_ROOT = -1


class TrieRow(NamedTuple):
    """A finalized node or, given a skeleton ``number``, a shard's partial aggregate or run of terminal ``ids``.

    A finalized child of a skeleton node references it by ``parent_number`` instead of ``parent_conv_id``.
    """

    conv_id: int
    depth: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    ends_sha256: str | None = None
    parent_conv_id: int | None = None
    parent_number: int | None = None
    number: int | None = None
    ids: str | None = None


@dataclass(slots=True)
class _Node:
    """Accumulator for a trie node. ``seam`` marks a segment boundary, where all paths continue in the next segment."""

    step: bytes
    number: int | None
    depth: int = 0
    length: int = 0
    seam: bool = False
    conv_id: int = 2**63 - 1
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    ends_sha256: str = hashlib.sha256().hexdigest()
    children: list[TrieRow] = field(default_factory=list)

    def add(
        self,
        conv_id: int,
        n_convs: int,
        n_children: int,
        n_leaves: int,
        saved_tokens: int,
    ) -> None:
        self.conv_id = min(self.conv_id, conv_id)
        self.n_convs += n_convs
        self.n_children += n_children
        self.n_leaves += n_leaves
        self.saved_tokens += saved_tokens

    def share(self) -> TrieRow:
        sums = (self.n_convs, self.n_children, self.n_leaves, self.saved_tokens)
        return TrieRow(self.conv_id, self.depth, *sums, number=self.number)

    def finish(self, parent: _Node) -> TrieRow:
        """Roll the node's totals up into ``parent`` and return its row. Call only after adding all members."""
        n_leaves = self.n_leaves if self.n_children or self.seam else 1
        saved_tokens = self.saved_tokens + (self.n_convs - 1) * self.length
        parent.add(self.conv_id, self.n_convs, 1, n_leaves, saved_tokens)
        ends_sha256 = None if self.seam else self.ends_sha256
        return TrieRow(
            self.conv_id,
            self.depth,
            self.n_convs,
            self.n_children,
            n_leaves,
            saved_tokens,
            ends_sha256,
        )


class Skeleton:
    """The trie of the shard ``boundaries``, the sorted (path, conv_id) pairs at which shards begin.

    A node's members are contiguous in that sort order. If they span two shards, the boundary between
    those shards is also a member. Every node outside the skeleton therefore has its entire subtree
    in one shard.
    """

    def __init__(self, boundaries: Sequence[tuple[bytes, int]], stretch_turns: int):
        self._splitters = boundaries
        self._stretch_turns = stretch_turns
        self._numbers: dict[tuple[int, bytes], int] = {}
        for path, _ in boundaries:
            number = _ROOT
            for step in _split_path(path):
                number = self._numbers.setdefault((number, step), len(self._numbers))

    @property
    def shards(self) -> int:
        """The number of shards."""
        return len(self._splitters) + 1

    def shard_of(self, path: bytes, conv_id: int) -> int:
        """Return the shard index of a path. Ties are broken by id so duplicate paths don't cause skew."""
        return bisect_right(self._splitters, (path, conv_id))

    def walk(self, shard: Iterable[tuple[bytes, int, int, int]]) -> Iterator[TrieRow]:
        """Yield trie rows for a sorted shard of (path, id, subtree leaves, subtree saved tokens) tuples.

        Memory holds the nodes along one path, plus children buffered until their parent's minimum id is known.
        """
        stack = [_Node(b"", _ROOT)]
        for path, members in groupby(shard, itemgetter(0)):
            steps, prefix_len = _split_path(path), 0
            while (
                prefix_len < min(len(steps), len(stack) - 1)
                and stack[prefix_len + 1].step == steps[prefix_len]
            ):
                prefix_len += 1
            yield from _close_nodes(stack, prefix_len + 1)
            for step in steps[prefix_len:]:
                stack.append(self._child(stack[-1], step))
            yield from _add_terminal_members(stack[-1], members)
        yield from _close_nodes(stack, 1)

    def finish(self, node_totals: dict[int, Sequence[int]]) -> list[TrieRow]:
        """Finalize the skeleton nodes from ``node_totals``, their partial aggregates merged across shards."""
        nodes = {_ROOT: _Node(b"", _ROOT)}
        for (parent, step), number in self._numbers.items():
            nodes[number] = self._child(nodes[parent], step)
            nodes[number].add(*node_totals[number])
        bottom_up_edges = [
            (parent, number) for (parent, _), number in reversed(self._numbers.items())
        ]
        rows = [
            nodes[number].finish(nodes[parent]) for parent, number in bottom_up_edges
        ]
        return [
            row._replace(
                number=number,
                parent_conv_id=None if parent == _ROOT else nodes[parent].conv_id,
            )
            for row, (parent, number) in zip(rows, bottom_up_edges)
        ]

    def _child(self, parent: _Node, step: bytes) -> _Node:
        number = self._numbers.get((parent.number, step))
        step_value = int.from_bytes(step[NAME_BYTES:])
        if parent.number == _ROOT:
            return _Node(step, number, depth=step_value * self._stretch_turns)
        return _Node(
            step,
            number,
            parent.depth + 1,
            step_value,
            seam=(parent.depth + 1) % self._stretch_turns == 0,
        )


def hash_id_runs(runs: Iterable[str]) -> str:
    """Return the SHA-256 of the comma-joined ``runs``, holding only one run in memory at a time."""
    digest = hashlib.sha256()
    for index, run in enumerate(runs):
        digest.update(f",{run}".encode() if index else run.encode())
    return digest.hexdigest()


def _split_path(path: bytes) -> list[bytes]:
    return [
        path[start : start + STEP_BYTES] for start in range(0, len(path), STEP_BYTES)
    ]


def _add_terminal_members(
    node: _Node, members: Iterable[tuple[bytes, int, int, int]]
) -> Iterator[TrieRow]:
    """Add the paths that terminate at ``node`` to its totals."""

    def iter_id_runs() -> Iterator[TrieRow]:
        for run in batched(members, _IDS_PER_RUN):
            _, ids, leaf_counts, saved_tokens = zip(*run)
            node.add(ids[0], len(ids), 0, sum(leaf_counts), sum(saved_tokens))
            if not node.seam:
                yield TrieRow(ids[0], number=node.number, ids=",".join(map(str, ids)))

    if node.number is None:
        node.ends_sha256 = hash_id_runs(run.ids for run in iter_id_runs())
    else:
        yield from iter_id_runs()


def _close_nodes(stack: list[_Node], keep_count: int) -> Iterator[TrieRow]:
    """Pop and close all but the first ``keep_count`` nodes of ``stack``; no later path visits the popped nodes."""
    while len(stack) > keep_count:
        node = stack.pop()
        parent = stack[-1]
        if node.number is not None:
            yield node.share()
            continue
        yield from (
            child._replace(parent_conv_id=node.conv_id) for child in node.children
        )
        if parent.number is None:
            parent.children.append(node.finish(parent))
        else:
            yield node.finish(parent)._replace(parent_number=parent.number)
