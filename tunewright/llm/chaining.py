"""Align two texts by collinear chaining and extension of their seed matches."""

import math
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

# Stop extending an alignment after this many consecutive edits without an acceptable match.
MAX_EDITS = 12


class Anchor(NamedTuple):
    """A seed match starting at word offset ``place`` in a text, ``source_place`` in its source."""

    place: int
    source_place: int


class AlignedBlock(NamedTuple):
    """Aligned half-open word ranges in a text and its source, differing by ``edits`` edits."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int


class _PrefixMaxTree:
    """A Fenwick tree for prefix-maximum queries over (score, anchor index) pairs."""

    NOTHING = (-math.inf, -1)

    def __init__(self, size: int):
        self._best = [self.NOTHING] * (size + 1)

    def offer(self, rank: int, entry: tuple[float, int]) -> None:
        node = rank + 1
        while node < len(self._best) and entry > self._best[node]:
            self._best[node] = entry
            node += node & -node

    def below(self, rank: int) -> tuple[float, int]:
        best = self.NOTHING
        while rank:
            best = max(best, self._best[rank])
            rank &= rank - 1
        return best


def find_collinear_chains(
    anchors: Sequence[Anchor], reward: float, gap_cost: float
) -> list[list[Anchor]]:
    """Partition anchors sorted by ``place`` into collinear chains, highest score first.

    A chain scores ``reward`` per anchor, minus ``gap_cost`` for each word it advances in either
    text. The gap cost separates into one term per anchor, so finding an anchor's best predecessor
    is a prefix-maximum query and chaining takes O(n log n).
    """
    ranks = {pos: rank for rank, pos in enumerate(sorted({pos for _, pos in anchors}))}
    tree = _PrefixMaxTree(len(ranks))
    scores = []
    predecessors = []
    for index, (pos, source_pos) in enumerate(anchors):
        position_cost = gap_cost * (pos + source_pos)
        prefix_max, predecessor = tree.below(ranks[source_pos])
        scores.append(reward + max(prefix_max - position_cost, 0))
        predecessors.append(predecessor if prefix_max > position_cost else None)
        tree.offer(ranks[source_pos], (scores[-1] + position_cost, index))

    chains, unused = [], set(range(len(anchors)))
    for index in sorted(range(len(anchors)), key=scores.__getitem__, reverse=True):
        chain = []
        while index in unused:
            unused.remove(index)
            chain.append(anchors[index])
            index = predecessors[index]
        if chain:
            chains.append(chain[::-1])
    return chains


def align_chain(
    words: list[int],
    source: list[int],
    chain: Sequence[Anchor],
    identity: float,
    min_words: int,
) -> list[AlignedBlock]:
    """Extend a chain's anchors into aligned blocks.

    Returns an empty list unless the blocks together cover at least ``min_words`` words. Text
    inserted between two blocks belongs to neither.
    """
    blocks: dict[AlignedBlock, None] = {}
    extend = partial(_extend_alignment, words, source, identity=identity)
    aligned_end = 0
    for pos, source_pos in chain:
        if pos < aligned_end:
            continue
        left, source_left, left_edits = extend(pos - 1, source_pos - 1, step=-1)
        right, source_right, right_edits = extend(pos, source_pos, step=1)
        if left + right:
            source_range = (source_pos - source_left, source_pos + source_right)
            blocks[
                AlignedBlock(
                    pos - left, pos + right, *source_range, left_edits + right_edits
                )
            ] = None
        if left + right >= min_words:
            aligned_end = pos + right
    covered = max_end = 0
    for block in sorted(blocks):
        covered += max(block.end - max(block.start, max_end), 0)
        max_end = max(max_end, block.end)
    return list(blocks) if covered >= min_words else []


def _extend_alignment(
    one: list[int], other: list[int], at: int, other_at: int, step: int, identity: float
) -> tuple[int, int, int]:
    """Extend in direction ``step`` and return the aligned length in each text and the edit count.

    After a mismatch, a wavefront tracks the furthest offset on each diagonal as the edit count
    grows. The first segment to meet the ``identity`` threshold is accepted, and the wavefront
    restarts from its end.
    """
    limit = len(one) - at if step > 0 else at + 1
    other_limit = len(other) - other_at if step > 0 else other_at + 1

    def extend_exact_match(offset: int, k: int) -> int:
        stop = min(limit, other_limit - k)
        origin = other_at + step * k
        while (
            offset < stop and one[at + step * offset] == other[origin + step * offset]
        ):
            offset += 1
        return offset

    aligned_len = extend_exact_match(0, 0)
    diagonal = 0
    total_edits = 0
    wavefront, edits = {0: aligned_len}, 0
    while wavefront and edits < MAX_EDITS:
        edits += 1
        previous = wavefront
        wavefront = {}
        candidates = []
        for k in range(min(previous) - 1, max(previous) + 2):
            advanced = max(previous.get(k, -2), previous.get(k + 1, -2)) + 1
            offset = max(advanced, previous.get(k - 1, -1))
            if 0 <= offset < limit and offset + k < other_limit:
                wavefront[k] = end = extend_exact_match(offset, k)
                span = end - aligned_len + max(k - diagonal, 0)
                if end > offset and span - edits >= identity * span:
                    candidates.append((end, k))
        if candidates:
            (aligned_len, diagonal), total_edits = max(candidates), total_edits + edits
            wavefront, edits = {diagonal: aligned_len}, 0
    return aligned_len, aligned_len + diagonal, total_edits
