"""Segmentation lattice with path sampling without replacement.

Adding Gumbel noise to each path's log probability and taking the top k yields a sample without
replacement (Kool et al., "Stochastic Beams and Where to Find Them", 2019). A* search finds the top
k without enumerating all paths: a prefix's priority is the maximum perturbed score in its subtree,
which can be sampled top-down (Maddison et al., "A* Sampling", 2014). One child of each prefix
inherits that maximum, so the search extends a popped prefix directly to the end of the text and
pushes the other children onto the frontier. Each step is vectorised across all texts in a batch.
"""

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tunewright.llm.pieces import PieceVocabulary
from tunewright.llm.ragged import Ragged, Units, lengths_to_offsets, ranges, splitmix64

# Pruning threshold. Gumbel noise from 53 random bits spans about 40 nats, so it cannot promote a
# prefix this much less likely than the one being expanded. Such prefixes never join the frontier.
HORIZON_NATS = 60.0
# Log probabilities are rounded to multiples of this, so sums are exact regardless of batching.
_SCORE_RESOLUTION = 2.0**-24
_BRANCH_DTYPE = np.dtype(
    [("text", "i4"), ("key", "f8"), ("parent", "i4"), ("at", "i4"), ("edge", "i4")]
)


class PathSample(NamedTuple):
    """The next sampled path for each text in the batch that still has unsampled paths.

    ``texts`` holds the indices of those texts. ``next_key`` is the highest perturbed score among
    each text's remaining paths.
    """

    texts: np.ndarray
    ids: Ragged
    log_prob: np.ndarray
    next_key: np.ndarray


class Lattice:
    """All segmentations of normalised texts into pieces, with probabilities raised to ``alpha``.

    Texts are split into units at boundaries that no piece can span. Each byte of a distinct unit is
    a node, whose outgoing edges are the pieces that start there, longest first.
    """

    def __init__(self, vocabulary: PieceVocabulary, texts: Ragged, alpha: float):
        units = Units.cut(texts, vocabulary.breaks(texts.values))
        distinct_units = Ragged.from_binary(units.distinct)
        self._bounds, self._units = texts.bounds, units
        self._node_at = ranges(
            distinct_units.bounds[units.codes], distinct_units.lengths[units.codes]
        )
        self._find_edges(vocabulary, distinct_units)
        self._weigh_edges(alpha * vocabulary.log_probs, distinct_units)

    def samples(self, seeds: np.ndarray, num_samples: int) -> Iterator[PathSample]:
        """Yield each text's top ``num_samples`` paths by perturbed score, determined by its seed."""
        counters = ranges(seeds, np.diff(self._bounds)).view(np.uint64)
        popped = np.zeros(len(seeds), _BRANCH_DTYPE)
        frontier = np.zeros(0, _BRANCH_DTYPE)
        paths = []
        popped["text"], popped["key"] = np.arange(len(seeds)), _sample_gumbel(
            seeds.view(np.uint64) - 1
        )
        while len(popped) and len(paths) < num_samples:
            texts, (path, prefix_ends) = popped["text"], self._complete(
                popped, paths, counters
            )
            positions = np.flatnonzero(path >= 0)
            edges = path.take(positions)
            cum_cost = np.append(0, np.cumsum(self._cost.take(edges)))
            path_start, suffix_start, path_end = np.searchsorted(
                positions, [self._bounds[texts], prefix_ends, self._bounds[texts + 1]]
            )

            num_steps = (
                np.minimum(
                    np.searchsorted(cum_cost, cum_cost[suffix_start] + HORIZON_NATS),
                    path_end,
                )
                - suffix_start
            )
            steps = ranges(suffix_start, num_steps)
            rows, alt_edges, scores = self._other_children(
                positions[steps], edges[steps], counters
            )
            steps = steps.take(rows)
            groups = np.repeat(np.arange(len(texts)), num_steps).take(rows)
            scores -= cum_cost.take(steps) - cum_cost[path_start].take(groups)
            # Keep only as many branches per text as there are pops left; the rest are unreachable.
            top_k = _top_k_per_group(
                groups, scores, len(texts), num_samples - len(paths)
            )
            # Truncate each child's score at its parent's, which the path just sampled inherited.
            keys = -np.logaddexp(-popped["key"][groups[top_k]], -scores[top_k])
            parents = np.full(len(top_k), len(paths))
            fields = [
                texts[groups[top_k]],
                keys,
                parents,
                positions[steps[top_k]],
                alt_edges[top_k],
            ]
            frontier = np.append(frontier, np.rec.fromarrays(fields, _BRANCH_DTYPE))

            best_indices = _top_k_per_group(
                frontier["text"], frontier["key"], len(seeds), 1
            )
            popped = frontier[best_indices]
            frontier = np.delete(frontier, best_indices)
            next_keys = np.full(len(seeds), -np.inf)
            next_keys[popped["text"]] = popped["key"]
            ids = Ragged(self._piece.take(edges), np.append(0, path_end))
            yield PathSample(
                texts, ids, cum_cost[path_start] - cum_cost[path_end], next_keys[texts]
            )
            paths.append(path)
            counters += np.uint64(1 << 44)

    def _find_edges(self, vocabulary: PieceVocabulary, units: Ragged) -> None:
        """Build the edge arrays by traversing the vocabulary trie from all nodes at once."""
        data = units.values
        nodes = np.arange(len(data))
        state = np.zeros(len(data), np.int32)
        remaining_bytes = (np.repeat(units.bounds[1:], units.lengths) - nodes).astype(
            np.int32
        )
        degree = np.zeros(len(data), np.int32)
        matches = []
        for depth in itertools.count():
            state = vocabulary.trie.take(state * 256 + data.take(nodes + depth)).astype(
                np.int32
            )
            piece_ids = vocabulary.piece_at.take(state)
            matched = np.flatnonzero(piece_ids >= 0)
            matches.append((nodes.take(matched), piece_ids.take(matched)))
            degree[matches[-1][0]] += 1
            active = np.flatnonzero(
                (state > 0) & (remaining_bytes.take(nodes) > depth + 1)
            )
            if not len(active):
                break
            nodes = nodes.take(active)
            state = state.take(active)
        unmatched = np.flatnonzero(degree == 0)
        matches.append((unmatched, vocabulary.fallback_ids[data[unmatched]]))

        self._degree = np.maximum(degree, 1)
        self._first = lengths_to_offsets(self._degree)
        self._piece, cursor = (
            np.empty(self._first[-1], vocabulary.dtype),
            self._first.copy(),
        )
        for nodes, piece_ids in reversed(matches):
            self._piece[cursor[nodes]] = piece_ids
            cursor[nodes] += 1
        self._width = vocabulary.widths.take(self._piece)
        self._width[self._first[unmatched]] = vocabulary.fallback_widths[
            data[unmatched]
        ]
        self._continues = self._width < np.repeat(remaining_bytes, self._degree)

    def _weigh_edges(self, scores: np.ndarray, units: Ragged) -> None:
        """Compute each edge's probability given its source node, using the backward algorithm."""
        log_sums = np.zeros(len(units.values) + 1)
        cost = np.empty(len(self._piece))
        nodes = units.bounds[1:] - 1
        starts = units.bounds[:-1]
        while len(nodes):
            degree = self._degree.take(nodes)
            edges = ranges(self._first.take(nodes), degree)
            suffix_log_sums = log_sums.take(
                np.repeat(nodes, degree) + self._width.take(edges)
            )
            weights = scores.take(
                self._piece.take(edges)
            ) + suffix_log_sums * self._continues.take(edges)
            log_sums[nodes] = totals = np.logaddexp.reduceat(
                weights, lengths_to_offsets(degree)[:-1]
            )
            cost[edges] = np.repeat(totals, degree) - weights
            nodes, starts = nodes[nodes > starts] - 1, starts[nodes > starts]
        self._cost, self._chance = np.round(
            cost / _SCORE_RESOLUTION
        ) * _SCORE_RESOLUTION, np.exp(-cost)
        self._chance[self._first[1:] - 1] = np.inf

    def _complete(
        self, popped: np.ndarray, paths: list[np.ndarray], counters: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extend the popped prefixes to full paths, stored as the edge taken at each byte or -1.

        Also returns the prefix end offsets. Units are independent, so all are sampled at once.
        """
        path = np.full(len(self._node_at), -1, np.int32)
        prefix_ends = starts = self._bounds[popped["text"]]
        mid_unit_positions = starts[:0]
        if paths:
            for parent, parent_path in enumerate(paths):
                prefix_positions = ranges(
                    starts, (popped["at"] - starts) * (popped["parent"] == parent)
                )
                path[prefix_positions] = parent_path[prefix_positions]
            path[popped["at"]] = popped["edge"]
            prefix_ends = popped["at"] + self._width[popped["edge"]]
            mid_unit_positions = prefix_ends[self._continues[popped["edge"]]]
        next_unit = np.searchsorted(self._units.starts, prefix_ends)
        remaining_units = ranges(
            next_unit, self._units.text_bounds[popped["text"] + 1] - next_unit
        )
        positions = np.append(
            mid_unit_positions, self._units.starts.take(remaining_units)
        )
        while len(positions):
            path[positions] = edges = self._draw(
                self._node_at.take(positions), counters.take(positions)
            )
            positions = (positions + self._width.take(edges)).compress(
                self._continues.take(edges)
            )
        return path, prefix_ends

    def _draw(self, nodes: np.ndarray, counters: np.ndarray) -> np.ndarray:
        """Sample, for each node, the outgoing edge that inherits its perturbed score."""
        edges = self._first.take(nodes)
        residual = _sample_uniform(counters)
        active = np.arange(len(nodes))
        while len(active):
            residual -= self._chance.take(edges.take(active))
            pending = np.flatnonzero(residual >= 0)
            active = active.take(pending)
            residual = residual.take(pending)
            edges[active] += 1
        return edges

    def _other_children(
        self, positions: np.ndarray, chosen_edges: np.ndarray, counters: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each unchosen edge's index into ``positions``, id and perturbed log probability."""
        nodes = self._node_at.take(positions)
        degree = self._degree.take(nodes)
        rows = np.repeat(np.arange(len(nodes)), degree - 1)
        edge_offsets = ranges(0, degree - 1)
        edges = self._first.take(nodes).take(rows) + edge_offsets
        past_chosen = edges >= chosen_edges.take(rows)
        edges += past_chosen
        streams = ((edge_offsets + past_chosen + 1) << 32).view(np.uint64)
        return (
            rows,
            edges,
            _sample_gumbel(counters.take(positions).take(rows) + streams)
            - self._cost[edges],
        )


def _top_k_per_group(
    groups: np.ndarray, scores: np.ndarray, num_groups: int, k: int
) -> np.ndarray:
    """Return the indices of the ``k`` highest scores in each group, ordered by rank, then group."""
    scores, selected = scores.copy(), []
    for _ in range(k):
        group_max = np.full(num_groups, np.finfo(float).min)
        np.maximum.at(group_max, groups, scores)
        max_indices = np.flatnonzero(scores == group_max.take(groups))
        selected.append(
            max_indices[np.unique(groups[max_indices], return_index=True)[1]]
        )
        scores[selected[-1]] = -np.inf
    return np.concatenate(selected)


def _sample_uniform(counters: np.ndarray) -> np.ndarray:
    return (splitmix64(counters) >> 11 | 1) * 2.0**-53


def _sample_gumbel(counters: np.ndarray) -> np.ndarray:
    return -np.log(-np.log(_sample_uniform(counters)))
