"""Passage-level deduplication: remove exact and near duplicates of passages in earlier documents.

1. Reduce each text to seeds (minimizers): the lowest word n-gram hash in each sliding window.
2. Join every occurrence of a seed to its first occurrence in the corpus. The number of matches is
   therefore linear, not quadratic, in the number of documents that share a passage.
3. Chain each document's matches with each source in order, applying gap costs.
4. Fetch an excerpt of the source around each chain and align the chain against it.
5. Repeat steps 2 to 4 with unresolved pairs of nearby seeds, because the documents where a
   passage's seeds first occur may each contain only a fragment of it. A fragment cannot contain a
   pair that spans more words than it does, no matter how many documents share that fragment.
6. Run an exact-match pass: repeat the join with whole passages as seeds, in regions where every
   seed matched and around the sources of those seeds.

The last step guarantees that any run of ``min_words`` words that appears verbatim in an earlier
document is removed in full.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from zlib import crc32

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    inline,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    substring,
    when,
)

from tunewright.llm.batches import with_computed_columns
from tunewright.llm.chaining import Anchor, align_chain, find_collinear_chains
from tunewright.llm.corpus import (
    DOCUMENT_KEY_TYPE,
    document_key,
    wrap_with_document_key,
    text_bytes,
)
from tunewright.llm.ragged import fixed_randoms, splitmix64
from tunewright.llm.scratch import Scratch, stored
from tunewright.operators.joins import semi_join, lookup_join

_WORD_HASH_DTYPE = np.dtype("<u4")
_SEEDS_SCHEMA = "seeds array<long>, places array<int>"
_PAIRS_SCHEMA = "pairs array<long>, pair_places array<struct<left:int,right:int>>"
_CHAINS_SCHEMA = f"chains array<struct<source:{DOCUMENT_KEY_TYPE},first:int,length:int,anchors:binary>>"
_CANDIDATES_SCHEMA = (
    f"{_CHAINS_SCHEMA}, doubts array<struct<doc:{DOCUMENT_KEY_TYPE},start:int,end:int>>, "
    "shared array<struct<place:int,own:boolean>>"
)
_BLOCKS_SCHEMA = (
    f"blocks array<struct<source:{DOCUMENT_KEY_TYPE},"
    "start:int,end:int,source_start:int,source_end:int,edits:int>>"
)
_REMOVAL_SCHEMA = "text string, removed_words long, removed array<struct<start:long,end:long,source_id:long>>"


@dataclass(frozen=True)
class PassageRules:
    """Thresholds and tuning parameters for detecting duplicate passages.

    A passage needs ``min_words`` aligned words, of which a fraction ``identity`` must match. Words
    are compared after ASCII lowercasing. Any ``seed_words + window - 1`` consecutive matching words
    are guaranteed to share a seed. When chaining, each seed scores ``seed_words`` and each word
    advanced costs ``gap_cost``.
    """

    min_words: int = 50
    identity: float = 0.8
    seed_words: int = 6
    window: int = 16
    gap_cost: float = 0.04

    def __post_init__(self) -> None:
        if (
            not 0
            < self.seed_words
            <= self.seed_words + self.window - 1
            <= self.min_words
        ):
            raise ValueError(
                "A passage must be long enough to hold a whole window of seeds"
            )


def remove_repeated_passages(
    docs: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Remove passages found by ``find_repeated_passages`` from ``text``, keeping the earliest copy.

    Adds ``removed_words``, the number of words removed, and ``removed``, which lists each removed
    span's ``start`` and ``end`` (code points in the original text) and the ``source_id`` of an
    earlier document containing it. Existing columns with those two names are overwritten, and all
    others are preserved. Text with nothing to remove, including null text, is returned unchanged.

    Documents are ordered by id (nulls first), with ties broken by text hash. Rows with the same id
    and text count as one document and get the same result. Repeats within a document are kept.
    """
    spans_df = (
        find_repeated_passages(docs, rules)
        .groupBy("doc")
        .agg(
            sort_array(collect_list(struct("start", "end", "source.doc_id"))).alias(
                "cuts"
            )
        )
    )
    joined_df = lookup_join(wrap_with_document_key(docs), spans_df, ["doc"], "left")
    affected_text = when(col("cuts").isNotNull(), make_valid_utf8("row.text"))
    result_columns = {
        "text": coalesce("text", "row.text"),
        "removed_words": col("removed_words"),
        "removed": col("removed"),
    }
    columns = {name: col("row")[name] for name in docs.columns} | result_columns
    deduplicated_df = with_computed_columns(
        joined_df, _cut, _REMOVAL_SCHEMA, affected_text, "cuts"
    )
    return deduplicated_df.select(
        *[column.alias(name) for name, column in columns.items()]
    )


def find_repeated_passages(
    docs: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Find aligned, possibly overlapping word blocks between a ``doc`` and an earlier ``source``.

    ``edits`` is the edit distance between words ``start`` to ``end`` of the document and words
    ``source_start`` to ``source_end`` of the source. The data aggregated into any single row is
    proportional to the length of one document.
    """
    texts_df = docs.select(document_key(), text_bytes())
    with Scratch(docs.sparkSession) as scratch:
        candidates_df = _find_candidates(texts_df, rules, scratch)
        words_df = scratch.store(_hash_candidate_words(texts_df, candidates_df))
        aligned_df = scratch.store(_align_candidates(words_df, candidates_df, rules))
        pair_blocks_df = _align_by_seed_pairs(words_df, aligned_df, rules)
        blocks_df = (
            aligned_df.select("doc", "blocks")
            .union(pair_blocks_df)
            .select("doc", inline("blocks"))
        )
        exact_matches_df = _find_repeated_seeds(aligned_df).filter(
            col("doc") != col("source")
        )
        exact_blocks_df = exact_matches_df.select(
            "doc",
            "source",
            "place",
            col("place") + rules.min_words,
            "source_place",
            col("source_place") + rules.min_words,
            lit(0),
        )
        return stored(blocks_df.union(exact_blocks_df))


def _find_repeated_seeds(doc_seeds_df: DataFrame) -> DataFrame:
    """Join each occurrence of a repeated seed to the ``source`` and position of its first one."""
    seeds_df = doc_seeds_df.select("doc", inline(arrays_zip("seeds", "places")))
    seeds_df = seeds_df.toDF("doc", "seed", "place")
    # Most seeds are unique. Counting first finds the repeated ones without shuffling document keys.
    repeated_df = seeds_df.groupBy("seed").count().filter(col("count") > 1)
    occurrences_df = lookup_join(seeds_df, repeated_df, ["seed"], "left_semi")
    earliest_df = occurrences_df.groupBy("seed").agg(
        F.min(struct("doc", "place")).alias("first")
    )
    return lookup_join(occurrences_df, earliest_df, ["seed"]).selectExpr(
        "doc", "place", "first.doc AS source", "first.place AS source_place"
    )


def _collect_anchors(matches_df: DataFrame) -> DataFrame:
    """Collect each document's distinct ``anchors``, sorted by source and position."""
    anchor = struct("source.doc_id", "source.text_hash", "place", "source_place")
    return matches_df.groupBy("doc").agg(
        sort_array(collect_set(anchor)).alias("anchors")
    )


def _find_candidates(
    texts_df: DataFrame, rules: PassageRules, scratch: Scratch
) -> DataFrame:
    """Find each document's duplicate candidates.

    Returns the ``chains`` to align, the word ranges to recheck in the exact-match pass
    (``doubts``), and the repeated seeds that can form pairs (``shared``).
    """
    with Scratch(texts_df.sparkSession) as seed_scratch:
        doc_seeds_df = with_computed_columns(
            texts_df, partial(_select_seeds, rules), _SEEDS_SCHEMA, "text"
        ).drop("text")
        anchors_df = _collect_anchors(
            _find_repeated_seeds(seed_scratch.store(doc_seeds_df))
        )
        candidates_df = with_computed_columns(
            anchors_df,
            partial(_chain_anchors, rules),
            _CANDIDATES_SCHEMA,
            "doc",
            "anchors",
        )
        has_candidates = "size(chains) + size(doubts) + size(shared) > 0"
        return scratch.store(candidates_df.drop("anchors").filter(has_candidates))


def _hash_candidate_words(texts_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
    """Hash the ``words`` of each document that has candidates or is referenced by one."""
    doc_keys = concat(array("doc"), "chains.source", "doubts.doc")
    referenced_df = semi_join(
        texts_df, candidates_df.select(explode(doc_keys).alias("doc"))
    )
    referenced_df = referenced_df.dropDuplicates(["doc"])
    hashed_df = with_computed_columns(
        referenced_df,
        lambda text: (_hash_words(text).tobytes(),),
        "words binary",
        "text",
    )
    return hashed_df.drop("text")


def _attach_source_excerpts(words_df: DataFrame, chains_df: DataFrame) -> DataFrame:
    """Return each document's ``chains`` with the surrounding source words attached to each."""
    requests_df = chains_df.select("doc", inline("chains"))
    word_size = _WORD_HASH_DTYPE.itemsize
    excerpt = substring(
        "words", col("first") * word_size + 1, col("length") * word_size
    )
    return (
        lookup_join(requests_df, words_df.toDF("source", "words"), ["source"])
        .withColumn("words", excerpt)
        .groupBy("doc")
        .agg(
            collect_list(struct("source", "first", "anchors", "words")).alias("chains")
        )
    )


def _align_candidates(
    words_df: DataFrame, candidates_df: DataFrame, rules: PassageRules
) -> DataFrame:
    """Return each document's aligned ``blocks``, plus unresolved passage seeds and ``pairs``."""
    recheck_df = candidates_df.select(inline("doubts"))
    ranges_df = recheck_df.groupBy("doc").agg(
        collect_set(struct("start", "end")).alias("doubts")
    )
    targets_df = (
        words_df.join(_attach_source_excerpts(words_df, candidates_df), "doc", "left")
        .join(ranges_df, "doc", "left")
        .join(candidates_df.select("doc", "shared"), "doc", "left")
    )
    input_cols = ("words", "chains", "doubts", "shared")
    schema = f"{_BLOCKS_SCHEMA}, {_SEEDS_SCHEMA}, {_PAIRS_SCHEMA}"
    return with_computed_columns(
        targets_df, partial(_align_document, rules), schema, *input_cols
    ).drop(*input_cols)


def _align_by_seed_pairs(
    words_df: DataFrame, aligned_df: DataFrame, rules: PassageRules
) -> DataFrame:
    """Return the ``blocks`` each document shares with the earliest sources of its seed pairs."""
    pairs_df = aligned_df.selectExpr("doc", "pairs AS seeds", "pair_places AS places")
    endpoints = [
        struct(*[col(name)[side].alias(name) for name in ("place", "source_place")])
        for side in ("left", "right")
    ]
    matches_df = _find_repeated_seeds(pairs_df).filter(col("doc") != col("source"))
    anchors_df = _collect_anchors(
        matches_df.select("doc", "source", inline(array(*endpoints)))
    )
    chains_df = with_computed_columns(
        anchors_df, partial(_chain_pair_anchors, rules), _CHAINS_SCHEMA, "anchors"
    )
    targets_df = words_df.join(_attach_source_excerpts(words_df, chains_df), "doc")
    blocks_df = with_computed_columns(
        targets_df,
        partial(_align_pair_chains, rules),
        _BLOCKS_SCHEMA,
        "words",
        "chains",
    )
    return blocks_df.select("doc", "blocks")


def _hash_words(text: bytes) -> np.ndarray:
    return np.fromiter(map(crc32, text.lower().split()), _WORD_HASH_DTYPE)


def _hash_ngrams(words: np.ndarray, length: int) -> np.ndarray:
    """Return a 64-bit hash of each n-gram of ``length`` words."""
    sums = np.correlate(words.astype(np.uint64), fixed_randoms(length))
    return splitmix64(sums).view(np.int64)


def _select_seeds(rules: PassageRules, text: bytes) -> tuple:
    """Return the hashes and positions of the minimizers: the lowest n-gram hash in each window."""
    words = _hash_words(text)
    if len(words) < rules.seed_words + rules.window - 1:
        return [], []
    hashes = _hash_ngrams(words, rules.seed_words)
    min_offsets = sliding_window_view(hashes, rules.window).argmin(axis=1)
    positions = np.unique(min_offsets + np.arange(len(min_offsets))).astype(np.int32)
    return hashes[positions], positions


def _chain_anchors(rules: PassageRules, doc: tuple, anchors: list[tuple]) -> tuple:
    """Return candidate chains, plus the word ranges and seeds that could still reveal a passage."""
    repeat_positions = [
        anchor[2] for anchor in anchors if anchor[:2] != doc or anchor[2] != anchor[3]
    ]
    dense_runs = (
        list(_find_dense_seed_runs(sorted(repeat_positions), rules))
        if repeat_positions
        else []
    )
    dense_positions = {pos for run in dense_runs for pos in run}
    chains, recheck_spans = [], [
        (doc, _max_passage_span(run, rules)) for run in dense_runs
    ]
    for source, group in groupby(anchors, itemgetter(0, 1)):
        if source == doc:
            continue
        matches, unaligned = [Anchor(*anchor[2:]) for anchor in group], set()
        for chain in find_collinear_chains(matches, rules.seed_words, rules.gap_cost):
            if (
                len(_max_passage_span([chain[0].place, chain[-1].place], rules))
                < rules.min_words
            ):
                unaligned.update(
                    source_pos for pos, source_pos in chain if pos in dense_positions
                )
                continue
            chains.append(_build_excerpt_request(source, chain, rules))
        lookback = rules.min_words - rules.seed_words
        recheck_spans += [
            (source, range(pos - lookback, pos + rules.min_words)) for pos in unaligned
        ]
    recheck_ranges = [
        (doc_key, max(span.start, 0), span.stop) for doc_key, span in recheck_spans
    ]
    return chains, recheck_ranges, _find_pairable_seeds(doc, anchors, rules)


def _chain_pair_anchors(rules: PassageRules, anchors: list[tuple]) -> tuple:
    chains = []
    for source, group in groupby(anchors, itemgetter(0, 1)):
        matches = [Anchor(*anchor[2:]) for anchor in group]
        for chain in find_collinear_chains(matches, rules.seed_words, rules.gap_cost):
            chains.append(_build_excerpt_request(source, chain, rules))
    return (chains,)


def _build_excerpt_request(
    source: tuple, chain: list[Anchor], rules: PassageRules
) -> tuple:
    """Return the serialised chain with the range of source words to align it against."""
    excerpt_start = max(chain[0].source_place - rules.min_words, 0)
    length = chain[-1].source_place + rules.seed_words + rules.min_words - excerpt_start
    return source, excerpt_start, length, np.array(chain, "<i4").tobytes()


def _find_pairable_seeds(
    doc: tuple, anchors: list[tuple], rules: PassageRules
) -> list[tuple[int, bool]]:
    """Return the position of each seed in a pair, and whether the seed first occurs in ``doc``."""
    originates_here = {}
    # A run of repeated words yields the same seed at every position, so keep only its endpoints.
    for seed, group in groupby(sorted(anchors, key=itemgetter(2)), itemgetter(0, 1, 3)):
        run = list(group)
        originates_here[run[0][2]] = originates_here[run[-1][2]] = seed[:2] == doc
    positions = np.fromiter(originates_here, np.int64)
    return [
        (pos, originates_here[pos])
        for pos in positions[np.union1d(*_pairs(positions, rules))].tolist()
    ]


def _pairs(positions: np.ndarray, rules: PassageRules) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs into sorted ``positions`` that are far enough apart to indicate a passage.

    Pairs span up to two windows more than ``min_words``, so that some are wider than any fragment
    even when the passage contains an edit.
    """
    min_distance = max(rules.min_words - len(_max_passage_span([0], rules)), 1)
    lower_bounds = np.searchsorted(positions, positions + min_distance)
    counts = (
        np.searchsorted(positions, positions + rules.min_words + 2 * rules.window)
        - lower_bounds
    )
    left = np.repeat(np.arange(len(positions)), counts)
    return (
        left,
        np.arange(len(left)) + (lower_bounds - np.cumsum(counts) + counts)[left],
    )


def _max_passage_span(positions: list[int], rules: PassageRules) -> range:
    """Return the widest word range a passage can cover with no seeds beyond ``positions``."""
    return range(
        positions[0] - rules.window + 1,
        positions[-1] + rules.seed_words + rules.window - 1,
    )


def _find_dense_seed_runs(
    positions: list[int], rules: PassageRules
) -> Iterator[list[int]]:
    """Yield runs of matched seeds dense and long enough to be part of an exact duplicate passage."""
    gaps = [
        i
        for i in range(1, len(positions))
        if positions[i] - positions[i - 1] > rules.window
    ]
    for start, end in zip([0, *gaps], [*gaps, len(positions)]):
        if len(_max_passage_span(positions[start:end], rules)) >= rules.min_words:
            yield positions[start:end]


def _align_document(
    rules: PassageRules,
    hashed: bytes,
    packed: list | None,
    doubts: list | None,
    shared: list | None,
) -> tuple:
    words = np.frombuffer(hashed, _WORD_HASH_DTYPE)
    chains = list(_unpack_chains(packed or []))
    blocks = _build_aligned_blocks(words, chains, rules)
    needs_recheck = np.zeros(len(words), bool)
    is_verbatim, missed_blocks = _find_verbatim_ngrams(
        words, chains, blocks, rules.min_words
    )
    blocks += missed_blocks
    for start, end in doubts or []:
        needs_recheck[start:end] = True

    # An n-gram removed here may still be a first occurrence, unless a source contains it verbatim.
    seeds, positions = [], []
    for start, end in np.flatnonzero(
        np.diff(needs_recheck, prepend=False, append=False)
    ).reshape(-1, 2):
        starts = np.arange(start, end - rules.min_words + 1)
        if len(starts := starts[~is_verbatim[starts]]):
            seeds += _hash_ngrams(words[start:end], rules.min_words)[
                starts - start
            ].tolist()
            positions += starts.tolist()
    return (
        blocks,
        seeds,
        positions,
        *_find_unresolved_pairs(words, shared, chains, blocks, rules),
    )


def _find_verbatim_ngrams(
    words: np.ndarray, chains: list, blocks: list, length: int
) -> tuple:
    """Find the n-grams that appear verbatim in a chain's source excerpt.

    Returns a mask of their start positions, and new blocks for those not yet fully covered.
    """
    (is_verbatim, is_covered), missed_blocks = np.zeros((2, len(words)), bool), []
    for _, start, end, _, _, edits in blocks:
        if end - start >= length:
            is_covered[start : end - length + 1] = True
            is_verbatim[start : end - length + 1] |= not edits
    for source, excerpt_start, anchors, excerpt in chains:
        low = max(anchors[0, 0] - length, 0)
        high = min(anchors[-1, 0] + length, len(words))
        if (
            min(high - low, len(excerpt)) < length
            or is_verbatim[low : high - length + 1].all()
        ):
            continue
        ngram_hashes = _hash_ngrams(words[low:high], length)
        source_hashes, source_offsets = np.unique(
            _hash_ngrams(excerpt, length), return_index=True
        )
        indices = np.searchsorted(source_hashes, ngram_hashes) % len(source_hashes)
        matched = np.flatnonzero(source_hashes[indices] == ngram_hashes)
        uncovered = matched[~is_covered[low + matched]]
        for start, source_start in zip(
            (low + uncovered).tolist(),
            (excerpt_start + source_offsets[indices[uncovered]]).tolist(),
        ):
            missed_blocks.append(
                (source, start, start + length, source_start, source_start + length, 0)
            )
        is_verbatim[low + matched] = is_covered[low + matched] = True
    return is_verbatim, missed_blocks


def _align_pair_chains(rules: PassageRules, hashed: bytes, packed: list) -> tuple:
    return (
        _build_aligned_blocks(
            np.frombuffer(hashed, _WORD_HASH_DTYPE), _unpack_chains(packed), rules
        ),
    )


def _unpack_chains(chains: list[tuple]) -> Iterator[tuple]:
    """Yield each chain's source, excerpt start, anchors relative to the excerpt, and excerpt."""
    for source, excerpt_start, anchor_bytes, excerpt in chains:
        anchors = np.frombuffer(anchor_bytes, "<i4").reshape(-1, 2) - (0, excerpt_start)
        yield source, excerpt_start, anchors, np.frombuffer(excerpt, _WORD_HASH_DTYPE)


def _build_aligned_blocks(
    words: np.ndarray, chains: Iterable[tuple], rules: PassageRules
) -> list[tuple]:
    word_list = words.tolist()
    thresholds = (rules.identity, rules.min_words)
    blocks = []
    for source, excerpt_start, anchors, excerpt in chains:
        alignments = align_chain(
            word_list, excerpt.tolist(), anchors.tolist(), *thresholds
        )
        for start, end, low, high, edits in alignments:
            blocks.append(
                (source, start, end, excerpt_start + low, excerpt_start + high, edits)
            )
    return blocks


def _find_unresolved_pairs(
    words: np.ndarray,
    shared: list | None,
    chains: list,
    blocks: list,
    rules: PassageRules,
) -> tuple[list, list]:
    """Return the hashes and positions of the seed pairs that may match another source."""
    if not shared or len(words) < rules.min_words:
        return [], []
    positions, originates_here = map(np.array, zip(*shared))
    left, right = _pairs(positions, rules)
    starts, ends = positions[left], positions[right]

    # If both seeds first occur in one document, so does the pair, unless that document is too
    # short to contain a passage.
    source_labels = np.arange(len(words))
    block_ends = np.zeros(len(words), np.int64)
    source_labels[positions[originates_here]] = -1
    for label, (_, _, anchors, excerpt) in enumerate(chains, 2):
        if len(excerpt) >= rules.min_words:
            source_labels[anchors[:, 0]] = -label
    for _, start, end, *_ in blocks:
        block_ends[start] = max(block_ends[start], end)
    in_block = np.maximum.accumulate(block_ends)[starts] >= ends + rules.seed_words
    is_unresolved = (source_labels[starts] != source_labels[ends]) & (
        ~in_block | originates_here[left] | originates_here[right]
    )

    pairs = np.column_stack([starts, ends])[is_unresolved]
    pair_words = words[pairs[:, :, None] + np.arange(rules.seed_words)].reshape(
        -1, 2 * rules.seed_words
    )
    hashes = splitmix64(
        pair_words.astype(np.uint64) @ fixed_randoms(2 * rules.seed_words)
    )
    return hashes.view(np.int64).tolist(), list(map(tuple, pairs.tolist()))


def _cut(text: str | None, cuts: list[tuple] | None) -> tuple:
    """Remove the word spans in ``cuts``, keeping whichever side's whitespace has more newlines."""
    if not cuts:
        return None, 0, []
    merged = [list(cuts[0])]
    for start, end, source_id in cuts:
        if start > merged[-1][1]:
            merged.append([start, end, source_id])
        merged[-1][1] = max(merged[-1][1], end)

    starts, ends = _word_spans(text)
    parts, position = [], 0
    for start_word, end_word, _ in merged:
        low = ends[start_word - 1] if start_word else 0
        high = starts[end_word] if end_word < len(starts) else len(text)
        parts.append(text[position:low])
        if start_word and end_word < len(starts):
            separators = text[low : starts[start_word]], text[ends[end_word - 1] : high]
            parts.append(max(separators, key=lambda separator: separator.count("\n")))
        position = high
    removed = [
        (starts[start_word], ends[end_word - 1], source_id)
        for start_word, end_word, source_id in merged
    ]
    removed_words = sum(end_word - start_word for start_word, end_word, _ in merged)
    return "".join(parts) + text[position:], removed_words, removed


def _word_spans(text: str) -> np.ndarray:
    """Return the start offsets and end offsets of the words in ``text``, in code points."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    in_word = (code_points != ord(" ")) & (
        (code_points < ord("\t")) | (code_points > ord("\r"))
    )
    return (
        np.flatnonzero(np.diff(in_word, prepend=False, append=False)).reshape(-1, 2).T
    )
