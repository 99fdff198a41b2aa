"""Toxicity scoring with a learned, fuzzy-matched lexicon that distinguishes quotation from abuse.

The probability that a lexicon hit is abusive is the product of two factors: one for its term and
edit distance, and one for its context. A text's score is the probability that any hit is abusive
(noisy-OR), adjusted if the labels show that hits weigh more in combination or less in long texts.
All weights are initialized from priors and keep those values where the labels provide no evidence.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    desc,
    explode,
    inline,
    length,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tunewright.llm.batches import resident, with_computed_columns
from tunewright.llm.corpus import get_consistent_labels, doc_id, sanitized_text
from tunewright.llm.lexicon import MAX_EDITS, STEM_MARK, TOKEN, Lexicon, folded
from tunewright.llm.scratch import Scratch
from tunewright.operators.joins import semi_join, lookup_join
from tunewright.operators.ranking import top_per_key

THRESHOLD = 0.3

TERM_LETTERS = range(3, 33)
STEM_LETTERS = (4, 5, 6)
# Log-likelihood ratio thresholds. A term needs SOME_EVIDENCE from toxic texts not covered by any
# stronger term. With STRONG_EVIDENCE overall, it is only checked against one such term at a time.
SOME_EVIDENCE, STRONG_EVIDENCE = 4.0, 10.0

# Prior logits: the intercept for a plain context, and offsets for quoted, reported and addressed.
PLAIN_CONTEXT = 3.0
CONTEXT_PRIOR = (-4.5, -4.0, 1.5)
SEED_PRECISION, EDIT_DISCOUNT = 0.9, 0.75
# Prior standard deviations for the logits and for the two exponents.
LOGIT_SPREAD, EXPONENT_SPREAD = 2.0, 0.5
# Beyond about two sentences, hit density may be a better signal than hit count.
SHORT_TEXT_CHARS = 200

_CONTEXT_COLUMNS = ["quoted", "reported", "addressed"]
_FEATURES_SCHEMA = "edits:int,quoted:double,reported:double,addressed:double"


@dataclass(frozen=True)
class TrainingLimits:
    """Size limits for the training sample and the model. They do not apply to scoring.

    Training uses at most ``examples`` labelled texts. Each toxic text contributes its top
    ``nominations`` terms by precision as candidates for a lexicon of at most ``terms`` entries. The
    model also keeps an allowlist of at most ``ordinary_words`` benign words that resemble a term.
    """

    examples: int = 30_000
    nominations: int = 48
    terms: int = 5_000
    ordinary_words: int = 100_000

    def __post_init__(self) -> None:
        if min(self.examples, self.nominations, self.terms, self.ordinary_words) < 1:
            raise ValueError("All bounds must be positive")


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and its weights: one logit per term and edit distance, and three for context.

    The total hazard of the hits is raised to the power ``sharpness``. For long texts, it decays
    with length to the power ``dilution``. ``background`` is the probability that a text with no
    hits is toxic.
    """

    terms: tuple[str, ...]
    ordinary: frozenset[str]
    term_logits: np.ndarray
    context_logits: np.ndarray
    sharpness: float
    dilution: float
    background: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a toxicity ``score`` from 0 to 1 for each row's full text, along with its ``hits``.

        Each hit has its ``term``, ``edits``, context scores, span in code points and ``abuse``
        probability. The score depends only on the text, so duplicate rows score the same, and a
        null or empty text scores ``background``. Existing ``score`` and ``hits`` columns are
        overwritten, and all other columns are preserved.
        """
        hits_schema = f"hits array<struct<term:string,{_FEATURES_SCHEMA},start:long,end:long,abuse:double>>"
        return with_computed_columns(
            docs, self._score_text, f"score double, {hits_schema}", sanitized_text()
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below ``threshold``, with their columns unchanged."""
        scored_df = self.score(docs.select("text", struct("*").alias("row")))
        return scored_df.where(col("score") < threshold).select("row.*")

    @cached_property
    def _lexicon(self) -> Lexicon:
        return resident(Lexicon, self.terms, self.ordinary)

    def _score_text(self, text: str) -> tuple[float, list]:
        hits = self._lexicon.hits(text)
        if not hits:
            return self.background, []
        term_ids, edits, *context, _, _ = map(np.array, zip(*hits))
        abuse_probs = _sigmoid(self.term_logits[term_ids, edits])
        abuse_probs *= _sigmoid(PLAIN_CONTEXT + self.context_logits @ context)
        scored_hits = [
            (self.terms[hit.term], *hit[1:], prob)
            for hit, prob in zip(hits, abuse_probs)
        ]
        hazard = (-np.log1p(-abuse_probs).sum()) ** self.sharpness
        hazard /= (1 + len(text) / SHORT_TEXT_CHARS) ** self.dilution
        return 1 - (1 - self.background) * math.exp(-hazard), scored_hits


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    seed_terms: Sequence[str] = (),
    limits: TrainingLimits = TrainingLimits(),
) -> ToxicityModel:
    """Fit a model on ``labels`` (``doc_id``; ``label`` 1 if toxic) and the matching documents.

    Labelled texts are sampled by hash and deduplicated. Only the sample's candidate terms and
    aggregated hits are collected to the driver. ``seed_terms`` are single words that are added to
    the lexicon regardless of the labels. Without labels or seeds, every text gets the same low
    score.
    """
    with Scratch(docs.sparkSession) as scratch:
        examples_df = scratch.store(_sample_examples(docs, labels, limits.examples))
        num_examples, num_toxic = examples_df.agg(
            F.count("*"), count_if("toxic")
        ).first()
        precisions, term_counts_df = _learn_terms(examples_df, limits, scratch)
        precisions = dict.fromkeys(map(folded, seed_terms), SEED_PRECISION) | precisions
        terms = tuple(precisions)
        benign_words = _find_benign_words(term_counts_df, terms, limits.ordinary_words)
        hit_counts_df = with_computed_columns(
            examples_df,
            partial(_count_hits, terms, benign_words),
            f"hits array<struct<term:int,{_FEATURES_SCHEMA},times:long>>",
            "text",
        )
        columns = ["example", "toxic", length("text").alias("chars"), inline("hits")]
        hits_pdf = hit_counts_df.select(*columns).toArrow().to_pandas()
    weights = _fit_weights(
        hits_pdf.sort_values(list(hits_pdf)),
        list(precisions.values()),
        num_examples,
        num_toxic,
    )
    return ToxicityModel(terms, benign_words, *weights)


def _sample_examples(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Sample at most ``limit`` distinct labelled texts, using a broadcast join on the sampled ids."""
    labelled_df = semi_join(get_consistent_labels(labels), docs.select(doc_id()))
    # Downsample first to keep the final sort small regardless of the number of labels.
    hash_bucket = pmod(xxhash64("doc_id"), lit(max(labelled_df.count(), 1)))
    sampled_df = (
        labelled_df.where(hash_bucket < 2 * limit)
        .orderBy(hash_bucket, "doc_id")
        .limit(limit)
    )
    texts_df = docs.select(doc_id(), sanitized_text()).join(
        broadcast(sampled_df), "doc_id"
    )
    return (
        texts_df.groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .groupBy(xxhash64("text").alias("example"), "text")
        .agg((F.max("label") == 1).alias("toxic"))
    )


def _extract_candidate_terms(text: str) -> tuple[list[str]]:
    """Return the text's distinct words and their stems, repeating a stem for each matching word."""
    words = {
        folded(word) for word in set(TOKEN.findall(text)) if len(word) in TERM_LETTERS
    }
    stems = [
        word[:n] + STEM_MARK for n in STEM_LETTERS for word in words if len(word) >= n
    ]
    return ([*words, *stems],)


def _learn_terms(
    examples_df: DataFrame, limits: TrainingLimits, scratch: Scratch
) -> tuple[dict[str, float], DataFrame]:
    """Return the precision of each lexicon term, and term counts in toxic and clean texts."""
    terms_df = with_computed_columns(
        examples_df, _extract_candidate_terms, "terms array<string>", "text"
    )
    occurrences_df = scratch.store(
        terms_df.select("example", "toxic", explode("terms").alias("term"))
    )
    term_counts_df = scratch.store(
        occurrences_df.groupBy("term")
        .agg(
            count_if("toxic").alias("in_toxic"),
            count_if(~col("toxic")).alias("in_clean"),
        )
        .where(col("in_toxic") + col("in_clean") > 1)
    )
    base_rate = occurrences_df.agg(
        (count_if("toxic") + 1) / (F.count("*") + 2)
    ).first()[0]
    precision = col("in_toxic") / (col("in_toxic") + col("in_clean") + 1)
    candidates_df = term_counts_df.withColumn("precision", precision).where(
        precision > max(base_rate, 0.5)
    )
    top_candidates_df = top_per_key(
        lookup_join(occurrences_df.where("toxic"), candidates_df, ["term"]).distinct(),
        ["example"],
        [desc("precision"), col("term").endswith(STEM_MARK), "term"],
        limits.nominations,
        "place",
    )
    return (
        _select_lexicon_terms(
            top_candidates_df.toArrow().to_pandas(), base_rate, limits.terms
        ),
        term_counts_df,
    )


def _select_lexicon_terms(
    candidates_pdf: pd.DataFrame, base_rate: float, limit: int
) -> dict[str, float]:
    """Greedily select terms by descending precision, skipping those that only co-occur with others.

    Sets of examples are represented as integer bitmasks with one bit per example.
    """
    term_masks: dict[str, int] = defaultdict(int)
    for term, example_idx in zip(
        candidates_pdf["term"], pd.factorize(candidates_pdf["example"])[0].tolist()
    ):
        term_masks[term] |= 1 << example_idx

    def log_likelihood_ratio(candidate: tuple, excluded_mask: int) -> float:
        term_mask = term_masks[candidate.term]
        num_toxic = (
            candidate.in_toxic
            * (term_mask & ~excluded_mask).bit_count()
            / term_mask.bit_count()
        )
        if num_toxic <= (num_clean := candidate.in_clean):
            return 0.0
        counts_and_rates = ((num_toxic, base_rate), (num_clean, 1 - base_rate))
        return sum(
            n * math.log(n / (num_toxic + num_clean) / rate)
            for n, rate in counts_and_rates
            if n
        )

    selected, covered_mask = {}, 0
    for candidate in sorted(
        candidates_pdf.drop_duplicates("term").itertuples(), key=_term_sort_key
    ):
        term = candidate.term
        # A word's own stems do not make it redundant, since only whole words support fuzzy matching.
        own_stems = (
            ()
            if term.endswith(STEM_MARK)
            else [term[:n] + STEM_MARK for n in STEM_LETTERS]
        )
        selected_masks = (
            term_masks[other] for other in selected if other not in own_stems
        )
        if log_likelihood_ratio(candidate, covered_mask) >= SOME_EVIDENCE or (
            log_likelihood_ratio(candidate, 0) >= STRONG_EVIDENCE
            and all(
                log_likelihood_ratio(candidate, mask) >= SOME_EVIDENCE
                for mask in selected_masks
            )
        ):
            selected[term] = candidate.precision
            covered_mask |= term_masks[term]
        if len(selected) == limit:
            break
    return selected


def _term_sort_key(candidate: tuple) -> tuple:
    """Sort by descending precision, breaking ties in favour of the most specific term."""
    term = candidate.term
    return -candidate.precision, term.endswith(STEM_MARK), -len(term), term


def _find_benign_words(
    term_counts_df: DataFrame, terms: tuple[str, ...], limit: int
) -> frozenset[str]:
    """Find words that fuzzy-match a lexicon term but mostly occur in clean texts.

    Words seen only once are excluded, so the fit can estimate how often an unseen match is benign.
    """
    benign_df = term_counts_df.where(col("in_clean") > col("in_toxic"))
    flagged_df = with_computed_columns(
        benign_df.where(~col("term").endswith(STEM_MARK)),
        lambda word: (resident(Lexicon, terms).match(word) is not None,),
        "resembles boolean",
        "term",
    )
    ranked_df = flagged_df.where("resembles").orderBy(desc("in_clean"), "term")
    return frozenset(row.term for row in ranked_df.take(limit)).difference(terms)


def _count_hits(
    terms: tuple[str, ...], ordinary: frozenset[str], text: str
) -> tuple[list]:
    """Count a text's hits, grouped by term, edit distance and context."""
    hit_counts = Counter(
        hit[:5] for hit in resident(Lexicon, terms, ordinary).hits(text)
    )
    return ([(*hit, count) for hit, count in hit_counts.items()],)


def _fit_weights(
    hits_pdf: pd.DataFrame, precisions: list[float], num_examples: int, num_toxic: int
) -> tuple[np.ndarray, np.ndarray, float, float, float]:
    """Compute the maximum a posteriori (MAP) model weights under Gaussian priors."""
    example_idx, _ = pd.factorize(hits_pdf["example"])
    is_toxic = np.bincount(example_idx, hits_pdf["toxic"]) > 0
    log_length = np.bincount(
        example_idx, np.log1p(hits_pdf["chars"] / SHORT_TEXT_CHARS)
    ) / np.bincount(example_idx)
    background = float(num_toxic - is_toxic.sum() + 0.1) / (
        num_examples - len(is_toxic) + 10
    )
    exact_probs = np.array(precisions).reshape(-1, 1)
    prior_probs = exact_probs * (exact_probs * EDIT_DISCOUNT) ** np.arange(
        MAX_EDITS + 1
    )
    logit_idx = (hits_pdf["term"] * (MAX_EDITS + 1) + hits_pdf["edits"]).to_numpy(
        np.int64
    )
    context = hits_pdf[_CONTEXT_COLUMNS].to_numpy(np.float64)
    hit_counts = hits_pdf["times"].to_numpy(np.float64)

    def unpack_weights(
        weights: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, float, float]:
        *logits, (log_sharpness, dilution) = np.split(weights, [prior_probs.size, -2])
        return *logits, math.exp(log_sharpness), float(dilution)

    def log_likelihood_gradient(weights: np.ndarray) -> np.ndarray:
        term_logits, context_logits, sharpness, dilution = unpack_weights(weights)
        term_probs = _sigmoid(term_logits[logit_idx])
        context_probs = _sigmoid(PLAIN_CONTEXT + context @ context_logits)
        abuse_probs = term_probs * context_probs
        hazard = np.bincount(example_idx, -hit_counts * np.log1p(-abuse_probs))
        adjusted_hazard = hazard**sharpness * np.exp(-dilution * log_length)
        clean_probs = (1 - background) * np.exp(-adjusted_hazard)
        grad_log_adjusted = (
            np.where(is_toxic, clean_probs / (1 - clean_probs), -1) * adjusted_hazard
        )
        grad_log_abuse = (
            (grad_log_adjusted * sharpness / hazard)[example_idx]
            * hit_counts
            * abuse_probs
            / (1 - abuse_probs)
        )
        return np.r_[
            np.bincount(logit_idx, grad_log_abuse * (1 - term_probs), prior_probs.size),
            grad_log_abuse * (1 - context_probs) @ context,
            grad_log_adjusted @ np.log(hazard) * sharpness,
            grad_log_adjusted @ -log_length,
        ]

    prior_means = np.r_[
        np.log(prior_probs / (1 - prior_probs)).ravel(), CONTEXT_PRIOR, 0.0, 0.0
    ]
    variances = (
        np.r_[
            np.full(len(prior_means) - 2, LOGIT_SPREAD),
            EXPONENT_SPREAD,
            EXPONENT_SPREAD,
        ]
        ** 2
    )
    fitted_weights = _maximize_rprop(
        prior_means,
        lambda weights: log_likelihood_gradient(weights)
        + (prior_means - weights) / variances,
    )
    term_logits, *other_weights = unpack_weights(fitted_weights)
    return term_logits.reshape(prior_probs.shape), *other_weights, background


def _maximize_rprop(
    weights: np.ndarray, gradient_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Run Rprop gradient ascent, growing each step size while its gradient keeps the same sign."""
    step_sizes = np.full(len(weights), 0.1)
    prev_signs = np.zeros(len(weights))
    for _ in range(100):
        signs = np.sign(gradient_fn(weights))
        step_sizes = np.minimum(
            step_sizes * np.where(signs * prev_signs < 0, 0.5, 1.2), 0.5
        )
        weights = weights + step_sizes * signs
        prev_signs = signs
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logits))
