"""Quality filtering with thresholds calibrated to bound each stratum's false rejection rate.

Implements "Learn then Test" (Angelopoulos et al., 2021) using only built-in Spark functions:

1. A quarter of the labelled texts is used to propose a threshold for each useful rule.
2. Relaxing all thresholds together, one step at a time, gives a nested sequence of candidate filters.
3. The remaining labelled texts form the holdout set. In each stratum, an exact binomial test checks
   whether each candidate rejects less than ``max_false_rejection`` of the good texts.
4. Each stratum uses its strictest passing candidate. Tests are Bonferroni-corrected across strata.
   Within a stratum they form a fixed sequence, which needs no further correction.

If the labelled texts are a random sample, the bound holds with probability ``confidence`` for all
strata simultaneously and for all rules combined. It applies to texts that pass the base rules.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    ceil,
    coalesce,
    col,
    desc,
    expr,
    greatest,
    least,
    lit,
    map_from_arrays,
    pmod,
    size,
    struct,
    to_json,
    when,
)

from tunewright.llm.binomial import lower_tail_p_value
from tunewright.llm.corpus import (
    get_consistent_labels,
    document_key,
    wrap_with_document_key,
)
from tunewright.llm.scratch import Scratch, stored
from tunewright.llm.text_counts import compute_text_counts
from tunewright.operators.joins import anti_join, lookup_join

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
GRID_STEPS = 200
# Cost of rejecting a good text relative to keeping a bad one, used when proposing thresholds.
FALSE_REJECTION_COST = 4
POOLED_STRATUM = "pooled"


class QualityRule(NamedTuple):
    """A rule that rejects texts whose ``signal`` exceeds a threshold below ``top``.

    ``signal`` is a SQL expression over the output columns of ``compute_text_counts``.
    """

    name: str
    signal: str
    top: float = 1.0

    def level(self) -> Column:
        """Quantize the signal by rounding it up to a level on the threshold grid."""
        scaled_signal = coalesce(expr(self.signal), lit(0.0)) * GRID_STEPS / self.top
        return least(ceil(scaled_signal), lit(GRID_STEPS))


RULES = (
    QualityRule("symbols", "try_divide(n_symbols, n_words)", top=2.0),
    QualityRule("non_letters", "1 - try_divide(n_letters, word_chars)"),
    QualityRule("capitals", "try_divide(n_capitals, n_letters)"),
    QualityRule("long_words", "try_divide(word_chars, n_words)", top=40.0),
    QualityRule("short_words", "try_divide(n_words, word_chars)"),
    QualityRule("short_lines", "try_divide(n_lines, n_words)"),
    QualityRule("duplicate_lines", "try_divide(n_dup_lines, n_lines)"),
    QualityRule("repeated_words", "try_divide(n_repeat_words, n_words)"),
)


@dataclass(frozen=True)
class QualityPolicy:
    """Configuration of the rules, the false rejection bound and the stratification columns.

    Null is treated as its own value when stratifying. Strata with fewer than ``min_holdout`` good
    holdout texts are pooled into one stratum, and the bound applies to that pool as a whole.
    """

    strata: Sequence[str] = ("lang",)
    max_false_rejection: float = 0.05
    confidence: float = 0.95
    min_holdout: int = 200
    rules: Sequence[QualityRule] = RULES

    def __post_init__(self) -> None:
        if not (0 < self.max_false_rejection < 1 and 0.5 < self.confidence < 1):
            raise ValueError(
                "Need 0 < max_false_rejection < 1 and 0.5 < confidence < 1"
            )

    def stratum(self) -> Column:
        """Return a document's stratum key as a JSON array."""
        values = [col(name).cast("string") for name in self.strata]
        return to_json(array(*values)).alias("stratum")


class QualityScreen:
    """Calibrates the rules on ``labels`` (``doc_id``; ``label`` 1 if good) and applies them to ``docs``.

    Every row is evaluated, including duplicates and rows with a null id. Null and empty texts have
    no words and fail the base rules. Texts are deduplicated for calibration. A signal equal to its
    threshold passes. If there are too few labels to certify any threshold, only the base rules
    apply. Only the id, text and stratification columns are read.
    """

    def __init__(
        self,
        docs: DataFrame,
        labels: DataFrame,
        policy: QualityPolicy = QualityPolicy(),
    ):
        self._docs, self._policy = docs, policy
        too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col(
            "n_words"
        )
        self._counts = compute_text_counts(
            docs, document_key(), policy.stratum()
        ).withColumns(
            {
                "doc_id": col("doc.doc_id"),
                "base_failed": (col("n_words") < MIN_WORDS) | too_repetitive,
                "levels": struct(
                    *[rule.level().alias(rule.name) for rule in policy.rules]
                ),
            }
        )
        with Scratch(docs.sparkSession) as scratch:
            examples = _build_examples(
                self._counts, labels, policy.min_holdout, scratch
            )
            self._proposal = _propose_thresholds(
                examples.filter("proposes"), policy.rules
            )
            holdout = examples.filter("good AND NOT proposes")
            holdout_slack = holdout.select(
                "stratum", _required_slack(self._proposal).alias("slack")
            )
            self._certified = stored(_calibrate_slack(holdout_slack, policy))

    def cutoffs(self) -> DataFrame:
        """Return each stratum's ``holdout`` size, ``false_rejections``, ``p_value`` and per-rule ``cutoffs``.

        The last three are null for strata in which no candidate passed.
        """
        upper_bounds = {rule.name: rule.top for rule in self._policy.rules}
        thresholds = [
            (col("slack") + level) * upper_bounds[name] / GRID_STEPS
            for name, level in self._proposal.items()
        ]
        thresholds_by_rule = map_from_arrays(
            lit(list(self._proposal)), array(*thresholds)
        )
        cutoffs = when(
            col("slack").isNotNull(), thresholds_by_rule.cast("map<string,double>")
        )
        return self._certified.withColumn("cutoffs", cutoffs).drop("slack")

    def verdicts(self) -> DataFrame:
        """Return each row's ``doc_id``, text counts, ``base_failed``, ``failed_rules`` and ``kept``."""
        return self._judged().drop("doc")

    def kept(self) -> DataFrame:
        """Return the documents that pass the filter, with all of their original columns."""
        rejected = self._judged().filter(~col("kept")).select("doc", "stratum")
        keyed_docs = wrap_with_document_key(self._docs, self._policy.stratum())
        return anti_join(keyed_docs, rejected).select("row.*")

    def _judged(self) -> DataFrame:
        slack_by_stratum = self._certified.select("stratum", "slack").fillna(GRID_STEPS)
        pooled_row = slack_by_stratum.filter(col("stratum") == POOLED_STRATUM).first()
        slack = coalesce("slack", lit(pooled_row.slack if pooled_row else GRID_STEPS))
        failures = [
            when(col("levels")[name] > slack + level, name)
            for name, level in self._proposal.items()
        ]
        return (
            lookup_join(self._counts, slack_by_stratum, ["stratum"], "left")
            .withColumn(
                "failed_rules", array_compact(array(*failures).cast("array<string>"))
            )
            .withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))
            .drop("levels", "slack")
        )


def _build_examples(
    counts: DataFrame, labels: DataFrame, min_holdout: int, scratch: Scratch
) -> DataFrame:
    """Return the deduplicated labelled texts that pass the base rules, with small strata pooled.

    A text is considered good if any of its duplicates is labelled good.
    """
    examples = scratch.store(
        lookup_join(
            counts.filter(~col("base_failed")),
            get_consistent_labels(labels),
            ["doc_id"],
        )
        .groupBy("stratum", col("doc.text_hash").alias("text_hash"), "levels")
        .agg((F.max("label") == 1).alias("good"))
        .withColumn("proposes", pmod("text_hash", lit(4)) == 0)
    )
    holdout_sizes = examples.filter("good AND NOT proposes").groupBy("stratum").count()
    effective_stratum = when(col("count") >= min_holdout, col("stratum")).otherwise(
        POOLED_STRATUM
    )
    with_sizes = lookup_join(examples, holdout_sizes, ["stratum"], "left")
    return scratch.store(
        with_sizes.select(
            effective_stratum.alias("stratum"), "levels", "good", "proposes"
        )
    )


def _propose_thresholds(
    examples: DataFrame, rules: Sequence[QualityRule]
) -> dict[str, int]:
    """Greedily pick a grid level per rule, maximizing gain on the texts that pass earlier rules.

    A stratum's gain is clamped at zero, since calibration will relax the threshold where it does
    harm. Ties are broken by taking the middle threshold, which leaves the widest margin. Only
    histograms over the grid are collected to the driver.
    """
    thresholds: dict[str, int] = {}
    gain = when(col("good"), -FALSE_REJECTION_COST).otherwise(1).alias("gain")
    level_desc_window = Window.partitionBy("stratum", "rule").orderBy(desc("level"))
    cumulative_gain = F.sum("gain").over(level_desc_window)
    marginal_gain = greatest(cumulative_gain, lit(0)) - greatest(
        cumulative_gain - col("gain"), lit(0)
    )
    while remaining_rules := [
        rule.name for rule in rules if rule.name not in thresholds
    ]:
        histogram = (
            examples.filter(_required_slack(thresholds) == 0)
            .select("stratum", gain, "levels.*")
            .unpivot(["stratum", "gain"], remaining_rules, "rule", "level")
            .groupBy("stratum", "rule", "level")
            .agg(F.sum("gain").alias("gain"))
            .withColumn("added", marginal_gain)
            .groupBy("rule", "level")
            .sum("added")
        )
        gains = {name: [0] * GRID_STEPS for name in remaining_rules}
        for name, level, total in histogram.collect():
            for threshold in range(level):
                gains[name][threshold] += total
        name = max(remaining_rules, key=lambda rule: max(gains[rule]))
        if (best_gain := max(gains[name])) <= 0:
            break
        ties = [
            threshold
            for threshold, total in enumerate(gains[name])
            if total == best_gain
        ]
        thresholds[name] = ties[len(ties) // 2]
    return thresholds


def _required_slack(thresholds: Mapping[str, int]) -> Column:
    """Return the number of grid steps by which the thresholds must be relaxed for a text to pass."""
    exceedances = [col("levels")[name] - level for name, level in thresholds.items()]
    return array_max(array(lit(0).cast("long"), *exceedances))


def _calibrate_slack(holdout_slack: DataFrame, policy: QualityPolicy) -> DataFrame:
    """Find each stratum's smallest slack that passes the binomial test on the holdout set.

    Window partitions stay small because they hold at most one row per grid level.
    """
    alpha = (1 - policy.confidence) / max(
        holdout_slack.select("stratum").distinct().count(), 1
    )
    histogram = holdout_slack.groupBy("stratum", "slack").count()
    stratum_window = Window.partitionBy("stratum")
    holdout_size = F.sum("count").over(stratum_window)
    n_passing = F.sum("count").over(stratum_window.orderBy("slack"))
    p_value = lower_tail_p_value(
        col("false_rejections"), col("holdout"), policy.max_false_rejection
    )
    passing_candidate = when(
        col("p_value") <= alpha, struct("slack", "false_rejections", "p_value")
    )
    return (
        histogram.withColumns(
            {"holdout": holdout_size, "false_rejections": holdout_size - n_passing}
        )
        .withColumn("p_value", p_value)
        .groupBy("stratum", "holdout")
        .agg(F.min(passing_candidate).alias("strictest"))
        .select("stratum", "holdout", "strictest.*")
    )
