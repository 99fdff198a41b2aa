"""Greedy maximum coverage over a table of (set, member) rows."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    sort_array,
)

from tunewright.operators.joins import anti_join
from tunewright.session import materialize


class Pick(NamedTuple):
    """A set and its marginal gain: the number of uncovered members it adds."""

    name: str
    gain: int

    def beats(self, other: "Pick") -> bool:
        """Return whether this set ranks above ``other``, by highest gain and then lowest name."""
        return (-self.gain, self.name) < (-other.gain, other.name)


def greedy_cover(
    memberships: DataFrame,
    set_col: str,
    member_col: str,
    max_sets: int,
    shortlist_size: int = 500,
) -> list[Pick]:
    """Greedily select up to ``max_sets`` sets by marginal gain, breaking ties by lowest name.

    Marginal gains never increase, so one scan shortlists the largest sets, and selection continues
    on a small aggregate of those while the best of them still outranks the best excluded set. Only
    then is the table rescanned. The result is identical to the standard greedy algorithm.
    """
    uncovered = memberships.select(
        col(set_col).alias("name"), col(member_col).alias("member")
    )
    uncovered = uncovered.distinct()
    selected: list[Pick] = []
    while len(selected) < max_sets:
        uncovered = materialize(uncovered)
        top_sets = _largest(uncovered.withColumn("members", lit(1)), shortlist_size + 1)
        best_excluded = (
            top_sets[shortlist_size] if len(top_sets) > shortlist_size else None
        )
        new_picks = _pick_from_shortlist(
            uncovered,
            top_sets[:shortlist_size],
            best_excluded,
            max_sets - len(selected),
        )
        selected += new_picks
        if best_excluded is None:
            break
        covered = uncovered.filter(col("name").isin([pick.name for pick in new_picks]))
        uncovered = anti_join(uncovered, covered.select("member"))
    return selected


def _pick_from_shortlist(
    uncovered: DataFrame,
    shortlist: list[Pick],
    best_excluded: Pick | None,
    max_sets: int,
) -> list[Pick]:
    """Greedily select sets from ``shortlist``, stopping once ``best_excluded`` might be better."""
    if not shortlist:
        return []
    # Members of the same shortlisted sets are interchangeable, so aggregate them into one row.
    member_groups = materialize(
        uncovered.filter(col("name").isin([candidate.name for candidate in shortlist]))
        .groupBy("member")
        .agg(sort_array(collect_list("name")).alias("names"))
        .groupBy("names")
        .agg(count("*").alias("members"))
    )
    selected = shortlist[:1]
    while len(selected) < max_sets:
        remaining = member_groups.filter(
            ~arrays_overlap("names", lit([pick.name for pick in selected]))
        )
        best = _largest(remaining.select(explode("names").alias("name"), "members"), 1)
        if not best or (best_excluded and best_excluded.beats(best[0])):
            break
        selected += best
    return selected


def _largest(member_counts: DataFrame, limit: int) -> list[Pick]:
    gains = member_counts.groupBy("name").agg(F.sum("members").alias("gain"))
    return [Pick(*row) for row in gains.orderBy(desc("gain"), "name").take(limit)]
