"""Check rows against (owner, member) pairs without shuffling on the composite key.

Most owners have few members, which are collected into an array and attached in a join on the owner
that the rows need anyway. Oversized owners get empty arrays and fall back to a join on the pair.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    coalesce,
    col,
    collect_set,
    isnotnull,
    isnull,
    when,
    xxhash64,
)

from tunewright.operators.joins import flag_matching
from tunewright.session import materialize

LIST_ROWS = 512
# Maximum number of oversized owners to inline in an IN filter. Above this, a join is used.
NAMED_OWNERS = 1000


class Membership:
    """Lookup over an owner column and one or more independently checked member columns.

    Duplicate pairs are allowed, and nulls never match. ``unlisted`` holds the pairs of oversized
    owners (more than ``LIST_ROWS`` rows), or is ``None`` if there are none.
    """

    def __init__(self, pairs_df: DataFrame):
        self.owner, *member_cols = pairs_df.columns
        self._lists = {
            member_col: f"_members{i or ''}" for i, member_col in enumerate(member_cols)
        }
        valid_df = pairs_df.filter(isnotnull(self.owner)).dropna(
            "all", subset=member_cols
        )
        # Count by owner hash. At worst, a collision treats both owners as oversized.
        hashed_df = valid_df.withColumn("_hash", xxhash64(self.owner))
        counts_df = hashed_df.groupBy("_hash").count()
        oversized_df = materialize(
            counts_df.filter(col("count") > LIST_ROWS).drop("count")
        )
        oversized_hashes = [row[0] for row in oversized_df.take(NAMED_OWNERS + 1)]
        if len(oversized_hashes) <= NAMED_OWNERS:
            self._pairs = hashed_df.withColumn(
                "_crowded", col("_hash").isin(oversized_hashes)
            )
        else:
            self._pairs = flag_matching(hashed_df, oversized_df, "_crowded")
        self.unlisted = (
            self._pairs.filter("_crowded").select(*pairs_df.columns)
            if oversized_hashes
            else None
        )

    def lists(self, hot_owners: bool = True) -> DataFrame:
        """Return member arrays per owner, to be left-joined to the input of ``flag``.

        An owner's arrays are all empty exactly when it is oversized. Also grouping by the hash
        forces separate shuffles for that join, so AQE can split a hot key. With ``hot_owners``
        disabled, the join reuses the aggregation's partitioning and avoids reshuffling all members.
        """
        member_arrays = [
            collect_set(when(~col("_crowded"), col(member_col))).alias(array_col)
            for member_col, array_col in self._lists.items()
        ]
        keys = [F.hash(self.owner), self.owner] if hot_owners else [self.owner]
        return (
            self._pairs.groupBy(*keys)
            .agg(*member_arrays)
            .select(self.owner, *self._lists.values())
        )

    def flag(
        self, rows: DataFrame, *names: str, unlisted: DataFrame | None = None
    ) -> list[DataFrame]:
        """Replace the arrays from ``lists`` with one membership flag per member column.

        Returns DataFrames with disjoint owners, the first of which keeps the input partitioning.
        ``unlisted`` can supply a persisted subset of the oversized owners' pairs, limited to those
        that ``rows`` needs.
        """
        base_cols = rows.drop(*self._lists.values()).columns
        flag_cols = dict(zip(self._lists, names, strict=True))
        flag_exprs = [
            array_contains(self._lists[member_col], col(member_col))
            .eqNullSafe(True)
            .alias(flag_col)
            for member_col, flag_col in flag_cols.items()
        ]
        if self.unlisted is None:
            return [rows.select(*base_cols, *flag_exprs)]
        is_empty = sum(map(array_size, self._lists.values())) == 0
        # Spark infers no owner filter from this expression, so both branches reuse one shuffle.
        is_oversized = coalesce(is_empty, isnull(self.owner))
        fallback_df = rows.filter(is_oversized).select(*base_cols)
        pairs_df = self.unlisted if unlisted is None else unlisted
        for member_col, flag_col in flag_cols.items():
            fallback_df = flag_matching(
                fallback_df, pairs_df.select(self.owner, member_col), flag_col
            )
        return [rows.filter(~is_oversized).select(*base_cols, *flag_exprs), fallback_df]
