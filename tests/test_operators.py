import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id, when, xxhash64

from tests import brute_force
from tests.compare import to_multiset
from tests.settings import MANY_TASKS_CONF, NO_BROADCAST_CONF, configured
from tests.tables import make_df
from tunewright.operators.changes import updated
from tunewright.operators.components import find_connected_components
from tunewright.operators.cover import greedy_cover
from tunewright.operators.edit_distance import edit_distance_join
from tunewright.operators.inversions import count_inversions
from tunewright.operators.joins import (
    anti_join,
    flag_matching,
    semi_join,
    lookup_join,
    tiled_join,
)
from tunewright.operators.ranking import (
    first_per_key,
    with_row_number,
    with_row_number_per_key,
)
from tunewright.operators.similar_sets import find_similar_sets

AGGRESSIVE_SKEW_JOIN_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.fixture
def rng():
    return random.Random(3)


def max_partition_size(df) -> int:
    return max(
        Counter(row[0] for row in df.select(spark_partition_id()).collect()).values()
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_splits_skewed_partition_with_aggregated_lookup(spark, how):
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    df = spark.range(30_000, numPartitions=8).select(
        skewed_key.alias("key"), xxhash64("id")
    )
    lookup_df = (
        spark.range(20_000)
        .groupBy(col("id").cast("int").cast("long").alias("key"))
        .count()
    )
    with configured(
        spark, NO_BROADCAST_CONF | MANY_TASKS_CONF | AGGRESSIVE_SKEW_JOIN_CONF
    ):
        joined_df = lookup_join(df, lookup_df, ["key"], how)
        expected_df = df.join(lookup_df, "key", how)
        assert to_multiset(joined_df) == to_multiset(expected_df)
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_existence_joins_ignore_duplicate_keys_and_never_match_null(spark):
    df = make_df(spark, "name key", [("a", 1), ("a", 1), ("b", 2), ("c", None)])
    keys_df = make_df(spark, "key", [(1,), (1,), (None,)])
    assert to_multiset(semi_join(df, keys_df)) == to_multiset([("a", 1), ("a", 1)])
    assert to_multiset(anti_join(df, keys_df)) == to_multiset([("b", 2), ("c", None)])
    assert to_multiset(
        flag_matching(df, keys_df, "found").select("found")
    ) == to_multiset([[True], [False]] * 2)


def test_tiled_join_distributes_hot_key_and_matches_inner_join(spark):
    keys = [0] * 60 + [1, 2, 2, None]
    left_df = make_df(spark, "a key", [*enumerate([*keys, 3]), (0, 0)])
    right_df = make_df(spark, "b key", enumerate([*keys, 4]))
    with configured(spark, MANY_TASKS_CONF):
        joined_df = tiled_join(left_df, right_df, ["key"], tile_rows=8)
        assert to_multiset(joined_df) == to_multiset(left_df.join(right_df, "key"))
        assert max_partition_size(joined_df) < 60 * 60 / 3


def test_first_per_key_sorts_nulls_first_and_keeps_null_keys(spark):
    rows = [("x", "k", 2), ("y", "k", None), ("b", None, 1), ("a", None, 1)]
    result_df = first_per_key(make_df(spark, "name key rank", rows), ["key"], ["rank"])
    assert to_multiset(result_df) == to_multiset([("y", "k", None), ("a", None, 1)])


def test_row_numbers_are_consecutive_across_partitions(spark, rng):
    values = [None, *rng.sample(range(10_000), 700)]
    with configured(spark, MANY_TASKS_CONF):
        numbered_df = with_row_number(
            make_df(spark, "value", zip(values)), ["value"], "no"
        )
        assert max_partition_size(numbered_df) < 300
    sorted_values = [None, *sorted(values[1:])]
    assert [(row.no, row.value) for row in numbered_df.collect()] == list(
        enumerate(sorted_values, 1)
    )


def test_row_number_per_key_handles_group_spanning_partitions(spark):
    group_sizes = {"a": 3, "hot": 500, "z": 1}
    rows = [(key, -i) for key, size in group_sizes.items() for i in range(1, size + 1)]
    with configured(spark, MANY_TASKS_CONF):
        numbered_df = with_row_number_per_key(
            make_df(spark, "key value", rows), ["key"], [desc("value")], "no"
        )
        assert to_multiset(numbered_df) == to_multiset(
            (key, value, -value) for key, value in rows
        )


def test_update_can_set_null_and_ignores_unmatched_keys(spark):
    target_df = make_df(
        spark, "value id other", [("old", 1, "x"), ("old", 2, "y"), ("old", 3, "z")]
    )
    updates_df = make_df(spark, "id value", [(1, "new"), (2, None), (9, "lost")])
    expected = [("new", 1, "x"), (None, 2, "y"), ("old", 3, "z")]
    assert to_multiset(updated(target_df, updates_df, ["id"])) == to_multiset(expected)


def test_count_inversions_matches_brute_force(spark, rng):
    value_ranges = {
        "ties": (0, 4),
        "narrow": (-20, 20),
        "wide": (0, 5000),
        "extreme": (-(2**31), 2**31 - 1),
    }
    groups = {
        key: [(rng.randint(*bounds), rng.randint(*bounds)) for _ in range(150)]
        + [bounds, bounds[::-1]]
        for key, bounds in value_ranges.items()
    }
    groups |= {"single": [(1, 1)], "reversed": [(i, -i) for i in range(1100)]}
    df = make_df(
        spark, "key x y", [(key, *point) for key in groups for point in groups[key]]
    )
    assert dict(count_inversions(df, "key", "x", "y").collect()) == {
        key: sum((p[0] - q[0]) * (p[1] - q[1]) < 0 for p, q in combinations(points, 2))
        for key, points in groups.items()
    }


def test_connected_components_handle_long_chains_and_hubs(spark, rng):
    chain = rng.sample(range(1000, 1200), 200)
    edges = [*zip(chain, chain[1:]), *((500, leaf) for leaf in range(400, 600))]
    edges += [(1, 1), (2, 3), (3, 2), (3, 4), (4, 2)]
    expected = {
        node: min(component)
        for component in (chain, range(400, 600), [2, 3, 4])
        for node in component
    }
    roots_df = find_connected_components(make_df(spark, "one other", edges))
    assert to_multiset(roots_df) == to_multiset(
        (node, root) for node, root in expected.items() if node != root
    )


@pytest.mark.parametrize("shortlist", [2, 500])
def test_greedy_cover_matches_reference_for_any_shortlist_size(spark, rng, shortlist):
    memberships = [(f"set{rng.randrange(14)}", rng.randrange(16)) for _ in range(70)]
    selected_sets = greedy_cover(
        make_df(spark, "s m", memberships), "s", "m", 10, shortlist
    )
    assert selected_sets == brute_force.greedy_max_coverage(memberships, 10)
    assert len(selected_sets) < 10


@pytest.mark.parametrize("max_edits", [1, 2])
def test_edit_distance_join_matches_brute_force(spark, rng, max_edits):
    def generate_rows():
        texts = ("".join(rng.choices("ab🎵", k=rng.randrange(10))) for _ in range(220))
        return sorted({(rng.choice("xy"), text) for text in texts})

    left_rows = generate_rows()
    right_rows = generate_rows()
    joined_df = edit_distance_join(
        make_df(spark, "g a", left_rows),
        make_df(spark, "g b", right_rows),
        "a",
        "b",
        ["g"],
        max_edits,
    )
    pairs = [
        (left_key, a, b, brute_force.edit_distance(a, b))
        for left_key, a in left_rows
        for right_key, b in right_rows
        if left_key == right_key
    ]
    assert to_multiset(joined_df) == to_multiset(
        pair for pair in pairs if pair[3] <= max_edits
    )


def test_similar_sets_have_no_false_positives_and_high_recall(spark, rng):
    sets = []
    for _ in range(80):
        base = [0, *rng.sample(range(1, 500), rng.choice([3, 4, 9, 30]))]
        sets += [set(base[: len(base) - rng.choice([0, 0, 1, 2, 3])]) for _ in range(5)]
    rows = [
        (set_id, member) for set_id, members in enumerate(sets) for member in members
    ] * 2
    expected = {
        (id_a, id_b, len(set_a & set_b), len(set_a & set_b) / len(set_a | set_b))
        for (id_a, set_a), (id_b, set_b) in combinations(enumerate(sets), 2)
        if min(len(set_a), len(set_b)) >= 5
        and len(set_a & set_b) / len(set_a | set_b) >= 0.8
    }
    actual = [
        tuple(row)
        for row in find_similar_sets(make_df(spark, "s m", rows), 0.8, 5).collect()
    ]
    false_negatives = expected - set(actual)
    assert len(actual) == len(set(actual)) and set(actual) <= expected
    assert len(expected) > 150 and len(false_negatives) <= 0.02 * len(expected)
    assert all(similarity < 1 for *_, similarity in false_negatives)
