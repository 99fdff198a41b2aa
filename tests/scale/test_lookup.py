"""Test the shuffle overhead of a lookup join on numeric keys."""

from unittest.mock import patch

from tunewright.operators.joins import lookup_join


def test_numeric_join_key_adds_only_one_bit_per_row(spark):
    df = spark.range(500)
    with patch.object(
        type(df), "join", autospec=True, side_effect=type(df).join
    ) as join_spy:
        assert lookup_join(df, spark.range(200), ["id"]).count() == 200
    assert join_spy.call_args.args[0].drop("id").distinct().count() == 2
