"""Tests that the as-of join shuffles each value only once."""

from shelfrank.operators.temporal import as_of_join
from tests.traffic import get_executed_plan


def test_shuffles_join_keys_and_timestamps_once_and_preserves_types(spark):
    events_df = spark.range(3).selectExpr(
        "id", "int(id div 3) as key", "timestamp_seconds(10 * id) as at"
    )
    states_df = spark.range(2).selectExpr(
        "id div 3 as key", "timestamp_seconds(5 + 10 * id) as at", "id + 7 as level"
    )
    joined_df = as_of_join(events_df, states_df, ["key"], "at")
    pre_shuffle_plan = get_executed_plan(joined_df).partition("Exchange")[2]
    assert (
        pre_shuffle_plan
        and "struct(" not in pre_shuffle_plan
        and "xxhash64" not in pre_shuffle_plan
    )
    assert joined_df.dtypes == [
        *events_df.dtypes,
        ("level", "bigint"),
        ("as_of", "timestamp"),
    ]
    actual = sorted(
        joined_df.selectExpr("id", "level", "unix_seconds(as_of)").collect()
    )
    assert actual == [(0, None, None), (1, 7, 5), (2, 8, 15)]
