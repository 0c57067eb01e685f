"""Tests for the query plan and partitioning properties needed to handle large and skewed inputs."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, size, spark_partition_id

from shelfrank import limits
from shelfrank.operators.ordering import with_row_numbers, top_k
from shelfrank.operators.partitioning import (
    by_tile,
    find_hot_keys,
    join_lookup,
    salted_join,
)
from shelfrank.operators.shards import (
    ShardedRatings,
    get_min_shard_count,
    get_default_shard_count,
)
from shelfrank.operators.visits import VisitPlan
from shelfrank.queries.preparation import temporal_split
from shelfrank.sources.scratch import ScratchArea
from tests.building import settings

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": False}


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half of the rows have key 0."""
    return spark.range(40_000).selectExpr(
        "id", "if(id % 2 = 0, 0, id) as key", "xxhash64(id) as payload"
    )


def largest_partition_fraction(df) -> float:
    return (
        df.groupBy(spark_partition_id())
        .count()
        .agg(F.max("count") / F.sum("count"))
        .first()[0]
    )


def test_temporal_split_shuffles_once_with_column_pruning_and_filter_pushdown(
    spark, small_dir, plan_of
):
    plan = plan_of(temporal_split(spark, small_dir))
    assert plan.count("Exchange") == 1
    assert "date_added" not in plan and "PushedFilters: [IsNotNull" in plan


def test_top_k_applies_group_limit_before_shuffle(skewed, plan_of):
    assert (
        "WindowGroupLimit"
        in plan_of(top_k(skewed, ["key"], ["payload"], 3)).partition("Exchange")[2]
    )


def test_top_k_with_large_k_limits_salted_buckets_first(skewed, plan_of):
    top_df = top_k(skewed, ["key"], [desc("id")], 1500)
    assert "pmod(xxhash64" in plan_of(top_df)
    assert (
        top_df.filter("key = 0 and rank = (40000 - id) / 2").count()
        == top_df.filter("key = 0").count()
        == 1500
    )


def test_row_numbers_are_exact_across_partitions(spark, skewed):
    with settings(spark, NO_COALESCING):
        numbered_df = with_row_numbers(skewed, [desc("id")], "position")
        assert numbered_df.filter("position = 40000 - id").count() == 40_000
        assert largest_partition_fraction(numbered_df.filter("position > 0")) < 0.5


def test_salted_join_spreads_hot_key_across_partitions(spark, skewed):
    right_df = spark.range(10).toDF("key")
    with settings(spark, NO_BROADCAST):
        joined_df = salted_join(
            skewed, right_df, "key", find_hot_keys(skewed, ["key"], 500), deal_by="id"
        )
        assert (
            joined_df.count() == 20_005 and largest_partition_fraction(joined_df) < 0.3
        )


def test_lookup_join_allows_aqe_skew_join_optimization(spark, skewed, plan_of):
    small_partition_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, NO_BROADCAST | small_partition_conf):
        joined_df = join_lookup(skewed, skewed.groupBy("key").count(), "key")
        assert len(joined_df.collect()) == 40_000
        assert "skew=true" in plan_of(joined_df)


def test_tile_load_is_bounded_with_hot_book_and_user(spark):
    ratings_df = spark.range(9000).selectExpr(
        "if(id % 30 = 1, -1, id div 3) as user_id",
        "if(id % 3 = 0, -1, pmod(hash(id), 1500)) as book_id",
    )
    with settings(spark, {limits.TILE_PAIRS.setting: 4_000}):
        tiles = VisitPlan.measure(ratings_df, ratings_df, n_parts=2).visits(
            ratings_df, ratings_df
        )
        loads_df = tiles.agg(
            F.sum(size("target_book_id") * size("rated_book_id")).alias("load")
        )
        total_load, max_load = loads_df.agg(F.sum("load"), F.max("load")).first()
    assert total_load == ratings_df.join(ratings_df, "user_id").count()
    assert max_load < 2 * 4_000


@pytest.mark.parametrize(
    ("n_books", "n_shards"), [(200, 8), (10**9, 40)], ids=["few books", "no book twice"]
)
def test_shards_are_enlarged_only_when_id_cardinality_is_low(spark, n_books, n_shards):
    ratings_df = spark.range(40_000).selectExpr(
        "id div 20 as user_id", f"id % {n_books} as book_id"
    )
    with settings(spark, {limits.SHARD_RATINGS.setting: 1_000}):
        assert (
            get_default_shard_count(ratings_df, 40_000),
            get_min_shard_count(ratings_df, 40_000),
        ) == (40, n_shards)


def test_step_shuffles_vectors_but_not_cached_ratings(spark, plan_of):
    def count_ratings(shard, received):
        return {"book": shard.books.send(shard.books.counts[:, None].astype(float))}

    ratings_df = spark.range(600).selectExpr(
        "id div 6 as user_id", "id % 50 as book_id", "1d as value"
    )
    with ScratchArea(spark) as scratch:
        shards = ShardedRatings.build(ratings_df, 600, 3, scratch)
        step_df = shards.step(
            count_ratings, scratch.materialize(shards.step(count_ratings))
        )
        plan_above_scan, scan, _ = plan_of(step_df).partition("InMemoryTableScan")
        assert scan and "Exchange" not in plan_above_scan
        assert shards.means(step_df).count() == 50
    assert not shards.packed.is_cached


@pytest.mark.parametrize(("n_tiles", "shuffle_partitions"), [(12, 3), (5, 200)])
def test_cogroup_runs_one_task_per_tile(spark, n_tiles, shuffle_partitions):
    df = spark.range(100).withColumn("tile", col("id") % n_tiles)
    with settings(spark, {"spark.sql.shuffle.partitions": shuffle_partitions}):
        cogrouped = by_tile(df, n_tiles).cogroup(by_tile(df, n_tiles))
        result_df = cogrouped.applyInArrow(
            lambda left, right: pa.table({"same": [left.shape == right.shape]}),
            "same boolean",
        )
        assert sorted(result_df.select(spark_partition_id(), "same").collect()) == [
            (n, True) for n in range(n_tiles)
        ]
