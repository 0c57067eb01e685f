"""Tests that stages which buffer several copies of their rows use smaller, bounded partitions."""

import pytest

from shelfrank.operators import partitioning
from shelfrank.operators.splitting import label_split
from shelfrank.queries import fusion
from tests.building import write_tables
from tests.traffic import get_executed_plan

# Synthetic recommendation lists: two models recommend the same book to every user.
SUPPLIED_LIST_ROWS = [
    (user, model, 1, 7) for user in range(4_000) for model in ("chart", "shelf")
]


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 2_000)


def test_split_partitions_leave_headroom_for_aggregation_and_sorts(spark, small_tasks):
    ratings_df = spark.range(8_000).selectExpr(
        "id as seq",
        "id div 5 as user_id",
        "id as book_id",
        "4d as rating",
        "timestamp_seconds(id) as date_added",
    )
    result = (
        label_split(ratings_df)
        .selectExpr("spark_partition_id() as task", "split")
        .toPandas()
    )
    assert result["task"].value_counts().max() < 700
    assert result["split"].value_counts().to_dict() == {"train": 6_400, "test": 1_600}


def test_fusion_shuffles_once_into_bounded_partitions(spark, tmp_path, small_tasks):
    fused_df = fusion.lists_fuse(
        spark, write_tables(tmp_path, model_lists=SUPPLIED_LIST_ROWS)
    )
    assert get_executed_plan(fused_df).count("Exchange") == 1
    partition_sizes = (
        fused_df.where("n_models = 2")
        .selectExpr("spark_partition_id()")
        .toPandas()
        .value_counts()
    )
    assert partition_sizes.sum() == 4_000 and partition_sizes.max() < 350


def test_model_shares_reuse_fusion_partitioning(spark, tmp_path, small_tasks):
    shares_df = fusion.fusion_model_shares(
        spark, write_tables(tmp_path, model_lists=SUPPLIED_LIST_ROWS)
    )
    assert get_executed_plan(shares_df).count("Exchange hashpartitioning") == 1
    assert [row.n_chosen for row in shares_df.collect()] == [4_000, 4_000, 0, 0]
