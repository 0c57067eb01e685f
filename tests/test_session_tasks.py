"""Tests that sessionization scales to longer logs by adding tasks rather than growing them."""

from pyspark.sql.functions import count, count_distinct, spark_partition_id

from shelfrank.operators import partitioning
from shelfrank.operators.sessions import with_session_start


def test_sessionization_bounds_ratings_per_task(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 500)
    ratings_df = spark.range(20_000).selectExpr(
        "id as seq", "id div 4 as user_id", "timestamp_seconds(id) as date_added"
    )
    by_task = (
        with_session_start(ratings_df)
        .withColumn("task", spark_partition_id())
        .groupBy("task")
    )
    n_ratings, n_sessions = zip(
        *by_task.agg(count("*"), count_distinct("session_start")).drop("task").collect()
    )
    assert max(n_ratings) < 1_000 and sum(n_sessions) == 5_000
