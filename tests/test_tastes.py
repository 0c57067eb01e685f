"""Tests that tag preferences are aggregated within each user's partition."""

from shelfrank.operators.tastes import compute_tag_preferences
from tests.test_blocks import RATINGS, train_ratings
from tests.traffic import get_executed_plan


def test_ratings_are_shuffled_before_tags_are_exploded(spark):
    book_tags_df = spark.range(12).selectExpr(
        "id as book_id", "if(id < 6, 'early', 'late') as tag_name"
    )
    preferences_df = compute_tag_preferences(train_ratings(spark), book_tags_df, 12)
    downstream_plan, explode_node, _ = get_executed_plan(preferences_df).partition(
        "Generate explode(tags"
    )
    assert explode_node and "Exchange hashpartitioning" not in downstream_plan
    n_liked = dict(
        preferences_df.filter("tag_name = 'early'")
        .select("user_id", "n_liked")
        .collect()
    )
    assert n_liked == {
        user: n for user, n in enumerate((RATINGS[:, :6] >= 4).sum(axis=1)) if n
    }
