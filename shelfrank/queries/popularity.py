"""Queries for the popularity baseline model."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.models import PopularityModel
from shelfrank.operators.evaluation import compute_mean_metrics
from shelfrank.operators.lists import union_model_lists
from shelfrank.operators.splitting import create_holdout
from shelfrank.plans.derived import update_book_figures
from shelfrank.plans.ledger import upsert_ratings, get_or_assign_batch_step
from shelfrank.sources.dataset import Dataset
from shelfrank.sources.literals import create_literal_df
from shelfrank.sources.store import open_store


def popularity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every book in the train split or catalogue with its rank by mean train rating and a score in [0, 1]."""
    data = Dataset(spark, data_dir)
    scored_books = PopularityModel.fit(
        create_holdout(data.ratings).train
    ).score_catalogue(data.books)
    return scored_books.select(
        "book_id", "rank", "n_ratings", "mean_rating", "rating_std", "score"
    )


def popularity_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the 20 highest-rated unseen books to each test user."""
    split = create_holdout(Dataset(spark, data_dir).ratings)
    return PopularityModel.fit(split.train).recommend(split.train, split.test_users)


def popularity_baseline_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and split the ratings, then evaluate popularity recommendations at k = 5, 10 and 20."""
    split = create_holdout(Dataset(spark, data_dir).ratings)
    lists = union_model_lists(
        {
            "popularity": PopularityModel.fit(split.train).recommend(
                split.train, split.test_users
            )
        }
    )
    models = create_literal_df(spark, [("popularity",)], "model_name string")
    metrics = compute_mean_metrics(lists, split.relevant, models, ks=(5, 10, 20))
    return metrics.filter("n_users > 0").drop("model_name")


def popularity_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the model built from historical ratings, upsert the new batch, and return current and previous ranks."""
    data = Dataset(spark, data_dir)
    store = open_store(spark, output)
    upsert_ratings(data.ratings, store, [update_book_figures])
    batch_step = get_or_assign_batch_step(store, data.fingerprint("new_ratings"))
    upsert_ratings(data.new_ratings, store, [update_book_figures])
    before, after = (
        PopularityModel(store.table("book_figures", step=step).read()).ranking()
        for step in (batch_step, None)
    )
    previous_ranks = before.selectExpr("book_id", "rank as previous_rank")
    return after.select("book_id", "n_ratings", "mean_rating", "rank").join(
        previous_ranks, "book_id", "left"
    )
