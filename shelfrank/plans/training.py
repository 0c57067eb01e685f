"""Fit and store the five recommenders. An interrupted run resumes by fitting only the unfinished models."""

from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, max_by

from shelfrank.concurrency import run_concurrently_by_name
from shelfrank.models import (
    ContentModel,
    ItemBasedModel,
    PopularityModel,
    PrunedItemModel,
    SvdModel,
    TowerSettings,
    TwoTowerModel,
)
from shelfrank.models.base import FittedModel
from shelfrank.operators.nearest_approx import ApproxSearchParams
from shelfrank.operators.splitting import TRAIN_RATIO, Holdout
from shelfrank.operators.terms import NGramTokenizer
from shelfrank.plans.preparation import BASIC_TABLES, split_stage
from shelfrank.sources.dataset import Dataset
from shelfrank.sources.literals import create_literal_df
from shelfrank.sources.store import NotStoredError, Store

MODEL_TABLES = (*BASIC_TABLES, "stop_words")

MODEL_CLASSES = {
    "popularity": PopularityModel,
    "content": ContentModel,
    "cf": ItemBasedModel,
    "cf_pruned": PrunedItemModel,
    "svd": SvdModel,
    "tower": TwoTowerModel,
}
STANDARD_MODELS = ("popularity", "content", "cf", "svd", "tower")


@dataclass(frozen=True)
class ModelSettings:
    """Train/test split settings and model hyperparameters.

    ``term_words`` is the (min, max) n-gram range of content terms. ``seed`` controls all randomness, including
    the two-tower model's. ``approximate`` applies to all vector searches and to the pruned item neighbours.
    """

    train_ratio: float = TRAIN_RATIO
    min_ratings: int = 1
    max_terms: int = 1000
    term_words: tuple[int, int] = (1, 2)
    similarity: str = "cosine"
    n_neighbours: int = 10
    kept_neighbours: int = 50
    n_factors: int = 50
    tower: TowerSettings = TowerSettings()
    approximate: bool = False
    effort: ApproxSearchParams = ApproxSearchParams()
    seed: int = 42

    def of_model(self, name: str) -> dict:
        """Return only the settings that the named model depends on."""
        search_options = {"approximate": self.approximate, "effort": self.effort}
        similarity_params = {
            "metric": self.similarity,
            "n_neighbours": self.n_neighbours,
        }
        return {
            "popularity": {"min_ratings": self.min_ratings},
            "content": {
                "max_terms": self.max_terms,
                "term_words": self.term_words,
                "search": search_options,
            },
            "cf": similarity_params,
            "cf_pruned": {"keep": self.kept_neighbours, "approximate": self.approximate}
            | similarity_params,
            "svd": {
                "n_factors": self.n_factors,
                "seed": self.seed,
                "search": search_options,
            },
            "tower": {
                "settings": replace(self.tower, seed=self.seed),
                "search": search_options,
            },
        }[name]


def train_models(
    data: Dataset, store: Store, settings: ModelSettings = ModelSettings()
) -> tuple[Holdout, dict[str, FittedModel]]:
    """Store and return the train/test split and all five models, each saved under ``models/<name>``."""
    store.pin(asdict(settings) | {"inputs": data.fingerprint(*MODEL_TABLES)})
    split = split_stage(data.ratings, store, settings.train_ratio)
    return split, load_or_fit_models(
        STANDARD_MODELS, split.train, data, store, settings
    )


def load_or_fit_models(
    names: Iterable[str],
    train: DataFrame,
    data: Dataset,
    store: Store,
    settings: ModelSettings,
) -> dict[str, FittedModel]:
    """Run ``load_or_fit_model`` concurrently for each name."""
    return run_concurrently_by_name(
        store.spark,
        names,
        lambda name: load_or_fit_model(name, train, data, store, settings),
    )


def load_or_fit_model(
    name: str, train: DataFrame, data: Dataset, store: Store, settings: ModelSettings
) -> FittedModel:
    """Load the named model from the store, or fit and save it if it is missing."""
    try:
        return load_model(store, name)
    except NotStoredError:
        return _fit_model(name, train, data, store, settings.of_model(name)).save(
            store.path(f"models/{name}")
        )


def load_model(store: Store, name: str) -> FittedModel:
    """Load a stored model for scoring. Raises ``NotStoredError`` if it was never fitted."""
    return MODEL_CLASSES[name].load(store.spark, store.path(f"models/{name}"))


def fit_content_model(
    data: Dataset, max_terms: int = 1000, term_words: tuple[int, int] = (1, 2)
) -> ContentModel:
    """Fit the content model's vectors on a dataset's catalogue."""
    terms = NGramTokenizer(data.stop_words, *term_words).split_profiles(
        data.books, data.book_tags, data.tags
    )
    return ContentModel.fit(terms, data.books.count(), max_terms=max_terms)


def describe_models(models: Mapping[str, FittedModel], train: DataFrame) -> DataFrame:
    """Return the size of each of the five models and one metric (``figure``) for monitoring it across runs.

    The metrics are the highest mean rating (popularity), the sparsity of the term weights (content), the number
    of book pairs (cf), the explained variance (svd) and the final loss (tower).
    """
    popularity, content, cf, svd, tower = (models[name] for name in STANDARD_MODELS)
    queries = {
        "train": train.agg(count_distinct("book_id"), count_distinct("user_id")),
        "popularity": popularity.figures.agg(F.max("mean_rating")),
        "content": content.shape().select("n_columns", 1 - col("filled_pct") / 100),
        "svd": svd.spectrum.agg(max_by("cumulative_ratio", "component")),
        "tower": tower.history.agg(max_by("loss", "epoch")),
    }
    stats = run_concurrently_by_name(
        train.sparkSession, queries, lambda name: queries[name].first()
    )
    rows = [
        ("popularity", *stats["train"], None, *stats["popularity"]),
        ("content", content.n_books, None, *stats["content"]),
        ("cf", *stats["train"], None, float(cf.n_pairs())),
        ("svd", *stats["train"], svd.n_factors, *stats["svd"]),
        ("tower", *stats["train"], tower.n_factors, *stats["tower"]),
    ]
    schema = "model string, n_books long, n_users long, n_dims int, figure double"
    return create_literal_df(train.sparkSession, rows, schema)


def _fit_model(
    name: str, train: DataFrame, data: Dataset, store: Store, params: dict
) -> FittedModel:
    """Fit a model using only the settings in ``params``, so that they are guaranteed to identify the result."""
    search_options = params.pop("search", {})
    match name:
        case "content":
            return (
                fit_content_model(data, **params)
                .with_options(**search_options)
                .with_neighbours()
            )
        case "cf_pruned":
            return (
                PrunedItemModel.fit_approximately
                if params.pop("approximate")
                else PrunedItemModel.fit
            )(train, **params)
        case "tower":
            params["progress"] = store.child("tower_epochs")
    return MODEL_CLASSES[name].fit(train, **params).with_options(**search_options)
