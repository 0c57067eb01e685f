"""Base classes for recommenders, defining the output schema and model persistence."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field, fields, replace
from typing import ClassVar, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfrank.sources.folders import Folder
from shelfrank.sources.hashed import HashLayout, WrittenTable, filter_by_keys
from shelfrank.sources.store import NotStoredError, commit_version, get_latest_version


class Recommender(ABC):
    """Interface for producing ranked recommendations. A hybrid recommender accepts any subclass."""

    @abstractmethod
    def recommend(
        self,
        history: DataFrame,
        users: DataFrame | None = None,
        top_n: int = 20,
        exclude_seen: bool = True,
    ) -> DataFrame:
        """Return up to ``top_n`` rows per user, with ``user_id``, 1-based ``rank``, ``book_id`` and ``score``.

        ``history`` has one rating per user and book, usually the training ratings. ``users`` contains the
        distinct target users and defaults to all users in ``history``.
        """


@dataclass(frozen=True)
class FittedModel(Recommender, ABC):
    """A recommender that can be saved and loaded because its fields are DataFrames and plain parameters."""

    # Key columns of the tables used for lookups. Each table is partitioned by its keys, with the last key hashed.
    LOOKUP_KEYS: ClassVar[Mapping[str, tuple[str, ...]]] = {}

    written: Mapping[str, WrittenTable] = field(
        default_factory=dict, kw_only=True, compare=False, repr=False
    )

    def with_options(self, **options) -> Self:
        """Return a copy with the same fitted tables and different scoring parameters, such as ``approximate=True``."""
        return replace(self, **options)

    def save(self, path: str) -> Self:
        """Save the model as a new version under ``path``, and return a copy backed by the saved tables."""
        values = {
            model_field.name: getattr(self, model_field.name)
            for model_field in fields(self)
            if model_field.compare
        }
        tables = {
            name: value
            for name, value in values.items()
            if isinstance(value, DataFrame)
        }
        spark = next(iter(tables.values())).sparkSession
        layouts = {
            name: HashLayout.fitting(tables[name], keys[-1])
            for name, keys in self.LOOKUP_KEYS.items()
        }

        def write_tables(target: Folder) -> None:
            for name, table in tables.items():
                if name in layouts:
                    layouts[name].write(
                        table, (target / name).path, within=self.LOOKUP_KEYS[name][:-1]
                    )
                else:
                    table.write.parquet((target / name).path)

        metadata = {
            "model": type(self).__name__,
            "parameters": {
                name: value for name, value in values.items() if name not in tables
            },
            "tables": {
                name: table.schema.toNullable().toDDL()
                for name, table in tables.items()
            },
            "layouts": layouts,
        }
        commit_version(Folder(spark, path), write_tables, metadata)
        return self.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the latest model version under ``path``, which must be of this class."""
        folder = Folder(spark, path)
        version = get_latest_version(folder)
        if version is None or version.info.get("model") != cls.__name__:
            raise NotStoredError(
                f"No fitted {cls.__name__} is stored at {path}; fit and save one first"
            )
        layouts = version.info.get("layouts", {})
        tables = {
            name: WrittenTable(
                spark,
                (folder / version.name / name).path,
                StructType.fromDDL(ddl),
                layouts.get(name),
            )
            for name, ddl in version.info["tables"].items()
        }
        return cls(
            **version.info["parameters"],
            **{name: table.rows for name, table in tables.items()},
            written=tables,
        )

    def is_written(self, table_name: str) -> bool:
        """Return whether the named field still references the saved table that ``load`` read."""
        return table_name in self.written and self.written[table_name].rows is getattr(
            self, table_name
        )

    def rows_for(self, table_name: str, keys: DataFrame) -> DataFrame:
        """Semi-join the named table with ``keys``. A saved model reads only the files for those keys."""
        if self.is_written(table_name):
            return filter_by_keys([self.written[table_name]], keys)[0]
        return getattr(self, table_name).join(keys, keys.columns, "left_semi")


def resolve_target_users(history: DataFrame, users: DataFrame | None) -> DataFrame:
    """Return the user ids to recommend for, defaulting to the distinct users in ``history``."""
    return (
        history.select("user_id").distinct()
        if users is None
        else users.select("user_id")
    )
