"""Batch and streaming readers for a directory of Parquet input tables."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shelfrank.sources.folders import Folder, digest
from shelfrank.sources.schemas import SCHEMAS, InputError, require_columns
from shelfrank.sources.store import StoredTable

# Maximum input size per micro-batch, so that a backlog is processed in bounded batches.
MAX_BATCH_BYTES = 8 * 2**30


def _table(name: str) -> cached_property:
    return cached_property(lambda dataset: dataset.read(name))


class Dataset:
    """The input tables under a path, each validated on first access.

    A table is either the file or directory ``<name>.parquet``, or the stored table ``<name>`` written by a loader.
    """

    ratings = _table("ratings")
    new_ratings = _table("new_ratings")
    rating_lines = _table("rating_lines")
    books = _table("books")
    tags = _table("tags")
    book_tags = _table("book_tags")
    stop_words = _table("stop_words")
    model_lists = _table("model_lists")
    documents = _table("documents")
    embeddings = _table("embeddings")

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def read(self, name: str) -> DataFrame:
        """Read a table and cast it to its declared schema, filling missing optional columns with null."""
        location = self._locate(name)
        is_plain_parquet = location.path.endswith(".parquet")
        df = (
            self.spark.read.parquet(location.path)
            if is_plain_parquet
            else StoredTable(location).read()
        )
        schema, actual_columns = SCHEMAS[name], df.columns
        require_columns(name, actual_columns, schema.required)
        return df.selectExpr(
            *(
                f"cast({column if column in actual_columns else 'null'} as {dtype}) as {column}"
                for column, dtype in schema.types.items()
            )
        )

    def require(self, *names: str) -> None:
        """Validate the named tables eagerly so that a long-running job fails fast."""
        for name in names:
            getattr(self, name)

    def fingerprint(self, *names: str) -> str:
        """Validate the tables and hash their file listings so that a resumed job can detect changed input."""
        self.require(*names)
        return digest([self._locate(name).fingerprint() for name in names])

    def stream(self, name: str) -> DataFrame:
        """Read ``<name>.parquet`` as a streaming DataFrame."""
        self.require(name)
        # The file stream source needs a directory or a glob; the braces form a glob that also matches a single file.
        return read_stream(self.spark, (self.folder / f"{{{name}.parquet}}").path, name)

    def _locate(self, name: str) -> Folder:
        parquet_location = self.folder / f"{name}.parquet"
        stored_location = self.folder / name
        if parquet_location.exists():
            return parquet_location
        if StoredTable(stored_location).exists():
            return stored_location
        raise InputError(f"Input '{name}' is missing from {self.folder.path}")


def read_stream(
    spark: SparkSession,
    path: str,
    table_name: str = "ratings",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files under ``path`` in bounded micro-batches, using the table's declared schema."""
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": MAX_BATCH_BYTES}
    )
    return (
        spark.readStream.schema(SCHEMAS[table_name].ddl)
        .options(**rate_limit)
        .parquet(path)
    )
