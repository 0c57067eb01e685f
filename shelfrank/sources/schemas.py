"""Schemas of the input tables."""

from collections.abc import Iterable
from dataclasses import dataclass


class InputError(ValueError):
    """Raised when an input table or one of its required columns is missing."""


@dataclass(frozen=True)
class TableSchema:
    """A table's column types and optional columns."""

    types: dict[str, str]
    optional: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(f"{name} {dtype}" for name, dtype in self.types.items())

    @property
    def required(self) -> list[str]:
        """The names of the required columns."""
        return [name for name in self.types if name not in self.optional]


RATINGS_SCHEMA = TableSchema(
    dict(
        seq="bigint",
        user_id="bigint",
        book_id="bigint",
        rating="double",
        date_added="timestamp",
    ),
    optional=("date_added",),
)

SCHEMAS = {
    "ratings": RATINGS_SCHEMA,
    "new_ratings": RATINGS_SCHEMA,
    "rating_lines": TableSchema(
        dict(file_name="string", line_no="bigint", line_text="string")
    ),
    "books": TableSchema(
        dict(
            book_id="bigint",
            ext_book_id="bigint",
            original_title="string",
            authors="string",
            publication_year="int",
            description="string",
        ),
        optional=("authors", "publication_year", "description"),
    ),
    "tags": TableSchema(dict(row_no="bigint", tag_id="bigint", tag_name="string")),
    "book_tags": TableSchema(
        dict(link_no="bigint", ext_book_id="bigint", tag_id="bigint")
    ),
    "stop_words": TableSchema(dict(word="string")),
    "model_lists": TableSchema(
        dict(user_id="bigint", model_name="string", list_pos="int", book_id="bigint")
    ),
    "documents": TableSchema(dict(doc_id="bigint", text="string")),
    "embeddings": TableSchema(dict(vec_id="bigint", embedding="array<double>")),
}


def require_columns(
    table_name: str, actual_columns: Iterable[str], required_columns: Iterable[str]
) -> None:
    """Raise an ``InputError`` naming the table and columns if any required column is missing."""
    missing_columns = sorted(set(required_columns) - set(actual_columns))
    if missing_columns:
        raise InputError(
            f"Input '{table_name}' lacks required column(s): {', '.join(missing_columns)}"
        )
