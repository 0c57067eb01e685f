"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=hdfs:///checkpoints corpus_pipeline.py TABLES OUTPUT

``TABLES`` contains ``documents``, ``labels`` and ``benchmark`` as Parquet. Each stage is persisted under ``OUTPUT``
before the next one reads it, and an interrupted run resumes from its last completed stage.

Every stage processes texts without truncation, returns an empty table for empty input, and drops any input columns
outside the ``documents`` schema.
"""

import argparse
import hashlib
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from shelfrank.llm.decontamination import find_contamination
from shelfrank.llm.line_dedup import remove_boilerplate
from shelfrank.llm.queries import (
    PACKING_TOKENIZER,
    fit_quality_classifier,
    build_packed_pieces,
)
from shelfrank.llm.simhash import drop_near_duplicates
from shelfrank.llm.tokenizing import resolve_tokenizer_path
from shelfrank.operators.partitioning import spread
from shelfrank.session import build_session
from shelfrank.sources.folders import Folder
from shelfrank.sources.store import open_store

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
INPUT_TABLES = ("documents", "labels", "benchmark")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality, abusive and wordless texts using a classifier fitted on these documents.

    Documents scoring exactly 0.5 are kept. Duplicate rows are either all kept or all dropped.
    """
    docs = _select_document_columns(docs)
    classifier = fit_quality_classifier(
        docs, spark.read.parquet(f"{sf_dir}/labels.parquet")
    )
    return classifier.classify(docs).filter("keep").select(*DOCUMENT_COLUMNS)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines and recompute ``n_chars``.

    No rows are dropped, and a line that appears on exactly 1% of the pages is kept. Null texts stay null. Duplicate
    rows count as one page.
    """
    cleaned = remove_boilerplate(_select_document_columns(docs), host="source")
    return cleaned.withColumn("n_chars", length("text").cast("bigint")).select(
        *DOCUMENT_COLUMNS
    )


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near-duplicates.

    Texts without words form a single cluster. Null ids sort last, and duplicate rows collapse to one.
    """
    return drop_near_duplicates(
        _select_document_columns(docs), shingle=4, max_distance=4
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap benchmark passages by 5% or more.

    Texts without words are kept. Duplicate rows are either all kept or all dropped.
    """
    flagged = find_contamination(
        _select_document_columns(docs),
        spark.read.parquet(f"{sf_dir}/benchmark.parquet"),
        window=13,
    )
    return flagged.filter("not contaminated").select(*DOCUMENT_COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row and return its pieces packed into 1,024-token sequences. Null texts are treated as empty."""
    return build_packed_pieces(_select_document_columns(docs))


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_near_copies),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the final output. Empty input yields an empty table."""
    input_folder = Folder(spark, sf_dir)
    input_fingerprints = [
        (input_folder / f"{name}.parquet").fingerprint() for name in INPUT_TABLES
    ]
    store = open_store(spark, output)
    vocabulary_hash = hashlib.sha256(
        Path(resolve_tokenizer_path(PACKING_TOKENIZER)).read_bytes()
    ).hexdigest()
    store.pin({"inputs": input_fingerprints, "vocabulary": vocabulary_hash})
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store.stage(name, partial(stage, spark, docs, sf_dir))
    return docs


def _select_document_columns(docs: DataFrame) -> DataFrame:
    """Select the document columns and distribute rows across all cores. Dropping other columns avoids name clashes."""
    return spread(docs.select(*DOCUMENT_COLUMNS), "doc_id")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    parser.add_argument("tables")
    parser.add_argument("output")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables, arguments.output)
