"""TF-IDF: fit a size-limited vocabulary on one corpus and use it to compute L2-normalised vectors for any corpus."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    desc,
    ln,
    row_number,
    sort_array,
    sqrt,
    struct,
)


def fit_vocabulary(
    term_counts: DataFrame,
    n_texts: int,
    max_terms: int = 1000,
    min_doc_freq: int = 1,
    max_doc_fraction: float = 0.95,
) -> DataFrame:
    """Select the most frequent terms from ``count_terms`` whose document frequency is within the given bounds.

    Columns: ``term``, ``term_idx`` (in code point order), ``occurrences``, ``n_texts`` (document frequency)
    and smoothed ``idf``. The ``n_texts`` argument must include texts that have no terms.
    """
    term_stats = (
        term_counts.groupBy("term")
        .agg(F.sum("occurrences").alias("occurrences"), count("*").alias("n_texts"))
        .filter(col("n_texts").between(min_doc_freq, max_doc_fraction * n_texts))
    )
    top_terms = term_stats.orderBy(desc("occurrences"), "term").limit(max_terms)
    return top_terms.select(
        "term",
        (row_number().over(Window.orderBy("term")) - 1).alias("term_idx"),
        "occurrences",
        "n_texts",
        (ln((1 + n_texts) / (1 + col("n_texts"))) + 1).alias("idf"),
    )


def compute_tfidf_weights(
    terms: DataFrame, key: str, vocabulary: DataFrame
) -> DataFrame:
    """Compute each text's ``weight`` per vocabulary term: occurrences times IDF, L2-normalised.

    ``terms`` either has one row per occurrence or is already counted. A fitted vocabulary has at most ``max_terms``
    rows regardless of the data, so it is broadcast. This drops out-of-vocabulary terms before any shuffle and bounds
    the size of each text's window partition.
    """
    occurrences = F.sum("occurrences") if "occurrences" in terms.columns else count("*")
    raw_weights = (
        terms.join(broadcast(vocabulary.select("term", "term_idx", "idf")), "term")
        .groupBy(key, "term", "term_idx")
        .agg((occurrences * F.max("idf")).alias("weight"))
    )
    l2_norm = sqrt(F.sum(col("weight") * col("weight")).over(Window.partitionBy(key)))
    return raw_weights.withColumn("weight", col("weight") / l2_norm)


def to_sparse_vectors(weights: DataFrame, key: str) -> DataFrame:
    """Collect weights into one row per text in the nearest-neighbour search schema: ``id``, ``indices``, ``vector``."""
    entries = sort_array(collect_list(struct("term_idx", "weight")))
    return (
        weights.groupBy(col(key).alias("id"))
        .agg(entries.alias("cells"))
        .selectExpr("id", "cells.term_idx as indices", "cells.weight as vector")
    )
