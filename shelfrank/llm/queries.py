"""Predefined jobs that run each operator with default settings on a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    trim,
    unhex,
    when,
)

from shelfrank.llm.captures import PRIMARY_RECORD_TYPES, assemble_captures
from shelfrank.llm.chats import build_chats
from shelfrank.llm.decontamination import find_contamination
from shelfrank.llm.filter_audit import (
    audit_filters,
    flag_duplicates,
    text_failure_conditions,
)
from shelfrank.llm.labellers import abuse_labellers, junk_labellers, vote
from shelfrank.llm.line_dedup import remove_boilerplate
from shelfrank.llm.minhash import minhash_groups
from shelfrank.llm.packing import pack_documents
from shelfrank.llm.pivot_search import PivotIndex, quantize
from shelfrank.llm.quality import QualityIssue, QualityClassifier
from shelfrank.llm.resampling import ImportanceModel, resample
from shelfrank.llm.simhash import near_duplicate_groups
from shelfrank.llm.substring_dedup import remove_duplicate_substrings
from shelfrank.llm.token_counts import UnigramVocabulary, count_tokens
from shelfrank.llm.tokenizing import resolve_tokenizer_path
from shelfrank.llm.warc import read_records, write_archives
from shelfrank.operators.partitioning import spread
from shelfrank.sources.scratch import materialize

PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_VOCABULARY = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, repartitioning by its first column if there are too few files to use all cores."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    return spread(df, df.columns[0])


def archive_inventory(pages: DataFrame, path: str) -> DataFrame:
    """Write the pages to WARC archives under ``path``, then read them back and summarize each capture."""
    write_archives(pages, path)
    records = read_records(pages.sparkSession, path)
    # Payload sizes and digests are already computed, so drop the page bodies before the joins.
    records = records.withColumn(
        "payload", when(~col("record_type").isin(*PRIMARY_RECORD_TYPES), col("payload"))
    )
    captures = assemble_captures(records).withColumn(
        "content", coalesce("original", "response")
    )
    return captures.select(
        "response.page_id",
        "content.payload_bytes",
        col("content.payload_sha256").alias("payload_digest"),
        "response.record_type",
        col("original.page_id").alias("refers_to"),
        "capture_id",
        "response",
        "requests",
        "metadata",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of 20 or more words and return a hash of each document's remaining words."""
    deduped = remove_duplicate_substrings(
        spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"),
        window=20,
    )
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"\s{2,}|[\x09-\x0D]", " ")
    )
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
        "repeats",
    )


def fit_quality_classifier(
    docs: DataFrame, labels: DataFrame, **sample_bounds: int
) -> QualityClassifier:
    """Fit a junk and abuse classifier. Junk labels come from rules only; abuse labels also use moderator flags."""
    moderator_labellers = {
        "moderators": vote(yes=col("toxic") == 1, no=col("toxic") == 0)
    }
    issues = {
        "junk": QualityIssue(junk_labellers()),
        "abuse": QualityIssue(
            abuse_labellers() | moderator_labellers, silence_weight=0.01
        ),
    }
    return QualityClassifier.fit(
        docs, issues, annotations=labels.select("doc_id", "toxic"), **sample_bounds
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for junk and abuse, and flag whether to keep it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return (
        fit_quality_classifier(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
        .classify(docs)
        .drop("text")
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document's highest-scoring unigram segmentation."""
    vocabulary = UnigramVocabulary.from_sentencepiece(
        resolve_tokenizer_path(COUNTING_VOCABULARY, tokenizer_dir)
    )
    counts = count_tokens(read_table(spark, data_dir, "documents"), vocabulary)
    return counts.select("doc_id", "n_tokens", "total_score")


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbors by inner product for every 20th vector, with components quantized to steps of 1/64."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    vector = quantize("embedding", 64)
    index = PivotIndex.build(embeddings, "vec_id", vector)
    return index.search(embeddings.filter("vec_id % 20 = 0"), "vec_id", vector, k=20)


def threaded_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one chat per reply chain in ``conversations``, using quoted text to link each reply to its parent."""
    return build_chats(spark.read.parquet(f"{data_dir}/conversations.parquet"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines that appear in more than 1% of a source's documents."""
    cleaned = remove_boilerplate(
        read_table(spark, data_dir, "documents"), host="source"
    )
    return cleaned.select("doc_id", "source", "n_lines", "n_dropped", "text")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints over 4-word shingles are within Hamming distance 4."""
    groups = near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle=4, max_distance=4
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 13-grams, and which benchmark items match."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return find_contamination(
        read_table(spark, data_dir, "documents"), benchmark, window=13
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def build_packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece with its token ids and their checksum."""
    pieces = pack_documents(
        docs,
        resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
        capacity=1024,
        end_id=0,
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the sequence and offset of each document piece after packing into 1,024-token sequences."""
    return build_packed_pieces(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every ordering of five filters per language: A short, B repetitive, C uppercase, D symbols, E duplicate."""
    failure_cols = (
        condition.alias(letter)
        for letter, condition in zip("ABCD", text_failure_conditions().values())
    )
    digest = unhex(sha2(coalesce("text", lit("")), 256)).alias("digest")
    flagged = materialize(
        read_table(spark, data_dir, "documents").select(
            "doc_id", "lang", digest, *failure_cols
        )
    )
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").groupBy("doc_id")
    labels = labels.agg(
        bool_or(col("quality") == 1).alias("good"),
        bool_or(col("toxic") == 1).alias("toxic"),
    )
    labelled = (
        flag_duplicates(flagged, "digest", "E")
        .drop("digest")
        .join(labels.hint("merge"), "doc_id", "left")
    )
    return audit_filters(
        labelled,
        {letter: letter for letter in "ABCDE"},
        "lang",
        {"good": "good", "toxic": "toxic"},
    )


def importance_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight documents by similarity to the benchmark and sample 25% of those with at least 20 words."""
    docs = read_table(spark, data_dir, "documents")
    model = ImportanceModel.fit(
        docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")
    )
    return resample(docs, model, percent=25, min_words=20, seed=7)


def minhash_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose 5-word shingle sets have a Jaccard similarity of at least 0.85."""
    return minhash_groups(
        read_table(spark, data_dir, "documents"), shingle=5, min_percent=85
    )
