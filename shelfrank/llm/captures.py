"""Assemble web archive (WARC) records into one nested row per capture."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_list,
    explode,
    first,
    lit,
    md5,
    struct,
    to_json,
    when,
)

from shelfrank.operators.partitioning import bucket, find_hot_keys, with_salt_counts
from shelfrank.sources.scratch import materialize

# Primary records hold the fetched content; companion records describe the fetch.
PRIMARY_RECORD_TYPES = ("response", "revisit", "resource")
COMPANION_RECORD_TYPES = ("request", "metadata")


def assemble_captures(records: DataFrame, part_records: int = 1000) -> DataFrame:
    """Join each response with its request and metadata records, across all archives.

    ``records`` requires ``record_id``, ``record_type``, ``concurrent_to`` and ``refers_to``, as returned by
    ``read_records``. Each record is nested with all its columns. Crawlers differ in which record references which, so
    links are treated as undirected. A record may also link to the response through another companion, as metadata
    about the request does.

    Each output row has ``capture_id``, ``part``, the ``response`` (or revisit or resource), the ``original`` that a
    revisit refers to, and the arrays ``requests`` and ``metadata`` sorted by record id. A capture with more than
    ``part_records`` companions is split across multiple rows; only part 0 has the response.

    A companion linked to several responses is assigned to the nearest, with ties broken by smallest id. An unmatched
    companion becomes its own capture with a null response. Records are deduplicated by id, and a record without an id
    is identified by its content hash. A missing original is null. Records with any other type, or a null type, are
    dropped. Empty input yields no rows.
    """
    record_key = coalesce("record_id", md5(to_json(struct("*"))))
    relevant = records.filter(
        col("record_type").isin(*PRIMARY_RECORD_TYPES, *COMPANION_RECORD_TYPES)
    )
    is_primary = col("record_type").isin(*PRIMARY_RECORD_TYPES)
    keyed = materialize(
        relevant.select(
            record_key.alias("id"),
            is_primary.alias("is_main"),
            struct("*").alias("record"),
        )
    )
    primaries, companions = (
        keyed.filter(col("is_main") == flag).drop("is_main") for flag in (True, False)
    )

    companions = _assign_capture_ids(companions, primaries)
    companions = with_salt_counts(
        companions,
        find_hot_keys(companions, ["capture_id"], part_records),
        "capture_id",
    )
    capture_records = _resolve_responses(primaries).unionByName(
        companions.select(
            "capture_id",
            bucket("id", col("pieces")).cast("int").alias("part"),
            "record",
        ),
        allowMissingColumns=True,
    )

    def collect_records(record_type: str) -> Column:
        return array_sort(
            collect_list(when(col("record.record_type") == record_type, col("record"))),
            _compare_ids,
        )

    captures = capture_records.groupBy("capture_id", "part").agg(
        first("main", ignorenulls=True).alias("main"),
        collect_records("request").alias("requests"),
        collect_records("metadata").alias("metadata"),
    )
    return captures.select("capture_id", "part", "main.*", "requests", "metadata")


def _resolve_responses(primaries: DataFrame) -> DataFrame:
    """Return each primary record as the ``response`` of its capture, joining revisits to their ``original``."""
    is_linked_revisit = (col("record.record_type") == "revisit") & col(
        "record.refers_to"
    ).isNotNull()
    originals = primaries.toDF("original_id", "original")
    revisits = primaries.filter(is_linked_revisit).join(
        originals, col("record.refers_to") == col("original_id"), "left"
    )
    responses = revisits.unionByName(
        primaries.filter(~is_linked_revisit), allowMissingColumns=True
    )
    return responses.selectExpr(
        "id as capture_id", "0 as part", "struct(record as response, original) as main"
    )


def _assign_capture_ids(companions: DataFrame, primaries: DataFrame) -> DataFrame:
    """Deduplicate companions and assign each the id of the nearest primary record within two hops, or its own id."""
    outgoing_links = _extract_concurrent_links(companions).join(
        primaries.select(col("id").alias("other")), "other", "left_semi"
    )
    candidates = outgoing_links.select("id", "other").union(
        _extract_concurrent_links(primaries).select("other", "id")
    )
    direct = materialize(
        companions.unionByName(candidates, allowMissingColumns=True)
        .groupBy("id")
        .agg(
            first("record", ignorenulls=True).alias("record"),
            F.min("other").alias("capture_id"),
        )
        .filter(col("record").isNotNull())
    )
    matched = direct.filter("capture_id is not null")
    unmatched = direct.filter("capture_id is null").drop("capture_id")
    if unmatched.isEmpty():
        return matched
    outgoing_links = _extract_concurrent_links(unmatched).join(
        matched.selectExpr("id as other", "capture_id"), "other"
    )
    candidates = outgoing_links.select("id", "capture_id").union(
        matched.selectExpr("explode(record.concurrent_to)", "capture_id")
    )
    indirect = unmatched.join(
        candidates.groupBy("id").agg(F.min("capture_id").alias("reached")), "id", "left"
    )
    return matched.union(
        materialize(
            indirect.select(
                "id", "record", coalesce("reached", "id").alias("capture_id")
            )
        )
    )


def _extract_concurrent_links(records: DataFrame) -> DataFrame:
    return records.select("id", explode("record.concurrent_to").alias("other")).dropna()


def _compare_ids(left: Column, right: Column) -> Column:
    left, right = (coalesce(record["record_id"], lit("")) for record in (left, right))
    return when(left < right, -1).when(left > right, 1).otherwise(0)
