"""Audit filter overlap: what each filter removes in every ordering, and its Shapley share of all removals.

Filtering is modelled as a cooperative game in which the value of a coalition of filters is the number of documents that
fail at least one of them. A step's removals are the difference between two coalition values, so documents are counted
once, grouped by the set of filters they fail, and no ordering is ever executed. The game's potential
(Hart and Mas-Colell, 1989) is

    P(S) = (value(S) + sum of P(S without i) over the filters i of S) / |S|

and a filter's Shapley value is P(all) - P(all without it). Potentials are scaled by |S|! so that they are integers.
"""

import json
from collections.abc import Mapping, Sequence
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    count_if,
    expr,
    from_json,
    inline,
    length,
    lit,
    regexp_count,
    split,
    struct,
    when,
)

from shelfrank.functions.numeric import as_column
from shelfrank.llm.rows import attach, temp_column_name

# The report has one row per step of each ordering, which is 4,320 rows per group at this limit.
MAX_FILTERS = 6


def audit_filters(
    docs: DataFrame,
    failure_conditions: Mapping[str, Column | str],
    group_by: Column | str,
    tracked_conditions: Mapping[str, Column | str] | None = None,
    separator: str = "",
) -> DataFrame:
    """Return one row per ``part``, ``filter_order`` (the names joined by ``separator``) and 1-based ``step``.

    ``part`` is the value of ``group_by``. ``failure_conditions`` maps each filter name to the condition under which a
    document fails it. The output columns count documents within the group:

    * ``kept``: remaining after the step.
    * ``removed``: removed by the step.
    * ``redundant``: failing the step's filter but already removed.
    * ``unique_fails``: failing only this filter.
    * ``<name>_lost``, for each of ``tracked_conditions``: removed by the step and meeting that condition.
    * ``shapley``: removed by the filter, summed over all orderings.

    The last column is the step's ``filter``. A null condition is treated as false, and a null group as the empty
    string. Every row is counted, including duplicates, and other columns are ignored. An empty table has no groups and
    so yields no rows.
    """
    if not 1 <= len(failure_conditions) <= MAX_FILTERS:
        raise ValueError(
            f"An audit takes 1 to {MAX_FILTERS} filters, not {len(failure_conditions)}"
        )
    tracked_conditions, full_mask = (
        tracked_conditions or {},
        2 ** len(failure_conditions) - 1,
    )
    coalition_values = _with_shapley_values(
        _compute_coalition_values(
            docs, failure_conditions, group_by, tracked_conditions
        ),
        len(failure_conditions),
    )
    steps = coalition_values.select(
        "*", inline(_build_permutation_steps(list(failure_conditions), separator))
    )
    prior_mask = col("before")
    filter_bit = col("own")

    def marginal_contribution(metric: int, coalition: Column) -> Column:
        return (
            col(f"worth_{metric}")[coalition + filter_bit]
            - col(f"worth_{metric}")[coalition]
        )

    return steps.select(
        "part",
        "filter_order",
        "step",
        (col("n_docs") - col("worth_0")[prior_mask + filter_bit]).alias("kept"),
        marginal_contribution(0, prior_mask).alias("removed"),
        (marginal_contribution(0, lit(0)) - marginal_contribution(0, prior_mask)).alias(
            "redundant"
        ),
        marginal_contribution(0, full_mask - filter_bit).alias("unique_fails"),
        *(
            marginal_contribution(metric, prior_mask).alias(f"{name}_lost")
            for metric, name in enumerate(tracked_conditions, 1)
        ),
        col("shapley")[col("player")].alias("shapley"),
        "filter",
    )


def text_failure_conditions(
    text: str = "text",
    min_words: int = 100,
    min_distinct_percent: int = 80,
    max_capital_percent: int = 10,
) -> dict[str, Column]:
    """Return the failure conditions of four common quality filters, evaluated on the full text.

    Words are split on ASCII whitespace, and a null text is treated as empty.
    """
    content = coalesce(col(text).cast("string"), lit(""))
    words = array_remove(split(content, r"[\x20\x09-\x0D]+"), "")
    n_capitals = regexp_count(content, lit("[A-Z]"))

    def scale(factor: int, count: Column) -> Column:
        return factor * count.cast("bigint")

    return {
        "short": F.size(words) < min_words,
        "repetitive": scale(100, F.size(array_distinct(words)))
        < scale(min_distinct_percent, F.size(words)),
        "shouting": scale(100, n_capitals)
        > scale(max_capital_percent, length(content)),
        "symbols": content.rlike("[#$%&*|]"),
    }


def flag_duplicates(
    df: DataFrame,
    digest_column: str,
    output_column: str = "is_copy",
    id_column: str = "doc_id",
) -> DataFrame:
    """Flag rows that have the same digest as a row with a smaller id. Null ids are neither smaller nor greater.

    Rows are joined to the first row of their group on both digest and id, so a large group does not become a hot key.
    """
    key = struct(col(digest_column).alias("digest"), col(id_column).alias("id"))
    is_first_col = temp_column_name()
    first_rows = (
        df.groupBy(digest_column)
        .agg(F.min(id_column).alias(id_column))
        .select(key, lit(True))
    )
    is_duplicate = col(is_first_col).isNull() & col(id_column).isNotNull()
    return (
        attach(df, key, first_rows, is_first_col)
        .withColumn(output_column, is_duplicate)
        .drop(is_first_col)
    )


def _compute_coalition_values(
    docs: DataFrame,
    failure_conditions: Mapping,
    group_by: Column | str,
    tracked_conditions: Mapping,
) -> DataFrame:
    """Return ``n_docs`` and arrays of removal counts, indexed by coalition bitmask, for each group.

    ``worth_0`` counts all documents, and each later array counts those meeting one tracked condition.
    """
    failure_mask = sum(
        when(as_column(condition), 1 << filter_idx).otherwise(0)
        for filter_idx, condition in enumerate(failure_conditions.values())
    )
    metric_conditions = [lit(True), *map(as_column, tracked_conditions.values())]
    metric_cols = [f"n_{metric}" for metric in range(len(metric_conditions))]
    flags = docs.select(
        coalesce(as_column(group_by).cast("string"), lit("")),
        failure_mask,
        *metric_conditions,
    )
    flags = flags.toDF("part", "failed", *metric_cols)
    mask_counts = flags.groupBy("part", "failed").agg(
        *(count_if(name).alias(name) for name in metric_cols)
    )

    def aggregate_values(metric: int) -> Column:
        sums = (
            f"sum(if(failed & {coalition} = 0, 0L, n_{metric}))"
            for coalition in range(2 ** len(failure_conditions))
        )
        return expr(f"array({', '.join(sums)})").alias(f"worth_{metric}")

    return mask_counts.groupBy("part").agg(
        F.sum("n_0").alias("n_docs"),
        *map(aggregate_values, range(len(metric_conditions))),
    )


def _with_shapley_values(coalition_values: DataFrame, n_filters: int) -> DataFrame:
    """Add ``shapley``: each filter's Shapley value times the number of orderings, computed from the potentials."""
    filter_bits = [1 << filter_idx for filter_idx in range(n_filters)]
    full_mask = 2**n_filters - 1
    potentials = coalition_values.withColumn("potential_0", lit(0))
    for size in range(1, n_filters + 1):
        potentials = potentials.withColumns(
            {
                f"potential_{coalition}": factorial(size - 1)
                * col("worth_0")[coalition]
                + sum(
                    col(f"potential_{coalition - bit}")
                    for bit in filter_bits
                    if coalition & bit
                )
                for coalition in range(full_mask + 1)
                if coalition.bit_count() == size
            }
        )
    shapley_values = (
        expr(f"potential_{full_mask} - {n_filters} * potential_{full_mask - bit}")
        for bit in filter_bits
    )
    return potentials.select(
        *coalition_values.columns, array(*shapley_values).alias("shapley")
    )


def _build_permutation_steps(names: Sequence[str], separator: str) -> Column:
    """Build a literal array of every step of every ordering.

    ``before`` is the bitmask of the filters already applied, and ``own`` is the bit of the step's filter.
    """
    steps = [
        {
            "filter_order": separator.join(names[filter_idx] for filter_idx in order),
            "step": position + 1,
            "filter": names[filter_idx],
            "player": filter_idx,
            "own": 1 << filter_idx,
            "before": sum(1 << prior_idx for prior_idx in order[:position]),
        }
        for order in permutations(range(len(names)))
        for position, filter_idx in enumerate(order)
    ]
    fields = "filter_order: string, step: int, filter: string, player: int, own: int, before: int"
    return from_json(lit(json.dumps(steps)), f"array<struct<{fields}>>")
