"""Depth-first ordering of a reply forest, for trees of any depth and width.

A tree's Euler tour is a linked list in which each step points to its predecessor. Computing prefix sums over that
list by pointer jumping takes a logarithmic number of joins. No two steps share a predecessor, so none of those joins
has a hot key.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    col,
    collect_list,
    concat,
    expr,
    get,
    inline,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from shelfrank.operators.ordering import with_running_totals
from shelfrank.operators.partitioning import split_hot_keys
from shelfrank.sources.scratch import ScratchArea, materialize


def depth_first_order(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return the ``root`` and the zero-based ``position`` and ``depth`` within its tree for each ``id`` in ``nodes``.

    ``links`` holds the ``parent`` of each non-root ``id`` and a ``stamp`` that orders siblings. It must be acyclic.
    """
    split_links = split_hot_keys(links.select("id", "parent", "stamp"), "parent")
    children = with_running_totals(split_links, ["parent"], ["stamp"], {"nth": lit(1)})
    child_struct = struct("id", "parent", "nth", lit(0).alias("n_children"))
    parent_struct = expr(
        "struct(parent as id, null as parent, null as nth, nth_total as n_children)"
    )
    node_attrs = children.select(inline(array(child_struct, parent_struct))).union(
        nodes.selectExpr("id", "null", "null", "0")
    )
    tree = node_attrs.groupBy("id").agg(
        *(F.max(name).alias(name) for name in node_attrs.columns[1:])
    )

    # Tour state (v, k), stored in `place`, means the tour is at node v and has finished k of its child subtrees.
    is_reply = col("parent").isNotNull()
    increment = is_reply.cast("bigint")
    down_step = _step(
        _place("id", lit(0)),
        when(is_reply, _place("parent", col("nth") - 1)),
        increment,
        increment,
    )
    up_step = _step(
        _place("parent", col("nth")),
        _place("id", col("n_children")),
        0 * increment,
        -increment,
    )
    steps = tree.select(
        inline(array_compact(array(down_step, when(is_reply, up_step))))
    )

    is_first_visit = col("place.finished") == 0
    is_unresolved = col("source").isNotNull()
    with ScratchArea(nodes.sparkSession) as scratch:
        steps = scratch.materialize(steps)
        while steps.filter(is_first_visit & is_unresolved).count():
            steps = scratch.materialize(
                steps.filter(~is_unresolved).unionByName(
                    _pointer_jump(steps.filter(is_unresolved), steps)
                )
            )
        return materialize(
            steps.filter(is_first_visit).select(
                col("place.node").alias("id"), "root", "position", "depth"
            )
        )


def order_small_forests(nodes: DataFrame, forest_column: str) -> DataFrame:
    """Add the ``depth_first_order`` columns when each forest is small enough to collect its links into one row.

    ``nodes`` must have ``id``, ``parent`` and ``stamp``, and a parent's ``stamp`` must sort before its children's.
    """
    links = sort_array(
        collect_list(struct("stamp", "id", "parent")).over(
            Window.partitionBy(forest_column)
        ),
        False,
    )
    path = ancestor_path(col("_links"), col("id"), "id", "parent")
    with_paths = (
        nodes.withColumn("_links", links).withColumn("_path", path).drop("_links")
    )
    with_roots = with_paths.withColumns(
        {"root": col("_path")[0]["id"], "depth": size("_path").cast("bigint") - 1}
    )
    row_number = F.row_number().over(
        Window.partitionBy(forest_column, "root").orderBy("_path")
    )
    return with_roots.withColumn("position", row_number.cast("bigint") - 1).drop(
        "_path"
    )


def ancestor_path(
    nodes: Column, start: Column, id_field: str, parent_field: str
) -> Column:
    """Return the path from the root to node ``start``, given an array of structs with children before parents."""

    def prepend_ancestor(path: Column, node: Column) -> Column:
        next_id = when(size(path) == 0, start).otherwise(get(path, 0)[parent_field])
        return when(node[id_field] == next_id, concat(array(node), path)).otherwise(
            path
        )

    return aggregate(nodes, F.slice(nodes, 1, 0), prepend_ancestor)


def _place(node_column: str, n_finished: Column) -> Column:
    return struct(
        col(node_column).alias("node"), n_finished.cast("bigint").alias("finished")
    )


def _step(
    target: Column, source: Column, position_delta: Column, depth_delta: Column
) -> Column:
    """Build a tour segment with its position and depth deltas. A null ``source`` means it starts at ``root``."""
    fields = {
        "place": target,
        "source": source,
        "root": col("id"),
        "position": position_delta,
        "depth": depth_delta,
    }
    return struct(*(column.alias(name) for name, column in fields.items()))


def _pointer_jump(unresolved_steps: DataFrame, steps: DataFrame) -> DataFrame:
    """Run one round of pointer jumping, merging each unresolved segment with the one that ends at its source."""
    joined = unresolved_steps.alias("own").join(
        steps.alias("before"), col("own.source") == col("before.place")
    )
    sums = (
        (col(f"own.{name}") + col(f"before.{name}")).alias(name)
        for name in ("position", "depth")
    )
    return joined.select("own.place", "before.source", "before.root", *sums)
