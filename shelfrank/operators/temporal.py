"""Joins by time: to the last state before an instant, and between intervals and the points inside them.

None of them compares all rows of a key with each other, and a hot key is divided by time. Intervals run from their
``start`` up to but not including their ``end``.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    explode,
    expr,
    floor,
    inline,
    lit,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from shelfrank.operators.ordering import forward_fill, with_running_totals
from shelfrank.operators.partitioning import salted_many_to_many_join, split_hot_keys
from shelfrank.sources.scratch import materialize

# The step from one timestamp to the next.
MICROSECOND = timedelta(microseconds=1)

# An interval's sum is the running sum at its end less that at its start.
_SIGNS = {"start": -1, "end": 1}


def shift_timestamp(time: Column | str, by: timedelta) -> Column:
    """A timestamp moved by elapsed time. Adding an interval would follow the session's daylight saving instead."""
    return timestamp_micros(unix_micros(time) + by // MICROSECOND)


def as_of_join(
    rows: DataFrame,
    states: DataFrame,
    keys: Sequence[str],
    time: str,
    since: str = "as_of",
    inclusive: bool = False,
    tolerance: timedelta | None = None,
) -> DataFrame:
    """Add to every row the other columns of the last of its key's ``states`` before its ``time``.

    That state's own time is added as ``since``. With ``inclusive`` a state of the same instant counts too, and with a
    ``tolerance`` no older one does. Of several states of one instant the greatest counts. A row without such a state,
    or with a null key or time, gets nulls. Both tables are read twice, and the first key is the one that may be hot.
    """
    added = [name for name in states.columns if name not in (*keys, time)]
    if clashes := set(rows.columns) & {*added, since}:
        raise ValueError(f"The rows already have {', '.join(sorted(clashes))}")
    asked = rows.withColumn("_turn", lit(1 if inclusive else -1))
    both = asked.unionByName(
        states.withColumn("_turn", lit(0)), allowMissingColumns=True
    )
    is_placed = expr(" and ".join(f"`{name}` is not null" for name in (*keys, time)))

    def as_in(table: DataFrame, name: str) -> Column:
        return (
            col(name).cast(table.schema[name].dataType)
            if name in (*keys, time)
            else col(f"`{name}`")
        )

    # The rows of one instant may be too many for a task, so a hash lets them be cut too. Both columns only repeat
    # others, and are therefore made after the shuffle.
    state = when(col("_turn") == 0, struct(*added, as_in(states, time).alias(since)))
    own = [as_in(rows, name) for name in rows.columns]
    derived = {"_draw": when(col("_turn") != 0, xxhash64(*own)), "_state": state}
    gathered = split_hot_keys(both.filter(is_placed), keys[0]).gathered()
    merged = gathered.map(lambda part: part.withColumns(derived).drop(*added))
    carried = forward_fill(
        merged, keys, [time, "_turn", "_draw", "_state"], col("_state"), "_last"
    )
    found = carried.united().filter("_turn <> 0")
    if tolerance is not None:
        found = found.withColumn(
            "_last",
            when(
                col("_last")[since] >= shift_timestamp(time, -tolerance), col("_last")
            ),
        )
    return found.select(*own, "_last.*").unionByName(
        rows.filter(~is_placed), allowMissingColumns=True
    )


def interval_join(
    intervals: DataFrame, points: DataFrame, key: str, time: str, bin_width: timedelta
) -> DataFrame:
    """A row for each interval and each point of the same ``key`` whose ``time`` lies in it.

    Time is cut into bins, best about as wide as the intervals, and the join is an equality of key and bin. The points
    of a hot bin are dealt over several tasks. Nulls match nothing.
    """
    points = (
        _assign_time_bins(points, key, time, bin_width)
        .withColumn("_draw", xxhash64(*points.columns))
        .drop(key)
    )
    pairs = salted_many_to_many_join(
        points,
        _explode_interval_bins(intervals, key, bin_width),
        "_bin",
        deal_by="_draw",
    )
    return pairs.filter((col("start") <= col(time)) & (col(time) < col("end"))).drop(
        "_bin", "_draw"
    )


def with_interval_totals(
    intervals: DataFrame,
    points: DataFrame,
    key: str,
    time: str,
    bin_width: timedelta,
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add to each distinct interval the sums of ``amounts`` over the points that ``interval_join`` gives it; 0 if none.

    No pair is ever made. In each of its bins an interval reads the running sums of the points at its two ends, so the
    cost is linear however many intervals overlap however many points.
    """
    intervals = intervals.distinct().withColumn("_interval", struct(*intervals.columns))
    ends = array(
        *(
            struct(col(end).alias("_at"), lit(sign).alias("_sign"))
            for end, sign in _SIGNS.items()
        )
    )
    readings = _explode_interval_bins(intervals, key, bin_width).select(
        "_bin", "_interval", inline(ends)
    )
    instants = _assign_time_bins(points, key, time, bin_width).groupBy(
        "_bin", col(time).alias("_at")
    )
    instants = instants.agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    merged = materialize(
        readings.unionByName(instants, allowMissingColumns=True).fillna(
            0, list(amounts)
        )
    )

    # A reading comes before the points of its own instant.
    order = ["_at", asc_nulls_last("_sign"), xxhash64("_interval")]
    before = {f"{name}_before": col(name) for name in amounts}
    summed = with_running_totals(
        split_hot_keys(merged, "_bin"), ["_bin"], order, before
    )
    terms = summed.filter("_sign is not null").select(
        "_interval", *(col("_sign") * col(name) for name in before)
    )
    terms = terms.union(intervals.select("_interval", *(lit(0) for _ in amounts))).toDF(
        "_interval", *amounts
    )
    totals = terms.groupBy("_interval").agg(
        *(F.sum(name).alias(name) for name in amounts)
    )
    return totals.select("_interval.*", *amounts)


def _bin_number(time: Column | str, bin_width: timedelta) -> Column:
    if bin_width < MICROSECOND:
        raise ValueError(f"Bins must have a positive width, not {bin_width}")
    return floor(unix_micros(time) / (bin_width // MICROSECOND))


def _assign_time_bins(
    points: DataFrame, key: str, time: str, bin_width: timedelta
) -> DataFrame:
    number = _bin_number(time, bin_width).alias("_bin")
    return points.dropna(subset=[key, time]).withColumn("_bin", struct(key, number))


def _explode_interval_bins(
    intervals: DataFrame, key: str, bin_width: timedelta
) -> DataFrame:
    """A row for each bin that an interval has an instant in."""
    numbers = sequence(
        _bin_number("start", bin_width),
        _bin_number(shift_timestamp("end", -MICROSECOND), bin_width),
    )
    filled = intervals.filter(col(key).isNotNull() & (col("start") < col("end")))
    return filled.withColumn("_bin", explode(numbers)).withColumn(
        "_bin", struct(key, "_bin")
    )
