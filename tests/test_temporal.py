"""Tests for temporal joins and subtotals against brute-force references. All data is synthetic."""

import random
from collections import Counter
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql.functions import col, count_distinct, lit

from shelfrank import limits
from shelfrank.operators.subtotals import label_totals, aggregate_with_subtotals
from shelfrank.operators.temporal import as_of_join, interval_join, with_interval_totals
from shelfrank.operators.timelines import with_event_window_stats
from shelfrank.queries import history
from shelfrank.sources.literals import create_literal_df
from tests.building import settings, table, write_tables

HOUR = timedelta(hours=1)

# Two nights before daylight saving time ends in the test session's time zone.
ORIGIN = datetime(2024, 4, 5, tzinfo=UTC)

SMALL_SLICE_SETTINGS = {
    limits.GROUP_ROWS.setting: 12,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


@pytest.fixture(
    params=[{}, SMALL_SLICE_SETTINGS], ids=["whole groups", "a hot key in slices"]
)
def any_grouping(request, spark):
    with settings(spark, request.param):
        yield


def at(hours):
    return None if hours is None else ORIGIN + hours * HOUR


def random_keyed_timestamps(seed, n):
    rng = random.Random(seed)
    return [
        (
            rng.choice([None, 1, 1, 1, 1, 2, 3 + i % 9]),
            at(rng.choice([None, *range(60)])),
            i,
        )
        for i in range(n)
    ]


def to_row_counter(df):
    return Counter(tuple(row.values()) for row in df.toArrow().to_pylist())


@pytest.mark.parametrize(("inclusive", "tolerance"), [(False, None), (True, 3 * HOUR)])
def test_as_of_join_matches_latest_state(spark, any_grouping, inclusive, tolerance):
    rows = random_keyed_timestamps(0, 150) * 2
    states = [
        (key, time, i if i % 5 else None)
        for key, time, i in random_keyed_timestamps(1, 30)
    ]

    def get_latest_state(key, time):
        matches = [
            (t, value is not None, value)
            for k, t, value in states
            if None not in (key, time, t) and k == key
        ]
        matches = [
            s
            for s in matches
            if s[0] < time + inclusive * HOUR
            and time - s[0] <= (tolerance or 99 * HOUR)
        ]
        return max(matches)[::-2] if matches else (None, None)

    left_df = create_literal_df(spark, rows, "key int, time timestamp, id int")
    right_df = create_literal_df(spark, states, "key int, time timestamp, value int")
    joined_df = as_of_join(
        left_df, right_df, ["key"], "time", inclusive=inclusive, tolerance=tolerance
    )
    assert to_row_counter(joined_df) == Counter(
        (*row, *get_latest_state(*row[:2])) for row in rows
    )
    with pytest.raises(ValueError, match="id"):
        as_of_join(left_df, left_df, ["key"], "time")


def test_interval_joins_match_brute_force_without_nested_loop_join(
    spark, any_grouping, capsys
):
    points = random_keyed_timestamps(2, 200) * 2
    spans = [
        (key, start, start and start + (i % 25 - 2) * HOUR, i)
        for key, start, i in random_keyed_timestamps(3, 60)
    ]
    matches = {
        s: [
            p
            for p in points
            if None not in (*s, *p) and p[0] == s[0] and s[1] <= p[1] < s[2]
        ]
        for s in spans
    }
    intervals_df = create_literal_df(
        spark, spans, "key int, start timestamp, end timestamp, id int"
    )
    join_args = (
        create_literal_df(spark, points, "key int, time timestamp, value int"),
        "key",
        "time",
        7 * HOUR,
    )

    pairs_df = interval_join(intervals_df, *join_args).select(
        *intervals_df.columns, "time", "value"
    )
    assert to_row_counter(pairs_df) == Counter(
        (*span, *point[1:]) for span in spans for point in matches[span]
    )
    totals_df = with_interval_totals(
        intervals_df.union(intervals_df), *join_args, {"n": lit(1), "sum": col("value")}
    )
    assert to_row_counter(totals_df) == Counter(
        (*span, len(rows), sum(p[2] for p in rows)) for span, rows in matches.items()
    )
    pairs_df.explain(), totals_df.explain()
    plans = capsys.readouterr().out
    assert "NestedLoop" not in plans and "Cartesian" not in plans


def test_event_windows_include_outer_bounds_and_exclude_event_time(spark):
    hours = [-49, -48, 0, 1, 48, 49]
    ratings_df = table(
        spark,
        "ratings",
        [(i, 1, 7, 1.0 + i % 5, at(hour)) for i, hour in enumerate(hours)],
    )
    events = [
        ("a", 7, at(0)),
        ("a", 7, at(0)),
        ("b", 8, at(0)),
        ("c", None, at(0)),
        ("d", 7, None),
    ]
    events_df = create_literal_df(
        spark, events, "name string, book_id long, event_time timestamp"
    )
    stats_df = with_event_window_stats(events_df, ratings_df, 48 * HOUR)
    assert to_row_counter(stats_df) == Counter(
        [(*events[0], 1, 2.0, 2, 4.5), *((*e, 0, None, 0, None) for e in events[2:])]
    )


def test_point_in_time_features_use_only_prior_state(spark, tmp_path):
    ratings = [(9, 1, 7, 2.0, at(0)), (3, 1, 7, 5.0, at(0)), (4, 2, 7, 4.0, at(1))]
    ratings += [(1, 1, 7, 3.0, at(48)), (5, 1, 8, 1.0, at(71)), (6, 3, 7, 5.0, at(99))]
    features_df = history.point_in_time_features(
        spark, write_tables(tmp_path, ratings=ratings * 2)
    )
    assert {row[0]: row[5:] for row in to_row_counter(features_df)} == {
        9: (0, None, 0, None, None),
        3: (0, None, 0, None, None),
        4: (0, None, 1, 2.0, None),
        1: (1, 2.0, 2, 3.0, 2),
        5: (1, 3.0, 0, None, 0),
        6: (0, None, 2, 3.5, None),
    }


def test_empty_ratings_produce_only_grand_total(spark, tmp_path):
    data_dir = write_tables(tmp_path, ratings=[])
    assert history.rating_segment_report(spark, data_dir).collect() == [
        ("all", "all", 0, 0, 0, None, None)
    ]
    for query in (
        history.point_in_time_features,
        history.book_event_response,
        history.reader_sessions,
    ):
        assert query(spark, data_dir).count() == 0


def test_subtotals_distinguish_null_keys_from_totals_in_single_scan(spark, capsys):
    df = create_literal_df(
        spark, [(1, "x", 5), (None, "x", 5), (None, None, 6)], "a int, b string, v int"
    )
    report_df = aggregate_with_subtotals(
        df, ["a", "b"], {"n": count_distinct("v")}, sets=[["a", "b"], ["a"], []]
    )
    assert sorted(label_totals(report_df, ["a", "b"]).collect()) == [
        ("1", "all", 1),
        ("1", "x", 1),
        ("all", "all", 2),
        ("unknown", "all", 2),
        ("unknown", "unknown", 1),
        ("unknown", "x", 1),
    ]
    report_df.explain()
    assert capsys.readouterr().out.count("Scan") == 1
