"""Compare operators that partition event histories with brute-force results over the full histories."""

import itertools
import random
from datetime import datetime, timedelta

import pytest

from coursetally.operators.lookback import asof_join, join_recent_events
from coursetally.operators.sequences import consecutive_pairs, collapse_state_runs
from coursetally.operators.skew import HOT_KEY_ROWS_SETTING
from coursetally.operators.spans import (
    aggregate_bucket_spans,
    merge_spans,
    compute_concurrency,
)
from tests.support import assert_rows, get_executed_plan

pytestmark = pytest.mark.usefixtures("spread_out")

MINUTE = timedelta(minutes=1)
START_TIME = datetime(2026, 3, 7, 22)
SCHEMA = "key string, at timestamp_ntz, serial bigint, tag string"


def make_events(seed, count):
    rng = random.Random(seed)
    return [
        (
            rng.choice(["hot"] * 5 + ["a", "b", "c"]),
            START_TIME
            + timedelta(minutes=rng.randrange(600), microseconds=rng.choice([0, 0, 1])),
            serial,
            rng.choice(["x", "x", "x", "y", None]),
        )
        for serial in rng.sample(range(-100, 300), count)
    ]


EVENTS = make_events(0, 240)
EVENTS_BY_KEY = {
    key: sorted(event[1:] for event in EVENTS if event[0] == key) for key, *_ in EVENTS
}
LOOKUPS = [event[:2] for event in make_events(1, 150)] * 2 + [
    (None, EVENTS[0][1]),
    ("hot", None),
]


@pytest.fixture
def events(spark):
    return spark.createDataFrame(EVENTS, SCHEMA)


@pytest.fixture
def questions(spark):
    return spark.createDataFrame(LOOKUPS, "key string, asked timestamp_ntz")


@pytest.fixture(params=["0", "100", "1000000"], ids=["all_hot", "one_hot", "none_hot"])
def any_keys_hot(request, configure):
    configure({HOT_KEY_ROWS_SETTING: request.param})


def get_events_in_lookback(key, lookup_ts, lookback):
    return [
        event
        for event in EVENTS_BY_KEY.get(key, [])
        if lookup_ts and lookup_ts - lookback <= event[0] <= lookup_ts
    ]


def test_consecutive_pairs_are_independent_of_partitioning(events, any_keys_hot):
    max_gap = 10 * MINUTE
    expected = [
        (key, earlier[1], later[1])
        for key, history in EVENTS_BY_KEY.items()
        for earlier, later in itertools.pairwise(history)
        if later[0] - earlier[0] <= max_gap
    ]
    pairs_df = consecutive_pairs(events, "key", "at", ["serial"], max_gap)
    assert_rows(pairs_df.select("key", "earlier.serial", "later.serial"), expected)


def test_state_runs_are_independent_of_partitioning_and_duplicates(
    events, any_keys_hot
):
    expected = []
    for key, history in EVENTS_BY_KEY.items():
        sorted_events = sorted(history, key=lambda event: event[1])
        runs = [
            list(run)
            for _, run in itertools.groupby(sorted_events, key=lambda event: event[2])
        ]
        end_times = [run[0][0] for run in runs[1:]] + [None]
        for run_number, (run, end_time) in enumerate(zip(runs, end_times), 1):
            expected.append((key, run_number, run[0][2], run[0][0], end_time, len(run)))
    assert_rows(
        collapse_state_runs(events.union(events), "key", "serial", "tag", "at"),
        expected,
    )


def test_asof_join_finds_latest_event_across_partitions(
    events, questions, any_keys_hot
):
    lookback, expected = 20 * MINUTE, []
    for key, lookup_ts in LOOKUPS:
        matches = sorted(
            get_events_in_lookback(key, lookup_ts, lookback),
            key=lambda e: (lookup_ts - e[0], e[2] is None, e[2]),
        )
        expected.append(
            (
                key,
                lookup_ts,
                *((matches[0][0], matches[0][2]) if matches else (None, None)),
            )
        )
    joined_df = asof_join(
        questions, events.drop("serial"), ["key"], "asked", "at", lookback
    )
    assert_rows(joined_df, expected)


def test_asof_join_forward_fills_one_event_across_many_partitions(spark, any_keys_hot):
    event_ts = EVENTS[0][1]
    event_df = spark.createDataFrame(
        [("hot", event_ts)], "key string, at timestamp_ntz"
    )
    lookups_df = spark.createDataFrame(
        [("hot", event_ts + MINUTE)] * 400, "key string, asked timestamp_ntz"
    )
    joined_df = asof_join(lookups_df, event_df, ["key"], "asked", "at", MINUTE)
    assert_rows(joined_df, [("hot", event_ts + MINUTE, event_ts)] * 400)


def test_join_recent_events_uses_inclusive_bounds(events, questions):
    lookback, expected = 7 * MINUTE, []
    for key, lookup_ts in LOOKUPS:
        if timestamps := {
            event[0] for event in get_events_in_lookback(key, lookup_ts, lookback)
        }:
            expected.append(
                (key, lookup_ts, len(timestamps), min(timestamps), max(timestamps))
            )
    assert_rows(
        join_recent_events(questions, events, ["key"], "asked", "at", lookback),
        expected,
    )


def test_join_recent_events_deduplicates_events_and_ignores_nulls(
    spark, questions, any_keys_hot
):
    lookback, expected = 45 * MINUTE, []
    for key, lookup_ts in LOOKUPS:
        if timestamps := {
            event[0] for event in get_events_in_lookback(key, lookup_ts, lookback)
        }:
            expected.append(
                (key, lookup_ts, len(timestamps), min(timestamps), max(timestamps))
            )
    invalid_rows = [(None, EVENTS[0][1], 0, None), ("hot", None, 0, None)]
    events_df = spark.createDataFrame(EVENTS + EVENTS[::2] * 2 + invalid_rows, SCHEMA)
    assert_rows(
        join_recent_events(questions, events_df, ["key"], "asked", "at", lookback),
        expected,
    )


def test_non_hot_time_buckets_require_single_scan_shuffle_and_sort(
    events, questions, configure
):
    configure({HOT_KEY_ROWS_SETTING: "1000000"})
    plan = get_executed_plan(
        join_recent_events(questions, events, ["key"], "asked", "at", MINUTE)
    )
    bucket_nodes = [node for node in plan.splitlines() if "_cell" in node]
    assert [
        sum(operator in node for node in bucket_nodes)
        for operator in ("Scan", "Exchange", "Sort [")
    ] == [1, 1, 1]


def test_incremental_span_merge_matches_single_pass(events):
    max_gap, expected = 6 * MINUTE, []
    for key, history in EVENTS_BY_KEY.items():
        sessions = []
        for event_ts, *_ in history:
            if not sessions or event_ts - sessions[-1][-1] > max_gap:
                sessions.append([])
            sessions[-1].append(event_ts)
        expected += [
            (key, session[0], session[-1], len(session)) for session in sessions
        ]
    batches = (events.filter("serial < 100"), events.filter("serial >= 100"))
    first_df, second_df = (
        merge_spans(aggregate_bucket_spans(df, "key", "at", max_gap), "key", max_gap)
        for df in batches
    )
    assert_rows(merge_spans(first_df.union(second_df), "key", max_gap), expected)


def test_concurrency_counts_distinct_active_keys(events):
    active_duration = 15 * MINUTE

    def count_active_keys(ts):
        return len(
            {
                key
                for key, event_ts, *_ in EVENTS
                if event_ts <= ts < event_ts + active_duration
            }
        )

    concurrency = dict(
        compute_concurrency(events, "key", "at", active_duration).collect()
    )
    assert concurrency == {ts: count_active_keys(ts) for ts in concurrency}
    for _, event_ts, *_ in EVENTS:
        assert concurrency[
            max(ts for ts in concurrency if ts <= event_ts)
        ] == count_active_keys(event_ts)
