"""Properties over generated inputs, checked against plain Python.

All rows here are made up by the generators: a few channels over three days
of the quarter-hour grid, repeated intervals, empty categories, fault values.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from hypothesis import given, settings
from hypothesis import strategies as st

from tallyflow import schemas
from tallyflow.operators import quality
from tallyflow.sources.counts import load_counts
from tests.helpers import epoch, spark_rows
from tests.test_gaps import brute_force
from tests.test_sources import lines_df

START = datetime(2015, 6, 30, tzinfo=timezone.utc)
COUNT_NAMES = ["UniekeMeetpuntRichtingCode", "Datum", "Tijd", "Categorie"]

channels = st.sampled_from(["1150-1", "1150-2", "7-11"])
quarters = st.integers(min_value=0, max_value=3 * 96 - 1)
categories = st.sampled_from(["bike", "ebike", "cargo", ""])
SLOW = settings(max_examples=12, deadline=None)


def at(quarter: int) -> datetime:
    return START + timedelta(minutes=15 * quarter)


@SLOW
@given(rows=st.lists(st.tuples(channels, quarters, categories, st.integers(-1, 50)), min_size=1, max_size=40))
def test_gap_report_equals_a_walk_over_sorted_intervals(spark, rows):
    labelled = [(c, at(q).strftime("%d-%m-%y"), at(q).strftime("%H:%M"), k, n) for c, q, k, n in rows]
    data = [(c, d, s, k, n, int(at(q).timestamp())) for (c, d, s, k, n), (_, q, _, _) in zip(labelled, rows)]
    counts = spark.createDataFrame(data, schemas.COUNTS)
    got = quality.channel_gap_report(counts).select(
        "channel_id", "start_epoch_s", "end_epoch_s", "missing_intervals"
    )
    assert sorted(spark_rows(got)) == brute_force(labelled)


@SLOW
@given(
    rows=st.lists(
        st.tuples(channels, quarters, categories, st.integers(-5, 10**12), st.booleans()),
        min_size=1, max_size=30,
    ),
    order=st.permutations(COUNT_NAMES),
)
def test_count_lines_parse_back_to_their_rows(spark, rows, order):
    lines = [";".join([*order, "Intensiteit"])]
    want = []
    for channel, quarter, category, count, padded in rows:
        t = at(quarter)
        date_text = t.strftime("%d-%m-%y") if padded else f"{t.day}-{t.month}-{t:%y}"
        slot = t.strftime("%H:%M") if padded else f"{t.hour}:{t:%M}"
        value = dict(zip(COUNT_NAMES, [channel, date_text, slot, category]))
        lines.append(";".join([*(value[name] for name in order), str(count)]))
        want.append((channel, t.strftime("%d-%m-%y"), t.strftime("%H:%M"), category, count, int(t.timestamp())))
    got = load_counts(lines_df(spark, {"generated_T.csv": lines}))
    assert sorted(spark_rows(got)) == sorted(want)


def zero_runs(rows, min_intervals):
    """Maximal runs of consecutive zero-total intervals, by walking each channel's sorted totals."""
    totals = {}
    for channel, day, slot, _, count in rows:
        key = (channel, epoch(day, slot))
        totals[key] = totals.get(key, 0) + count
    by_channel = {}
    for (channel, e), total in totals.items():
        if total == 0:
            by_channel.setdefault(channel, []).append(e)
    runs = []
    for channel, epochs in by_channel.items():
        epochs.sort()
        first = prev = epochs[0]
        for e in epochs[1:] + [None]:
            if e is not None and e - prev == 900:
                prev = e
                continue
            length = (prev - first) // 900 + 1
            if length >= min_intervals:
                runs.append((channel, first, prev, length))
            if e is not None:
                first = prev = e
    return sorted(runs)


@SLOW
@given(
    blocks=st.lists(
        st.tuples(channels, quarters, st.integers(1, 150), st.sampled_from([0, 0, 3, -1])),
        min_size=1, max_size=8,
    ),
    min_intervals=st.sampled_from([1, 5, 96]),
)
def test_stuck_runs_equal_a_walk_over_zero_totals(spark, blocks, min_intervals):
    rows = []
    for channel, start, length, count in blocks:
        for q in range(start, min(start + length, 3 * 96)):
            rows.append((channel, at(q).strftime("%d-%m-%y"), at(q).strftime("%H:%M"), "bike", count))
    data = [(c, d, s, k, n, epoch(d, s)) for c, d, s, k, n in rows]
    counts = spark.createDataFrame(data, schemas.COUNTS)
    got = quality.stuck_channel_report(counts, min_intervals=min_intervals).select(
        "channel_id", "start_epoch_s", "end_epoch_s", "intervals"
    )
    assert sorted(spark_rows(got)) == zero_runs(rows, min_intervals)
