"""The gap report against a brute-force walk over each channel's sorted intervals."""

from __future__ import annotations

from tallyflow import schemas
from tallyflow.operators import quality
from tests.helpers import epoch, spark_rows

# Made-up counts for the test: repeated rows, a reading on both sides of
# midnight, a three-day outage, a one-row channel and a month boundary.
ROWS = [
    ("9-1", "31-07-15", "23:30", "bike", 3),
    ("9-1", "31-07-15", "23:30", "bike", 3),
    ("9-1", "31-07-15", "23:45", "bike", 1),
    ("9-1", "01-08-15", "00:00", "bike", 0),
    ("9-1", "01-08-15", "00:30", "ebike", 2),
    ("9-1", "04-08-15", "00:00", "bike", -1),
    ("9-1", "04-08-15", "23:45", "bike", 5),
    ("9-2", "01-08-15", "12:00", "bike", 7),
    ("hot", "01-08-15", "00:00", "bike", 1),
    ("hot", "01-08-15", "00:00", "cargo", 1),
    ("hot", "01-08-15", "00:15", "bike", 1),
    ("hot", "02-08-15", "00:15", "bike", 1),
    ("hot", "02-08-15", "00:15", "bike", 1),
]


def brute_force(rows):
    by_channel = {}
    for channel, day, slot, _, _ in rows:
        by_channel.setdefault(channel, set()).add(epoch(day, slot))
    runs = []
    for channel, epochs in by_channel.items():
        ordered = sorted(epochs)
        for a, b in zip(ordered, ordered[1:]):
            if b - a > 900:
                runs.append((channel, a + 900, b - 900, (b - a) // 900 - 1))
    return sorted(runs)


def test_gap_report_equals_brute_force(spark):
    rows = [(c, d, s, k, n, epoch(d, s)) for c, d, s, k, n in ROWS]
    counts = spark.createDataFrame(rows, schemas.COUNTS).repartition(3)
    got = quality.channel_gap_report(counts).select(
        "channel_id", "start_epoch_s", "end_epoch_s", "missing_intervals"
    )
    assert sorted(spark_rows(got)) == brute_force(ROWS)


def test_gap_labels_name_the_first_missing_interval(spark):
    rows = [(c, d, s, k, n, epoch(d, s)) for c, d, s, k, n in ROWS]
    counts = spark.createDataFrame(rows, schemas.COUNTS)
    got = quality.channel_gap_report(counts).filter("channel_id = 'hot'")
    assert spark_rows(got.select("start_date_text", "start_slot", "missing_intervals")) == [
        ("01-08-15", "00:30", 95)
    ]


def quarter_hours(day: str, first: str, last: str):
    start, end = epoch(day, first), epoch(day, last)
    return [start + 900 * i for i in range((end - start) // 900 + 1)]


def test_stuck_runs_cross_midnight_and_break_at_gaps(spark):
    from datetime import datetime, timezone

    def row(channel, e, count):
        t = datetime.fromtimestamp(e, timezone.utc)
        return (channel, t.strftime("%d-%m-%y"), t.strftime("%H:%M"), "bike", count, e)

    # Made-up counts: 'z' is stuck from 30-06 20:00 to 02-07 03:00, reports 5
    # once, then three more zeros; 'y' has partial records that cancel out all
    # day on 01-07 except at noon, when nothing arrives.
    z = (quarter_hours("30-06-15", "20:00", "23:45") + quarter_hours("01-07-15", "00:00", "23:45")
         + quarter_hours("02-07-15", "00:00", "03:00"))
    rows = [row("z", e, 0) for e in z] + [row("z", epoch("02-07-15", "03:15"), 5)]
    rows += [row("z", e, 0) for e in quarter_hours("02-07-15", "03:30", "04:00")]
    y = [e for e in quarter_hours("01-07-15", "00:00", "23:45") if e != epoch("01-07-15", "12:00")]
    rows += [row("y", e, 2) for e in y] + [row("y", e, -2) for e in y]
    counts = spark.createDataFrame(rows, schemas.COUNTS).repartition(4)

    def runs(minimum):
        got = quality.stuck_channel_report(counts, min_intervals=minimum)
        return sorted(spark_rows(got.select("channel_id", "intervals", "start_date_text", "start_slot")))

    assert runs(96) == [("z", 125, "30-06-15", "20:00")]
    assert runs(1) == [
        ("y", 47, "01-07-15", "12:15"), ("y", 48, "01-07-15", "00:00"),
        ("z", 3, "02-07-15", "03:30"), ("z", 125, "30-06-15", "20:00"),
    ]
