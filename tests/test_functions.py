"""Column helpers: event time, channel keys, text cleaning, reprojection, grades and numbering."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyflow.functions.geo import with_wgs84
from tallyflow.functions.keys import direction_of_key, site_of_key
from tallyflow.functions.labels import event_epoch, with_event_time
from tallyflow.functions.markers import classify_severity
from tallyflow.functions.ranking import number_rows, top_k
from tallyflow.functions.text import ascii_only

EVENT_TIMES = [
    ("01-06-15", "08:00", 1433145600),
    ("1-6-15", "8:00", 1433145600),
    ("29-03-15", "02:30", 1427596200),
    ("01-01-68", "00:00", 3092601600),
    ("01-01-69", "00:00", -31536000),
    ("31-02-15", "00:00", None),
    ("01-06-15", "24:00", None),
    ("31-06-15", "12:00", None),
    ("01-06-15", "8:5", None),
]


@pytest.mark.parametrize("zone", ["UTC", "Europe/Amsterdam", "America/Los_Angeles"])
def test_event_time_ignores_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(d, t) for d, t, _ in EVENT_TIMES], "d string, t string")
        got = [r.e for r in df.select(event_epoch("d", "t").alias("e")).collect()]
        assert got == [e for _, _, e in EVENT_TIMES]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_labels_are_zero_padded(spark):
    df = spark.createDataFrame([("1-7-15", "8:00")], "date_text string, slot string")
    row = with_event_time(df).collect()[0]
    assert (row.date_text, row.slot) == ("01-07-15", "08:00")


def test_channel_keys(spark):
    keys = ["1150-1", "1150-2", "7-11", "1158-3", "a-b-1", "1150", "-1", "1150-1\r"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = [(r.s, r.d) for r in df.select(site_of_key("k").alias("s"), direction_of_key("k").alias("d")).collect()]
    assert got == [
        ("1150", "1"), ("1150", "2"), (None, None), (None, None), ("a-b", "1"),
        (None, None), ("", "1"), (None, None),
    ]


def test_ascii_only(spark):
    # Made-up text with an accented letter, DEL, a tilde and a tab.
    df = spark.createDataFrame([("café\u007f~\tx",), ("plain text",)], "t string")
    once = df.select(ascii_only("t").alias("t"))
    twice = once.select(ascii_only("t").alias("t"))
    assert [r.t for r in once.collect()] == ["caf~\tx", "plain text"]
    assert [r.t for r in twice.collect()] == [r.t for r in once.collect()]


CONTROL_POINTS = [
    (155000, 463000, 52.1551723, 5.3872036),
    (196105.283, 557057.739, 52.9989122, 5.9994760),
    (134144, 458090, 52.1106487, 5.0827465),
    (134772, 457492, 52.1052972, 5.0919495),
    (134944, 455428, 52.0867524, 5.0945814),
]


def test_reprojection_control_points(spark):
    df = spark.createDataFrame([(float(x), float(y)) for x, y, _, _ in CONTROL_POINTS], "x_rd double, y_rd double")
    got = with_wgs84(df).collect()
    for row, (_, _, lat, lon) in zip(got, CONTROL_POINTS):
        assert abs(row.lat - lat) <= 2e-7 * abs(lat)
        assert abs(row.lon - lon) <= 2e-7 * abs(lon)


def test_severity_with_one_and_three_metrics(spark):
    df = spark.createDataFrame([(100.0, 40.0, 101.0), (50.0, 50.5, 1.0), (50.0, 50.0, 50.0)], "a double, b double, c double")
    three = [r.s for r in df.select(classify_severity(["a", "b", "c"], 100, 50).alias("s")).collect()]
    one = [r.s for r in df.select(classify_severity(["a"], 100, 50).alias("s")).collect()]
    assert three == ["red", "orange", "green"]
    assert one == ["orange", "green", "green"]
    # Only the second of three above high still grades red.
    only_second = spark.createDataFrame([(1.0, 500.0, 1.0)], "a double, b double, c double")
    assert only_second.select(classify_severity(["a", "b", "c"], 100, 50).alias("s")).first().s == "red"


def test_number_rows_matches_a_global_row_number(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("v"), F.col("id").cast("string").alias("k"))
    df = df.repartition(7)
    order = [F.col("v").desc(), F.col("k").asc()]
    got = {(r.k, r.position) for r in number_rows(df, order).collect()}
    want = {(r.k, r.p) for r in df.withColumn("p", F.row_number().over(Window.orderBy(*order))).collect()}
    assert got == want


def test_top_k_positions(spark):
    df = spark.createDataFrame([(str(i), i % 5) for i in range(50)], "k string, v int")
    got = [(r.k, r.position) for r in top_k(df, [F.col("v").desc(), F.col("k").asc()], 3).orderBy("position").collect()]
    assert got == [("14", 1), ("19", 2), ("24", 3)]


def test_table_size_counts_binary_row_bytes(spark):
    from tallyflow.session import table_size

    df = spark.createDataFrame(
        [("abc", 1, [1, 2]), (None, None, None), ("αβ" * 10, 3, [])],
        "s string, i int, a array<int>",
    )
    # Each row: 8 null-bit bytes and three 8-byte slots, plus text and JSON rounded up to 8.
    assert table_size(df) == (3, (32 + 8 + 8) + 32 + (32 + 40 + 8))


def test_broadcast_only_within_both_limits(spark):
    from tallyflow.session import broadcast_if_small

    df = spark.createDataFrame([(str(i), i) for i in range(10)], "k string, v int")

    def marked(side):
        return "broadcast" in side._jdf.queryExecution().analyzed().toString().lower()

    assert marked(broadcast_if_small(df))
    assert not marked(broadcast_if_small(df, max_rows=9))
    assert not marked(broadcast_if_small(df, max_bytes=100))
