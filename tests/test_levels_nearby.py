"""Level shifts and nearest sites against plain versions on invented rows."""

from __future__ import annotations

import datetime
import itertools
import math
import random

import numpy as np
import pytest

from tallyflow import schemas
from tallyflow.operators import levels, nearby, profiles, totals

SITES = "channel_id string, street string, site_id string, direction string, x_rd int, y_rd int"


def cost_of(values, starts):
    ends = [*starts[1:], len(values)]
    penalty = 2 * math.log(len(values)) * np.mean(np.diff(values) ** 2) / 2
    return sum(((values[a:b] - values[a:b].mean()) ** 2).sum() + penalty for a, b in zip(starts, ends))


def test_periods_cost_least_of_all_ways_to_split():
    rng = np.random.default_rng(4)
    for n in range(4, 13):
        values = rng.normal(size=n) * 0.2 + np.repeat(rng.normal(size=4), 4)[:n]
        ways = [(0, *more) for k in range(n) for more in itertools.combinations(range(2, n - 1), k)]
        ways = [w for w in ways if all(b - a >= 2 for a, b in zip(w, [*w[1:], n]))]
        best = min(ways, key=lambda starts: (cost_of(values, list(starts)), len(starts)))
        assert levels.split_levels(values, shortest=2) == list(best)


@pytest.mark.parametrize("values, starts", [
    (np.ones(100) * 0.1, [0]), (np.ones(27), [0]), (np.repeat([1.0, 3.0], 50), [0, 50]), (np.repeat([1.0, 3.0], [27, 1]), [0]), (np.ones(1), [0]),
])
def test_steady_levels_stay_whole_and_steps_are_found(values, starts):
    assert levels.split_levels(values) == starts


def test_a_replaced_sensor_is_found(spark):
    """Channel s counts twice as much from day 40 on, the others go on as before; z never counts anything."""
    rng, rows = random.Random(1), []
    for day in range(80):
        weather = rng.uniform(0.5, 1.5)
        for channel in "abcdefghijklmnsz":
            for hour in (8, 17):
                n = round(1000 * weather * (2 if channel == "s" and day >= 40 else 1) * rng.uniform(0.98, 1.02)) * (channel != "z")
                rows.append((channel, "", "", "bike", n, day * 86400 + hour * 3600))
    found = levels.channel_level_shifts(spark.createDataFrame(rows, schemas.COUNTS)).collect()
    date = lambda day: datetime.date(1970, 1, 1) + datetime.timedelta(days=day)
    got = {(r.channel_id, r.first_date, r.last_date, r.days) for r in found}
    assert got == {("s", date(0), date(39), 40), ("s", date(40), date(79), 40), *((c, date(0), date(79), 80) for c in "abcdefghijklmn")}
    one, two = (r.level for r in sorted(found, key=lambda r: (r.channel_id, r.first_date)) if r.channel_id == "s")
    assert 1.9 < two / one < 2.1
    assert levels.channel_level_shifts(spark.createDataFrame([], schemas.COUNTS)).collect() == []


@pytest.mark.parametrize("k, count", [(1, 40), (3, 40), (5, 4), (3, 0)])
def test_nearest_sites_equal_measuring_all_of_them(spark, k, count):
    rng = random.Random(7)
    place = lambda: (rng.choice([0, 500, rng.randint(0, 9000), 200_000]), rng.choice([0, 500, rng.randint(-9000, 0), 150_000]))
    sites = {f"{100 + s}": place() for s in range(count)}
    rows = [(f"{site}-1", "x", site, "1", *at) for site, at in sites.items()]
    rows += [(f"{site}-2", "x", site, "2", 1, 1) for site in sites] + [("9-1", "x", "9", "1", None, 5), ("8-3", "x", "8", "3", 5, 5)]
    points = [(p, *map(float, place())) for p in range(120)] + [(200, 0.25, -0.5), (201, 9e6, -9e6)]
    odd = [(300, None, 1.0), (301, float("nan"), 1.0), (302, 1.0, float("inf"))]
    found = nearby.nearest_counters(
        spark.createDataFrame(points + odd, "point_id long, x_rd double, y_rd double"), spark.createDataFrame(rows, SITES), k
    ).collect()
    want = []
    for point, x, y in points:
        near = sorted((math.sqrt((a - x) ** 2 + (b - y) ** 2), site) for site, (a, b) in sites.items())[:k]
        want += [(point, rank, site, away) for rank, (away, site) in enumerate(near, 1)]
    assert sorted(map(tuple, found)) == want


def test_cells_are_dealt_out_by_the_sites_they_meet(spark, monkeypatch):
    """Far from all sites, each of 400 cells meets all of them: 8,000 rows to sort, 500 a task."""
    monkeypatch.setattr(nearby, "TASK_ROWS", 500, raising=False)
    cells = spark.createDataFrame([(300 + i % 20, 300 + i // 20) for i in range(400)], "cx long, cy long")
    sites = spark.createDataFrame([(f"{s}", 10.0 * s, 0.0, 0, 0) for s in range(20)], "site_id string, x double, y double, cx long, cy long")
    near = nearby._candidates(cells, sites, 3, 1000)
    assert near.rdd.getNumPartitions() >= 16 and near.select("cx", "cy").distinct().count() == 400


def test_series_starts_with_the_first_reading_and_keeps_odd_times(spark):
    rows = [("1-1", "", "", "bike", n, t) for n, t in [(5, 600), (7, 600 + 900), (9, 600 + 2700), (4, 2000), (3, 600 + 7 * 86400)]]
    found = {r.epoch_s: (r.total, r.filled) for r in totals.fill_interval_gaps(spark.createDataFrame(rows, schemas.COUNTS)).collect()}
    assert {t: v for t, v in found.items() if not v[1]} == {600: (5, False), 1500: (7, False), 3300: (9, False), 2000: (4, False), 600 + 7 * 86400: (3, False)}
    assert len(found) == 7 * 96 + 2 and found[1500 + 6 * 86400] == (7.0, True) and found[2400] == (None, True)


def test_forecast_errors_are_those_of_the_forecast(spark):
    rng, start = random.Random(3), 28 * 86400
    flow = {(site, day * 86400 + hour * 3600): rng.randint(0, 50) for site in "ab" for day in range(35) for hour in (8, 9, 17) if rng.random() < 0.9}
    flow[("new", start + 900)], flow[("old", 0)] = 7, 7  # one without history, one without a later count
    flow[("a", start + 900)] = 40  # a slot without history
    rows = spark.createDataFrame([(site, t, n) for (site, t), n in flow.items()], "site_id string, epoch_s long, volume long")
    expected = {(r.site_id, r.epoch_s): r.forecast for r in profiles.forecast_site_volume(rows, start).collect()}
    found = {r.site_id: r for r in profiles.forecast_error_report(rows, start).collect()}
    assert set(found) == {"a", "b"}
    for site, row in found.items():
        since = {t: n for (s, t), n in flow.items() if s == site and t >= start}
        before = {t: n for (s, t), n in flow.items() if s == site and t < start}
        plain = {t: [n for u, n in before.items() if (t - u) % 86400 == 0] or list(before.values()) for t in since}
        assert (row.intervals, row.counted) == (len(since), sum(since.values()))
        assert row.forecast == pytest.approx(sum(expected[site, t] for t in since))
        assert row.abs_error == pytest.approx(sum(abs(n - expected[site, t]) for t, n in since.items()))
        assert row.plain_error == pytest.approx(sum(abs(n - sum(plain[t]) / len(plain[t])) for t, n in since.items()))
        assert row.relative_error == pytest.approx(row.abs_error / row.counted) and row.beats_plain == (row.abs_error < row.plain_error)
