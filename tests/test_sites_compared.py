"""Lags between sites, expected volumes, stored day summaries and changed deliveries, on invented rows."""

from __future__ import annotations

import io
import os
import random
import statistics
import zipfile
from collections import Counter

import pytest

from tallyflow import presets
from tallyflow.operators import outages, summaries, travel
from tallyflow.plans import ingest

SITES = "channel_id string, street string, site_id string, direction string, x_rd int, y_rd int"
FLOW = "site_id string, epoch_s long, inflow long, volume long"
DAY = 86400


def placed(spark, **at):
    return spark.createDataFrame([(f"{site}-1", "", site, "1", *xy) for site, xy in at.items()], SITES)


def best_lag(one, two):
    found = []
    for lag in range(-4, 5):
        pairs = [(n, two[t + 900 * lag]) for t, n in one.items() if t + 900 * lag in two]
        x, y = zip(*pairs) if pairs else ((), ())
        if len(pairs) >= 96 and len(set(x)) > 1 and len(set(y)) > 1:
            found.append((round(statistics.correlation(x, y), 9), -abs(lag), -lag, len(pairs)))
    return max(found, default=None)


def test_travel_lags_equal_trying_every_lag(spark):
    rng = random.Random(5)
    base = {t * 900: rng.randint(0, 60) for t in range(-8, 400)}
    follow = {t + 1800: n + rng.randint(0, 5) for t, n in base.items() if rng.random() < 0.9}
    series = {
        "a": base, "b": follow, "c": {t: 7 for t in base}, "far": base, "d": dict(list(base.items())[:90]), "e": base,
        "f": {t + 60: n for t, n in base.items()}, "g": {t + 60 - 900: n for t, n in base.items()},  # off the usual grid
    }
    at = dict(a=(0, 0), b=(3000, 0), c=(10, 10), far=(-3001, 0), d=(20, 0), e=(0, -1), f=(5, 5), g=(6, 6))
    flow = spark.createDataFrame([(s, t, n, n) for s, rows in series.items() for t, n in rows.items()], FLOW)
    got = {(r.site_id, r.neighbour_id): (round(r.correlation, 9), -abs(r.lag), -r.lag, r.intervals) for r in travel.site_travel_lags(flow, placed(spark, **at)).collect()}
    want = {}
    for one in at:
        for two in at:
            if one < two and sum((p - q) ** 2 for p, q in zip(at[one], at[two])) <= 9_000_000 and (best := best_lag(series[one], series[two])):
                want[one, two] = best
    assert got == want and got["a", "b"][2] == -2 and got["f", "g"][2] == 1 and ("a", "far") not in got
    assert travel.site_travel_lags(flow.limit(0), placed(spark, **at)).collect() == []


def test_travel_lags_do_not_depend_on_blocks_or_on_the_size_of_counts(spark, monkeypatch):
    """Sites of one cell and the next in blocks of two; sums of the larger counts' squares are beyond what a double holds exactly."""
    monkeypatch.setattr(travel, "BLOCK_SITES", 2, raising=False)
    rng = random.Random(8)
    at = {site: (x, 0) for site, x in dict(z=100, y=200, x=300, w=400, v=3100, b=3200, a=3300).items()}
    for scale in (1, 1_000_001):
        series = {site: {t * 900: scale * rng.randint(0, 60) for t in range(2900, 3300) if rng.random() < 0.9} for site in at}
        flow = spark.createDataFrame([(s, t, n, n) for s, rows in series.items() for t, n in rows.items()], FLOW)
        found = travel.site_travel_lags(flow, placed(spark, **at))
        got = {(r.site_id, r.neighbour_id): (round(r.correlation, 9), -abs(r.lag), -r.lag, r.intervals) for r in found.collect()}
        near = [(one, two) for one in at for two in at if one < two and abs(at[one][0] - at[two][0]) <= 3000]
        assert got == {(one, two): best_lag(series[one], series[two]) for one, two in near}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "arrays_zip" not in plan  # no row for each count of each pair


def invented_flow(rng):
    """Three sites near each other and one without a position, busier on some dates; ``once`` counted on one day only."""
    rows = {}
    for day in range(21):
        weather = rng.choice([0.3, 1, 2])
        for site, size in dict(a=40, b=80, c=60, lost=50).items():
            for slot in (30, 31, 70):
                if rng.random() < 0.9:
                    rows[site, day * DAY + slot * 900] = round(size * weather * (0.4 if (day + 3) % 7 >= 5 else 1) * rng.uniform(0.9, 1.1))
    rows["once", 5 * DAY + 30 * 900] = 12
    return rows


def expected(spark, rows, sites):
    flow = spark.createDataFrame([(s, t, n, n) for (s, t), n in rows.items()], FLOW)
    return {(r.site_id, r.epoch_s): (r.volume, r.expected) for r in outages.expected_from_other_sites(flow, sites).collect()}


def test_flow_is_kept_once_and_by_column(spark, scratch):
    """A row of the flow takes over 40 bytes each time that it is kept whole."""
    def kept():
        return sum(os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(f"{scratch}/checkpoints") for f in files)

    rows, before = 200_000, kept()
    flow = spark.range(rows).selectExpr("'a' AS site_id", "id * 900 AS epoch_s", "id % 7 AS inflow", "id % 7 AS volume")
    outages.expected_from_other_sites(flow, placed(spark, a=(1, 1)))
    assert 0 < kept() - before < 20 * rows


def test_expected_volumes_ignore_the_sites_own_date_and_follow_the_others(spark):
    rows = invented_flow(random.Random(2))
    sites = placed(spark, a=(100, 100), b=(200, 200), c=(300, 300), once=(400, 400))
    found = expected(spark, rows, sites)
    for site in {s for s, _ in rows}:
        times = [t for s, t in rows if s == site]
        assert {t for s, t in found if s == site} == set(range(min(times), max(times) + 1, 900))
    assert {k: v for k, (v, _) in found.items() if v is not None} == rows
    assert all(0 <= e < 1000 for _, e in found.values())

    changed = rows | {(s, t): 100_003 for s, t in rows if s == "a" and t // DAY == 9}
    again = expected(spark, changed, sites)
    assert {k: e for k, (_, e) in again.items() if k[0] == "a" and k[1] // DAY == 9} == {k: e for k, (_, e) in found.items() if k[0] == "a" and k[1] // DAY == 9}
    alone = {(s, t): n for (s, t), n in rows.items() if s == "once"}
    assert expected(spark, alone, sites) == {k: (n, 0.0) for k, n in alone.items()}

    def plain(site, time):
        others = [n for (s, t), n in rows.items() if s == site and t // DAY != time // DAY]
        slot = [n for (s, t), n in rows.items() if s == site and t // DAY != time // DAY and t % DAY == time % DAY]
        return statistics.mean(slot or others)

    told = [(s, t) for s, t in rows if s in "abc"]
    assert sum(abs(rows[k] - found[k][1]) for k in told) < 0.6 * sum(abs(rows[k] - plain(*k)) for k in told)


def test_quantiles_of_any_span_come_from_the_stored_days(spark, scratch):
    rng = random.Random(8)
    rows = [(s, 1_440_000_000 + t * 900, 0, rng.choice([rng.randint(-1, 9), rng.randint(0, 500)])) for s in "ab" for t in range(3000) if rng.random() < 0.5]
    path = f"{scratch}/summaries"
    summaries.write_summaries(spark.createDataFrame(rows + [("a", 1_440_000_001, 0, None)], FLOW), path)
    for first, last, start, end in [("2015-08-30", "2015-09-02", 1440892800, 1441238400), ("2015-09-01", "2015-09-01", 1441065600, 1441152000),
                                    ("1999-01-01", "2030-01-01", 0, 1 << 40), ("2016-01-01", "2016-01-02", 1, 1), ("2015-09-02", "2015-09-01", 1, 1)]:
        want = set()
        for site in "ab":
            volumes = sorted(v for s, t, _, v in rows if s == site and start <= t < end)
            n = len(volumes)
            if n:
                want.add((site, n, volumes[-(-n // 2) - 1], volumes[-(-9 * n // 10) - 1]))
        assert {tuple(r) for r in summaries.volume_quantiles(summaries.read_summaries(spark, path, first, last)).collect()} == want


HEADER = "UniekeMeetpuntRichtingCode;Datum;Tijd;Categorie;Intensiteit"


def archive_of(*lines):
    held = io.BytesIO()
    with zipfile.ZipFile(held, "w") as z:
        z.writestr(f"x{presets.COUNT_SUFFIX}.csv", "".join(f"{line}\n" for line in (HEADER, *lines)))
    return held.getvalue()


def test_changes_are_against_the_latest_earlier_sound_delivery(spark):
    one, two, new, gone = "1-1;01-07-15;08:00;bike;5", "1-1;01-07-15;08:15;bike;2", "1-1;01-07-15;08:30;;3", "9-1;01-07-15;08:00;bike;0"
    sent = [
        (1, "june", archive_of(one, two, gone)), (2, "june", archive_of(one)[:-30]), (3, "july", archive_of(one)),  # 2 is cut off
        (4, "june", archive_of(one, one, two, new, "1-1;99-99-15;08:00;bike;7")), (5, "june", archive_of(one, one, two, new)), (6, "june", None), (7, "june", archive_of()),
    ]
    deliveries = spark.createDataFrame(sent, "file_id long, archive string, content binary")
    at = 1435737600
    got = Counter(map(tuple, ingest.delivery_changes(deliveries).collect()))
    assert got == Counter([
        (4, "june", "1-1", at, "bike", 5, 10), (4, "june", "1-1", at + 1800, "", None, 3), (4, "june", "9-1", at, "bike", 0, None),
        (7, "june", "1-1", at, "bike", 10, None), (7, "june", "1-1", at + 900, "bike", 2, None), (7, "june", "1-1", at + 1800, "", 3, None),
    ])
    assert ingest.delivery_changes(deliveries.limit(0)).collect() == []
