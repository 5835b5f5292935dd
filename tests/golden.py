"""A small invented network: two months of counts and eight raw site records.

All values are made up for the tests. They cover ties, period ends, zeros,
one-sided intervals, excluded sites, threshold equality and a month boundary.
"""

from __future__ import annotations

from tallyflow import schemas
from tests.helpers import epoch

COUNT_LINES = [
    ("1150-1", "30-06-15", "08:00", "a", 60),
    ("1150-1", "30-06-15", "08:00", "b", 41),
    ("1150-2", "30-06-15", "08:00", "a", 30),
    ("1150-1", "30-06-15", "10:00", "a", 100),
    ("1150-1", "30-06-15", "10:15", "a", 500),
    ("1150-1", "30-06-15", "17:00", "a", 20),
    ("1150-2", "30-06-15", "17:00", "a", 80),
    ("1156-1", "30-06-15", "08:00", "a", 7),
    ("1156-2", "30-06-15", "08:00", "a", 0),
    ("1160-1", "30-06-15", "08:00", "a", 9),
    ("1160-2", "30-06-15", "08:00", "a", 4),
    ("1150-1", "01-07-15", "07:45", "a", 500),
    ("1150-2", "01-07-15", "07:45", "a", 1001),
    ("1156-1", "01-07-15", "08:00", "a", 501),
    ("1156-2", "01-07-15", "08:00", "a", 0),
]

RAW_SITES = [
    ("1150-1", "Alder Road", "1150", "1", "99000", "456000"),
    ("1150-1", "Birch Road", "1150", "1", "136000", ""),
    ("1150-2", "Alder Road", "1150", "2", "136000.7", "456000"),
    ("1156-1", "Cedar Lane", "1156", "1", "", ""),
    ("1156-2", "Cedar Lane", "1156", "2", "1", "1"),
    ("1158-1", "Dune Path", "1158", "1", "", ""),
    ("1160-1", "Elm Street", "1160", "1", "137000", "455000"),
    ("1160-2", "Elm Street", "1160", "2", "137000", "455000"),
]


def counts(spark):
    rows = [(c, d, s, k, n, epoch(d, s)) for c, d, s, k, n in COUNT_LINES]
    return spark.createDataFrame(rows, schemas.COUNTS)


def raw_sites(spark):
    return spark.createDataFrame(RAW_SITES, schemas.RAW_SITES)
