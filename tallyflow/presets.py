"""Default parameters of the city counter network.

Every analysis takes these as keyword arguments, so another network can pass
its own values. The defaults are the ones the counter exports and the map
conventions of the original application use.
"""

from __future__ import annotations


def quarter_hour_labels(first: str, last: str) -> tuple[str, ...]:
    """All ``HH:MM`` labels on the 15-minute grid from ``first`` to ``last``, both included."""
    start_h, start_m = (int(p) for p in first.split(":"))
    end_h, end_m = (int(p) for p in last.split(":"))
    start, end = start_h * 60 + start_m, end_h * 60 + end_m
    return tuple(f"{m // 60:02d}:{m % 60:02d}" for m in range(start, end + 1, 15))


# Sites left out of the dimension (test counters).
EXCLUDED_SITES: tuple[str, ...] = ("1160", "1161")

# Fixed positions (x_rd, y_rd in EPSG:28992 metres) that replace whatever the
# site files say for every channel of these sites.
COORDINATE_OVERRIDES: dict[str, tuple[int, int]] = {
    "1156": (134144, 458090),
    "1157": (134772, 457492),
    "1153": (134944, 455428),
}

# Rush periods: nine exact slot labels each, both ends included.
MORNING_SLOTS: tuple[str, ...] = quarter_hour_labels("08:00", "10:00")
EVENING_SLOTS: tuple[str, ...] = quarter_hour_labels("17:00", "19:00")

# Site of the single-site profile when none is given.
DEFAULT_SITE = "1165"

# Severity grades of map markers: red above the first, orange above the second.
PEAK_THRESHOLDS: tuple[float, float] = (1000, 500)
RUSH_THRESHOLDS: tuple[float, float] = (100, 50)

# Marker captions.
PEAK_CAPTION = "Maximum intensity"
RUSH_CAPTIONS: tuple[str, str, str, str] = (
    "Morning average intensity in",
    "Morning average intensity out",
    "Evening average intensity in",
    "Evening average intensity out",
)

# Header names in the count files (``*_T.csv``): channel, date, time,
# category and count.
COUNT_HEADER_CHANNEL = "UniekeMeetpuntRichtingCode"
COUNT_HEADER_DATE = "Datum"
COUNT_HEADER_TIME = "Tijd"
COUNT_HEADER_CATEGORY = "Categorie"
COUNT_HEADER_INTENSITY = "Intensiteit"
# The count is always the fifth field, whatever the header says.
COUNT_INTENSITY_FIELD = 5

# Header names in the site files (``*_Locatie.csv``): channel, street, site and direction.
SITE_HEADER_CHANNEL = "MeetpuntRichtingCode"
SITE_HEADER_STREET = "StraatNaamWegVak"
SITE_HEADER_SITE = "MeetpuntCode"
SITE_HEADER_DIRECTION = "RichtingCode"
# Coordinates sit at fixed 0-based field positions 11 and 12 of a site line.
SITE_X_POSITION = 11
SITE_Y_POSITION = 12
SITE_MIN_FIELDS = 13
SITE_ATTRIBUTE_MIN_FIELDS = 29

# Member name suffixes of the two file kinds.
COUNT_SUFFIX = "_T"
SITE_SUFFIX = "_Locatie"

# Names under which the analyses store their results.
RESULT_PEAKS = "maximum"
RESULT_RUSH = "point_rush"
RESULT_FLOW = "flow"
RESULT_OVERALL_BALANCE = "overallbudget"
RESULT_DAILY_BALANCE = "budget"
RESULT_DAY_VOLUMES = "volumes_by_day"

# Slots in a full day on the 15-minute grid.
SLOTS_PER_DAY = 96
