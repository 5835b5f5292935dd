"""Channel keys.

A channel is one direction at a site, keyed ``<site>-<direction>``. Direction
``1`` is inbound and ``2`` outbound. A key is well formed when it is any text,
a hyphen, and then exactly one ``1`` or ``2`` at the very end, so ``7-11`` and
``1158-3`` are not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any text (line breaks included), a hyphen, then 1 or 2 at the very end.
CHANNEL_KEY_PATTERN = r"(?s)^(.*)-([12])\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_well_formed_key(channel_id: Column | str) -> Column:
    """True when the key splits into a site and a direction 1 or 2."""
    return F.coalesce(_col(channel_id).rlike(CHANNEL_KEY_PATTERN), F.lit(False))


def site_of_key(channel_id: Column | str) -> Column:
    """The site part of a well-formed key, else null."""
    c = _col(channel_id)
    return F.when(is_well_formed_key(c), F.regexp_extract(c, CHANNEL_KEY_PATTERN, 1))


def direction_of_key(channel_id: Column | str) -> Column:
    """The direction digit (``1`` or ``2``) of a well-formed key, else null."""
    c = _col(channel_id)
    return F.when(is_well_formed_key(c), F.regexp_extract(c, CHANNEL_KEY_PATTERN, 2))


def usable_direction(direction: Column | str) -> Column:
    """Direction text of the dimension read as an integer: 1, 2, or null for anything else."""
    d = _col(direction).try_cast("int")
    return F.when(d.isin(1, 2), d)
