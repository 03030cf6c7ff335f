"""Time-control parsing and speed classes.

A time control is written ``base+increment`` in seconds (``180+2``), or ``-``
for correspondence games.  Speeds are classified from an estimated game length
of ``base + 40 * increment`` seconds.  Unparsable parts give NULL instead of
raising, so the functions work with ANSI mode on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Multiplier applied to the increment when estimating a game's duration.
MOVES_PER_GAME_ESTIMATE = 40

# Speed classes used by the time-control share report: (upper bound inclusive, label).
SHARE_SPEEDS = (
    (29, "UltraBullet"),
    (179, "Bullet"),
    (479, "Blitz"),
    (1499, "Rapid"),
)
SHARE_FALLBACK = "Classic"

# Speed classes used by the blunder reports: (upper bound inclusive, label).
# They differ from the share classes: 480 to 499 seconds is still Blitz here.
BLUNDER_SPEEDS = (
    (29, "Ultra Bullet"),
    (179, "Bullet"),
    (499, "Blitz"),
    (1499, "Rapid"),
)
BLUNDER_FALLBACK = "Classic"

SPEED_SCHEMES = {
    "share": (SHARE_SPEEDS, SHARE_FALLBACK),
    "blunder": (BLUNDER_SPEEDS, BLUNDER_FALLBACK),
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def base_seconds(tc) -> Column:
    """Integer before the ``+``; NULL when missing or not an integer."""
    return F.trim(F.get(F.split(_col(tc), r"\+"), 0)).try_cast("int")


def increment_seconds(tc) -> Column:
    """Integer after the ``+``; NULL when missing or not an integer."""
    return F.trim(F.get(F.split(_col(tc), r"\+"), 1)).try_cast("int")


def estimated_seconds(tc) -> Column:
    """``base + 40 * increment`` as a long, NULL if either part is unusable."""
    return base_seconds(tc).cast("long") + F.lit(MOVES_PER_GAME_ESTIMATE) * increment_seconds(tc).cast("long")


def speed_of_seconds(est: Column, scheme: str = "share") -> Column:
    bounds, fallback = SPEED_SCHEMES[scheme]
    expr = None
    for upper, label in bounds:
        cond = est <= F.lit(upper)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(fallback))


def speed(tc, scheme: str = "share") -> Column:
    """Speed class of a time control under the ``share`` or ``blunder`` scheme.

    NULL, ``-``, a bare ``600`` or any non-integer part falls through to the
    slowest class, as in the published reports.
    """
    return speed_of_seconds(estimated_seconds(tc), scheme)


def is_timed(tc) -> Column:
    """True for games played with a clock: time control present and without ``-``."""
    c = _col(tc)
    return c.isNotNull() & ~c.contains("-")


def is_well_formed(tc) -> Column:
    """``-`` or two integers joined by ``+`` (spaces around ``+`` allowed)."""
    c = _col(tc)
    return c.isNotNull() & ((c == "-") | c.rlike(r"^\s*\d+\s*\+\s*\d+\s*$"))
