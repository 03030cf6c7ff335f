"""Rating levels and bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Level boundaries shared by every level scheme: below 1400, below 2000, the rest.
LEVEL_BOUNDS = (1400, 2000)

# Label sets for the three levels, lowest first.
LEVEL_LABELS = {
    "title": ("Beginner", "Intermediate", "Expert"),
    "range": ("<1400", "1400–1999", "2000+"),
    "lower": ("beginner", "intermediate", "expert"),
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rating_level(elo, labels: str = "title") -> Column:
    """Three-way rating level.  A NULL rating falls through to the top level."""
    low, mid, high = LEVEL_LABELS[labels]
    e = _col(elo)
    return (
        F.when(e < LEVEL_BOUNDS[0], F.lit(low))
        .when(e < LEVEL_BOUNDS[1], F.lit(mid))
        .otherwise(F.lit(high))
    )


def weaker_rating(white_elo, black_elo) -> Column:
    """The lower of two ratings, ignoring a NULL one (NULL when both are NULL)."""
    return F.least(_col(white_elo), _col(black_elo))


def game_level(white_elo, black_elo, labels: str = "title") -> Column:
    """Level of the weaker player; two NULL ratings give the top level."""
    return rating_level(weaker_rating(white_elo, black_elo), labels)


def rating_band(elo, width: int = 200) -> Column:
    """Lower edge of a fixed-width rating band: 1399 -> 1200, 1400 -> 1400."""
    return (F.floor(_col(elo) / F.lit(width)) * F.lit(width)).cast("int")


def clipped_bin(value, width: int = 100, low: int = -800, high: int = 800) -> Column:
    """``floor(value / width) * width`` clipped to ``[low, high]``."""
    b = F.floor(_col(value) / F.lit(width)) * F.lit(width)
    return F.when(b < low, F.lit(low)).when(b > high, F.lit(high)).otherwise(b).cast("int")
