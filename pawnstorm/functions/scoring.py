"""Win chance, move accuracy and result points."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Logistic slope mapping centipawns to White's win chance in percent.
WIN_SLOPE = 0.00368208
# Accuracy curve: SCALE * exp(-DECAY * win-chance lost) - OFFSET, clamped to [0, 100].
ACCURACY_SCALE = 103.1668
ACCURACY_DECAY = 0.04354
ACCURACY_OFFSET = 3.1669


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def win_percent(cp) -> Column:
    """White's win chance in percent for an eval in centipawns."""
    return F.lit(50.0) + F.lit(50.0) * (F.lit(2.0) / (F.lit(1.0) + F.exp(F.lit(-WIN_SLOPE) * _col(cp))) - F.lit(1.0))


def clamp(x, low: float = 0.0, high: float = 100.0) -> Column:
    """Bound to ``[low, high]`` keeping NULL as NULL (``greatest``/``least`` would not)."""
    c = _col(x)
    return F.when(c > high, F.lit(high)).when(c < low, F.lit(low)).otherwise(c)


def accuracy_from_loss(loss) -> Column:
    raw = F.lit(ACCURACY_SCALE) * F.exp(F.lit(-ACCURACY_DECAY) * _col(loss)) - F.lit(ACCURACY_OFFSET)
    return clamp(raw)


def move_accuracy(before, after, player=None, perspective: str = "white") -> Column:
    """Accuracy of a ply from the win chance before and after it.

    ``perspective="white"`` scores every ply by White's loss, as the published
    reports do; ``"mover"`` scores Black's plies by Black's loss instead.
    """
    loss = _col(before) - _col(after)
    if perspective == "mover":
        loss = F.when(_col(player) == "Black", -loss).otherwise(loss)
    elif perspective != "white":
        raise ValueError(f"unknown perspective {perspective!r}")
    return accuracy_from_loss(loss)


def mover_drop(before, after, player) -> Column:
    """Fall in the mover's win chance: White's before-after, Black's after-before."""
    d = _col(before) - _col(after)
    return F.when(_col(player) == "Black", -d).otherwise(d)


def white_points(result) -> Column:
    """White's score: 1, 0.5 or 0; NULL for unfinished (``*``) or unknown results."""
    r = _col(result)
    return F.when(r == "1-0", F.lit(1.0)).when(r == "1/2-1/2", F.lit(0.5)).when(r == "0-1", F.lit(0.0))


def black_points(result) -> Column:
    return F.lit(1.0) - white_points(result)
