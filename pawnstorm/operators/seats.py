"""Seats: one row per player side of a game."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawnstorm.functions.scoring import black_points, white_points


def _maybe(games: DataFrame, name: str, dtype: str):
    return F.col(name) if name in games.columns else F.lit(None).cast(dtype)


def seats(games: DataFrame, keep: Sequence[str] = (), with_points: bool = False) -> DataFrame:
    """Two rows per game: ``color``, ``username``, ``elo``, ``title``,
    ``opponent``, ``opponent_elo``, ``opponent_title`` and optionally ``points``.

    Built with one narrow ``inline`` over a two-element array, so the games
    are scanned once and nothing is shuffled.  Columns missing from ``games``
    come out NULL.
    """
    we, be = _maybe(games, "WhiteElo", "int"), _maybe(games, "BlackElo", "int")
    wt, bt = _maybe(games, "WhiteTitle", "string"), _maybe(games, "BlackTitle", "string")
    white = [F.lit("White").alias("color"), F.col("White").alias("username"), we.alias("elo"), wt.alias("title"),
             F.col("Black").alias("opponent"), be.alias("opponent_elo"), bt.alias("opponent_title")]
    black = [F.lit("Black").alias("color"), F.col("Black").alias("username"), be.alias("elo"), bt.alias("title"),
             F.col("White").alias("opponent"), we.alias("opponent_elo"), wt.alias("opponent_title")]
    if with_points:
        white.append(white_points("Result").alias("points"))
        black.append(black_points("Result").alias("points"))
    both = F.array(F.struct(*white), F.struct(*black))
    return games.select(*keep, F.inline(both))
