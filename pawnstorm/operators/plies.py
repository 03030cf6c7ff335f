"""The ply table: one row per ply of a game's movetext.

Movetext is split into pieces at each closing brace; piece ``k`` (0-based) is
ply ``move_index = k`` and the text after the last comment (the result) is a
final piece of its own.  Evals, clocks and SAN are parsed from each piece
before anything is sorted, so the movetext itself never reaches a sort.

Per-game series (the win chance of the previous ply, the mover's previous
clock, running capture and king-move counts) use one window specification,
``partitionBy(game key).orderBy(move_index)``.  The game key is the same key
the games were deduplicated on, so the window reuses the partitioning of the
deduplication shuffle: the plies themselves are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pawnstorm.functions import movetext as mt
from pawnstorm.functions.scoring import move_accuracy, mover_drop, win_percent
from pawnstorm.functions.timecontrol import increment_seconds
from pawnstorm.operators.dedupe import latest_copy, latest_facts

# Stage thresholds: king moves by one side that mark the end, captures that mark the middle.
END_KING_MOVES = 2
MIDDLE_CAPTURES = 5

PLY_METRIC_COLUMNS = [
    "game_id", "move_index", "player", "player_elo", "centipawns", "win_percent_before",
    "win_percent", "accuracy", "time_spent", "TimeControl",
]

_GAME_COLUMNS = ["WhiteElo", "BlackElo", "TimeControl", "Moves"]


def latest_eval_games(games: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Games whose movetext has eval tags, one per ``game_id``: the latest dump's copy.

    The eval filter comes first (it reaches the Parquet scan), then the copy
    choice, so a game republished without evals keeps its last copy with evals.
    """
    cols = list(dict.fromkeys(["dump_month", *_GAME_COLUMNS, *keep]))
    g = (
        games.filter(F.col("Moves").contains("%eval"))
        .select(mt.game_id().alias("game_id"), *cols)
    )
    return latest_copy(g, "game_id", "dump_month")


def ply_table(
    games: DataFrame,
    game_key: str = "game_id",
    keep: Sequence[str] = ("dump_month",),
    perspective: str = "white",
    add_increment: bool = False,
    phases: bool = False,
) -> DataFrame:
    """Plies of already-deduplicated games, with every per-ply measure.

    Columns: the game key and ``keep``, ``move_index``, ``player``,
    ``player_elo``, ``opponent_elo``, ``centipawns``, ``win_percent_before``,
    ``win_percent``, ``accuracy``, ``drop``, ``clock``, ``time_spent``,
    ``TimeControl``, ``mark``, ``marked_blunder`` and, with ``phases``,
    ``captures``, ``king_moves`` and ``game_stage``.  Columns a caller does
    not use are pruned by the optimizer, windows included.
    """
    carry = list(dict.fromkeys([game_key, "WhiteElo", "BlackElo", "TimeControl", *keep]))
    exploded = games.select(*carry, F.posexplode(mt.pieces("Moves")).alias("move_index", "piece"))
    white_turn = (F.col("move_index") % 2) == 0
    san = mt.san("piece")
    parsed = exploded.select(
        *carry,
        "move_index",
        F.when(white_turn, F.lit("White")).otherwise(F.lit("Black")).alias("player"),
        F.when(white_turn, F.col("WhiteElo")).otherwise(F.col("BlackElo")).alias("player_elo"),
        F.when(white_turn, F.col("BlackElo")).otherwise(F.col("WhiteElo")).alias("opponent_elo"),
        mt.centipawns("piece").alias("centipawns"),
        mt.clock_seconds("piece").alias("clock"),
        mt.mark("piece").alias("mark"),
        F.col("piece").contains("??").alias("marked_blunder"),
        mt.is_capture(san).alias("_capture"),
        (mt.is_king_move(san) & white_turn).alias("_white_king"),
        (mt.is_king_move(san) & ~white_turn).alias("_black_king"),
    ).withColumn("win_percent", win_percent("centipawns"))

    w = Window.partitionBy(game_key).orderBy("move_index")
    spent = F.lag("clock", 2).over(w) - F.col("clock")
    if add_increment:
        spent = spent + increment_seconds("TimeControl")
    out = parsed.withColumn("win_percent_before", F.lag("win_percent", 1).over(w)).withColumn(
        "time_spent", spent.cast("int")
    )
    if phases:
        run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        out = (
            out.withColumn("captures", F.count_if("_capture").over(run))
            .withColumn(
                "king_moves",
                F.greatest(F.count_if("_white_king").over(run), F.count_if("_black_king").over(run)),
            )
            .withColumn(
                "game_stage",
                F.when(F.col("king_moves") >= END_KING_MOVES, F.lit("end"))
                .when(F.col("captures") >= MIDDLE_CAPTURES, F.lit("middle"))
                .otherwise(F.lit("beginning")),
            )
        )
    out = out.withColumn(
        "accuracy", move_accuracy("win_percent_before", "win_percent", "player", perspective)
    ).withColumn("drop", mover_drop("win_percent_before", "win_percent", "player"))
    return out.drop("_capture", "_white_king", "_black_king")


def eval_plies(
    games: DataFrame,
    keep: Sequence[str] = ("dump_month",),
    perspective: str = "white",
    add_increment: bool = False,
    phases: bool = False,
) -> DataFrame:
    """Plies of every game with evals, each game once (its latest copy with evals)."""
    g = latest_eval_games(games, keep)
    return ply_table(g, "game_id", keep, perspective, add_increment, phases)


def clock_plies(games: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Plies of every game with clock tags, with or without evals.

    Games are first reduced to their latest copy by ``Site``; the copy must
    then carry clock tags.  Plies are keyed by ``Site``.  Movetext without
    clock tags is left out of the shuffle.
    """
    others = [c for c in dict.fromkeys([*_GAME_COLUMNS, *keep]) if c not in ("Site", "dump_month", "Moves")]
    g = latest_facts(games, *others, mt.only_with("%clk").alias("Moves")).filter("Moves IS NOT NULL")
    return ply_table(g, "Site", keep)
