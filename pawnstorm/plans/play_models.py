"""Models of play learned from the ply table: blunder risk of a move, rating of a player.

Games are held out by their id, so all plies of a game are on one side.  The
features are written to the checkpoint folder once; the fitting passes read
them instead of parsing movetext again.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pawnstorm.functions.timecontrol import base_seconds, increment_seconds
from pawnstorm.operators.plies import eval_plies
from pawnstorm.session import RoundTables
from pawnstorm.sources.dumps import read_games

USUAL_ELO = 1500


def held_out(game_id: str = "game_id") -> Column:
    """An eighth of all games: those whose id ends in 0 or 1."""
    return F.substring(game_id, -1, 1).isin("0", "1")


def _log(value: Column) -> Column:
    return F.log1p(F.greatest(F.coalesce(value, F.lit(0)), F.lit(0)).cast("double"))


def _elo(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(USUAL_ELO)) / 1000.0


def blunder_risk(games: DataFrame) -> DataFrame:
    """Chance of a blunder mark for every held-out ply with a clock: ``game_id, move_index, risk``."""
    plies = eval_plies(games).filter("clock IS NOT NULL AND time_spent IS NOT NULL")
    features = {
        "spent": _log(F.col("time_spent")),
        "left": _log(F.col("clock")),
        "short": (F.col("clock") < 30).cast("double"),
        "elo": _elo("player_elo"),
        "opponent": _elo("opponent_elo"),
        "index": _log(F.col("move_index")),
        "opening": (F.col("move_index") < 20).cast("double"),
        "base": _log(base_seconds("TimeControl")),
        "increment": _log(increment_seconds("TimeControl")),
    }
    label = F.col("marked_blunder").cast("double").alias("label")
    rows = plies.select("game_id", "move_index", label, *[c.alias(n) for n, c in features.items()])
    saved = RoundTables(games.sparkSession, "blunder-risk").save(rows, pinned=True)
    steps = [VectorAssembler(inputCols=list(features), outputCol="features"), LogisticRegression(regParam=1e-4)]
    model = Pipeline(stages=steps).fit(saved.filter(~held_out()))
    risk = vector_to_array(F.col("probability"))[1]
    return model.transform(saved.filter(held_out())).select("game_id", "move_index", risk.alias("risk"))


def rating_from_play(games: DataFrame) -> DataFrame:
    """Rating estimated from one game's moves and clocks, per held-out side: ``game_id, player, predicted_elo``."""
    plies = eval_plies(games, perspective="mover").filter("player_elo IS NOT NULL")
    features = {
        "accuracy": F.coalesce(F.avg("accuracy"), F.lit(90.0)),
        "fall": F.coalesce(F.avg("drop"), F.lit(0.0)),
        "blunders": F.avg((F.col("mark") == "??").cast("double")),
        "mistakes": F.avg((F.col("mark") == "?").cast("double")),
        "slips": F.avg((F.col("mark") == "?!").cast("double")),
        "length": _log(F.count(F.lit(1))),
        "spent": _log(F.avg("time_spent")),
        "uneven": _log(F.stddev_pop("time_spent")),
        "left": _log(F.min("clock")),
        "start": _log(F.max("clock")),
    }
    rows = plies.groupBy("game_id", "player").agg(
        F.first("player_elo").cast("double").alias("label"), *[c.alias(n) for n, c in features.items()]
    )
    saved = RoundTables(games.sparkSession, "rating-from-play").save(rows, pinned=True)
    steps = [VectorAssembler(inputCols=list(features), outputCol="features"), LinearRegression(regParam=0.01)]
    model = Pipeline(stages=steps).fit(saved.filter(~held_out()))
    return model.transform(saved.filter(held_out())).select("game_id", "player", F.col("prediction").alias("predicted_elo"))


def blunder_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk of a blunder mark from time, clock, ratings and move number, for held-out games."""
    return blunder_risk(read_games(spark, tables_dir))


def rating_from_play_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players' ratings as their play in one held-out game suggests."""
    return rating_from_play(read_games(spark, tables_dir))
