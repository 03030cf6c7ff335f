"""Held-out quality of the models of play."""

from __future__ import annotations

from pyspark.sql import functions as F

from pawnstorm.operators.plies import eval_plies
from pawnstorm.plans import play_models
from pawnstorm.sources.dumps import read_games


def test_blunder_risk_ranks_held_out_plies(spark, data_root):
    tables = f"{data_root}/sf0.1"
    risk = play_models.blunder_risk_model(spark, tables)
    plies = eval_plies(read_games(spark, tables)).filter("clock IS NOT NULL AND time_spent IS NOT NULL")
    wanted = plies.filter(play_models.held_out()).select("game_id", "move_index", "marked_blunder")
    rows = wanted.join(risk, ["game_id", "move_index"], "left").toPandas()
    assert len(rows) and rows.risk.between(0, 1).all()
    ranks, hit = rows.risk.rank(), rows.marked_blunder
    area = (ranks[hit].sum() - hit.sum() * (hit.sum() + 1) / 2) / (hit.sum() * (~hit).sum())
    assert area >= 0.58, area


def test_rating_from_play_beats_the_mean(spark, data_root):
    tables = f"{data_root}/sf0.1"
    sides = eval_plies(read_games(spark, tables)).filter("player_elo IS NOT NULL").groupBy("game_id", "player").agg(F.first("player_elo").alias("elo"))
    mean = sides.filter(~play_models.held_out()).agg(F.avg("elo")).first()[0]
    rows = sides.filter(play_models.held_out()).join(play_models.rating_from_play_model(spark, tables), ["game_id", "player"], "left").toPandas()
    error, usual = (rows.elo - rows.predicted_elo).abs().mean(), (rows.elo - mean).abs().mean()
    assert rows.predicted_elo.notna().all() and error <= 0.9 * usual, (error, usual)
