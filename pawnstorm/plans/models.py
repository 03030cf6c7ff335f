"""Models learned from the games: the eval-to-score curve and result prediction.

* ``win_chance_curve_fit`` finds the logistic slope ``k`` with which
  ``sigmoid(k * centipawns)`` best predicts White's score, by Newton's method
  on the exact log-likelihood.  Plies are first reduced to counts per
  (centipawns, score) value, whose number is bounded by the eval resolution
  and not by the data size; each Newton step is one aggregation of that table.
* ``result_prediction_model`` trains a multinomial logistic regression
  (Spark ML) on what is known before a game starts and scores later games.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawnstorm.functions.dates import in_utc, start_time
from pawnstorm.functions.scoring import white_points
from pawnstorm.functions.timecontrol import base_seconds, increment_seconds, speed
from pawnstorm.operators.dedupe import latest_games
from pawnstorm.operators.plies import eval_plies
from pawnstorm.plans.games import event_kind
from pawnstorm.session import RoundTables
from pawnstorm.sources.dumps import read_games

# Results before this date train the result model; later games are scored.
HOLDOUT_FROM = "2023.01.01"


def fit_logistic_slope(counts: DataFrame, start: float = 0.0, tol: float = 1e-13, max_steps: int = 200) -> float:
    """Maximum-likelihood ``k`` for ``counts(x, s, c)``: ``c`` plies at eval ``x`` with score ``s``."""
    k = start
    for _ in range(max_steps):
        sig = F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(-k) * F.col("x")))
        g, h = counts.agg(
            F.sum(F.col("c") * (F.col("s") - sig) * F.col("x")),
            F.sum(F.col("c") * sig * (F.lit(1.0) - sig) * F.col("x") * F.col("x")),
        ).first()
        if not h:
            return k
        step = g / h
        k += step
        if abs(step) <= tol * max(1.0, abs(k)):
            return k
    raise RuntimeError(f"the slope has not converged after {max_steps} steps")


def curve_fit(games: DataFrame) -> DataFrame:
    spark = games.sparkSession
    plies = eval_plies(games, keep=["dump_month", "Result"]).filter(
        F.col("centipawns").isNotNull() & white_points("Result").isNotNull()
    )
    rounds = RoundTables(spark, "curve-fit")
    counts = rounds.save(
        plies.groupBy(F.col("centipawns").alias("x"), white_points("Result").alias("s")).agg(
            F.count(F.lit(1)).alias("c")
        ),
        pinned=True,
    )
    totals = plies.agg(F.count(F.lit(1)).alias("plies"), F.count_distinct("game_id").alias("games")).first()
    k = fit_logistic_slope(counts)
    return spark.createDataFrame([(float(k), int(totals.plies), int(totals.games))], "k double, plies bigint, games bigint")


def _features(games: DataFrame) -> DataFrame:
    g = latest_games(
        games, ["White", "Black", "WhiteElo", "BlackElo", "WhiteTitle", "BlackTitle", "TimeControl", "UTCDate",
                "UTCTime", "Event", "Result"]
    )
    w = F.coalesce(F.col("WhiteElo").cast("double"), F.lit(1500.0))
    b = F.coalesce(F.col("BlackElo").cast("double"), F.lit(1500.0))
    return g.select(
        "Site",
        "UTCDate",
        F.when(F.col("Result") == "1-0", 0.0).when(F.col("Result") == "1/2-1/2", 1.0).when(F.col("Result") == "0-1", 2.0)
        .alias("label"),
        ((w - b) / 400.0).alias("gap"),
        ((w + b) / 2.0 / 1000.0).alias("mean_elo"),
        F.col("WhiteElo").isNull().cast("double").alias("w_unrated"),
        F.col("BlackElo").isNull().cast("double").alias("b_unrated"),
        F.col("WhiteTitle").isNotNull().cast("double").alias("w_titled"),
        F.col("BlackTitle").isNotNull().cast("double").alias("b_titled"),
        F.log1p(F.coalesce(base_seconds("TimeControl"), F.lit(0)).cast("double")).alias("log_base"),
        F.log1p(F.coalesce(increment_seconds("TimeControl"), F.lit(0)).cast("double")).alias("log_inc"),
        (F.hour(in_utc(start_time())).cast("double") / 24.0).alias("hour"),
        speed("TimeControl").alias("speed"),
        event_kind().alias("kind"),
    )


NUMERIC_FEATURES = ["gap", "mean_elo", "w_unrated", "b_unrated", "w_titled", "b_titled", "log_base", "log_inc", "hour"]


def predict_results(games: DataFrame, holdout_from: str = HOLDOUT_FROM) -> DataFrame:
    feats = _features(games).filter(F.col("label").isNotNull())
    train = feats.filter(F.col("UTCDate") < holdout_from)
    test = feats.filter(F.col("UTCDate") >= holdout_from)
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCols=["speed", "kind"], outputCols=["speed_i", "kind_i"], handleInvalid="keep"),
            OneHotEncoder(inputCols=["speed_i", "kind_i"], outputCols=["speed_v", "kind_v"], handleInvalid="keep"),
            VectorAssembler(inputCols=[*NUMERIC_FEATURES, "speed_v", "kind_v"], outputCol="features"),
            LogisticRegression(family="multinomial", regParam=0.001, elasticNetParam=0.0, maxIter=200),
        ]
    )
    model = pipeline.fit(train)
    prob = vector_to_array(F.col("probability"))
    return model.transform(test).select(
        "Site", prob[0].alias("p_white"), prob[1].alias("p_draw"), prob[2].alias("p_black")
    )


# Job functions --------------------------------------------------------------


def win_chance_curve_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic slope turning centipawn evals into White's expected score, fitted to results."""
    return curve_fit(read_games(spark, tables_dir))


def result_prediction_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Win, draw and loss probabilities of games from 2023 on, learned from earlier games."""
    return predict_results(read_games(spark, tables_dir))
