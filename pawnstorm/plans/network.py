"""Who played whom: communities, prestige of wins and Bradley-Terry strengths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pawnstorm.functions.scoring import white_points
from pawnstorm.operators.dedupe import latest_games
from pawnstorm.operators.graph import connected_components, pagerank
from pawnstorm.operators.strengths import bradley_terry
from pawnstorm.sources.dumps import read_games


def opponent_components_frame(games: DataFrame) -> DataFrame:
    edges = games.select(F.col("White").alias("src"), F.col("Black").alias("dst")).distinct()
    comps = connected_components(games.sparkSession, edges)
    size = comps.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comps.join(size, "component").select(F.col("vertex").alias("username"), "component", "size")


def win_pagerank_frame(games: DataFrame, damping: float = 0.85) -> DataFrame:
    g = latest_games(games, ["White", "Black", "Result"])
    vertices = (
        g.select(F.col("White").alias("vertex")).unionByName(g.select(F.col("Black").alias("vertex"))).distinct()
    )
    edges = (
        g.filter(F.col("Result").isin("1-0", "0-1"))
        .select(
            F.when(F.col("Result") == "1-0", F.col("Black")).otherwise(F.col("White")).alias("src"),
            F.when(F.col("Result") == "1-0", F.col("White")).otherwise(F.col("Black")).alias("dst"),
        )
        .groupBy("src", "dst")
        .agg(F.count(F.lit(1)).cast("double").alias("weight"))
    )
    ranks = pagerank(games.sparkSession, edges, vertices, damping)
    wins = edges.groupBy(F.col("dst").alias("vertex")).agg(F.sum("weight").cast("long").alias("wins"))
    return ranks.join(wins, "vertex", "left").select(
        F.col("vertex").alias("username"), "rank", F.coalesce("wins", F.lit(0)).cast("long").alias("wins")
    )


def strengths_frame(games: DataFrame) -> DataFrame:
    g = latest_games(games, ["White", "Black", "Result"]).filter(white_points("Result").isNotNull())
    results = g.select(F.col("White").alias("white"), F.col("Black").alias("black"), white_points("Result").alias("score"))
    return bradley_terry(results).select(F.col("player").alias("username"), "strength", F.col("games").cast("long"))


# Job functions --------------------------------------------------------------


def opponent_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected communities of accounts that played each other."""
    return opponent_components_frame(read_games(spark, tables_dir))


def player_win_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank over edges from each loser to the winner."""
    return win_pagerank_frame(read_games(spark, tables_dir))


def bradley_terry_strengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maximum-likelihood Bradley-Terry strength of every account."""
    return strengths_frame(read_games(spark, tables_dir))
