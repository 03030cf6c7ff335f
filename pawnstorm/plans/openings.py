"""The opening tree: every sequence of first moves that several games share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawnstorm.functions.movetext import move_tokens
from pawnstorm.operators.dedupe import latest_games
from pawnstorm.session import RoundTables
from pawnstorm.sources.dumps import read_games

# Plies that the first round adds; each further round adds twice as many.
FIRST_PLIES = 4


def opening_tree(games: DataFrame, min_games: int = 2) -> DataFrame:
    """Every line that at least ``min_games`` games begin with, however long, and how it scored.

    The tree grows by a few plies a round.  Only games whose beginning so far
    is shared stay for the next one, and each round looks twice as far ahead,
    so even games that agree for hundreds of plies need a handful of rounds.
    """
    rounds = RoundTables(games.sparkSession, "opening-tree")
    moves = F.transform(move_tokens("Moves"), lambda t: F.regexp_replace(t, r"[?!]+$", ""))
    latest = latest_games(games, ["Moves", "Result"]).filter("Moves IS NOT NULL")
    left = rounds.save(latest.select("Result", moves.alias("moves")))
    begin, plies, tree = 0, FIRST_PLIES, None
    while tree is None or not left.isEmpty():
        end = begin + plies
        numbers = F.sequence(F.lit(begin + 1), F.least(F.size("moves"), F.lit(end)))
        beginnings = left.filter(F.size("moves") > begin).withColumn("plies", F.explode(numbers))
        lines = beginnings.groupBy(F.array_join(F.slice("moves", 1, F.col("plies")), " ").alias("line"), "plies").agg(
            F.count("*").alias("games"),
            *[F.count_if(F.col("Result") == r).alias(n) for r, n in (("1-0", "white_wins"), ("1/2-1/2", "draws"), ("0-1", "black_wins"))],
        )
        lines = rounds.save(lines.filter(F.col("games") >= min_games), pinned=True)
        tree = lines if tree is None else tree.unionByName(lines)
        shared = lines.filter(F.col("plies") == end).select("line")
        longer = left.filter(F.size("moves") > end).withColumn("line", F.array_join(F.slice("moves", 1, end), " "))
        left = rounds.save(longer.join(shared, "line", "left_semi").select("Result", "moves"))
        begin, plies = end, 2 * plies
    return tree


def opening_explorer(spark: SparkSession, tables_dir: str, min_games: int = 2) -> DataFrame:
    """Opening tree of the whole archive."""
    return opening_tree(read_games(spark, tables_dir), min_games)
