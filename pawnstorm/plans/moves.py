"""Ply-level reports: clocks and thinking time, marks against evals, stages,
comebacks and per-side game accuracy.

They reuse the ply table (:mod:`pawnstorm.operators.plies`).  Per-game
aggregations group by the game key the plies are already partitioned by, so
they add no exchange; the final report aggregations are tiny.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawnstorm.functions.dates import dump_year
from pawnstorm.functions.ratings import clipped_bin, rating_level
from pawnstorm.functions.timecontrol import speed
from pawnstorm.operators.plies import clock_plies, eval_plies
from pawnstorm.plans import sql_fragments as _sql
from pawnstorm.plans.accuracy import thinking_plies
from pawnstorm.plans.games import opening_family
from pawnstorm.sources.dumps import read_games

# Win-chance fall (percentage points) that counts as a blunder by the engine's judgement.
EVAL_BLUNDER_DROP = 30.0
# Win chance at or below which the eventual winner was nearly lost.
COMEBACK_THRESHOLD = 10.0
# Thinking time below which a move counts as instant.
QUICK_SECONDS = 2


def clock_usage(plies: DataFrame) -> DataFrame:
    return (
        plies.filter(F.col("clock").isNotNull())
        .groupBy(
            speed("TimeControl").alias("speed"),
            "player",
            (F.floor(F.col("move_index") / 2) + 1).cast("int").alias("move_number"),
        )
        .agg(F.count(F.lit(1)).alias("plies"), F.avg("clock").alias("mean_clock"), F.avg("time_spent").alias("mean_time_spent"))
    )


def think_time(plies: DataFrame) -> DataFrame:
    kept = plies.filter((F.col("time_spent") >= 0) & F.col("player_elo").isNotNull())
    return kept.groupBy(speed("TimeControl").alias("speed"), rating_level("player_elo").alias("level")).agg(
        F.count(F.lit(1)).alias("plies"),
        F.avg("time_spent").alias("mean_time_spent"),
        (F.count_if(F.col("time_spent") < QUICK_SECONDS) / F.count(F.lit(1)) * F.lit(100.0)).alias("quick_share"),
    )


def clock_bucket(clock="clock") -> F.Column:
    c = F.col(clock)
    return (
        F.when(c < 10, F.lit("<10s")).when(c < 30, F.lit("10-29s")).when(c < 60, F.lit("30-59s")).otherwise(F.lit("60s+"))
    )


def time_trouble(plies: DataFrame) -> DataFrame:
    return (
        plies.filter(F.col("clock").isNotNull())
        .groupBy(speed("TimeControl").alias("speed"), clock_bucket().alias("clock_bucket"))
        .agg(F.count(F.lit(1)).alias("plies"), F.count_if("marked_blunder").alias("blunders"))
        .withColumn("blunder_rate", F.col("blunders") / F.col("plies"))
    )


def eval_drops(plies: DataFrame) -> DataFrame:
    kept = plies.filter(F.col("drop").isNotNull() & F.col("player_elo").isNotNull())
    big = F.col("drop") >= EVAL_BLUNDER_DROP
    return kept.groupBy(dump_year("dump_month").alias("year"), rating_level("player_elo", "lower").alias("level")).agg(
        F.count(F.lit(1)).alias("plies"),
        F.count_if(big).alias("eval_blunders"),
        F.count_if("marked_blunder").alias("marked_blunders"),
        F.count_if(big & F.col("marked_blunder")).alias("both"),
    )


def drop_class(drop="drop") -> F.Column:
    d = F.col(drop)
    return F.when(d < 10, F.lit("<10")).when(d < 20, F.lit("10-20")).when(d < 30, F.lit("20-30")).otherwise(F.lit("30+"))


def annotation_table(plies: DataFrame) -> DataFrame:
    return (
        plies.filter(F.col("drop").isNotNull())
        .groupBy("mark", drop_class().alias("drop_class"))
        .agg(F.count(F.lit(1)).alias("plies"))
    )


def stage_summary(plies: DataFrame) -> DataFrame:
    per_game = plies.groupBy("game_id", dump_year("dump_month").alias("year")).agg(
        F.count_if(F.col("game_stage") == "beginning").alias("b"),
        F.count_if(F.col("game_stage") == "middle").alias("m"),
        F.count_if(F.col("game_stage") == "end").alias("e"),
    )
    return per_game.groupBy("year").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("m") > 0).alias("reached_middle"),
        F.count_if(F.col("e") > 0).alias("reached_end"),
        F.avg("b").alias("mean_beginning"),
        F.avg("m").alias("mean_middle"),
        F.avg("e").alias("mean_end"),
    )


def comebacks(plies: DataFrame) -> DataFrame:
    per_game = plies.groupBy("game_id", "Result", "TimeControl").agg(
        F.min("win_percent").alias("low"), F.max("win_percent").alias("high")
    )
    decided = per_game.filter(F.col("Result").isin("1-0", "0-1") & F.col("low").isNotNull())
    back = ((F.col("Result") == "1-0") & (F.col("low") <= COMEBACK_THRESHOLD)) | (
        (F.col("Result") == "0-1") & (F.col("high") >= 100.0 - COMEBACK_THRESHOLD)
    )
    return (
        decided.groupBy(speed("TimeControl").alias("speed"))
        .agg(F.count(F.lit(1)).alias("games"), F.count_if(back).alias("comebacks"))
        .withColumn("rate", F.col("comebacks") / F.col("games"))
    )


def accuracy_by_gap(plies: DataFrame) -> DataFrame:
    kept = plies.filter(F.col("player_elo").isNotNull() & F.col("opponent_elo").isNotNull())
    return kept.groupBy(clipped_bin(F.col("player_elo") - F.col("opponent_elo")).alias("gap_bin")).agg(
        F.count(F.lit(1)).alias("plies"), F.avg("accuracy").alias("mean_accuracy")
    )


def side_accuracy(plies: DataFrame) -> DataFrame:
    """Per game and side: username, rating, plies, mean accuracy and blunder marks."""
    return plies.groupBy("game_id", "player").agg(
        F.first(F.when(F.col("player") == "White", F.col("White")).otherwise(F.col("Black"))).alias("username"),
        F.first("player_elo").alias("player_elo"),
        F.count(F.lit(1)).alias("plies"),
        F.avg("accuracy").alias("accuracy"),
        F.count_if("marked_blunder").alias("blunders"),
        F.first("Opening").alias("Opening"),
    )


def average_accuracy(sides: DataFrame) -> DataFrame:
    return sides.groupBy("username").agg(
        F.count(F.lit(1)).alias("games"),
        F.avg("accuracy").alias("mean_accuracy"),
        F.avg("player_elo").alias("mean_elo"),
        (F.sum("blunders") / F.count(F.lit(1))).alias("blunders_per_game"),
    )


def accuracy_by_family(sides: DataFrame) -> DataFrame:
    return sides.groupBy(opening_family().alias("family"), "player").agg(
        F.count(F.lit(1)).alias("sides"),
        F.avg("accuracy").alias("mean_accuracy"),
        F.avg("player_elo").alias("mean_elo"),
        (F.sum("blunders") / F.count(F.lit(1))).alias("blunders_per_side"),
    )


def _side_plies(games: DataFrame) -> DataFrame:
    return eval_plies(games, keep=["White", "Black", "Opening"], perspective="mover")


# Job functions --------------------------------------------------------------


def clock_usage_by_move_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean remaining clock and thinking time per move number, side and speed."""
    return clock_usage(clock_plies(read_games(spark, tables_dir)))


def think_time_by_speed_and_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thinking time per speed and level, with the share of instant moves."""
    return think_time(clock_plies(read_games(spark, tables_dir)))


def time_trouble_blunders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blunder-mark rate by the mover's remaining clock, per speed."""
    return time_trouble(eval_plies(read_games(spark, tables_dir)))


def eval_drop_blunders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blunders by win-chance fall against blunder marks, per year and level."""
    return eval_drops(eval_plies(read_games(spark, tables_dir)))


def annotation_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Move marks against the size of the mover's win-chance fall."""
    return annotation_table(eval_plies(read_games(spark, tables_dir)))


def stage_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plies per game stage and how many games reach the middle and the end, per year."""
    return stage_summary(eval_plies(read_games(spark, tables_dir), phases=True))


def comeback_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the winner had been nearly lost by the engine's judgement, per speed."""
    return comebacks(eval_plies(read_games(spark, tables_dir), keep=["dump_month", "Result"]))


def accuracy_by_rating_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mover's accuracy against the rating gap to the opponent."""
    return accuracy_by_gap(eval_plies(read_games(spark, tables_dir), perspective="mover"))


def player_game_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per game with evals and side: the side's mean accuracy, plies and blunder marks."""
    return side_accuracy(_side_plies(read_games(spark, tables_dir))).drop("Opening")


def player_average_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account: games with evals, mean game accuracy, mean rating, blunders per game."""
    return average_accuracy(side_accuracy(_side_plies(read_games(spark, tables_dir))))


def accuracy_by_opening_family(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean game accuracy of each side per opening family."""
    return accuracy_by_family(side_accuracy(_side_plies(read_games(spark, tables_dir))))


# Reference SQL (portable dialect) ------------------------------------------

_SPEED = _sql.share_speed(_sql.SPEEDS)
_CLOCK_PLIES = f"""WITH {_sql.LATEST_GAMES.strip()},
cg AS (SELECT * FROM latest WHERE contains(Moves, '%clk')),
pieces AS (
  SELECT Site, WhiteElo, BlackElo, TimeControl, unnest(string_split_regex(Moves, '\\}}\\s*')) AS piece,
         unnest(range(0, len(string_split_regex(Moves, '\\}}\\s*')))) AS move_index FROM cg
),
parsed AS (
  SELECT *, CASE WHEN move_index % 2 = 0 THEN 'White' ELSE 'Black' END AS player,
         CASE WHEN move_index % 2 = 0 THEN WhiteElo ELSE BlackElo END AS player_elo,
         TRY_CAST(regexp_extract(piece, '%clk\\s+(\\d+):(\\d+):(\\d+)', 1) AS INTEGER) * 3600
           + TRY_CAST(regexp_extract(piece, '%clk\\s+(\\d+):(\\d+):(\\d+)', 2) AS INTEGER) * 60
           + TRY_CAST(regexp_extract(piece, '%clk\\s+(\\d+):(\\d+):(\\d+)', 3) AS INTEGER) AS clock
  FROM pieces
),
plies AS (SELECT *, lag(clock, 2) OVER (PARTITION BY Site ORDER BY move_index) - clock AS time_spent FROM parsed)"""

CLOCK_USAGE_BY_MOVE_NUMBER_SQL = f"""{_CLOCK_PLIES}
SELECT {_SPEED} AS speed, player, CAST(move_index // 2 + 1 AS INTEGER) AS move_number, count(*) AS plies,
       avg(clock) AS mean_clock, avg(time_spent) AS mean_time_spent
FROM plies WHERE clock IS NOT NULL GROUP BY ALL"""

THINK_TIME_BY_SPEED_AND_LEVEL_SQL = f"""{_CLOCK_PLIES}
SELECT {_SPEED} AS speed, {_sql.level('player_elo')} AS level, count(*) AS plies, avg(time_spent) AS mean_time_spent,
       count(*) FILTER (WHERE time_spent < 2) / count(*) * 100.0 AS quick_share
FROM plies WHERE time_spent >= 0 AND player_elo IS NOT NULL GROUP BY ALL"""

_EVAL_PLIES = f"WITH {_sql.eval_plies().strip()}"
_MOVER_PLIES = f"WITH {_sql.eval_plies('mover').strip()}"
_DROP = "CASE WHEN player = 'Black' THEN win_percent - win_percent_before ELSE win_percent_before - win_percent END"

TIME_TROUBLE_BLUNDERS_SQL = f"""{_EVAL_PLIES}
SELECT {_SPEED} AS speed,
       CASE WHEN clock < 10 THEN '<10s' WHEN clock < 30 THEN '10-29s' WHEN clock < 60 THEN '30-59s' ELSE '60s+' END AS clock_bucket,
       count(*) AS plies, count(*) FILTER (WHERE contains(piece, '??')) AS blunders,
       count(*) FILTER (WHERE contains(piece, '??')) / count(*) AS blunder_rate
FROM plies WHERE clock IS NOT NULL GROUP BY ALL"""

EVAL_DROP_BLUNDERS_SQL = f"""{_EVAL_PLIES},
d AS (SELECT *, {_DROP} AS drop FROM plies)
SELECT CAST(substr(dump_month, 1, 4) AS INTEGER) AS year, {_sql.level('player_elo', 'beginner', 'intermediate', 'expert')} AS level,
       count(*) AS plies, count(*) FILTER (WHERE drop >= 30) AS eval_blunders,
       count(*) FILTER (WHERE contains(piece, '??')) AS marked_blunders,
       count(*) FILTER (WHERE drop >= 30 AND contains(piece, '??')) AS both
FROM d WHERE drop IS NOT NULL AND player_elo IS NOT NULL GROUP BY ALL"""

ANNOTATION_AGREEMENT_SQL = f"""{_EVAL_PLIES},
d AS (SELECT *, {_DROP} AS drop FROM plies)
SELECT CASE WHEN contains(piece, '??') THEN '??' WHEN contains(piece, '?!') THEN '?!' WHEN contains(piece, '?') THEN '?' ELSE 'none' END AS mark,
       CASE WHEN drop < 10 THEN '<10' WHEN drop < 20 THEN '10-20' WHEN drop < 30 THEN '20-30' ELSE '30+' END AS drop_class,
       count(*) AS plies
FROM d WHERE drop IS NOT NULL GROUP BY ALL"""

STAGE_LENGTHS_SQL = f"""WITH {_sql.eval_plies(phases=True).strip()},
st AS (SELECT game_id, dump_month, CASE WHEN king_moves >= 2 THEN 'end' WHEN captures >= 5 THEN 'middle' ELSE 'beginning' END AS s FROM plies),
pg AS (SELECT game_id, any_value(CAST(substr(dump_month, 1, 4) AS INTEGER)) AS year, count(*) FILTER (WHERE s = 'beginning') AS b,
              count(*) FILTER (WHERE s = 'middle') AS m, count(*) FILTER (WHERE s = 'end') AS e FROM st GROUP BY game_id)
SELECT year, count(*) AS games, count(*) FILTER (WHERE m > 0) AS reached_middle, count(*) FILTER (WHERE e > 0) AS reached_end,
       avg(b) AS mean_beginning, avg(m) AS mean_middle, avg(e) AS mean_end
FROM pg GROUP BY year"""

COMEBACK_WINS_SQL = f"""{_EVAL_PLIES},
pg AS (SELECT game_id, any_value(Result) AS Result, any_value(TimeControl) AS TimeControl, min(win_percent) AS low,
              max(win_percent) AS high FROM plies GROUP BY game_id)
SELECT {_SPEED} AS speed, count(*) AS games,
       count(*) FILTER (WHERE (Result = '1-0' AND low <= 10) OR (Result = '0-1' AND high >= 90)) AS comebacks,
       count(*) FILTER (WHERE (Result = '1-0' AND low <= 10) OR (Result = '0-1' AND high >= 90)) / count(*) AS rate
FROM pg WHERE Result IN ('1-0', '0-1') AND low IS NOT NULL GROUP BY ALL"""

ACCURACY_BY_RATING_GAP_SQL = f"""{_MOVER_PLIES},
g AS (SELECT floor((player_elo - opponent_elo) / 100) * 100 AS b, accuracy FROM plies
      WHERE player_elo IS NOT NULL AND opponent_elo IS NOT NULL)
SELECT CAST(CASE WHEN b < -800 THEN -800 WHEN b > 800 THEN 800 ELSE b END AS INTEGER) AS gap_bin, count(*) AS plies,
       avg(accuracy) AS mean_accuracy
FROM g GROUP BY ALL"""

_SIDES = f"""{_MOVER_PLIES},
sides AS (
  SELECT game_id, player, any_value(CASE WHEN player = 'White' THEN White ELSE Black END) AS username,
         any_value(player_elo) AS player_elo, count(*) AS plies, avg(accuracy) AS accuracy,
         count(*) FILTER (WHERE contains(piece, '??')) AS blunders, any_value(Opening) AS Opening
  FROM plies GROUP BY game_id, player
)"""

PLAYER_GAME_ACCURACY_SQL = f"""{_SIDES}
SELECT game_id, player, username, player_elo, plies, accuracy, blunders FROM sides"""

PLAYER_AVERAGE_ACCURACY_SQL = f"""{_SIDES}
SELECT username, count(*) AS games, avg(accuracy) AS mean_accuracy, avg(player_elo) AS mean_elo,
       sum(blunders) / count(*) AS blunders_per_game
FROM sides GROUP BY username"""

ACCURACY_BY_OPENING_FAMILY_SQL = f"""{_SIDES}
SELECT trim(split_part(Opening, ':', 1)) AS family, player, count(*) AS sides, avg(accuracy) AS mean_accuracy,
       avg(player_elo) AS mean_elo, sum(blunders) / count(*) AS blunders_per_side
FROM sides GROUP BY ALL"""
