"""Annotated blunders per game: the yearly blunder report and per-game counts.

A blunder is the ``??`` mark an annotator put after a move.  The population is
every game (one copy per ``Site``, from its latest dump) whose movetext
contains the text ``eval``.  Speeds use the blunder scheme (480 to 499 seconds
is Blitz) and the level is that of the weaker player.

Plan: marks are counted and the speed is classified on the scan side, so the
deduplication shuffle moves a handful of small columns instead of movetext;
the grouping then aggregates partially before its own (tiny) shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawnstorm.functions import movetext as mt
from pawnstorm.functions.ratings import game_level
from pawnstorm.functions.timecontrol import is_timed, speed
from pawnstorm.operators.dedupe import latest_copy, latest_facts
from pawnstorm.operators.names import match_names
from pawnstorm.plans import sql_fragments as _sql
from pawnstorm.session import scratch_path
from pawnstorm.sources.dumps import read_games, read_table
from pawnstorm.sources.reports import deliver_report

REPORT_KEYS = ["Date", "PlayerElo", "TimeControlLevel"]


def blunder_facts(games: DataFrame) -> DataFrame:
    """Per game copy: the few facts the blunder report needs, movetext left behind."""
    return games.select(
        "Site",
        "dump_month",
        "White",
        "Black",
        "TimeControl",
        F.col("Moves").contains("eval").alias("has_eval"),
        mt.blunder_count("Moves").alias("blunders"),
        game_level("WhiteElo", "BlackElo").alias("PlayerElo"),
        speed("TimeControl", "blunder").alias("TimeControlLevel"),
    )


def blunder_report(facts: DataFrame) -> DataFrame:
    """Aggregate deduplicated facts of games with evals into the report rows."""
    return (
        facts.filter("has_eval")
        .withColumn("Date", F.substring("dump_month", 1, 4))
        .groupBy(*REPORT_KEYS)
        .agg(F.count(F.lit(1)).alias("TotalGames"), F.sum("blunders").cast("long").alias("TotalBlunders"))
        .withColumn(
            "AverageBlunders",
            F.col("TotalBlunders") / F.col("TotalGames"),
        )
        .orderBy(*REPORT_KEYS)
    )


def blunder_rates(games: DataFrame, timed_only: bool = False, excluded_users: DataFrame | None = None) -> DataFrame:
    """The yearly blunder report: ``Date, PlayerElo, TimeControlLevel, TotalGames,
    TotalBlunders, AverageBlunders``, sorted by the three keys.

    ``timed_only`` keeps only games with a clock (time control present and
    without ``-``).  ``excluded_users`` (a one-column ``username`` frame) drops
    games in which either side is listed.
    """
    facts = latest_copy(blunder_facts(games), "Site")
    if timed_only:
        facts = facts.filter(is_timed("TimeControl"))
    if excluded_users is not None:
        names = excluded_users.select("username").distinct()
        facts = match_names(match_names(facts, "White", names, "left_anti"), "Black", names, "left_anti")
    return blunder_report(facts)


def game_blunders(games: DataFrame) -> DataFrame:
    """Per game with ``eval`` text: each side's movetext and blunder marks, and the speed."""
    g = latest_facts(games, mt.only_with("eval").alias("Moves"), "TimeControl", "WhiteElo", "BlackElo").filter(
        "Moves IS NOT NULL"
    )
    wm = mt.white_moves("Moves")
    bm = mt.black_moves("Moves")
    return g.select(
        "Moves",
        "Site",
        "TimeControl",
        "WhiteElo",
        wm.alias("WhiteMoves"),
        mt.blunder_count(wm).alias("WhiteBlunderCount"),
        "BlackElo",
        bm.alias("BlackMoves"),
        mt.blunder_count(bm).alias("BlackBlunderCount"),
        mt.blunder_count("Moves").alias("TotalBlunderCount"),
        speed("TimeControl", "blunder").alias("TimeControlName"),
    )


def closed_for_fair_play(players: DataFrame) -> DataFrame:
    """Usernames of accounts closed for fair-play violations."""
    return players.filter(F.col("closed_reason") == "tos_violation").select("username")


# Job functions --------------------------------------------------------------


def blunder_rates_by_year(
    spark: SparkSession, tables_dir: str, years: Iterable[int] | None = None, output: str | None = None
) -> DataFrame:
    """Blunders per game by dump year, weaker player's level and speed.

    Written as one CSV file to ``output`` (a fresh folder by default) and read back.
    """
    report = blunder_rates(read_games(spark, tables_dir, years=years))
    return deliver_report(report, output or scratch_path(spark, "blunder-rates"), REPORT_KEYS, single_file=True)


def blunder_rates_timed_only(spark: SparkSession, tables_dir: str, years: Iterable[int] | None = None) -> DataFrame:
    """The yearly blunder report over games played with a clock only."""
    return blunder_rates(read_games(spark, tables_dir, years=years), timed_only=True)


def blunder_rates_without_closed_accounts(
    spark: SparkSession, tables_dir: str, years: Iterable[int] | None = None
) -> DataFrame:
    """The yearly blunder report without games of accounts closed for fair play."""
    banned = closed_for_fair_play(read_table(spark, tables_dir, "players"))
    return blunder_rates(read_games(spark, tables_dir, years=years), excluded_users=banned)


def game_blunders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-game blunder marks of each side, for every game with evals."""
    return game_blunders(read_games(spark, tables_dir))


# Reference SQL (portable dialect) ------------------------------------------


_BLUNDER_FACTS_SQL = f"""
WITH {_sql.LATEST_GAMES.strip()},
facts AS (
  SELECT substr(dump_month, 1, 4) AS Date,
         {_sql.level('least(WhiteElo, BlackElo)')} AS PlayerElo,
         {_sql.blunder_speed(_sql.SPEEDS)} AS TimeControlLevel,
         len(regexp_extract_all(Moves, '\\?\\?')) AS blunders,
         White, Black, TimeControl
  FROM latest WHERE contains(Moves, 'eval')
)"""

_BLUNDER_SELECT = """
SELECT Date, PlayerElo, TimeControlLevel, count(*) AS TotalGames, CAST(sum(blunders) AS BIGINT) AS TotalBlunders,
       sum(blunders) / count(*) AS AverageBlunders
FROM facts {where}
GROUP BY ALL ORDER BY Date, PlayerElo, TimeControlLevel"""

BLUNDER_RATES_BY_YEAR_SQL = _BLUNDER_FACTS_SQL + _BLUNDER_SELECT.format(where="")

BLUNDER_RATES_TIMED_ONLY_SQL = _BLUNDER_FACTS_SQL + _BLUNDER_SELECT.format(
    where="WHERE TimeControl IS NOT NULL AND NOT contains(TimeControl, '-')"
)

BLUNDER_RATES_WITHOUT_CLOSED_ACCOUNTS_SQL = _BLUNDER_FACTS_SQL + _BLUNDER_SELECT.format(
    where="WHERE White NOT IN (SELECT username FROM players WHERE closed_reason = 'tos_violation') "
    "AND Black NOT IN (SELECT username FROM players WHERE closed_reason = 'tos_violation')"
)
