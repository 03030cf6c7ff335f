"""Game-level reports: volume, ratings, results, openings, lengths and events.

All of them count each game once, from the copy in its latest dump
(:mod:`pawnstorm.operators.dedupe`), reduced to the columns, or to the facts
about the movetext, that the report needs before the deduplication shuffle.  Per-group shares are
windows over the already-aggregated rows, never over games.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pawnstorm.functions import movetext as mt
from pawnstorm.functions.dates import dump_year, game_month, game_year, in_utc, start_time
from pawnstorm.functions.ratings import clipped_bin, game_level, rating_band
from pawnstorm.functions.scoring import white_points
from pawnstorm.functions.timecontrol import base_seconds, estimated_seconds, increment_seconds, speed
from pawnstorm.operators.dedupe import latest_facts, latest_games
from pawnstorm.operators.seats import seats
from pawnstorm.plans import sql_fragments as _sql
from pawnstorm.sources.dumps import read_games


def _share(count_col: str, by: list[str]) -> F.Column:
    w = Window.partitionBy(*by) if by else Window.partitionBy()
    return F.col(count_col) / F.sum(count_col).over(w) * F.lit(100.0)


def opening_family(opening="Opening") -> F.Column:
    """Opening name up to its first ``:``, trimmed; the whole name if there is none."""
    return F.trim(F.substring_index(F.col(opening), ":", 1))


def _has(text: str) -> F.Column:
    return F.coalesce(F.col("Moves").contains(text), F.lit(False))


def games_per_month_by_speed_frame(games: DataFrame) -> DataFrame:
    g = latest_facts(
        games,
        game_month("UTCDate").alias("month"),
        speed("TimeControl").alias("speed"),
        _has("%eval").alias("with_eval"),
        "White",
        "Black",
    )
    s = g.select("month", "speed", "with_eval", F.posexplode(F.array("White", "Black")).alias("side", "username"))
    return s.groupBy("month", "speed").agg(
        F.count_if(F.col("side") == 0).alias("games"),
        F.count_if((F.col("side") == 0) & F.col("with_eval")).alias("with_eval"),
        F.count_distinct("username").alias("players"),
    )


def rating_distribution_by_year_frame(games: DataFrame) -> DataFrame:
    g = latest_games(games, ["UTCDate", "WhiteElo", "BlackElo"])
    s = g.select(game_year("UTCDate").alias("year"), F.explode(F.array("WhiteElo", "BlackElo")).alias("elo"))
    counts = (
        s.filter(F.col("elo").isNotNull())
        .groupBy("year", rating_band("elo", 100).alias("band"))
        .agg(F.count(F.lit(1)).alias("seats"))
    )
    return counts.withColumn("share", _share("seats", ["year"]))


def _decided() -> F.Column:
    return F.col("Result").isin("1-0", "0-1", "1/2-1/2")


def result_rates_by_rating_gap_frame(games: DataFrame) -> DataFrame:
    g = latest_games(games, ["WhiteElo", "BlackElo", "Result"]).filter(
        F.col("WhiteElo").isNotNull() & F.col("BlackElo").isNotNull() & _decided()
    )
    return (
        g.groupBy(clipped_bin(F.col("WhiteElo") - F.col("BlackElo")).alias("gap_bin"))
        .agg(
            F.count(F.lit(1)).alias("games"),
            F.count_if(F.col("Result") == "1-0").alias("white_wins"),
            F.count_if(F.col("Result") == "1/2-1/2").alias("draws"),
            F.count_if(F.col("Result") == "0-1").alias("black_wins"),
        )
        .withColumn("white_score", (F.col("white_wins") + F.lit(0.5) * F.col("draws")) / F.col("games"))
    )


def white_score_by_speed_and_level_frame(games: DataFrame) -> DataFrame:
    g = latest_games(games, ["WhiteElo", "BlackElo", "Result", "TimeControl"]).filter(
        white_points("Result").isNotNull() & (F.col("WhiteElo").isNotNull() | F.col("BlackElo").isNotNull())
    )
    return g.groupBy(speed("TimeControl").alias("speed"), game_level("WhiteElo", "BlackElo").alias("level")).agg(
        F.count(F.lit(1)).alias("games"),
        F.avg(white_points("Result")).alias("white_score"),
        (F.count_if(F.col("Result") == "1/2-1/2") / F.count(F.lit(1))).alias("draw_share"),
    )


def termination_shares_by_speed_frame(games: DataFrame) -> DataFrame:
    g = latest_games(games, ["UTCDate", "TimeControl", "Termination"])
    counts = g.groupBy(
        game_year("UTCDate").alias("year"), speed("TimeControl").alias("speed"), "Termination"
    ).agg(F.count(F.lit(1)).alias("games"))
    return counts.withColumn("share", _share("games", ["year", "speed"]))


def opening_popularity_by_level_frame(games: DataFrame) -> DataFrame:
    g = latest_games(games, ["WhiteElo", "BlackElo", "Opening"]).filter(
        F.col("WhiteElo").isNotNull() | F.col("BlackElo").isNotNull()
    )
    counts = g.groupBy(
        game_level("WhiteElo", "BlackElo").alias("level"), opening_family().alias("family")
    ).agg(F.count(F.lit(1)).alias("games"))
    by_level = Window.partitionBy("level").orderBy(F.col("games").desc())
    return counts.select(
        "level", "family", "games", _share("games", ["level"]).alias("share"), F.rank().over(by_level).alias("rank")
    )


def opening_family_scores_frame(games: DataFrame) -> DataFrame:
    g = latest_games(games, ["WhiteElo", "BlackElo", "Result", "Opening", "ECO"]).filter(
        white_points("Result").isNotNull()
    )
    return (
        g.groupBy(opening_family().alias("family"), F.substring("ECO", 1, 1).alias("eco_group"))
        .agg(
            F.count(F.lit(1)).alias("games"),
            F.avg(white_points("Result")).alias("white_score"),
            (F.count_if(F.col("Result") == "1/2-1/2") / F.count(F.lit(1))).alias("draw_share"),
            F.sum("WhiteElo").alias("_ws"),
            F.sum("BlackElo").alias("_bs"),
            F.count("WhiteElo").alias("_wn"),
            F.count("BlackElo").alias("_bn"),
        )
        .select(
            "family",
            "eco_group",
            "games",
            "white_score",
            "draw_share",
            F.when(
                F.col("_wn") + F.col("_bn") > 0,
                (F.coalesce(F.col("_ws"), F.lit(0)) + F.coalesce(F.col("_bs"), F.lit(0)))
                / (F.col("_wn") + F.col("_bn")),
            ).alias("mean_elo"),
        )
    )


def game_length_distribution_frame(games: DataFrame) -> DataFrame:
    plies = F.when(F.col("Moves").isNotNull(), F.size(mt.move_tokens("Moves")))
    g = latest_facts(games, speed("TimeControl").alias("speed"), plies.alias("plies")).filter("plies IS NOT NULL")
    return g.groupBy("speed", (F.floor(F.col("plies") / 10) * 10).cast("int").alias("length_bin")).agg(
        F.count(F.lit(1)).alias("games")
    )


def hourly_activity_frame(games: DataFrame) -> DataFrame:
    g = latest_games(games, ["UTCDate", "UTCTime"]).select(
        game_year("UTCDate").alias("year"), in_utc(start_time()).alias("start")
    )
    return g.groupBy(
        "year", (F.weekday("start") + 1).alias("weekday"), F.hour("start").alias("hour")
    ).agg(F.count(F.lit(1)).alias("games"))


def event_kind(event="Event") -> F.Column:
    e = F.col(event)
    return (
        F.when(e.contains(" tournament "), F.lit("tournament"))
        .when(e.contains(" swiss "), F.lit("swiss"))
        .otherwise(F.lit("pairing"))
    )


def event_kind_share_frame(games: DataFrame) -> DataFrame:
    g = latest_games(games, ["UTCDate", "Event"])
    counts = g.groupBy(game_year("UTCDate").alias("year"), event_kind().alias("kind")).agg(
        F.count(F.lit(1)).alias("games"), F.count_distinct("Event").alias("events")
    )
    return counts.withColumn("share", _share("games", ["year"]))


def title_performance_frame(games: DataFrame) -> DataFrame:
    g = latest_games(
        games, ["White", "Black", "WhiteElo", "BlackElo", "WhiteTitle", "BlackTitle", "Result"]
    ).filter(white_points("Result").isNotNull())
    s = seats(g, with_points=True).filter(F.col("title").isNotNull())
    return s.groupBy("title").agg(
        F.count(F.lit(1)).alias("seats"),
        F.avg("points").alias("score"),
        F.avg("elo").alias("mean_elo"),
        F.count_if(F.col("opponent_title").isNotNull()).alias("opponents_titled"),
    )


def tournament_summary_frame(games: DataFrame) -> DataFrame:
    g = (
        latest_games(games, ["Event", "White", "Black", "Result", "UTCDate", "UTCTime"])
        .filter(white_points("Result").isNotNull() & (F.col("Event").contains(" tournament ") | F.col("Event").contains(" swiss ")))
        .withColumn("_words", F.split(F.trim("Event"), r"\s+"))
        .select(
            F.element_at("_words", -1).alias("event_url"),
            event_kind().alias("kind"),
            F.element_at("_words", 2).alias("speed"),
            start_time().alias("start"),
            "White",
            "Black",
            "Result",
        )
    )
    events = g.groupBy("event_url").agg(
        F.min("kind").alias("kind"),
        F.min("speed").alias("speed"),
        F.count(F.lit(1)).alias("games"),
        F.min("start").alias("first_start"),
        F.max("start").alias("last_start"),
    )
    points = (
        seats(g, keep=["event_url"], with_points=True)
        .groupBy("event_url", "username")
        .agg(F.sum("points").alias("points"))
    )
    best = Window.partitionBy("event_url").orderBy(F.col("points").desc(), F.col("username").asc())
    per_event = points.groupBy("event_url").agg(F.count(F.lit(1)).alias("players"))
    top = (
        points.withColumn("_r", F.row_number().over(best))
        .filter(F.col("_r") == 1)
        .select("event_url", F.col("username").alias("top_player"), F.col("points").alias("top_points"))
    )
    return events.join(per_event, "event_url").join(top, "event_url").select(
        "event_url", "kind", "speed", "games", "players", "first_start", "last_start", "top_player", "top_points"
    )


def eval_population_by_year_frame(games: DataFrame) -> DataFrame:
    g = latest_facts(games, _has("eval").alias("text"), _has("%eval").alias("tag"), _has("%clk").alias("clock"))
    return g.groupBy(dump_year("dump_month").alias("year")).agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if("text").alias("with_eval_text"),
        F.count_if("tag").alias("with_eval_tag"),
        F.count_if("clock").alias("with_clock"),
        F.count_if(F.col("tag") & F.col("clock")).alias("timed_eval"),
    )


def time_control_catalog_frame(games: DataFrame) -> DataFrame:
    counts = games.groupBy("TimeControl").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select(
        "TimeControl",
        "rows",
        base_seconds("TimeControl").alias("base_sec"),
        increment_seconds("TimeControl").alias("inc_sec"),
        estimated_seconds("TimeControl").try_cast("int").alias("est_sec"),
        speed("TimeControl", "share").alias("share_speed"),
        speed("TimeControl", "blunder").alias("blunder_speed"),
    )


def first_move_popularity_frame(games: DataFrame) -> DataFrame:
    begun = F.col("Moves").startswith("1.")
    facts = [game_year("UTCDate").alias("year"), begun.alias("begun"), mt.first_move("Moves").alias("first_move")]
    counts = latest_facts(games, *facts).filter("begun").groupBy("year", "first_move").agg(F.count(F.lit(1)).alias("games"))
    return counts.withColumn("share", _share("games", ["year"]))


def castling_rates_frame(games: DataFrame) -> DataFrame:
    toks = F.transform(mt.move_tokens("Moves"), mt.strip_suffix_marks)
    white = F.filter(toks, lambda t, i: i % 2 == 0)
    black = F.filter(toks, lambda t, i: i % 2 == 1)
    flags = latest_facts(
        games,
        speed("TimeControl").alias("speed"),
        F.col("Moves").isNotNull().alias("played"),
        F.array_contains(white, "O-O").alias("ws"),
        F.array_contains(white, "O-O-O").alias("wl"),
        F.array_contains(black, "O-O").alias("bs"),
        F.array_contains(black, "O-O-O").alias("bl"),
    )
    return flags.filter("played").groupBy("speed").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if("ws").alias("white_short"),
        F.count_if("wl").alias("white_long"),
        F.count_if("bs").alias("black_short"),
        F.count_if("bl").alias("black_long"),
    )


# Job functions --------------------------------------------------------------


def games_per_month_by_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly games by speed, with evals and distinct players."""
    return games_per_month_by_speed_frame(read_games(spark, tables_dir))


def rating_distribution_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seat ratings in 100-point bands per game year."""
    return rating_distribution_by_year_frame(read_games(spark, tables_dir))


def result_rates_by_rating_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Win, draw and loss rates by White-minus-Black rating gap."""
    return result_rates_by_rating_gap_frame(read_games(spark, tables_dir))


def white_score_by_speed_and_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """White's mean score by speed and weaker player's level."""
    return white_score_by_speed_and_level_frame(read_games(spark, tables_dir))


def termination_shares_by_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How games end, per year and speed."""
    return termination_shares_by_speed_frame(read_games(spark, tables_dir))


def opening_popularity_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opening families ranked within each rating level."""
    return opening_popularity_by_level_frame(read_games(spark, tables_dir))


def opening_family_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per opening family and ECO letter: games, White's score, draws, mean rating."""
    return opening_family_scores_frame(read_games(spark, tables_dir))


def game_length_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plies per game in bins of ten, per speed."""
    return game_length_distribution_frame(read_games(spark, tables_dir))


def hourly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games by weekday and UTC hour, per year."""
    return hourly_activity_frame(read_games(spark, tables_dir))


def event_kind_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of arena, swiss and direct-pairing games per year."""
    return event_kind_share_frame(read_games(spark, tables_dir))


def title_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per title: seats, mean score, mean rating, titled opponents."""
    return title_performance_frame(read_games(spark, tables_dir))


def tournament_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arena or swiss event: speed, games, players, time span and top scorer.

    Rows of one event should agree on its speed; when they do not, the
    alphabetically first speed is reported so the result is deterministic.
    """
    return tournament_summary_frame(read_games(spark, tables_dir))


def eval_population_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dump year: games and what each report's population filter admits."""
    return eval_population_by_year_frame(read_games(spark, tables_dir))


def time_control_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every time-control text with its parse, estimate, speed classes and rows."""
    return time_control_catalog_frame(read_games(spark, tables_dir))


def first_move_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """White's first move per year."""
    return first_move_popularity_frame(read_games(spark, tables_dir))


def castling_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of games where each side castles short or long, per speed."""
    return castling_rates_frame(read_games(spark, tables_dir))


# Reference SQL (portable dialect) ------------------------------------------

_LATEST = f"WITH {_sql.LATEST_GAMES.strip()}"
_MONTH = "replace(substr(UTCDate, 1, 7), '.', '-')"
_YEAR = "TRY_CAST(substr(UTCDate, 1, 4) AS INTEGER)"
_START = "try_strptime(UTCDate || ' ' || UTCTime, '%Y.%m.%d %H:%M:%S')"
_SHARE_SPEED = _sql.share_speed(_sql.SPEEDS)
_FAMILY = "trim(split_part(Opening, ':', 1))"
_POINTS_W = "CASE Result WHEN '1-0' THEN 1.0 WHEN '1/2-1/2' THEN 0.5 WHEN '0-1' THEN 0.0 END"
_TOKENS = (
    "list_filter(string_split_regex(trim(regexp_replace(Moves, '\\{[^}]*\\}', ' ', 'g')), '\\s+'), "
    "lambda t: t <> '' AND NOT regexp_matches(t, '^\\d+\\.(\\.\\.)?$'))"
)
_PLAY_TOKENS = (
    f"CASE WHEN len({_TOKENS}) > 0 AND regexp_matches({_TOKENS}[-1], '^(1-0|0-1|1/2-1/2|\\*)$') "
    f"THEN list_slice({_TOKENS}, 1, len({_TOKENS}) - 1) ELSE {_TOKENS} END"
)

GAMES_PER_MONTH_BY_SPEED_SQL = f"""{_LATEST},
g AS (SELECT {_MONTH} AS month, {_SHARE_SPEED} AS speed, coalesce(contains(Moves, '%eval'), false) AS e, White, Black FROM latest)
SELECT month, speed, count(*) AS games, count(*) FILTER (WHERE e) AS with_eval,
       (SELECT count(DISTINCT u) FROM (SELECT White AS u FROM g g2 WHERE g2.month = g.month AND g2.speed = g.speed
                                       UNION ALL SELECT Black FROM g g3 WHERE g3.month = g.month AND g3.speed = g.speed)) AS players
FROM g GROUP BY month, speed"""

RATING_DISTRIBUTION_BY_YEAR_SQL = f"""{_LATEST},
s AS (SELECT {_YEAR} AS year, unnest([WhiteElo, BlackElo]) AS elo FROM latest),
c AS (SELECT year, CAST(floor(elo / 100) * 100 AS INTEGER) AS band, count(*) AS seats FROM s WHERE elo IS NOT NULL GROUP BY ALL)
SELECT year, band, seats, seats / sum(seats) OVER (PARTITION BY year) * 100.0 AS share FROM c"""

RESULT_RATES_BY_RATING_GAP_SQL = f"""{_LATEST},
g AS (SELECT floor((WhiteElo - BlackElo) / 100) * 100 AS b, Result FROM latest
      WHERE WhiteElo IS NOT NULL AND BlackElo IS NOT NULL AND Result IN ('1-0', '0-1', '1/2-1/2'))
SELECT CAST(CASE WHEN b < -800 THEN -800 WHEN b > 800 THEN 800 ELSE b END AS INTEGER) AS gap_bin, count(*) AS games,
       count(*) FILTER (WHERE Result = '1-0') AS white_wins, count(*) FILTER (WHERE Result = '1/2-1/2') AS draws,
       count(*) FILTER (WHERE Result = '0-1') AS black_wins,
       (count(*) FILTER (WHERE Result = '1-0') + 0.5 * count(*) FILTER (WHERE Result = '1/2-1/2')) / count(*) AS white_score
FROM g GROUP BY ALL"""

WHITE_SCORE_BY_SPEED_AND_LEVEL_SQL = f"""{_LATEST}
SELECT {_SHARE_SPEED} AS speed, {_sql.level('least(WhiteElo, BlackElo)')} AS level, count(*) AS games,
       avg({_POINTS_W}) AS white_score, count(*) FILTER (WHERE Result = '1/2-1/2') / count(*) AS draw_share
FROM latest WHERE {_POINTS_W} IS NOT NULL AND least(WhiteElo, BlackElo) IS NOT NULL GROUP BY ALL"""

TERMINATION_SHARES_BY_SPEED_SQL = f"""{_LATEST},
c AS (SELECT {_YEAR} AS year, {_SHARE_SPEED} AS speed, Termination, count(*) AS games FROM latest GROUP BY ALL)
SELECT year, speed, Termination, games, games / sum(games) OVER (PARTITION BY year, speed) * 100.0 AS share FROM c"""

OPENING_POPULARITY_BY_LEVEL_SQL = f"""{_LATEST},
c AS (SELECT {_sql.level('least(WhiteElo, BlackElo)')} AS level, {_FAMILY} AS family, count(*) AS games
      FROM latest WHERE least(WhiteElo, BlackElo) IS NOT NULL GROUP BY ALL)
SELECT level, family, games, games / sum(games) OVER (PARTITION BY level) * 100.0 AS share,
       CAST(rank() OVER (PARTITION BY level ORDER BY games DESC) AS INTEGER) AS rank
FROM c"""

OPENING_FAMILY_SCORES_SQL = f"""{_LATEST},
s AS (SELECT {_FAMILY} AS family, substr(ECO, 1, 1) AS eco_group, Result, WhiteElo, BlackElo FROM latest
      WHERE {_POINTS_W} IS NOT NULL),
e AS (SELECT family, eco_group, avg(elo) AS mean_elo FROM (SELECT family, eco_group, unnest([WhiteElo, BlackElo]) AS elo FROM s) GROUP BY ALL)
SELECT family, eco_group, count(*) AS games, avg({_POINTS_W}) AS white_score,
       count(*) FILTER (WHERE Result = '1/2-1/2') / count(*) AS draw_share, any_value(e.mean_elo) AS mean_elo
FROM s JOIN e USING (family, eco_group) GROUP BY family, eco_group"""

GAME_LENGTH_DISTRIBUTION_SQL = f"""{_LATEST}
SELECT {_SHARE_SPEED} AS speed, CAST(floor(len({_PLAY_TOKENS}) / 10) * 10 AS INTEGER) AS length_bin, count(*) AS games
FROM latest WHERE Moves IS NOT NULL GROUP BY ALL"""

HOURLY_ACTIVITY_SQL = f"""{_LATEST}
SELECT {_YEAR} AS year, CAST(isodow({_START}) AS INTEGER) AS weekday, CAST(hour({_START}) AS INTEGER) AS hour, count(*) AS games
FROM latest GROUP BY ALL"""

_KIND = "CASE WHEN contains(Event, ' tournament ') THEN 'tournament' WHEN contains(Event, ' swiss ') THEN 'swiss' ELSE 'pairing' END"

EVENT_KIND_SHARE_SQL = f"""{_LATEST},
c AS (SELECT {_YEAR} AS year, {_KIND} AS kind, count(*) AS games, count(DISTINCT Event) AS events FROM latest GROUP BY ALL)
SELECT year, kind, games, events, games / sum(games) OVER (PARTITION BY year) * 100.0 AS share FROM c"""

TITLE_PERFORMANCE_SQL = f"""{_LATEST},
g AS (SELECT * FROM latest WHERE {_POINTS_W} IS NOT NULL),
s AS (SELECT WhiteTitle AS title, {_POINTS_W} AS points, WhiteElo AS elo, BlackTitle AS opp FROM g
      UNION ALL SELECT BlackTitle, 1.0 - {_POINTS_W}, BlackElo, WhiteTitle FROM g)
SELECT title, count(*) AS seats, avg(points) AS score, avg(elo) AS mean_elo, count(opp) AS opponents_titled
FROM s WHERE title IS NOT NULL GROUP BY ALL"""

TOURNAMENT_SUMMARY_SQL = f"""{_LATEST},
g AS (SELECT string_split_regex(trim(Event), '\\s+') AS w, {_KIND} AS kind, {_START} AS start, White, Black, Result
      FROM latest WHERE {_POINTS_W} IS NOT NULL AND (contains(Event, ' tournament ') OR contains(Event, ' swiss '))),
e AS (SELECT w[-1] AS event_url, min(kind) AS kind, min(w[2]) AS speed, count(*) AS games,
             min(start) AS first_start, max(start) AS last_start FROM g GROUP BY 1),
p AS (SELECT w[-1] AS event_url, White AS username, {_POINTS_W} AS points FROM g
      UNION ALL SELECT w[-1], Black, 1.0 - {_POINTS_W} FROM g),
t AS (SELECT event_url, username, sum(points) AS points FROM p GROUP BY ALL),
top AS (SELECT event_url, username AS top_player, points AS top_points, count(*) OVER (PARTITION BY event_url) AS players
        FROM t QUALIFY row_number() OVER (PARTITION BY event_url ORDER BY points DESC, username) = 1)
SELECT event_url, kind, speed, games, players, first_start, last_start, top_player, top_points
FROM e JOIN top USING (event_url)"""

EVAL_POPULATION_BY_YEAR_SQL = f"""{_LATEST}
SELECT CAST(substr(dump_month, 1, 4) AS INTEGER) AS year, count(*) AS games,
       count(*) FILTER (WHERE contains(Moves, 'eval')) AS with_eval_text,
       count(*) FILTER (WHERE contains(Moves, '%eval')) AS with_eval_tag,
       count(*) FILTER (WHERE contains(Moves, '%clk')) AS with_clock,
       count(*) FILTER (WHERE contains(Moves, '%eval') AND contains(Moves, '%clk')) AS timed_eval
FROM latest GROUP BY ALL"""

TIME_CONTROL_CATALOG_SQL = f"""
SELECT TimeControl, count(*) AS rows,
       TRY_CAST(trim(split_part(TimeControl, '+', 1)) AS INTEGER) AS base_sec,
       TRY_CAST(trim(split_part(TimeControl, '+', 2)) AS INTEGER) AS inc_sec,
       CAST({_sql.SPEEDS} AS INTEGER) AS est_sec,
       {_SHARE_SPEED} AS share_speed, {_sql.blunder_speed(_sql.SPEEDS)} AS blunder_speed
FROM games GROUP BY TimeControl"""

FIRST_MOVE_POPULARITY_SQL = f"""{_LATEST},
c AS (SELECT {_YEAR} AS year, regexp_replace(regexp_extract(Moves, '^1\\.\\s*(\\S+)', 1), '[?!+#]+$', '') AS first_move,
             count(*) AS games
      FROM latest WHERE starts_with(Moves, '1.') GROUP BY ALL)
SELECT year, first_move, games, games / sum(games) OVER (PARTITION BY year) * 100.0 AS share FROM c"""

CASTLING_RATES_SQL = f"""{_LATEST},
t AS (SELECT {_SHARE_SPEED} AS speed, list_transform({_PLAY_TOKENS}, lambda x: regexp_replace(x, '[?!+#]+$', '')) AS toks
      FROM latest WHERE Moves IS NOT NULL),
s AS (SELECT speed, list_filter(toks, lambda x, i: i % 2 = 1) AS w, list_filter(toks, lambda x, i: i % 2 = 0) AS b FROM t)
SELECT speed, count(*) AS games,
       count(*) FILTER (WHERE list_contains(w, 'O-O')) AS white_short,
       count(*) FILTER (WHERE list_contains(w, 'O-O-O')) AS white_long,
       count(*) FILTER (WHERE list_contains(b, 'O-O')) AS black_short,
       count(*) FILTER (WHERE list_contains(b, 'O-O-O')) AS black_long
FROM s GROUP BY ALL"""
