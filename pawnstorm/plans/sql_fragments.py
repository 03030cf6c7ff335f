"""Shared SQL fragments for the reference SQL of the reports.

The reference SQL states what a report returns in plain SQL over views named
like the tables (``games``, ``players``, ...), written in a portable dialect
(DuckDB-compatible).  The test suite runs it beside the Spark jobs and compares
results.  It is a specification, not an execution path.
"""

# One copy per Site: the one from the latest dump.
LATEST_GAMES = """
latest AS (
  SELECT * FROM games
  QUALIFY row_number() OVER (PARTITION BY Site ORDER BY dump_month DESC) = 1
)"""

# Time-control parts, estimated seconds and both speed classes of a row set `src`.
SPEEDS = """
CAST(TRY_CAST(trim(split_part(TimeControl, '+', 1)) AS INTEGER) AS BIGINT)
  + 40 * CAST(TRY_CAST(trim(split_part(TimeControl, '+', 2)) AS INTEGER) AS BIGINT)"""


def share_speed(est: str) -> str:
    return (
        f"CASE WHEN {est} <= 29 THEN 'UltraBullet' WHEN {est} <= 179 THEN 'Bullet' "
        f"WHEN {est} <= 479 THEN 'Blitz' WHEN {est} <= 1499 THEN 'Rapid' ELSE 'Classic' END"
    )


def blunder_speed(est: str) -> str:
    return (
        f"CASE WHEN {est} < 30 THEN 'Ultra Bullet' WHEN {est} < 180 THEN 'Bullet' "
        f"WHEN {est} < 500 THEN 'Blitz' WHEN {est} < 1500 THEN 'Rapid' ELSE 'Classic' END"
    )


def level(elo: str, low: str = "Beginner", mid: str = "Intermediate", high: str = "Expert") -> str:
    return f"CASE WHEN {elo} < 1400 THEN '{low}' WHEN {elo} < 2000 THEN '{mid}' ELSE '{high}' END"


def eval_plies(perspective: str = "white", add_increment: bool = False, phases: bool = False) -> str:
    """CTEs ``eg`` (latest copy with evals per game_id) and ``plies``."""
    loss = "(win_percent_before - win_percent)"
    if perspective == "mover":
        loss = f"(CASE WHEN player = 'Black' THEN -{loss} ELSE {loss} END)"
    spent = "lag(clock, 2) OVER w - clock"
    if add_increment:
        spent = f"({spent}) + TRY_CAST(trim(split_part(TimeControl, '+', 2)) AS INTEGER)"
    phase_cols = ""
    if phases:
        phase_cols = """,
    count(*) FILTER (WHERE contains(san, 'x')) OVER run AS captures,
    greatest(count(*) FILTER (WHERE starts_with(san, 'K') AND move_index % 2 = 0) OVER run,
             count(*) FILTER (WHERE starts_with(san, 'K') AND move_index % 2 = 1) OVER run) AS king_moves"""
    return f"""
eg AS (
  SELECT sha256(concat_ws('||', Site, UTCDate, UTCTime)) AS game_id, dump_month, WhiteElo, BlackElo,
         TimeControl, Moves, Result, White, Black, Opening
  FROM games WHERE contains(Moves, '%eval')
  QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY dump_month DESC) = 1
),
pieces AS (
  SELECT game_id, dump_month, WhiteElo, BlackElo, TimeControl, Result, White, Black, Opening,
         unnest(string_split_regex(Moves, '\\}}\\s*')) AS piece,
         unnest(range(0, len(string_split_regex(Moves, '\\}}\\s*')))) AS move_index
  FROM eg
),
parsed AS (
  SELECT *,
    CASE WHEN move_index % 2 = 0 THEN 'White' ELSE 'Black' END AS player,
    CASE WHEN move_index % 2 = 0 THEN WhiteElo ELSE BlackElo END AS player_elo,
    CASE WHEN move_index % 2 = 0 THEN BlackElo ELSE WhiteElo END AS opponent_elo,
    TRY_CAST(regexp_extract(piece, '%eval\\s+(-?\\d+\\.?\\d*)', 1) AS DOUBLE) * 100.0 AS centipawns,
    TRY_CAST(regexp_extract(piece, '%clk\\s+(\\d+):(\\d+):(\\d+)', 1) AS INTEGER) * 3600
      + TRY_CAST(regexp_extract(piece, '%clk\\s+(\\d+):(\\d+):(\\d+)', 2) AS INTEGER) * 60
      + TRY_CAST(regexp_extract(piece, '%clk\\s+(\\d+):(\\d+):(\\d+)', 3) AS INTEGER) AS clock,
    regexp_extract(piece, '^\\s*\\d+\\.+\\s*([NBRQK]?[a-h]?[1-8]?x?[a-h][1-8](?:=[NBRQ])?[+#]?)', 1) AS san
  FROM pieces
),
wp AS (
  SELECT *, CAST(50.0 AS DOUBLE) + CAST(50.0 AS DOUBLE) * (CAST(2.0 AS DOUBLE)
         / (CAST(1.0 AS DOUBLE) + exp(CAST(-0.00368208 AS DOUBLE) * centipawns)) - CAST(1.0 AS DOUBLE)) AS win_percent
  FROM parsed
),
lagged AS (
  SELECT *, lag(win_percent) OVER w AS win_percent_before, CAST({spent} AS INTEGER) AS time_spent{phase_cols}
  FROM wp
  WINDOW w AS (PARTITION BY game_id ORDER BY move_index),
         run AS (PARTITION BY game_id ORDER BY move_index ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
scored AS (
  SELECT *, CAST(103.1668 AS DOUBLE) * exp(CAST(-0.04354 AS DOUBLE) * {loss}) - CAST(3.1669 AS DOUBLE) AS raw_accuracy
  FROM lagged
),
plies AS (
  SELECT *, CASE WHEN raw_accuracy > 100 THEN 100.0 WHEN raw_accuracy < 0 THEN 0.0 ELSE raw_accuracy END AS accuracy
  FROM scored
)"""
