"""Incremental jobs over a stream of monthly dump files.

Dumps land as Parquet files in a folder and are read as a file stream in the
sequence of their arrival.  Every job checkpoints its progress below the
session's shared checkpoint folder (or a folder the caller names), so a stopped
job resumes where it stopped without losing or double-counting rows.

The latest copy of each game is kept in a table with one part per dump month.
A batch writes its own months and the few earlier months that hold a game it
publishes again; all other months stay as they are.  Reports are sums of
partial results per month, and only changed months are computed anew.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pawnstorm.functions.dates import dump_year, start_time
from pawnstorm.functions.ratings import rating_level
from pawnstorm.operators.dedupe import latest_copy
from pawnstorm.operators.plies import eval_plies
from pawnstorm.operators.seats import seats
from pawnstorm.plans.accuracy import accuracy_cells, finish, rollup
from pawnstorm.plans.blunders import REPORT_KEYS, blunder_facts
from pawnstorm.session import scratch_path
from pawnstorm.sources.dumps import GAMES_SCHEMA
from pawnstorm.sources.tables import LabelledTable

# Files that one micro-batch takes; a job that has fallen behind catches up by a year at a time.
FILES_PER_BATCH = 12


def _schema(**columns: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in columns.items()])


_TEXT, _LONG, _INT, _FLAG, _TIME = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType(), T.TimestampType()


def dump_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The landing folder's dump files as a stream, with the declared games schema."""
    return (
        spark.readStream.schema(GAMES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(landing_dir)
    )


def _consume(stream: DataFrame, base: str, apply: Callable[[DataFrame, int], None]) -> None:
    """Hand all waiting dumps to ``apply``, batch by batch, and stop."""

    def one(batch: DataFrame, number: int) -> None:
        # A batch is an ordinary table; streaming sessions switch adaptive plans off.
        conf = batch.sparkSession.conf
        conf.set("spark.sql.adaptive.enabled", "true")
        try:
            apply(batch, number)
        finally:
            conf.set("spark.sql.adaptive.enabled", "false")

    query = (
        stream.writeStream.foreachBatch(one)
        .option("checkpointLocation", f"{base}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def upsert_latest(batch: DataFrame, table: LabelledTable) -> None:
    """Merge a batch into the table, keeping each Site's latest dump.

    Doing it again, as after a stop, changes nothing.
    """
    rows = batch.select(*table.schema.fieldNames())
    months = {r.dump_month for r in rows.select("dump_month").distinct().collect()}
    parts = set(table.manifest()["parts"])
    holding = months & parts
    if parts - months:
        sites = rows.select("Site").distinct()
        held = table.read(parts - months).select("Site", "dump_month").join(sites, "Site", "left_semi")
        holding |= {r.dump_month for r in held.select("dump_month").distinct().collect()}
    merged = latest_copy(table.read(holding).unionByName(rows), "Site")
    table.replace(merged, months | holding)


def refresh_partials(games: LabelledTable, partials: LabelledTable, compute: Callable[[DataFrame], DataFrame]) -> None:
    """Bring per-month partial results up to date with the months of ``games`` that changed."""
    now, known = games.manifest()["parts"], partials.manifest()["done"]
    changed = {m for m in {*now, *known} if now.get(m) != known.get(m)}
    if changed:
        partials.replace(compute(games.read(changed)), changed, {m: now.get(m) for m in changed})


def dedupe_stream(spark: SparkSession, landing_dir: str, state_dir: str | None = None) -> DataFrame:
    """Maintain the deduplicated games table, with all its columns; returns the table."""
    base = state_dir or scratch_path(spark, "dedupe-stream")
    table = LabelledTable(spark, f"{base}/games", GAMES_SCHEMA)
    _consume(dump_stream(spark, landing_dir), base, lambda batch, _: upsert_latest(batch, table))
    return table.read()


_FACTS = _schema(
    Site=_TEXT, dump_month=_TEXT, has_eval=_FLAG, blunders=_INT, PlayerElo=_TEXT, TimeControlLevel=_TEXT,
)
_BLUNDER_PARTS = _schema(
    dump_month=_TEXT, PlayerElo=_TEXT, TimeControlLevel=_TEXT, games=_LONG, blunders=_LONG,
)
_BLUNDER_REPORT = _schema(
    batch=_TEXT, Date=_TEXT, PlayerElo=_TEXT, TimeControlLevel=_TEXT, TotalGames=_LONG, TotalBlunders=_LONG, AverageBlunders=T.DoubleType(),
)


def _blunder_parts(facts: DataFrame) -> DataFrame:
    return (
        facts.filter("has_eval")
        .groupBy("dump_month", "PlayerElo", "TimeControlLevel")
        .agg(F.count("*").alias("games"), F.sum("blunders").cast("long").alias("blunders"))
    )


def blunder_stream(spark: SparkSession, landing_dir: str, state_dir: str | None = None) -> DataFrame:
    """Keep the yearly blunder report current as dumps stream in; returns the last report.

    The state per game holds the few facts the report needs, not its movetext.
    A game that is published again moves to the year and speed of its latest
    copy.  The full report is written after every batch.
    """
    base = state_dir or scratch_path(spark, "blunder-stream")
    facts = LabelledTable(spark, f"{base}/facts", _FACTS)
    partials = LabelledTable(spark, f"{base}/partials", _BLUNDER_PARTS)
    reports = LabelledTable(spark, f"{base}/reports", _BLUNDER_REPORT, "batch")

    def apply(batch: DataFrame, number: int) -> None:
        upsert_latest(blunder_facts(batch), facts)
        refresh_partials(facts, partials, _blunder_parts)
        report = (
            partials.read()
            .groupBy(F.substring("dump_month", 1, 4).alias("Date"), "PlayerElo", "TimeControlLevel")
            .agg(F.sum("games").alias("TotalGames"), F.sum("blunders").alias("TotalBlunders"))
            .withColumn("AverageBlunders", F.col("TotalBlunders") / F.col("TotalGames"))
        )
        label = f"{number:06d}"
        reports.replace(report.withColumn("batch", F.lit(label)), [label])

    _consume(dump_stream(spark, landing_dir), base, apply)
    last = sorted(reports.manifest()["parts"])[-1:]
    return reports.read(last).drop("batch").orderBy(*REPORT_KEYS)


_TAGGED_COLUMNS = {"Site", "dump_month", "UTCDate", "UTCTime", "WhiteElo", "BlackElo", "TimeControl", "Moves"}
_TAGGED_GAMES = T.StructType([f for f in GAMES_SCHEMA if f.name in _TAGGED_COLUMNS])
_ACCURACY_PARTS = _schema(
    dump_month=_TEXT, elo_band=_TEXT, time_bin=_LONG, acc_sum=T.DoubleType(), acc_n=_LONG, n_moves=_LONG,
)
_ACCURACY_REPORT = _schema(
    batch=_TEXT, year=_INT, elo_band=_TEXT, time_bin=_LONG, avg_accuracy=T.DoubleType(), n_moves=_LONG,
)


def _accuracy_parts(games: DataFrame) -> DataFrame:
    level = rating_level("player_elo", "range").alias("elo_band")
    return accuracy_cells(eval_plies(games), ["dump_month", level, "time_bin"])


def accuracy_stream(spark: SparkSession, landing_dir: str, state_dir: str | None = None) -> DataFrame:
    """Keep the accuracy report by thinking time current as dumps stream in; returns the last report.

    The state holds each game's latest copy with evals; plies are built only
    for months that a batch changes.  The full report is written after every
    batch.
    """
    base = state_dir or scratch_path(spark, "accuracy-stream")
    games = LabelledTable(spark, f"{base}/games", _TAGGED_GAMES)
    partials = LabelledTable(spark, f"{base}/partials", _ACCURACY_PARTS)
    reports = LabelledTable(spark, f"{base}/reports", _ACCURACY_REPORT, "batch")
    keys = ["year", "elo_band", "time_bin"]

    def apply(batch: DataFrame, number: int) -> None:
        upsert_latest(batch.filter(F.col("Moves").contains("%eval")), games)
        refresh_partials(games, partials, _accuracy_parts)
        report = finish(rollup(partials.read().withColumn("year", dump_year("dump_month")), keys), keys)
        label = f"{number:06d}"
        reports.replace(report.withColumn("batch", F.lit(label)), [label])

    _consume(dump_stream(spark, landing_dir), base, apply)
    last = sorted(reports.manifest()["parts"])[-1:]
    return reports.read(last).drop("batch").orderBy(*keys)


_OPEN_GAMES = _schema(hour=_TEXT, Site=_TEXT, start=_TIME, with_eval=_FLAG)
_HOURS = _schema(batch=_TEXT, window_start=_TIME, games=_LONG, with_eval=_LONG)


def games_per_hour_stream(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str | None = None,
    lateness_hours: int = 24,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Count games per hour of their start, with an allowance for late ones.

    A game counts unless it starts more than ``lateness_hours`` before the
    latest start in earlier dumps, in however many files and batches a dump
    arrives; a game in several rows counts once, by its
    first copy that is not late.  An hour is appended to the result once no
    later dump can add to it.  Games of hours that are still open wait in the
    state; the returned table has their counts so far as well.
    """
    base = output_dir or scratch_path(spark, "games-per-hour")
    waiting = LabelledTable(spark, f"{base}/open", _OPEN_GAMES, "hour")
    hours = LabelledTable(spark, f"{base}/hours", _HOURS, "batch")
    allowance = lateness_hours * 3_600_000_000

    def per_hour(games: DataFrame) -> DataFrame:
        seconds = F.unix_seconds("start")
        return games.groupBy(F.timestamp_seconds(seconds - seconds % 3600).alias("window_start")).agg(
            F.count("*").alias("games"), F.count_if("with_eval").alias("with_eval")
        )

    def apply(batch: DataFrame, number: int) -> None:
        label = f"{number:06d}"
        state = waiting.manifest()["done"]
        if state.get("batch") == label:
            return
        rows = batch.select(
            "Site", "dump_month", start_time().alias("start"), F.coalesce(F.col("Moves").contains("%eval"), F.lit(False)).alias("with_eval")
        ).filter("start IS NOT NULL")
        # The latest start of each dump so far: a dump is judged by those before it, not by its own files.
        reached = {month: int(at) for month, at in state.items() if month != "batch"}
        for month, at in rows.groupBy("dump_month").agg(F.max(F.unix_micros("start"))).collect():
            reached[month] = max(at, reached.get(month, at))

        def limit(month: str) -> int:
            return max((at for earlier, at in reached.items() if earlier < month), default=-(2**62)) - allowance

        limits = [F.lit(x) for month in sorted(reached) for x in (month, limit(month))]
        on_time = rows
        if limits:
            on_time = rows.filter(F.unix_micros("start") >= F.try_element_at(F.create_map(*limits), F.col("dump_month")))
        first = on_time.groupBy("Site").agg(F.min_by(F.struct("start", "with_eval"), "dump_month").alias("g"))
        new = first.select("Site", "g.start", "g.with_eval").join(waiting.read().select("Site"), "Site", "left_anti")
        pool = waiting.read().select("Site", "start", "with_eval").unionByName(new)
        closed = (F.floor(F.unix_seconds("start") / 3600) + 1) * 3_600_000_000 <= F.lit(limit(max(reached, default="")))
        hours.replace(per_hour(pool.filter(closed)).withColumn("batch", F.lit(label)), [label])
        waiting.replace(pool.filter(~closed).withColumn("hour", F.lit("open")), ["open"], {"batch": label} | {m: str(at) for m, at in reached.items()})

    _consume(dump_stream(spark, landing_dir, files_per_batch), base, apply)
    return hours.read().drop("batch").unionByName(per_hour(waiting.read()))


_RATING_GAMES = T.StructType(
    [f for f in GAMES_SCHEMA if f.name in {"Site", "dump_month", "White", "Black", "WhiteElo", "BlackElo", "UTCDate", "UTCTime"}]
)
_RATING_PARTS = _schema(
    dump_month=_TEXT, username=_TEXT, games=_LONG, last=_schema(start=_TIME, Site=_TEXT, elo=_INT),
)


def _ratings(games: DataFrame, *by: str) -> DataFrame:
    """Seats and latest rated seat per account: an aggregation, so the busiest account is combined early."""
    rows = seats(games.withColumn("start", start_time()), keep=["Site", "start", *by])
    last = F.max(F.when(F.col("elo").isNotNull(), F.struct("start", "Site", "elo")))
    return rows.groupBy(*by, "username").agg(F.count("*").alias("games"), last.alias("last"))


def _latest(parts: DataFrame) -> DataFrame:
    return parts.select("username", "games", F.col("last.elo").alias("rating"), F.col("last.start").alias("rated_at"))


def latest_ratings(latest_games_table: DataFrame) -> DataFrame:
    """Per account: seats, and the rating and start of its latest rated seat.

    Latest means greatest start, then greatest Site.
    """
    return _latest(_ratings(latest_games_table))


def ratings_stream(spark: SparkSession, landing_dir: str, state_dir: str | None = None) -> DataFrame:
    """Keep every account's latest rating and game count current as dumps stream in.

    Accounts have a partial result per dump month; a batch replaces those of
    the months it changes.
    """
    base = state_dir or scratch_path(spark, "ratings-stream")
    games = LabelledTable(spark, f"{base}/games", _RATING_GAMES)
    partials = LabelledTable(spark, f"{base}/partials", _RATING_PARTS)

    def apply(batch: DataFrame, _: int) -> None:
        upsert_latest(batch, games)
        refresh_partials(games, partials, lambda changed: _ratings(changed, "dump_month"))

    _consume(dump_stream(spark, landing_dir), base, apply)
    return _latest(partials.read().groupBy("username").agg(F.sum("games").alias("games"), F.max("last").alias("last")))
