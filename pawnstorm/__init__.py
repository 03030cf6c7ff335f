"""pawnstorm: Spark-native analytics over archives of rated online chess games.

The library reads monthly game dumps (Parquet), turns annotated movetext into
per-game and per-ply tables, and builds reports on blunders, speed preferences,
move accuracy, thinking time, players and engine analyses.  Everything is built
from Spark DataFrame expressions so that Catalyst can prune, push down and
pipeline the work; the caller owns the SparkSession.

Layout
------
functions/   Column -> Column building blocks (time controls, ratings, movetext).
sources/     Readers and writers: monthly dumps, report CSVs, ply exports, ingest.
operators/   DataFrame -> DataFrame building blocks (latest copy, seats, plies,
             graph iterations, rating models).
plans/       The reports themselves; each has a DataFrame-level function and a
             job function taking (spark, tables_dir).
streaming/   Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
