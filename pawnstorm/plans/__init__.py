"""Reports.  Each module offers DataFrame-level functions and job functions
taking ``(spark, tables_dir)`` that read the tables folder and return a
DataFrame; writing is left to :mod:`pawnstorm.sources.reports`."""
