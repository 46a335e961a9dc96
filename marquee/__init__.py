"""Film and television catalog analytics on Apache Spark.

The library turns the four catalog tables (people, titles, crew, ratings), a rating
refresh feed and raw title deliveries into reports.  Every report is a lazy
DataFrame transform built from Spark built-ins, so Catalyst prunes columns, pushes
filters into the Parquet scan and plans partial aggregation before each shuffle.
"""

__version__ = "0.1.0"
