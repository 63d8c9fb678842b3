"""Film catalogue and star-rating analytics on Apache Spark.

Raw exports (Bronze) are cleaned into one row per film and one vote per user and film (Silver), from which
rankings, statistics, recommendations and streaming metrics are published (Gold). `reeltally.jobs` lists every job.
"""

__version__ = "0.1.0"
