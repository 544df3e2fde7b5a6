"""paddock: a Spark-native medallion pipeline and feature-profiling toolkit.

Raw tables land as Parquet (bronze), are cleaned (silver), are enriched into one
wide analytical table (gold), and are then profiled, summarised and ranked as
feature candidates. Every step is a DataFrame-to-DataFrame function that runs on
a caller-supplied SparkSession and leaves its settings alone.
"""

__version__ = "0.1.0"
