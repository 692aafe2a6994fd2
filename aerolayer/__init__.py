"""aerolayer: layered batch and streaming flight-statistics warehouse on Spark.

Raw civil-aviation flight lines are repaired and typed, stored as Parquet by
flight date, profiled, loaded into a typed silver table, staged, aggregated
into carrier and route marts and a small star schema, and guarded by
declarative data-quality checks.  Every step is a DataFrame transformation
built from Spark's own functions, so the same code runs on a laptop or on a
large cluster.
"""

__version__ = "0.1.0"
