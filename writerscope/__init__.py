"""writerscope: Spark-native provider propensity analytics.

Profiles sales-operations tables, computes descriptive statistics and
significance tests, builds one feature row per healthcare provider from
territory facts, trains and evaluates writer classifiers, and scores,
explains and ranks every provider in batch or on a stream.

Every operator is a function from DataFrames to a DataFrame (or an MLlib
model); the ``plans`` package wires them to tables on disk.
"""

__version__ = "0.1.0"
