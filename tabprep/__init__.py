"""tabprep: profile, clean and model wide, untyped tables with Spark.

The library turns a table whose columns are all text into typed, cleaned
feature vectors and trained binary classifiers.  Every step is a DataFrame
transformation or a ``pyspark.ml`` stage, so the work is planned by Catalyst
and runs on the executors:

* ``tabprep.functions`` - column expressions: value patterns, number and date
  parsing, seeded hash draws.
* ``tabprep.operators`` - profiling, type inference, cleaning, encoding,
  feature vectors, sampling, models and evaluation.
* ``tabprep.sources``   - readers, writers and the stores that let later runs
  reuse value counts and column types.
* ``tabprep.plans``     - end-to-end jobs over a folder of Parquet tables.
* ``tabprep.streaming`` - the same counting and scoring over arriving files.
"""

__version__ = "0.1.0"
