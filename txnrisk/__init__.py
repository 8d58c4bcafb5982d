"""Mobile-money fraud analytics on Spark.

Modules:

* ``sources``   – reading, validating and publishing tables.
* ``functions`` – column expressions: keyed random draws, calendar parts,
  exact rounding and distribution tail probabilities.
* ``operators`` – DataFrame-to-DataFrame building blocks: the analysis and
  model frames, features, reports, hypothesis tests, splits, metrics and
  models, the synthetic generator and the warehouse load.
* ``plans``     – end-to-end jobs that read a folder of tables and return a
  result DataFrame; each is what a scheduled job would run.
* ``streaming`` – Structured Streaming jobs over the raw export and the
  transaction table.
"""

__version__ = "0.1.0"
