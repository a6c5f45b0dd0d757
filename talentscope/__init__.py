"""talentscope: scouting-data feature building and classifier evaluation on Spark.

Subpackages:

- ``sources``: typed table readers, delimited score sheets, the output store.
- ``functions``: column expressions shared by the operators.
- ``operators``: DataFrame operators (cleaning, reshaping, profiling, statistics,
  folds, metrics, nearest neighbours, classifiers, cross-validation, tuning).
- ``plans``: the jobs a user runs, each a function of (spark, tables_dir).
- ``streaming``: Structured Streaming versions of the ingestion and feature jobs.
"""

__version__ = "0.1.0"
