"""crashlens: road-crash extract analytics on Apache Spark.

Queries are lazy DataFrame plans over the crash extracts (crashes, units,
persons, charges, damages, endorsements, restrictions).  Start with
:mod:`crashlens.jobs` (one ``run_<query>(spark, data_dir)`` per query), or call
the DataFrame functions in :mod:`crashlens.plans` directly on tables you have
already loaded.
"""

__version__ = "0.1.0"
