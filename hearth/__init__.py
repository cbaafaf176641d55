"""Spark jobs that value owner-occupied housing by ZIP code and month.

The package is organised in layers:

* ``sources``   - declared schemas, readers for landed files and atomic writers.
* ``functions`` - column expressions (region-string parsing, safe numeric parsing, lookups).
* ``operators`` - general panel-data operators that know nothing about housing:
  nearest as-of join, keep-one-per-key, grid completion, hierarchical imputation,
  period growth, bounded broadcast joins, top-k per group.
* ``plans``     - the housing jobs composed from the operators: geography, history,
  survey, valuation, warehouse publishing and reports.
* ``streaming`` - the month-end panel kept current from a stream of value rows.
* ``queries``   - one function per named job, each taking ``(spark, root)`` where
  ``root`` is the folder holding the source tables as ``<name>.parquet``.
"""

__all__ = ["queries"]
