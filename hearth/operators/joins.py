"""Join helpers: when a side is shipped whole to every task.

* **Lookups bounded by a fixed domain** - states, census divisions, counties, metro
  areas, survey vintages, months of an index series, catalogue indicators, calendar dates.  Their
  row count cannot grow with the data, so :func:`broadcast_lookup` broadcasts them.
* **Dimensions derived from the data** - one row per ZIP or per region.  They are
  usually small but grow with coverage, so they are joined without a hint: adaptive query
  execution measures them at run time and broadcasts them when they are under
  ``spark.sql.adaptive.autoBroadcastJoinThreshold``; beyond that the join stays a
  shuffle (sort-merge) join, with skewed partitions split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_lookup(lookup: DataFrame) -> DataFrame:
    """Mark a lookup whose row count is bounded by a fixed domain for broadcast."""
    return F.broadcast(lookup)
