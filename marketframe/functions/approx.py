"""Approximate counts for groups that are many and mostly small."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def approx_distinct(column: Column | str, rsd: float) -> Column:
    """Approximate number of distinct values with relative standard deviation ``rsd``; 0 if all are NULL.

    The sketch of a group grows with its values.  ``approx_count_distinct`` gives every group a full
    buffer (13 kB at 1 %), which for many groups fills a task's memory.
    """
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(column, math.ceil(2 * math.log2(1.04 / rsd)))), F.lit(0))
