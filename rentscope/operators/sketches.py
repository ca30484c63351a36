"""Approximate distinct counts and quantiles with mergeable sketches.

Both sketches are aggregation buffers of bounded size, merged partially on
each task before the shuffle, so a group holding a third of all rows costs no
more memory than a small one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# HLL sketch size: 2^14 buckets (about 8 KB per sketch) give a relative
# standard error near 0.8 %, so a 5 % error bound is about six standard
# errors.  Every map task ships one partial sketch per group, so the bucket
# count sets the shuffle volume and the work of each group's final merge.
# In its list and set modes (small cardinalities) the sketch keeps the
# hashed values themselves, so small counts come out exact once rounded.
HLL_LG_K = 14

# Quantile summary accuracy: the rank error is at most n / accuracy (0.05 %),
# well inside a 1 % rank tolerance, with summaries a few thousand entries long.
QUANTILE_ACCURACY = 2_000


def approx_distinct(c) -> Column:
    """Estimated number of distinct non-null values, rounded to a whole number."""
    value = F.col(c) if isinstance(c, str) else c
    return F.round(F.hll_sketch_estimate(F.hll_sketch_agg(value, HLL_LG_K))).cast("double")


def approx_quantiles(c, probabilities) -> Column:
    """Approximate quantiles (an array aligned with ``probabilities``)."""
    value = F.col(c) if isinstance(c, str) else c
    return F.percentile_approx(value, list(probabilities), QUANTILE_ACCURACY)
