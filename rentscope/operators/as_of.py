"""As-of totals: what had happened to a key by each of many dates, in one pass.

Joining every date with all earlier events would make a row for each pair.
Instead the dates and the events are put together and sorted per key, and
running sums over the events are read off at the dates.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def totals_as_of(rows: DataFrame, events: DataFrame, key: str, at: str, totals: Sequence[str]) -> DataFrame:
    """Each row with the sums of ``totals`` over all events of its key up to and including its date ``at``.

    Rows without events get 0, and so do rows with a null key or date.  The events are first summed per key and date,
    so that a busy key sorts no more of them than there are dates.
    """
    summed = events.groupBy(key, at).agg(*[F.sum(c).alias(c) for c in totals])
    dated = rows.select(key, at, F.struct(*[F.col(c) for c in rows.columns]).alias("_row"))
    both = dated.unionByName(summed.filter(F.col(key).isNotNull() & F.col(at).isNotNull()), allowMissingColumns=True)
    upto = Window.partitionBy(key).orderBy(at).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    sums = {c: F.coalesce(F.sum(c).over(upto), F.lit(0)) for c in totals}
    return both.withColumns(sums).filter(F.col("_row").isNotNull()).select("_row.*", *totals)
