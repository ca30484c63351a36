"""A profile of every column of the delivered tables, to look at before a load."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.operators.sketches import approx_distinct
from rentscope.sources.schemas import ALL_TABLES
from rentscope.sources.tables import Tables, stored_frames

# Values that the frequent-items sketch follows; its counts are off by at most 3.5 rows in so many.
FOLLOWED_VALUES = 2048


def _profile(column: str, name: str) -> Column:
    """One column's measures, all taken in the same pass over the table."""
    value, text = F.col(column), F.col(column).cast("string")
    # Null counts as a value there, so the most frequent other one is among the first two.
    frequent = F.call_function("approx_top_k", text, F.lit(2), F.lit(FOLLOWED_VALUES))
    top = F.get(F.filter(frequent, lambda entry: entry["item"].isNotNull()), F.lit(0))
    # Where every value is rare, the sketch may follow none; any value is then as frequent as the others.
    return F.struct(
        F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), F.count("*").alias("total_rows"),
        F.count_if(value.isNull()).alias("null_rows"), approx_distinct(text).cast("long").alias("distinct_values"),
        F.min(value).cast("string").alias("min_value"), F.max(value).cast("string").alias("max_value"),
        F.coalesce(top["item"], F.min(value).cast("string")).alias("top_value"),
        F.coalesce(top["count"], F.when(F.count(value) > 0, 1).otherwise(0)).alias("top_rows"))


def column_profile(tables: Tables) -> DataFrame:
    """Per table and column: rows, nulls, distinct values, smallest, largest and most frequent value.

    Each table is read once, repeated rows included.  Distinct values and the most frequent one come from sketches of
    bounded size, so a column whose every row differs costs no more than one with few values.
    """
    profiles = []
    for name, frame in stored_frames(tables).items():
        columns = F.array(*[_profile(column, name) for column in ALL_TABLES[name].fieldNames()])
        profiles.append(frame.agg(columns.alias("columns")).select(F.inline("columns")))
    return reduce(DataFrame.unionByName, profiles)
