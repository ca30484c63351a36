"""Running SQL text over the tables, with named parameters instead of pasted literals."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from rentscope.sources.tables import Tables, register_views


def run_sql(spark: SparkSession, tables: Tables, text: str, **params: Any) -> DataFrame:
    """Run ``text`` with the tables visible under their stored names.

    Values are bound to named parameter markers (``:as_of``), so a date or a
    month is never formatted into the SQL text.
    """
    register_views(tables)
    return spark.sql(text, args=params or None)
