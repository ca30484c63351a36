"""Tables stored in buckets of a key, so that joins and groupings on that key need no shuffle.

One task reads one bucket.  So the key must be one of which each value has few
rows, such as a lease, and the sides of a join must have the same number of buckets.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rentscope.sources.tables import Tables, files_matching


def stored_in_buckets(rows: DataFrame, path: str, key: str, buckets: int) -> DataFrame:
    """``rows`` as stored under ``path``, where they are written unless an earlier call did so to the end."""
    spark = rows.sparkSession
    start = f"{path.rstrip('/')}/{buckets}-buckets-"
    if not files_matching(spark, f"{start}*/_SUCCESS"):
        table = _bucketed_table(spark, f"{start}{uuid.uuid4().hex}", rows.schema, key, buckets)
        # Rows are dealt to tasks as they are to buckets: each bucket becomes one file.
        rows.repartition(buckets, key).write.insertInto(table)
    finished = min(files_matching(spark, f"{start}*/_SUCCESS")).removesuffix("/_SUCCESS")
    return spark.table(_bucketed_table(spark, finished, rows.schema, key, buckets))


def _bucketed_table(spark: SparkSession, location: str, schema: StructType, key: str, buckets: int) -> str:
    """Make the folder known to the session's catalog, where Spark looks up how a table is bucketed; return its name."""
    name = f"bucketed_{uuid.uuid5(uuid.NAMESPACE_URL, location).hex}"
    columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in schema)
    quoted = location.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
              f"CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {buckets} BUCKETS LOCATION '{quoted}'")
    return name


def stored_by_lease(tables: Tables, path: str, buckets: int | None = None) -> Tables:
    """The tables with leases and distinct charges stored in buckets of tenant_id, as many as shuffles have partitions.

    Every plan that joins or groups these by tenant_id then reads them without a shuffle.
    """
    buckets = buckets or int(tables.tenants.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return tables.with_frames(
        tenants=stored_in_buckets(tables.tenants, f"{path}/tenants", "tenant_id", buckets),
        rent_roll=stored_in_buckets(tables.charges(), f"{path}/rent_roll", "tenant_id", buckets), deduplicated=True)
