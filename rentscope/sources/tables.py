"""Loading the base tables as lazy, typed DataFrames.

``Tables`` is the single input of every query.  Loading reads only file
footers; column pruning and filter pushdown reach the Parquet scans because
every query is composed lazily on top of these frames.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.constants import LEASE_ACTIVE
from rentscope.sources import schemas


@dataclass(frozen=True)
class Tables:
    properties: DataFrame
    units: DataFrame
    tenants: DataFrame
    rent_roll: DataFrame
    maintenance: DataFrame
    occupancy: DataFrame
    postings: DataFrame | None = None
    ticket_updates: DataFrame | None = None
    settlements: DataFrame | None = None
    # True when the tables were published by ``publish_base_tables``, which
    # already dropped identical repeated rows.
    deduplicated: bool = False

    def charges(self, condition: Column | None = None) -> DataFrame:
        """Distinct rent charges, optionally only those meeting ``condition``.

        Rows with the same payment_id are identical copies (a repeated load),
        so dropping repeats by key equals dropping identical rows, and unlike
        a distinct over all columns it still lets the scan read only the
        columns a query uses.  A row condition is applied before the
        deduplicating shuffle (copies agree on every column), since Spark
        cannot move a filter below it; only the matching rows are shuffled.
        """
        rows = self.rent_roll if condition is None else self.rent_roll.filter(condition)
        if self.deduplicated:
            return rows
        return rows.dropDuplicates(["payment_id"])

    def active_leases(self) -> DataFrame:
        """Leases whose status is exactly 'Active'."""
        return self.tenants.filter(F.col("status") == LEASE_ACTIVE)

    def distinct_postings(self, tasks: int | None = None) -> DataFrame:
        """Cash postings with resent identical copies kept once, by so many tasks if given."""
        if self.postings is None:
            raise ValueError("these tables carry no payment_postings feed")
        rows = self.postings if tasks is None else self.postings.repartition(tasks, "posting_id")
        return rows.dropDuplicates(["posting_id"])

    def distinct_ticket_updates(self) -> DataFrame:
        if self.ticket_updates is None:
            raise ValueError("these tables carry no ticket_updates feed")
        return self.ticket_updates.dropDuplicates(["update_id"])

    def with_frames(self, **frames) -> "Tables":
        return replace(self, **frames)


_FIELD_OF_TABLE = {
    "rental_properties": "properties",
    "rental_units": "units",
    "tenants": "tenants",
    "rent_roll": "rent_roll",
    "maintenance": "maintenance",
    "occupancy_monthly": "occupancy",
    "payment_postings": "postings",
    "ticket_updates": "ticket_updates",
    "charge_settlements": "settlements",
}


# CSV dialect of stored CSV tables: header row, RFC 4180 quoting (quotes
# doubled), ISO dates, surrounding spaces kept, null as an unquoted empty
# field and empty text as a quoted one ("").
CSV_OPTIONS = {"header": "true", "escape": '"', "quote": '"', "dateFormat": "yyyy-MM-dd",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
               "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "nullValue": ""}
# Reading: an unquoted empty field is null and a quoted one is empty text.
# The reader maps unquoted empty fields to its null marker, so the marker is
# a character that does not occur in text (NUL).
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000", "multiLine": "true"}


def table_path(base: str, name: str, suffix: str = ".parquet") -> str:
    return f"{base.rstrip('/')}/{name}{suffix}"


def files_matching(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a pattern, on whatever file system it names."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return [str(status.getPath()) for status in found or []]


def put_in_place(spark: SparkSession, staged: str, final: str, replaced: str) -> None:
    """Rename a finished folder to its final name; an earlier folder of that name is kept as ``replaced``.

    The final name is missing only between two renames, not while the folder is written.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    source, target, away = (hadoop.Path(path) for path in (staged, final, replaced))
    system = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if system.exists(target):
        system.mkdirs(away.getParent())
        if not system.rename(target, away):
            raise OSError(f"{final} could not be moved to {replaced}")
    if not system.rename(source, target):
        raise OSError(f"{staged} could not be moved to {final}")


def read_table(spark: SparkSession, base: str, name: str, suffix: str = ".parquet",
               fmt: str = "parquet") -> DataFrame:
    """Read one stored table with its declared schema."""
    schema = schemas.ALL_TABLES[name]
    reader = spark.read.schema(schema)
    if fmt == "csv":
        reader = reader.options(**CSV_READ_OPTIONS)
    # Partition columns of a folder table come last; keep the declared order.
    return reader.format(fmt).load(table_path(base, name, suffix)).select(*schema.fieldNames())


def load_tables(spark: SparkSession, base: str, *, suffix: str = ".parquet", fmt: str = "parquet",
                feeds: bool = True, deduplicated: bool = False) -> Tables:
    """All tables under ``base`` (``<base>/<name><suffix>``) as lazy frames."""
    names = list(schemas.BASE_TABLES) + (list(schemas.FEED_TABLES) if feeds else [])
    frames = {_FIELD_OF_TABLE[n]: read_table(spark, base, n, suffix, fmt) for n in names}
    return Tables(deduplicated=deduplicated, **frames)


def stored_frames(tables: Tables) -> dict[str, DataFrame]:
    """The tables by their stored names, without those that are not there."""
    frames = {name: getattr(tables, field) for name, field in _FIELD_OF_TABLE.items()}
    return {name: frame for name, frame in frames.items() if frame is not None}


def register_views(tables: Tables) -> None:
    """Expose the tables to ``spark.sql`` under their stored names."""
    for name, frame in stored_frames(tables).items():
        frame.createOrReplaceTempView(name)
