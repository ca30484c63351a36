"""Small builders of hand-made tables for tests."""

from datetime import date

import duckdb

from rentscope.sources import schemas
from rentscope.sources.tables import Tables


def frame(spark, schema, rows):
    """A DataFrame of ``rows`` given as dicts; missing columns are null."""
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def tables(spark, properties=(), units=(), tenants=(), rent_roll=(), maintenance=(), occupancy=(),
           postings=(), ticket_updates=(), settlements=()):
    return Tables(
        properties=frame(spark, schemas.PROPERTIES, list(properties)),
        units=frame(spark, schemas.UNITS, list(units)),
        tenants=frame(spark, schemas.TENANTS, list(tenants)),
        rent_roll=frame(spark, schemas.RENT_ROLL, list(rent_roll)),
        maintenance=frame(spark, schemas.MAINTENANCE, list(maintenance)),
        occupancy=frame(spark, schemas.OCCUPANCY, list(occupancy)),
        postings=frame(spark, schemas.POSTINGS, list(postings)),
        ticket_updates=frame(spark, schemas.TICKET_UPDATES, list(ticket_updates)),
        settlements=frame(spark, schemas.SETTLEMENTS, list(settlements)))


AS_OF = date(2025, 7, 1)


STORED_TABLES = ["rental_properties", "rental_units", "tenants", "rent_roll", "maintenance", "occupancy_monthly",
                 "payment_postings", "ticket_updates", "charge_settlements"]


def duck_over(folder: str):
    """A DuckDB connection with every stored table of ``folder`` as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in STORED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con
