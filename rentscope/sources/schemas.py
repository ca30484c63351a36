"""Fixed schemas of the base tables.  No type is ever inferred: zip codes and
unit numbers stay text ('007'), dates stay dates."""

from pyspark.sql import types as T

_L, _S, _I, _D, _DT, _TS = T.LongType(), T.StringType(), T.IntegerType(), T.DoubleType(), T.DateType(), T.TimestampType()


def _schema(*fields):
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


PROPERTIES = _schema(("property_id", _L), ("name", _S), ("city", _S), ("zip", _S),
                     ("property_type", _S), ("total_units", _I), ("year_built", _I))
UNITS = _schema(("unit_id", _L), ("property_id", _L), ("unit_number", _S), ("unit_type", _S),
                ("sqft", _I), ("market_rent", _D), ("floor", _I), ("status", _S))
TENANTS = _schema(("tenant_id", _L), ("unit_id", _L), ("full_name", _S), ("email", _S), ("phone", _S),
                  ("lease_start", _DT), ("lease_end", _DT), ("monthly_rent", _D), ("deposit", _D),
                  ("status", _S))
RENT_ROLL = _schema(("payment_id", _L), ("tenant_id", _L), ("unit_id", _L), ("property_id", _L),
                    ("period_month", _S), ("amount_due", _D), ("amount_paid", _D),
                    ("payment_date", _DT), ("status", _S))
MAINTENANCE = _schema(("ticket_id", _L), ("unit_id", _L), ("property_id", _L), ("category", _S),
                      ("priority", _S), ("open_date", _DT), ("close_date", _DT), ("cost", _D),
                      ("status", _S))
OCCUPANCY = _schema(("occ_id", _L), ("property_id", _L), ("period_month", _S), ("total_units", _I),
                    ("occupied_units", _I), ("vacant_units", _I), ("occupancy_rate", _D),
                    ("avg_market_rent", _D), ("avg_actual_rent", _D))
POSTINGS = _schema(("posting_id", _L), ("payment_id", _L), ("tenant_id", _L), ("property_id", _L),
                   ("posting_type", _S), ("amount", _D), ("method", _S), ("event_time", _TS),
                   ("ingest_time", _TS))
SETTLEMENTS = _schema(("payment_id", _L), ("settled_date", _DT), ("settled_by", _S))
TICKET_UPDATES = _schema(("update_id", _L), ("ticket_id", _L), ("change_type", _S), ("unit_id", _L),
                         ("property_id", _L), ("category", _S), ("priority", _S), ("open_date", _DT),
                         ("close_date", _DT), ("cost", _D), ("status", _S), ("update_time", _TS),
                         ("ingest_time", _TS))

# Stored table name -> schema.  The first column of each is its key.
BASE_TABLES = {
    "rental_properties": PROPERTIES,
    "rental_units": UNITS,
    "tenants": TENANTS,
    "rent_roll": RENT_ROLL,
    "maintenance": MAINTENANCE,
    "occupancy_monthly": OCCUPANCY,
}
FEED_TABLES = {
    "payment_postings": POSTINGS,
    "ticket_updates": TICKET_UPDATES,
    "charge_settlements": SETTLEMENTS,
}
ALL_TABLES = {**BASE_TABLES, **FEED_TABLES}


def key_column(table_name: str) -> str:
    return ALL_TABLES[table_name].fieldNames()[0]
