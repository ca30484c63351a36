"""Rental-portfolio analytics on Spark.

Typed base tables (properties, units, leases, rent charges, maintenance tickets,
reported occupancy, cash postings, ticket change feed), a library of reporting
queries, feature tables, workbook sheets, chart datasets, document statistics,
data-quality checks, lease-interval derivations, approximate sketches and
streaming ingestion.  Every query is a lazy DataFrame built from built-in Spark
operators and takes its as-of date explicitly.
"""

from rentscope.constants import DEFAULT_AS_OF
from rentscope.session import build_session, shared_dir
from rentscope.sources.tables import Tables, load_tables

__all__ = ["Tables", "load_tables", "build_session", "shared_dir", "DEFAULT_AS_OF"]
