"""Base-table schemas, loading, publishing and export."""
