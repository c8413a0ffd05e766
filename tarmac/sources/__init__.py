"""Readers for raw on-time deliveries and the reference tables."""

from tarmac.sources.flights import (
    FLIGHTS_SCHEMA,
    RAW_COLUMNS,
    read_flights,
    read_flights_csv,
    read_table,
)

__all__ = ["FLIGHTS_SCHEMA", "RAW_COLUMNS", "read_flights", "read_flights_csv", "read_table"]
