"""Column expressions shared by the jobs. All run JVM-side (no Python UDFs)."""

from tarmac.functions.columns import (
    abs_pct_error,
    daypart,
    key_hash32,
    key_hash60,
    lenient_int,
    route_key,
    scheduled_speed,
)

__all__ = [
    "abs_pct_error", "daypart", "key_hash32", "key_hash60", "lenient_int",
    "route_key", "scheduled_speed",
]
