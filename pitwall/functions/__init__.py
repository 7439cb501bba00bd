"""Reusable column expressions (names, timestamps, scores, lineage)."""

from pitwall.functions.columns import (
    all_null,
    audit_clock,
    full_name,
    position_score,
    race_timestamp,
    session_time_ms,
)

__all__ = [
    "all_null",
    "audit_clock",
    "full_name",
    "position_score",
    "race_timestamp",
    "session_time_ms",
]
