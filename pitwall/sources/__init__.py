"""Raw inputs: declared schemas, file and table readers, delivery selection."""

from pitwall.sources.deliveries import (
    DeliveryTables,
    check_file_date,
    collect_delivery_dates,
    current_rows,
    delivered_up_to,
    latest_snapshot,
    snapshot_at,
)
from pitwall.sources.schemas import DATASETS, DIMENSIONS, FACTS, RAW_DDL, raw_schema

__all__ = [
    "DATASETS",
    "DIMENSIONS",
    "FACTS",
    "RAW_DDL",
    "DeliveryTables",
    "check_file_date",
    "collect_delivery_dates",
    "current_rows",
    "delivered_up_to",
    "latest_snapshot",
    "raw_schema",
    "snapshot_at",
]
