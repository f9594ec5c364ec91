"""Schemas, feed readers, sinks and the warehouse storage layout."""

from gearhouse.sources.feeds import read_extracts, read_feed, read_feeds, read_table
from gearhouse.sources.schemas import (
    BRONZE_DDL,
    FEEDS,
    GOLD_DDL,
    GOLD_RELATIONS,
    SILVER_DDL,
    bronze_schema,
    gold_schema,
    silver_schema,
)
from gearhouse.sources.store import (
    LAYERS,
    Warehouse,
    checkpoint_dir,
    load_time,
    materialize,
    scratch_root,
    stamp_load,
)

__all__ = [
    "read_extracts",
    "read_feed",
    "read_feeds",
    "read_table",
    "BRONZE_DDL",
    "FEEDS",
    "GOLD_DDL",
    "GOLD_RELATIONS",
    "SILVER_DDL",
    "bronze_schema",
    "gold_schema",
    "silver_schema",
    "LAYERS",
    "Warehouse",
    "checkpoint_dir",
    "load_time",
    "materialize",
    "scratch_root",
    "stamp_load",
]
