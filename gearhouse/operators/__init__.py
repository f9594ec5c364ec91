"""Generic DataFrame operators the warehouse is built from."""

from gearhouse.operators import aggregates, cleanse, quality, ranking, windows
from gearhouse.operators.aggregates import with_distinct_counts
from gearhouse.operators.ranking import ranked, top_k
from gearhouse.operators.windows import add_surrogate_key, derive_end_dates, latest_per_key

__all__ = [
    "aggregates",
    "with_distinct_counts",
    "cleanse",
    "quality",
    "ranking",
    "windows",
    "ranked",
    "top_k",
    "add_surrogate_key",
    "derive_end_dates",
    "latest_per_key",
]
