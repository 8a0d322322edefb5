"""DataFrame -> DataFrame operators that compose with ``DataFrame.transform``."""

from keyedflow.operators.records import (
    distinct_records,
    filter_allowed_values,
    filter_contains,
    flat_map_words,
    map_values,
    observe_records,
    record_metrics,
    records_by_offset,
    select_key,
)
from keyedflow.operators.running import one_per_offset, previous_value, running_sum, store_buckets
from keyedflow.operators.sketches import approx_distinct, frequent_items
from keyedflow.operators.tables import (
    count_by_key,
    count_current_values,
    latest_per_key,
    sum_with_latest,
)

__all__ = [
    "approx_distinct",
    "one_per_offset",
    "count_by_key",
    "count_current_values",
    "distinct_records",
    "filter_allowed_values",
    "filter_contains",
    "flat_map_words",
    "frequent_items",
    "latest_per_key",
    "map_values",
    "observe_records",
    "previous_value",
    "record_metrics",
    "records_by_offset",
    "running_sum",
    "store_buckets",
    "select_key",
    "sum_with_latest",
]
