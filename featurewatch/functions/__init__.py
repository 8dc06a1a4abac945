"""Column expressions shared by the operators."""

from featurewatch.functions.naming import monitored_names, raw_value_names, shared_names
from featurewatch.functions.text import (
    NULL_CATEGORY,
    as_text,
    category,
    drift_flag,
    qcol,
    share,
    transition_type,
    utc_date,
)

__all__ = [
    "NULL_CATEGORY",
    "as_text",
    "category",
    "drift_flag",
    "monitored_names",
    "qcol",
    "raw_value_names",
    "share",
    "shared_names",
    "transition_type",
    "utc_date",
]
