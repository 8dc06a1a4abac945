"""Default monitoring settings: column naming rules, thresholds and bounds."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class MonitorSettings:
    """How a feature table is monitored.

    The naming rules pick drift columns: names starting with one of
    ``include_prefixes``, not ending with one of ``exclude_suffixes`` and not in
    ``exclude_names`` (exclusion wins). Transitions ignore the naming rules and
    take every shared column except ``key`` whose larger per-side distinct count
    lies in ``[min_cardinality, max_cardinality)``.
    """

    key: str = "customer_id"
    version_column: str = "version"
    # Household and individual feature prefixes, raw-number suffixes, and identifiers left out.
    include_prefixes: tuple[str, ...] = ("hh_", "ind_")
    exclude_suffixes: tuple[str, ...] = ("_value", "_scr")
    exclude_names: tuple[str, ...] = ("customer_id", "household_id")
    threshold: float = 5.0
    min_cardinality: int = 2
    max_cardinality: int = 20
    # Relative standard error of the distinct-count sketch when counts are estimated.
    sketch_rsd: float = 0.04
    # Python weekday of the weekly refresh: 0 is Monday.
    weekday: int = 0


DEFAULT = MonitorSettings()
