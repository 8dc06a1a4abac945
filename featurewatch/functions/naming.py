"""Column choice by naming rules, applied to schema lists from the commit log."""

from __future__ import annotations

from collections.abc import Sequence

from featurewatch.settings import DEFAULT, MonitorSettings


def _dedupe(names: Sequence[str]) -> list[str]:
    seen: set[str] = set()
    out = []
    for name in names:
        if name not in seen:
            seen.add(name)
            out.append(name)
    return out


def monitored_names(
    latest: Sequence[str], previous: Sequence[str] | None = None, settings: MonitorSettings = DEFAULT
) -> list[str]:
    """Drift columns: the latest schema's feature names, in its order, also in the previous schema.

    A name is a feature when it starts with an included prefix (case-sensitive), does
    not end with an excluded suffix and is not an excluded name; exclusion wins.
    """
    keep = [
        name
        for name in _dedupe(latest)
        if name.startswith(settings.include_prefixes)
        and not name.endswith(settings.exclude_suffixes)
        and name not in settings.exclude_names
    ]
    if previous is not None:
        other = set(previous)
        keep = [name for name in keep if name in other]
    return keep


def shared_names(latest: Sequence[str], previous: Sequence[str], settings: MonitorSettings = DEFAULT) -> list[str]:
    """Transition candidates: names in both schemas except the key, in code-point order.

    Raises ``ValueError`` when the key is missing from either side.
    """
    if settings.key not in latest or settings.key not in previous:
        raise ValueError(f"key column {settings.key!r} must exist in both versions")
    return sorted((set(latest) & set(previous)) - {settings.key})


def raw_value_names(latest: Sequence[str], previous: Sequence[str], settings: MonitorSettings = DEFAULT) -> list[str]:
    """Raw numbers left out of drift: names in both schemas ending with an excluded suffix."""
    other = set(previous)
    return [n for n in _dedupe(latest) if n.endswith(settings.exclude_suffixes) and n in other]
