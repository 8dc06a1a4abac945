"""Picking versions from a commit log, and reading them with their own columns."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.builders import feature_table

# A made-up commit log: superseded same-day commits, a Sunday, a Tuesday refresh.
COMMITS = {
    0: dt.datetime(2024, 1, 1, 6), 1: dt.datetime(2024, 1, 3, 6), 2: dt.datetime(2024, 1, 8, 6),
    3: dt.datetime(2024, 1, 8, 18), 4: dt.datetime(2024, 1, 14, 23, 59, 59), 5: dt.datetime(2024, 1, 16),
    6: dt.datetime(2024, 1, 22), 7: dt.datetime(2024, 1, 23, 6),
}


@pytest.fixture(scope="module")
def table(spark):
    rows = {v: [(v * 10 + i, f"x{i}") for i in range(2)] for v in (0, 3, 6, 7)}
    return feature_table(spark, "customer_id bigint, hh_a string", rows, COMMITS)


def test_calendar_ranks(table):
    got = {r.version: r["rank"] for r in table.calendar().collect()}
    assert got == {6: 1, 3: 2, 0: 3}


def test_pair_and_missing_rank(table):
    pair = table.pair(1, 2)
    assert (pair.latest_version, pair.previous_version) == (6, 3)
    assert pair.latest_week == dt.date(2024, 1, 22)
    with pytest.raises(ValueError):
        table.pair(1, 4)


def test_calendar_ignores_session_time_zone(spark, table):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = {r.version: r["rank"] for r in table.calendar().collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == {6: 1, 3: 2, 0: 3}


def test_as_of_counts_only_earlier_mondays(table):
    pair = table.pair(1, 2, as_of=dt.date(2024, 1, 21))
    assert (pair.latest_version, pair.previous_version) == (3, 0)


def test_read_rejects_vacuumed_and_unknown_versions(table):
    assert table.read(3).count() == 2
    with pytest.raises(ValueError):
        table.read(2)
    with pytest.raises(ValueError):
        table.read(99)


def test_read_keeps_only_the_versions_columns(spark):
    rows = {1: [(1, "a", None)], 2: [(1, "a", True)]}
    schemas = {1: ["customer_id", "hh_a"], 2: ["customer_id", "hh_a", "ind_new"]}
    t = feature_table(spark, "customer_id bigint, hh_a string, ind_new boolean", rows,
                      {1: dt.datetime(2024, 1, 1), 2: dt.datetime(2024, 1, 8)}, schemas)
    assert t.read(1).columns == ["customer_id", "hh_a"]
    assert t.read(2).columns == ["customer_id", "hh_a", "ind_new"]
