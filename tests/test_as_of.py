"""As-of joins against brute force. All rows are made up for these tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from chronolake.plans.feeds import located
from chronolake.settings import ACCELERATIONS_SCHEMA, LOCATIONS_SCHEMA


def at(tenths):
    return None if tenths is None else dt.datetime(2024, 5, 6, 9) + dt.timedelta(milliseconds=100 * tenths)


@pytest.fixture(scope="module")
def feeds():
    """Nine tenths of the rows belong to one ride, whose positions come early and late only."""
    pick = random.Random(6)
    ride = lambda: pick.choice(["hot"] * 18 + ["a", "z"])
    readings = [(i, ride(), "000.0", at(pick.choice([None, *range(400)])), float(i), float("nan"), None) for i in range(600)]
    positions = []
    for i in range(1000, 1120):
        when = pick.choice([None, *range(20, 60), *range(380, 390)])
        latitude = pick.choice([1.0 * i, 2.0 * i, None, float("nan")])
        positions.append((i, ride(), "000.0", at(when), latitude, 5.0, None, None, None, None))
    return readings + readings[:9], positions + positions[:9]


def expected(readings, positions):
    out = set()
    for i, ride, _, when, *_ in readings:
        known = [(p[3], p[0], p[4]) for p in positions if p[1] == ride and p[3] and when and p[3] <= when and p[4] and p[4] == p[4]]
        last = max(known, default=None)
        out.add((i, *(last[1:] if last else (None, None)), (when - last[0]) // dt.timedelta(microseconds=1) if last else None))
    return out


@pytest.mark.parametrize("stretches", [1, 7, 60])
def test_each_reading_has_the_last_position_of_its_ride(spark, feeds, stretches):
    readings, positions = feeds
    found = located(spark.createDataFrame(readings, ACCELERATIONS_SCHEMA), spark.createDataFrame(positions, LOCATIONS_SCHEMA), stretches)
    rows = [(r["reading_id"], r["location_id"], r["latitude"], r["age_us"]) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected(readings, positions)


def test_without_facts_or_events(spark, feeds):
    readings = spark.createDataFrame(feeds[0][:3], ACCELERATIONS_SCHEMA)
    nowhere = spark.createDataFrame([], LOCATIONS_SCHEMA)
    assert [r["location_id"] for r in located(readings, nowhere).collect()] == [None] * 3
    assert located(readings.limit(0), nowhere).collect() == []
