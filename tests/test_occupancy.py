"""Trips in progress and shareable trips against plain counts over made-up trips."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from tripmart.plans.occupancy import peak_trips_in_progress, shareable_trips

T = dt.datetime
SCHEMA = "taxi_type string, pu_timestamp timestamp_ntz, do_timestamp timestamp_ntz, pu_location_id int, do_location_id int"


def made_up_trips(seed):
    draw = random.Random(seed)
    trips = []
    for _ in range(150):
        start = T(2024, 2, 27) + dt.timedelta(seconds=draw.choice([draw.randrange(4 * 86400), 1800 * draw.randrange(192)]), microseconds=draw.choice([0, 0, 250000]))
        length = draw.choice([60, 300, 1800, 5400, 86400, 9 * 86400]) if draw.random() < 0.9 else 86400 - start.hour * 3600
        trips.append((draw.choice(["yellow", "green"]), start, start + dt.timedelta(seconds=length), draw.choice([1, 2, None]), draw.choice([1, 2])))
    return [*trips, ("green", T(2002, 12, 31, 23), T(2003, 1, 1), 7, 7), ("green", T(2003, 1, 2), T(2003, 1, 2, 0, 0, 1), 7, 7)]


@pytest.mark.parametrize("seed", [1, 2])
def test_trips_in_progress_equal_brute_force(spark, seed):
    trips = made_up_trips(seed)
    want = {}
    for fleet in ("yellow", "green"):
        own = [t for t in trips if t[0] == fleet]
        days = {(t[1] + dt.timedelta(days=k)).date() for t in own for k in range(12)}
        for day in days:
            begin = T(day.year, day.month, day.day)
            end = begin + dt.timedelta(days=1)
            active = [t for t in own if t[1] < end and t[2] > begin]
            if active:
                moments = {begin} | {t[1] for t in active if t[1] >= begin}
                peak, at = min((-sum(t[1] <= m < t[2] for t in active), m) for m in moments)
                want[fleet, day] = (len(active), -peak, at)
    got = peak_trips_in_progress(spark.createDataFrame(trips, SCHEMA).repartition(3)).collect()
    assert {(r.taxi_type, r.trip_date): (r.active_trips, r.peak_trips, r.peak_start) for r in got} == want and len(got) == len(want)


@pytest.mark.parametrize("seed", [1, 2])
def test_shareable_trips_equal_brute_force(spark, seed):
    five = dt.timedelta(seconds=300)
    edge = T(2024, 2, 29, 23, 58)
    trips = made_up_trips(seed) + [("green", t, t + five, 9, n) for n, t in [(1, edge), (1, edge + five), (2, edge), (2, edge + five + dt.timedelta(microseconds=1)), (3, edge), (3, edge)]]
    want = defaultdict(lambda: [0, 0])
    located = [t for t in trips if t[3] is not None]
    for i, t in enumerate(located):
        want[t[0], t[3]][0] += 1
        want[t[0], t[3]][1] += any(i != j and (t[0], *t[3:]) == (o[0], *o[3:]) and abs(t[1] - o[1]) <= five for j, o in enumerate(located))
    got = shareable_trips(spark.createDataFrame(trips, SCHEMA).repartition(3)).collect()
    assert {(r.taxi_type, r.pu_location_id): [r.trips, r.shareable_trips] for r in got} == want
    assert want["green", 9] == [6, 4]
    assert all(r.shareable_share == r.shareable_trips / r.trips for r in got)
