"""Station use, joint stock-outs and planned moves against plain searches."""

from __future__ import annotations

import collections
import datetime as dt

import pytest
from pyspark.sql import functions as F

from dockwise import schemas
from dockwise.operators import history as ops, networks
from dockwise.plans import network_jobs
from dockwise.sources.tables import read_network_readings
from tests.conftest import rows_match, run_duckdb

DAY = dt.datetime(2024, 4, 8)


def test_joint_stock_outs_match_sql(spark, small_dir):
    got = network_jobs.stations_empty_together(spark, small_dir)
    ok, why = rows_match(map(tuple, got.collect()),
                         run_duckdb(networks.STATIONS_EMPTY_TOGETHER_SQL, small_dir, ("network_readings",)))
    assert ok, why


def test_pairs_meet_one_row_per_station(spark):
    # Made up: two near stations polled every ten minutes around 1970, with a repeated and an unusable poll.
    start = dt.datetime(1969, 12, 31, 9, tzinfo=dt.timezone.utc)
    free = {"a": [i // 9 % 2 for i in range(600)], "b": [i // 6 % 3 for i in range(300)]}
    rows = [("n", s, 1.0, 2.0, n, 1, 9, start + dt.timedelta(minutes=10 * i), "Ulm", start.date())
            for s, levels in free.items() for i, n in enumerate(levels)]
    given = spark.createDataFrame([*rows, rows[0], (*rows[0][:4], None, *rows[0][5:])], schemas.NETWORK_READINGS)
    assert networks.stocked_slots(given).count() == 2
    a, b = ([max(levels[i:i + 3]) == 0 for i in range(0, len(levels), 3)] for levels in free.values())
    both = sum(x and y for x, y in zip(a, b))
    (pair,) = networks.stations_empty_together(given).collect()
    assert (pair.slots, pair.empty_a, pair.empty_b, pair.empty_both) == (100, sum(a[:100]), sum(b), both)


def best_split(uses, min_days):
    """Judges every split of one station's (date, use) list."""
    def error(part):
        mean = sum(part) / len(part)
        return sum((x - mean) ** 2 for x in part)
    days, values = zip(*sorted(uses))
    total = error(values)
    splits = [(error(values[:i]) + error(values[i:]), days[i], i) for i in range(min_days, len(days) - min_days + 1)]
    if not splits or len(set(values)) == 1:
        return None
    least = min(splits)[0]
    wrong, day, i = min((s for s in splits if s[0] - least < total * 1e-9), key=lambda s: s[1])
    return day, i, len(days) - i, sum(values[:i]) / i, sum(values[i:]) / (len(days) - i), 1 - wrong / total


def test_usage_changes_equal_search_over_all_splits(spark, small_dir):
    given = read_network_readings(spark, small_dir)
    # Made up: a station that loses one bike a day, and four from the tenth day on; and one that never changes.
    planted = [("planted", s, 1.0, 2.0, free, 1, 9, DAY + dt.timedelta(days=d, hours=h), "Ulm", (DAY + dt.timedelta(days=d)).date())
               for s in ("shift", "same") for d in range(20) for h, free in ((1, 9), (2, 5 if s == "shift" and d >= 10 else 8))]
    rows = given.unionByName(spark.createDataFrame(planted, schemas.NETWORK_READINGS))
    uses = collections.defaultdict(list)
    for r in ops.station_flow_estimate(rows.withColumn("city", F.col("network_id"))).collect():
        uses[r.city, r.station_id].append((r.date, r.bikes_taken))
    want = [(*k, *found) for k, v in uses.items() if (found := best_split(v, 7))]
    got = networks.usage_changes(rows).collect()
    ok, why = rows_match(map(tuple, got), want)
    assert ok, why
    (shift,) = [r for r in got if r.network_id == "planted"]
    assert (shift.station_id, shift.changed_on, shift.use_before, shift.use_after) == ("shift", dt.date(2024, 4, 18), 1.0, 4.0)


def check_moves(rows):
    """No station gives or takes too much, and no pair could move one more."""
    given, taken = collections.Counter(), collections.Counter()
    for r in rows:
        given[r[0]] += r[4]
        taken[r[1]] += r[4]
    for giver, taker, bikes, docks, moved in rows:
        assert moved >= 0 and given[giver] <= bikes and taken[taker] <= docks
        assert given[giver] + 1 > bikes or taken[taker] + 1 > docks


def test_moves_respect_both_sides(spark, small_dir):
    pairs = [(g, t, float((g * 7 + t * 3) % 10), 2.5 + g, 1.9 + t) for g in range(8) for t in range(9) if (g + t) % 3]
    moves = networks.share_out(spark.createDataFrame(pairs, "giver long, taker long, distance_m double, from_bikes double, to_docks double"))
    check_moves([(r.giver, r.taker, r.from_bikes, r.to_docks, r.bikes_to_move) for r in moves.collect()])
    plan = network_jobs.rebalancing_moves(spark, small_dir).collect()
    assert plan and len({r.target_at for r in plan}) == 1
    check_moves([((r.network_id, r.from_station_id), (r.network_id, r.to_station_id), r.from_bikes, r.to_docks, r.bikes_to_move)
                 for r in plan])


@pytest.mark.parametrize("job", [networks.usage_changes, networks.stations_empty_together, networks.rebalancing_moves])
def test_no_readings_give_no_rows(spark, job):
    assert job(spark.createDataFrame([], schemas.NETWORK_READINGS)).count() == 0
