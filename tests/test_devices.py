import datetime as dt
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from frostguard.operators import ranges
from frostguard.operators.incidents import failure_incidents
from frostguard.operators.recent import DAY, day_around

START = dt.datetime(2025, 6, 1)
at = lambda seconds: START + dt.timedelta(seconds=seconds)


def made_up_readings(draw, count, span, step):
    """Readings of a busy device and some quiet ones, many at equal times."""
    return [
        (draw.choice([1, 1, 1, 2, 3, 4]), i, draw.randrange(0, span, step), draw.random() < 0.6) for i in range(count)
    ]


@pytest.mark.parametrize("slice_seconds", [600, 3600, 10**9])
def test_incidents_match_a_loop_over_each_device(spark, slice_seconds):
    rows = made_up_readings(random.Random(1), 400, 20_000, 50)
    by_device = defaultdict(list)
    for device, rid, t, failed in rows:
        by_device[device].append((t, rid, failed))
    want = []
    for device, own in by_device.items():
        run = None
        for t, rid, failed in sorted(own):
            if failed and run:
                run[3], run[4] = at(t), run[4] + 1
            elif failed:
                run = [device, rid, at(t), at(t), 1, None]
                want.append(run)
            elif run:
                run[5], run = at(t), None
    readings = spark.createDataFrame([(d, i, at(t), f) for d, i, t, f in rows], "device_id long, reading_id long, timestamp timestamp, failed boolean")
    found = failure_incidents(readings, slice_seconds).collect()
    order = lambda r: r[1]
    assert sorted(map(list, found), key=order) == sorted(want, key=order)
    assert failure_incidents(readings.limit(0)).count() == 0


@pytest.mark.parametrize("slice_days", [1, 2, 30])
def test_day_around_matches_looking_at_all_readings(spark, slice_days):
    draw = random.Random(2)
    rows = [(d, t, draw.random(), int(f and draw.random() < 0.1)) for d, _, t, f in made_up_readings(draw, 500, 9 * DAY, DAY // 8)]
    rows += [(9, 0, 0.5, 0), (9, DAY, 1.5, 1), (9, 2 * DAY + 1, 0.25, 0)]
    epoch = int(START.replace(tzinfo=dt.timezone.utc).timestamp())
    by_device = defaultdict(list)
    for d, t, x, label in sorted(rows):
        by_device[d].append((t, x, label))
    want = {}
    for d, own in by_device.items():
        times = [r[0] for r in own]
        for t in set(times):
            before = own[bisect_left(times, t - DAY):bisect_right(times, t)]
            after = own[bisect_right(times, t):bisect_right(times, t + DAY)]
            want[d, t + epoch] = (sum(r[1] for r in before) / len(before), int(any(r[2] for r in after)))
    readings = spark.createDataFrame(
        [(d, at(t), x, label) for d, t, x, label in rows], "device_id long, timestamp timestamp, fridge_temperature_log double, label int"
    )
    found = {(r["device_id"], r["second"]): (r["mean_log_24h"], r["fails_next_day"]) for r in day_around(readings, slice_days * DAY).collect()}
    assert found.keys() == want.keys()
    assert all(found[k][1] == want[k][1] and abs(found[k][0] - want[k][0]) < 1e-12 for k in want)


def test_usual_ranges_stay_within_the_stated_rank_error(spark):
    draw = random.Random(3)
    days = [dt.date(2025, 3, 1) + dt.timedelta(days=i) for i in range(12)]
    rows = [(d, day, draw.gauss(4 + d, 1)) for day in days for d, n in ((1, 900), (2, 7)) for _ in range(n)]
    readings = spark.createDataFrame(rows, "device_id long, day date, fridge_temperature double")
    # Sketches are drawn at random, so the ranges are kept as the job keeps them.
    bounds = ranges.usual_ranges(ranges.daily_summaries(readings)).localCheckpoint()
    found = ranges.count_outliers(bounds, ranges.outliers(readings, bounds)).collect()
    assert len(found) == 24
    for r in found:
        history = [x for d, day, x in rows if d == r["device_id"] and day < r["day"]]
        own = [x for d, day, x in rows if d == r["device_id"] and day == r["day"]]
        assert r["readings"] == len(own)
        if len(history) < 20:
            assert r["q1"] is r["low"] is r["outliers"] is None
            continue
        for p, q in ((0.25, r["q1"]), (0.75, r["q3"])):
            assert sum(x < q for x in history) <= (p + 0.02) * len(history)
            assert sum(x <= q for x in history) >= (p - 0.02) * len(history)
        assert r["outliers"] == sum(x < r["low"] or x > r["high"] for x in own)


def test_watchlist_judges_each_fridge_by_its_last_day(spark, tiny):
    from frostguard.plans.devices import early_failure_warning, failure_watchlist

    listed = failure_watchlist(spark, tiny)
    assert listed.count() == listed.select("device_id").distinct().count() > 0
    assert listed.where((F.col("failure_probability") > 0.5) != (F.col("prediction") == 1.0)).count() == 0
    warned = early_failure_warning(spark, tiny)
    target = F.col("fails_next_day")
    share, right = warned.agg(F.avg(target), F.avg((target == F.col("prediction")).cast("int"))).first()
    assert right >= max(share, 1 - share) - 0.05
