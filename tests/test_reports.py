"""Cleaned readings, publication delays, weather effects and trends. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import math
import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from smogwatch.model import MEASURES, TABLE_SCHEMAS
from smogwatch.operators import cleaning, delays, readings, trends, weather

START = dt.datetime(2026, 3, 2, tzinfo=dt.UTC)
SECONDS = int(START.timestamp())


def topic(spark, values):
    """values: (minutes until arrival, payload)"""
    rows = [(None, value.encode(), "air_quality_data", 0, i, START + dt.timedelta(minutes=m), 0)
            for i, (m, value) in enumerate(values)]
    return spark.createDataFrame(rows, TABLE_SCHEMAS["air_messages"])


def message(city="Köln", timestamp=SECONDS, temperature=1.5, aqi=2, co=3.0, **more):
    return json.dumps({"city": city, "timestamp": timestamp, "temperature": temperature,
                       "air_quality": {"main": {"aqi": aqi}, "components": {"co": co}}, **more})


# --- cleaning -------------------------------------------------------------------------------

def test_clean_readings_repairs_and_keeps_the_earliest(spark):
    cities = spark.createDataFrame([("Köln", 50.9, 7.0), ("Bonn", 50.7, 7.1)], TABLE_SCHEMAS["cities"])
    values = [
        (9, message()),                                        # 0: as sent, but later than its copy 1
        (5, message(" KOLN ", SECONDS * 1000 + 999, " 1.5\n", "2", "3e0")),
        (5, message("Bonn", f" {SECONDS} ", "NaN", "2.5", "0x1")),
        (5, message("Atlantis", SECONDS + 1, "-7", 3, "01")),
        (5, message("", SECONDS + 2)),
        (5, message("Bonn", "1e3")), (5, message("Bonn", None)), (5, message(5)), (5, "{"), (5, "[]"),
        (5, message("Bonn", SECONDS + 3, "1", True, [1])),
        (5, message("Bonn", str(SECONDS * 1000))),
        (5, message("Bonn", SECONDS + 4, aqi="3000000000", note="7")),
    ]
    repaired = cleaning.repaired_records(topic(spark, values)).cache()
    found = {r.offset: tuple(r)[2:6] + (r.aqi, r.co, r.repaired)[0:] for r in cleaning.clean_readings(repaired, cities).collect()}
    assert found == {
        1: ("Köln", SECONDS, 1.5, 2, 2, 3.0, True),
        2: ("Bonn", SECONDS, None, None, None, None, True),
        3: ("Atlantis", SECONDS + 1, -7.0, 3, 3, None, True),
        4: ("", SECONDS + 2, 1.5, 2, 2, 3.0, False),
        10: ("Bonn", SECONDS + 3, 1.0, None, None, None, True),
        11: ("Bonn", SECONDS, 1.5, 2, 2, 3.0, True),
        12: ("Bonn", SECONDS + 4, 1.5, None, None, 3.0, False),
    }
    rejects = {r.offset: (r.reason, r.value) for r in cleaning.remaining_rejects(repaired).collect()}
    assert {k: v[0] for k, v in rejects.items()} == {
        5: "no_timestamp", 6: "no_timestamp", 7: "no_city", 8: "unparseable", 9: "unparseable"}
    assert rejects[9][1] == "[]"
    assert cleaning.clean_readings(repaired.where("false"), cities).count() == 0


# --- publication delays ---------------------------------------------------------------------

def plain_delays(rows, waits):
    """rows: (city, timestamp, received, measures)"""
    windows = {}
    for city, at, received, values in rows:
        for start in range(at // 3600 - 23, at // 3600 + 1):
            windows.setdefault((city, start * 3600), []).append((received, values))
    found = {}
    for wait in waits:
        for i, measure in enumerate(MEASURES):
            errors, missing, count = [], 0, 0
            for (_, start), held in windows.items():
                final = [v[i] for _, v in held if v[i] is not None]
                early = [v[i] for r, v in held if v[i] is not None and r < start + 86400 + wait * 3600]
                count += bool(final)
                missing += bool(final) and not early
                if early:
                    errors.append(abs(math.fsum(early) / len(early) - math.fsum(final) / len(final)))
            found[wait, measure] = (count, missing, *([round(math.fsum(errors) / len(errors), 9), round(max(errors), 9)]
                                                      if errors else [None, None]))
    return found


def test_delays_against_plain_python(spark):
    rng, rows = random.Random(2), []
    for i in range(250):
        at = SECONDS + rng.randrange(4 * 86400)
        late = rng.choice([1, 1, 3600, 30 * 3600, 60 * 3600, 400 * 3600, -7200]) + rng.choice([0, -at % 3600])
        values = [None if rng.random() < 0.2 else rng.uniform(-5, 5) for _ in MEASURES]
        values[3] = 0.1  # a constant: errors are exactly 0
        rows.append((rng.choice("AB"), at, at + late, [*values[:7], None]))
    frame = spark.createDataFrame(
        [(c, at, dt.datetime.fromtimestamp(r, dt.UTC), *v) for c, at, r, v in rows],
        "city string, timestamp long, received_at timestamp, " + ", ".join(f"{m} double" for m in MEASURES))
    for waits in (delays.WAIT_HOURS, (5,)):
        found = {(r.wait_hours, r.measure): tuple(r)[2:] for r in delays.publication_delay_report(frame, waits).collect()}
        expected = {k: v for k, v in plain_delays(rows, waits).items() if v[0]}
        assert {k: (*v[:2], *(None if x is None else round(x, 9) for x in v[2:])) for k, v in found.items() if v[0]} == expected
        assert set(found) == {(w, m) for w in waits for m in MEASURES}
        assert all(v[3] == 0 for (w, m), v in found.items() if m == MEASURES[3])


# --- weather --------------------------------------------------------------------------------

def response(poll, city, endpoint, body, status=200):
    return (poll, city, SECONDS, endpoint, status, json.dumps(body))


def weather_rows(rng, city, count, factors, co):
    rows = []
    for i in range(count):
        temp, humidity, pressure, wind = factors(rng)
        air = {"list": [{"main": {"aqi": 3}, "components": {"co": co(temp, humidity, pressure, wind), "no2": None}}]}
        rows += [response(i, city, "air", air),
                 response(i, city, "weather", {"main": {"temp": temp, "humidity": humidity, "pressure": pressure}, "wind": {"speed": wind}})]
    return rows


def test_weather_effects(spark):
    rng = random.Random(4)

    def free(r):
        return r.uniform(-9, 30), r.randint(20, 99), r.randint(990, 1030), r.uniform(0, 9)

    def bound(r):
        a, b, c, _ = free(r)
        return a, b, c, 0.3 * a - 0.1 * b

    rows = weather_rows(rng, "A", 60, free, lambda t, h, p, w: 7 + 2 * t - 0.5 * h + 0.25 * p - 3 * w)
    rows += weather_rows(rng, "B", 60, bound, lambda *f: sum(f)) + weather_rows(rng, "C", 4, free, lambda *f: sum(f))
    rows += [response(900, "A", "air", {"list": [{"components": {"co": 1e6}}]}),  # no humidity
             response(900, "A", "weather", {"main": {"temp": 1, "humidity": "50", "pressure": 1000}, "wind": {"speed": 1}}), rows[0]]
    noisy = weather_rows(rng, "D", 80, free, lambda t, h, p, w: t + rng.gauss(0, 5))
    found = {(r.city, r.measure): tuple(r)[2:] for r in weather.weather_impact(weather.polls_with_weather(
        spark.createDataFrame(rows + noisy, TABLE_SCHEMAS["poll_responses"]))).collect()}
    assert len(found) == 4 * 7
    assert found["A", "co"] == pytest.approx((60, 7, 2, -0.5, 0.25, -3, 1))
    assert found["A", "aqi"][:6] == pytest.approx((60, 3, 0, 0, 0, 0)) and found["A", "aqi"][6] is None
    assert found["A", "no2"] == (0,) + (None,) * 6
    assert found["B", "co"] == (60,) + (None,) * 6 and found["C", "co"] == (4,) + (None,) * 6
    bodies = [json.loads(r[5]) for r in noisy]
    table = np.array([[1, b["main"]["temp"], b["main"]["humidity"], b["main"]["pressure"], b["wind"]["speed"]] for b in bodies[1::2]])
    y = np.array([b["list"][0]["components"]["co"] for b in bodies[::2]])
    effects, residual = np.linalg.lstsq(table, y)[:2]
    assert found["D", "co"] == pytest.approx((80, *effects, 1 - residual[0] / ((y - y.mean()) ** 2).sum()), rel=1e-6)


# --- trends ---------------------------------------------------------------------------------

def test_trends_against_plain_python(spark):
    rng, rows = random.Random(6), []
    days = sorted(rng.sample(range(400), 60))
    for d in days:
        values = [0.1 * d + rng.gauss(0, 3), rng.randint(1, 3), 0.1 * 3 if d % 2 else 0.3, None, -2.0 * d, 5.0 if d == days[0] else None]
        rows.append(("A", START.date() + dt.timedelta(days=d), *map(lambda v: None if v is None else float(v), values), 1.0, 1.0))
    schema = "city string, day date, " + ", ".join(f"{m}_mean double" for m in MEASURES)
    found = {r.measure: tuple(r)[2:] for r in trends.pollution_trends(spark.createDataFrame(rows, schema)).collect()}
    assert len(found) == 8
    for i in (0, 1, 4):
        values = [r[i + 2] for r in rows]
        pairs = [(values[b] - values[a], days[b] - days[a]) for a in range(60) for b in range(a + 1, 60)]
        rising, falling = sum(v > 0 for v, _ in pairs), sum(v < 0 for v, _ in pairs)
        counts = [values.count(v) for v in set(values)]
        variance = (60 * 59 * 125 - sum(t * (t - 1) * (2 * t + 5) for t in counts)) / 18
        z = (abs(rising - falling) - 1) / variance ** 0.5
        assert found[MEASURES[i]] == pytest.approx((60, statistics.median(v / d for v, d in pairs), rising, falling,
                                                    2 * (1 - statistics.NormalDist().cdf(z))), abs=1e-12)
    assert found[MEASURES[2]] == (60, 0.0, 0, 0, None)  # differs by rounding alone
    assert found[MEASURES[3]] == (0, None, 0, 0, None) and found[MEASURES[5]] == (1, None, 0, 0, None)


@pytest.mark.parametrize("at_once", [1, 50, 10**6])
def test_slopes_are_selected_exactly(at_once):
    rng = np.random.default_rng(1)
    day = np.sort(rng.choice(500, 40, replace=False)).astype(float)
    for value in (rng.normal(size=40), rng.integers(0, 2, 40).astype(float), np.zeros(40), np.r_[np.zeros(39), 1e-300]):
        ordered = np.sort(np.concatenate(list(trends.slopes(day, value))))
        for rank in (0, 1, 389, 390, 779):
            assert trends.slope_at(day, value, rank, at_once) == ordered[rank]
