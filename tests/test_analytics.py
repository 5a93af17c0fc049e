"""Analytics checked against brute-force pandas versions on the odd tables."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from smogwatch.model import MEASURES, POLLUTANTS
from smogwatch.operators import analytics
from smogwatch.operators.ordering import ordered_index
from smogwatch.operators.readings import decoded_readings, flatten_readings
from smogwatch.sources.tables import read_messages


@pytest.fixture(scope="module")
def odd_readings(spark, odd_dir):
    return decoded_readings(read_messages(spark, odd_dir)).cache()


@pytest.fixture(scope="module")
def odd_pdf(odd_readings):
    pdf = odd_readings.drop("received_at").toPandas()
    pdf["received_us"] = odd_readings.selectExpr("unix_micros(received_at) AS r").toPandas()["r"]
    return pdf


def test_ordered_index_matches_row_number(spark):
    # Made-up skewed groups: one key holds most rows.
    rows = [("hot" if i % 5 else f"k{i % 7}", i // 3, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, t long, id long")
    got = ordered_index(df, [df.t.asc(), df.id.asc()], ["g"], name="n", partitions=7).toPandas()
    exp = pd.DataFrame(rows, columns=["g", "t", "id"]).sort_values(["g", "t", "id"])
    exp["n"] = exp.groupby("g").cumcount() + 1
    merged = got.merge(exp, on=["g", "t", "id"], suffixes=("", "_e"))
    assert len(merged) == 3000 and (merged["n"] == merged["n_e"]).all()


def test_aqi_episodes_brute_force(odd_readings, odd_pdf):
    got = analytics.aqi_episodes(odd_readings).toPandas()
    df = odd_pdf[odd_pdf.aqi.notna()].sort_values(
        ["city", "timestamp", "received_us", "partition", "offset"])
    exp = []
    for city, g in df.groupby("city", sort=False):
        n, run = 0, []
        for ts, aqi in zip(g.timestamp, g.aqi):
            if aqi >= 4:
                run.append((ts, aqi))
            elif run:
                n += 1
                exp.append((city, n, run[0][0], run[-1][0], len(run), max(a for _, a in run)))
                run = []
        if run:
            n += 1
            exp.append((city, n, run[0][0], run[-1][0], len(run), max(a for _, a in run)))
    got_rows = sorted(tuple(int(x) if not isinstance(x, str) else x for x in r)
                      for r in got.itertuples(index=False))
    assert got_rows == sorted(tuple(int(x) if not isinstance(x, str) else x for x in r)
                              for r in exp)


def test_trailing_24h_brute_force(odd_readings, odd_pdf):
    got = analytics.trailing_24h_means(odd_readings.select(
        "partition", "offset", "city", "timestamp", *MEASURES)).toPandas()
    got = got.set_index(["partition", "offset"]).sort_index()
    for city, g in odd_pdf.groupby("city"):
        g = g.sort_values("timestamp")
        ts = g.timestamp.to_numpy()
        for idx in range(0, len(g), max(1, len(g) // 15)):
            t = ts[idx]
            win = g[(g.timestamp > t - 86400) & (g.timestamp <= t)]
            row = got.loc[(g.partition.iloc[idx], g.offset.iloc[idx])]
            assert row.trailing_readings == len(win)
            for m in MEASURES:
                v = win[m].dropna()
                e = v.mean() if len(v) else None
                a = row[f"trailing_{m}"]
                if e is None:
                    assert a is None or (isinstance(a, float) and math.isnan(a))
                else:
                    assert a == pytest.approx(e, rel=1e-9, abs=1e-9), (city, t, m)


def test_hourly_series_filled_brute_force(odd_readings, odd_pdf):
    got = analytics.hourly_series_filled(odd_readings).selectExpr(
        "city", "unix_seconds(hour_start) AS h", "temperature", "filled").toPandas()
    obs = odd_pdf[odd_pdf.temperature.notna()].copy()
    obs["h"] = obs.timestamp - obs.timestamp % 3600
    means = obs.groupby(["city", "h"]).temperature.mean().reset_index()
    exp = []
    for city, g in means.groupby("city"):
        g = g.sort_values("h")
        hs, vs = g.h.to_numpy(), g.temperature.to_numpy()
        for i in range(len(hs)):
            exp.append((city, int(hs[i]), vs[i], False))
            if i + 1 < len(hs) and 1 < (hs[i + 1] - hs[i]) / 3600 <= 48:
                for k in range(1, int((hs[i + 1] - hs[i]) // 3600)):
                    h = hs[i] + k * 3600
                    exp.append((city, int(h), vs[i] + (vs[i + 1] - vs[i]) * (h - hs[i])
                                / (hs[i + 1] - hs[i]), True))
    assert len(got) == len(exp)
    e = pd.DataFrame(exp, columns=["city", "h", "temperature", "filled"])
    m = got.merge(e, on=["city", "h"], suffixes=("", "_e"))
    assert len(m) == len(e)
    assert np.allclose(m.temperature, m.temperature_e, rtol=1e-9, atol=1e-9)
    assert (m.filled == m.filled_e).all()


def test_percentiles_within_allowed_rank_error(odd_readings, odd_pdf):
    got = analytics.approx_pollutant_percentiles(odd_readings).toPandas()
    for r in got.itertuples(index=False):
        vals = np.sort(odd_pdf.loc[odd_pdf.city == r.city, r.pollutant].dropna().to_numpy())
        n = len(vals)
        assert r.values == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = np.nonzero(vals == v)[0] + 1
            target = math.ceil(q * n)
            assert len(ranks) and np.min(np.abs(ranks - target)) <= math.ceil(0.01 * n)


def test_sample_is_deterministic_and_near_fraction(spark, odd_dir):
    r = flatten_readings(read_messages(spark, odd_dir))
    a = analytics.sampled_readings(r, 0.01, 7).toPandas()
    b = analytics.sampled_readings(r.repartition(5), 0.01, 7).toPandas()
    key = ["partition", "offset"]
    assert a.sort_values(key)[key].values.tolist() == b.sort_values(key)[key].values.tolist()
    n = r.count()
    assert abs(len(a) - 0.01 * n) <= 5 * math.sqrt(0.01 * n) + 1
    assert not a.duplicated(key).any()


def test_correlation_matrix_brute_force(odd_readings, odd_pdf):
    got = analytics.correlation_matrix(odd_readings).toPandas()
    assert len(got) == 28 * odd_pdf.city.nunique()
    for r in got.sample(60, random_state=1).itertuples(index=False):
        g = odd_pdf[odd_pdf.city == r.city][[r.x, r.y]].dropna().astype(float)
        assert r.n == len(g)
        if len(g) < 2 or g[r.x].nunique() < 2 or g[r.y].nunique() < 2:
            assert r.r is None or math.isnan(r.r)
        else:
            assert r.r == pytest.approx(g[r.x].corr(g[r.y]), rel=1e-6, abs=1e-9)


def test_pollutant_list_is_complete():
    assert POLLUTANTS == ("co", "no2", "o3", "so2", "pm2_5", "pm10")
