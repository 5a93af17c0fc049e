"""Long-term trends of daily means: Sen's slope and the Mann-Kendall test.

Both compare every pair of a city's days. A city has one row a day however many readings it has, and
pairs are looked at one distance at a time, so a task holds little more than the days themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smogwatch.functions.columns import ROUNDING
from smogwatch.model import MEASURES

#: So many slopes are sorted at once; with more, the range that holds the median is halved first.
SORTED_SLOPES = 4_000_000
TRENDS = T.StructType([
    T.StructField("city", T.StringType()), T.StructField("measure", T.StringType()), T.StructField("days", T.LongType()),
    T.StructField("slope_per_day", T.DoubleType()), T.StructField("rising", T.LongType()),
    T.StructField("falling", T.LongType()), T.StructField("p_value", T.DoubleType())])


def without_rounding(values: np.ndarray) -> np.ndarray:
    """The same values, with those that differ by rounding alone made equal."""
    order = np.argsort(values, kind="stable")
    ranked = values[order]
    apart = np.diff(ranked, prepend=-np.inf) > ROUNDING * np.abs(values).max()
    equal = np.empty_like(values)
    equal[order] = ranked[apart][np.cumsum(apart) - 1]
    return equal


def slopes(day: np.ndarray, value: np.ndarray) -> Iterator[np.ndarray]:
    """Change per day between all pairs of days, in parts; days ascend."""
    for i in range(1, len(day)):
        yield (value[i:] - value[:-i]) / (day[i:] - day[:-i])


def slope_at(day: np.ndarray, value: np.ndarray, rank: int, at_once: int = SORTED_SLOPES) -> float:
    """The slope at a place, counted from 0, in the order of all slopes."""
    least = min(part.min() for part in slopes(day, value))
    most = max(part.max() for part in slopes(day, value))
    below, inside = 0, len(day) * (len(day) - 1) // 2
    while inside > at_once and least < most:
        middle = least + (most - least) / 2
        middle = middle if middle < most else least
        lower, count, upper = least, 0, most
        for part in slopes(day, value):
            low, high = part[(part >= least) & (part <= middle)], part[(part > middle) & (part <= most)]
            count += len(low)
            lower, upper = low.max(initial=lower), high.min(initial=upper)
        if rank < below + count:
            most, inside = lower, count
        else:
            least, below, inside = upper, below + count, inside - count
    if least == most:
        return float(least)
    kept = np.concatenate([part[(part >= least) & (part <= most)] for part in slopes(day, value)])
    return float(np.partition(kept, rank - below)[rank - below])


def trend(day: np.ndarray, value: np.ndarray) -> tuple[float | None, int, int, float | None]:
    """Slope, rising and falling pairs, and p-value of one series in order of days."""
    n = len(day)
    if n < 2:
        return None, 0, 0, None
    value = without_rounding(value)
    rising = falling = 0
    for part in slopes(day, value):
        rising, falling = rising + int((part > 0).sum()), falling + int((part < 0).sum())
    pairs = n * (n - 1) // 2
    slope = (slope_at(day, value, (pairs - 1) // 2) + slope_at(day, value, pairs // 2)) / 2
    ties = np.unique(value, return_counts=True)[1].tolist()
    variance = (n * (n - 1) * (2 * n + 5) - sum(t * (t - 1) * (2 * t + 5) for t in ties)) / 18
    if not variance:
        return slope, rising, falling, None
    score = max(abs(rising - falling) - 1, 0) / math.sqrt(variance)
    return slope, rising, falling, math.erfc(score / math.sqrt(2))


def pollution_trends(history: DataFrame) -> DataFrame:
    """Per city and measure: Sen's slope of the daily means and the significance of their trend.

    history: city, day and <measure>_mean. Days without a mean are left out, not filled.
    """
    series = history.select("city", F.unix_date("day").alias("day"), F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"{m}_mean").alias("value")) for m in MEASURES])))

    def fit(key: tuple[str, str], rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.dropna(subset=["value"]).sort_values("day")
        found = trend(rows["day"].to_numpy(np.float64), rows["value"].to_numpy(np.float64))
        return pd.DataFrame([(*key, len(rows), *found)], columns=TRENDS.fieldNames())

    return series.groupBy("city", "measure").applyInPandas(fit, TRENDS)
