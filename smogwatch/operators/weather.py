"""How weather goes with air quality: a linear fit per city and measure on four factors at once.

Spark gathers means and covariances in one aggregation, whose partial results merge without losing
digits to the size of the values. What remains for each fit is a system of four equations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smogwatch.functions.columns import finite_or_null
from smogwatch.model import MEASURES
from smogwatch.operators.polls import BODY, accepted_polls, classify_polls

FACTORS = ("temperature", "humidity", "pressure", "wind")
FITTED = tuple(m for m in MEASURES if m != "temperature")
#: The bodies that readings are taken from, with the other weather values.
FULL_BODY = T.StructType([
    BODY["list"],
    T.StructField("main", T.StructType([T.StructField(c, T.DoubleType()) for c in ("temp", "humidity", "pressure")])),
    T.StructField("wind", T.StructType([T.StructField("speed", T.DoubleType())])),
])
#: Factors count as dependent if a mix of them, each scaled to variance 1, has less variance than this.
LEAST_VARIANCE = 1e-10
EFFECTS = T.StructType([
    T.StructField("city", T.StringType()), T.StructField("measure", T.StringType()), T.StructField("n", T.LongType()),
    *[T.StructField(c, T.DoubleType()) for c in ("intercept", *(f"{f}_effect" for f in FACTORS), "r2")]])


def polls_with_weather(responses: DataFrame) -> DataFrame:
    """Accepted polls with humidity, pressure and wind beside their measures."""
    main, wind = F.col("_body")["main"], F.col("_body")["wind"]
    factors = {"humidity": main["humidity"], "pressure": main["pressure"], "wind": wind["speed"]}
    of_weather = {name: F.when(F.col("endpoint") == "weather", finite_or_null(c)) for name, c in factors.items()}
    return accepted_polls(classify_polls(responses, FULL_BODY, of_weather), *factors)


def solve(moments: pd.Series) -> tuple[float | None, ...]:
    """Intercept, effects and explained share from the moments of one city and measure."""
    nothing = (None,) * (len(FACTORS) + 2)
    if moments["n"] <= len(FACTORS):
        return nothing
    variance = np.array([moments[f"cov_{f}_{f}"] for f in FACTORS])
    if not (variance > 0).all():
        return nothing
    scale = np.sqrt(variance)
    related = np.array([[moments[f"cov_{min(a, b)}_{max(a, b)}"] for a in FACTORS] for b in FACTORS])
    related = related / np.outer(scale, scale)
    if np.linalg.eigvalsh(related)[0] < LEAST_VARIANCE:
        return nothing
    with_measure = np.array([moments[f"cov_{f}_value"] for f in FACTORS])
    effects = np.linalg.solve(related, with_measure / scale) / scale
    intercept = moments["mean_value"] - effects @ [moments[f"mean_{f}"] for f in FACTORS]
    spread = moments["cov_value_value"]
    explained = min(max(effects @ with_measure / spread, 0.0), 1.0) if spread > 0 else None
    return (intercept, *effects, explained)


def weather_impact(polls: DataFrame) -> DataFrame:
    """Per city and measure: the least-squares effect of each factor with the others held equal.

    Polls count where the measure and all factors are there. Without a unique fit all but n are NULL;
    r2 is NULL too if the measure takes one value only.
    """
    stacked = polls.select("city", *FACTORS, F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in FITTED])))
    complete = F.lit(True)
    for c in (*FACTORS, "value"):
        complete &= F.col(c).isNotNull()
    whole = stacked.select("city", "measure", *[F.when(complete, F.col(c)).alias(c) for c in (*FACTORS, "value")])
    pairs = [(a, b) for a in FACTORS for b in FACTORS if a <= b] + [(a, "value") for a in (*FACTORS, "value")]
    moments = whole.groupBy("city", "measure").agg(
        F.count("value").alias("n"), *[F.avg(c).alias(f"mean_{c}") for c in (*FACTORS, "value")],
        *[F.covar_pop(a, b).alias(f"cov_{a}_{b}") for a, b in pairs])

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(row["city"], row["measure"], row["n"], *solve(row)) for _, row in batch.iterrows()]
            yield pd.DataFrame(found, columns=EFFECTS.fieldNames())

    return moments.mapInPandas(fit, EFFECTS)
