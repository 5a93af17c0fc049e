"""Groups of cities with similar days: k-means over daily profiles, with stated starts and ties.

Profiles are one row per city, summed from the readings in one aggregation. Each round reads the
stored profiles, compares them with the centres, which are k short rows, and averages each group
anew; only the centres pass through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogwatch.functions.columns import ROUNDING
from smogwatch.model import DAY, MEASURES

QUARTERS = 4


def daily_profiles(readings: DataFrame) -> DataFrame:
    """Per city: its number of readings and the mean of each measure in each quarter of the UTC day.

    The features are an array, or NULL if the city lacks one of them."""
    quarter = F.floor(F.pmod("timestamp", F.lit(DAY)) / (DAY // QUARTERS))
    means = [F.avg(F.when(quarter == q, F.col(m))) for q in range(QUARTERS) for m in MEASURES]
    profiles = readings.groupBy("city").agg(F.count(F.lit(1)).alias("readings"), F.array(*means).alias("features"))
    return profiles.withColumn("features", F.when(~F.exists("features", F.isnull), F.col("features")))


def squared_distance(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda total, x: total + x)


def each_feature(aggregate, count: int) -> Column:
    return F.array(*[aggregate(F.get("features", F.lit(i))) for i in range(count)])


def standardised(profiles: DataFrame) -> DataFrame:
    """Features with mean 0 and population standard deviation 1; constant ones become 0."""
    count = QUARTERS * len(MEASURES)
    means, deviations = profiles.select(each_feature(F.avg, count), each_feature(F.stddev_pop, count)).first()
    return profiles.withColumn("features", F.array(*[
        (F.get("features", F.lit(i)) - mean) / deviation if deviation and deviation > ROUNDING * abs(mean) else F.lit(0.0)
        for i, (mean, deviation) in enumerate(zip(means, deviations))]))


def nearest_centre(centres: list[list[float]]) -> Column:
    """The nearest centre's distance and number; the lowest number wins a tie."""
    return F.array_min(F.array(*[
        F.struct(F.sqrt(squared_distance(F.col("features"), F.array(*map(F.lit, centre)))).alias("distance"),
                 F.lit(number).alias("cluster")) for number, centre in enumerate(centres)]))


def profile_clusters(profiles: DataFrame, k: int = 4) -> DataFrame:
    """Cluster of every city and the distance to its centre, from stored `daily_profiles`.

    Centres start at the cities with most readings, ties by code point. Cities join their nearest
    centre and centres move to the mean of their cities until no city changes its centre; one
    without cities stays. Cities without a whole profile take no part and have NULL."""
    whole = standardised(profiles.where("features IS NOT NULL"))
    centres = [row.features for row in whole.orderBy(F.desc("readings"), "city").limit(k).collect()]
    if not centres:
        return profiles.select("city", "readings", F.lit(None).cast("int").alias("cluster"),
                               F.lit(None).cast("double").alias("distance"))
    count, before = QUARTERS * len(MEASURES), None
    while True:
        joined = whole.withColumn("_nearest", nearest_centre(centres))
        if before is not None:
            earlier = nearest_centre(before)["cluster"]
            if joined.where(F.col("_nearest.cluster") != earlier).isEmpty():
                break
        before = centres
        means = {row.cluster: row.centre for row in joined.groupBy("_nearest.cluster").agg(
            each_feature(F.avg, count).alias("centre")).collect()}
        centres = [means.get(number, centre) for number, centre in enumerate(centres)]
    return profiles.select("city", "readings").join(
        joined.select(F.col("city").alias("_city"), "_nearest"), F.col("city").eqNullSafe(F.col("_city")), "left").select(
        "city", "readings", F.col("_nearest.cluster").alias("cluster"), F.col("_nearest.distance").alias("distance"))
