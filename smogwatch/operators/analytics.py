"""Exploratory analytics over readings: hourly peaks, rankings, bands, correlations,
regressions, episodes, anomalies, quantiles, samples, profiles and rolling means.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smogwatch.functions.columns import epoch_to_timestamp, floor_to, safe_corr
from smogwatch.model import HIGH_AQI, MEASURES, POLLUTANTS, READING_COLUMNS
from smogwatch.operators.ordering import ordered_index, with_next
from smogwatch.sources.storage import shared_root

HOUR = 3600
DAY = 86400


def _stack(cols: list[tuple[str, dict[str, Column]]], label: str) -> Column:
    """inline() over an array of structs: one output row per entry."""
    return F.inline(F.array(*[
        F.struct(F.lit(name).alias(label), *[c.alias(k) for k, c in fields.items()])
        for name, fields in cols]))


def hour_of_day(seconds: str | Column) -> Column:
    s = F.col(seconds) if isinstance(seconds, str) else seconds
    return (F.pmod(s, F.lit(DAY)) / F.lit(HOUR)).cast("int")


def peak_pollution_hours(readings: DataFrame) -> DataFrame:
    """Per city and pollutant: the UTC hour of day with the highest mean, earliest on ties.

    Means are compared at 1e-9, as in `city_pollutant_ranking`."""
    hourly = readings.groupBy("city", hour_of_day("timestamp").alias("hour")).agg(
        *[F.avg(p).alias(f"mean_{p}") for p in POLLUTANTS],
        *[F.count(p).alias(f"n_{p}") for p in POLLUTANTS])
    long = hourly.select("city", "hour", _stack(
        [(p, {"mean": F.col(f"mean_{p}"), "n": F.col(f"n_{p}")}) for p in POLLUTANTS],
        "pollutant")).where(F.col("mean").isNotNull())
    best = long.groupBy("city", "pollutant").agg(
        F.max(F.struct(F.round("mean", 9).alias("level"), (-F.col("hour")).alias("neg_hour"), "mean", "n")).alias("_best"))
    return best.select("city", "pollutant", (-F.col("_best.neg_hour")).alias("peak_hour"),
                       F.col("_best.mean").alias("peak_mean"),
                       F.col("_best.n").alias("values"))


def city_pollutant_ranking(readings: DataFrame) -> DataFrame:
    """Per pollutant, cities ranked by mean level, highest first; equal means share a rank.

    The rank window runs over the per-city means, one row per city and pollutant.
    """
    means = readings.groupBy("city").agg(*[F.avg(p).alias(p) for p in POLLUTANTS])
    long = means.select("city", _stack([(p, {"mean_value": F.col(p)}) for p in POLLUTANTS],
                                       "pollutant")).where(F.col("mean_value").isNotNull())
    # Means are compared at 1e-9, so values equal but for the last bit of a floating-point
    # sum share a rank.
    rank = F.rank().over(Window.partitionBy("pollutant").orderBy(
        F.round(F.col("mean_value"), 9).desc()))
    return long.select("pollutant", "city", "mean_value", rank.cast("int").alias("rank"))


def temperature_band_means(readings: DataFrame, band: int = 5) -> DataFrame:
    """Means of AQI and pollutants per city and temperature band [band_low, band_low + 5)."""
    band_low = (F.floor(F.col("temperature") / F.lit(band)) * F.lit(band)).cast("int")
    return (readings.where(F.col("temperature").isNotNull())
            .groupBy("city", band_low.alias("band_low"))
            .agg(F.count(F.lit(1)).alias("readings"), F.avg("aqi").alias("aqi_mean"),
                 *[F.avg(p).alias(f"{p}_mean") for p in POLLUTANTS]))


def correlation_matrix(readings: DataFrame) -> DataFrame:
    """Per city, Pearson r and pair count for each of the 28 pairs of distinct measures.

    Each reading yields its 28 (x, y) value pairs; one aggregation keyed by (city, x, y) then
    computes every correlation. Map-side partial aggregation folds the pairs of a task into
    one row per key before the shuffle.
    """
    pairs = list(combinations(MEASURES, 2))
    long = readings.select("city", F.inline(F.array(*[
        F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"),
                 F.col(x).cast("double").alias("xv"), F.col(y).cast("double").alias("yv"))
        for x, y in pairs])))
    return long.groupBy("city", "x", "y").agg(
        F.regr_count(F.col("yv"), F.col("xv")).alias("n"),
        safe_corr(F.col("yv"), F.col("xv")).alias("r"))


def temp_aqi_regression(readings: DataFrame) -> DataFrame:
    """Per city, least-squares line aqi = intercept + slope * temperature, and r squared."""
    y, x = F.col("aqi").cast("double"), F.col("temperature")
    both = y.isNotNull() & x.isNotNull()
    agg = readings.groupBy("city").agg(
        F.regr_count(y, x).alias("n"), F.regr_sxy(y, x).alias("_sxy"),
        F.regr_sxx(y, x).alias("_sxx"), F.regr_avgx(y, x).alias("_ax"),
        F.regr_avgy(y, x).alias("_ay"), safe_corr(y, x).alias("_r"),
        (F.min(F.when(both, x)) < F.max(F.when(both, x))).alias("_x_varies"))
    slope = F.when(F.col("_x_varies"), F.try_divide(F.col("_sxy"), F.col("_sxx")))
    return agg.select(
        "city", "n", slope.alias("slope"),
        (F.col("_ay") - slope * F.col("_ax")).alias("intercept"),
        (F.col("_r") * F.col("_r")).alias("r2"))


def aqi_episodes(readings: DataFrame, limit: int = HIGH_AQI) -> DataFrame:
    """Per city, maximal runs of consecutive readings with AQI at or above `limit`.

    Readings with an AQI are ordered per city by time, broker time, partition and offset.
    Gaps and islands: a high reading's position among all readings minus its position among
    high readings is constant along a run. Both positions come from `ordered_index`, so no
    city is gathered into one task. `readings` must carry received_at.
    """
    order = [F.col("timestamp"), F.col("received_at"), F.col("partition"), F.col("offset")]
    rated = readings.where(F.col("aqi").isNotNull()).select(
        "city", "timestamp", "received_at", "partition", "offset", "aqi")
    all_pos = ordered_index(rated, order, ["city"], name="_all")
    highs = all_pos.where(F.col("aqi") >= F.lit(limit))
    high_pos = ordered_index(highs, order, ["city"], name="_high")
    runs = (high_pos.groupBy("city", (F.col("_all") - F.col("_high")).alias("_run"))
            .agg(F.min(F.struct(*order)).alias("_start"), F.max(F.struct(*order)).alias("_end"),
                 F.count(F.lit(1)).alias("readings"), F.max("aqi").alias("max_aqi")))
    numbered = ordered_index(
        runs, [F.col("_start.timestamp"), F.col("_start.received_at"),
               F.col("_start.partition"), F.col("_start.offset")],
        ["city"], name="episode")
    return numbered.select(
        "city", F.col("episode").cast("int").alias("episode"),
        F.col("_start.timestamp").alias("start_timestamp"),
        F.col("_end.timestamp").alias("end_timestamp"), "readings", "max_aqi")


def reading_anomalies(readings: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Readings whose value lies at least `threshold` sample deviations from its city's mean.

    A city's means and deviations are one row, joined to each reading before it is unpivoted. These
    few rows go to every task; the readings stay where they are.
    """
    moments = readings.groupBy("city").agg(
        *[F.avg(m).alias(f"_mean_{m}") for m in MEASURES],
        *[F.when(F.count(m) >= 2, F.stddev_samp(m)).alias(f"_sd_{m}") for m in MEASURES])
    scored = readings.join(F.broadcast(moments), "city").select(
        "partition", "offset", "city", "timestamp", _stack([(m, {
            "value": F.col(m).cast("double"),
            "z": F.when(F.col(f"_sd_{m}") > 0, (F.col(m) - F.col(f"_mean_{m}")) / F.col(f"_sd_{m}")),
        }) for m in MEASURES], "measure"))
    return scored.where(F.abs(F.col("z")) >= F.lit(threshold))


def lagged_temperature_correlations(hourly: DataFrame, most_hours: int = 24) -> DataFrame:
    """Per city, measure and lag: Pearson r of an hour's mean temperature with the measure's mean
    `lag_hours` later, over the hours where both exist, and their number.

    hourly: the rows of `hourly_city_means`. Every lag has a row, without pairs too. Means are
    compared at 1e-9, so a measure that varies by rounding alone counts as constant.
    """
    start = F.unix_seconds("hour_start")
    lags = F.explode(F.sequence(F.lit(0), F.lit(most_hours))).alias("lag_hours")
    warmth = hourly.where(F.col("avg_temperature").isNotNull()).select(
        "city", start.alias("_from"), F.round("avg_temperature", 9).alias("_warmth"), lags)
    later = hourly.select("city", start.alias("_at"), _stack(
        [(m, {"_value": F.round(F.col(f"avg_{m}"), 9)}) for m in MEASURES if m != "temperature"], "measure"))
    pairs = warmth.withColumn("_at", F.col("_from") + F.col("lag_hours") * F.lit(HOUR)).join(
        later, ["city", "_at"]).select("city", "measure", "lag_hours", "_warmth", "_value")
    nothing = F.lit(None).cast("double")
    every = later.select("city", "measure").distinct().select(
        "city", "measure", lags, nothing.alias("_warmth"), nothing.alias("_value"))
    return pairs.unionByName(every).groupBy("city", "measure", "lag_hours").agg(
        F.regr_count("_value", "_warmth").alias("n"), safe_corr("_value", "_warmth").alias("r"))


def approx_pollutant_percentiles(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of each pollutant per city.

    Spark's mergeable quantile sketch returns values from the data with rank error at most
    n / accuracy; all six pollutants are sketched in one aggregation, then unpivoted.
    """
    qs = [0.5, 0.9, 0.99]
    agg = readings.groupBy("city").agg(
        *[F.count(p).alias(f"n_{p}") for p in POLLUTANTS],
        *[F.percentile_approx(p, qs, accuracy).alias(f"q_{p}") for p in POLLUTANTS])
    stacked = _stack([(p, {"values": F.col(f"n_{p}"), "p50": F.col(f"q_{p}")[0],
                           "p90": F.col(f"q_{p}")[1], "p99": F.col(f"q_{p}")[2]})
                      for p in POLLUTANTS], "pollutant")
    return agg.select("city", stacked).where(F.col("values") > 0)


def sampled_readings(readings: DataFrame, fraction: float = 0.01, seed: int = 42
                     ) -> DataFrame:
    """Keep each reading independently with probability `fraction`.

    The draw is a seeded hash of the record key, so the same seed and input give the same
    sample however the input is split into tasks or retried.
    """
    scale = 1 << 53
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("partition"), F.col("offset")),
               F.lit(scale)) / F.lit(float(scale))
    return readings.where(u < F.lit(fraction)).select(*READING_COLUMNS)


def hourly_series_filled(readings: DataFrame, max_gap_hours: int = 48) -> DataFrame:
    """Hourly mean temperature per city, with gaps of at most `max_gap_hours` between observed
    hours filled by linear interpolation (filled = true)."""
    observed = (readings.where(F.col("temperature").isNotNull())
                .groupBy("city", floor_to("timestamp", HOUR).alias("h"))
                .agg(F.avg("temperature").alias("temperature")))
    paired = with_next(observed, [F.col("h")], ["city"], ["h", "temperature"])
    span = (F.col("next_h") - F.col("h")) / F.lit(HOUR)
    inner = (paired.where(F.col("next_h").isNotNull() & (span > 1)
                          & (span <= F.lit(max_gap_hours)))
             .select("city", "h", "temperature", "next_h", "next_temperature",
                     F.explode(F.sequence(F.lit(1), (span - 1).cast("int"))).alias("_i")))
    filled = inner.select(
        "city", (F.col("h") + F.col("_i") * F.lit(HOUR)).alias("h"),
        (F.col("temperature") + (F.col("next_temperature") - F.col("temperature"))
         * F.col("_i") * F.lit(HOUR) / (F.col("next_h") - F.col("h"))).alias("temperature"),
        F.lit(True).alias("filled"))
    base = observed.select("city", "h", "temperature", F.lit(False).alias("filled"))
    return base.unionByName(filled).select(
        "city", epoch_to_timestamp("h").alias("hour_start"), "temperature", "filled")


def trailing_24h_means(readings: DataFrame) -> DataFrame:
    """For every reading at second t, the mean of each measure over its city's readings with
    time in (t - 86400, t], and the size of that set.

    The trailing day splits into three exact parts: the reading's own hour up to t, the 23 whole
    hours before it (summed from hourly panes fanned out 23 times), and the part of the hour one
    day earlier that lies after t - 86400. That last part is found by copying each reading one
    day forward into the hour it then falls in and summing the copies later than t. Ordered
    work therefore never spans more than one (city, hour) bucket.
    """
    value_cols = ["_one", *MEASURES]
    base = readings.select("partition", "offset", "city", "timestamp",
                           F.lit(1).alias("_one"), *MEASURES)

    # 23 whole hours before each hour: fan hourly pane sums out to the next 23 hours.
    panes = base.groupBy("city", floor_to("timestamp", HOUR).alias("_h")).agg(
        *[F.sum(F.col(m).cast("double")).alias(f"s_{m}") for m in value_cols],
        *[F.count(m).alias(f"c_{m}") for m in value_cols])
    fanned = panes.select("*", F.explode(F.sequence(F.lit(1), F.lit(23))).alias("_k"))
    prior = (fanned.groupBy("city", F.try_add("_h", F.col("_k") * F.lit(HOUR)).alias("_h"))
             .agg(*[F.sum(f"s_{m}").alias(f"ps_{m}") for m in value_cols],
                  *[F.sum(f"c_{m}").alias(f"pc_{m}") for m in value_cols]))

    # Readings at their own time, and copies one day forward, bucketed by (city, hour).
    own = base.select("partition", "offset", "city", "timestamp",
                      F.col("timestamp").alias("_t"), F.lit(0).alias("_kind"), *value_cols)
    copies = base.select(F.lit(None).cast("int").alias("partition"),
                         F.lit(None).cast("bigint").alias("offset"), "city",
                         F.lit(None).cast("bigint").alias("timestamp"),
                         F.try_add("timestamp", F.lit(DAY)).alias("_t"), F.lit(1).alias("_kind"),
                         *value_cols)
    both = own.unionByName(copies).withColumn("_h", floor_to("_t", HOUR)).withColumn(
        "_s", F.col("_t") - F.col("_h"))
    w = Window.partitionBy("city", "_h").orderBy("_s")
    upto = w.rangeBetween(Window.unboundedPreceding, 0)
    # Later copies come first in falling order, so their sum grows by a row at a time.
    after = Window.partitionBy("city", "_h").orderBy(F.desc("_s")).rangeBetween(Window.unboundedPreceding, -1)
    is_own, is_copy = F.col("_kind") == 0, F.col("_kind") == 1
    parts = both.select(
        "partition", "offset", "city", "timestamp", "_h", "_kind",
        *[F.sum(F.when(is_own, F.col(m).cast("double"))).over(upto).alias(f"a_{m}")
          for m in value_cols],
        *[F.count(F.when(is_own, F.col(m))).over(upto).alias(f"ac_{m}") for m in value_cols],
        *[F.sum(F.when(is_copy, F.col(m).cast("double"))).over(after).alias(f"b_{m}")
          for m in value_cols],
        *[F.count(F.when(is_copy, F.col(m))).over(after).alias(f"bc_{m}")
          for m in value_cols],
    ).where(is_own)
    joined = parts.join(prior, ["city", "_h"], "left")

    def total(prefix_sum: str, m: str) -> Column:
        return (F.coalesce(F.col(f"{prefix_sum[0]}_{m}"), F.lit(0.0))
                + F.coalesce(F.col(f"b_{m}"), F.lit(0.0))
                + F.coalesce(F.col(f"ps_{m}"), F.lit(0.0)))

    def count(m: str) -> Column:
        return (F.col(f"ac_{m}") + F.col(f"bc_{m}") + F.coalesce(F.col(f"pc_{m}"), F.lit(0)))

    return joined.select(
        "partition", "offset", "city", "timestamp",
        count("_one").alias("trailing_readings"),
        *[F.when(count(m) > 0, total("a", m) / count(m)).alias(f"trailing_{m}")
          for m in MEASURES])


def city_profile_clusters(readings: DataFrame, k: int = 4, seed: int = 7,
                          measures: tuple[str, ...] = ("temperature", "aqi", "pm2_5", "no2")
                          ) -> DataFrame:
    """Group cities by their daily profiles with k-means (Spark MLlib).

    A city's profile is the mean of each chosen measure per UTC hour of day (24 values per
    measure), standardised across cities; hours without values take the city's overall mean.
    Profiles, one row per city, are computed once and kept, because clustering reads them often.
    Output: city, cluster, readings, and the distance to the cluster centre.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    hourly = readings.groupBy("city", hour_of_day("timestamp").alias("_hour")).agg(
        F.count(F.lit(1)).alias("_readings"), *[F.avg(m).alias(m) for m in measures],
        *[F.sum(m).alias(f"_sum_{m}") for m in measures], *[F.count(m).alias(f"_count_{m}") for m in measures])
    profiles = {f"f_{m}_{h}": F.coalesce(
        F.max(F.when(F.col("_hour") == h, F.col(m))),
        F.try_divide(F.sum(f"_sum_{m}"), F.sum(f"_count_{m}")), F.lit(0.0)) for h in range(24) for m in measures}
    names = list(profiles)
    shared_root(readings.sparkSession)
    feats = hourly.groupBy("city").agg(
        F.sum("_readings").alias("readings"), *[mean.alias(name) for name, mean in profiles.items()]).checkpoint()
    vec = VectorAssembler(inputCols=names, outputCol="_raw").transform(feats)
    scaled = StandardScaler(inputCol="_raw", outputCol="features", withMean=True,
                            withStd=True).fit(vec).transform(vec)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(scaled)
    centres = model.clusterCenters()
    out = model.transform(scaled)
    spark = readings.sparkSession
    centre_df = spark.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(centres)], "cluster int, _c array<double>")
    out = out.join(F.broadcast(centre_df), "cluster")
    diff = F.zip_with(vector_to_array("features"), F.col("_c"), lambda a, b: (a - b) * (a - b))
    dist = F.sqrt(F.aggregate(diff, F.lit(0.0), lambda acc, x: acc + x))
    return out.select("city", F.col("cluster").cast("int").alias("cluster"), "readings",
                      dist.alias("distance"))
