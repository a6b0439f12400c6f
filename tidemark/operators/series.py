"""Metric samples as time series: 10-second tick values, counter rates, ratios,
availability and scrape statistics.

A series is (instance, metric, labels). Labels are a map, which Spark cannot
group by, so they are rendered once as sorted 'k=v' text (``labels_text``).

Scale: raw samples are reduced to one value per series and tick by an
aggregate that combines map-side. Windows that follow (rates, runs, resets)
are partitioned by series and see at most one row per tick, so a partition
holds at most (time span / 10 s) rows however many raw samples arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.labels import label_value, labels_text
from tidemark.presets import COUNTER_METRICS, RATE_WINDOW_SECONDS, TICK_SECONDS

SERIES = ("instance", "metric", "labels_text")


def epoch_bucket(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` holding ``ts`` (independent of session time zone)."""
    return F.timestamp_seconds(F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)) * F.lit(seconds))


def utc_hour(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts``."""
    return epoch_bucket(ts, 3600)


def distinct_samples(samples: DataFrame) -> DataFrame:
    """Samples with ``labels_text``, identical rows kept once."""
    return samples.withColumn("labels_text", labels_text(F.col("labels"))).dropDuplicates(
        ["ts", "instance", "metric", "labels_text", "value", "received_at"]
    )


def tick_values(samples: DataFrame, metrics: tuple[str, ...] | None = None,
                label_keys: tuple[str, ...] = (), tick_seconds: int = TICK_SECONDS) -> DataFrame:
    """One value per series and tick: the sample with the greatest ts in the tick
    (greatest value on equal ts). NaN values are ignored; repeated rows and
    arrival time do not matter, so no de-duplication pass is needed.

    ``label_keys`` are carried as ``label_<key>`` columns (null when absent).
    """
    kept = samples.filter(~F.isnan(F.col("value")))
    if metrics is not None:
        kept = kept.filter(F.col("metric").isin(*metrics))
    keyed = kept.select(
        "instance", "metric", labels_text(F.col("labels")).alias("labels_text"),
        *[label_value(F.col("labels"), k).alias(f"label_{k}") for k in label_keys],
        epoch_bucket(F.col("ts"), tick_seconds).alias("tick"),
        F.struct("ts", "value").alias("_tv"),
    )
    return (
        keyed.groupBy(*SERIES, *[f"label_{k}" for k in label_keys], "tick")
        .agg(F.max("_tv").alias("_tv"))
        .select(*SERIES, *[f"label_{k}" for k in label_keys], "tick", F.col("_tv.value").alias("value"))
    )


def counter_increase(values: Column) -> Column:
    """Sum over consecutive values of v2 - v1, or v2 when v2 < v1 (a counter reset)."""
    n = F.size(values)
    later = F.slice(values, 2, n)
    earlier = F.slice(values, 1, n - 1)
    steps = F.zip_with(later, earlier, lambda b, a: F.when(b < a, b).otherwise(b - a))
    return F.aggregate(steps, F.lit(0.0), lambda acc, x: acc + x)


def rates(ticks: DataFrame, window_seconds: int = RATE_WINDOW_SECONDS,
          tick_seconds: int = TICK_SECONDS, keys: tuple[str, ...] = SERIES) -> DataFrame:
    """Per-second increase of each counter series over the trailing window (t - window, t].

    Fewer than two tick values give no rate. Resets add the new value. The
    increase is divided by the seconds between the first and last tick in the
    window, with no extrapolation to the window edges.
    """
    epoch = F.unix_seconds(F.col("tick"))
    w = (Window.partitionBy(*keys).orderBy(epoch)
         .rangeBetween(-(window_seconds - tick_seconds), 0))
    framed = ticks.withColumn("_win", F.array_sort(F.collect_list(F.struct(epoch.alias("t"), F.col("value").alias("v"))).over(w)))
    vals = F.transform(F.col("_win"), lambda x: x["v"])
    span = F.element_at(F.col("_win"), -1)["t"] - F.element_at(F.col("_win"), 1)["t"]
    return (
        framed.filter(F.size("_win") >= 2)
        .withColumn("rate", counter_increase(vals) / span)
        .drop("_win")
    )


def counter_rates(samples: DataFrame, counters: tuple[str, ...] = COUNTER_METRICS,
                  label_keys: tuple[str, ...] = ()) -> DataFrame:
    """Rates of the counter series of raw samples."""
    return rates(tick_values(samples, counters, label_keys)).drop("value")


def memory_ratio(samples: DataFrame, used: str = "jvm_memory_bytes_used",
                 maximum: str = "jvm_memory_bytes_max", label_keys: tuple[str, ...] = ("area",)) -> DataFrame:
    """used / max per instance, labels and tick; a missing or zero max gives no row.

    Both metrics go through one scan and one aggregate, so no join is needed.
    """
    newest = lambda metric: F.max(F.when(F.col("metric") == metric, F.struct("ts", "value")))["value"]
    labels = [f"label_{k}" for k in label_keys]
    keys = ["instance", "labels_text", "tick", *labels]
    ticks = (
        samples.filter(~F.isnan("value") & F.col("metric").isin(used, maximum))
        .select("instance", "metric", "ts", "value", labels_text(F.col("labels")).alias("labels_text"),
                epoch_bucket(F.col("ts"), TICK_SECONDS).alias("tick"), *[label_value(F.col("labels"), k).alias(f"label_{k}") for k in label_keys])
        .groupBy(*keys).agg(newest(used).alias("_used"), newest(maximum).alias("_max"))
    )
    return ticks.filter(F.col("_used").isNotNull() & (F.col("_max") != 0)).select(*keys, (F.col("_used") / F.col("_max")).alias("ratio"))


def counter_resets(ticks: DataFrame) -> DataFrame:
    """Per counter series: the number of drops between consecutive tick values, first and last tick."""
    w = Window.partitionBy(*SERIES).orderBy("tick")
    prev = F.lag("value").over(w)
    return (
        ticks.withColumn("_reset", F.coalesce((F.col("value") < prev).cast("int"), F.lit(0)))
        .groupBy(*SERIES)
        .agg(F.sum("_reset").cast("bigint").alias("resets"), F.min("tick").alias("first_tick"), F.max("tick").alias("last_tick"))
    )


def up_ticks(samples: DataFrame) -> DataFrame:
    """The 'up' value of each instance per tick."""
    return tick_values(samples, ("up",)).select("instance", "tick", "value")


def health_status(samples: DataFrame, targets: DataFrame) -> DataFrame:
    """Per target: the latest tick with an up value and whether that value is 1."""
    latest = up_ticks(samples).groupBy("instance").agg(F.max(F.struct("tick", "value")).alias("_last"))
    return targets.select("instance", "job", "service").join(latest, "instance", "left").select(
        "instance", "job", "service",
        F.col("_last.tick").alias("last_tick"),
        F.coalesce(F.col("_last.value") == 1, F.lit(False)).alias("is_up"),
    )


def job_up_counts(health: DataFrame) -> DataFrame:
    """Per job: number of targets and of targets currently up."""
    return health.groupBy("job").agg(
        F.count(F.lit(1)).alias("targets"), F.count_if(F.col("is_up")).alias("up_targets")
    )


def availability_hourly(samples: DataFrame, tick_seconds: int = TICK_SECONDS) -> DataFrame:
    """Per instance and UTC hour with an up value: up, down and missing ticks and the up share."""
    per_hour = 3600 // tick_seconds
    ups = up_ticks(samples)
    return (
        ups.groupBy("instance", utc_hour(F.col("tick")).alias("hour"))
        .agg(F.count_if(F.col("value") == 1).alias("up_ticks"), F.count_if(F.col("value") == 0).alias("down_ticks"))
        .select(
            "instance", "hour", "up_ticks", "down_ticks",
            (F.lit(per_hour) - F.col("up_ticks") - F.col("down_ticks")).cast("bigint").alias("missing_ticks"),
            F.try_divide(F.col("up_ticks"), F.col("up_ticks") + F.col("down_ticks")).cast("double").alias("availability"),
        )
    )


def series_gaps(samples: DataFrame, tick_seconds: int = TICK_SECONDS) -> DataFrame:
    """Outages per instance: maximal runs of ticks without up = 1 between its first and last up tick.

    A gap lies between two consecutive up ticks more than one tick apart; the
    down ticks inside it are counted by keying each down tick to the up tick
    before it, an equi-join instead of a range join.
    """
    ups = up_ticks(samples)
    w = Window.partitionBy("instance").orderBy("tick")
    epoch = F.unix_seconds(F.col("tick"))
    ones = ups.filter(F.col("value") == 1).select("instance", "tick", epoch.alias("_t"))
    gaps = (
        ones.withColumn("_prev", F.lag("_t").over(w))
        .filter(F.col("_t") - F.col("_prev") > tick_seconds)
        .select(
            "instance", F.col("_prev").alias("_key"),
            F.timestamp_seconds(F.col("_prev") + tick_seconds).alias("gap_start"),
            F.timestamp_seconds(F.col("_t") - tick_seconds).alias("gap_end"),
            ((F.col("_t") - F.col("_prev")) / tick_seconds - 1).cast("bigint").alias("ticks"),
        )
    )
    last_one = F.max(F.when(F.col("value") == 1, epoch)).over(w.rowsBetween(Window.unboundedPreceding, -1))
    downs = (
        ups.withColumn("_key", last_one)
        .filter((F.col("value") == 0) & F.col("_key").isNotNull())
        .groupBy("instance", "_key").agg(F.count(F.lit(1)).alias("down_ticks"))
    )
    return gaps.join(downs, ["instance", "_key"], "left").select(
        "instance", "gap_start", "gap_end", "ticks", F.coalesce(F.col("down_ticks"), F.lit(0)).alias("down_ticks")
    )


def with_targets(df: DataFrame, targets: DataFrame) -> DataFrame:
    """Tag rows with their target's job and service (null when no target matches).

    The targets table has one row per monitored endpoint; the planner's size
    check decides whether it is broadcast.
    """
    return df.join(targets.select("instance", "job", "service"), "instance", "left")


def scrape_duration_stats(samples: DataFrame, targets: DataFrame, window_seconds: int = 300) -> DataFrame:
    """Average and maximum scrape duration per instance and 5-minute window."""
    d = distinct_samples(samples.filter(F.col("metric") == "scrape_duration_seconds")).filter(~F.isnan("value"))
    stats = d.groupBy("instance", epoch_bucket(F.col("ts"), window_seconds).alias("window_start")).agg(
        F.count(F.lit(1)).alias("samples"), F.avg("value").alias("avg_s"), F.max("value").alias("max_s")
    )
    return with_targets(stats, targets).select("instance", "job", "service", "window_start", "samples", "avg_s", "max_s")


def arrival_lag(samples: DataFrame, late_seconds: float = 60.0) -> DataFrame:
    """Per instance and UTC hour of ts: samples, samples later than ``late_seconds``, max lag."""
    d = distinct_samples(samples)
    lag = (F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("ts"))) / F.lit(1e6)
    return d.groupBy("instance", utc_hour(F.col("ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("samples"),
        F.count_if(lag > late_seconds).alias("late_samples"),
        F.max(lag).alias("max_lag_s"),
    )


def latency_quantiles(samples: DataFrame, metric: str = "kafka_request_latency_ms",
                      accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 per instance, request type and UTC hour.

    ``percentile_approx`` keeps a mergeable quantile summary per group; with
    the default accuracy the rank error is at most 1/10,000 of the group size.
    """
    d = distinct_samples(samples.filter(F.col("metric") == metric)).filter(~F.isnan("value"))
    q = F.percentile_approx("value", [0.5, 0.95, 0.99], accuracy)
    return d.groupBy(
        "instance", label_value(F.col("labels"), "request").alias("request"), utc_hour(F.col("ts")).alias("hour")
    ).agg(F.count(F.lit(1)).alias("samples"), q.alias("_q")).select(
        "instance", "request", "hour", "samples",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99"),
    )
