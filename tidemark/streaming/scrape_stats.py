"""Streaming scrape-duration statistics per target and five-minute window.

Each micro-batch de-duplicates samples against bounded state (within the
watermark delay) and emits per-window partial sums, counts, maxima and
quantile sketches; window statistics are their combination, so late samples are
folded in and no window state is kept beyond the de-duplication state. The
sketches also merge over windows, which gives quantiles of any range of time
without its samples.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.labels import labels_text
from tidemark.operators import series
from tidemark.schemas import METRIC_SAMPLES
from tidemark.sources.tables import stream_table
from tidemark.streaming.seen import SeenRows


#: Size of the quantile sketches; a rank is off by about 0.3 % of the samples with it.
SKETCH_SIZE = 1000
WINDOW, HOUR = 300, 3600


def start_scrape_stats(spark: SparkSession, source: str, out_dir: str, checkpoint: str, *,
                       window_seconds: int = WINDOW,
                       max_per_trigger: int | None = None, available_now: bool = True):
    """Start the stream writing per-batch partial window statistics under ``out_dir``."""
    samples = (
        stream_table(spark, source, METRIC_SAMPLES, max_per_trigger)
        .filter((F.col("metric") == "scrape_duration_seconds") & ~F.isnan("value"))
        .withColumn("labels_text", labels_text(F.col("labels")))
        .drop("labels")
    )
    keys = ("ts", "instance", "metric", "labels_text", "value", "received_at")
    seen = SeenRows(spark, f"{out_dir}-seen", keys, F.floor(F.unix_seconds("ts") / 3600))

    def emit(batch: DataFrame, batch_id: int) -> None:
        partial = seen.new(batch, batch_id).groupBy("instance", series.epoch_bucket(F.col("ts"), window_seconds).alias("window_start")).agg(
            F.count(F.lit(1)).alias("samples"), F.sum("value").alias("sum_s"), F.max("value").alias("max_s"),
            F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch"))
        (partial.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(out_dir))

    writer = samples.writeStream.foreachBatch(emit).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_scrape_stats(spark: SparkSession, out_dir: str, targets: DataFrame) -> DataFrame:
    """Window statistics so far, tagged with each target's job and service."""
    parts = spark.read.parquet(out_dir)
    stats = parts.groupBy("instance", "window_start").agg(
        F.sum("samples").cast("bigint").alias("samples"), F.sum("sum_s").alias("_sum"), F.max("max_s").alias("max_s"))
    stats = stats.withColumn("avg_s", F.col("_sum") / F.col("samples")).drop("_sum")
    return series.with_targets(stats, targets).select(
        "instance", "job", "service", "window_start", "samples", "avg_s", "max_s")


def hourly_and_daily_ranges(spark: SparkSession, out_dir: str) -> DataFrame:
    """For every hour with samples that hour, and the 24 hours that end with it."""
    hours = spark.read.parquet(out_dir).select(F.unix_seconds(series.utc_hour(F.col("window_start"))).alias("at")).distinct()
    return hours.select((F.col("at") + HOUR).alias("end"), F.explode(F.array(F.col("at"), F.col("at") - 23 * HOUR)).alias("start")).select(
        F.timestamp_seconds("start").alias("range_start"), F.timestamp_seconds("end").alias("range_end"))


def range_quantiles(spark: SparkSession, out_dir: str, ranges: DataFrame) -> DataFrame:
    """Samples and estimates of p50, p95 and p99 per instance for each range [range_start, range_end).

    Ranges begin and end at whole five-minute windows. Each is put together
    from whole hours and, before and after them, from single windows, so a
    long range needs few sketches.
    """
    merged = (F.sum("samples").alias("samples"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))
    windows = spark.read.parquet(out_dir).select("instance", F.unix_seconds("window_start").alias("at"), "samples", "sketch")
    hours = windows.groupBy("instance", (F.col("at") - F.pmod("at", F.lit(HOUR))).alias("at")).agg(*merged)
    stored = windows.withColumn("length", F.lit(WINDOW)).unionByName(hours.withColumn("length", F.lit(HOUR)))

    start, end = F.unix_seconds("range_start"), F.unix_seconds("range_end")
    first_hour = F.least(F.ceil(start / HOUR) * HOUR, end)
    last_hour = F.greatest(F.floor(end / HOUR) * HOUR, first_hour)

    def steps(low: Column, high: Column, length: int) -> Column:
        at = F.when(low < high, F.sequence(low, high - length, F.lit(length).cast("long"))).otherwise(F.array().cast("array<bigint>"))
        return F.transform(at, lambda x: F.struct(x.alias("at"), F.lit(length).alias("length")))

    parts = F.concat(steps(start, first_hour, WINDOW), steps(first_hour, last_hour, HOUR), steps(last_hour, end, WINDOW))
    needed = ranges.filter("range_start < range_end").distinct().select("range_start", "range_end", F.inline(parts))
    found = needed.join(stored, ["at", "length"]).groupBy("instance", "range_start", "range_end").agg(*merged)
    quantiles = F.kll_sketch_get_quantile_double("sketch", F.array(F.lit(0.5), F.lit(0.95), F.lit(0.99)))
    return found.withColumn("q", quantiles).select(
        "instance", "range_start", "range_end", "samples", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"))
