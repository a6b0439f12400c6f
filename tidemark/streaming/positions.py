"""Remember which messages earlier micro-batches have taken, as ranges of offsets.

A stream can deliver a message again, or days late. Consecutive offsets are one
row, so the table grows with the gaps in a topic and not with its messages.
Each batch writes the ranges it took; now and then one writes all ranges so far,
and later batches read from there on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.sources.tables import read_if_there

TOPIC_PARTITION = ("topic", "partition")
#: Offsets that are ordered together, so that a large topic partition spreads over several tasks.
STRETCH = 1 << 20
#: Offsets in which a message is compared with all ranges there, so that it meets few of them however many gaps a topic has.
NEARBY = 1 << 10
#: Every so many batches one writes the ranges of all.
BATCHES_PER_WHOLE = 20


def offset_ranges(messages: DataFrame) -> DataFrame:
    """The runs of consecutive offsets among distinct messages: topic, partition, ``first``, ``last``."""
    stretch = F.floor(F.col("offset") / STRETCH)
    place = F.row_number().over(Window.partitionBy(*TOPIC_PARTITION, "stretch").orderBy("offset"))
    runs = messages.select(*TOPIC_PARTITION, "offset", stretch.alias("stretch")).withColumn("run", F.col("offset") - place)
    return joined_ranges(runs.groupBy(*TOPIC_PARTITION, "stretch", "run").agg(F.min("offset").alias("first"), F.max("offset").alias("last")))


def joined_ranges(ranges: DataFrame) -> DataFrame:
    """Ranges with no offset between them as one."""
    order = Window.partitionBy(*TOPIC_PARTITION).orderBy("first", "last")
    reach = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = ranges.select(*TOPIC_PARTITION, "first", "last", F.when(F.col("first") <= reach + 1, 0).otherwise(1).alias("opens"))
    numbered = opens.withColumn("number", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*TOPIC_PARTITION, "number").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("number")


class TakenMessages:
    """The table of taken offsets in one folder."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path

    def before(self, batch_id: int, failed: tuple[int, ...] = ()) -> DataFrame | None:
        """Ranges taken by batches before ``batch_id``; None if there are none. Batches in ``failed`` took nothing."""
        ranges = read_if_there(self.spark, self.path)
        if ranges is None:
            return None
        ranges = ranges.filter(F.col("batch_id") < batch_id)
        if failed:
            ranges = ranges.filter(~F.col("batch_id").isin(*failed))
        whole = ranges.filter("whole").agg(F.max("batch_id")).first()[0]
        return ranges if whole is None else ranges.filter(F.col("batch_id") >= whole)

    def new(self, batch: DataFrame, batch_id: int, failed: tuple[int, ...] = ()) -> DataFrame:
        """The messages of a batch that no earlier batch has taken, each once; they count as taken from now on.

        A replayed batch gets the same messages again.
        """
        messages = batch.dropDuplicates([*TOPIC_PARTITION, "offset"])
        before = self.before(batch_id, failed)
        if before is not None:
            places = F.explode(F.sequence(F.floor(F.col("first") / NEARBY), F.floor(F.col("last") / NEARBY)))
            taken = before.select(*(F.col(c).alias(f"_{c}") for c in (*TOPIC_PARTITION, "first", "last")), places.alias("_place"))
            same = [F.col(c) == F.col(f"_{c}") for c in TOPIC_PARTITION] + [F.floor(F.col("offset") / NEARBY) == F.col("_place")]
            messages = messages.join(taken, [*same, F.col("offset").between(F.col("_first"), F.col("_last"))], "left_anti")
        ranges, whole = offset_ranges(messages), before is not None and batch_id % BATCHES_PER_WHOLE == 0
        if whole:
            ranges = joined_ranges(ranges.unionByName(before.select(*ranges.columns)))
        (ranges.withColumn("whole", F.lit(whole)).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(self.path))
        return messages
