"""Remember which rows earlier micro-batches have taken.

A stream can deliver a row again, or deliver it days late. State with a
watermark forgets what is too old; this table forgets nothing, and a batch
reads only the parts of it that its own rows fall into.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import read_if_there


class SeenRows:
    """A table of row keys, divided by ``part`` and by the batch that took them."""

    def __init__(self, spark: SparkSession, path: str, keys: tuple[str, ...], part: Column) -> None:
        self.spark, self.path, self.keys, self.part = spark, path, keys, part

    def new(self, batch: DataFrame, batch_id: int, failed: tuple[int, ...] = ()) -> DataFrame:
        """The rows of a batch that no earlier batch has taken, each once; they count as taken from now on.

        A replayed batch gets the same rows again. Batches in ``failed`` took nothing.
        """
        rows = batch.withColumn("_part", self.part).dropDuplicates(list(self.keys))
        seen = read_if_there(self.spark, self.path)
        if seen is not None:
            touched = [r[0] for r in rows.select("_part").distinct().collect()]
            before = seen.filter((F.col("batch_id") < batch_id) & F.col("_part").isin(touched))
            if failed:
                before = before.filter(~F.col("batch_id").isin(*failed))
            rows = rows.join(before.select(*self.keys), list(self.keys), "left_anti")
        (rows.select(*self.keys, "_part").withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("_part", "batch_id").parquet(self.path))
        return rows.drop("_part").select(*batch.columns)
