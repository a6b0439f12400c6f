"""The keyed profile table on plain files.

Layout under one root folder:

- ``snapshots/upto=N/``: the whole table after micro-batch N, one row per
  username with the order fields (timestamp, partition, offset) of its message;
  the table as bootstrapped is ``upto=-1``, without order fields.
- ``deltas/batch_id=N/``: the latest valid message per username of micro-batch N.
- ``metrics/batch_id=N/``, ``quarantine/batch_id=N/``, ``failed/batch_id=N/``:
  per-batch gate counters, rejected messages and batches set aside after an
  error.

Every per-batch folder is overwritten by its batch id, so replaying a batch
after a restart leaves the same files. Spark moves a finished folder into place
as a whole, so readers never see half a batch or half a snapshot where the file
system renames folders at once.

The table is registered in the catalog as a view that finds the newest snapshot
and the batches after it whenever it is read. ``compact`` folds the batches into
a new snapshot when they pile up.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.keyed import ORDER
from tidemark.presets import TABLE_COLUMNS
from tidemark.schemas import STORED_PROFILES
from tidemark.sources.tables import read_if_there

ORDER_TYPES = ("timestamp", "int", "bigint")


class ProfileStore:
    """A keyed profile table with idempotent per-batch writes."""

    def __init__(self, spark: SparkSession, root: str, namespace: str = "spark_streaming",
                 table: str = "created_users") -> None:
        self.spark = spark
        self.root = root
        self.namespace = namespace
        self.table = table

    def path(self, part: str) -> str:
        return os.path.join(self.root, part)

    @property
    def qualified_name(self) -> str:
        return f"`{self.namespace}`.`{self.table}`"

    def bootstrap(self, seed: DataFrame | None = None) -> None:
        """Create the namespace and the keyed 11-column text table if absent.

        An existing table keeps its rows; ``seed`` rows are written only when
        the table folder does not exist yet. Nothing is dropped or truncated,
        so running bootstrap twice gives the same table.
        """
        spark = self.spark
        if read_if_there(spark, self.path("snapshots")) is None:
            rows = seed if seed is not None else spark.createDataFrame([], STORED_PROFILES)
            order = [F.lit(None).cast(t).alias(c) for c, t in zip(ORDER, ORDER_TYPES)]
            rows = rows.select(*TABLE_COLUMNS, *order)
            # readers need these folders before the first batch
            rows.limit(0).write.mode("overwrite").parquet(self.path("deltas/batch_id=-1"))
            message = [F.lit("").alias("topic"), "partition", "offset", "timestamp", F.lit("").alias("payload"), F.lit("").alias("error")]
            rows.select(*message).limit(0).write.mode("overwrite").parquet(self.path("failed/batch_id=-1"))
            rows.write.mode("errorifexists").parquet(self.path("snapshots/upto=-1"))
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.namespace}`")
        columns = ", ".join(f"`{c}`" for c in TABLE_COLUMNS)
        spark.sql(f"CREATE VIEW IF NOT EXISTS {self.qualified_name} ({columns}) COMMENT 'keyed by username' AS {self._query()}")

    def _query(self, upto: int | None = None, order: tuple[str, ...] = ()) -> str:
        """SQL for the table after batch ``upto`` or the last one: the latest message of each username replaces its row."""
        snapshots, deltas, failed = (f"parquet.`{self.path(p)}`" for p in ("snapshots", "deltas", "failed"))
        columns = ", ".join(f"`{c}`" for c in (*ORDER, *TABLE_COLUMNS[1:]))
        newest = f"(SELECT max(upto) FROM {snapshots})"
        last = "" if upto is None else f" AND batch_id <= {upto}"
        return (
            f"SELECT username, {', '.join(f'row.`{c}`' for c in (*TABLE_COLUMNS[1:], *order))} FROM ("
            f"SELECT username, max(struct({columns})) AS row FROM ("
            f"SELECT username, {columns} FROM {snapshots} WHERE upto = {newest} UNION ALL "
            f"SELECT username, {columns} FROM {deltas} WHERE batch_id > {newest}{last} "
            f"AND batch_id NOT IN (SELECT batch_id FROM {failed})) GROUP BY username)"
        )

    def current(self) -> DataFrame:
        """The table now: the latest snapshot upserted with the deltas written after it."""
        return self.spark.sql(self._query())

    def snapshot(self, upto: int | None = None) -> DataFrame:
        """The table as folded after batch ``upto``, by default the newest snapshot, with the order fields."""
        snapshots = self.spark.read.parquet(self.path("snapshots"))
        upto = snapshots.agg(F.max("upto")).first()[0] if upto is None else upto
        return snapshots.filter(F.col("upto") == upto).drop("upto")

    def compact(self) -> int:
        """Fold all deltas into a new snapshot (keeping message order fields) and return its batch id.

        Later reads start from the snapshot, so reading the table does not
        slow down as batches accumulate. Older snapshots and deltas stay in
        place; removing them is a retention decision for the operator.
        """
        last = self.spark.read.parquet(self.path("deltas")).agg(F.max("batch_id")).first()[0]
        done = self.spark.read.parquet(self.path("snapshots")).select("upto").agg(F.max("upto")).first()[0]
        if last is None or last <= done:
            return done
        (self.spark.sql(self._query(last, ORDER)).withColumn("upto", F.lit(last)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("upto").parquet(self.path("snapshots")))
        return last

    def write_batch(self, part: str, df: DataFrame, batch_id: int) -> None:
        """Overwrite ``part``'s folder of ``batch_id`` with ``df``."""
        (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(self.path(part)))

    def failed_batches(self) -> tuple[int, ...]:
        """Ids of the batches that were set aside; what they wrote before failing does not count."""
        failed = read_if_there(self.spark, self.path("failed"))
        return () if failed is None else tuple(r[0] for r in failed.select("batch_id").distinct().collect())

    def read_part(self, part: str) -> DataFrame | None:
        """A part of the store, without the rows of failed batches unless it is about them."""
        rows = read_if_there(self.spark, self.path(part))
        if rows is None or part in ("failed", "snapshots"):
            return rows
        failed = self.failed_batches()
        return rows.filter(~F.col("batch_id").isin(*failed)) if failed else rows
