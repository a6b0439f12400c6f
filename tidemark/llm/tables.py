"""Read the corpus tables and keep helper columns apart from the caller's."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.config import shared_dir
from tidemark.sources.tables import table_path


def read_corpus(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    """The given columns of one corpus table, so that the scan reads no others."""
    return spark.read.parquet(table_path(tables_dir, name)).select(*columns)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it in any letter case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back from the cluster's shared checkpoint folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def best_rows(df: DataFrame, groups: list[str], order: list[Column], k: int, parts: int = 64) -> DataFrame:
    """The first ``k`` rows of each group in the given order, with their ``rank`` from 1.

    Large groups are first narrowed down in parts, so that no task sorts a whole one.
    """
    rank = unused_name(df, "rank")
    for part in ([F.pmod(F.xxhash64(*df.columns), F.lit(parts))], []):
        df = df.withColumn(rank, F.row_number().over(Window.partitionBy(*groups, *part).orderBy(*order))).filter(F.col(rank) <= k)
    return df
