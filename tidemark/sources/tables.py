"""Read the landed tables of one folder with their explicit schemas."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemark.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` (one Parquet file or folder) inside ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its fixed schema.

    The schema is given, not inferred, so a missing or retyped column fails
    here instead of deep inside a job.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


def read_if_there(spark: SparkSession, path: str) -> DataFrame | None:
    """A Parquet table, or None if nothing has been written to ``path`` yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def stream_table(spark: SparkSession, path: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """A landed Parquet table as a stream; ``max_files`` caps a micro-batch.

    The table is a folder of part files or a single file. Spark streams
    folders only, so a single file is read through its parent by its name.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    folder, name = os.path.split(path.rstrip("/"))
    files = spark.read.schema(schema).parquet(path).inputFiles()
    if len(files) == 1 and files[0].endswith(f"/{name}"):
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)
