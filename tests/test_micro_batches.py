"""A topic that many tasks have landed takes few micro-batches."""

import os
import re

import pytest

from tidemark.plans import store
from tidemark.sources.tables import read_table

OPEN_COST = "spark.sql.files.openCostInBytes"


@pytest.fixture()
def tables(spark, sf001, scratch):
    """Tables with their messages in 20 files, each read by a task of its own."""
    for name, files in (("profile_messages", 20), ("stored_profiles", 1)):
        read_table(spark, sf001, name).repartition(files).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    before = spark.conf.get(OPEN_COST)
    spark.conf.set(OPEN_COST, "128MB")
    yield scratch
    spark.conf.set(OPEN_COST, before)


def _numbers(df, name):
    return {int(n) for path in df.inputFiles() for n in re.findall(rf"/{name}=(\d+)/", path)}


def test_the_table_is_folded_once_for_each_asked_micro_batch(spark, tables, sf001):
    folded = store.store_compaction(spark, tables, batches=4)
    assert _numbers(folded, "upto") == {0, 1, 2, 3}
    names = folded.columns[:11]
    whole = store.stream_profiles_to_store(spark, sf001)
    assert sorted(map(str, folded.select(*names).collect())) == sorted(map(str, whole.select(*names).collect()))
