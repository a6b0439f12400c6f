"""The ingest run: landed API pages become flat profiles, are judged by the
ingest rules, and are published as keyed JSON messages, with rejects
quarantined and counts reported per run.

Jobs read ``api_pages`` (and ``stored_profiles`` for the seen-username set)
from ``tables_dir``.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.config import new_run_dir
from tidemark.operators import delivery_audit, ingest_rules, json_paths, profiles, reports, stream_rules
from tidemark.plans.profiles import decoded_messages, stored_with_messages
from tidemark.plans.store import stream_topic_to_store
from tidemark.presets import PROFILE_FIELDS, PROFILE_TOPIC, REQUESTED_PAGE_SIZE
from tidemark.sources.pages import allow_duplicate_json_keys, classify_pages, page_results
from tidemark.sources.tables import read_table

_KEY = ("page_id", "result_index")
#: Partitions of the topic that the ingest publishes to, and room for the results of a page between its offsets.
TOPIC_PARTITIONS, RESULTS_PER_PAGE = 8, 1 << 20
#: Offsets of a partition have room for 2 ** PAGE_BITS pages; pages with higher ids go to further partitions.
PAGE_BITS = 43
_FLAG_COLUMNS = (
    "required_fields", "email_format", "date_format", "username_unique",
    "valid_data_types", "invalid_data_types", "valid_constraints", "constraint_violations",
)


def classified_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct landed pages with parsed bodies and their classification."""
    allow_duplicate_json_keys(spark)
    return classify_pages(read_table(spark, tables_dir, "api_pages"))


def result_leaves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per result of a usable page, with its typed profile leaves."""
    results = page_results(classified_pages(spark, tables_dir), keep=("page_id", "run_id"))
    return profiles.with_leaves(results)


def judged_records(spark: SparkSession, tables_dir: str, seen: DataFrame | None = None) -> DataFrame:
    """Every result record with its ingest verdict (typed leaves still attached)."""
    return ingest_rules.with_verdict(result_leaves(spark, tables_dir), seen)


def annotated_records(judged: DataFrame) -> DataFrame:
    """Judged records narrowed to plain columns: key, run, request time, 11 texts, verdict, encoded value."""
    return judged.select(
        "run_id", "requested_at", *_KEY, *profiles.flat_text_columns(), *_FLAG_COLUMNS, "is_valid",
        profiles.encoded_value().alias("value"),
    )


def _runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "api_pages").select("run_id").distinct()


# ------------------------------------------------------------------ pages and shaping


def read_api_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct page fetch classified as usable or failed, with result and requested counts."""
    return classified_pages(spark, tables_dir).select(
        "page_id", "run_id", "requested_at", "http_status", "usable", "result_count", "requested_count"
    )


def unnest_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per results element of each usable page, as JSON text."""
    results = page_results(classified_pages(spark, tables_dir), keep=("page_id",))
    return results.select(*_KEY, F.to_json("elem").alias("element"))


def flatten_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 11 flat text columns of every API result."""
    return result_leaves(spark, tables_dir).select(*_KEY, *profiles.flat_text_columns())


def format_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one-line postal address of every API result."""
    return result_leaves(spark, tables_dir).select(*_KEY, "address")


def encode_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every flattened result serialized as a JSON message value, types kept."""
    return result_leaves(spark, tables_dir).select(*_KEY, profiles.encoded_value().alias("value"))


# ------------------------------------------------------------------ ingest rules


def check_required(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``required_fields`` per record."""
    return result_leaves(spark, tables_dir).select(*_KEY, ingest_rules.required_fields().alias("required_fields"))


def check_email(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``email_format`` per record."""
    return result_leaves(spark, tables_dir).select(*_KEY, ingest_rules.email_format().alias("email_format"))


def check_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``date_format`` per record."""
    return result_leaves(spark, tables_dir).select(*_KEY, ingest_rules.date_format().alias("date_format"))


def check_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``valid_data_types`` and the list of fields with a disallowed type."""
    bad = ingest_rules.invalid_data_types()
    return result_leaves(spark, tables_dir).select(
        *_KEY, bad.isNull().alias("valid_data_types"), bad.alias("invalid_data_types")
    )


def check_allowed_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``gender_ok`` and its violation message."""
    ok = ingest_rules.gender_ok()
    return result_leaves(spark, tables_dir).select(
        *_KEY, ok.alias("gender_ok"), F.when(~ok, F.lit(ingest_rules.GENDER_MESSAGE)).alias("gender_violation")
    )


def check_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``length_ok`` and the username length message."""
    msg = ingest_rules.username_violation()
    return result_leaves(spark, tables_dir).select(*_KEY, msg.isNull().alias("length_ok"), msg.alias("username_violation"))


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``username_unique`` against the stored usernames as the seen set."""
    seen = read_table(spark, tables_dir, "stored_profiles")
    return judged_records(spark, tables_dir, seen).select(*_KEY, "username_unique")


def record_verdict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All six ingest flags and ``is_valid`` per record."""
    return judged_records(spark, tables_dir).select(*_KEY, *ingest_rules.VERDICT_FLAGS, "is_valid")


# ------------------------------------------------------------------ reports


def validation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: total, valid, invalid and failures per rule."""
    return reports.validation_summary(judged_records(spark, tables_dir), _runs(spark, tables_dir))


def report_by_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and rule: failures among rejects, with the reject total."""
    return reports.report_by_rule(judged_records(spark, tables_dir), _runs(spark, tables_dir))


def report_by_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, field and issue: how often it occurs among rejects."""
    return reports.report_by_field(judged_records(spark, tables_dir))


def page_fetch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: fetched, failed, unparsable, usable and short pages and results received."""
    return reports.page_fetch_report(classified_pages(spark, tables_dir), REQUESTED_PAGE_SIZE)


def batch_duplicate_usernames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: usernames held by two or more valid records."""
    judged = judged_records(spark, tables_dir).withColumn("username", F.try_variant_get("_v_username", "$", "string"))
    return reports.duplicate_usernames(judged)


def validator_profile_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records on which the ingest rules and the stream rules disagree.

    The stream rules judge the record as the stream would see it after
    encoding and decoding, which is exactly its 11 flat text columns.
    """
    judged = judged_records(spark, tables_dir)
    flat = judged.select(*_KEY, F.col("is_valid").alias("ingest_valid"), *profiles.flat_text_columns())
    both = stream_rules.with_gate_flags(flat)
    return both.filter(F.col("ingest_valid") != F.col("is_valid")).select(
        *_KEY, "ingest_valid", F.col("is_valid").alias("stream_valid")
    )


def api_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: the paths and value types in the API's profiles, how many hold them, and whether they are new."""
    usable = classified_pages(spark, tables_dir).filter("usable")
    return json_paths.with_news(json_paths.path_counts(usable, "run_id"), "run_id")


# ------------------------------------------------------------------ the ingest run


def run_ingest(spark: SparkSession, pages: DataFrame, out_dir: str, seen: DataFrame | None = None) -> dict[str, str]:
    """Run one ingest over ``pages`` and write every output under ``out_dir``.

    Outputs (Parquet, partitioned by ``run_id``; rewriting a run replaces only
    its partitions): ``messages`` (valid records as keyed JSON messages),
    ``quarantine`` (rejects with their verdict), ``summary``, ``rule_report``,
    ``field_report`` and ``page_report``. The judged records are persisted
    once and every output is derived from them, so the pages are parsed once.
    """
    allow_duplicate_json_keys(spark)
    classified = classify_pages(pages)
    leaves = profiles.with_leaves(page_results(classified, keep=("page_id", "run_id", "requested_at")))
    annotated = annotated_records(ingest_rules.with_verdict(leaves, seen)).persist(StorageLevel.MEMORY_AND_DISK)
    runs = pages.select("run_id").distinct()
    paths = {name: os.path.join(out_dir, name) for name in
             ("messages", "quarantine", "summary", "rule_report", "field_report", "page_report")}

    def write(df: DataFrame, name: str, *order: str) -> None:
        # a run's rows lie together, so that it has few files, and a large run still spreads over several tasks
        tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        (df.repartitionByRange(tasks, "run_id", *order).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("run_id").parquet(paths[name]))
        # a run that has no rows this time may have had some before
        for (run,) in runs.join(df.select("run_id").distinct(), "run_id", "left_anti").collect():
            df.drop("run_id").limit(0).write.mode("overwrite").parquet(f"{paths[name]}/run_id={run}")

    def write_report(df: DataFrame, name: str) -> None:
        # a few rows for each run, of which both steps of writing make use
        report = df.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write(report, name)
        finally:
            report.unpersist()

    try:
        write(topic_records(annotated.filter(F.col("is_valid"))), "messages", *_KEY)
        write(annotated.filter(~F.col("is_valid")).select("run_id", *_KEY, *PROFILE_FIELDS, *_FLAG_COLUMNS),
              "quarantine", *_KEY)
        write_report(reports.validation_summary(annotated, runs), "summary")
        write_report(reports.report_by_rule(annotated, runs), "rule_report")
        write_report(reports.report_by_field(annotated), "field_report")
        write_report(reports.page_fetch_report(classified, REQUESTED_PAGE_SIZE), "page_report")
    finally:
        annotated.unpersist()
    return paths


def topic_records(valid: DataFrame, topic: str = PROFILE_TOPIC, partitions: int = TOPIC_PARTITIONS) -> DataFrame:
    """Valid records as records of a landed topic, beside their run, key and username.

    Of the pages that share a set of partitions, a username always goes to the
    same one. Positions follow from the page and the place on it, so publishing
    a run again gives the same ones, and later pages of a username come later.
    """
    pages, page = F.shiftright("page_id", PAGE_BITS), F.col("page_id").bitwiseAND(F.lit((1 << PAGE_BITS) - 1))
    partition = pages * partitions + F.pmod(F.xxhash64("username"), F.lit(partitions))
    return valid.select(
        "run_id", *_KEY, "username",
        F.encode("username", "UTF-8").alias("key"), F.encode("value", "UTF-8").alias("value"),
        F.lit(topic).alias("topic"), partition.cast("int").alias("partition"),
        (page * RESULTS_PER_PAGE + F.col("result_index")).alias("offset"),
        F.col("requested_at").alias("timestamp"), F.lit(0).alias("timestampType"),
    )


def ingest_pages_to_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the ingest, stream the messages it published into the profile table, and return the table."""
    paths = run_ingest(spark, read_table(spark, tables_dir, "api_pages"), new_run_dir(spark, "ingest"))
    return stream_topic_to_store(spark, tables_dir, paths["messages"])


def ingest_delivery_audit(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per run, how many published records arrived on the topic and in the profile table, and the longest delay.

    Writes ``checked``, every published record with its arrival, and
    ``undelivered``, the lost ones as messages to publish again.
    """
    out_dir = out_dir or new_run_dir(spark, "delivery-audit")
    leaves = profiles.with_leaves(page_results(classified_pages(spark, tables_dir), keep=("page_id", "run_id", "requested_at")))
    published = annotated_records(ingest_rules.with_verdict(leaves)).filter("is_valid").drop(*_FLAG_COLUMNS, "is_valid")
    # pages and messages are parsed once, though the search reads them several times
    parsed = {"published": published, "messages": decoded_messages(spark, tables_dir, dedupe=False), "stored": stored_with_messages(spark, tables_dir)}
    for name, rows in parsed.items():
        rows.write.parquet(os.path.join(out_dir, name))
    path = os.path.join(out_dir, "checked")
    delivery_audit.with_arrival(*(spark.read.parquet(os.path.join(out_dir, name)) for name in parsed)).write.parquet(path)
    checked = spark.read.parquet(path)
    topic_records(checked.filter("delivered_at is null")).write.parquet(os.path.join(out_dir, "undelivered"))
    return delivery_audit.delivery_report(checked, _runs(spark, tables_dir))


def ingest_pages_to_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the ingest over the landed pages; return the published messages as written."""
    paths = run_ingest(spark, read_table(spark, tables_dir, "api_pages"), new_run_dir(spark, "ingest"))
    return spark.read.parquet(paths["messages"]).select(
        *_KEY, "username", F.col("value").cast("string").alias("value")
    )


def ingest_reject_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the ingest over the landed pages; return the quarantined rejects as written."""
    paths = run_ingest(spark, read_table(spark, tables_dir, "api_pages"), new_run_dir(spark, "ingest"))
    return spark.read.parquet(paths["quarantine"]).select(
        *_KEY, *PROFILE_FIELDS, "required_fields", "email_format", "date_format", "username_unique",
        "valid_data_types", "invalid_data_types", "valid_constraints", "constraint_violations",
    )
