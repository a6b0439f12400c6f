"""Landed API page fetches: classify each fetch and expose its result array.

A page row is one HTTP fetch (page_id, run_id, requested_at, url,
http_status, body). A retried fetch can land twice as an identical row, so
each page_id is kept once. A failed or unparsable page never fails the scan;
it is classified and skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A number with a fraction and no exponent behind a key. Only a key has a letter, a quote and a colon in a row.
FRACTION = r"([A-Za-z0-9_]\"[ \t\n\r]*:[ \t\n\r]*-?[0-9]+[.][0-9]+)(?=[ \t\n\r]*[,}])"
DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


def allow_duplicate_json_keys(spark) -> None:
    """Let JSON parsing keep the last value of a repeated key instead of rejecting the document."""
    spark.conf.set(DUPLICATE_KEYS_CONF, "true")


def classify_pages(pages: DataFrame) -> DataFrame:
    """One row per distinct page_id with the parsed body and its classification.

    Adds ``doc`` (the body as VARIANT, null when not JSON), ``results``
    (ARRAY<VARIANT>, null unless the body is an object with an array
    'results'), ``usable``, ``result_count`` and ``requested_count`` (the
    integer 'results' query parameter of the URL).
    """
    distinct = pages.dropDuplicates(["page_id"])
    # The parser stops after the first complete value; a body with text after
    # its closing brace is not a JSON document.
    whole = F.coalesce(F.col("body").rlike(r"\}[ \t\n\r]*\z"), F.lit(False))
    # A variant drops the fraction of 100.0, but keeps a number with an exponent as it is.
    doc = F.when(whole, F.try_parse_json(F.regexp_replace("body", FRACTION, "$1e0")))
    # Behind a generator the body is parsed once, not again for each condition on what is in it.
    parsed = distinct.select("*", F.explode(F.array(doc)).alias("doc"))
    results = F.when(
        F.coalesce(F.schema_of_variant(F.try_variant_get(F.col("doc"), "$.results", "variant")).startswith("ARRAY"), F.lit(False))
        & F.coalesce(F.schema_of_variant(F.col("doc")).startswith("OBJECT"), F.lit(False)),
        F.try_variant_get(F.col("doc"), "$.results", "array<variant>"),
    )
    requested = F.parse_url(F.col("url"), F.lit("QUERY"), F.lit("results"))
    usable = (F.col("http_status") == 200) & F.col("results").isNotNull()
    return (
        parsed.select("*", F.explode(F.array(results)).alias("results"))
        .withColumn("usable", F.coalesce(usable, F.lit(False)))
        .withColumn("result_count", F.when(F.col("usable"), F.size("results")).cast("int"))
        .withColumn("requested_count", F.when(requested.rlike(r"^[+-]?[0-9]+$"), requested.try_cast("int")))
    )


def page_results(classified: DataFrame, keep: tuple[str, ...] = ("page_id", "run_id")) -> DataFrame:
    """One row per element of each usable page's results: ``result_index`` (from 0) and ``elem``."""
    results = classified.filter(F.col("usable")).select(*keep, F.posexplode("results").alias("result_index", "elem"))
    return results.withColumn("result_index", F.col("result_index").cast("int"))
