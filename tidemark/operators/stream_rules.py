"""Stream profile: decode message payloads to 11 text columns and gate them.

Every rule is a built-in Column expression that is never null, so the valid
and invalid sides always partition the input, and the whole gate runs inside
one whole-stage-codegen projection with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.text import code_points, full_match, is_blank
from tidemark.presets import (
    DATE_PATTERN, EMAIL_PATTERN, GENDER_VALUES, PROFILE_FIELDS, REQUIRED_FIELDS,
    USERNAME_MAX_LENGTH, USERNAME_MIN_LENGTH,
)

_PAYLOAD_SCHEMA = T.ArrayType(T.StructType([T.StructField(c, T.StringType()) for c in PROFILE_FIELDS]))
_STRICT_JSON = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def decode_profiles(messages: DataFrame, value_col: str = "value", keep: tuple[str, ...] | None = None) -> DataFrame:
    """Parse ``value`` (UTF-8 JSON bytes) into the 11 profile text columns plus ``corrupt``.

    Strings are kept as sent, numbers and booleans become their JSON text,
    nested values their JSON text. A null, empty, non-UTF-8, malformed or
    non-object payload, or one with text after the object, is ``corrupt`` and
    gives all-null fields.

    The parse is placed behind a generator so that later filters and
    projections reuse one parse instead of re-evaluating ``from_json``.
    """
    if keep is None:
        keep = tuple(c for c in messages.columns if c != value_col)
    text = F.col(value_col).cast("string")
    # The reader stops after the first complete value. Between a bracket and one
    # more object, any text after the payload's object changes the array's length.
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit(",{}]")), _PAYLOAD_SCHEMA, _STRICT_JSON)
    decoded = messages.select(
        *keep,
        F.inline(F.array(F.struct(
            parsed.alias("_p"),
            (F.col(value_col).isNull() | (F.length(F.col(value_col)) == 0)
             | ~F.coalesce(F.is_valid_utf8(text), F.lit(False))).alias("_bad_bytes"),
            text.rlike(r"\A[ \t\n\r]*\{").alias("_object"),
        ))),
    )
    record = F.try_element_at("_p", F.lit(1))
    corrupt = F.col("_bad_bytes") | ~F.coalesce(F.col("_object") & (F.size("_p") == 2) & record.isNotNull(), F.lit(False))
    return decoded.select(
        *keep,
        *[F.when(~corrupt, record[c]).alias(c) for c in PROFILE_FIELDS],
        corrupt.alias("corrupt"),
    )


def required_ok(fields: tuple[str, ...] = REQUIRED_FIELDS) -> Column:
    """False iff any required column is blank (null or '')."""
    ok = F.lit(True)
    for c in fields:
        ok = ok & ~is_blank(F.col(c))
    return ok


def email_ok(col: str = "email", pattern: str = EMAIL_PATTERN) -> Column:
    """A non-blank value must fully match the e-mail shape; blank passes here."""
    return is_blank(F.col(col)) | F.coalesce(full_match(F.col(col), pattern), F.lit(False))


def date_ok(col: str = "registered_date", pattern: str = DATE_PATTERN) -> Column:
    """A non-blank value must fully match the timestamp shape; blank passes here."""
    return is_blank(F.col(col)) | F.coalesce(full_match(F.col(col), pattern), F.lit(False))


def gender_ok(col: str = "gender", values: tuple[str, ...] = GENDER_VALUES) -> Column:
    """A non-blank value must be one of ``values`` (case-sensitive); blank passes."""
    return is_blank(F.col(col)) | F.coalesce(F.col(col).isin(*values), F.lit(False))


def length_ok(col: str = "username", lo: int = USERNAME_MIN_LENGTH, hi: int = USERNAME_MAX_LENGTH) -> Column:
    """A non-blank value must have ``lo`` to ``hi`` code points; blank passes."""
    n = code_points(F.col(col))
    return is_blank(F.col(col)) | F.coalesce(n.between(lo, hi), F.lit(False))


def blank_required_count(fields: tuple[str, ...] = REQUIRED_FIELDS) -> Column:
    """Number of blank required columns of a row (0 to 5)."""
    total = F.lit(0)
    for c in fields:
        total = total + is_blank(F.col(c)).cast("int")
    return total


def with_gate_flags(decoded: DataFrame) -> DataFrame:
    """Add one flag per stream rule and ``is_valid``, their conjunction; none is ever null."""
    flagged = decoded.withColumns({
        "required_ok": required_ok(),
        "email_ok": email_ok(),
        "date_ok": date_ok(),
        "gender_ok": gender_ok(),
        "length_ok": length_ok(),
    })
    return flagged.withColumn(
        "is_valid",
        F.col("required_ok") & F.col("email_ok") & F.col("date_ok") & F.col("gender_ok") & F.col("length_ok"),
    )


def gate_split(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split decoded rows into (valid, invalid); together they partition the input."""
    flagged = with_gate_flags(decoded)
    flags = ["required_ok", "email_ok", "date_ok", "gender_ok", "length_ok", "is_valid"]
    return (
        flagged.filter(F.col("is_valid")).drop(*flags),
        flagged.filter(~F.col("is_valid")).drop(*flags),
    )


def failed_rules(flagged: DataFrame) -> Column:
    """Sorted names of the stream rules a flagged row fails."""
    pairs = [
        ("date_format", "date_ok"), ("email_format", "email_ok"), ("gender_values", "gender_ok"),
        ("required_fields", "required_ok"), ("username_length", "length_ok"),
    ]
    return F.array_compact(F.array(*[F.when(~F.col(flag), F.lit(name)) for name, flag in pairs]))


def gate_metric_aggs() -> list[Column]:
    """Aggregates of the gate's counters over flagged rows (one pass, no extra actions)."""
    return [
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(F.col("is_valid")).alias("valid_records"),
        F.count_if(~F.col("is_valid")).alias("invalid_records"),
        F.coalesce(F.sum(blank_required_count()), F.lit(0)).cast("bigint").alias("required_fields"),
        F.count_if(~F.col("email_ok")).alias("email_format"),
        F.count_if(~F.col("date_ok")).alias("date_format"),
        F.count_if(~F.col("gender_ok")).alias("gender_values"),
        F.count_if(~F.col("length_ok")).alias("username_length"),
    ]


def gate_metrics(flagged: DataFrame, *group_cols: str) -> DataFrame:
    """The gate's counters per group (for example per batch id), or over all rows."""
    if group_cols:
        return flagged.groupBy(*group_cols).agg(*gate_metric_aggs())
    return flagged.agg(*gate_metric_aggs())
