"""Ingest profile: judge flattened API results by their JSON types and values.

Unlike the stream profile, which sees only text, the ingest rules see each
field's JSON type, so a null optional field or a number in a text field is
rejected here. Every flag is a built-in expression that is never null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.json_leaves import as_text, is_boolean, is_falsy, is_integer, is_string
from tidemark.functions.text import code_points, full_match
from tidemark.presets import (
    DATE_PATTERN, EMAIL_PATTERN, GENDER_VALUES, INTEGER_OR_STRING_FIELDS, PROFILE_FIELDS,
    REQUIRED_FIELDS, USERNAME_MAX_LENGTH, USERNAME_MIN_LENGTH,
)

# Ingest rule flags, in verdict order.
VERDICT_FLAGS = (
    "required_fields", "email_format", "date_format", "username_unique", "valid_data_types", "valid_constraints",
)

GENDER_MESSAGE = "Value must be one of: " + ", ".join(GENDER_VALUES)
MIN_LENGTH_MESSAGE = f"Minimum length: {USERNAME_MIN_LENGTH}"
MAX_LENGTH_MESSAGE = f"Maximum length: {USERNAME_MAX_LENGTH}"


def _v(field: str) -> Column:
    return F.col(f"_v_{field}")


def required_fields(fields: tuple[str, ...] = REQUIRED_FIELDS) -> Column:
    """True iff every required field is present and not null, '', 0, false, [] or {}."""
    ok = F.lit(True)
    for f in fields:
        ok = ok & ~is_falsy(_v(f))
    return ok


def email_format(pattern: str = EMAIL_PATTERN) -> Column:
    """True iff email is a JSON string fully matching the pattern."""
    return is_string(_v("email")) & F.coalesce(full_match(as_text(_v("email")), pattern), F.lit(False))


def date_format(pattern: str = DATE_PATTERN) -> Column:
    """True iff registered_date is a JSON string fully matching the timestamp shape."""
    v = _v("registered_date")
    return is_string(v) & F.coalesce(full_match(as_text(v), pattern), F.lit(False))


def type_ok(field: str) -> Column:
    """Whether one flattened field has an allowed JSON type (null never does)."""
    if field == "address":
        return F.col("address").isNotNull()
    v = _v(field)
    if field in INTEGER_OR_STRING_FIELDS:
        return is_string(v) | is_integer(v) | is_boolean(v)
    return is_string(v)


def invalid_data_types(fields: tuple[str, ...] = PROFILE_FIELDS) -> Column:
    """Fields with a disallowed type, in profile order; null when none."""
    listed = F.array_compact(F.array(*[F.when(~type_ok(f), F.lit(f)) for f in fields]))
    return F.when(F.size(listed) > 0, listed)


def gender_ok(values: tuple[str, ...] = GENDER_VALUES) -> Column:
    """True iff gender is exactly one of ``values``; null, '' and other case fail."""
    g = as_text(_v("gender"))
    return is_string(_v("gender")) & F.coalesce(g.isin(*values), F.lit(False))


def username_violation(lo: int = USERNAME_MIN_LENGTH, hi: int = USERNAME_MAX_LENGTH) -> Column:
    """Length message for a string username outside lo..hi code points; null otherwise."""
    u = _v("username")
    n = code_points(as_text(u))
    return (
        F.when(is_string(u) & (n < lo), F.lit(f"Minimum length: {lo}"))
        .when(is_string(u) & (n > hi), F.lit(f"Maximum length: {hi}"))
    )


def constraint_violations() -> Column:
    """Map of field to violation message; null when there is none."""
    entries = F.map_filter(
        F.create_map(
            F.lit("gender"), F.when(~gender_ok(), F.lit(GENDER_MESSAGE)),
            F.lit("username"), username_violation(),
        ),
        lambda k, v: v.isNotNull(),
    )
    return F.when(F.size(entries) > 0, entries)


def with_verdict(leaves: DataFrame, seen: DataFrame | None = None) -> DataFrame:
    """Add the six ingest flags, ``invalid_data_types``, ``constraint_violations`` and ``is_valid``.

    ``seen`` (a DataFrame with a ``username`` column) enables the uniqueness
    rule: a non-empty string username found in it fails. The set is not
    extended by the records themselves. The lookup is a left join on the
    key, so the seen set may be any size.
    """
    out = leaves.withColumns({
        "required_fields": required_fields(),
        "email_format": email_format(),
        "date_format": date_format(),
        "invalid_data_types": invalid_data_types(),
        "constraint_violations": constraint_violations(),
    })
    if seen is None:
        out = out.withColumn("username_unique", F.lit(True))
    else:
        names = seen.select(F.col("username").alias("_seen_name")).filter(F.col("_seen_name").isNotNull()).distinct()
        probe = F.when(is_string(_v("username")) & (as_text(_v("username")) != ""), as_text(_v("username")))
        out = (
            out.withColumn("_probe", probe)
            .join(names, F.col("_probe") == F.col("_seen_name"), "left")
            .withColumn("username_unique", F.col("_seen_name").isNull())
            .drop("_probe", "_seen_name")
        )
    out = out.withColumns({
        "valid_data_types": F.col("invalid_data_types").isNull(),
        "valid_constraints": F.col("constraint_violations").isNull(),
    })
    valid = F.lit(True)
    for flag in VERDICT_FLAGS:
        valid = valid & F.col(flag)
    return out.withColumn("is_valid", valid)
