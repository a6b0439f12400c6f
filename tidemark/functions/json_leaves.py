"""Typed access to JSON leaves held in a VARIANT column.

Ingest rules need to tell a JSON string from a number, boolean, null or a
missing key, which a text schema erases, so API results stay variants until
they have been judged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def leaf(doc: Column, path: str) -> Column:
    """The variant at ``path``; SQL null when the path is missing or ``doc`` is not an object."""
    return F.try_variant_get(doc, path, "variant")


def json_type(value: Column) -> Column:
    """Variant type name ('STRING', 'BIGINT', 'DECIMAL(p,s)', 'DOUBLE', 'BOOLEAN',
    'VOID' for JSON null, 'OBJECT<...>', 'ARRAY<...>'); null when missing."""
    return F.schema_of_variant(value)


def as_text(value: Column) -> Column:
    """Strings as they are, numbers and booleans as JSON text, nested values as JSON text;
    null for JSON null and missing values. Numbers from 0.0001 to 1e16 have no exponent."""
    text = F.try_variant_get(value, "$", "string")
    plain = F.regexp_replace(text.try_cast("decimal(38,21)").cast("string"), "(?<=[.][0-9]{1,21})0+$", "")
    return F.when(text.rlike("[0-9]E(-4|[0-9]|1[0-5])$") & (json_type(value) == "DOUBLE"), plain).otherwise(text)


def is_string(value: Column) -> Column:
    """True iff the value is a JSON string; never null."""
    return F.coalesce(json_type(value) == F.lit("STRING"), F.lit(False))


def is_integer(value: Column) -> Column:
    """True iff the value is a JSON integer (no fraction or exponent); never null."""
    t = json_type(value)
    return F.coalesce(
        t.isin("TINYINT", "SMALLINT", "INT", "BIGINT") | t.rlike(r"^DECIMAL\(\d+,0\)$"),
        F.lit(False),
    )


def is_boolean(value: Column) -> Column:
    """True iff the value is a JSON boolean; never null."""
    return F.coalesce(json_type(value) == F.lit("BOOLEAN"), F.lit(False))


def is_number(value: Column) -> Column:
    """True iff the value is any JSON number; never null."""
    t = json_type(value)
    return F.coalesce(
        t.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE") | t.startswith("DECIMAL"),
        F.lit(False),
    )


def is_falsy(value: Column) -> Column:
    """True for a missing value, JSON null, '', a zero number, false, [] or {}; never null."""
    text = F.to_json(value)
    zero = is_number(value) & F.coalesce(F.try_variant_get(value, "$", "double") == 0, F.lit(False))
    return F.coalesce(
        value.isNull() | text.isin("null", '""', "false", "[]", "{}") | zero,
        F.lit(True),
    )
