"""Shape API results into flat profiles and message values.

Each API result is a VARIANT (``elem``). Flattening picks 11 fields out of
it; the typed leaves are kept beside the text so the ingest rules can judge
JSON types, and so encoding can keep each value's JSON type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.json_leaves import as_text, leaf
from tidemark.presets import ADDRESS_PARTS, PROFILE_FIELDS, RESULT_PATHS


def with_leaves(results: DataFrame, elem: str = "elem") -> DataFrame:
    """Add one VARIANT column ``_v_<field>`` per profile field, and ``address`` as text.

    The address is '<number> <street>, <city>, <state>, <country>', null if any
    part is null or missing: ``concat`` is null as soon as one part is.
    """
    cols = {f"_v_{name}": leaf(F.col(elem), path) for name, path in RESULT_PATHS.items()}
    number, street, city, state, country = (as_text(leaf(F.col(elem), p)) for p in ADDRESS_PARTS)
    cols["address"] = F.concat(number, F.lit(" "), street, F.lit(", "), city, F.lit(", "), state, F.lit(", "), country)
    return results.withColumns(cols)


def flat_text_columns() -> list[Column]:
    """The 11 profile columns as text, from the leaves added by :func:`with_leaves`."""
    return [(F.col("address") if f == "address" else as_text(F.col(f"_v_{f}"))).alias(f) for f in PROFILE_FIELDS]


def encoded_value(typed: bool = True) -> Column:
    """JSON object with exactly the 11 profile keys; nulls written as null.

    Values keep their JSON type (an integer postcode stays a number) when
    ``typed``; otherwise every value is written as text.
    """
    fields = [
        (F.col("address") if f == "address" else (F.col(f"_v_{f}") if typed else as_text(F.col(f"_v_{f}")))).alias(f)
        for f in PROFILE_FIELDS
    ]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})

