"""Management-bean readings to named metric samples: allowlist and ordered rename rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.presets import EXPORTED_DOMAINS


def bean_domain(bean: Column) -> Column:
    """The bean's domain: the text before the first '<'."""
    return F.substring_index(bean, "<", 1)


def allowlisted(readings: DataFrame, domains: tuple[str, ...] = EXPORTED_DOMAINS) -> DataFrame:
    """Readings whose domain is exactly one of ``domains`` (case-sensitive)."""
    return readings.filter(bean_domain(F.col("bean")).isin(*domains))


def _rule_pattern(domain: str) -> str:
    escaped = domain.replace(".", r"\.")
    return rf"\A{escaped}<type=(.+), name=(.+)><>Value\z"


def rename_rules(bean: Column, domains: tuple[str, ...] = EXPORTED_DOMAINS) -> tuple[Column, Column]:
    """(raw name, rule number): rule i names 'D<type=T, name=N><>Value' as 'D_T_N' with D's dots
    as '_'; the last rule (catch-all) keeps the whole bean."""
    name = None
    rule = None
    for i, domain in enumerate(domains, start=1):
        pattern = _rule_pattern(domain)
        hit = bean.rlike(pattern)
        renamed = F.concat(
            F.lit(domain.replace(".", "_") + "_"),
            F.regexp_extract(bean, pattern, 1), F.lit("_"), F.regexp_extract(bean, pattern, 2),
        )
        name = F.when(hit, renamed) if name is None else name.when(hit, renamed)
        rule = F.when(hit, F.lit(i)) if rule is None else rule.when(hit, F.lit(i))
    return name.otherwise(bean), rule.otherwise(F.lit(len(domains) + 1))


def sanitize(name: Column) -> Column:
    """Lower-case, turn each run of characters outside [a-z0-9_:] into '_', trim '_' at both ends."""
    cleaned = F.regexp_replace(F.lower(name), r"[^a-z0-9_:]+", "_")
    return F.regexp_replace(cleaned, r"^_+|_+$", "")


def metric_names(readings: DataFrame) -> DataFrame:
    """Distinct allowlisted beans with their exported metric name and the rule that named them."""
    beans = allowlisted(readings).select("bean").distinct()
    raw, rule = rename_rules(F.col("bean"))
    return beans.select("bean", sanitize(raw).alias("metric"), rule.cast("int").alias("rule"))


def export(readings: DataFrame) -> DataFrame:
    """Allowlisted readings as named samples (ts, instance, bean, metric, value)."""
    raw, _ = rename_rules(F.col("bean"))
    return allowlisted(readings).select("ts", "instance", "bean", sanitize(raw).alias("metric"), "value")
