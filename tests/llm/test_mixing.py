import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import mixing

GREEK, LATIN = "καλημέρα σας κόσμε ", "good morning to the world "


def corpus(spark):
    rows = [(i, LATIN * 5, "en", None) for i in range(300)] + [(1000 + i, GREEK * 5, "el", None) for i in range(40)]
    rows += [(2000 + i, GREEK * 5, None, None) for i in range(20)] + [(3000, None, None, None), (3001, "", "en", None), (3002, LATIN * 3 + GREEK * 3, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, mix_copy int")


def test_rates_reach_the_targets(spark):
    docs = corpus(spark)
    names, weights = mixing.learned_domains(docs, "lang", "text", "doc_id")
    assert names == ["el", "en"]
    scored = docs.select("doc_id", mixing.posteriors_of(F.col("text"), weights, 2).alias("p")).cache()
    targets = np.array([900.0, 2100.0])
    for least in (0.0,):
        rates = scored.withColumn("rate", mixing.fit_rates(scored, "p", 2, targets, least)).collect()
        found = [sum(r.rate * r.p.tokens * r.p[f"p{i}"] for r in rates) for i in (0, 1)]
        assert np.allclose(found, targets, rtol=0.01) and min(r.rate for r in rates) >= 0
    by_id = {r.doc_id: r for r in rates}
    assert by_id[2000].p.p0 > 0.9 and 0.1 < by_id[3002].p.p0 < 0.9


def test_mixed_keeps_every_document_and_lifts_small_domains(spark):
    docs = corpus(spark)
    mixed = mixing.mixed(docs)
    assert mixed.columns == docs.columns
    times = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert len(times) == docs.count()
    greek = [times[1000 + i] for i in range(40)]
    assert sum(greek) > 50 and sum(times[i] for i in range(300)) < 330


def test_mixed_reaches_wanted_shares(spark):
    docs = corpus(spark).filter("lang is not null and text != ''")
    words = {r[0]: r[1] for r in mixing.mixed(docs, shares={"el": 1, "en": 1}).groupBy("lang").agg(F.sum(F.size(F.split(F.trim("text"), " ")))).collect()}
    assert 0.4 < words["el"] / sum(words.values()) < 0.6


def test_without_labels_or_rows_nothing_changes(spark):
    docs = corpus(spark).withColumn("lang", F.lit(None).cast("string"))
    assert mixing.mixed(docs).count() == docs.count()
    assert mixing.mixed(docs.limit(0)).count() == 0


def test_rare_domains_have_exact_totals(spark, tmp_path):
    # Made-up texts: 30 labelled and 5 unlabelled ones in a rare language, and 2 in one too rare to learn.
    thai, georgian = "สวัสดี ชาวโลก " * 5, "გამარჯობა მსოფლიო " * 5
    common = spark.range(40000).selectExpr("id as doc_id", f"repeat('{LATIN}', 5) as text", "'en' as lang")
    rare = [(50000 + i, thai, "th" if i < 30 else None) for i in range(35)] + [(60000 + i, georgian, "ka") for i in range(2)]
    docs = common.unionByName(spark.createDataFrame(rare, "doc_id long, text string, lang string"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    words = {"en": 40000 * 25, "th": 350, "ka": 20}

    def totals(shares=None):
        rates = mixing.document_rates(spark, str(tmp_path), shares).selectExpr("explode(domains) as (name, p)", "rate * n_words as words")
        return {r[0]: r[1] for r in rates.groupBy("name").agg(F.sum(F.col("p") * F.col("words"))).collect()}

    assert totals() == pytest.approx({n: w**0.7 * words["en"] ** 0.3 for n, w in words.items()}, rel=0.01)
    every = sum(words.values())
    assert totals({"en": 8, "th": 1, "ka": 1}) == pytest.approx({"en": 0.8 * every, "th": 0.1 * every, "ka": 0.1 * every}, rel=0.01)
    with pytest.raises(ValueError, match="xx"):
        totals({"en": 1, "xx": 1})
    times = {r[0]: r[1] for r in mixing.mixed(docs).groupBy("lang").count().collect()}
    assert times["en"] == 40000 and times["th"] > 200 and times["ka"] > 20


def test_the_rate_stays_one_expression_however_many_steps_it_takes(spark):
    scored = spark.createDataFrame([((90, 0.9, 0.1),), ((10, 0.2, 0.8),)], "posterior struct<tokens long, p0 double, p1 double>")
    plan = scored.select(mixing.fit_rates(scored, "posterior", 2).alias("rate"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("greatest(") == 1
