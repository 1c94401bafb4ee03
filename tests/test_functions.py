"""Column expressions against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import os
import unicodedata
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from turnstile.functions import money
from turnstile.functions.text import entrance_key, fold, fold_python, full_name
from turnstile.sources.tables import read_table

# Made-up strings: precomposed and decomposed accents, mixed case, inner and edge spaces.
SAMPLES = ["Entrée Sud", "ENTRÉE SUD", "Entree Sud", "école", "ÁNA@Example.com", " Front  Desk ",
           "Çağrı", "Ølstad", "naïve café", "plain", "", "Żółw"]


def test_fold_matches_python_version(spark, sf001, odd):
    values = list(SAMPLES)
    for root in (sf001, odd):
        for table, col in [("members", "email"), ("products", "sku"), ("check_ins", "location"),
                           ("members", "last_name"), ("reviews", "comment")]:
            values += [r[0] for r in read_table(spark, root, table).select(col).distinct().collect()]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = {r.v: r.f for r in df.select("v", fold("v").alias("f")).collect()}
    for v in values:
        if v is not None:
            assert got[v] == fold_python(v), v
    decomposed = unicodedata.normalize("NFD", "Entrée Sud")
    assert spark.createDataFrame([(decomposed,)], "v string").select(fold("v")).first()[0] == "entree sud"


def test_entrance_key_cleans_case_accents_and_spaces(spark):
    df = spark.createDataFrame([(" Front  Desk ",), ("FRONT DESK",), ("Entrée Sud",), ("Entree Sud",), (None,)],
                               "v string")
    keys = [r.k for r in df.select(entrance_key("v").alias("k")).collect()]
    assert keys == ["front desk", "front desk", "entree sud", "entree sud", None]


def test_full_name_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([("Ann", "Lee"), ("Ann", None)], "a string, b string")
    assert [r.n for r in df.select(full_name("a", "b").alias("n")).collect()] == ["Ann Lee", None]


@pytest.mark.parametrize("subtotal,tax", [("1.50", "0.35"), ("10.00", "2.30"), ("0.02", "0.00"),
                                          ("0.03", "0.01"), ("-1.50", "-0.35")])
def test_tax_is_rounded_half_up(spark, subtotal, tax):
    df = spark.createDataFrame([(Decimal(subtotal),)], "s decimal(12,2)")
    assert df.select(money.tax_of("s")).first()[0] == Decimal(tax)


def test_line_total_is_exact_and_null_without_price(spark):
    df = spark.createDataFrame([(3, Decimal("19.99")), (300, Decimal("0.01")), (2, None)],
                               "qty bigint, unit_price decimal(10,2)")
    assert [r[0] for r in df.select(money.line_total()).collect()] == [Decimal("59.97"), Decimal("3.00"), None]


def test_rates_are_decimal_and_half_up(spark):
    df = spark.createDataFrame([(1, 8), (2, 3), (0, 0), (1, None)], "a bigint, b bigint")
    got = [r[0] for r in df.select(money.rounded_ratio(F.col("a"), F.col("b"), 100, 1, "decimal(8,1)")).collect()]
    assert got == [Decimal("12.5"), Decimal("66.7"), None, None]


def test_test_data_folder_is_configured():
    assert os.path.isdir(os.environ["TEST_DATA_DIR"])


def test_timestamp_literals_ignore_the_session_zone(spark, sf001):
    import datetime as dt

    from turnstile.functions import ntz
    from turnstile.plans import activity

    before = sorted(map(tuple, activity.inactive_members(spark, sf001).collect()))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        value = spark.range(1).select(ntz(dt.datetime(2025, 10, 3)).alias("t")).first().t
        after = sorted(map(tuple, activity.inactive_members(spark, sf001).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert value == dt.datetime(2025, 10, 3)
    assert before == after


def test_paths_without_a_scheme_are_on_the_default_filesystem(spark, tmp_path):
    plans = [(1, "Basic", 10, None, True, dt.datetime(2025, 1, 1))]
    spark.createDataFrame(plans, "plan_id bigint, plan_name string, monthly_fee int, description string, is_active boolean, created_at timestamp_ntz"
                          ).withColumn("monthly_fee", F.col("monthly_fee").cast("decimal(10,2)")).write.parquet(f"{tmp_path}/plans.parquet")
    settings = {"fs.defaultFS": "viewfs://gym/", "fs.viewfs.mounttable.gym.link./mounted": f"file://{tmp_path}"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        assert [r.plan_name for r in read_table(spark, "/mounted", "plans").collect()] == ["Basic"]
    finally:
        for key in settings:
            spark.conf.unset(key)
