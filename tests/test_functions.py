"""Scalar functions, bands and pattern rules on small hand-built rows."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from civicmart.functions import bands, numeric, rules


def one(spark, expr, schema="x double", rows=((None,),)):
    return [r[0] for r in spark.createDataFrame(list(rows), schema).select(expr.alias("v")).collect()]


def test_band_thresholds_and_null_labels(spark):
    df = spark.createDataFrame([(0.8, 0.2, 5000), (None, None, None)], "i double, v double, p long")
    r = df.select(
        bands.classify_idhm(F.col("i")).alias("a"), bands.classify_ivs(F.col("v")).alias("b"),
        bands.classify_porte_municipio(F.col("p")).alias("c"),
        bands.classify_porte_municipio(F.col("p"), null_label="Metrópole (500k+)").alias("d"),
        bands.classify_idhm(F.col("i"), null_label="Muito Baixo").alias("e"),
    ).collect()
    assert tuple(r[0]) == ("Muito Alto", "Muito Baixa", "Pequeno (5k-20k)", "Pequeno (5k-20k)", "Muito Alto")
    assert tuple(r[1]) == (None, None, None, "Metrópole (500k+)", "Muito Baixo")


def test_rounding_is_half_away_from_zero_on_the_scaled_double(spark):
    vals = one(spark, numeric.round_half(F.col("x"), 2), rows=[(1.005,), (2.675,), (-2.5,), (0.125,)])
    # 1.005 * 100 is 100.49999... in binary and rounds down; 2.675 * 100 lands exactly on 267.5 and
    # rounds up; -2.5 and 0.125 are exact and round away from zero.
    assert vals == [1.0, 2.68, -2.5, 0.13]


def test_guarded_quotients(spark):
    df = spark.createDataFrame([(600.0, 10), (5.0, 0), (5.0, None)], "v double, p long")
    got = [r[0] for r in df.select(numeric.per_capita(F.col("v"), F.col("p"))).collect()]
    assert got == [60.0, None, None]
    got = [r[0] for r in df.select(numeric.safe_percentage(F.col("v"), F.col("p"))).collect()]
    assert got == [6000.0, None, None]


def test_social_outcome_takes_missing_vulnerability_as_half(spark):
    from civicmart.plans.fiscal import social_outcome

    df = spark.createDataFrame([(Decimal("0.8000"), None, Decimal("0.4000"))], "i decimal(5,4), v decimal(5,4), g decimal(5,4)")
    assert df.select(social_outcome(F.col("i"), F.col("v"), F.col("g"))).first()[0] == Decimal("0.6500")


def test_fiscal_modifier_steps(spark):
    rows = [(301.0,), (300.0,), (100.0,), (0.5,), (0.0,), (-100.0,), (-300.0,), (None,)]
    assert one(spark, bands.fiscal_modifier(F.col("x")), rows=rows) == [5, 3, 1, 1, -1, -3, -5, -5]


def test_correlation_reading(spark):
    rows = [(0.0,), (0.75,), (-0.45,), (0.19,)]
    assert one(spark, bands.interpret_correlation(F.col("x")), rows=rows) == [
        "Muito fraca negativa", "Forte positiva", "Moderada negativa", "Muito fraca positiva"]


def test_transfer_rules_first_match_on_text_or_code(spark):
    df = spark.createDataFrame([("FUNDEB", "1.1.7.1.1.51.0"), ("Taxa de Arbitragem", "9.9"), ("Outra", "1.1.7.2.9"),
                                ("Outra", "2.0")], "t string, c string")
    got = [r[0] for r in df.select(rules.transfer_type(F.col("t"), F.col("c"))).collect()]
    assert got == ["FPM", "ITR", "OUTRAS_FEDERAIS", None]


ALPHABET = "ab%c"


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="abc", max_size=8), min_size=1, max_size=20),
       st.text(alphabet=ALPHABET, max_size=6))
def test_like_by_parts_equals_like(spark, texts, pattern):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(rules.like_by_parts(F.col("t"), pattern).alias("a"), F.col("t").like(pattern).alias("b")).collect()
    assert all(r["a"] == r["b"] for r in got), (pattern, [tuple(r) for r in got])


def test_mandate_period_label(spark):
    assert one(spark, bands.mandate_period(F.col("x")), schema="x int", rows=[(2020,)]) == ["2021-2024"]
