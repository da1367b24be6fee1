"""Ranks and medians from value ranges equal those of plain windows and of Python, ties, nulls and hot values included."""

from __future__ import annotations

import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from civicmart.operators.ranking import Rank, exact_medians, scoped_ranks


@pytest.fixture(scope="module")
def rows():
    dice, made = random.Random(11), []
    for i in range(4000):
        # 7.0 is a hot value; some are negative, missing, or differ in the last digits only.
        v = dice.choice([7.0, 7.0, float(dice.randint(-400, 400)), dice.random(), 0.5 + i * 1e-12, 1e9 * dice.random(), None])
        made.append((i, 2013 + i % 3, dice.choice(["SP", "MG", None]), v))
    return made + [(9000, 2020, "SP", 1.0), (9001, 2021, "SP", None), (9002, 2021, "MG", None)]


@pytest.fixture(scope="module")
def df(spark, rows):
    return spark.createDataFrame(rows, "id_municipio int, ano int, uf string, v double")


@pytest.mark.parametrize("descending", [False, True])
def test_ranks_equal_window_ranks(df, descending):
    order = F.col("v").desc_nulls_last() if descending else F.col("v").asc_nulls_last()
    year, state = (Window.partitionBy(*x).orderBy(order) for x in (["ano"], ["ano", "uf"]))
    want = df.select("id_municipio", F.rank().over(year), F.percent_rank().over(year), F.rank().over(state), F.percent_rank().over(state))
    ranks = [Rank("r", (), descending, "p"), Rank("s", ("uf",), descending, "q")]
    got = scoped_ranks(df, F.col("v"), ranks)
    assert got.columns == [*df.columns, "r", "p", "s", "q"]
    assert sorted(map(tuple, got.select("id_municipio", "r", "p", "s", "q").collect())) == sorted(map(tuple, want.collect()))
    assert scoped_ranks(df.limit(0), F.col("v"), ranks).count() == 0


def test_medians_are_exact(df, rows):
    held = defaultdict(list)
    for _, year, _, v in rows:
        held[year].append(v)
    found = {r.ano: (r.m, r.half) for r in exact_medians(df, {"m": F.col("v"), "half": F.col("v") / 2}).collect()}
    medians = {year: statistics.median(known) if (known := [x for x in all_ if x is not None]) else None for year, all_ in held.items()}
    assert found == {year: (m, None if m is None else pytest.approx(m / 2, rel=1e-15)) for year, m in medians.items()}
    assert exact_medians(df.limit(0), {"m": F.col("v")}).count() == 0


def test_medians_of_many_municipalities(spark):
    dice = random.Random(2)
    values = [(2000 + y, dice.lognormvariate(3, 1)) for y in range(6) for _ in range(5570 + y % 2)]
    found = exact_medians(spark.createDataFrame(values, "ano int, v double"), {"m": F.col("v")})
    assert {r.ano: r.m for r in found.collect()} == {
        y: pytest.approx(statistics.median(v for year, v in values if year == y), rel=1e-15) for y in range(2000, 2006)}
