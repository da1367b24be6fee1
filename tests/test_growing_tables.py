"""Large tables: what is not asked for is not built, lines are not sorted or moved, and little is shuffled or collected."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from civicmart.operators.ranking import value_range
from civicmart.plans import fiscal, studies
from civicmart.plans.build import ANSWERS, keep_models
from civicmart.plans.refresh import rebuild_keys
from civicmart.plans.staging import stg_transferencias
from civicmart.plans.warehouse import Warehouse
from civicmart.sources.catalog import Catalog
from conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_question_stores_only_the_models_it_needs(spark, tmp_path):
    root = str(tmp_path / "answers")
    first = studies.school_quality_vs_spending(keep_models(Warehouse.from_folder(spark, data_dir("sf0.001")), root, ANSWERS))
    needed = {"dim_municipio", "fct_indicadores_sociais", "fct_financas_municipais", "mart_eficiencia_municipal"}
    assert set(Catalog(spark, root).tables) == needed
    again = keep_models(Warehouse.from_folder(spark, data_dir("sf0.001")), root, ANSWERS)
    assert sorted(map(str, studies.school_quality_vs_spending(again).collect())) == sorted(map(str, first.collect()))
    assert set(Catalog(spark, root).tables) == needed
    assert again.mart_dependencia_fiscal.count() > 0
    assert set(Catalog(spark, root).tables) == needed | {"fct_transferencias_federais", "mart_dependencia_fiscal"}


def test_ledger_lines_are_totalled_without_sorting_them(spark):
    w = Warehouse.from_folder(spark, data_dir("sf0.001"))
    below_first_exchange = _plan(stg_transferencias(w.raw("municipio_receitas_orcamentarias"))).split("Exchange")[-1]
    assert "HashAggregate" in below_first_exchange and "ObjectHashAggregate" not in below_first_exchange


def test_ranks_move_only_what_they_compare(spark):
    w, stored = Warehouse.from_folder(spark, data_dir("sf0.001")), []

    def shared(df):
        stored.append(len(df.columns))
        return w.panel(df)

    fiscal.mart_dependencia_fiscal(w.fct_financas_municipais, w.fct_transferencias_federais, w.dim_municipio, shared)
    assert len(stored) == 3 and max(stored[1:]) <= 6


def test_a_year_has_few_value_ranges(spark):
    values = spark.range(200_000).select((F.col("id") / 10).alias("v"))
    assert values.select(value_range(F.col("v"))).distinct().count() < 2_100


def test_touched_totals_are_picked_after_adding_up(spark):
    w = Warehouse.from_folder(spark, data_dir("sf0.001"))
    keys = w.stg_despesas.select("id_municipio", "ano").distinct()
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = _plan(rebuild_keys(w, keys))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.index("LeftSemi") < plan.index("FullOuter")
