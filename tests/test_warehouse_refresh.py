"""A refreshed warehouse equals one built from all lines at once, and opens one year where one is asked for."""

from __future__ import annotations

from pyspark.sql import functions as F

from civicmart import jobs
from civicmart.plans import analytics
from civicmart.plans.build import ANSWERS, FISCAL, LEDGERS, open_warehouse, store_models
from civicmart.plans.refresh import LEDGER_SOURCES, refresh_warehouse
from civicmart.plans.warehouse import Warehouse
from civicmart.sources.raw import scan_raw
from conftest import data_dir


def test_refresh_equals_a_full_build(spark, tmp_path):
    folder, root = data_dir("odd"), str(tmp_path / "warehouse")
    late = F.coalesce((F.col("ano") == 2016) | (F.col("ano") > 2021), F.lit(False))

    def ledgers(keep):
        return Warehouse(spark, lambda x: scan_raw(spark, folder, x).where(keep) if x in LEDGER_SOURCES else scan_raw(spark, folder, x))

    store_models(ledgers(~late), root, ["stg_despesas", *ANSWERS])
    earlier = open_warehouse(ledgers(F.lit(True)), root)
    years = {r.ano for r in earlier.mart_dependencia_fiscal.select("ano").distinct().collect()}
    assert 2015 in years and not years & {2016, 2022, 2023}
    new = [scan_raw(spark, folder, x).where(late) for x in LEDGER_SOURCES]
    full = Warehouse.from_folder(spark, folder)
    for _ in range(2):
        changed = refresh_warehouse(full, root, *new)
        assert {2016, 2017, 2022, 2023} <= set(changed) and 2013 not in changed
        stored = open_warehouse(ledgers(F.lit(True)), root)
        for name in ["stg_despesas", *FISCAL]:
            want, got = (getattr(x, name).drop("_loaded_at") for x in (full, stored))
            got = got.select(want.columns)
            assert got.count() == want.count() and got.exceptAll(want).count() == want.exceptAll(got).count() == 0, name
    assert {r.ano for r in earlier.mart_dependencia_fiscal.select("ano").distinct().collect()} == years
    nothing = [x.limit(0) for x in new]
    assert refresh_warehouse(full, root, *nothing) == [] and set(LEDGERS) - set(stored.latest_years) == {"stg_receitas", "stg_transferencias"}


def test_answers_come_from_one_year_of_the_stored_marts(spark):
    folder = data_dir("sf0.001")
    want = Warehouse.from_folder(spark, folder)
    for query in (analytics.get_municipality_map_data, analytics.get_transfer_breakdown, analytics.get_dependency_trend):
        got = getattr(jobs, query.__name__)(spark, folder)
        assert sorted(map(str, got.collect())) == sorted(map(str, query(want).collect()))
    rankings = jobs.get_dependency_rankings(spark, folder, year=2020)
    plan = rankings._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(ano" in plan and "municipio_despesas_funcao" not in plan
