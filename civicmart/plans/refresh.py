"""Incremental refresh of stored tables when new ledger lines arrive.

``refresh_warehouse`` updates a stored warehouse's ledgers, fiscal facts and
marts year by year. ``refresh_finance_fact`` keeps the finance fact alone. There only the municipality-years touched by new lines are rebuilt, from every
ledger line of those keys (old and new), and merged into a new version of
the stored fact; untouched rows are carried over as they are.  Because the
touched keys are recomputed from the ledgers rather than incremented, a
refresh repeated with the same new lines gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicmart.plans import fiscal
from civicmart.plans.build import FISCAL, LEDGERS, SORT_KEYS
from civicmart.plans.fiscal import finance_from_totals, ledger_totals
from civicmart.plans.staging import stg_despesas, stg_receitas
from civicmart.plans.warehouse import Warehouse
from civicmart.sources.catalog import Catalog
from civicmart.sources.storage import materialize
from civicmart.sources.versioned import VersionedTable

LEDGER_SOURCES = ["municipio_despesas_funcao", "municipio_receitas_orcamentarias"]
KEYS = ["id_municipio", "ano"]


def touched_keys(new_expenses: DataFrame, new_revenues: DataFrame) -> DataFrame:
    """Distinct municipality-years of staged new ledger lines."""
    e = stg_despesas(new_expenses).select(*KEYS)
    r = stg_receitas(new_revenues).select(*KEYS)
    return e.unionByName(r).distinct()


def rebuild_keys(w: Warehouse, keys: DataFrame) -> DataFrame:
    """Finance fact rows of the given municipality-years from all ledger lines of those keys."""
    # Totals are picked, not lines: so each task adds up what it reads, and no ledger line moves.
    totals = ledger_totals(w.stg_despesas, w.stg_receitas).join(keys, KEYS, "left_semi")
    return finance_from_totals(totals, w.stg_populacao, w.dim_municipio, w.dim_calendario)


def refresh_finance_fact(w: Warehouse, fact: VersionedTable, new_expenses: DataFrame,
                         new_revenues: DataFrame) -> int:
    """Merge rebuilt rows of touched municipality-years into a new version of the stored fact.

    ``w`` reads the full ledgers (earlier and new lines); ``new_expenses`` and
    ``new_revenues`` are the raw new lines.  Returns the new version number.
    """
    keys = touched_keys(new_expenses, new_revenues).persist()
    try:
        fresh = rebuild_keys(w, keys)
        current = fact.read()
        if current is None:
            merged = fresh
        else:
            kept = current.join(keys, KEYS, "left_anti")
            merged = kept.unionByName(fresh.select(*current.columns))
        return fact.write(merged, sort_within=KEYS)
    finally:
        keys.unpersist()


def store_finance_fact(w: Warehouse, fact: VersionedTable) -> int:
    """Write the finance fact built from all current ledger lines as a new version."""
    return fact.write(w.fct_financas_municipais, sort_within=KEYS)




def _changed_and_needed(panel: DataFrame, years: list[int]) -> tuple[list[int], list[int]]:
    """Years of a mart that new lines in ``years`` change, and those that computing them reads.

    A row also shows the change from its municipality's previous row, whatever the gap, so the year after a changed one
    changes too, and a year needs the ones before it. ``panel`` has the mart's rows; pairs of years come to the driver.
    """
    previous = F.lag("ano").over(Window.partitionBy("id_municipio").orderBy("ano"))
    pairs = panel.select("ano", previous.alias("before")).distinct().collect()
    changed = {r.ano for r in pairs if any(r.ano == y or (r.before is None or r.before <= y) and y < r.ano for y in years)}
    changed |= set(years)
    return sorted(changed), sorted(changed | {r.before for r in pairs if r.ano in changed and r.before is not None})


def refresh_warehouse(w: Warehouse, root: str, new_expenses: DataFrame, new_revenues: DataFrame) -> list[int]:
    """Update the warehouse stored under ``root`` for newly arrived ledger lines; returns the marts' changed years.

    ``w`` reads the full ledgers, earlier and new lines; ``new_expenses`` and ``new_revenues`` have the new raw lines
    alone. Staged ledgers and fiscal facts are rebuilt for the years that these lines are of, both fiscal marts for
    those and for the years whose previous one changed. Dimensions are read as stored. All tables change over together
    when the last one is complete, and a repeated refresh leaves the same rows.
    """
    catalog = Catalog(w.spark, root)
    arrived = stg_despesas(new_expenses).select("ano").union(stg_receitas(new_revenues).select("ano")).distinct()
    years = sorted(r.ano for r in arrived.collect())
    if not years:
        return []

    def of_years(name: str) -> DataFrame:
        return w.raw(name).where(F.col("ano").isin(years)) if name in LEDGER_SOURCES else w.raw(name)

    fresh = Warehouse(w.spark, of_years)
    fresh.stored_by_job = True
    for name in ("dim_calendario", "dim_municipio", "fct_indicadores_sociais"):
        fresh.__dict__[name] = catalog.read(name)
    for name in [*LEDGERS, *FISCAL[:2]]:
        if name in catalog.tables:
            catalog.write(name, getattr(fresh, name), True, SORT_KEYS.get(name), years)
    finance, transfers = (catalog.read(name) for name in FISCAL[:2])
    social, cities = fresh.fct_indicadores_sociais, fresh.dim_municipio
    marts = {
        "mart_dependencia_fiscal": (
            fiscal.dependency_base(finance, transfers).join(cities, F.col("id_municipio") == F.col("id_municipio_ibge"), "semi"),
            lambda some: fiscal.mart_dependencia_fiscal(some, transfers, cities, materialize)),
        "mart_eficiencia_municipal": (
            fiscal.efficiency_base(finance, social, cities),
            lambda some: fiscal.mart_eficiencia_municipal(some, social, cities, materialize)),
    }
    all_changed: set[int] = set()
    for name, (panel, mart) in marts.items():
        changed, needed = _changed_and_needed(panel, years)
        rows = mart(finance.where(F.col("ano").isin(needed))).where(F.col("ano").isin(changed))
        catalog.write(name, rows, True, SORT_KEYS.get(name), changed)
        all_changed.update(changed)
    catalog.commit()
    return sorted(all_changed)
