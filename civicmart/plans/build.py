"""The warehouse build job: stage, model, cluster and check, storing every table.

Tables are written in dependency order, each as a new version stamped with
``_loaded_at``; every later model reads the stored tables of earlier
steps, which cuts the lineage (and the planning cost) of the deep marts and
lets a rerun after a stop rebuild the same tables. Ledgers, fiscal facts and
marts have a folder for each year.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame

from civicmart.operators.quality import enforce
from civicmart.plans import clusters
from civicmart.plans.checks import default_suite, run_quality_suite
from civicmart.plans.staging import loaded_at
from civicmart.plans.warehouse import Warehouse
from civicmart.sources.catalog import Catalog
from civicmart.sources.versioned import VersionedTable

STAGING = ["stg_municipios", "stg_populacao", "stg_idhm", "stg_eleicoes", "stg_despesas", "stg_receitas",
           "stg_transferencias", "stg_ideb", "stg_nascimentos"]
DIMENSIONS = ["dim_calendario", "dim_municipio", "dim_mandato_prefeito"]
FACTS = ["fct_indicadores_sociais", "fct_eleicoes", "fct_financas_municipais", "fct_transferencias_federais"]
MARTS = ["mart_dependencia_fiscal", "mart_eficiencia_municipal"]
TABLES = STAGING + DIMENSIONS + FACTS + MARTS

FISCAL = ["fct_financas_municipais", "fct_transferencias_federais", *MARTS]
LEDGERS = ["stg_despesas", "stg_receitas", "stg_transferencias"]
#: What questions about fiscal years are answered from.
ANSWERS = ["dim_calendario", "dim_municipio", "fct_indicadores_sociais", *FISCAL]
# Sort order inside each file, so that code filters skip row groups by their statistics.
SORT_KEYS = {
    **dict.fromkeys(FISCAL, ["id_municipio"]),
    "fct_eleicoes": ["ano", "id_municipio"],
    "fct_indicadores_sociais": ["ano", "id_municipio"],
    "dim_mandato_prefeito": ["id_municipio", "ano_eleicao"],
    "dim_calendario": ["ano"],
}


def _stamped(df: DataFrame) -> DataFrame:
    return df if "_loaded_at" in df.columns else df.select("*", loaded_at())


def store(w: Warehouse, catalog: Catalog, name: str, df: DataFrame) -> DataFrame:
    """Write one model and make the warehouse read the stored copy from now on; ledgers and fiscal tables by year."""
    catalog.write(name, _stamped(df), name in FISCAL + LEDGERS, SORT_KEYS.get(name))
    w.__dict__[name] = stored = catalog.read(name)
    return stored


def store_models(w: Warehouse, root: str, names: list[str]) -> Warehouse:
    """Store the named models, in an order in which none needs a later one, and answer from them."""
    catalog, w.stored_by_job = Catalog(w.spark, root), True
    for name in names:
        store(w, catalog, name, getattr(w, name))
    catalog.commit()
    return open_warehouse(w, root)


def build_warehouse(w: Warehouse, root: str, n_init: int = 10, suite=None) -> DataFrame:
    """Build and store every table under ``root``, run the check suite, and report stored row counts.

    Each build writes new versions, so tables that an earlier one stored stay readable, also by this build. The
    catalog is stored last: ``open_warehouse`` reads what the newest one lists. Raises ``QualityError`` when an
    error-severity check fails; warnings are in the stored ``quality_results`` table. One build of a root may run
    at a time.
    """
    catalog, w.stored_by_job = Catalog(w.spark, root), True
    stored = {name: store(w, catalog, name, getattr(w, name)) for name in TABLES}
    exports = os.path.join(root, "segmentation", f"build-{catalog.version + 1}")
    assignments = clusters.segment_municipalities(w, exports, n_init=n_init)
    stored["mart_cluster_analysis"] = store(w, catalog, "mart_cluster_analysis",
                                            clusters.mart_cluster_analysis(assignments, w))
    results = VersionedTable(w.spark, os.path.join(root, "quality_results"))
    results.write(run_quality_suite(stored, w.spark, suite if suite is not None else default_suite()),
                  catalog.version + 1)
    enforce(results.read(catalog.version + 1))
    catalog.commit()
    return catalog.row_counts()


def open_warehouse(w: Warehouse, root: str) -> Warehouse:
    """Make ``w`` answer from the tables that were last completed under ``root`` instead of the raw tables."""
    catalog = Catalog(w.spark, root)
    if not catalog.version:
        raise FileNotFoundError(f"no complete build under {root}")
    for name in catalog.tables:
        _read_stored(w, catalog, name)
    return w


def _read_stored(w: Warehouse, catalog: Catalog, name: str) -> DataFrame:
    w.__dict__[name] = stored = catalog.read(name)
    w.latest_years[name] = catalog.latest_year(name)
    return stored


def keep_models(w: Warehouse, root: str, names: list[str]) -> Warehouse:
    """Make ``w`` answer from the named models under ``root``; each is stored when a question first needs it.

    A question about one mart thus never waits for the other. The named models it is built from are stored as well.
    """
    def keep(name: str, df: DataFrame) -> DataFrame:
        if name not in names:
            return w.panel(df)
        catalog = Catalog(w.spark, root)  # as it is now: another question may have stored the model meanwhile
        if name not in catalog.tables:
            store(w, catalog, name, df)
            catalog.commit()
        return _read_stored(w, catalog, name)

    w.keep = keep
    return open_warehouse(w, root) if Catalog(w.spark, root).version else w
