"""Runnable jobs: each takes a Spark session and the folder of raw tables and returns a DataFrame.

These are the entry points a scheduler or notebook calls.  Every job reads
the raw Parquet tables under ``root`` and builds its answer lazily through
the warehouse models, so the caller decides when (and where) it runs.  Jobs
that store tables write under the session's shared checkpoint folder.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from civicmart.plans import analytics, checks, clusters, fiscal, staging, studies
from civicmart.plans.build import ANSWERS, keep_models
from civicmart.plans.build import build_warehouse as _build
from civicmart.plans.build import open_warehouse as _open
from civicmart.plans.refresh import refresh_warehouse
from civicmart.plans.warehouse import Warehouse
from civicmart.sources.groups import ingest_group
from civicmart.sources.ingest import extract_all
from civicmart.sources.ingest import table_info as _table_info
from civicmart.sources.raw import RAW_TABLES, table_path
from civicmart.sources.storage import source_name, source_state, workspace


def warehouse(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse.from_folder(spark, root)


def open_stored(spark: SparkSession, root: str) -> Warehouse:
    """The warehouse that ``build_warehouse`` last stored for the raw tables under ``root``, in any session."""
    return _open(warehouse(spark, root), workspace(spark, "warehouse", source_name(root)))


def refresh_stored(spark: SparkSession, root: str, new_expenses: DataFrame, new_revenues: DataFrame) -> list[int]:
    """Update what ``build_warehouse`` stored for ``root`` after these ledger lines arrived there; the changed years."""
    return refresh_warehouse(warehouse(spark, root), workspace(spark, "warehouse", source_name(root)), new_expenses,
                             new_revenues)


def answering(spark: SparkSession, root: str) -> Warehouse:
    """A warehouse whose fiscal facts and marts are stored by year, each once for each state of the raw tables.

    Questions about fiscal years are answered from these. After a change, the first one that needs a fact or mart
    builds it, so the ledgers are not read again for later ones.
    """
    state = hashlib.sha256("".join(source_state(spark, table_path(root, x)) for x in RAW_TABLES).encode()).hexdigest()
    return keep_models(warehouse(spark, root), workspace(spark, "answers", source_name(root), state[:16]), ANSWERS)


# ------------------------------------------------------------------ staging


def stg_municipios(spark, root) -> DataFrame:
    return warehouse(spark, root).stg_municipios


def stg_populacao(spark, root) -> DataFrame:
    return warehouse(spark, root).stg_populacao


def stg_idhm(spark, root) -> DataFrame:
    return warehouse(spark, root).stg_idhm


def stg_eleicoes(spark, root) -> DataFrame:
    return warehouse(spark, root).stg_eleicoes


def stg_despesas(spark, root) -> DataFrame:
    return warehouse(spark, root).stg_despesas


def stg_receitas(spark, root) -> DataFrame:
    return warehouse(spark, root).stg_receitas


def stg_transferencias(spark, root) -> DataFrame:
    return warehouse(spark, root).stg_transferencias


def stg_ideb(spark, root) -> DataFrame:
    return warehouse(spark, root).stg_ideb


def birth_counts(spark, root) -> DataFrame:
    return warehouse(spark, root).stg_nascimentos


def mortality_counts(spark, root) -> DataFrame:
    return warehouse(spark, root).mortality_counts


def infant_mortality_rate(spark, root) -> DataFrame:
    w = warehouse(spark, root)
    return staging.infant_mortality_rate(w.raw("registros_obito"), w.raw("registros_nascimento"))


# ------------------------------------------------------------------ dimensions and facts


def dim_calendario(spark, root) -> DataFrame:
    return warehouse(spark, root).dim_calendario


def dim_municipio(spark, root) -> DataFrame:
    return warehouse(spark, root).dim_municipio


def dim_mandato_prefeito(spark, root) -> DataFrame:
    return warehouse(spark, root).dim_mandato_prefeito


def fct_indicadores_sociais(spark, root) -> DataFrame:
    return warehouse(spark, root).fct_indicadores_sociais


def fct_eleicoes(spark, root) -> DataFrame:
    return warehouse(spark, root).fct_eleicoes


def fct_financas_municipais(spark, root) -> DataFrame:
    return warehouse(spark, root).fct_financas_municipais


def fct_transferencias_federais(spark, root) -> DataFrame:
    return warehouse(spark, root).fct_transferencias_federais


# ------------------------------------------------------------------ fiscal marts and their parts


def mart_dependencia_fiscal(spark, root) -> DataFrame:
    return warehouse(spark, root).mart_dependencia_fiscal


def mart_eficiencia_municipal(spark, root) -> DataFrame:
    return warehouse(spark, root).mart_eficiencia_municipal


def dependency_national_medians(spark, root) -> DataFrame:
    return fiscal.national_medians(warehouse(spark, root).dependency_base())


def approx_dependency_medians(spark, root) -> DataFrame:
    """The benchmarks for very large panels: as no year has to fit a task, they are the exact medians there too."""
    return dependency_national_medians(spark, root)


def dependency_indices(spark, root) -> DataFrame:
    return warehouse(spark, root).mart_dependencia_fiscal.select(
        "id_municipio", "ano", "receita_propria", "receita_propria_per_capita", "dependency_ratio",
        "own_revenue_ratio", "revenue_effort_index", "relative_dependency_index", "categoria_dependencia",
        "categoria_esforco_arrecadatorio")


def dependency_ranks_and_change(spark, root) -> DataFrame:
    return warehouse(spark, root).mart_dependencia_fiscal.select(
        "id_municipio", "ano", "dependency_ratio_ano_anterior", "delta_dependency_ratio",
        "ranking_dependency_nacional", "ranking_dependency_uf", "ranking_esforco_nacional")


def efficiency_scores(spark, root) -> DataFrame:
    return warehouse(spark, root).mart_eficiencia_municipal.select(
        "id_municipio", "ano", "social_outcome_score", "outcome_percentile", "spend_score", "efficiency_index_raw",
        "fiscal_modifier", "efficiency_index", "categoria_eficiencia")


def efficiency_ranks(spark, root) -> DataFrame:
    return warehouse(spark, root).mart_eficiencia_municipal.select(
        "id_municipio", "ano", "ranking_eficiencia_nacional", "ranking_eficiencia_uf", "ranking_eficiencia_regiao",
        "ranking_eficiencia_porte", "percentile_eficiencia", "efficiency_index_ano_anterior",
        "delta_efficiency_index")


# ------------------------------------------------------------------ analytical queries


def _q(fn):
    def job(spark, root, **params):
        return fn(warehouse(spark, root), **params)

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


def _stored(fn):
    def job(spark, root, **params):
        return fn(answering(spark, root), **params)

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


get_database_stats = _q(analytics.get_database_stats)
load_municipalities_summary = _q(analytics.load_municipalities_summary)
get_municipality_profile = _q(analytics.get_municipality_profile)
load_social_indicators = _q(analytics.load_social_indicators)
get_municipality_indicators_history = _q(analytics.get_municipality_indicators_history)
get_electoral_summary = _q(analytics.get_electoral_summary)
get_financial_summary = _stored(analytics.get_financial_summary)
get_correlation_data = _q(analytics.get_correlation_data)
get_regional_summary = _q(analytics.get_regional_summary)
get_state_summary = _q(analytics.get_state_summary)
list_areas = _q(analytics.list_areas)
selection_kpis = _q(analytics.selection_kpis)
search_municipalities = _q(analytics.search_municipalities)
get_rankings = _q(analytics.get_rankings)
best_or_worst = _q(analytics.best_or_worst)
indicator_by_region = _q(analytics.indicator_by_region)
describe_indicators = _q(analytics.describe_indicators)
category_shares = _q(analytics.category_shares)
indicator_correlations = _q(analytics.indicator_correlations)
ols_trend = _q(analytics.ols_trend)
indicator_histogram = _q(analytics.indicator_histogram)
box_summary = _q(analytics.box_summary)
idhm_change = _q(analytics.idhm_change)
get_municipality_map_data = _stored(analytics.get_municipality_map_data)
get_state_metrics = _stored(analytics.get_state_metrics)
get_region_metrics = _stored(analytics.get_region_metrics)
top_bottom = _stored(analytics.top_bottom)
most_populous_summary = _stored(analytics.most_populous_summary)
get_dependency_rankings = _stored(analytics.get_dependency_rankings)
get_efficiency_rankings = _stored(analytics.get_efficiency_rankings)
get_dependency_vs_efficiency = _stored(analytics.get_dependency_vs_efficiency)
fiscal_quadrant_counts = _stored(analytics.fiscal_quadrant_counts)
get_fiscal_comparison_by_region = _stored(analytics.get_fiscal_comparison_by_region)
fiscal_kpis = _stored(analytics.fiscal_kpis)
get_transfer_breakdown = _stored(analytics.get_transfer_breakdown)
get_dependency_trend = _stored(analytics.get_dependency_trend)
get_mandate_history = _q(analytics.get_mandate_history)
get_municipality_fiscal_profile = _stored(analytics.get_municipality_fiscal_profile)
trend_by_mandate = _stored(analytics.trend_by_mandate)
approx_indicator_quantiles = _stored(analytics.approx_indicator_quantiles)
school_quality_by_state = _q(analytics.school_quality_by_state)
election_competition_summary = _q(analytics.election_competition_summary)
get_transfer_trend = _stored(studies.get_transfer_trend)
electoral_turnover_by_region = _q(studies.electoral_turnover_by_region)
school_quality_vs_spending = _stored(studies.school_quality_vs_spending)
mortality_by_cause_trend = _q(studies.mortality_by_cause_trend)
spending_by_function = _q(studies.spending_by_function)
incumbent_reelection = _q(studies.incumbent_reelection)
party_dominance_by_development = _q(studies.party_dominance_by_development)
candidate_representation = _q(studies.candidate_representation)
regional_indicator_histograms = _q(studies.regional_indicator_histograms)
trend_lines_by_size_class = _q(studies.trend_lines_by_size_class)
mandate_outcomes = _stored(studies.mandate_outcomes)


# ------------------------------------------------------------------ data quality

check_municipality_codes = _q(checks.check_municipality_codes)
check_orphan_municipalities = _q(checks.check_orphan_municipalities)
check_grain_uniqueness = _q(checks.check_grain_uniqueness)
check_value_ranges = _q(checks.check_value_ranges)
check_accepted_values = _q(checks.check_accepted_values)
check_years = _q(checks.check_years)
check_row_counts = _q(checks.check_row_counts)
source_freshness = _q(checks.source_freshness)


def run_quality_suite(spark, root) -> DataFrame:
    """The default suite over the staged tables and the stored fiscal marts (results only; see build_warehouse)."""
    w = answering(spark, root)
    suite = checks.default_suite()
    tables = {n: getattr(w, n) for n in {c.table for c in suite} - {"mart_cluster_analysis"}}
    tables["mart_cluster_analysis"] = clusters.mart_cluster_analysis(clusters.fit_assignments(w), w)
    return checks.run_quality_suite(tables, spark, suite)


# ------------------------------------------------------------------ clustering


def clustering_features(spark, root) -> DataFrame:
    from civicmart.operators.clustering import prepare_features

    return prepare_features(warehouse(spark, root).dim_municipio)


def segment_municipalities(spark, root, n_init: int = 10) -> DataFrame:
    return clusters.segment_municipalities(warehouse(spark, root), workspace(spark, "segmentation", uuid.uuid4().hex),
                                           n_init=n_init)


def find_optimal_clusters(spark, root, max_k: int = 10, n_init: int = 10) -> DataFrame:
    return clusters.find_optimal_clusters(warehouse(spark, root), max_k=max_k, n_init=n_init)


def mart_cluster_analysis(spark, root, n_init: int = 10) -> DataFrame:
    w = answering(spark, root)
    return clusters.mart_cluster_analysis(clusters.fit_assignments(w, n_init=n_init), w)


# ------------------------------------------------------------------ storage


def ingest_raw_sources(spark, root, force: bool = False) -> DataFrame:
    return extract_all(spark, root, workspace(spark, "raw", source_name(root)), force=force)


def ingest_source_group(spark, root, group: str = "political-economy", source: str | None = None) -> DataFrame:
    return ingest_group(spark, root, workspace(spark, "raw", source_name(root)), group, source)


def table_info(spark, root) -> DataFrame:
    return _table_info(spark, root, RAW_TABLES)


def build_warehouse(spark, root, n_init: int = 10) -> DataFrame:
    return _build(warehouse(spark, root), workspace(spark, "warehouse", source_name(root)), n_init=n_init)
