"""Cluster reports, profiles and single checks against rows worked out by hand.

Municipalities, mayors and figures are made up for the tests.
"""

from __future__ import annotations

import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from civicmart import jobs
from civicmart.functions import keys
from civicmart.operators import clustering, stats
from civicmart.plans import analytics, clusters
from civicmart.plans.warehouse import Warehouse
from conftest import data_dir

TOP, LAST = "Polos de Desenvolvimento", "Criticos"
UP, DOWN, STABLE = "Potencial Promocao", "Risco Rebaixamento", "Estavel"


@pytest.fixture(scope="module")
def w(spark):
    towns = [
        ("1", "Alta", "SP", "Sudeste", 100, "0.80", "0.20", "0.40", "1000"),
        ("2", "Bela", "SP", "Sudeste", 200, "0.70", "0.30", "0.50", "800"),
        ("3", "Cedro", "BA", "Nordeste", 300, "0.58", "0.50", "0.60", "300"),
        ("4", "Doce", "BA", "Nordeste", 50, "0.57", None, "0.50", "200"),
        ("5", "Estela", "BA", "Nordeste", 70, "0.90", "0.10", "0.40", "900"),
    ]
    named = "id_municipio_ibge string, nome_municipio string, sigla_uf string, regiao string, populacao bigint"
    dim = spark.createDataFrame(towns, f"{named}, idhm_2010 string, ivs_2010 string, gini_2010 string, renda_per_capita_2010 string")
    dim = dim.withColumns({c: F.col(c).cast("decimal(5,4)") for c in ("idhm_2010", "ivs_2010", "gini_2010")})
    dim = dim.withColumn("renda_per_capita_2010", F.col("renda_per_capita_2010").cast("decimal(12,2)"))
    others = {*clusters.MART_CLUSTER_COLUMNS[:21], *analytics.SUMMARY_COLUMNS} - {*dim.columns, "cluster_id", "cluster_label"}
    dim = dim.withColumns({c: F.lit("x") for c in others})
    dep = spark.createDataFrame(
        [("1", 2021, 10.0), ("1", 2022, 20.0), ("2", 2022, 40.0), ("3", 2021, 99.0)],
        "id_municipio string, ano int, dependency_ratio double",
    )
    amounts = ("own_revenue_ratio", "receita_propria_per_capita", "transferencias_per_capita", "revenue_effort_index")
    dep = dep.withColumns({c: F.lit(1.0) for c in amounts} | {"categoria_dependencia": F.lit("Baixa")})
    dep = dep.withColumns({c: F.lit(Decimal("7.00")) for c in ("fpm_value", "fundeb_value", "sus_transfers")})
    eff = spark.createDataFrame(
        [("1", 2020, 1.0), ("1", 2021, 60.0), ("4", 2021, 30.0)], "id_municipio string, ano int, efficiency_index double"
    )
    eff = eff.withColumns({"social_outcome_score": F.lit(5.0), "spend_score": F.lit(6.0), "categoria_eficiencia": F.lit("Media")})
    terms = [("1", "ANA", "AAA", 2016), ("1", "BIA", "BBB", 2020), ("2", "CAIO", "CCC", 2020)]
    mayors = spark.createDataFrame(
        terms, "id_municipio string, nome_urna_candidato string, partido_vencedor string, ano_eleicao int"
    )
    w = Warehouse(spark, raw=lambda name: None)
    w.__dict__.update(
        dim_municipio=dim, mart_dependencia_fiscal=dep, mart_eficiencia_municipal=eff, dim_mandato_prefeito=mayors
    )
    return w


@pytest.fixture(scope="module")
def assigned(spark):
    rows = [("1", 0, TOP), ("2", 0, TOP), ("3", 4, LAST), ("4", 4, LAST)]
    return spark.createDataFrame(rows, clusters.ASSIGNMENT_SCHEMA)


def test_status_compares_with_the_mean_of_the_cluster(assigned, w):
    found = {r.id_municipio_ibge: r for r in clusters.cluster_transition_status(assigned, w).collect()}
    assert {k: r.status_transicao for k, r in found.items()} == {"1": UP, "2": DOWN, "3": STABLE, "4": STABLE}
    assert [found[k].idhm_vs_cluster for k in "1234"] == pytest.approx([0.05, -0.05, 0.005, -0.005])
    assert [found[k].distance_to_upper_boundary for k in "12"] == pytest.approx([0, 0.1])
    assert [found[k].distance_to_lower_boundary for k in "34"] == pytest.approx([0.01, 0])
    # There is nothing above the first cluster's lower bound to fall to, nor below the last cluster's upper one.
    assert found["1"].distance_to_lower_boundary is None and found["3"].distance_to_upper_boundary is None
    assert found["3"].cluster_size == 2 and found["3"].cluster_avg_ivs == 0.5


def test_summary_takes_each_marts_latest_year(assigned, w):
    first, last = clusters.get_cluster_summary(assigned, w).orderBy("cluster_id").collect()
    assert (first.num_municipios, first.total_populacao, first.avg_dependency, first.avg_efficiency) == (2, 300, 30.0, 60.0)
    assert (last.num_municipios, last.total_populacao, last.avg_dependency, last.avg_efficiency) == (2, 350, None, 30.0)
    assert (first.min_idhm, first.max_idhm, first.avg_renda_pc) == (0.7, 0.8, 900.0)


def test_distributions_count_clustered_municipalities_only(assigned, w):
    by_region = clusters.get_cluster_distribution_by_region(assigned, w).collect()
    assert {tuple(r) for r in by_region} == {("Sudeste", 0, TOP, 2), ("Nordeste", 4, LAST, 2)}
    by_state = clusters.get_cluster_distribution_by_state(assigned, w).collect()
    assert {tuple(r) for r in by_state} == {("SP", "Sudeste", 0, TOP, 2), ("BA", "Nordeste", 4, LAST, 2)}
    points = clusters.get_cluster_scatter_data(assigned, w, region="Nordeste").collect()
    assert {(r.id_municipio_ibge, r.nome_municipio, r.cluster_label) for r in points} == {("3", "Cedro", LAST), ("4", "Doce", LAST)}


def test_members_and_candidates_for_a_move(assigned, w):
    members = clusters.get_cluster_municipalities(assigned, w, cluster_id=0).collect()
    found = {(r.id_municipio_ibge, r.dependency_ratio, r.efficiency_index, r.status_transicao) for r in members}
    assert found == {("1", 20.0, 60.0, UP), ("2", 40.0, None, DOWN)}
    assert [r.id_municipio_ibge for r in clusters.get_cluster_municipalities(assigned, w, limit=1).collect()] == ["1"]
    moves = clusters.get_cluster_transitions_potential(assigned, w).collect()
    assert {tuple(r)[:5] for r in moves} == {(UP, 1, "1", "Alta", 0), (DOWN, 1, "2", "Bela", 0)}


def test_cluster_mart_has_a_row_for_each_member(assigned, w):
    found = {r.id_municipio_ibge: r for r in clusters.mart_cluster_analysis(assigned, w).collect()}
    assert sorted(found) == ["1", "2", "3", "4"]
    assert all((r.ano_dados_fiscais, r.ano_dados_eficiencia) == (2022, 2021) for r in found.values())
    assert (found["1"].dependency_ratio, found["1"].efficiency_index) == (20.0, 60.0)
    assert (found["3"].dependency_ratio, found["3"].efficiency_index) == (None, None)


def test_clusters_are_numbered_by_development(spark, w):
    raw = spark.createDataFrame([("3", 7), ("4", 7), ("1", 2), ("2", 2), ("5", 5)], "id_municipio_ibge string, prediction int")
    found = clustering.order_clusters_by_development(raw, w.dim_municipio).collect()
    assert {r.id_municipio_ibge: r.cluster_id for r in found} == {"5": 0, "1": 1, "2": 1, "3": 2, "4": 2}
    assert {r.cluster_label for r in found if r.cluster_id == 0} == {TOP}


def test_sweep_marks_one_best_number(spark):
    found = jobs.find_optimal_clusters(spark, data_dir("sf0.001"), max_k=4, n_init=2).orderBy("k").collect()
    assert [r.k for r in found] == [2, 3, 4]
    best = [r for r in found if r.melhor_k]
    assert len(best) == 1 and best[0].silhueta == max(r.silhueta for r in found)
    assert found[0].inercia > found[2].inercia > 0 and all(-1 <= r.silhueta <= 1 for r in found)


def test_fiscal_profile_of_the_latest_year_and_mayor(w):
    (found,) = analytics.get_municipality_fiscal_profile(w, "1").collect()
    # Efficiency has no row for 2022, the latest year with a dependency ratio.
    assert (found.ano, found.dependency_ratio, found.efficiency_index) == (2022, 20.0, None)
    assert (found.nome_urna_candidato, found.partido_vencedor, found.ano_eleicao) == ("BIA", "BBB", 2020)
    assert analytics.get_municipality_fiscal_profile(w, "4").count() == 0


def test_summary_list_of_one_region(w):
    found = analytics.load_municipalities_summary(w, region="Sudeste")
    assert found.columns == analytics.SUMMARY_COLUMNS and {r.nome_municipio for r in found.collect()} == {"Alta", "Bela"}
    assert analytics.load_municipalities_summary(w).count() == 5


def test_descriptive_statistics_ignore_nulls(spark):
    rows = spark.createDataFrame([(1.0, None), (2.0, None), (4.0, 5.0), (9.0, None), (None, None)], "a double, b double")
    a, b = stats.describe_columns(rows, ["a", "b"]).collect()
    assert tuple(a) == ("a", 4.0, 3.0, pytest.approx((38 / 3) ** 0.5), 1.0, 9.0, 4)
    assert tuple(b) == ("b", 5.0, 5.0, None, 5.0, 5.0, 1)


def test_codes_are_brought_to_one_form(spark):
    rows = spark.createDataFrame([(" sp ", 3500001), (None, None)], "uf string, code int")
    found = rows.select(keys.standardize_sigla_uf(F.col("uf")), keys.standardize_ibge_code(F.col("code"))).collect()
    assert [tuple(r) for r in found] == [("SP", "3500001"), (None, None)]


def test_table_catalog_counts_rows_and_columns(spark):
    folder = data_dir("sf0.001")
    found = {r.table_name: r for r in jobs.table_info(spark, folder).collect()}
    for name in ("municipio", "populacao"):
        path = os.path.join(folder, f"{name}.parquet")
        stored = pq.read_table(path)
        assert (found[name].row_count, found[name].column_count) == (stored.num_rows, stored.num_columns)
        assert os.path.isdir(path) or found[name].bytes == os.path.getsize(path)
