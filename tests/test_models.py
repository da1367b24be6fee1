"""Warehouse models on small hand-built inputs with known answers."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import functions as F

from civicmart.plans import dimensions, elections, fiscal


def test_calendar_spine(spark):
    cal = dimensions.dim_calendario(spark)
    rows = {r["ano"]: r for r in cal.collect()}
    assert len(rows) == 41 and min(rows) == 1990 and max(rows) == 2030
    assert rows[1995]["decada"] == 1990 and rows[2010]["is_ano_censo"] and rows[2012]["is_ano_eleitoral_municipal"]
    assert rows[2013]["has_siconfi_data"] and not rows[2012]["has_siconfi_data"]


def _dims(spark, pops):
    dim = spark.createDataFrame([(k, f"sk{k}", p) for k, p in pops.items()],
                                "id_municipio_ibge string, sk_municipio string, populacao long")
    return dim, dimensions.dim_calendario(spark)


def test_finance_fact_arithmetic(spark):
    totals = spark.createDataFrame(
        [("1", 2020, Decimal("800.00"), Decimal("0.00"), Decimal("600.00"), Decimal("1000.00"), Decimal("200.00"),
          Decimal("0.00"))],
        "id_municipio string, ano int, despesa_empenhada decimal(28,2), despesa_liquidada decimal(28,2), "
        "despesa_paga decimal(28,2), receita_bruta decimal(28,2), deducoes decimal(28,2), deducao_fundeb decimal(28,2)")
    dim, cal = _dims(spark, {"1": 10})
    pop = spark.createDataFrame([], "id_municipio string, ano int, populacao long")
    r = fiscal.finance_from_totals(totals, pop, dim, cal).first()
    assert r["receita_liquida"] == Decimal("800.00") and r["saldo_fiscal"] == Decimal("200.00")
    assert r["taxa_execucao_percentual"] == 75.0
    assert (r["despesa_total_per_capita"], r["receita_total_per_capita"], r["saldo_fiscal_per_capita"]) == (60.0, 80.0, 20.0)


def test_dependency_benchmarks_and_late_filter(spark):
    fin = spark.createDataFrame(
        [(k, f"sk{k}", 2020, Decimal("1000.00"), Decimal("1000.00"), Decimal("0"), Decimal("0"), 10, 100.0, 0.0, 0.0)
         for k in ("a", "b", "c")],
        "id_municipio string, sk_municipio string, ano int, receita_bruta decimal(28,2), receita_liquida decimal(29,2), "
        "despesa_paga decimal(28,2), saldo_fiscal decimal(30,2), populacao long, receita_total_per_capita double, "
        "despesa_total_per_capita double, saldo_fiscal_per_capita double")
    tr = spark.createDataFrame(
        [(k, 2020, Decimal(t), Decimal(t), Decimal(0), Decimal(0), Decimal(0), float(t) / 10)
         for k, t in (("a", 200), ("b", 600), ("c", 1200))],
        "id_municipio string, ano int, total_transferencias_federais decimal(38,2), fpm_value decimal(38,2), "
        "fundeb_value decimal(38,2), sus_transfers decimal(38,2), itr_value decimal(38,2), transferencias_per_capita double")
    dim = spark.createDataFrame([(k, f"n{k}", "SP", "Sudeste", "Micro (< 5k)", Decimal("0.7"), "Alto") for k in "abc"],
                                "id_municipio_ibge string, nome_municipio string, sigla_uf string, regiao string, "
                                "porte_municipio string, idhm_2010 decimal(5,4), faixa_idhm string")
    rows = {r["id_municipio"]: r for r in fiscal.mart_dependencia_fiscal(fin, tr, dim).collect()}
    assert sorted(rows) == ["a", "b"]
    assert rows["a"]["median_dependency_ratio_nacional"] == 60.0
    assert rows["a"]["median_receita_propria_pc_nacional"] == 40.0
    assert (rows["a"]["revenue_effort_index"], rows["b"]["revenue_effort_index"]) == (2.0, 1.0)
    assert (rows["a"]["relative_dependency_index"], rows["b"]["relative_dependency_index"]) == (0.333, 1.0)
    assert rows["a"]["ranking_dependency_nacional"] == 1 and rows["b"]["ranking_dependency_nacional"] == 2


def _results(spark, rows):
    cols = ("id_municipio string, ano int, turno int, sequencial_candidato string, sigla_partido string, "
            "votos long, is_eleito boolean, cargo string, nome_candidato string, nome_urna_candidato string")
    return spark.createDataFrame(rows, cols)


def test_mandate_shares_and_rounds(spark):
    rows = [("1", 2020, 1, "a", "X", 45, False, "prefeito", "A", "A"), ("1", 2020, 1, "b", "Y", 35, False, "prefeito", "B", "B"),
            ("1", 2020, 1, "c", "Z", 20, False, "prefeito", "C", "C"), ("1", 2020, 2, "a", "X", 60, True, "prefeito", "A", "A"),
            ("1", 2020, 2, "b", "Y", 40, False, "prefeito", "B", "B")]
    m = elections.dim_mandato_prefeito(_results(spark, rows)).first()
    assert m["percentual_vencedor"] == 30.0 and m["nivel_competicao"] == "Moderada" and m["turno_eleicao"] == 2
    dim, cal = _dims(spark, {"1": 10})
    f = {r["turno"]: r for r in elections.fct_eleicoes(_results(spark, rows), dim, cal).collect()}
    assert f[1]["partido_vencedor"] is None and f[2]["percentual_vencedor"] == 60.0


def test_party_continuity_and_runs(spark):
    rows = [("1", y, 1, f"s{y}", p, 10, True, "prefeito", "N", "N") for y, p in ((2000, "X"), (2004, "X"), (2012, "X"), (2016, "Y"))]
    m = sorted(elections.dim_mandato_prefeito(_results(spark, rows)).collect(), key=lambda r: r["ano_eleicao"])
    assert [r["is_continuidade_partidaria"] for r in m] == [False, True, False, False]
    assert [r["is_mudanca_partido"] for r in m] == [None, False, False, True]
    assert [r["sequencia_partido_municipio"] for r in m] == [1, 1, 1, 2]
    assert [r["sequencia_mandato_municipio"] for r in m] == [1, 2, 3, 4]


def test_candidate_names_join_on_number_and_year(spark):
    from civicmart.plans.staging import stg_eleicoes

    res = spark.createDataFrame(
        [(2016, 1, "e1", "o", None, "1", "t", "SP", "10", " px ", "prefeito", "T1", "s1", "10", " Eleito ", 5),
         (2020, 1, "e2", "o", None, "1", "t", "SP", "10", "px", "prefeito", "T1", "s2", "10", "nao eleito", 3)],
        "ano long, turno long, id_eleicao string, tipo_eleicao string, data_eleicao date, id_municipio string, "
        "id_municipio_tse string, sigla_uf string, numero_partido string, sigla_partido string, cargo string, "
        "titulo_eleitoral_candidato string, sequencial_candidato string, numero_candidato string, resultado string, votos long")
    cands = spark.createDataFrame([("T1", "ana", "ana", 2016), ("T1", "Ana B", "ana", 2020)],
                                  "titulo_eleitoral string, nome string, nome_urna string, ano long")
    out = sorted(stg_eleicoes(res, cands).collect(), key=lambda r: r["ano"])
    assert len(out) == 2 and out[0]["nome_candidato"] == "ANA" and out[1]["nome_candidato"] == "ANA B"
    assert out[0]["is_eleito"] and not out[1]["is_eleito"] and out[0]["sigla_partido"] == "PX"


def test_attached_medians_match_grouped_medians(spark):
    df = spark.createDataFrame([(2020, float(v), 1.0, float(v)) for v in (1, 2, 3, 10)],
                               "ano int, _own_pc double, receita_total_per_capita double, _ratio double")
    df = df.withColumn("transferencias_per_capita", F.lit(None).cast("double"))
    w = fiscal.with_national_medians(df).first()
    g = fiscal.national_medians(df).first()
    assert w["median_dependency_ratio_nacional"] == g["median_dependency_ratio_nacional"] == 2.5
    assert w["median_transfer_pc_nacional"] is None and not math.isnan(w["median_receita_propria_pc_nacional"])


def test_medians_of_few_values_are_exact(spark):
    rows = [(2020, 1.0, 10.0, 5.0, 1.0), (2020, 4.0, 20.0, 7.0, 1.0), (2021, 3.0, 9.0, 2.0, 1.0)]
    base = spark.createDataFrame(
        rows, "ano int, _own_pc double, transferencias_per_capita double, _ratio double, receita_total_per_capita double")
    found = {r[0]: tuple(r)[1:] for r in fiscal.national_medians(base).collect()}
    assert found == {2020: (2.5, 15.0, 6.0), 2021: (3.0, 9.0, 2.0)}
