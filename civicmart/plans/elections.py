"""Mayoral elections: race totals, winners, the mandate dimension and the election fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicmart.functions.bands import classify_competition, mandate_period
from civicmart.functions.keys import surrogate_key
from civicmart.functions.numeric import safe_percentage
from civicmart.operators.panel import conform_keys
from civicmart.plans.staging import loaded_at

MAYOR = "prefeito"


def mayoral(elections: DataFrame) -> DataFrame:
    """Staged result rows of mayoral races."""
    return elections.where(F.col("cargo") == MAYOR)


def election_totals(results: DataFrame, keys) -> DataFrame:
    """Vote sum, distinct candidacies and distinct non-null parties per race (``keys``)."""
    return results.groupBy(*keys).agg(
        F.sum("votos").cast("bigint").alias("total_votos"),
        F.count_distinct("sequencial_candidato").alias("total_candidatos"),
        F.count_distinct("sigla_partido").alias("total_partidos"),
    )


def pick_winner(results: DataFrame) -> DataFrame:
    """One elected row per municipality and election year: latest round, most votes, smallest candidacy number."""
    w = Window.partitionBy("id_municipio", "ano").orderBy(
        F.col("turno").desc(), F.col("votos").desc_nulls_last(), F.col("sequencial_candidato").asc()
    )
    return (
        results.where(F.col("is_eleito"))
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )


def mandate_continuity(terms: DataFrame) -> DataFrame:
    """Term number, previous party and election, continuity, party change and party run number per municipality."""
    w = Window.partitionBy("id_municipio").orderBy("ano_eleicao")
    prev_party = F.lag("partido_vencedor").over(w)
    prev_year = F.lag("ano_eleicao").over(w)
    t = (
        terms.withColumn("sequencia_mandato_municipio", F.row_number().over(w))
        .withColumn("partido_mandato_anterior", prev_party)
        .withColumn("eleicao_anterior", prev_year)
    )
    same = F.col("partido_vencedor") == F.col("partido_mandato_anterior")
    gap4 = (F.col("ano_eleicao") - F.col("eleicao_anterior")) == 4
    changed = F.col("partido_mandato_anterior").isNull() | (F.col("partido_vencedor") != F.col("partido_mandato_anterior"))
    run = F.sum(F.when(changed, F.lit(1)).otherwise(F.lit(0))).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        t.withColumn("is_continuidade_partidaria", F.coalesce(same & gap4, F.lit(False)))
        .withColumn("is_mudanca_partido",
                    F.when(F.col("partido_mandato_anterior").isNotNull(), F.col("partido_vencedor") !=
                           F.col("partido_mandato_anterior")))
        .withColumn("sequencia_partido_municipio", run.cast("bigint"))
    )


DIM_MANDATO_COLUMNS = [
    "sk_mandato", "sk_municipio", "id_municipio", "ano_eleicao", "nome_candidato", "nome_urna_candidato",
    "periodo_mandato", "ano_inicio_mandato", "ano_fim_mandato", "sequencia_mandato_municipio", "partido_vencedor",
    "votos_vencedor", "total_votos", "turno_eleicao", "total_candidatos", "total_partidos", "percentual_vencedor",
    "nivel_competicao", "partido_mandato_anterior", "eleicao_anterior", "is_continuidade_partidaria",
    "is_mudanca_partido", "sequencia_partido_municipio",
]


def dim_mandato_prefeito(elections: DataFrame) -> DataFrame:
    """One row per won mayoral election with winner, term, vote share, competition and continuity.

    The vote share divides the winner's votes by the votes of every round of
    that election.  Municipality keys are hashed, not looked up, so terms of
    municipalities missing from the directory stay.
    """
    races = mayoral(elections)
    totals = election_totals(races, ["id_municipio", "ano"])
    winners = pick_winner(races).select(
        "id_municipio", "ano", "nome_candidato", "nome_urna_candidato",
        F.col("sigla_partido").alias("partido_vencedor"), F.col("votos").alias("votos_vencedor"),
        F.col("turno").alias("turno_eleicao"),
    )
    terms = winners.join(totals, ["id_municipio", "ano"], "inner").withColumnRenamed("ano", "ano_eleicao")
    terms = terms.select(
        "*",
        surrogate_key(F.col("id_municipio"), F.col("ano_eleicao")).alias("sk_mandato"),
        surrogate_key(F.col("id_municipio")).alias("sk_municipio"),
        mandate_period(F.col("ano_eleicao")).alias("periodo_mandato"),
        (F.col("ano_eleicao") + 1).alias("ano_inicio_mandato"),
        (F.col("ano_eleicao") + 4).alias("ano_fim_mandato"),
        safe_percentage(F.col("votos_vencedor"), F.col("total_votos")).alias("percentual_vencedor"),
        classify_competition(F.col("total_candidatos")).alias("nivel_competicao"),
    )
    return mandate_continuity(terms).select(*DIM_MANDATO_COLUMNS, loaded_at())


def fct_eleicoes(elections: DataFrame, municipalities: DataFrame, calendar: DataFrame) -> DataFrame:
    """Totals per municipality, year and round, with each elected candidate's party, votes and share."""
    races = mayoral(elections)
    keys = ["id_municipio", "ano", "turno"]
    totals = conform_keys(election_totals(races, keys), municipalities, calendar)
    elected = races.where(F.col("is_eleito")).select(
        *keys, F.col("sigla_partido").alias("partido_vencedor"), F.col("votos").alias("votos_vencedor")
    )
    f = totals.join(elected, keys, "left")
    return f.select(
        "sk_municipio", "sk_ano", *keys, "total_votos", "total_candidatos", "total_partidos", "partido_vencedor",
        "votos_vencedor",
        safe_percentage(F.col("votos_vencedor"), F.col("total_votos")).alias("percentual_vencedor"),
        F.col("total_candidatos").alias("indice_competicao"),
        loaded_at(),
    )
