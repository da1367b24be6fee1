"""Staging: clean, type and classify the raw tables.

Each function is a lazy ``DataFrame -> DataFrame`` step over a raw table (or
two).  Staging fixes the types, trims and normalises text, classifies ledger
lines by pattern rules and drops rows without their key columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmart.functions.bands import classify_ideb
from civicmart.functions.numeric import round_decimal, smallest_text
from civicmart.functions.rules import (
    DEDUCTION_PATTERN,
    ELECTED_RESULTS,
    EXPENSE_STAGE_DEFAULT,
    EXPENSE_STAGE_RULES,
    GROSS_REALISED_PATTERN,
    REVENUE_TYPE_DEFAULT,
    REVENUE_TYPE_RULES,
    first_match,
    transfer_type,
)

# The 22 development atlas indicators: (raw column, staged column, staged decimal type).
IDHM_INDICATORS = [
    ("idhm", "idhm", (5, 4)),
    ("idhm_e", "idhm_educacao", (5, 4)),
    ("idhm_l", "idhm_longevidade", (5, 4)),
    ("idhm_r", "idhm_renda", (5, 4)),
    ("idhm_subescolaridade", "idhm_subescolaridade", (5, 4)),
    ("idhm_subfrequencia", "idhm_subfrequencia", (5, 4)),
    ("expectativa_vida", "esperanca_vida", (5, 2)),
    ("taxa_envelhecimento", "taxa_envelhecimento", (5, 2)),
    ("proporcao_analfabetismo_18_mais", "taxa_analfabetismo_18_mais", (5, 2)),
    ("proporcao_fundamental_completo_18_mais", "taxa_fundamental_completo", (5, 2)),
    ("proporcao_medio_completo_18_20", "taxa_medio_completo", (5, 2)),
    ("renda_per_capita", "renda_per_capita", (12, 2)),
    ("indice_gini", "indice_gini", (5, 4)),
    ("proporcao_vulneravel", "taxa_pobreza", (5, 2)),
    ("ivs", "ivs", (5, 4)),
    ("ivs_infraestrutura_urbana", "ivs_infraestrutura", (5, 4)),
    ("ivs_capital_humano", "ivs_capital_humano", (5, 4)),
    ("ivs_renda_trabalho", "ivs_renda_trabalho", (5, 4)),
    ("proporcao_desocupado_18_mais", "taxa_desemprego", (5, 2)),
    ("proporcao_ocupados_informal_18_mais", "taxa_informalidade", (5, 2)),
    ("propocao_energia_eletrica", "taxa_energia_eletrica", (5, 2)),
    ("proporcao_sem_agua_esgoto", "taxa_sem_saneamento", (5, 2)),
]
IDHM_COLUMNS = [staged for _, staged, _ in IDHM_INDICATORS]

MUNICIPIO_PASSTHROUGH = [
    "id_municipio_6", "id_municipio_rf", "id_municipio_bcb", "ddd", "id_uf", "id_regiao_imediata",
    "nome_regiao_imediata", "id_regiao_intermediaria", "nome_regiao_intermediaria", "id_regiao_metropolitana",
    "nome_regiao_metropolitana",
]

MONEY = "decimal(18,2)"


def loaded_at() -> F.Column:
    return F.current_timestamp().alias("_loaded_at")


def stg_municipios(raw: DataFrame) -> DataFrame:
    """One typed row per municipality with a code: trimmed names, upper-case state, boolean flags."""
    return raw.where(F.col("id_municipio").isNotNull()).select(
        F.col("id_municipio").cast("string").alias("id_municipio_ibge"),
        F.col("id_municipio_tse").cast("string"),
        F.trim("nome").alias("nome_municipio"),
        F.upper("sigla_uf").alias("sigla_uf"),
        F.trim("nome_uf").alias("nome_uf"),
        F.trim("nome_regiao").alias("regiao"),
        F.trim("nome_mesorregiao").alias("mesorregiao"),
        F.trim("nome_microrregiao").alias("microrregiao"),
        *[F.col(c) for c in MUNICIPIO_PASSTHROUGH],
        F.coalesce(F.col("capital_uf") == 1, F.lit(False)).alias("is_capital"),
        F.coalesce(F.col("amazonia_legal") == 1, F.lit(False)).alias("is_amazonia_legal"),
        F.col("centroide"),
        loaded_at(),
    )


def stg_populacao(raw: DataFrame) -> DataFrame:
    """Distinct yearly population rows with code, year and count present."""
    return (
        raw.select("id_municipio", "ano", "sigla_uf", "populacao")
        .where(F.col("id_municipio").isNotNull() & F.col("ano").isNotNull() & F.col("populacao").isNotNull())
        .distinct()
        .select(
            F.col("id_municipio").cast("string"),
            F.col("ano").cast("int"),
            F.upper("sigla_uf").alias("sigla_uf"),
            F.col("populacao").cast("bigint"),
            loaded_at(),
        )
    )


def _exact_mean(col: str, precision: int, scale: int) -> F.Column:
    # Sum as decimals so that means landing on a rounding tie round the same way whatever the row order.
    return F.avg(F.col(col).cast("decimal(24,8)")).cast(f"decimal({precision},{scale})")


def stg_idhm(raw: DataFrame) -> DataFrame:
    """Development atlas averaged over sub-municipal units: one row per municipality and census year."""
    # The few rows of a municipality meet before they are averaged: the sums and counts of 22 means take more space.
    kept = raw.where(
        (F.col("raca_cor") == "total")
        & (F.col("sexo") == "total")
        & (F.col("localizacao") == "total")
        & F.col("id_municipio").isNotNull()
        & F.col("ano").isNotNull()
        & F.col("idhm").isNotNull()
    )
    kept = kept.withColumns({"id_municipio": F.col("id_municipio").cast("string"), "ano": F.col("ano").cast("int")})
    aggs = [smallest_text(F.upper("sigla_uf")).alias("sigla_uf")]
    aggs += [_exact_mean(r, p, s).alias(staged) for r, staged, (p, s) in IDHM_INDICATORS]
    aggs += [F.count(F.lit(1)).alias("udh_count")]
    return (
        kept.repartition("id_municipio", "ano")
        .groupBy("id_municipio", "ano")
        .agg(*aggs)
        .select("id_municipio", "ano", "sigla_uf", *IDHM_COLUMNS, "udh_count", loaded_at())
    )


def _ledger_base(raw: DataFrame) -> DataFrame:
    return raw.where(
        F.col("id_municipio").isNotNull() & F.col("ano").isNotNull() & F.col("valor").isNotNull()
    ).select(
        F.col("ano").cast("int").alias("ano"),
        F.col("id_municipio").cast("string").alias("id_municipio"),
        F.upper("sigla_uf").alias("sigla_uf"),
        F.col("estagio").alias("estagio_original"),
        F.coalesce("estagio_bd", "estagio").alias("estagio"),
        F.col("portaria"),
        F.col("conta").alias("conta_original"),
        F.col("id_conta_bd"),
        F.col("conta_bd").alias("conta"),
        F.col("valor").cast(MONEY).alias("valor"),
    )


def _with_lowered(df: DataFrame, col: str) -> tuple[DataFrame, list[str], F.Column]:
    # The lower-cased text is computed once and shared by every pattern of the rule chain.
    cols = df.columns
    return df.select(*cols, F.lower(col).alias("_lc")), cols, F.col("_lc")


def stg_despesas(raw: DataFrame) -> DataFrame:
    """Expense ledger lines with code, year and amount, classified by execution stage."""
    base, cols, lc = _with_lowered(_ledger_base(raw), "estagio")
    return base.select(
        *cols,
        first_match(lc, EXPENSE_STAGE_RULES, EXPENSE_STAGE_DEFAULT, lowered=True).alias("tipo_estagio"),
        loaded_at(),
    )


def stg_receitas(raw: DataFrame) -> DataFrame:
    """Revenue ledger lines classified by revenue type, with an independent deduction flag."""
    base, cols, lc = _with_lowered(_ledger_base(raw), "estagio")
    return base.select(
        *cols,
        first_match(lc, REVENUE_TYPE_RULES, REVENUE_TYPE_DEFAULT, lowered=True).alias("tipo_receita"),
        F.coalesce(lc.like(DEDUCTION_PATTERN.lower()), F.lit(False)).alias("is_deducao"),
        loaded_at(),
    )


def classify_transfers(raw_revenues: DataFrame) -> DataFrame:
    """Positive gross-realised (or unstaged) revenue lines with their federal transfer programme (null if none)."""
    kept = raw_revenues.where(
        F.col("id_municipio").isNotNull()
        & F.col("ano").isNotNull()
        & (F.col("valor") > 0)
        & (F.col("estagio_bd").isNull() | F.col("estagio_bd").ilike(GROSS_REALISED_PATTERN))
    )
    return kept.select("*", F.lower("conta_bd").alias("_lc")).select(
        F.col("id_municipio").cast("string").alias("id_municipio"),
        F.col("ano").cast("int").alias("ano"),
        F.upper("sigla_uf").alias("sigla_uf"),
        transfer_type(F.col("_lc"), F.col("id_conta_bd"), lowered=True).alias("tipo_transferencia"),
        F.col("valor").cast(MONEY).alias("valor"),
    )


def stg_transferencias(raw_revenues: DataFrame) -> DataFrame:
    """Federal transfers totalled per municipality, year and programme (unclassified lines drop).

    Unclassified lines are dropped after the aggregation, through the count
    of typed lines, so that the pattern rules run once for each ledger line.
    Lines are first totalled for each state code that a municipality has: with
    numbers alone to add up, no task sorts its ledger lines.
    """
    by_state = (
        classify_transfers(raw_revenues)
        .groupBy("id_municipio", "ano", "tipo_transferencia", "sigla_uf")
        .agg(
            F.sum("valor").alias("valor_total"),
            F.count(F.lit(1)).alias("num_contas"),
            F.count("tipo_transferencia").alias("_typed"),
        )
        .where(F.col("_typed") > 0)
    )
    return (
        by_state.repartition("id_municipio", "ano")
        .groupBy("id_municipio", "ano", "tipo_transferencia")
        .agg(
            smallest_text(F.col("sigla_uf")).alias("sigla_uf"),
            F.sum("valor_total").cast("decimal(28,2)").alias("valor_total"),
            F.sum("num_contas").alias("num_contas"),
        )
        .select("id_municipio", "ano", "sigla_uf", "tipo_transferencia", "valor_total", "num_contas", loaded_at())
    )


def attach_candidate_names(results: DataFrame, candidates: DataFrame) -> DataFrame:
    """Left lookup of full and ballot names by voter number and election year.

    The registry is first reduced to one row per (voter number, year), keeping
    the smallest name and its ballot name, so that a person who ran several
    times does not repeat the results of any one election.
    """
    names = (
        candidates.where(F.col("titulo_eleitoral").isNotNull() & F.col("ano").isNotNull())
        .groupBy(
            F.col("titulo_eleitoral").alias("_titulo"),
            F.col("ano").cast("int").alias("_ano"),
        )
        .agg(F.min(F.struct("nome", "nome_urna")).alias("_n"))
        .select("_titulo", "_ano", F.col("_n.nome").alias("_nome"), F.col("_n.nome_urna").alias("_nome_urna"))
    )
    cond = (results["titulo_eleitoral_candidato"] == names["_titulo"]) & (results["_ano_int"] == names["_ano"])
    return results.join(names, cond, "left")


def stg_eleicoes(results: DataFrame, candidates: DataFrame) -> DataFrame:
    """Distinct mayoral result rows, normalised, with candidate names and elected / runoff flags."""
    res = (
        results.where(F.col("id_municipio").isNotNull() & F.col("ano").isNotNull())
        .distinct()
        .withColumn("_ano_int", F.col("ano").cast("int"))
    )
    joined = attach_candidate_names(res, candidates)
    resultado = F.lower(F.trim("resultado"))
    turno = F.col("turno").cast("int")
    return joined.select(
        F.col("_ano_int").alias("ano"),
        turno.alias("turno"),
        F.col("id_eleicao"),
        F.col("tipo_eleicao"),
        F.col("data_eleicao").cast("date"),
        F.col("id_municipio").cast("string"),
        F.col("id_municipio_tse").cast("string"),
        F.upper("sigla_uf").alias("sigla_uf"),
        F.expr("try_cast(numero_partido as int)").alias("numero_partido"),
        F.upper(F.trim("sigla_partido")).alias("sigla_partido"),
        F.col("cargo"),
        F.col("titulo_eleitoral_candidato"),
        F.col("sequencial_candidato"),
        F.expr("try_cast(numero_candidato as int)").alias("numero_candidato"),
        F.upper(F.trim("_nome")).alias("nome_candidato"),
        F.upper(F.trim("_nome_urna")).alias("nome_urna_candidato"),
        resultado.alias("resultado"),
        F.col("votos").cast("bigint"),
        F.coalesce(resultado.isin(ELECTED_RESULTS), F.lit(False)).alias("is_eleito"),
        (turno == 2).alias("is_segundo_turno"),
        loaded_at(),
    )


def stg_ideb(raw: DataFrame) -> DataFrame:
    """Public-network school scores for early and late elementary years, with target attainment and band."""
    kept = raw.where((F.col("rede") == "publica") & F.col("anos_escolares").isin("iniciais", "finais"))
    return kept.select(
        F.col("id_municipio").cast("string"),
        F.col("ano").cast("int"),
        F.col("rede").alias("rede_ensino"),
        round_decimal(F.col("ideb"), 4, 2).alias("ideb"),
        round_decimal(F.col("taxa_aprovacao"), 5, 2).alias("taxa_aprovacao"),
        round_decimal(F.col("indicador_rendimento"), 4, 2).alias("indicador_rendimento"),
        round_decimal(F.col("nota_saeb_matematica"), 5, 2).alias("nota_saeb_matematica"),
        round_decimal(F.col("nota_saeb_lingua_portuguesa"), 5, 2).alias("nota_saeb_lingua_portuguesa"),
        round_decimal(F.col("nota_saeb_media_padronizada"), 4, 2).alias("nota_saeb_media_padronizada"),
        round_decimal(F.col("projecao"), 4, 2).alias("meta_ideb"),
        F.coalesce(F.col("ideb") >= F.col("projecao"), F.lit(False)).alias("atingiu_meta"),
        classify_ideb(F.col("ideb"), null_label="Baixo").alias("faixa_ideb"),
        F.col("anos_escolares"),
    )


def birth_counts(births: DataFrame, first_year: int = 1996) -> DataFrame:
    """Live births per municipality of birth and year; null codes form their own group."""
    return (
        births.where(F.col("ano") >= first_year)
        .groupBy(
            F.col("id_municipio_nascimento").cast("string").alias("id_municipio"),
            F.col("ano").cast("int").alias("ano"),
        )
        .agg(F.count(F.lit(1)).alias("nascidos_vivos"))
    )


def mortality_counts(deaths: DataFrame, first_year: int = 1996) -> DataFrame:
    """Deaths, infant deaths and deaths under five per year, municipality and cause category."""
    age = F.col("idade_obito_anos")
    return (
        deaths.where(F.col("ano") >= first_year)
        .groupBy(
            F.col("ano").cast("bigint").alias("ano"),
            F.col("id_municipio").cast("string").alias("id_municipio"),
            F.col("causa_basica_categoria"),
        )
        .agg(
            F.count(F.lit(1)).alias("obitos"),
            F.count_if(age < 1).alias("obitos_infantis"),
            F.count_if(age < 5).alias("obitos_menores_5"),
        )
    )


def infant_mortality_rate(deaths: DataFrame, births: DataFrame, first_year: int = 1996) -> DataFrame:
    """Infant deaths per 1,000 live births per municipality and year; null without births."""
    infant = (
        mortality_counts(deaths, first_year)
        .where(F.col("id_municipio").isNotNull())
        .groupBy("id_municipio", F.col("ano").cast("int").alias("ano"))
        .agg(F.sum("obitos_infantis").alias("obitos_infantis"))
    )
    born = birth_counts(births, first_year).where(F.col("id_municipio").isNotNull())
    j = infant.join(born, ["id_municipio", "ano"], "full")
    ob = F.coalesce("obitos_infantis", F.lit(0)).cast("bigint")
    nv = F.coalesce("nascidos_vivos", F.lit(0)).cast("bigint")
    return j.select(
        "id_municipio",
        "ano",
        ob.alias("obitos_infantis"),
        nv.alias("nascidos_vivos"),
        F.when(nv != 0, ob.cast("double") / nv.cast("double") * F.lit(1000.0)).alias("taxa_mortalidade_infantil"),
    )
