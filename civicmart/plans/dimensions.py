"""Conformed dimensions and the social-indicator fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmart.functions.bands import classify_idhm, classify_ivs, classify_porte_municipio
from civicmart.functions.keys import surrogate_key
from civicmart.operators.panel import conform_keys, latest_snapshot
from civicmart.plans.staging import IDHM_COLUMNS, loaded_at

CENSUS_YEARS = [1991, 2000, 2010, 2022]
IDHM_YEARS = [1991, 2000, 2010]
FIRST_SICONFI_YEAR = 2013
BASELINE_CENSUS = 2010

DIM_MUNICIPIO_COLUMNS = [
    "sk_municipio", "id_municipio_ibge", "id_municipio_tse", "id_municipio_6", "id_municipio_rf",
    "id_municipio_bcb", "nome_municipio", "sigla_uf", "nome_uf", "regiao", "mesorregiao", "microrregiao",
    "id_regiao_imediata", "nome_regiao_imediata", "id_regiao_intermediaria", "nome_regiao_intermediaria",
    "id_regiao_metropolitana", "nome_regiao_metropolitana", "is_capital", "is_amazonia_legal", "centroide", "ddd",
    "populacao", "ano_populacao", "porte_municipio", "idhm_2010", "idhm_educacao", "idhm_longevidade",
    "idhm_renda", "faixa_idhm", "ivs_2010", "faixa_ivs", "gini_2010", "renda_per_capita_2010",
    "esperanca_vida_2010",
]


def dim_calendario(spark: SparkSession, start: int = 1990, end: int = 2030) -> DataFrame:
    """Year spine with decade and census, election, atlas and public-accounts flags."""
    ano = F.col("id").cast("int")
    return spark.range(start, end + 1, numPartitions=1).select(
        ano.alias("sk_ano"),
        ano.alias("ano"),
        (F.floor(ano / 10) * 10).cast("int").alias("decada"),
        ano.isin(CENSUS_YEARS).alias("is_ano_censo"),
        (ano % 4 == 0).alias("is_ano_eleitoral_municipal"),
        ano.isin(IDHM_YEARS).alias("has_idhm_data"),
        (ano >= FIRST_SICONFI_YEAR).alias("has_siconfi_data"),
        loaded_at(),
    )


def baseline_indicators(idhm: DataFrame, year: int = BASELINE_CENSUS) -> DataFrame:
    """One census year's staged indicators, keyed by municipality code."""
    return idhm.where(F.col("ano") == year)


def dim_municipio(municipios: DataFrame, populacao: DataFrame, idhm: DataFrame) -> DataFrame:
    """Every municipality with its key, latest population, 2010 indicators and three bands."""
    pop = latest_snapshot(populacao, "ano").select(
        F.col("id_municipio").alias("id_municipio_ibge"), "populacao", F.col("ano").alias("ano_populacao")
    )
    base = baseline_indicators(idhm).select(
        F.col("id_municipio").alias("id_municipio_ibge"),
        F.col("idhm").alias("idhm_2010"),
        "idhm_educacao",
        "idhm_longevidade",
        "idhm_renda",
        F.col("ivs").alias("ivs_2010"),
        F.col("indice_gini").alias("gini_2010"),
        F.col("renda_per_capita").alias("renda_per_capita_2010"),
        F.col("esperanca_vida").alias("esperanca_vida_2010"),
    )
    m = municipios.drop("_loaded_at").join(pop, "id_municipio_ibge", "left").join(base, "id_municipio_ibge", "left")
    m = m.select(
        "*",
        surrogate_key(F.col("id_municipio_ibge")).alias("sk_municipio"),
        classify_porte_municipio(F.col("populacao"), null_label="Metrópole (500k+)").alias("porte_municipio"),
        classify_idhm(F.col("idhm_2010"), null_label="Muito Baixo").alias("faixa_idhm"),
        classify_ivs(F.col("ivs_2010"), null_label="Muito Alta").alias("faixa_ivs"),
    )
    return m.select(*DIM_MUNICIPIO_COLUMNS, loaded_at())


def fct_indicadores_sociais(idhm: DataFrame, municipalities: DataFrame, calendar: DataFrame) -> DataFrame:
    """Census indicators per municipality and census year, with conformed keys and percent forms."""
    f = conform_keys(idhm.drop("_loaded_at"), municipalities, calendar)
    return f.select(
        "sk_municipio",
        "sk_ano",
        "id_municipio",
        "ano",
        *IDHM_COLUMNS,
        (F.col("idhm") * 100).cast("decimal(8,2)").alias("idhm_percentual"),
        (F.col("ivs") * 100).cast("decimal(8,2)").alias("ivs_percentual"),
        loaded_at(),
    )
