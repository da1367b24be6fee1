"""Raw source tables: names, required columns and the Parquet scan."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Columns each raw table must carry for the warehouse models to run.
REQUIRED_COLUMNS: dict[str, list[str]] = {
    "municipio": [
        "id_municipio", "id_municipio_tse", "id_municipio_6", "id_municipio_rf", "id_municipio_bcb", "nome",
        "sigla_uf", "id_uf", "nome_uf", "nome_regiao", "nome_mesorregiao", "nome_microrregiao", "ddd",
        "id_regiao_imediata", "nome_regiao_imediata", "id_regiao_intermediaria", "nome_regiao_intermediaria",
        "id_regiao_metropolitana", "nome_regiao_metropolitana", "centroide", "capital_uf", "amazonia_legal",
    ],
    "populacao": ["id_municipio", "sigla_uf", "ano", "populacao"],
    "idhm": [
        "id_municipio", "sigla_uf", "raca_cor", "sexo", "localizacao", "ano", "idhm", "idhm_e", "idhm_l",
        "idhm_r", "idhm_subescolaridade", "idhm_subfrequencia", "expectativa_vida", "taxa_envelhecimento",
        "proporcao_analfabetismo_18_mais", "proporcao_fundamental_completo_18_mais",
        "proporcao_medio_completo_18_20", "renda_per_capita", "indice_gini", "proporcao_vulneravel", "ivs",
        "ivs_infraestrutura_urbana", "ivs_capital_humano", "ivs_renda_trabalho", "proporcao_desocupado_18_mais",
        "proporcao_ocupados_informal_18_mais", "propocao_energia_eletrica", "proporcao_sem_agua_esgoto",
    ],
    "municipio_despesas_funcao": [
        "id_municipio", "sigla_uf", "estagio", "estagio_bd", "portaria", "conta", "conta_bd", "id_conta_bd",
        "ano", "valor",
    ],
    "municipio_receitas_orcamentarias": [
        "id_municipio", "sigla_uf", "estagio", "estagio_bd", "portaria", "conta", "conta_bd", "id_conta_bd",
        "ano", "valor",
    ],
    "resultados_candidato_municipio": [
        "id_eleicao", "tipo_eleicao", "id_municipio", "id_municipio_tse", "sigla_uf", "numero_partido",
        "sigla_partido", "cargo", "titulo_eleitoral_candidato", "sequencial_candidato", "numero_candidato",
        "resultado", "ano", "turno", "votos", "data_eleicao",
    ],
    "candidatos": ["titulo_eleitoral", "nome", "nome_urna", "cargo", "ano"],
    "ideb_municipio": [
        "id_municipio", "rede", "anos_escolares", "ano", "ideb", "taxa_aprovacao", "indicador_rendimento",
        "nota_saeb_matematica", "nota_saeb_lingua_portuguesa", "nota_saeb_media_padronizada", "projecao",
    ],
    "registros_obito": ["id_municipio", "causa_basica_categoria", "ano", "idade_obito_anos", "data_obito"],
    "registros_nascimento": ["id_municipio_nascimento", "ano", "data_nascimento"],
}

RAW_TABLES = list(REQUIRED_COLUMNS)


class MissingColumnsError(ValueError):
    """A raw table lacks columns that the models need."""


def check_columns(df: DataFrame, name: str) -> DataFrame:
    """Fail early when ``df`` lacks a column required for raw table ``name``."""
    missing = [c for c in REQUIRED_COLUMNS.get(name, []) if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"raw table {name!r} lacks columns: {', '.join(missing)}")
    return df


def table_path(root: str, name: str) -> str:
    """Location of raw table ``name`` under ``root``: ``name.parquet`` (file or folder) or ``name``."""
    for candidate in (f"{name}.parquet", name):
        p = os.path.join(root, candidate)
        if "://" in root or os.path.exists(p):
            return p
    return os.path.join(root, f"{name}.parquet")


def scan_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw Parquet table by name and check its required columns."""
    return check_columns(spark.read.parquet(table_path(root, name)), name)
