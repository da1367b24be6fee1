"""Data-quality reports over the raw tables and the default check suite of the built warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmart.functions.keys import REGIONS, STATE_CODES
from civicmart.operators.quality import Check, bad_ibge_code, not_in, out_of_range, run_checks, year_violation
from civicmart.plans.warehouse import Warehouse

# Raw tables and the column holding their municipality code.
CODE_COLUMNS = [
    ("municipio", "id_municipio"),
    ("populacao", "id_municipio"),
    ("idhm", "id_municipio"),
    ("municipio_despesas_funcao", "id_municipio"),
    ("municipio_receitas_orcamentarias", "id_municipio"),
    ("resultados_candidato_municipio", "id_municipio"),
    ("candidatos", "id_municipio"),
    ("ideb_municipio", "id_municipio"),
    ("registros_obito", "id_municipio"),
    ("registros_nascimento", "id_municipio_nascimento"),
]

# Natural keys of the raw tables that have one.
RAW_GRAINS = [
    ("municipio", ["id_municipio"]),
    ("populacao", ["id_municipio", "ano"]),
    ("resultados_candidato_municipio", ["sequencial_candidato", "turno"]),
    ("candidatos", ["sequencial"]),
    ("ideb_municipio", ["id_municipio", "ano", "rede", "anos_escolares"]),
]

# Accepted ranges of key raw measures: (table, column, min, max), bounds inclusive.
RAW_RANGES = [
    ("populacao", "ano", 1991, 2030),
    ("populacao", "populacao", 100, 15000000),
    ("idhm", "idhm", 0, 1),
    ("idhm", "idhm_e", 0, 1),
    ("idhm", "idhm_l", 0, 1),
    ("idhm", "idhm_r", 0, 1),
    ("idhm", "ivs", 0, 1),
    ("idhm", "indice_gini", 0, 1),
    ("idhm", "expectativa_vida", 40, 90),
    ("idhm", "renda_per_capita", 0, 10000),
    ("resultados_candidato_municipio", "turno", 1, 2),
    ("resultados_candidato_municipio", "votos", 0, 10000000),
    ("ideb_municipio", "ano", 2005, 2030),
    ("ideb_municipio", "ideb", 0, 10),
    ("ideb_municipio", "taxa_aprovacao", 0, 100),
]

RESULT_LABELS = ["eleito", "nao eleito", "2º turno"]
SCHOOL_NETWORKS = ["publica", "municipal", "estadual", "privada"]

# Accepted value lists: (table, column, how the value is normalised, accepted values).
RAW_ACCEPTED = [
    ("municipio", "sigla_uf", "upper", STATE_CODES),
    ("populacao", "sigla_uf", "upper", STATE_CODES),
    ("resultados_candidato_municipio", "sigla_uf", "upper", STATE_CODES),
    ("municipio", "nome_regiao", "exact", REGIONS),
    ("resultados_candidato_municipio", "resultado", "trim_lower", RESULT_LABELS),
    ("ideb_municipio", "rede", "exact", SCHOOL_NETWORKS),
]

RAW_YEARS = [
    ("resultados_candidato_municipio", "eleicao"),
    ("idhm", "censo"),
    ("municipio_despesas_funcao", "siconfi"),
    ("municipio_receitas_orcamentarias", "siconfi"),
]

# Dated columns of the record tables, for freshness.
DATED_COLUMNS = [
    ("resultados_candidato_municipio", "data_eleicao"),
    ("registros_obito", "data_obito"),
    ("registros_nascimento", "data_nascimento"),
]


def _union(parts):
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_municipality_codes(w: Warehouse) -> DataFrame:
    """Malformed municipality codes in every raw table, with the rows holding each."""
    parts = []
    for table, col in CODE_COLUMNS:
        c = F.col(col)
        bad = w.raw(table).select(c.alias("valor")).where(bad_ibge_code(F.col("valor")))
        parts.append(bad.groupBy("valor").agg(F.count(F.lit(1)).alias("linhas")).select(
            F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "valor", "linhas"))
    return _union(parts)


def check_orphan_municipalities(w: Warehouse) -> DataFrame:
    """Codes in raw tables with no row in the municipality directory (exact match), with row counts.

    Codes are counted per table first, so the anti join sees one row per
    distinct code however many rows repeat it.
    """
    directory = w.raw("municipio").select(F.col("id_municipio").alias("_code")).distinct()
    parts = []
    for table, col in CODE_COLUMNS[1:]:
        counts = w.raw(table).where(F.col(col).isNotNull()).groupBy(F.col(col).alias("_code")).agg(
            F.count(F.lit(1)).alias("linhas"))
        orphans = counts.join(directory, "_code", "left_anti")
        parts.append(orphans.select(F.lit(table).alias("table_name"), F.col("_code").alias("id_municipio"),
                                    "linhas"))
    return _union(parts)


def check_grain_uniqueness(w: Warehouse) -> DataFrame:
    """Repeated natural keys of the raw tables, with counts; nulls group like any value."""
    parts = []
    for table, keys in RAW_GRAINS:
        chave = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])
        g = w.raw(table).groupBy(*keys).agg(F.count(F.lit(1)).alias("ocorrencias")).where(F.col("ocorrencias") > 1)
        parts.append(g.select(F.lit(table).alias("table_name"), chave.alias("chave"), "ocorrencias"))
    return _union(parts)


def _per_table_counts(w: Warehouse, rules, violation, fields):
    """One aggregation per raw table counting the violations of each of its rules."""
    tables = {}
    for r in rules:
        tables.setdefault(r[0], []).append(r)
    parts = []
    for table, rs in tables.items():
        aggs = [F.count_if(violation(r)).alias(f"v{i}") for i, r in enumerate(rs)]
        counts = w.raw(table).agg(*aggs)
        rows = [F.struct(*fields(r), F.col(f"v{i}").cast("bigint").alias("violacoes")) for i, r in enumerate(rs)]
        parts.append(counts.select(F.inline(F.array(*rows))))
    return _union(parts)


def check_value_ranges(w: Warehouse) -> DataFrame:
    """Rows outside the accepted range of key raw measures, one row per rule (zeros included)."""
    return _per_table_counts(
        w, RAW_RANGES,
        lambda r: out_of_range(F.col(r[1]), r[2], r[3]),
        lambda r: [F.lit(r[0]).alias("table_name"), F.lit(r[1]).alias("column_name"),
                   F.lit(float(r[2])).alias("minimo"), F.lit(float(r[3])).alias("maximo")],
    )


def _normalised(col: str, how: str):
    c = F.col(col)
    return {"upper": F.upper(c), "exact": c, "trim_lower": F.lower(F.trim(c))}[how]


def check_accepted_values(w: Warehouse) -> DataFrame:
    """Raw values outside their accepted lists, one row per rule (zeros included)."""
    return _per_table_counts(
        w, RAW_ACCEPTED,
        lambda r: not_in(_normalised(r[1], r[2]), r[3]),
        lambda r: [F.lit(r[0]).alias("table_name"), F.lit(r[1]).alias("column_name")],
    )


def check_years(w: Warehouse) -> DataFrame:
    """Rows whose year breaks the election, census or public-accounts year rule."""
    return _per_table_counts(
        w, RAW_YEARS,
        lambda r: year_violation(F.col("ano"), r[1]),
        lambda r: [F.lit(r[0]).alias("table_name"), F.lit(r[1]).alias("regra")],
    )


def check_row_counts(w: Warehouse, municipio_min: int = 5500, municipio_max: int = 5600,
                     calendar_rows: int = 41) -> DataFrame:
    """Row counts of the year and municipality dimensions against their bounds."""
    def one(name, df, lo, hi):
        n = df.agg(F.count(F.lit(1)).alias("row_count"))
        return n.select(F.lit(name).alias("table_name"), "row_count", F.lit(lo).cast("bigint").alias("minimo"),
                        F.lit(hi).cast("bigint").alias("maximo"),
                        F.col("row_count").between(lo, hi).alias("aprovado"))

    return one("dim_calendario", w.dim_calendario, calendar_rows, calendar_rows).unionByName(
        one("dim_municipio", w.dim_municipio, municipio_min, municipio_max))


def source_freshness(w: Warehouse, as_of: str = "2024-12-31", warn_days: int = 90,
                     error_days: int = 180) -> DataFrame:
    """Latest date of each dated source, its age at ``as_of`` and ok / warn / error."""
    parts = []
    for table, col in DATED_COLUMNS:
        g = w.raw(table).agg(F.max(F.col(col).cast("date")).alias("ultima_data"))
        dias = F.datediff(F.lit(as_of).cast("date"), F.col("ultima_data"))
        status = F.when(dias <= warn_days, "ok").when(dias <= error_days, "warn").otherwise("error")
        parts.append(g.select(F.lit(table).alias("table_name"), "ultima_data", dias.cast("int").alias("dias"),
                              status.alias("status")))
    return _union(parts)


# ------------------------------------------------------------------ default suite of the built warehouse

IDHM_BANDS = ["Muito Alto", "Alto", "Médio", "Baixo", "Muito Baixo"]
IVS_BANDS = ["Muito Baixa", "Baixa", "Média", "Alta", "Muito Alta"]
STATUSES = ["Potencial Promocao", "Estavel", "Risco Rebaixamento"]

# Columns that always have a value.
NEVER_NULL = {
    "stg_municipios": ["id_municipio_ibge", "nome_municipio", "sigla_uf", "nome_uf", "regiao", "is_capital",
                       "is_amazonia_legal"],
    "stg_eleicoes": ["ano", "turno", "id_municipio", "sigla_uf", "sigla_partido", "numero_partido", "votos",
                     "is_eleito", "is_segundo_turno"],
    "stg_despesas": ["ano", "id_municipio", "sigla_uf", "tipo_estagio", "valor"],
    "stg_receitas": ["ano", "id_municipio", "sigla_uf", "estagio", "tipo_receita", "is_deducao", "valor"],
    "stg_idhm": ["id_municipio", "ano", "sigla_uf", "idhm"],
    "stg_populacao": ["id_municipio", "ano", "sigla_uf", "populacao"],
    "stg_transferencias": ["id_municipio", "ano", "sigla_uf", "tipo_transferencia", "valor_total"],
    "stg_ideb": ["id_municipio", "ano", "rede_ensino"],
    "dim_municipio": ["sk_municipio", "id_municipio_ibge", "nome_municipio", "sigla_uf", "nome_uf", "regiao",
                      "is_capital", "is_amazonia_legal"],
    "dim_calendario": ["sk_ano", "ano", "decada", "is_ano_censo", "is_ano_eleitoral_municipal", "has_idhm_data",
                       "has_siconfi_data"],
    "dim_mandato_prefeito": ["sk_mandato", "sk_municipio", "id_municipio", "ano_eleicao", "periodo_mandato",
                             "ano_inicio_mandato", "ano_fim_mandato", "sequencia_mandato_municipio",
                             "partido_vencedor", "votos_vencedor", "total_votos", "turno_eleicao",
                             "total_candidatos", "total_partidos", "nivel_competicao",
                             "sequencia_partido_municipio"],
    "fct_eleicoes": ["sk_municipio", "sk_ano", "id_municipio", "ano", "turno", "total_votos",
                     "total_candidatos", "total_partidos"],
    "fct_financas_municipais": ["sk_municipio", "sk_ano", "id_municipio", "ano", "despesa_empenhada",
                                "despesa_liquidada", "despesa_paga", "receita_bruta", "deducoes",
                                "deducao_fundeb", "receita_liquida"],
    "fct_indicadores_sociais": ["sk_municipio", "sk_ano", "id_municipio", "ano", "idhm"],
    "fct_transferencias_federais": ["sk_municipio", "sk_ano", "id_municipio", "ano", "sigla_uf", "fpm_value",
                                    "fundeb_value", "sus_transfers", "itr_value", "ipi_exportacao_value",
                                    "outras_federais", "total_transferencias_federais"],
    "mart_dependencia_fiscal": ["id_municipio", "ano"],
    "mart_eficiencia_municipal": ["id_municipio", "ano", "ranking_eficiencia_nacional"],
    "mart_cluster_analysis": ["id_municipio_ibge", "cluster_id", "cluster_label"],
}

# Flags: true, false or, unless listed above, null.
FLAGS = {
    "stg_municipios": ["is_capital", "is_amazonia_legal"],
    "stg_eleicoes": ["is_eleito", "is_segundo_turno"],
    "stg_receitas": ["is_deducao"],
    "stg_ideb": ["atingiu_meta"],
    "dim_municipio": ["is_capital", "is_amazonia_legal"],
    "dim_calendario": ["is_ano_censo", "is_ano_eleitoral_municipal", "has_idhm_data", "has_siconfi_data"],
    "dim_mandato_prefeito": ["is_continuidade_partidaria", "is_mudanca_partido"],
}

# Accepted ranges: (table, column, min, max), bounds inclusive; nulls pass.
RANGES = [
    ("stg_eleicoes", "numero_partido", 10, 99),
    ("stg_eleicoes", "votos", 0, 10000000),
    ("stg_idhm", "idhm", 0, 1),
    ("stg_idhm", "idhm_educacao", 0, 1),
    ("stg_idhm", "idhm_longevidade", 0, 1),
    ("stg_idhm", "idhm_renda", 0, 1),
    ("stg_idhm", "indice_gini", 0, 1),
    ("stg_idhm", "ivs", 0, 1),
    ("stg_idhm", "esperanca_vida", 40, 90),
    ("stg_idhm", "renda_per_capita", 0, 10000),
    ("stg_idhm", "taxa_analfabetismo_18_mais", 0, 100),
    ("stg_idhm", "taxa_desemprego", 0, 100),
    ("stg_populacao", "ano", 1991, 2030),
    ("stg_populacao", "populacao", 100, 15000000),
    ("stg_ideb", "taxa_aprovacao", 0, 100),
    ("stg_ideb", "ano", 2005, 2030),
    ("stg_ideb", "ideb", 0, 10),
    ("dim_municipio", "idhm_2010", 0, 1),
    ("dim_municipio", "idhm_educacao", 0, 1),
    ("dim_municipio", "idhm_longevidade", 0, 1),
    ("dim_municipio", "idhm_renda", 0, 1),
    ("dim_municipio", "ivs_2010", 0, 1),
    ("dim_municipio", "gini_2010", 0, 1),
    ("dim_municipio", "esperanca_vida_2010", 40, 90),
    ("dim_municipio", "renda_per_capita_2010", 0, 10000),
    ("dim_municipio", "populacao", 100, 15000000),
    ("dim_calendario", "sk_ano", 1990, 2030),
    ("dim_calendario", "ano", 1990, 2030),
    ("dim_mandato_prefeito", "votos_vencedor", 0, 10000000),
    ("dim_mandato_prefeito", "percentual_vencedor", 0, 100),
    ("dim_mandato_prefeito", "sequencia_mandato_municipio", 1, 10),
    ("dim_mandato_prefeito", "sequencia_partido_municipio", 1, 10),
    ("dim_mandato_prefeito", "total_candidatos", 1, 50),
    ("dim_mandato_prefeito", "total_partidos", 1, 50),
    ("fct_eleicoes", "votos_vencedor", 0, 10000000),
    ("fct_eleicoes", "percentual_vencedor", 0, 100),
    ("fct_eleicoes", "total_candidatos", 1, 50),
    ("fct_eleicoes", "total_partidos", 1, 50),
    ("fct_indicadores_sociais", "idhm", 0, 1),
    ("fct_indicadores_sociais", "idhm_educacao", 0, 1),
    ("fct_indicadores_sociais", "idhm_longevidade", 0, 1),
    ("fct_indicadores_sociais", "idhm_renda", 0, 1),
    ("fct_indicadores_sociais", "indice_gini", 0, 1),
    ("fct_indicadores_sociais", "ivs", 0, 1),
    ("fct_indicadores_sociais", "esperanca_vida", 40, 90),
    ("fct_indicadores_sociais", "renda_per_capita", 0, 10000),
    ("fct_indicadores_sociais", "taxa_analfabetismo_18_mais", 0, 100),
    ("fct_indicadores_sociais", "taxa_desemprego", 0, 100),
    ("fct_indicadores_sociais", "idhm_percentual", 0, 100),
    ("fct_indicadores_sociais", "ivs_percentual", 0, 100),
    ("mart_dependencia_fiscal", "dependency_ratio", 0, 100),
    ("mart_dependencia_fiscal", "own_revenue_ratio", 0, 100),
    ("mart_eficiencia_municipal", "efficiency_index", 0, 100),
    ("mart_eficiencia_municipal", "social_outcome_score", 0, 100),
    ("mart_cluster_analysis", "idhm_2010", 0, 1),
    ("mart_cluster_analysis", "ivs_2010", 0, 1),
    ("mart_cluster_analysis", "gini_2010", 0, 1),
]

# Accepted value lists: (table, column, accepted values); nulls pass.
ACCEPTED = [
    ("stg_municipios", "sigla_uf", STATE_CODES),
    ("stg_municipios", "regiao", REGIONS),
    ("stg_eleicoes", "turno", [1, 2]),
    ("stg_despesas", "tipo_estagio", ["empenhado", "liquidado", "pago", "restos_a_pagar", "outro"]),
    ("stg_receitas", "tipo_receita", ["receita_bruta", "deducao_fundeb", "deducao_transferencias",
                                      "outras_deducoes", "outro"]),
    ("stg_idhm", "ano", [2000, 2010]),
    ("stg_transferencias", "tipo_transferencia", ["FPM", "FUNDEB", "SUS", "ITR", "IPI_EXPORTACAO",
                                                  "OUTRAS_FEDERAIS"]),
    ("stg_ideb", "faixa_ideb", ["Desenvolvido", "Medio-Alto", "Medio", "Medio-Baixo", "Baixo"]),
    ("dim_municipio", "sigla_uf", STATE_CODES),
    ("dim_municipio", "regiao", REGIONS),
    ("dim_municipio", "porte_municipio", ["Micro (< 5k)", "Pequeno (5k-20k)", "Médio (20k-100k)",
                                          "Grande (100k-500k)", "Metrópole (500k+)"]),
    ("dim_municipio", "faixa_idhm", IDHM_BANDS),
    ("dim_municipio", "faixa_ivs", IVS_BANDS),
    ("dim_mandato_prefeito", "turno_eleicao", [1, 2]),
    ("dim_mandato_prefeito", "nivel_competicao", ["Sem Competicao", "Bipolar", "Moderada", "Alta"]),
    ("fct_eleicoes", "turno", [1, 2]),
    ("fct_indicadores_sociais", "ano", [2000, 2010]),
    ("mart_cluster_analysis", "cluster_id", [0, 1, 2, 3, 4]),
    ("mart_cluster_analysis", "status_transicao", STATUSES),
]

# Columns without repeated values.
UNIQUE = [
    ("stg_municipios", "id_municipio_ibge"),
    ("dim_municipio", "sk_municipio"),
    ("dim_municipio", "id_municipio_ibge"),
    ("dim_calendario", "sk_ano"),
    ("dim_calendario", "ano"),
    ("dim_mandato_prefeito", "sk_mandato"),
    ("mart_cluster_analysis", "id_municipio_ibge"),
]

# Text lengths: (table, column, characters).
LENGTHS = [
    ("stg_municipios", "id_municipio_ibge", 7),
    ("stg_eleicoes", "id_municipio", 7),
    ("dim_municipio", "sk_municipio", 32),
    ("dim_municipio", "id_municipio_ibge", 7),
]

# Natural keys: one row for each combination.
GRAINS = [
    ("stg_populacao", ("id_municipio", "ano")),
    ("stg_idhm", ("id_municipio", "ano")),
    ("stg_transferencias", ("id_municipio", "ano", "tipo_transferencia")),
    ("stg_nascimentos", ("id_municipio", "ano")),
    ("fct_financas_municipais", ("id_municipio", "ano")),
    ("fct_transferencias_federais", ("id_municipio", "ano")),
    ("mart_dependencia_fiscal", ("id_municipio", "ano")),
    ("mart_eficiencia_municipal", ("id_municipio", "ano")),
]

# Rules that published source rows are known to break (missing vote counts, other census years): these only warn.
KNOWN_GAPS = {
    ("not_null", "stg_eleicoes", "votos"),
    ("not_null", "dim_mandato_prefeito", "votos_vencedor"),
    ("not_null", "dim_mandato_prefeito", "total_votos"),
    ("not_null", "fct_eleicoes", "total_votos"),
    ("accepted_values", "stg_idhm", "ano"),
    ("accepted_values", "fct_indicadores_sociais", "ano"),
}


def default_suite(municipio_min: int = 5500, municipio_max: int = 5600) -> list[Check]:
    """The warehouse's declared checks.

    The municipality row-count bound describes the full national directory
    and only warns, so partial extracts still build; so do ``KNOWN_GAPS``.
    """
    s = []

    def add(table, kind, columns=(), severity="error", **params):
        if (kind, table, *columns) in KNOWN_GAPS:
            severity = "warn"
        s.append(Check(table, kind, tuple(columns), params, severity))

    for table, columns in NEVER_NULL.items():
        for column in columns:
            add(table, "not_null", [column])
    for table, columns in FLAGS.items():
        for column in columns:
            add(table, "accepted_values", [column], values=[True, False])
    for table, column, lo, hi in RANGES:
        add(table, "range", [column], min=lo, max=hi)
    for table, column, values in ACCEPTED:
        add(table, "accepted_values", [column], values=values)
    for table, column in UNIQUE:
        add(table, "unique", [column])
    for table, column, value in LENGTHS:
        add(table, "length", [column], value=value)
    for table, columns in GRAINS:
        add(table, "unique_combination", columns)
    add("stg_municipios", "regex", ["id_municipio_ibge"], pattern="^[1-5][0-9]{6}$")
    add("dim_mandato_prefeito", "regex", ["periodo_mandato"], pattern="^[0-9]{4}-[0-9]{4}$")
    add("dim_municipio", "row_count", severity="warn", min=municipio_min, max=municipio_max)
    add("dim_calendario", "row_count", min=41, max=41)
    add("dim_mandato_prefeito", "relationship", ["sk_municipio"], severity="warn", to="dim_municipio",
        field="sk_municipio")
    for fact in ["fct_indicadores_sociais", "fct_eleicoes", "fct_financas_municipais",
                 "fct_transferencias_federais"]:
        add(fact, "relationship", ["sk_municipio"], to="dim_municipio", field="sk_municipio")
        add(fact, "relationship", ["sk_ano"], to="dim_calendario", field="sk_ano")
    add("stg_transferencias", "expression", ["valor_total"], expression="valor_total > 0")
    add("fct_transferencias_federais", "expression",
        expression="total_transferencias_federais = fpm_value + fundeb_value + sus_transfers + "
                   "itr_value + ipi_exportacao_value + outras_federais")
    add("mart_dependencia_fiscal", "expression", ["revenue_effort_index"], expression="revenue_effort_index >= 0")
    return s


def run_quality_suite(tables: dict[str, DataFrame], spark, suite: list[Check] | None = None) -> DataFrame:
    """Run the default (or a given) suite over stored or lazy warehouse tables."""
    return run_checks(spark, tables, default_suite() if suite is None else suite)
