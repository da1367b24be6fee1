"""Analytical queries over the warehouse: summaries, profiles, rankings, maps and distributions.

Each function takes a ``Warehouse`` and parameters and returns a lazy
DataFrame.  Filters always run before sorting and limiting; top-k queries
sort, limit and only then number the k rows, so no window ever spans an
unbounded input.  Ties are broken by the municipality or state code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicmart.functions.bands import fiscal_quadrant
from civicmart.operators import stats
from civicmart.operators.panel import ALL, filter_scope
from civicmart.plans.warehouse import Warehouse

# Indicators allowed in rankings, correlations and distributions.
RANKABLE_INDICATORS = [
    "idhm_2010", "idhm_educacao", "idhm_longevidade", "idhm_renda", "ivs_2010", "gini_2010",
    "renda_per_capita_2010", "esperanca_vida_2010", "populacao",
]
# Indicators where a lower value is better.
LOWER_IS_BETTER = {"ivs_2010", "gini_2010"}

# Preset indicator pairs for the correlation overview.
CORRELATION_PAIRS = [
    ("idhm_2010", "gini_2010"),
    ("idhm_2010", "renda_per_capita_2010"),
    ("idhm_educacao", "idhm_renda"),
    ("esperanca_vida_2010", "renda_per_capita_2010"),
    ("ivs_2010", "idhm_2010"),
    ("idhm_longevidade", "idhm_educacao"),
]

MAP_METRICS = [
    "dependency_ratio", "own_revenue_ratio", "revenue_effort_index", "transferencias_per_capita",
    "efficiency_index", "despesa_total_per_capita", "social_outcome_score",
]
# Map metrics where a state ranks first with the lowest value.
ASCENDING_MAP_METRICS = {"dependency_ratio"}


def _check_indicator(name: str, allowed=RANKABLE_INDICATORS) -> str:
    if name not in allowed:
        raise ValueError(f"indicator {name!r} is not one of: {', '.join(allowed)}")
    return name


def _year(w: Warehouse, model: str, year) -> Column:
    return F.lit(year) if year is not None else w.latest_year(model)


def _numbered(df: DataFrame, order: list[Column], limit: int, name: str = "posicao") -> DataFrame:
    """Sort, keep the first ``limit`` rows and number them from 1 in that order."""
    top = df.orderBy(*order).limit(limit)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def _dbl_mean(c: str) -> Column:
    return F.avg(F.col(c).cast("double"))


# ------------------------------------------------------------------ dimension summaries


def get_database_stats(w: Warehouse) -> DataFrame:
    """Municipality count, state count, total population and mean 2010 IDHM."""
    return w.dim_municipio.agg(
        F.count(F.lit(1)).alias("total_municipios"),
        F.count_distinct("sigla_uf").alias("total_estados"),
        F.sum("populacao").cast("bigint").alias("total_populacao"),
        _dbl_mean("idhm_2010").alias("avg_idhm"),
    )


SUMMARY_COLUMNS = [
    "sk_municipio", "id_municipio_ibge", "nome_municipio", "sigla_uf", "nome_uf", "regiao", "populacao",
    "porte_municipio", "is_capital", "is_amazonia_legal", "idhm_2010", "idhm_educacao", "idhm_longevidade",
    "idhm_renda", "faixa_idhm", "ivs_2010", "faixa_ivs", "gini_2010", "renda_per_capita_2010",
    "esperanca_vida_2010",
]


def load_municipalities_summary(w: Warehouse, region: str = ALL) -> DataFrame:
    """Municipality listing with size, flags, 2010 indicators and bands, optionally for one region."""
    return filter_scope(w.dim_municipio, region=region).select(*SUMMARY_COLUMNS)


PROFILE_COLUMNS = [
    "sk_municipio", "id_municipio_ibge", "nome_municipio", "sigla_uf", "regiao", "populacao", "porte_municipio",
    "idhm_2010", "faixa_idhm", "ivs_2010", "faixa_ivs", "gini_2010", "renda_per_capita_2010",
    "esperanca_vida_2010",
]


def get_municipality_profile(w: Warehouse, id_municipio: str = "3500001") -> DataFrame:
    """The dimension row of one municipality (exact code match); empty when unknown."""
    return w.dim_municipio.where(F.col("id_municipio_ibge") == id_municipio).select(*PROFILE_COLUMNS)


SOCIAL_COLUMNS = ["idhm", "idhm_educacao", "idhm_longevidade", "idhm_renda", "ivs", "indice_gini",
                  "esperanca_vida", "renda_per_capita", "taxa_pobreza"]


def load_social_indicators(w: Warehouse, year: int = 2010, region: str = ALL) -> DataFrame:
    """One census year's indicators with municipality name, state, region and population."""
    dim = w.dim_municipio.select(F.col("id_municipio_ibge").alias("id_municipio"), "nome_municipio", "sigla_uf",
                                 "regiao", "populacao")
    f = w.fct_indicadores_sociais.where(F.col("ano") == year).join(filter_scope(dim, region=region), "id_municipio")
    return f.select("id_municipio", "ano", "nome_municipio", "sigla_uf", "regiao", "populacao", *SOCIAL_COLUMNS)


def get_municipality_indicators_history(w: Warehouse, id_municipio: str = "3500001") -> DataFrame:
    """Nine social indicators of one municipality for every census year, oldest first."""
    f = w.fct_indicadores_sociais.where(F.col("id_municipio") == id_municipio)
    return f.select("ano", "idhm", "idhm_educacao", "idhm_longevidade", "idhm_renda", "ivs", "indice_gini",
                    "esperanca_vida", "renda_per_capita", "taxa_pobreza").orderBy("ano")


def _names(w: Warehouse) -> DataFrame:
    return w.dim_municipio.select(F.col("id_municipio_ibge").alias("id_municipio"), "nome_municipio", "sigla_uf")


def get_electoral_summary(w: Warehouse, id_municipio: str | None = None) -> DataFrame:
    """Election rounds with municipality names and winners, newest first."""
    f = w.fct_eleicoes
    if id_municipio is not None:
        f = f.where(F.col("id_municipio") == id_municipio)
    return f.join(_names(w), "id_municipio").select(
        "id_municipio", "nome_municipio", "sigla_uf", "ano", "turno", "total_votos", "total_candidatos",
        "total_partidos", "partido_vencedor", "votos_vencedor", "percentual_vencedor",
    ).orderBy(F.col("ano").desc(), "id_municipio", "turno")


def get_financial_summary(w: Warehouse, id_municipio: str | None = None) -> DataFrame:
    """Yearly municipal finances with names and population."""
    f = w.fct_financas_municipais
    if id_municipio is not None:
        f = f.where(F.col("id_municipio") == id_municipio)
    return f.join(_names(w), "id_municipio").select(
        "id_municipio", "nome_municipio", "sigla_uf", "ano", "despesa_empenhada", "despesa_paga", "receita_bruta",
        "receita_liquida", "saldo_fiscal", "taxa_execucao_percentual", "populacao", "despesa_total_per_capita",
        "receita_total_per_capita",
    )


def get_correlation_data(w: Warehouse, x_indicator: str = "idhm_2010", y_indicator: str = "gini_2010") -> DataFrame:
    """Two allowed indicators as ``x_value`` and ``y_value`` with context, complete pairs only."""
    x, y = _check_indicator(x_indicator), _check_indicator(y_indicator)
    d = w.dim_municipio.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    return d.select("id_municipio_ibge", "nome_municipio", "sigla_uf", "regiao", "porte_municipio", "populacao",
                    F.col(x).cast("double").alias("x_value"), F.col(y).cast("double").alias("y_value"))


def _area_summary(w: Warehouse, keys: list[str]) -> DataFrame:
    return w.dim_municipio.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("num_municipios"),
        F.sum("populacao").cast("bigint").alias("total_populacao"),
        _dbl_mean("idhm_2010").alias("avg_idhm"),
        F.min("idhm_2010").alias("min_idhm"),
        F.max("idhm_2010").alias("max_idhm"),
        _dbl_mean("ivs_2010").alias("avg_ivs"),
        _dbl_mean("gini_2010").alias("avg_gini"),
        _dbl_mean("esperanca_vida_2010").alias("avg_esperanca_vida"),
    )


def get_regional_summary(w: Warehouse) -> DataFrame:
    """Per region: count, population, IDHM mean, min and max; mean IVS, Gini and life expectancy."""
    return _area_summary(w, ["regiao"])


def get_state_summary(w: Warehouse) -> DataFrame:
    """The regional summary per state."""
    return _area_summary(w, ["sigla_uf", "nome_uf", "regiao"])


def list_areas(w: Warehouse) -> DataFrame:
    """Sorted distinct regions and states of the municipality dimension."""
    d = w.dim_municipio
    regions = d.select(F.lit("regiao").alias("level"), F.col("regiao").alias("value"))
    states = d.select(F.lit("sigla_uf").alias("level"), F.col("sigla_uf").alias("value"))
    return regions.unionByName(states).where(F.col("value").isNotNull()).distinct().orderBy("level", "value")


def selection_kpis(w: Warehouse, region: str = ALL) -> DataFrame:
    """Count, population and mean development, inequality and longevity of a selection."""
    d = filter_scope(w.dim_municipio, region=region)
    return d.agg(
        F.count(F.lit(1)).alias("num_municipios"),
        F.sum("populacao").cast("bigint").alias("populacao_total"),
        _dbl_mean("idhm_2010").alias("avg_idhm"),
        _dbl_mean("idhm_educacao").alias("avg_idhm_educacao"),
        _dbl_mean("idhm_longevidade").alias("avg_idhm_longevidade"),
        _dbl_mean("idhm_renda").alias("avg_idhm_renda"),
        _dbl_mean("gini_2010").alias("avg_gini"),
        _dbl_mean("esperanca_vida_2010").alias("avg_esperanca_vida"),
    )


def search_municipalities(w: Warehouse, query_str: str = "são", limit: int = 20) -> DataFrame:
    """Municipalities whose name contains the text (literal, case-insensitive), most populous first."""
    d = w.dim_municipio.where(F.lower("nome_municipio").contains(F.lit(query_str.lower())))
    top = d.orderBy(F.col("populacao").desc_nulls_last(), "id_municipio_ibge").limit(limit)
    return top.select("id_municipio_ibge", "nome_municipio", "sigla_uf", "populacao")


# ------------------------------------------------------------------ rankings


def get_rankings(w: Warehouse, indicator: str = "idhm_2010", limit: int = 100, ascending: bool = False) -> DataFrame:
    """Top municipalities by one allowed indicator, numbered with distinct positions."""
    c = _check_indicator(indicator)
    d = w.dim_municipio.where(F.col(c).isNotNull())
    order = [F.col(c).asc() if ascending else F.col(c).desc(), F.col("id_municipio_ibge").asc()]
    return _numbered(d, order, limit).select("posicao", "id_municipio_ibge", "nome_municipio", "sigla_uf",
                                             "regiao", F.col(c).cast("double").alias("valor"))


def best_or_worst(w: Warehouse, indicator: str = "ivs_2010", best: bool = True, limit: int = 50,
                  region: str = ALL) -> DataFrame:
    """Best or worst municipalities by an indicator, honouring whether lower is better; region filtered first."""
    c = _check_indicator(indicator)
    ascending = (c in LOWER_IS_BETTER) == best
    d = filter_scope(w.dim_municipio, region=region).where(F.col(c).isNotNull())
    order = [F.col(c).asc() if ascending else F.col(c).desc(), F.col("id_municipio_ibge").asc()]
    return _numbered(d, order, limit).select("posicao", "id_municipio_ibge", "nome_municipio", "sigla_uf",
                                             "regiao", F.col(c).cast("double").alias("valor"))


def indicator_by_region(w: Warehouse, indicator: str = "idhm_2010") -> DataFrame:
    """Mean, min, max, sample deviation and count of one indicator per region, best region first."""
    c = _check_indicator(indicator)
    x = F.col(c).cast("double")
    g = w.dim_municipio.where(x.isNotNull()).groupBy("regiao").agg(
        F.avg(x).alias("media"), F.min(x).alias("minimo"), F.max(x).alias("maximo"),
        F.stddev_samp(x).alias("desvio_padrao"), F.count(x).alias("num_municipios"),
    )
    order = F.col("media").asc() if c in LOWER_IS_BETTER else F.col("media").desc()
    return g.orderBy(order, "regiao")


def describe_indicators(w: Warehouse, cols=RANKABLE_INDICATORS) -> DataFrame:
    """Descriptive statistics of the allowed indicators across municipalities."""
    return stats.describe_columns(w.dim_municipio, list(cols))


def category_shares(w: Warehouse) -> DataFrame:
    """Municipalities, population and share of all rows per development band."""
    return stats.category_shares(w.dim_municipio, "faixa_idhm", weight="populacao")


def indicator_correlations(w: Warehouse, pairs=CORRELATION_PAIRS) -> DataFrame:
    """Pearson r and its reading for the preset indicator pairs."""
    from civicmart.functions.bands import interpret_correlation

    c = stats.correlations(w.dim_municipio, pairs)
    return c.withColumn("interpretacao", interpret_correlation(F.col("r")))


def ols_trend(w: Warehouse, x: str = "idhm_2010", y: str = "renda_per_capita_2010") -> DataFrame:
    """Least-squares line of ``y`` on ``x`` overall and per region."""
    return stats.ols_trend(w.dim_municipio, _check_indicator(x), _check_indicator(y), by="regiao")


def indicator_histogram(w: Warehouse, column: str = "idhm_2010", bins: int = 50) -> DataFrame:
    """Equal-width histogram of one indicator."""
    return stats.histogram(w.spark, w.dim_municipio, _check_indicator(column), bins)


def box_summary(w: Warehouse, column: str = "idhm_2010") -> DataFrame:
    """Quartiles, whiskers and outliers of one indicator per region."""
    return stats.box_summary(w.dim_municipio, _check_indicator(column), "regiao")


def idhm_change(w: Warehouse) -> DataFrame:
    """Development index change between each municipality's first and last census."""
    return stats.first_last_change(w.fct_indicadores_sociais, "id_municipio", "ano", "idhm")


# ------------------------------------------------------------------ fiscal views


def get_municipality_map_data(w: Warehouse, year=None, uf: str = ALL) -> DataFrame:
    """Dependency and efficiency measures side by side per municipality for one year."""
    dep = w.mart_dependencia_fiscal
    d = filter_scope(dep.where(F.col("ano") == _year(w, "mart_dependencia_fiscal", year)), uf=uf).select(
        "id_municipio", "ano", "nome_municipio", "sigla_uf", "regiao", "populacao", "dependency_ratio",
        "own_revenue_ratio", "revenue_effort_index", "transferencias_per_capita", "categoria_dependencia",
    )
    e = w.mart_eficiencia_municipal.select("id_municipio", "ano", "efficiency_index", "despesa_total_per_capita",
                                           "social_outcome_score", "categoria_eficiencia")
    return d.join(e, ["id_municipio", "ano"], "left").drop("ano")


def _map_means():
    return [_dbl_mean(m).alias(m) for m in MAP_METRICS]


def get_state_metrics(w: Warehouse, year=None, metric: str = "dependency_ratio") -> DataFrame:
    """Per state: count, unweighted means of seven fiscal measures, population, and a rank by ``metric``."""
    _check_indicator(metric, MAP_METRICS)
    g = get_municipality_map_data(w, year).groupBy("sigla_uf", "regiao").agg(
        F.count(F.lit(1)).alias("num_municipios"), *_map_means(),
        F.sum("populacao").cast("bigint").alias("populacao_total"),
    )
    order = F.col(metric).asc() if metric in ASCENDING_MAP_METRICS else F.col(metric).desc()
    # At most one row per state: a bounded window.
    return g.withColumn("rank_position", F.row_number().over(Window.orderBy(order, F.col("sigla_uf"))))


def get_region_metrics(w: Warehouse, year=None) -> DataFrame:
    """Per region: count, unweighted means of seven fiscal measures and population."""
    return get_municipality_map_data(w, year).groupBy("regiao").agg(
        F.count(F.lit(1)).alias("num_municipios"), *_map_means(),
        F.sum("populacao").cast("bigint").alias("populacao_total"),
    )


def top_bottom(w: Warehouse, metric: str = "dependency_ratio", n: int = 10, year=None) -> DataFrame:
    """The n largest and n smallest municipalities by a map metric, each list numbered."""
    _check_indicator(metric, MAP_METRICS + ["populacao"])
    d = get_municipality_map_data(w, year).where(F.col(metric).isNotNull())
    cols = ["posicao", "id_municipio", "nome_municipio", "sigla_uf", F.col(metric).cast("double").alias("valor")]
    hi = _numbered(d, [F.col(metric).desc(), F.col("id_municipio").asc()], n).select(F.lit("maiores").alias("lista"),
                                                                                     *cols)
    lo = _numbered(d, [F.col(metric).asc(), F.col("id_municipio").asc()], n).select(F.lit("menores").alias("lista"),
                                                                                    *cols)
    return hi.unionByName(lo)


def most_populous_summary(w: Warehouse, metric: str = "efficiency_index", n: int = 500, year=None) -> DataFrame:
    """Count, mean, min and max of a map metric over the n most populous municipalities."""
    _check_indicator(metric, MAP_METRICS)
    d = get_municipality_map_data(w, year)
    top = d.orderBy(F.col("populacao").desc_nulls_last(), F.col("id_municipio").asc()).limit(n)
    x = F.col(metric).cast("double")
    return top.agg(F.count(F.lit(1)).alias("num_municipios"), F.avg(x).alias("media"), F.min(x).alias("minimo"),
                   F.max(x).alias("maximo"))


def get_dependency_rankings(w: Warehouse, year=None, limit: int = 20, ascending: bool = True, region: str = ALL,
                            uf: str = ALL) -> DataFrame:
    """Most autonomous (ascending) or most transfer-dependent municipalities in a year."""
    dep = w.mart_dependencia_fiscal
    d = filter_scope(dep.where(F.col("ano") == _year(w, "mart_dependencia_fiscal", year)), region=region, uf=uf)
    order = [F.col("dependency_ratio").asc() if ascending else F.col("dependency_ratio").desc(),
             F.col("id_municipio").asc()]
    return _numbered(d, order, limit).select("posicao", "id_municipio", "nome_municipio", "sigla_uf",
                                             "dependency_ratio", "categoria_dependencia")


def get_efficiency_rankings(w: Warehouse, year=None, limit: int = 20, region: str = ALL, uf: str = ALL,
                            ascending: bool = False) -> DataFrame:
    """Most (or least) efficient municipalities in a year by the published index."""
    eff = w.mart_eficiencia_municipal
    d = filter_scope(eff.where(F.col("ano") == _year(w, "mart_eficiencia_municipal", year)), region=region, uf=uf)
    order = [F.col("efficiency_index").asc() if ascending else F.col("efficiency_index").desc(),
             F.col("id_municipio").asc()]
    return _numbered(d, order, limit).select("posicao", "id_municipio", "nome_municipio", "sigla_uf",
                                             "efficiency_index", "social_outcome_score", "categoria_eficiencia")


def get_dependency_vs_efficiency(w: Warehouse, year=None, region: str = ALL, uf: str = ALL) -> DataFrame:
    """Both indices per municipality present in both marts for a year, with context and quadrant."""
    dep = w.mart_dependencia_fiscal
    d = filter_scope(dep.where(F.col("ano") == _year(w, "mart_dependencia_fiscal", year)), region=region, uf=uf).select(
        "id_municipio", "ano", "nome_municipio", "sigla_uf", "regiao", "populacao", "idhm_2010", "dependency_ratio")
    e = w.mart_eficiencia_municipal.select("id_municipio", "ano", "efficiency_index")
    j = d.join(e, ["id_municipio", "ano"], "inner")
    return j.select("id_municipio", "nome_municipio", "sigla_uf", "regiao", "populacao", "idhm_2010",
                    "dependency_ratio", "efficiency_index",
                    fiscal_quadrant(F.col("dependency_ratio"), F.col("efficiency_index")).alias("quadrante"))


def fiscal_quadrant_counts(w: Warehouse, year=None) -> DataFrame:
    """Municipalities, population and share per dependency-efficiency quadrant."""
    d = get_dependency_vs_efficiency(w, year)
    return stats.category_shares(d, "quadrante", weight="populacao")


def get_fiscal_comparison_by_region(w: Warehouse, year=None) -> DataFrame:
    """Per region: counts and dependency, efficiency and own-revenue statistics for a year."""
    d = get_municipality_map_data(w, year)
    dep, eff = F.col("dependency_ratio"), F.col("efficiency_index")
    return d.groupBy("regiao").agg(
        F.count(F.lit(1)).alias("num_municipios"),
        F.avg(dep).alias("avg_dependency"), F.min(dep).alias("min_dependency"), F.max(dep).alias("max_dependency"),
        F.avg(eff).alias("avg_efficiency"), F.min(eff).alias("min_efficiency"), F.max(eff).alias("max_efficiency"),
        F.avg("own_revenue_ratio").alias("avg_own_revenue"),
    )


def fiscal_kpis(w: Warehouse, year=None) -> DataFrame:
    """National headline figures: total count and unweighted means of the regional means."""
    r = get_fiscal_comparison_by_region(w, year)
    return r.agg(
        F.sum("num_municipios").cast("bigint").alias("total_municipios"),
        F.avg("avg_dependency").alias("avg_dependency"),
        F.avg("avg_efficiency").alias("avg_efficiency"),
        F.avg("avg_own_revenue").alias("avg_own_revenue"),
    )


def get_transfer_breakdown(w: Warehouse, year=None, region: str = ALL, uf: str = ALL) -> DataFrame:
    """Per region for a year: count, mean transfers per head and mean FPM, FUNDEB and SUS shares."""
    t = w.fct_transferencias_federais
    t = t.where(F.col("ano") == _year(w, "fct_transferencias_federais", year)).drop("sigla_uf")
    dim = w.dim_municipio.select(F.col("id_municipio_ibge").alias("id_municipio"), "regiao", "sigla_uf")
    j = filter_scope(t.join(dim, "id_municipio"), region=region, uf=uf)
    return j.groupBy("regiao").agg(
        F.count(F.lit(1)).alias("num_municipios"),
        F.avg("transferencias_per_capita").alias("avg_transfer_per_capita"),
        F.avg("fpm_share_pct").alias("avg_fpm_share"),
        F.avg("fundeb_share_pct").alias("avg_fundeb_share"),
        F.avg("sus_share_pct").alias("avg_sus_share"),
    )


def get_dependency_trend(w: Warehouse, id_municipio: str = "3500001") -> DataFrame:
    """Dependency and own-revenue ratios of one municipality by year."""
    d = w.mart_dependencia_fiscal.where(F.col("id_municipio") == id_municipio)
    return d.select("ano", "dependency_ratio", "own_revenue_ratio", "transferencias_per_capita",
                    "receita_propria_per_capita").orderBy("ano")


def get_mandate_history(w: Warehouse, id_municipio: str = "3500001") -> DataFrame:
    """Mayoral terms of one municipality with winner, party, share, competition and continuity."""
    d = w.dim_mandato_prefeito.where(F.col("id_municipio") == id_municipio)
    return d.select("ano_eleicao", "periodo_mandato", "nome_candidato", "nome_urna_candidato", "partido_vencedor",
                    "percentual_vencedor", "nivel_competicao", "is_continuidade_partidaria",
                    "total_candidatos").orderBy("ano_eleicao")


def get_municipality_fiscal_profile(w: Warehouse, id_municipio: str = "3500001") -> DataFrame:
    """Latest dependency and efficiency figures, main transfers and the latest mayor of one municipality."""
    dep = w.mart_dependencia_fiscal.where(F.col("id_municipio") == id_municipio)
    latest = dep.groupBy("id_municipio").agg(F.max_by(F.struct(
        "ano", "dependency_ratio", "categoria_dependencia", "receita_propria_per_capita", "fpm_value",
        "fundeb_value", "sus_transfers"), "ano").alias("_d")).select("id_municipio", "_d.*")
    eff = w.mart_eficiencia_municipal.where(F.col("id_municipio") == id_municipio).select(
        "id_municipio", "ano", "efficiency_index", "categoria_eficiencia")
    mand = w.dim_mandato_prefeito.where(F.col("id_municipio") == id_municipio).groupBy("id_municipio").agg(
        F.max_by(F.struct("nome_urna_candidato", "partido_vencedor", "ano_eleicao"), "ano_eleicao").alias("_m")
    ).select("id_municipio", "_m.*")
    j = latest.join(eff, ["id_municipio", "ano"], "left").join(mand, "id_municipio", "left")
    return j.select("id_municipio", "ano", "dependency_ratio", "categoria_dependencia", "receita_propria_per_capita",
                    "fpm_value", "fundeb_value", "sus_transfers", "efficiency_index", "categoria_eficiencia",
                    "nome_urna_candidato", "partido_vencedor", "ano_eleicao")


def trend_by_mandate(w: Warehouse) -> DataFrame:
    """Each fiscal year of the dependency mart tagged with the mayor and party in office.

    An interval join on the municipality code with the year inside the term;
    when terms overlap (a supplementary election) the latest election wins.
    """
    dep = w.mart_dependencia_fiscal.select("id_municipio", "ano", "dependency_ratio", "own_revenue_ratio")
    terms = w.dim_mandato_prefeito.select(
        F.col("id_municipio").alias("_m"), "ano_inicio_mandato", "ano_fim_mandato", "ano_eleicao",
        "nome_urna_candidato", "partido_vencedor")
    cond = (dep["id_municipio"] == terms["_m"]) & dep["ano"].between(terms["ano_inicio_mandato"],
                                                                      terms["ano_fim_mandato"])
    j = dep.join(terms, cond, "left")
    best = j.groupBy("id_municipio", "ano", "dependency_ratio", "own_revenue_ratio").agg(
        F.max_by(F.struct("ano_eleicao", "nome_urna_candidato", "partido_vencedor"), "ano_eleicao").alias("_t"))
    return best.select("id_municipio", "ano", "dependency_ratio", "own_revenue_ratio", "_t.ano_eleicao",
                       "_t.nome_urna_candidato", "_t.partido_vencedor")


def approx_indicator_quantiles(w: Warehouse, relative_error: float = 0.001) -> DataFrame:
    """Approximate quartiles of spending per head per region over all municipality-years.

    Uses mergeable quantile sketches, so each region's values are never
    gathered in one place; ranks are within ``relative_error * n``.
    """
    acc = int(round(1.0 / relative_error))
    f = w.fct_financas_municipais.where(F.col("despesa_total_per_capita").isNotNull())
    dim = w.dim_municipio.select(F.col("id_municipio_ibge").alias("id_municipio"), "regiao")
    g = f.join(dim, "id_municipio").groupBy("regiao").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("despesa_total_per_capita", [0.25, 0.5, 0.75], acc).alias("_q"),
    )
    return g.select("regiao", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("mediana"),
                    F.col("_q")[2].alias("q3"))


# ------------------------------------------------------------------ social and electoral summaries


def school_quality_by_state(w: Warehouse) -> DataFrame:
    """Per state, year and school stage: mean public-school IDEB and share meeting the target."""
    dim = w.dim_municipio.select(F.col("id_municipio_ibge").alias("id_municipio"), "sigla_uf")
    j = w.stg_ideb.join(dim, "id_municipio")
    return j.groupBy("sigla_uf", "ano", "anos_escolares").agg(
        F.count(F.lit(1)).alias("num_municipios"),
        _dbl_mean("ideb").alias("ideb_medio"),
        (F.count_if(F.col("atingiu_meta")) / F.count(F.lit(1)) * F.lit(100.0)).alias("pct_atingiu_meta"),
    )


def election_competition_summary(w: Warehouse) -> DataFrame:
    """Per state and election year: mayoral races by competition level, mean winning share, continuity."""
    dim = w.dim_municipio.select(F.col("id_municipio_ibge").alias("id_municipio"), "sigla_uf")
    j = w.dim_mandato_prefeito.join(dim, "id_municipio")
    return j.groupBy("sigla_uf", "ano_eleicao", "nivel_competicao").agg(
        F.count(F.lit(1)).alias("num_mandatos"),
        F.avg("percentual_vencedor").alias("percentual_medio"),
        F.count_if(F.col("is_continuidade_partidaria")).alias("num_continuidade"),
    )
