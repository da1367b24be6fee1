"""Studies that bring several models together: elections, schools, health, spending and distributions.

Each function takes a ``Warehouse``. Ledger lines, results and vital records are aggregated to municipality and year
before they are joined; percentages are unrounded and null where their base is 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicmart.plans import elections, staging
from civicmart.plans.analytics import CORRELATION_PAIRS, RANKABLE_INDICATORS
from civicmart.plans.warehouse import Warehouse


def _places(w: Warehouse, *cols: str) -> DataFrame:
    return w.dim_municipio.select(F.col("id_municipio_ibge").alias("id_municipio"), *cols)


def _percent(part: str, whole: str) -> Column:
    return F.when(F.col(whole) > 0, F.col(part).cast("double") / F.col(whole).cast("double") * F.lit(100.0))


# ------------------------------------------------------------------ money


def get_transfer_trend(w: Warehouse, id_municipio: str = "3500001") -> DataFrame:
    """Amounts and shares of the three main transfer programmes in one municipality, by year."""
    f = w.fct_transferencias_federais.where(F.col("id_municipio") == id_municipio)
    return f.select("ano", "fpm_value", "fundeb_value", "sus_transfers", "total_transferencias_federais",
                    "fpm_share_pct", "fundeb_share_pct", "sus_share_pct").orderBy("ano")


def spending_by_function(w: Warehouse) -> DataFrame:
    """Paid spending per municipality, year and budget account, with its share of the year and its amount per head.

    Parent and child accounts both have a row, so the amounts of a year add up to the fact's paid spending.
    """
    paid = w.stg_despesas.where(F.col("tipo_estagio") == "pago").groupBy("id_municipio", "ano", "conta").agg(
        F.sum("valor").alias("valor_pago"))
    year = w.fct_financas_municipais.select("id_municipio", "ano", "despesa_paga", "populacao")
    return paid.join(year, ["id_municipio", "ano"]).select(
        "id_municipio", "ano", "conta", "valor_pago",
        _percent("valor_pago", "despesa_paga").alias("percentual"),
        F.when(F.col("populacao") > 0, F.col("valor_pago").cast("double") / F.col("populacao")).alias(
            "valor_per_capita"),
    )


# ------------------------------------------------------------------ elections


def electoral_turnover_by_region(w: Warehouse) -> DataFrame:
    """Per region and election year, terms won by another party than the municipality's previous term."""
    terms = w.dim_mandato_prefeito.join(_places(w, "regiao"), "id_municipio")
    counted = terms.groupBy("regiao", "ano_eleicao").agg(
        F.count(F.lit(1)).alias("num_mandatos"),
        F.count("eleicao_anterior").alias("num_comparaveis"),
        F.count_if(F.col("partido_vencedor") != F.col("partido_mandato_anterior")).alias("num_mudancas"),
    )
    return counted.withColumn("percentual_mudanca", _percent("num_mudancas", "num_comparaveis"))


def incumbent_reelection(w: Warehouse) -> DataFrame:
    """Per state and election year, how many outgoing mayors ran again and how many of them won.

    People are known by their voter number, since names are spelt differently from one election to the next.
    """
    races = elections.mayoral(w.stg_eleicoes)
    along = Window.partitionBy("id_municipio").orderBy("ano")
    winners = elections.pick_winner(races).select(
        "id_municipio", "ano", F.col("titulo_eleitoral_candidato").alias("_winner"),
        F.lag("titulo_eleitoral_candidato").over(along).alias("_outgoing"), F.lag("ano").over(along).alias("_before"),
    ).where(F.col("_before").isNotNull())
    ran = races.where(F.col("titulo_eleitoral_candidato").isNotNull()).select(
        "id_municipio", "ano", F.col("titulo_eleitoral_candidato").alias("_outgoing"), F.lit(True).alias("_ran"))
    terms = winners.join(ran.distinct(), ["id_municipio", "ano", "_outgoing"], "left").join(
        _places(w, "sigla_uf"), "id_municipio")
    counted = terms.groupBy("sigla_uf", F.col("ano").alias("ano_eleicao")).agg(
        F.count(F.lit(1)).alias("num_mandatos"),
        F.count("_ran").alias("num_recandidatos"),
        F.count_if(F.col("_winner") == F.col("_outgoing")).alias("num_reeleitos"),
    )
    return counted.withColumn("percentual_reeleitos", _percent("num_reeleitos", "num_recandidatos"))


def development_quintiles(w: Warehouse) -> DataFrame:
    """``id_municipio, quintil`` by 2010 development index, then code; 5 is the most developed fifth.

    Municipalities are counted per index value first. The index has four decimals, so the running total is over ten
    thousand rows at most; only municipalities with the same value are numbered one by one.
    """
    known = _places(w, "idhm_2010").where(F.col("idhm_2010").isNotNull())
    below = Window.orderBy("idhm_2010").rowsBetween(Window.unboundedPreceding, -1)
    values = known.groupBy("idhm_2010").agg(F.count(F.lit(1)).alias("_same")).select(
        "idhm_2010", F.coalesce(F.sum("_same").over(below), F.lit(0)).alias("_below"),
        F.sum("_same").over(Window.partitionBy()).alias("_all"))
    within = F.row_number().over(Window.partitionBy("idhm_2010").orderBy("id_municipio")) - 1
    placed = known.withColumn("_within", within).join(values, "idhm_2010")
    return placed.select("id_municipio", F.expr("cast(5 * (_below + _within) div _all + 1 as int)").alias("quintil"))


def party_dominance_by_development(w: Warehouse) -> DataFrame:
    """Per election year and development quintile, each party's mayoral terms, their share and the party's rank."""
    terms = w.dim_mandato_prefeito.join(development_quintiles(w), "id_municipio")
    counted = terms.groupBy("ano_eleicao", "quintil", "partido_vencedor").agg(F.count(F.lit(1)).alias("num_mandatos"))
    # One row per party: bounded groups.
    group = Window.partitionBy("ano_eleicao", "quintil")
    share = F.col("num_mandatos") / F.sum("num_mandatos").over(group) * F.lit(100.0)
    return counted.withColumns({"percentual": share,
                                "posicao": F.rank().over(group.orderBy(F.col("num_mandatos").desc()))})


def candidate_representation(w: Warehouse) -> DataFrame:
    """Per state, election year and gender: candidacies for mayor, how many were elected, and the mean age."""
    people = w.raw("candidatos").where((F.col("cargo") == elections.MAYOR) & F.col("sequencial").isNotNull())
    people = people.groupBy("sequencial").agg(
        F.min(F.struct(F.upper("sigla_uf").alias("sigla_uf"), F.col("ano").cast("int").alias("ano"), "genero",
                       "idade")).alias("_p")).select("sequencial", "_p.*")
    elected = w.stg_eleicoes.where(F.col("is_eleito")).select(
        F.col("sequencial_candidato").alias("sequencial"), F.lit(True).alias("_elected")).distinct()
    counted = people.join(elected, "sequencial", "left").groupBy("sigla_uf", "ano", "genero").agg(
        F.count(F.lit(1)).alias("num_candidaturas"),
        F.count("_elected").alias("num_eleitos"),
        F.avg("idade").alias("idade_media"),
    )
    return counted.select("sigla_uf", "ano", "genero", "num_candidaturas", "num_eleitos",
                          _percent("num_eleitos", "num_candidaturas").alias("percentual_eleitos"), "idade_media")


# ------------------------------------------------------------------ schools and health


def school_quality_vs_spending(w: Warehouse) -> DataFrame:
    """Each municipality's latest public-school scores beside that year's spending per head and efficiency index.

    The year is the municipality's own latest with a score in either stage; the other stage is not filled from
    earlier years.
    """
    def score(stage: str) -> Column:
        return F.max(F.when(F.col("anos_escolares") == stage, F.col("ideb")))

    yearly = w.stg_ideb.where(F.col("ideb").isNotNull()).groupBy("id_municipio", "ano").agg(
        score("iniciais").alias("ideb_iniciais"), score("finais").alias("ideb_finais"))
    latest = yearly.groupBy("id_municipio").agg(
        F.max(F.struct("ano", "ideb_iniciais", "ideb_finais")).alias("_s")).select("id_municipio", "_s.*")
    spending = w.fct_financas_municipais.select("id_municipio", "ano", "despesa_total_per_capita")
    index = w.mart_eficiencia_municipal.select("id_municipio", "ano", "efficiency_index")
    found = _places(w, "nome_municipio", "sigla_uf", "regiao").join(latest, "id_municipio")
    found = found.join(spending, ["id_municipio", "ano"], "left").join(index, ["id_municipio", "ano"], "left")
    return found.select("id_municipio", "nome_municipio", "sigla_uf", "regiao", "ano", "ideb_iniciais", "ideb_finais",
                        "despesa_total_per_capita", "efficiency_index")


def mortality_by_cause_trend(w: Warehouse) -> DataFrame:
    """Deaths per state, year and cause category, with the share of infants.

    Deaths without a known municipality are counted under a null state, so that all deaths are in the result.
    """
    counted = w.mortality_counts.join(_places(w, "sigla_uf"), "id_municipio", "left").groupBy(
        "sigla_uf", "ano", "causa_basica_categoria").agg(
        F.sum("obitos").alias("obitos"), F.sum("obitos_infantis").alias("obitos_infantis"))
    return counted.withColumn("percentual_infantil", _percent("obitos_infantis", "obitos"))


def mandate_outcomes(w: Warehouse) -> DataFrame:
    """What became of dependency, budget balance, school scores and infant mortality in each mayor's term.

    A year that two terms cover, after a supplementary election, belongs to the later one. A measure without data in
    the term is null.
    """
    terms = w.dim_mandato_prefeito.join(_places(w), "id_municipio", "left_semi")
    years = terms.select("id_municipio", "ano_eleicao",
                         F.explode(F.sequence("ano_inicio_mandato", "ano_fim_mandato")).alias("ano"))
    years = years.groupBy("id_municipio", "ano").agg(F.max("ano_eleicao").alias("ano_eleicao"))
    dependency = w.mart_dependencia_fiscal.select("id_municipio", "ano", "dependency_ratio")
    balance = w.fct_financas_municipais.select("id_municipio", "ano", "saldo_fiscal")
    schools = w.stg_ideb.groupBy("id_municipio", "ano").agg(F.sum("ideb").alias("_scores"), F.count("ideb").alias("_n"))
    infants = staging.infant_mortality_rate(w.raw("registros_obito"), w.raw("registros_nascimento")).drop(
        "taxa_mortalidade_infantil")
    for measure in (dependency, balance, schools, infants):
        years = years.join(measure, ["id_municipio", "ano"], "left")
    born, died = F.sum("nascidos_vivos"), F.sum("obitos_infantis")
    outcomes = years.groupBy("id_municipio", "ano_eleicao").agg(
        F.avg("dependency_ratio").alias("dependency_ratio_medio"),
        F.sum("saldo_fiscal").cast("decimal(38,2)").alias("saldo_fiscal_total"),
        F.when(F.sum("_n") > 0, F.sum("_scores").cast("double") / F.sum("_n")).alias("ideb_medio"),
        F.when(born > 0, died / born * F.lit(1000.0)).alias("taxa_mortalidade_infantil"),
    )
    return terms.select("id_municipio", "ano_eleicao", "nome_urna_candidato", "partido_vencedor").join(
        outcomes, ["id_municipio", "ano_eleicao"], "left")


# ------------------------------------------------------------------ distributions


def regional_indicator_histograms(w: Warehouse, bins: int = 50) -> DataFrame:
    """Histograms of all indicators per region, on bins that the regions share; empty bins included.

    Bins have equal widths from the national minimum to the maximum, which the last one holds. Places are worked out
    on decimals, so a value on an edge is always in the upper bin. An indicator with one value only has one bin.
    """
    exact = "decimal(18,4)"
    each = F.explode(F.array(*(F.struct(F.lit(c).alias("indicador"), F.col(c).cast(exact).alias("_v"))
                               for c in RANKABLE_INDICATORS))).alias("_i")
    values = w.dim_municipio.select("regiao", each).select("regiao", "_i.*")
    # One row per indicator.
    ranges = F.broadcast(values.groupBy("indicador").agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi")).where(
        F.col("_lo").isNotNull()))
    number = F.expr(f"if(_hi > _lo, least({bins} * (_v - _lo) div nullif(_hi - _lo, 0) + 1, {bins}), 1)").cast("int")
    counted = values.where(F.col("_v").isNotNull()).join(ranges, "indicador").select(
        "indicador", "regiao", "_lo", "_hi", number.alias("bin"), F.lit(1).alias("_n"))
    spine = F.explode(F.sequence(F.lit(1), F.when(F.col("_hi") > F.col("_lo"), bins).otherwise(1)))
    empty = values.select("indicador", "regiao").distinct().join(ranges, "indicador").select(
        "indicador", "regiao", "_lo", "_hi", spine.alias("bin"), F.lit(0).alias("_n"))
    lo = F.col("_lo").cast("double")
    width = (F.col("_hi") - F.col("_lo")).cast("double") / bins
    return counted.unionByName(empty).groupBy("indicador", "regiao", "_lo", "_hi", "bin").agg(
        F.sum("_n").alias("frequencia")).select(
        "indicador", "regiao", "bin", (lo + (F.col("bin") - 1) * width).alias("limite_inferior"),
        (lo + F.col("bin") * width).alias("limite_superior"), "frequencia")


def trend_lines_by_size_class(w: Warehouse) -> DataFrame:
    """Least-squares lines of the preset indicator pairs within each size class of municipalities."""
    pairs = F.explode(F.array(*(
        F.struct(F.lit(x).alias("x_indicator"), F.lit(y).alias("y_indicator"), F.col(x).cast("double").alias("_x"),
                 F.col(y).cast("double").alias("_y")) for x, y in CORRELATION_PAIRS))).alias("_p")
    values = w.dim_municipio.select("porte_municipio", pairs).select("porte_municipio", "_p.*")
    return values.where(F.col("_x").isNotNull() & F.col("_y").isNotNull()).groupBy(
        "x_indicator", "y_indicator", "porte_municipio").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope("_y", "_x").alias("slope"),
        F.regr_intercept("_y", "_x").alias("intercept"),
        F.regr_r2("_y", "_x").alias("r2"),
    )
