"""Finance and transfer facts, and the two fiscal marts (dependency and efficiency).

Ledgers are aggregated to one row per municipality and year before any join,
so the large scans feed a partial (map-side) aggregate and every later join,
window and median runs over the small yearly panel.  A municipality that
holds a large share of the ledger lines is pre-aggregated in each map task
and never concentrates raw lines in one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmart.functions.bands import classify_dependency, classify_effort, classify_efficiency, fiscal_modifier
from civicmart.functions.numeric import dec, per_capita, relative_index, round_half, safe_percentage, smallest_text
from civicmart.functions.rules import TRANSFER_TYPES
from civicmart.operators.panel import conform_keys, year_over_year
from civicmart.operators.ranking import Rank, exact_medians, scoped_ranks
from civicmart.plans.dimensions import BASELINE_CENSUS
from civicmart.plans.staging import loaded_at

KEYS = ["id_municipio", "ano"]
TOTAL = "decimal(28,2)"

# Output column of each transfer programme in the transfer fact.
TRANSFER_COLUMNS = {
    "FPM": "fpm_value",
    "FUNDEB": "fundeb_value",
    "SUS": "sus_transfers",
    "ITR": "itr_value",
    "IPI_EXPORTACAO": "ipi_exportacao_value",
    "OUTRAS_FEDERAIS": "outras_federais",
}


def _sum_if(cond, value="valor", dtype="decimal(18,2)"):
    return F.sum(F.when(cond, F.col(value)).otherwise(F.lit(0).cast(dtype)))


def expense_totals(expenses: DataFrame) -> DataFrame:
    """Committed, accrued and paid totals per municipality and year (other stages add 0)."""
    t = F.col("tipo_estagio")
    return expenses.groupBy(*KEYS).agg(
        _sum_if(t == "empenhado").alias("despesa_empenhada"),
        _sum_if(t == "liquidado").alias("despesa_liquidada"),
        _sum_if(t == "pago").alias("despesa_paga"),
    )


def revenue_totals(revenues: DataFrame) -> DataFrame:
    """Gross revenue, all deductions (by flag) and the FUNDEB deduction (by type)."""
    t = F.col("tipo_receita")
    return revenues.groupBy(*KEYS).agg(
        _sum_if(t == "receita_bruta").alias("receita_bruta"),
        _sum_if(F.col("is_deducao")).alias("deducoes"),
        _sum_if(t == "deducao_fundeb").alias("deducao_fundeb"),
    )


LEDGER_TOTALS = ["despesa_empenhada", "despesa_liquidada", "despesa_paga", "receita_bruta", "deducoes",
                 "deducao_fundeb"]


def reconcile_ledgers(expense: DataFrame, revenue: DataFrame) -> DataFrame:
    """Full outer join of the two yearly ledgers; a missing side counts as 0."""
    j = expense.join(revenue, KEYS, "full")
    return j.select(*KEYS, *[F.coalesce(F.col(c), F.lit(0).cast(TOTAL)).alias(c) for c in LEDGER_TOTALS])


def ledger_totals(expenses: DataFrame, revenues: DataFrame) -> DataFrame:
    """Stage totals of both staged ledgers per municipality and year."""
    return reconcile_ledgers(expense_totals(expenses), revenue_totals(revenues))


def finance_from_totals(totals: DataFrame, population: DataFrame, municipalities: DataFrame,
                        calendar: DataFrame) -> DataFrame:
    """The finance fact from yearly ledger totals: keys, net revenue, balance, execution rate, per-head values."""
    f = conform_keys(totals, municipalities, calendar, population=population)
    liquida = F.col("receita_bruta") - F.col("deducoes")
    f = f.withColumn("receita_liquida", liquida).withColumn("saldo_fiscal",
                                                            F.col("receita_liquida") - F.col("despesa_paga"))
    return f.select(
        "sk_municipio",
        "sk_ano",
        *KEYS,
        *LEDGER_TOTALS,
        "receita_liquida",
        "saldo_fiscal",
        safe_percentage(F.col("despesa_paga"), F.col("despesa_empenhada")).alias("taxa_execucao_percentual"),
        "populacao",
        per_capita(F.col("despesa_paga"), F.col("populacao")).alias("despesa_total_per_capita"),
        per_capita(F.col("receita_liquida"), F.col("populacao")).alias("receita_total_per_capita"),
        per_capita(F.col("saldo_fiscal"), F.col("populacao")).alias("saldo_fiscal_per_capita"),
        loaded_at(),
    )


def fct_financas_municipais(expenses: DataFrame, revenues: DataFrame, population: DataFrame,
                            municipalities: DataFrame, calendar: DataFrame) -> DataFrame:
    """Yearly municipal finance fact from the staged ledgers."""
    return finance_from_totals(ledger_totals(expenses, revenues), population, municipalities, calendar)


def pivot_transfers(transfers: DataFrame) -> DataFrame:
    """Long to wide: one zero-filled amount per programme, the grand total and the line count."""
    t = F.col("tipo_transferencia")
    amounts = [
        F.coalesce(F.sum(F.when(t == k, F.col("valor_total"))), F.lit(0).cast("decimal(38,2)")).alias(col)
        for k, col in TRANSFER_COLUMNS.items()
    ]
    assert list(TRANSFER_COLUMNS) == TRANSFER_TYPES
    return transfers.groupBy(*KEYS).agg(
        smallest_text(F.col("sigla_uf")).alias("sigla_uf"),
        *amounts,
        F.sum("valor_total").alias("total_transferencias_federais"),
        F.sum("num_contas").alias("total_contas_agregadas"),
    )


def fct_transferencias_federais(transfers: DataFrame, population: DataFrame, municipalities: DataFrame,
                                calendar: DataFrame) -> DataFrame:
    """Yearly federal transfers by programme, with shares of the total and per-head values."""
    f = conform_keys(pivot_transfers(transfers), municipalities, calendar, population=population)
    total, pop = F.col("total_transferencias_federais"), F.col("populacao")
    return f.select(
        "sk_municipio",
        "sk_ano",
        *KEYS,
        "sigla_uf",
        *TRANSFER_COLUMNS.values(),
        "total_transferencias_federais",
        safe_percentage(F.col("fpm_value"), total).alias("fpm_share_pct"),
        safe_percentage(F.col("fundeb_value"), total).alias("fundeb_share_pct"),
        safe_percentage(F.col("sus_transfers"), total).alias("sus_share_pct"),
        per_capita(total, pop).alias("transferencias_per_capita"),
        per_capita(F.col("fpm_value"), pop).alias("fpm_per_capita"),
        per_capita(F.col("fundeb_value"), pop).alias("fundeb_per_capita"),
        per_capita(F.col("sus_transfers"), pop).alias("sus_per_capita"),
        "populacao",
        F.col("total_contas_agregadas").cast("bigint"),
        loaded_at(),
    )


# ---------------------------------------------------------------- dependency


def dependency_base(finance: DataFrame, transfers: DataFrame) -> DataFrame:
    """Finance rows with positive net revenue N, with T (total transfers, 0 without a row) and the raw ratios.

    ``_ratio`` is the unrounded T / N * 100 and ``_own_pc`` the unrounded
    own revenue per head (N - T) / P, null unless P > 0.
    """
    fin = finance.where(F.col("receita_liquida") > 0).drop("_loaded_at", "sk_ano")
    tr = transfers.select(*KEYS, "total_transferencias_federais", "fpm_value", "fundeb_value", "sus_transfers",
                          "itr_value", "transferencias_per_capita")
    b = fin.join(tr, KEYS, "left")
    zero = F.lit(0).cast("decimal(38,2)")
    for c in ["total_transferencias_federais", "fpm_value", "fundeb_value", "sus_transfers", "itr_value"]:
        b = b.withColumn(c, F.coalesce(F.col(c), zero))
    n = F.col("receita_liquida").cast("double")
    t = F.col("total_transferencias_federais").cast("double")
    p = F.col("populacao").cast("double")
    return (
        b.withColumn("receita_propria", F.col("receita_liquida") - F.col("total_transferencias_federais"))
        .withColumn("_ratio", t / n * F.lit(100.0))
        .withColumn("_own_pc", F.when(p > 0, (n - t) / p))
    )


MEDIAN_COLUMNS = ["median_receita_propria_pc_nacional", "median_transfer_pc_nacional",
                  "median_dependency_ratio_nacional"]


def national_medians(base: DataFrame) -> DataFrame:
    """Per year, exact interpolated medians of own revenue per head, transfers per head and dependency.

    Only rows with a revenue per head count.
    """
    values = [F.col("_own_pc"), F.col("transferencias_per_capita"), F.col("_ratio")]
    return exact_medians(base.where(F.col("receita_total_per_capita").isNotNull()), dict(zip(MEDIAN_COLUMNS, values)))


def with_national_medians(base: DataFrame) -> DataFrame:
    """``base`` with its year's benchmark medians on every row; they have one row per calendar year."""
    return base.join(F.broadcast(national_medians(base)), "ano", "left")


def dependency_scores(d: DataFrame) -> DataFrame:
    """Ratios, benchmark indices and bands per base row with its medians (before the 100% filter)."""
    effort = F.when(F.col("median_receita_propria_pc_nacional") > 0,
                    F.col("_own_pc") / F.col("median_receita_propria_pc_nacional"))
    n = F.col("receita_liquida")
    return (
        d.withColumn("_effort", effort)
        .withColumn("receita_propria_per_capita", per_capita(F.col("receita_propria"), F.col("populacao")))
        .withColumn("dependency_ratio", round_half(F.col("_ratio"), 2))
        .withColumn("own_revenue_ratio", safe_percentage(F.col("receita_propria"), n))
        .withColumn("revenue_effort_index", round_half(F.col("_effort"), 3))
        .withColumn("relative_dependency_index",
                    relative_index(F.col("_ratio"), F.col("median_dependency_ratio_nacional")))
        .withColumn("categoria_dependencia", classify_dependency(F.col("_ratio"), "mart"))
        .withColumn("categoria_esforco_arrecadatorio", classify_effort(F.col("_effort")))
    )


def dependency_ranks(scored: DataFrame) -> DataFrame:
    """Previous ratio and change per municipality; national, state and effort ranks per year."""
    r = scoped_ranks(scored, F.col("_ratio"), [Rank("ranking_dependency_nacional"),
                                               Rank("ranking_dependency_uf", ("sigla_uf",))])
    r = scoped_ranks(r, F.col("_effort"), [Rank("ranking_esforco_nacional", descending=True)], counted=scored)
    return year_over_year(r, "dependency_ratio", "dependency_ratio_ano_anterior", "delta_dependency_ratio")


MART_DEPENDENCIA_COLUMNS = [
    "sk_municipio", "id_municipio", "ano", "nome_municipio", "sigla_uf", "regiao", "porte_municipio",
    "idhm_2010", "faixa_idhm", "receita_bruta", "receita_liquida", "despesa_paga", "saldo_fiscal", "populacao",
    "total_transferencias_federais", "fpm_value", "fundeb_value", "sus_transfers", "itr_value",
    "receita_propria", "receita_total_per_capita", "despesa_total_per_capita", "saldo_fiscal_per_capita",
    "transferencias_per_capita", "receita_propria_per_capita", "dependency_ratio", "own_revenue_ratio",
    "revenue_effort_index", "relative_dependency_index", "median_receita_propria_pc_nacional",
    "median_transfer_pc_nacional", "median_dependency_ratio_nacional", "categoria_dependencia",
    "categoria_esforco_arrecadatorio", "dependency_ratio_ano_anterior", "delta_dependency_ratio",
    "ranking_dependency_nacional", "ranking_dependency_uf", "ranking_esforco_nacional",
]


def _with_context(df: DataFrame, municipalities: DataFrame, cols) -> DataFrame:
    ctx = municipalities.select(F.col("id_municipio_ibge").alias("id_municipio"), *cols)
    return df.join(ctx, "id_municipio", "inner")


def _with_new(panel: DataFrame, derived: DataFrame) -> DataFrame:
    """``panel`` with the columns that only ``derived`` has; both have one row per municipality and year."""
    return panel.join(derived.select(*KEYS, *(c for c in derived.columns if c not in panel.columns)), KEYS)


def _as_it_is(df: DataFrame) -> DataFrame:
    return df


def mart_dependencia_fiscal(finance: DataFrame, transfers: DataFrame, municipalities: DataFrame,
                            shared: Callable[[DataFrame], DataFrame] = _as_it_is) -> DataFrame:
    """Fiscal dependency mart: transfer dependency, revenue effort, benchmarks, bands, change and ranks.

    Rows above 100% dependency take part in the medians, lags and ranks and
    are dropped last. ``shared`` may store the yearly panel, which medians and
    ranks read several times. Ranks move only the columns they compare; their
    results join the panel by municipality and year, which a row of it is for.
    """
    base = _with_context(dependency_base(finance, transfers), municipalities,
                         ["nome_municipio", "sigla_uf", "regiao", "porte_municipio", "idhm_2010", "faixa_idhm"])
    panel = shared(base)
    scored = dependency_scores(panel.join(F.broadcast(shared(national_medians(panel))), "ano", "left"))
    ranked = dependency_ranks(shared(scored.select(*KEYS, "sigla_uf", "_ratio", "_effort", "dependency_ratio")))
    return _with_new(scored, ranked).where(F.col("dependency_ratio") <= 100).select(*MART_DEPENDENCIA_COLUMNS, loaded_at())


# ---------------------------------------------------------------- efficiency


def social_outcome(idhm, ivs, gini):
    """0.4 IDHM + 0.3 (1 - IVS) + 0.3 (1 - Gini) in exact decimals, a missing IVS or Gini taken as 0.5."""
    half, one = dec("0.5"), dec("1.0")
    raw = (dec("0.4") * idhm + dec("0.3") * (one - F.coalesce(ivs, half))
           + dec("0.3") * (one - F.coalesce(gini, half)))
    return F.round(raw, 4)


def efficiency_base(finance: DataFrame, social: DataFrame, municipalities: DataFrame,
                    year: int = BASELINE_CENSUS) -> DataFrame:
    """Finance rows with positive paid spending and a per-head value, with the census-year indicators."""
    fin = finance.where((F.col("despesa_paga") > 0) & F.col("despesa_total_per_capita").isNotNull())
    fin = fin.select("sk_municipio", *KEYS, "despesa_paga", "despesa_total_per_capita", "receita_liquida",
                     "saldo_fiscal", "saldo_fiscal_per_capita", "populacao")
    soc = social.where((F.col("ano") == year) & F.col("idhm").isNotNull()).select(
        "id_municipio", "idhm", "idhm_educacao", "idhm_longevidade", "idhm_renda", "ivs", "indice_gini"
    )
    b = _with_context(fin, municipalities, ["nome_municipio", "sigla_uf", "regiao", "porte_municipio"])
    return b.join(soc, "id_municipio", "inner")


# What scores and ranks are worked out from.
SCORED_COLUMNS = ["sigla_uf", "regiao", "porte_municipio", "idhm", "ivs", "indice_gini", "despesa_total_per_capita",
                  "saldo_fiscal_per_capita"]


def efficiency_scores(base: DataFrame) -> DataFrame:
    """Outcome and spending percentiles, fiscal modifier, unclamped score ``_score``, index and category."""
    outcome = social_outcome(F.col("idhm"), F.col("ivs"), F.col("indice_gini"))
    s = scoped_ranks(base.withColumn("_outcome", outcome), F.col("_outcome"), [Rank("_r_out", percent="_p_out")])
    s = scoped_ranks(s, F.col("despesa_total_per_capita"), [Rank("_r_spend", percent="_p_spend")], counted=base)
    s = s.withColumns({
        "social_outcome_score": (F.col("_outcome") * 100).cast("decimal(10,2)"),
        "outcome_percentile": round_half(F.col("_p_out") * F.lit(100.0), 2),
        "spend_score": round_half(F.col("_p_spend") * F.lit(100.0), 2),
        "fiscal_modifier": fiscal_modifier(F.col("saldo_fiscal_per_capita")),
    }).drop("_r_out", "_p_out", "_r_spend", "_p_spend")
    s = s.withColumn(
        "efficiency_index_raw", round_half(F.col("outcome_percentile") - F.col("spend_score") + F.lit(50.0), 2)
    ).withColumn("_score", F.col("efficiency_index_raw") + F.col("fiscal_modifier"))
    return s.withColumns({
        "efficiency_index": round_half(F.least(F.greatest(F.col("_score"), F.lit(0.0)), F.lit(100.0)), 2),
        "categoria_eficiencia": classify_efficiency(F.col("_score")),
    })


def efficiency_ranks(scored: DataFrame) -> DataFrame:
    """Four rank scopes, yearly percentile and change of the unclamped score."""
    r = scoped_ranks(scored, F.col("_score"), [
        Rank("ranking_eficiencia_nacional", descending=True),
        Rank("ranking_eficiencia_uf", ("sigla_uf",), descending=True),
        Rank("ranking_eficiencia_regiao", ("regiao",), descending=True),
        Rank("ranking_eficiencia_porte", ("porte_municipio",), descending=True),
        Rank("_r_asc", percent="percentile_eficiencia"),
    ])
    return year_over_year(r.drop("_r_asc"), "_score", "efficiency_index_ano_anterior", "delta_efficiency_index")


MART_EFICIENCIA_COLUMNS = [
    "sk_municipio", "id_municipio", "ano", "nome_municipio", "sigla_uf", "regiao", "porte_municipio", "populacao",
    "despesa_paga", "despesa_total_per_capita", "receita_liquida", "saldo_fiscal", "saldo_fiscal_per_capita",
    "idhm", "idhm_educacao", "idhm_longevidade", "idhm_renda", "ivs", "indice_gini", "outcome_percentile",
    "spend_score", "social_outcome_score", "efficiency_index_raw", "fiscal_modifier", "efficiency_index",
    "categoria_eficiencia", "ranking_eficiencia_nacional", "ranking_eficiencia_uf", "ranking_eficiencia_regiao",
    "ranking_eficiencia_porte", "percentile_eficiencia", "efficiency_index_ano_anterior", "delta_efficiency_index",
]


def mart_eficiencia_municipal(finance: DataFrame, social: DataFrame, municipalities: DataFrame,
                              shared: Callable[[DataFrame], DataFrame] = _as_it_is) -> DataFrame:
    """Spending efficiency mart: social outcome against spending per head, with ranks and yearly change."""
    panel = shared(efficiency_base(finance, social, municipalities))
    ranked = efficiency_ranks(shared(efficiency_scores(panel.select(*KEYS, *SCORED_COLUMNS))))
    return _with_new(panel, ranked).select(*MART_EFICIENCIA_COLUMNS, loaded_at())
