"""Band and label functions: each maps a Column to a label Column.

Thresholds are tested in order, first match wins.  By default a null input
gives a null label; the warehouse models pass ``null_label`` where the model
sends nulls to the last band.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Development index bands (lower bound inclusive, highest first).
IDHM_BANDS = [(0.8, "Muito Alto"), (0.7, "Alto"), (0.6, "Médio"), (0.5, "Baixo")]
IDHM_LAST = "Muito Baixo"

# Social vulnerability bands (upper bound inclusive, lowest first).
IVS_BANDS = [(0.2, "Muito Baixa"), (0.3, "Baixa"), (0.4, "Média"), (0.5, "Alta")]
IVS_LAST = "Muito Alta"

# Population size classes (upper bound exclusive, smallest first).
PORTE_BANDS = [
    (5000, "Micro (< 5k)"),
    (20000, "Pequeno (5k-20k)"),
    (100000, "Médio (20k-100k)"),
    (500000, "Grande (100k-500k)"),
]
PORTE_LAST = "Metrópole (500k+)"

# School quality (IDEB) bands, lower bound inclusive.
IDEB_BANDS = [(6, "Desenvolvido"), (5, "Medio-Alto"), (4, "Medio"), (3, "Medio-Baixo")]
IDEB_LAST = "Baixo"

# Transfer dependency bands, lower bound inclusive: the short labels and the labels of the dependency mart.
DEPENDENCY_BANDS = [
    (80, "Extremamente Dependente"),
    (60, "Muito Dependente"),
    (40, "Dependente"),
    (20, "Parcialmente Dependente"),
]
DEPENDENCY_LAST = "Autonomo"
DEPENDENCY_MART_BANDS = [
    (80, "Extremamente Dependente (80%+)"),
    (60, "Altamente Dependente (60-80%)"),
    (40, "Moderadamente Dependente (40-60%)"),
    (20, "Baixa Dependencia (20-40%)"),
]
DEPENDENCY_MART_LAST = "Autonomo (<20%)"

# Revenue effort bands (own revenue per head over the national median), lower bound inclusive.
EFFORT_BANDS = [
    (1.5, "Alto Esforco Arrecadatorio"),
    (1.0, "Esforco Acima da Media"),
    (0.5, "Esforco Abaixo da Media"),
]
EFFORT_LAST = "Baixo Esforco Arrecadatorio"

# Efficiency index bands, lower bound inclusive.
EFFICIENCY_BANDS = [(65, "Alta Eficiencia"), (50, "Eficiencia Moderada"), (35, "Baixa Eficiencia")]
EFFICIENCY_LAST = "Ineficiente"

# Development cluster labels by cluster id (0 is the most developed).
CLUSTER_LABELS = {
    0: "Polos de Desenvolvimento",
    1: "Desenvolvimento Avancado",
    2: "Em Desenvolvimento",
    3: "Vulneraveis",
    4: "Criticos",
}
CLUSTER_UNKNOWN = "Desconhecido"

# Cluster transition labels by the gap between a municipality's IDHM and its cluster mean.
TRANSITION_UP = "Potencial Promocao"
TRANSITION_DOWN = "Risco Rebaixamento"
TRANSITION_STABLE = "Estavel"

# Dependency-efficiency quadrants, split at 50 on both axes (50 counts as high).
QUADRANT_LABELS = {
    (True, True): "Dependente Eficiente",
    (True, False): "Dependente Ineficiente",
    (False, True): "Autonomo Eficiente",
    (False, False): "Autonomo Ineficiente",
}


def _chain(conds: Sequence[tuple[Column, str]], last: str | None, x: Column, null_label: str | None) -> Column:
    expr = None
    for cond, label in conds:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if null_label is None:
        expr = expr.when(x.isNotNull(), F.lit(last))
    else:
        expr = expr.otherwise(F.lit(last))
    return expr


def _at_least(x: Column, bands, last, null_label):
    return _chain([(x >= F.lit(t), lab) for t, lab in bands], last, x, null_label)


def _at_most(x: Column, bands, last, null_label):
    return _chain([(x <= F.lit(t), lab) for t, lab in bands], last, x, null_label)


def _below(x: Column, bands, last, null_label):
    return _chain([(x < F.lit(t), lab) for t, lab in bands], last, x, null_label)


def classify_idhm(x: Column, null_label: str | None = None) -> Column:
    """Development band of an IDHM value (0-1)."""
    return _at_least(x, IDHM_BANDS, IDHM_LAST, null_label)


def classify_ivs(x: Column, null_label: str | None = None) -> Column:
    """Vulnerability band of an IVS value (0-1), upper bounds inclusive."""
    return _at_most(x, IVS_BANDS, IVS_LAST, null_label)


def classify_porte_municipio(population: Column, null_label: str | None = None) -> Column:
    """Size class of a municipality by population."""
    return _below(population, PORTE_BANDS, PORTE_LAST, null_label)


def classify_ideb(x: Column, null_label: str | None = None) -> Column:
    """School quality band of an IDEB score (0-10)."""
    return _at_least(x, IDEB_BANDS, IDEB_LAST, null_label)


def classify_dependency(x: Column, labels: str = "mart", null_label: str | None = None) -> Column:
    """Dependency band of a transfer share in percent; ``labels`` is ``"mart"`` or ``"short"``."""
    if labels == "mart":
        return _at_least(x, DEPENDENCY_MART_BANDS, DEPENDENCY_MART_LAST, null_label)
    return _at_least(x, DEPENDENCY_BANDS, DEPENDENCY_LAST, null_label)


def classify_effort(x: Column) -> Column:
    """Revenue effort band; a null index stays null."""
    return _at_least(x, EFFORT_BANDS, EFFORT_LAST, None)


def classify_efficiency(x: Column) -> Column:
    """Efficiency band of an (unclamped) efficiency score."""
    return _at_least(x, EFFICIENCY_BANDS, EFFICIENCY_LAST, None)


def classify_competition(candidates: Column) -> Column:
    """Competition level by number of candidates: 1, 2, up to 4, more."""
    return (
        F.when(candidates == 1, F.lit("Sem Competicao"))
        .when(candidates == 2, F.lit("Bipolar"))
        .when(candidates <= 4, F.lit("Moderada"))
        .when(candidates.isNotNull(), F.lit("Alta"))
    )


def fiscal_modifier(balance_per_capita: Column) -> Column:
    """Efficiency bonus or penalty from the fiscal balance per head; null gives -5."""
    b = balance_per_capita
    return (
        F.when(b > 300, F.lit(5))
        .when(b > 100, F.lit(3))
        .when(b > 0, F.lit(1))
        .when(b > -100, F.lit(-1))
        .when(b > -300, F.lit(-3))
        .otherwise(F.lit(-5))
    )


def cluster_label(cluster_id: Column) -> Column:
    """Name of a development cluster id."""
    expr = None
    for k, lab in CLUSTER_LABELS.items():
        expr = F.when(cluster_id == k, F.lit(lab)) if expr is None else expr.when(cluster_id == k, F.lit(lab))
    return expr.otherwise(F.lit(CLUSTER_UNKNOWN))


def transition_status(gap: Column, margin: float = 0.02) -> Column:
    """Promotion, demotion or stable status from the IDHM gap to the cluster mean."""
    return (
        F.when(gap > margin, F.lit(TRANSITION_UP))
        .when(gap < -margin, F.lit(TRANSITION_DOWN))
        .otherwise(F.lit(TRANSITION_STABLE))
    )


def interpret_correlation(r: Column) -> Column:
    """Strength and direction of a Pearson coefficient; r = 0 reads as negative."""
    a = F.abs(r)
    strength = (
        F.when(a >= 0.7, F.lit("Forte"))
        .when(a >= 0.4, F.lit("Moderada"))
        .when(a >= 0.2, F.lit("Fraca"))
        .otherwise(F.lit("Muito fraca"))
    )
    direction = F.when(r > 0, F.lit("positiva")).otherwise(F.lit("negativa"))
    return F.when(r.isNotNull(), F.concat_ws(" ", strength, direction))


def fiscal_quadrant(dependency: Column, efficiency: Column) -> Column:
    """Dependency-efficiency quadrant, splitting both axes at 50 (50 counts as high)."""
    hi_d = dependency >= 50
    hi_e = efficiency >= 50
    return (
        F.when(hi_d & hi_e, F.lit(QUADRANT_LABELS[(True, True)]))
        .when(hi_d, F.lit(QUADRANT_LABELS[(True, False)]))
        .when(hi_e, F.lit(QUADRANT_LABELS[(False, True)]))
        .otherwise(F.lit(QUADRANT_LABELS[(False, False)]))
    )


def mandate_period(election_year: Column) -> Column:
    """Term label of an election year: 2020 gives ``2021-2024``."""
    return F.concat_ws("-", (election_year + 1).cast("string"), (election_year + 4).cast("string"))
