"""Distribution and association statistics as distributed aggregates.

Every statistic here is one or two aggregation passes; global scalars (such
as a histogram's range) travel as scalar subqueries, so nothing is collected
to the driver and the caller decides when to run the plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicmart.functions.numeric import round_half

def pearson(x: Column, y: Column) -> Column:
    """Pearson r over complete pairs; 0.0 with fewer than 2 pairs or no variance on either side."""
    sxx, syy, sxy = F.regr_sxx(y, x), F.regr_syy(y, x), F.regr_sxy(y, x)
    r = F.when((F.regr_count(y, x) >= 2) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))
    return F.coalesce(r, F.lit(0.0))


def correlations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """One row per (x, y) pair: complete-pair count and Pearson r, computed in a single pass."""
    aggs = []
    for i, (x, y) in enumerate(pairs):
        xc, yc = F.col(x).cast("double"), F.col(y).cast("double")
        aggs += [F.regr_count(yc, xc).alias(f"n{i}"), pearson(xc, yc).alias(f"r{i}")]
    wide = df.agg(*aggs)
    rows = [
        F.struct(F.lit(x).alias("x_indicator"), F.lit(y).alias("y_indicator"), F.col(f"n{i}").alias("n_pares"),
                 F.col(f"r{i}").alias("r"))
        for i, (x, y) in enumerate(pairs)
    ]
    return wide.select(F.inline(F.array(*rows)))


def calculate_correlation(df: DataFrame, x: str, y: str) -> DataFrame:
    """Pearson r of two columns over complete pairs (0.0 when undefined)."""
    return correlations(df, [(x, y)])


def ols_trend(df: DataFrame, x: str, y: str, by: str | None = None, total_label: str = "Brasil") -> DataFrame:
    """Least-squares line y = intercept + slope * x over complete pairs, overall and per ``by`` group.

    One ``rollup`` aggregation yields both the grand total and the groups.
    Slope, intercept and R² are null with fewer than 2 rows or a constant x;
    R² is 1 when y is constant and x is not.
    """
    xc, yc = F.col(x).cast("double"), F.col(y).cast("double")
    d = df.where(xc.isNotNull() & yc.isNotNull()).select(xc.alias("_x"), yc.alias("_y"),
                                                           *([F.col(by)] if by else []))
    stats = [
        F.count(F.lit(1)).alias("n"),
        F.regr_slope("_y", "_x").alias("slope"),
        F.regr_intercept("_y", "_x").alias("intercept"),
        F.regr_r2("_y", "_x").alias("r2"),
    ]
    if by is None:
        return d.agg(*stats).select(F.lit(total_label).alias("grupo"), "*")
    g = d.rollup(by).agg(F.grouping(by).alias("_total"), *stats)
    grupo = F.when(F.col("_total") == 1, F.lit(total_label)).otherwise(F.col(by))
    return g.select(grupo.alias("grupo"), "n", "slope", "intercept", "r2")


def histogram(spark: SparkSession, df: DataFrame, col: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram of the non-null values from min to max, the last bin closed; empty bins included.

    When all values are equal there is one bin holding them all.
    """
    v = df.select(F.col(col).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    rng = v.agg(F.min("_v").alias("lo"), F.max("_v").alias("hi"))
    lo = rng.select("lo").scalar()
    hi = rng.select("hi").scalar()
    nbins = F.when(hi > lo, F.lit(bins)).otherwise(F.lit(1))
    width = (hi - lo) / F.lit(float(bins))
    b = F.when(hi > lo, F.least(F.floor((F.col("_v") - lo) / width).cast("int") + 1, F.lit(bins))).otherwise(1)
    counts = v.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("frequencia"))
    spine = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).where(F.col("bin") <= nbins)
    spine = spine.where(lo.isNotNull())
    out = spine.join(counts, "bin", "left")
    lower = F.when(hi > lo, lo + (F.col("bin") - 1) * width).otherwise(lo)
    upper = F.when(hi > lo, F.when(F.col("bin") == bins, hi).otherwise(lo + F.col("bin") * width)).otherwise(hi)
    return out.select(
        "bin",
        lower.alias("limite_inferior"),
        upper.alias("limite_superior"),
        F.coalesce("frequencia", F.lit(0)).cast("bigint").alias("frequencia"),
    )


def box_summary(df: DataFrame, col: str, by: str) -> DataFrame:
    """Interpolated quartiles, 1.5 IQR whiskers and outlier count per group."""
    v = df.select(F.col(by), F.col(col).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    q = v.groupBy(by).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile("_v", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"),
    ).select(by, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("mediana"), F.col("_q")[2].alias("q3"))
    q = q.withColumn("_lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).withColumn(
        "_hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")))
    j = v.join(F.broadcast(q.select(by, "_lo", "_hi")), by, "inner")
    inside = (F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi"))
    w = j.groupBy(by).agg(
        F.min(F.when(F.col("_v") >= F.col("_lo"), F.col("_v"))).alias("bigode_inferior"),
        F.max(F.when(F.col("_v") <= F.col("_hi"), F.col("_v"))).alias("bigode_superior"),
        F.count_if(~inside).alias("outliers"),
    )
    return q.join(w, by, "left").select(by, "n", "q1", "mediana", "q3", "bigode_inferior", "bigode_superior",
                                        F.col("outliers").cast("bigint"))


def describe_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Mean, exact median, sample deviation, min, max and non-null count per column, one row per column."""
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [
            F.avg(x).alias(f"mean{i}"), F.percentile(x, 0.5).alias(f"med{i}"), F.stddev_samp(x).alias(f"sd{i}"),
            F.min(x).alias(f"min{i}"), F.max(x).alias(f"max{i}"), F.count(x).alias(f"n{i}"),
        ]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("indicador"), F.col(f"mean{i}").alias("media"), F.col(f"med{i}").alias("mediana"),
            F.col(f"sd{i}").alias("desvio_padrao"), F.col(f"min{i}").alias("minimo"),
            F.col(f"max{i}").alias("maximo"), F.col(f"n{i}").alias("contagem"),
        )
        for i, c in enumerate(cols)
    ]
    return wide.select(F.inline(F.array(*rows)))


def category_shares(df: DataFrame, by: str, weight: str | None = None) -> DataFrame:
    """Rows (and optionally a summed weight) per category, with the percent of all rows."""
    total = df.agg(F.count(F.lit(1))).scalar()
    aggs = [F.count(F.lit(1)).alias("num_municipios")]
    if weight:
        aggs.append(F.sum(weight).cast("bigint").alias(f"{weight}_total"))
    g = df.groupBy(by).agg(*aggs)
    return g.withColumn("percentual", F.col("num_municipios") / total * F.lit(100.0))


def crosstab_percent(counts: DataFrame, row: str, col: str, values: Sequence[str], count_col: str = "n",
                     places: int = 1) -> DataFrame:
    """Zero-filled row x column counts with each row's distribution in percent, long form."""
    rows = counts.select(row).distinct()
    # The column values are a short fixed list, so each row key is expanded with explode rather than a join.
    grid = rows.select(row, F.explode(F.array(*[F.lit(v) for v in values])).alias(col))
    j = grid.join(counts, [row, col], "left").withColumn(count_col, F.coalesce(F.col(count_col), F.lit(0)))
    tot = F.sum(count_col).over(Window.partitionBy(row))
    return j.withColumn("percentual", F.when(tot > 0, round_half(F.col(count_col) / tot * F.lit(100.0), places)))


def first_last_change(history: DataFrame, entity: str, period: str, col: str) -> DataFrame:
    """Per entity with at least two rows: first and last period values (null as 0), change and percent change."""
    g = history.groupBy(entity).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(period).alias("primeiro_ano"),
        F.max(period).alias("ultimo_ano"),
        F.min_by(F.coalesce(F.col(col).cast("double"), F.lit(0.0)), period).alias("idhm_inicial"),
        F.max_by(F.coalesce(F.col(col).cast("double"), F.lit(0.0)), period).alias("idhm_final"),
    ).where(F.col("_n") >= 2)
    d = F.col("idhm_final") - F.col("idhm_inicial")
    return g.select(
        entity, "primeiro_ano", "ultimo_ano", "idhm_inicial", "idhm_final", d.alias("variacao"),
        F.when(F.col("idhm_inicial") == 0, F.lit(0.0)).otherwise(d / F.col("idhm_inicial") * 100).alias(
            "variacao_percentual"),
    )
