"""Reusable operators over entity-by-year panels.

A panel is a DataFrame keyed by a municipality code and an integer year.
These operators attach dimensions and snapshots and compute per-entity
changes, without collecting anything to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ALL = "All"


def filter_scope(df: DataFrame, year=None, region: str = ALL, uf: str = ALL, *, year_col="ano",
                 region_col="regiao", uf_col="sigla_uf") -> DataFrame:
    """Optional equality filters on year, region and state; ``"All"`` (or None) turns one off."""
    if year is not None:
        df = df.where(F.col(year_col) == F.lit(year))
    if region not in (None, ALL):
        df = df.where(F.col(region_col) == F.lit(region))
    if uf not in (None, ALL):
        df = df.where(F.col(uf_col) == F.lit(uf))
    return df


def latest_snapshot(df: DataFrame, period: str = "ano") -> DataFrame:
    """Rows of the table-wide latest period (an entity absent that period has no row).

    The maximum is a one-row aggregate joined back as a semi join, so the
    table is scanned twice but never collected.
    """
    latest = df.agg(F.max(period).alias(period))
    return df.join(F.broadcast(latest), period, "left_semi")


def conform_keys(fact: DataFrame, municipalities: DataFrame, calendar: DataFrame,
                 code_col: str = "id_municipio", year_col: str = "ano",
                 population: DataFrame | None = None) -> DataFrame:
    """Add ``sk_municipio`` and ``sk_ano``, dropping unknown municipalities and years outside the calendar.

    With ``population`` the fact also gets ``populacao``: that year's count,
    else the dimension's latest snapshot, taken in the same dimension join.
    The calendar is a bounded year spine and is broadcast; the municipality
    dimension grows with the data, so its join strategy is left to the
    optimizer's size estimate.
    """
    cols = [F.col("id_municipio_ibge").alias(code_col), "sk_municipio"]
    if population is not None:
        cols.append(F.col("populacao").alias("_pop_dim"))
    dim = municipalities.select(*cols)
    cal = F.broadcast(calendar.select(F.col("ano").alias(year_col), "sk_ano"))
    out = fact.join(dim, code_col, "inner").join(cal, year_col, "inner")
    if population is None:
        return out
    pop = population.select(F.col("id_municipio").alias(code_col), F.col("ano").alias(year_col),
                            F.col("populacao").alias("_pop_year"))
    out = out.join(pop, [code_col, year_col], "left")
    return out.withColumn("populacao", F.coalesce("_pop_year", "_pop_dim").cast("bigint")).drop("_pop_year",
                                                                                               "_pop_dim")


def year_over_year(df: DataFrame, col: str, prev_name: str, delta_name: str,
                   entity: str = "id_municipio", period: str = "ano") -> DataFrame:
    """Previous row's value of ``col`` per entity (whatever the gap in years) and the difference."""
    w = Window.partitionBy(entity).orderBy(period)
    prev = F.lag(col).over(w)
    return df.withColumn(prev_name, prev).withColumn(delta_name, F.col(col) - F.col(prev_name))
