"""Exact ranks and medians of a period without its rows in one task.

Values fall into narrow ranges, each half a percent wide, so a period has as many ranges as its values spread
over. Counting the rows of each range is a small aggregate. Its running totals say how many rows lie below a range, in
the whole period and in each scope, and in which range the middle lies. Only rows of the same range are then compared
with one another. A range that holds a single value needs no comparison, so its rows can go to any number of tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STEPS = 200
#: The range of missing values, behind all others.
MISSING = 1 << 40
#: Tasks that share the rows of a value held by many.
SALTS = 64


def value_range(value: Column) -> Column:
    """The number of a value's range: never less for a larger value."""
    step = F.floor(F.signum(value) * F.log1p(F.abs(value)) * STEPS)
    return F.coalesce(step, F.lit(MISSING)).cast("long")


@dataclass(frozen=True)
class Rank:
    """A rank with gaps within each period and ``scope``, missing values last; ``percent`` names its percent rank."""

    name: str
    scope: tuple[str, ...] = ()
    descending: bool = False
    percent: str | None = None


def scoped_ranks(df: DataFrame, value: Column, ranks: Sequence[Rank], period: str = "ano",
                 entity: str = "id_municipio", counted: DataFrame | None = None) -> DataFrame:
    """``df`` with all ``ranks`` of one value, from one count of its ranges and one exchange of the rows.

    ``entity`` only spreads rows of equal value over tasks. The ranges are counted in ``counted``, which must have the
    same rows as ``df`` (by default ``df`` itself); a stored table is best.
    """
    def ranged(frame: DataFrame) -> DataFrame:
        return frame.withColumn("_v", value.cast("double")).withColumn("_range", value_range(F.col("_v")))

    rows = ranged(df)
    scopes = sorted({c for r in ranks for c in r.scope})
    cells = ranged(df if counted is None else counted).groupBy(period, "_range", *scopes).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_v").alias("_low"), F.max("_v").alias("_high"))
    whole = Window.partitionBy(period, "_range")
    found = [F.min("_low").over(whole).eqNullSafe(F.max("_high").over(whole)).alias("_single")]
    for i, r in enumerate(ranks):
        order = F.when(F.col("_range") == MISSING, MISSING).otherwise(-F.col("_range")) if r.descending else F.col("_range")
        below = Window.partitionBy(period, *r.scope).orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
        found.append(F.coalesce(F.sum("_n").over(below), F.lit(0)).alias(f"_below{i}"))
        if r.percent:
            found.append(F.sum("_n").over(Window.partitionBy(period, *r.scope)).alias(f"_all{i}"))
    keys = [period, "_range", *scopes]
    cells = cells.select(*(F.col(c).alias(f"_k{i}") for i, c in enumerate(keys)), *found)
    if not scopes:  # a few thousand ranges for each year, however many rows
        cells = F.broadcast(cells)
    same = reduce(Column.__and__, (rows[c].eqNullSafe(cells[f"_k{i}"]) for i, c in enumerate(keys)))
    out = rows.join(cells, same).withColumn(
        "_salt", F.when(F.col("_single"), F.pmod(F.hash(entity), F.lit(SALTS))).otherwise(0))
    # Ranks of the whole period come first: their exchange then serves the narrower scopes too.
    for i, r in sorted(enumerate(ranks), key=lambda x: len(x[1].scope)):
        order = F.col("_v").desc() if r.descending else F.col("_v").asc()
        inside = F.rank().over(Window.partitionBy(period, "_range", "_salt", *r.scope).orderBy(order))
        out = out.withColumn(r.name, (F.col(f"_below{i}") + inside).cast("int"))
        if r.percent:
            others = F.col(f"_all{i}") - 1
            out = out.withColumn(r.percent, F.when(others > 0, (F.col(r.name) - 1) / others).otherwise(0.0))
    return out.select(*df.columns, *(c for r in ranks for c in (r.name, r.percent) if c))


def exact_medians(df: DataFrame, values: Mapping[str, Column], period: str = "ano") -> DataFrame:
    """One row per period with the exact median of each value: the mean of the two middle ones if their count is even.

    Missing values do not count; a median without values is null. ``df`` is read twice.
    """
    each = F.array(*(F.struct(F.lit(i).alias("_m"), x.cast("double").alias("_v")) for i, x in enumerate(values.values())))
    rows = df.select(period, F.inline(each)).withColumn("_range", value_range(F.col("_v")))
    cells = rows.groupBy(period, "_m", "_range").agg(F.count("_v").alias("_n"))
    set_of = Window.partitionBy(period, "_m")
    below = set_of.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    placed = cells.select(period, "_m", "_range", "_n", F.coalesce(F.sum("_n").over(below), F.lit(0)).alias("_below"),
                          F.sum("_n").over(set_of).alias("_all"))
    placed = placed.withColumns({"_first": F.expr("(_all + 1) div 2"), "_second": F.expr("_all div 2 + 1")})
    # At most two ranges of each set hold its middle; a set without values keeps a row for its period.
    middle = placed.where("_all = 0 or (_below < _second and _below + _n >= _first)").drop("_n", "_all")
    held = rows.join(F.broadcast(middle), [period, "_m", "_range"]).groupBy(period, "_m", "_v", "_first", "_second").agg(
        F.count("_v").alias("_n"), F.min("_below").alias("_below"))
    up_to = set_of.orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    held = held.withColumn("_up_to", F.min("_below").over(set_of) + F.sum("_n").over(up_to))
    sides = held.groupBy(period, "_m").agg(*(
        F.min(F.when(F.col("_up_to") >= F.col(x), F.col("_v"))).alias(x) for x in ("_first", "_second")))
    median = (F.col("_first") + F.col("_second")) / 2
    return sides.groupBy(period).agg(
        *(F.max(F.when(F.col("_m") == i, median)).alias(name) for i, name in enumerate(values)))
