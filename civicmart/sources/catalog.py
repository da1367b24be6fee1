"""Stored tables of a warehouse, yearly ones in a folder for each year, and the catalog of what is current.

Every write goes to new folders (``<table>/v=<version>[/ano=<year>]``). The catalog lists for each table and year the
version to read and is itself written last, so all tables of an update change over at once: until then, and after a
stopped run, readers see the earlier ones. An update may write some years of a table alone; the others stay where they
are. Reading one year opens that year's folder only.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmart.sources.storage import write_table
from civicmart.sources.versioned import VersionedTable

_ENTRIES = "table_name string, ano int, version int, row_count long"


class Catalog:
    """The current version of each stored table and year under ``root``; a table without years has year None."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._stored = VersionedTable(spark, f"{self.root}/catalog")
        self.version = self._stored.latest_version() or 0
        self.tables: dict[str, dict[int | None, tuple[int, int]]] = defaultdict(dict)
        # A row for each table and year: some hundred, however large the tables are.
        for r in self._stored.read(self.version).collect() if self.version else []:
            self.tables[r.table_name][r.ano] = (r.version, r.row_count)

    def write(self, name: str, df: DataFrame, by_year: bool = False, sort_within: list[str] | None = None,
              years: list[int] | None = None) -> None:
        """Write ``df`` for the next version; with ``years`` it replaces only those years of the table."""
        version = self.version + 1
        path = VersionedTable(self.spark, f"{self.root}/{name}").path(version)
        found = {}
        if by_year:
            # Tasks of even size with one year each, as far as years are large enough.
            write_table(df.hint("rebalance", "ano"), path, ["ano"], ["ano", *(sort_within or [])])
            rows = self.spark.read.schema(df.schema).parquet(path).groupBy("ano").count().collect()
            found = {r["ano"]: (version, r["count"]) for r in rows}
        if not found:  # a table without rows still has columns
            write_table(df, path, sort_within=sort_within)
            found = {None: (version, self.spark.read.parquet(path).count())}
        kept = {} if years is None else {y: x for y, x in self.tables[name].items() if y is not None and y not in years}
        self.tables[name] = kept | found if not kept or None not in found else kept

    def read(self, name: str) -> DataFrame:
        """The table as written last, committed or not."""
        base, held = f"{self.root}/{name}", self.tables[name]
        if None in held:
            return self.spark.read.parquet(f"{base}/v={held[None][0]:08d}")
        paths = [f"{base}/v={version:08d}/ano={year}" for year, (version, _) in held.items()]
        df = self.spark.read.option("basePath", base).parquet(*paths)
        columns = [c for c in df.columns if c not in ("v", "ano")]
        columns.insert(columns.index("id_municipio") + 1, "ano")
        return df.select(*columns)

    def latest_year(self, name: str) -> int | None:
        """The last year that a yearly table has rows for, from its folders' names."""
        return max((y for y in self.tables[name] if y is not None), default=None)

    def commit(self) -> None:
        """Make everything written since the last commit current."""
        rows = [(name, year, *x) for name, held in self.tables.items() for year, x in held.items()]
        self.version = self._stored.write(self.spark.createDataFrame(rows, _ENTRIES), self.version + 1)

    def row_counts(self) -> DataFrame:
        """``table_name, row_count`` of the current tables."""
        return self._stored.read(self.version).groupBy("table_name").agg(F.sum("row_count").alias("row_count"))
