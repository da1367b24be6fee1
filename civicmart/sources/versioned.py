"""A stored table kept as numbered, immutable versions.

Each update writes a complete new version folder (``v=00000001``, ...) and
readers take the highest version whose commit marker exists.  A stopped
writer leaves an incomplete folder that readers skip and the next write
with the same number replaces, so updates are atomic and a retried update
with the same number is idempotent.  Older versions are left in place for
time travel; removing them is a storage policy outside this class.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from civicmart.sources.storage import write_table

_VERSION = re.compile(r"^v=(\d{8})$")


class VersionedTable:
    """Numbered versions of one table under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path, jvm

    def versions(self) -> list[int]:
        """Committed version numbers, ascending."""
        fs, path, jvm = self._fs()
        if not fs.exists(path):
            return []
        out = []
        for st in fs.listStatus(path):
            m = _VERSION.match(st.getPath().getName())
            if m and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(int(m.group(1)))
        return sorted(out)

    def path(self, version: int) -> str:
        return f"{self.root}/v={version:08d}"

    def latest_version(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def read(self, version: int | None = None) -> DataFrame | None:
        """The given or latest committed version, or None when there is none."""
        v = self.latest_version() if version is None else version
        return None if v is None else self.spark.read.parquet(self.path(v))

    def write(self, df: DataFrame, version: int | None = None, sort_within: list[str] | None = None) -> int:
        """Write ``df`` as ``version`` (default: the next number) and return the number."""
        if version is None:
            latest = self.latest_version()
            version = 1 if latest is None else latest + 1
        write_table(df, self.path(version), sort_within=sort_within)
        return version
