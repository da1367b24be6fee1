"""Take in source files as they arrive: each file is copied once, and damaged ones are reported and tried again.

Under the output folder, each source has one zstd Parquet table with a folder for each source file, and the list of the
files taken in. That list names the folders to read and is written last, so a stopped run changes nothing, and a source
file that was rewritten replaces its earlier rows.
"""

from __future__ import annotations

import logging
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmart.sources.ingest import UNREADABLE, SourceSpec
from civicmart.sources.raw import check_columns
from civicmart.sources.storage import folders_side_by_side, write_table
from civicmart.sources.versioned import VersionedTable

_TAKEN = "file string, bytes long, modified long, load string, folder string, rows_stored long"
_STATE = ["file", "bytes", "modified"]
#: The column, of folders only, that tells the source files of one copy apart.
_SOURCE_FILE = "_source_file"


def _folder_name():
    return F.concat(F.lit("f"), F.md5("_metadata.file_path"))


class ArrivingSource:
    """A source whose folder gets new files over time, and the table that holds the files taken in."""

    def __init__(self, spark: SparkSession, spec: SourceSpec, source: str, out_root: str):
        if spec.reduce:
            raise ValueError(f"{spec.name} is aggregated before it is stored, so its files cannot be taken in one by one")
        self.spark, self.spec, self.source = spark, spec, source
        self.root = f"{out_root.rstrip('/')}/{spec.name}"
        self._taken = VersionedTable(spark, f"{self.root}/taken")

    def taken(self) -> DataFrame:
        """One row for each file taken in: its state then, the run (``load``), the stored folder and its rows."""
        held = self._taken.read()
        return self.spark.createDataFrame([], _TAKEN) if held is None else held

    def read(self) -> DataFrame | None:
        """The stored rows of all files taken in; None before there are any."""
        folders = [r.folder for r in self.taken().where("rows_stored > 0").select("folder").collect()]
        return self.spark.read.parquet(*folders) if folders else None

    def _arrived(self) -> DataFrame:
        # Only names, sizes and times are read, not the files' content.
        files = self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(self.source)
        return files.select(F.col("_metadata.file_path").alias("file"), F.col("length").alias("bytes"),
                            F.unix_micros("modificationTime").alias("modified"), "path", _folder_name().alias("name"))

    def _copy(self, paths: list[str], folder: str) -> DataFrame:
        """Copy some files in one job; the rows kept of each."""
        df = self.spark.read.format(self.spec.fmt).options(**self.spec.options).load(paths)
        check_columns(df, self.spec.table or self.spec.name)
        kept = df if self.spec.where is None else df.where(self.spec.where)
        kept = kept.select("*", _folder_name().alias(_SOURCE_FILE))
        with folders_side_by_side(self.spark):
            write_table(kept, folder, [_SOURCE_FILE])
        return self.spark.read.schema(kept.schema).parquet(folder).groupBy(_SOURCE_FILE).count()

    def take_in(self) -> DataFrame:
        """Copy what arrived since the last run. One row for each file there is: ``file, rows_stored, status``.

        ``status`` is ``stored`` (by this run), ``reused`` (taken in before and unchanged since) or ``failed``. New files
        are copied together; if one of them cannot be read, each half is tried by itself, down to the damaged file, so
        sound files are read about twice at most. A file none of whose rows are kept is taken in with 0 rows.
        """
        arrived, before, load = self._arrived(), self.taken(), uuid.uuid4().hex
        new = arrived.join(before, _STATE, "left_anti").orderBy("file").collect()
        groups, added = [new] if new else [], []
        while groups:
            group = groups.pop()
            folder = f"{self.root}/rows/{load}-{len(groups)}-{uuid.uuid4().hex[:8]}"
            try:
                rows = dict(self._copy([r.path for r in group], folder).collect())
            except (PySparkException, Py4JJavaError) as error:
                if UNREADABLE not in str(error):
                    raise
                if len(group) > 1:
                    groups += [group[: len(group) // 2], group[len(group) // 2 :]]
                else:
                    logging.getLogger(__name__).warning("file %s is damaged: %s", group[0].file, str(error)[:500])
                continue
            added += [(r.file, r.bytes, r.modified, load, f"{folder}/{_SOURCE_FILE}={r.name}", rows.get(r.name, 0))
                      for r in group]
        if added:
            fresh = self.spark.createDataFrame(added, _TAKEN)
            self._taken.write(before.join(fresh, "file", "left_anti").select(fresh.columns).unionAll(fresh))
        status = F.when(F.col("load").isNull(), "failed").when(F.col("load") == load, "stored").otherwise("reused")
        return arrived.join(self.taken(), _STATE, "left").select("file", "rows_stored", status.alias("status"))
