"""A stored table whose parts are replaced one at a time.

Every row belongs to a part, named by the text column ``part``.  A job that
changes some rows writes only their parts anew:

* ``rows/version=<v>/part=<p>/``  the rows of a part as version ``v`` left them;
* ``versions/``                   a small log of the parts that each version wrote.

The newest logged version of a part counts.  The log entry is added once all
files are there, so readers see a version as a whole or not at all, and a job
that stopped half way is simply run again: it writes the same version anew.
Files of replaced parts stay for readers that still use them.  One job may
write at a time.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PLACE = "version long, part string"


@dataclass(frozen=True)
class PartedTable:
    """A table under ``root`` with the columns ``schema`` (DDL)."""

    spark: SparkSession
    root: str
    schema: str

    def versions(self) -> dict[str, int]:
        """The version of every part: one entry per part, as a catalogue keeps it."""
        try:
            log = self.spark.read.schema(PLACE).parquet(f"{self.root}/versions")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        return {r.part: r.version for r in log.groupBy("part").agg(F.max("version").alias("version")).collect()}

    def read(self, parts: Iterable[str] | None = None) -> DataFrame:
        """The rows as they are now with their ``version`` and ``part``; only those of ``parts`` if given."""
        versions = self.versions()
        chosen = versions if parts is None else versions.keys() & set(parts)
        paths = [f"{self.root}/rows/version={versions[part]}/part={part}" for part in sorted(chosen)]
        schema = f"{self.schema}, {PLACE}"
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", f"{self.root}/rows").parquet(*paths)

    def replace_parts(self, rows: DataFrame, dealt: bool = False) -> int:
        """Put ``rows`` (with ``part``) in place of all that their parts held; returns the new version.

        Every task writes a file for each part it has rows of.  Rows that are
        ``dealt`` out by part already are written where they are.
        """
        version = max(self.versions().values(), default=0) + 1
        folder = f"{self.root}/rows/version={version}"
        names = self.spark.createDataFrame([], self.schema).columns
        whole = rows.select(*names, "part")
        placed = whole if dealt else whole.hint("rebalance", "part")
        placed.write.mode("overwrite").option("compression", "zstd").partitionBy("part").parquet(folder)
        written = self.spark.read.schema(f"{self.schema}, part string").parquet(folder).select("part").distinct()
        entry = written.select(F.lit(version).cast("long").alias("version"), "part")
        entry.coalesce(1).write.mode("append").parquet(f"{self.root}/versions")
        return version
