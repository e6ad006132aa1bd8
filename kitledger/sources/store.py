"""Stored tables with all-or-nothing publishing.

Plain Parquet folders take no MERGE or UPDATE.  Each write of a table goes to
a new version folder; a table's current version is recorded in an
append-only commit log next to the tables.  One ``publish`` call writes every
new version first and then appends the log records of all of them in a single
Spark job, so readers switch to all new versions together or to none.  A run
stopped before the log append leaves an unreferenced folder and the previous
versions in force; rerunning writes a fresh version.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A version is one folder, or several with commas between them after appends.
LOG_SCHEMA = "table string, version string, seq long, stamp string, defaults map<string, string>"


class TableStore:
    """Versioned tables under ``root`` (a folder any executor can reach)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def default(cls, spark: SparkSession, base: str) -> "TableStore":
        """The lasting store of the tables derived from folder ``base``, in the session's warehouse."""
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        return cls(spark, f"{warehouse}/kitledger/{hashlib.sha1(base.rstrip('/').encode()).hexdigest()[:12]}")

    @property
    def log_path(self) -> str:
        return f"{self.root}/_log"

    def version_path(self, table: str, version: str) -> str:
        return f"{self.root}/{table}/{version}"

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(LOG_SCHEMA).json(self.log_path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def versions(self) -> dict[str, str]:
        """Current version of every table (the log is small: one row per publish per table)."""
        log = self._log()
        if log is None:
            return {}
        rows = (log.groupBy("table").agg(F.max_by("version", "seq").alias("version")).collect())
        return {r["table"]: r["version"] for r in rows}

    def stamps(self) -> dict[str, str]:
        """Build stamp of every table's latest log record ('' when cleared)."""
        log = self._log()
        if log is None:
            return {}
        rows = log.groupBy("table").agg(F.max_by("stamp", "seq").alias("stamp")).collect()
        return {r["table"]: r["stamp"] or "" for r in rows}

    def exists(self, table: str) -> bool:
        return table in self.versions()

    def read(self, table: str) -> DataFrame | None:
        version = self.versions().get(table)
        if version is None:
            return None
        return self.spark.read.parquet(*(self.version_path(table, part) for part in version.split(",")))

    def defaults(self, table: str) -> dict[str, str]:
        """The SQL expressions that fill columns which an append leaves out."""
        log = self._log()
        found = None if log is None else log.filter(F.col("table") == table).agg(F.max_by("defaults", "seq")).first()[0]
        return found or {}

    def append(self, table: str, rows: DataFrame) -> None:
        """Add ``rows`` to a table without touching the rows it has.

        Columns are matched by name.  One that ``rows`` lacks takes its
        declared default, or NULL; one that the table lacks is an error.
        """
        current, schema, defaults = self.versions()[table], self.read(table).schema, self.defaults(table)
        if unknown := sorted(set(rows.columns) - set(schema.names)):
            raise ValueError(f"{table} has no columns {unknown}")
        filled = rows.select(*[(F.col(f.name) if f.name in rows.columns else F.expr(defaults.get(f.name, "NULL")))
                               .cast(f.dataType).alias(f.name) for f in schema])
        version = self._write(table, filled, time.time_ns())
        self._commit([(table, f"{current},{version}", time.time_ns(), "", defaults)])

    def _write(self, table: str, rows: DataFrame, seq: int, partition_by: list[str] | None = None) -> str:
        version = f"v{seq}-{uuid.uuid4().hex[:8]}"
        writer = rows.write.mode("errorifexists")
        (writer.partitionBy(*partition_by) if partition_by else writer).parquet(self.version_path(table, version))
        return version

    def _commit(self, records: list[tuple]) -> None:
        self.spark.createDataFrame(records, LOG_SCHEMA).coalesce(1).write.mode("append").json(self.log_path)

    def publish(self, tables: dict[str, DataFrame], partition_by: dict[str, list[str]] | None = None,
                stamp: str = "", defaults: dict[str, dict[str, str]] | None = None) -> dict[str, str]:
        """Write each DataFrame as a new version, then switch all of them at once."""
        seq = time.time_ns()
        written = {name: self._write(name, df, seq, (partition_by or {}).get(name)) for name, df in tables.items()}
        self._commit([(name, version, seq, stamp, (defaults or {}).get(name, {})) for name, version in written.items()])
        return written


def source_state(*tables: DataFrame) -> str:
    """A short text that changes when files of ``tables`` are added, removed or rewritten."""
    states = []
    for table in tables:
        file = F.struct("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
        files = table.select(file.alias("file")).distinct()
        states.append(files.agg(F.sum(F.xxhash64("file").cast("decimal(38,0)"))).first()[0])
    return hashlib.sha1(repr(states).encode()).hexdigest()[:16]


def refresh_if_stale(store: TableStore, table: str, build, stamp: str, force: bool = False) -> DataFrame:
    """Rebuild ``table`` with ``build()`` unless its current version carries ``stamp``.

    A rebuild is written as a new version and published before it is
    returned; a run stopped before publishing leaves the old version.
    """
    if force or store.stamps().get(table) != stamp:
        store.publish({table: build()}, stamp=stamp)
    return store.read(table)
