"""Stored tables as immutable versions under one shared root folder.

Every write goes to a new version folder, ``<root>/tables/<name>/<version>``,
and becomes current only when its commit record lands in
``<root>/commits/<name>/<version>``.  Readers always follow the latest commit,
so:

* replacing a table is atomic: a job that dies mid-write leaves an uncommitted
  folder that nobody reads, and the previous version stays current;
* several tables can be replaced by one commit record, so readers see all of
  them or none;
* a job may read a table and write its next version in one go (merges,
  history appends) without overwriting the files it reads;
* a large table can be kept in parts, of which a change rewrites only those it touches;
* each commit records the run that made it, so a restarted run can skip the
  steps its interrupted attempt already finished;
* a table may also grow by what each run adds, of which a repeated run replaces only its own.

Nothing is ever deleted: old versions stay until an operator prunes them.
Every table but those in parts is also registered in a Spark catalog database of its
store, so SQL users can query it by name and two stores never touch each other's tables.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import threading
import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from starmart.session import shared_folder

# Folder of the commit records that cover several tables; no table can have this name.
JOINT_COMMITS = "several-tables"

# Checking a catalog entry and changing it are two steps; writers in other threads
# of this process must not interleave them.
_CATALOG_LOCK = threading.Lock()

COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("table", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("schema", T.StringType()),
    T.StructField("committed_at", T.StringType()),
    T.StructField("parts", T.StringType()),  # of a table in parts: their folders by name, as JSON
])
# Column that names the part of a row while it is written.
PART = "__part"


def new_version() -> str:
    """A version id that sorts by creation time."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _same_columns(one: T.StructType, other: T.StructType) -> bool:
    return [(f.name, f.dataType) for f in one] == [(f.name, f.dataType) for f in other]


class Warehouse:
    """The versioned table store under ``root``, published as database ``database``
    (by default one named after the root folder)."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database or f"starmart_{hashlib.sha1(self.root.encode()).hexdigest()[:12]}"
        self._latest: dict[str, dict | None] = {}
        self._lock = threading.RLock()
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")

    @classmethod
    def in_shared_folder(cls, spark: SparkSession, name: str = "warehouse",
                         database: str | None = None) -> "Warehouse":
        """The store under ``<spark.checkpoint.dir>/<name>``."""
        return cls(spark, f"{shared_folder(spark)}/{name}", database)

    def _commit_folder(self, name: str) -> str:
        return f"{self.root}/commits/{name}"

    def _read_commits(self, folder: str) -> dict[str, dict]:
        """The latest commit per table among the commit records below ``folder``."""
        try:
            commits = (self.spark.read.option("recursiveFileLookup", "true")
                       .schema(COMMIT_SCHEMA).json(folder))
            rows = (commits.groupBy("table")
                    .agg(F.max(F.struct(*COMMIT_SCHEMA.fieldNames())).alias("c")).collect())
        except AnalysisException:
            return {}
        return {row["table"]: row["c"].asDict() for row in rows}

    def refresh(self) -> None:
        """Forget the cached commits, e.g. after another job wrote tables."""
        with self._lock:
            self._latest = {}

    def latest_commit(self, name: str) -> dict | None:
        """The commit record of the current version of ``name``, if any.  Only
        that table's commits are read, once per store object; later writes by
        this object (from any thread, hence the lock) keep the cache current."""
        with self._lock:
            if name not in self._latest:
                own_and_joint = f"{self.root}/commits/{{{name},{JOINT_COMMITS}}}"
                self._latest[name] = self._read_commits(own_and_joint).get(name)
            return self._latest[name]

    def exists(self, name: str) -> bool:
        return self.latest_commit(name) is not None

    def _load(self, commit: dict) -> DataFrame:
        schema = T.StructType.fromJson(json.loads(commit["schema"]))
        if not commit.get("parts"):
            return self.spark.read.schema(schema).parquet(commit["path"])
        return self._read_folders(schema, sorted(json.loads(commit["parts"]).values()))

    def _read_folders(self, schema: T.StructType | str, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def read(self, name: str) -> DataFrame:
        """The current version of a stored table."""
        commit = self.latest_commit(name)
        if commit is None:
            raise LookupError(f"no stored table named {name!r} under {self.root}")
        return self._load(commit)

    def read_or_empty(self, name: str, schema: T.StructType) -> DataFrame:
        commit = self.latest_commit(name)
        if commit is None:
            return self.spark.createDataFrame([], schema)
        return self._load(commit)

    def write(self, name: str, df: DataFrame, run_id: str | None = None) -> DataFrame:
        """Store ``df`` as the new current version of ``name`` and return it read back."""
        self.commit([self.stage(name, df, run_id)])
        return self.read(name)

    def stage(self, name: str, df: DataFrame, run_id: str | None = None) -> dict:
        """Write ``df`` as a version that nobody reads until its record is committed."""
        version = new_version()
        path = f"{self.root}/tables/{name}/{version}"
        df.write.parquet(path)
        return self._record(name, version, path, df.schema, run_id)

    def stage_split(self, df: DataFrame, flag: str, names: tuple[str, str], schemas: tuple[T.StructType, T.StructType],
                    run_id: str | None = None) -> list[dict]:
        """Write ``df`` once, as versions of two tables: rows whose boolean ``flag`` is true
        go to the first, all others to the second.  Each keeps the columns of its schema."""
        version = new_version()
        root = f"{self.root}/tables/{names[0]}/{version}"
        df.write.partitionBy(flag).parquet(root)
        written = self.spark.read.schema(df.schema).parquet(root).groupBy(flag).count().collect()
        rows = {row[flag]: row["count"] for row in written}
        records = []
        for value, name, schema in zip((True, False), names, schemas):
            path = f"{root}/{flag}={str(value).lower()}"
            if value not in rows:
                self.spark.createDataFrame([], schema).write.parquet(path)
            records.append(self._record(name, version, path, schema, run_id, rows.get(value, 0)))
        return records

    def read_parts(self, name: str, schema: T.StructType | str, part: Column, wanted: Sequence[str]) -> DataFrame:
        """The rows of the ``wanted`` parts of a table; no other part is read.  ``part`` is
        the text that names the part of a row."""
        commit = self.latest_commit(name)
        if commit and not commit.get("parts"):
            return self._load(commit).where(part.isin(*wanted))
        folders = json.loads(commit["parts"]) if commit else {}
        return self._read_folders(schema, [folders[p] for p in wanted if p in folders])

    def stage_parts(self, name: str, rows: DataFrame, part: Column, touched: Sequence[str]) -> dict:
        """Write ``rows`` as the new contents of the ``touched`` parts, all of which they
        belong to, as a version in which every other part keeps its files.  A part without
        rows goes.  The number of parts must stay small enough for one commit record."""
        commit = self.latest_commit(name)
        folders = json.loads(commit["parts"]) if commit and commit.get("parts") else {}
        schema = rows.schema
        if commit and not folders:  # stored as a whole so far
            rows = rows.unionByName(self._load(commit).where(~part.isin(*touched)))
        version = new_version()
        root = f"{self.root}/tables/{name}/{version}"
        # Rebalancing gives each part few files, and large parts several.
        named = rows.withColumn(PART, part)
        named.hint("rebalance", F.col(PART)).write.partitionBy(PART).parquet(root)
        written = [r[0] for r in self.spark.read.schema(named.schema).parquet(root).select(PART).distinct().collect()]
        folders = {p: f for p, f in folders.items() if p not in touched} | {p: f"{root}/{PART}={p}" for p in written}
        rows_in_all = self._read_folders(schema, sorted(folders.values())).count()
        return self._record(name, version, root, schema, None, rows_in_all) | {"parts": json.dumps(folders, sort_keys=True)}

    def add(self, name: str, rows: DataFrame, run_id: str) -> None:
        """Add ``rows`` to a table that ``read_added`` reads. What the same run added before,
        as when it is repeated after a stop, counts no more."""
        version = new_version()
        path = f"{self.root}/added/{name}/{version}"
        rows.write.parquet(path)
        record = json.dumps({"run_id": run_id, "version": version, "path": path})
        self.spark.range(1, numPartitions=1).select(F.lit(record).alias("value")).write.text(
            f"{self.root}/additions/{name}/{version}")

    def read_added(self, name: str, schema: T.StructType | str, but_run: str | None = None) -> DataFrame:
        """What all runs added to a table, or all but ``but_run``."""
        try:
            log = self.spark.read.option("recursiveFileLookup", "true").schema(
                "run_id string, version string, path string").json(f"{self.root}/additions/{name}")
        except AnalysisException:
            return self.spark.createDataFrame([], schema)
        latest = log.groupBy("run_id").agg(F.max_by("path", "version").alias("path")).collect()
        return self._read_folders(schema, sorted(row["path"] for row in latest if row["run_id"] != but_run))

    def adopt(self, name: str, path: str, schema: T.StructType) -> DataFrame:
        """Make existing Parquet files the current version of ``name``, without a copy."""
        self.commit([self._record(name, new_version(), path, schema, None)])
        return self.read(name)

    def _record(self, name: str, version: str, path: str, schema: T.StructType, run_id: str | None,
                rows: int | None = None) -> dict:
        if rows is None:
            rows = self.spark.read.schema(schema).parquet(path).count()
        return {
            "table": name, "version": version, "path": path, "rows": rows,
            "run_id": run_id, "schema": schema.json(),
            "committed_at": dt.datetime.now(dt.timezone.utc).isoformat(),
        }

    def commit(self, records: Sequence[dict]) -> None:
        """Make staged versions current, all by one file, so no reader sees only some."""
        folder = self._commit_folder(records[0]["table"] if len(records) == 1 else JOINT_COMMITS)
        lines = F.explode(F.array(*[F.lit(json.dumps(record)) for record in records]))
        self.spark.range(1, numPartitions=1).select(lines.alias("value")).write.text(f"{folder}/{new_version()}")
        with self._lock:
            self._latest.update({record["table"]: record for record in records})
        for record in (r for r in records if not r.get("parts")):
            self.register(record["table"], record["path"], T.StructType.fromJson(json.loads(record["schema"])))

    def row_count(self, name: str) -> int:
        """Rows of the current version, as counted when it was committed."""
        commit = self.latest_commit(name)
        if commit is None:
            raise LookupError(f"no stored table named {name!r} under {self.root}")
        return commit["rows"]

    def write_once(self, name: str, run_id: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Write ``build()`` unless run ``run_id`` already committed ``name``;
        either way return the table as that run left it."""
        return self.read(name) if self.written_by(name, run_id) else self.write(name, build(), run_id)

    def written_by(self, name: str, run_id: str) -> bool:
        """Whether run ``run_id`` committed the current version of ``name``."""
        commit = self.latest_commit(name)
        return commit is not None and commit["run_id"] == run_id

    def register(self, name: str, path: str, schema: T.StructType) -> None:
        """Point the catalog entry ``<database>.<name>`` at a stored version.  An entry
        with the same columns only moves, so SQL readers always find the table; dropping
        the entry of an external table leaves its files alone."""
        qualified = f"{self.database}.{name}"
        with _CATALOG_LOCK:
            if self.spark.catalog.tableExists(qualified):
                if _same_columns(self.spark.table(qualified).schema, schema):
                    location = path.replace("\\", "\\\\").replace("'", "\\'")
                    self.spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{location}'")
                    return
                self.spark.sql(f"DROP TABLE {qualified}")
            self.spark.catalog.createTable(qualified, path=path, source="parquet", schema=schema)

    def attach(self) -> list[str]:
        """Re-read the commit log and register the current version of every
        stored table in this session's catalog, e.g. in a new session or after
        another session wrote tables.  Writes register their own table."""
        latest = self._read_commits(f"{self.root}/commits")
        with self._lock:
            self._latest = dict(latest)
        for name, commit in latest.items():
            if commit.get("parts"):
                continue
            self.register(name, commit["path"], T.StructType.fromJson(json.loads(commit["schema"])))
        return sorted(latest)
