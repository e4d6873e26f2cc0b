"""A versioned warehouse of named Parquet tables with atomic multi-table commits.

No table format is assumed, so commits work on any file system Spark writes
to. Each commit writes the tables it changes under a fresh folder and then
publishes one small manifest naming the folders of every table. Readers open
the newest manifest, so they see all tables of one commit or none of them; an
interrupted job leaves only an unpublished folder behind, and the previous
state stays readable.

A table may span several folders and single files: insert-only merges write just
the new rows and list them after the old folders, and merges that update rows
replace only the files that hold a key of the batch. A daily load thus rewrites
little of a large table.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripplestat.operators.joins import broadcast_if_small

_MANIFESTS = "_manifests"
_DATA = "data"


@dataclass
class Snapshot:
    """One published state: table folders, published batch ids and free-form notes."""

    version: int
    tables: dict[str, list[str]]
    batches: list[str] = field(default_factory=list)
    notes: dict = field(default_factory=dict)

    def to_json(self) -> str:
        return json.dumps(
            {"version": self.version, "tables": self.tables, "batches": self.batches,
             "notes": self.notes},
            sort_keys=True,
        )

    @staticmethod
    def from_json(text: str) -> "Snapshot":
        doc = json.loads(text)
        return Snapshot(doc["version"], doc["tables"], doc.get("batches", []), doc.get("notes", {}))


def in_key_ranges(df: DataFrame, key: str) -> DataFrame:
    """``df`` parted by ranges of ``key``, so that the keys of a later batch lie in few files.

    A range ends within a key that very many rows share, or that is missing, if they come from several tasks.
    """
    return df.withColumn("_task", F.spark_partition_id()).repartitionByRange(key, "_task").drop("_task")


class Warehouse:
    """Named Parquet tables under ``root`` that change only by whole commits."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._made: set[str] = set()
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # -- creation ---------------------------------------------------------------

    @classmethod
    def create(cls, spark: SparkSession, root: str, tables: dict[str, str | list[str]]) -> "Warehouse":
        """Start a warehouse whose first state reads existing Parquet tables in place."""
        wh = cls(spark, root)
        if wh.latest_version() is not None:
            raise FileExistsError(f"a warehouse already exists at {root}")
        folders = {name: [p] if isinstance(p, str) else list(p) for name, p in tables.items()}
        wh._publish(Snapshot(0, folders))
        return wh

    # -- reading ----------------------------------------------------------------

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/{_MANIFESTS}/{version:010d}.json"

    def latest_version(self) -> int | None:
        folder = self._path(f"{self.root}/{_MANIFESTS}")
        if not self._fs.exists(folder):
            return None
        versions = [
            int(status.getPath().getName()[:-5])
            for status in self._fs.listStatus(folder)
            if status.getPath().getName().endswith(".json")
        ]
        return max(versions) if versions else None

    def snapshot(self, version: int | None = None) -> Snapshot:
        """The newest published state, or the one of ``version``."""
        if version is None:
            version = self.latest_version()
            if version is None:
                raise FileNotFoundError(f"no warehouse at {self.root}")
        stream = self._fs.open(self._path(self._manifest_path(version)))
        try:
            text = self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return Snapshot.from_json(text)

    def table(self, name: str, snapshot: Snapshot | None = None) -> DataFrame:
        """Read a table of the newest (or the given) state.

        Staging tables are read with their declared schema, which skips
        reading file footers to infer it.
        """
        snap = snapshot or self.snapshot()
        if name not in snap.tables:
            raise KeyError(f"table {name} is not in version {snap.version}")
        return self._read(name, snap.tables[name])

    def _read(self, name: str, paths: list[str]) -> DataFrame:
        from ripplestat.sources.schemas import STAGING_SCHEMAS

        reader = self.spark.read
        if name in STAGING_SCHEMAS:
            reader = reader.schema(STAGING_SCHEMAS[name])
        return reader.parquet(*paths)

    def split_by_keys(self, name: str, keys: DataFrame, snapshot: Snapshot) -> tuple[DataFrame, list[str]]:
        """The rows of all files that hold one of ``keys``, and the paths of everything else.

        ``keys`` has one column, named as in the table. Only that column of the table is read to
        find the files. A folder without any of the keys stays one path.
        """
        key, paths = keys.columns[0], snapshot.tables[name]
        table = self.table(name, snapshot)
        files = [self._decoded(uri) for uri in table.inputFiles()]
        if len(files) < 2:
            return table, []
        found = table.select(key, F.col("_metadata.file_path").alias("_file")).join(broadcast_if_small(keys), key, "left_semi")
        touched = {self._decoded(row[0]) for row in found.select("_file").distinct().collect()}
        if not touched.issubset(files):
            raise RuntimeError(f"files of table {name} are not those that its folders list")
        # Files go by the path under which the state lists them or their folder.
        listed = {self._qualified(path): path for path in paths}
        inside: dict[str, dict[str, bool]] = {path: {} for path in paths}
        for file in files:
            top = file
            while top not in listed:
                top = top.rpartition("/")[0]
            inside[listed[top]][listed[top] + file[len(top):]] = file in touched
        rest = []
        for path, held in inside.items():
            rest += [file for file, hit in held.items() if not hit] if any(held.values()) else [path]
        rewritten = [file for held in inside.values() for file, hit in held.items() if hit]
        return (self._read(name, rewritten) if rewritten else table.limit(0)), rest

    def _decoded(self, uri: str) -> str:
        """The path of a file as Spark reports it, in one spelling."""
        return self._path(self._jvm.java.net.URI(uri)).toString()

    def _qualified(self, path: str) -> str:
        found = self._path(path)
        return found.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(found).toString()

    def has_table(self, name: str) -> bool:
        return name in self.snapshot().tables

    # -- writing ----------------------------------------------------------------

    def new_folder(self, name: str) -> str:
        """A fresh, never published folder for one table of a coming commit."""
        return f"{self.root}/{_DATA}/{name}/{uuid.uuid4().hex}"

    def write(self, df: DataFrame, name: str, by: str | None = None) -> str:
        """Write ``df`` into a fresh folder for table ``name`` and return the folder.

        With ``by``, each value of that column has a folder of its own in it, without the column.
        """
        path = self.new_folder(name)
        self._made.add(path)
        if by:
            # Files of even size, also where one value has most of the rows.
            df.hint("rebalance", by).write.mode("errorifexists").partitionBy(by).parquet(path)
        else:
            df.write.mode("errorifexists").parquet(path)
        return path

    def subfolders(self, path: str) -> set[str]:
        """Names of the folders in a folder."""
        return {status.getPath().getName() for status in self._fs.listStatus(self._path(path)) if status.isDirectory()}

    def discard(self, paths: Iterable[str]) -> None:
        """Delete temporary folders; only those that this object wrote itself and no state reads."""
        used = [path for paths in self.snapshot().tables.values() for path in paths]
        for path in self._made.intersection(paths):
            if not any(f"{other}/".startswith(f"{path}/") for other in used):
                self._fs.delete(self._path(path), True)
                self._made.discard(path)

    def materialize(self, df: DataFrame, name: str) -> Snapshot:
        """Replace table ``name`` with the result of ``df`` in a commit of its own."""
        base = self.snapshot()
        return self.commit(base, replaced={name: self.write(df, name)})

    def compact(self, names: list[str] | None = None, min_folders: int = 2,
                files_per_folder: int | None = None) -> Snapshot | None:
        """Rewrite each table spread over at least ``min_folders`` folders or files into one folder.

        Every load adds a folder; compaction keeps scans from listing ever more of
        them, and puts users and posts back in order of their key. The rows are unchanged; all compacted tables
        are published in one commit. Returns None when nothing needed it.
        """
        from ripplestat.sources.schemas import UPDATED_BY_KEY

        base = self.snapshot()
        chosen = [n for n in (names or list(base.tables)) if len(base.tables.get(n, [])) >= min_folders]
        if not chosen:
            return None
        frames = {}
        for name in chosen:
            df = self.table(name, base)
            if files_per_folder:
                df = df.repartition(files_per_folder)
            frames[name] = in_key_ranges(df, UPDATED_BY_KEY[name]) if name in UPDATED_BY_KEY and not files_per_folder else df
        return self.commit(base, replaced=self.write_many(frames), notes={"compacted": chosen})

    def write_many(self, frames: dict[str, DataFrame], by: str | None = None) -> dict[str, str]:
        """Write independent tables as concurrent Spark jobs; folder of each table by name.

        Tables that have the column ``by`` are parted by it (see ``write``).

        Small jobs then share the cluster instead of queuing, and large ones
        fill the cores one job alone would leave idle at its tail.
        """
        def write(name: str, df: DataFrame) -> str:
            return self.write(df, name, by) if by in df.columns else self.write(df, name)

        if len(frames) <= 1:
            return {name: write(name, df) for name, df in frames.items()}
        with ThreadPoolExecutor(max_workers=len(frames)) as pool:
            futures = {name: pool.submit(write, name, df) for name, df in frames.items()}
            return {name: future.result() for name, future in futures.items()}

    def commit(self, base: Snapshot, replaced: dict[str, str | list[str]] | None = None,
               appended: dict[str, str] | None = None, batches: list[str] | None = None,
               notes: dict | None = None) -> Snapshot:
        """Publish a new state on top of ``base``.

        ``replaced`` tables now read only their new folder (or folders); ``appended`` folders
        are added after a table's existing folders. Fails if another commit was
        published since ``base`` was read.
        """
        tables = {name: list(paths) for name, paths in base.tables.items()}
        for name, path in (replaced or {}).items():
            tables[name] = [path] if isinstance(path, str) else list(path)
        for name, path in (appended or {}).items():
            tables[name] = tables.get(name, []) + [path]
        snap = Snapshot(base.version + 1, tables, base.batches + list(batches or []),
                        dict(notes or {}))
        self._publish(snap)
        return snap

    def _publish(self, snap: Snapshot) -> None:
        final = self._path(self._manifest_path(snap.version))
        if self._fs.exists(final):
            raise RuntimeError(f"version {snap.version} was published by another writer")
        temp = self._path(f"{self.root}/{_MANIFESTS}/_{snap.version:010d}.{uuid.uuid4().hex}.tmp")
        out = self._fs.create(temp, False)
        try:
            out.write(bytearray(snap.to_json().encode("utf-8")))
        finally:
            out.close()
        if not self._fs.rename(temp, final):
            raise RuntimeError(f"could not publish version {snap.version}")


def create_empty_staging(spark: SparkSession, root: str) -> Warehouse:
    """Start a warehouse whose four staging tables exist and hold no rows."""
    from ripplestat.sources.schemas import STAGING_SCHEMAS

    wh = Warehouse(spark, root)
    paths = {}
    for name, schema in STAGING_SCHEMAS.items():
        paths[name] = wh.write(spark.createDataFrame([], schema), name)
    return Warehouse.create(spark, root, paths)


def read_table(spark: SparkSession, source: str, table: str,
               properties: dict[str, str] | None = None, **ranges) -> DataFrame:
    """Scan a named table of a warehouse root, or of a database when ``source`` is a JDBC URL.

    ``ranges`` are the arguments of ``read_jdbc`` that split a database scan over several tasks.
    """
    if source.startswith("jdbc:"):
        from ripplestat.sources.jdbc import read_jdbc

        return read_jdbc(spark, source, table, properties, **ranges)
    return Warehouse(spark, source).table(table)
