"""Curated tables on plain Parquet: create, merge (upsert), reject logs, catalog.

Layout under a root folder::

    processed/<table>/write=<id>/ rows of one write (partitioned by date for orders, items)
    processed/_<table>/           pointer: its last file names each partition's write in force
    rejected/<dataset>/file_id=N/ rejected rows of file N as JSON lines
    audit/                        one row per processed file or event
    _work/<id>/                   short-lived copies

A merge writes only the partitions it touches: the source's dates plus the
current dates of the keys it updates (a key whose date changes leaves its old
partition).  See :mod:`dockyard.sinks.layouts` for how they come into force.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from dockyard.operators.upsert import upsert
from dockyard.sinks import fs
from dockyard.sinks.layouts import WHOLE, Layout
from dockyard.sinks.moves import spread
from dockyard.specs import DatasetSpec

SPARK_TYPES = {
    "string": "string", "int": "int", "double": "double", "double_nan_null": "double",
    "timestamp": "timestamp", "date": "date", "boolean": "boolean",
}
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
#: Partitions are added to the catalog in statements of so many.
PARTITIONS_PER_STATEMENT = 500
#: Rejected rows of one file go to a task per so many rows of its sheets.
REJECTS_PER_TASK = 100_000


def stored_schema(spec: DatasetSpec) -> StructType:
    from pyspark.sql.types import _parse_datatype_string

    return StructType([
        StructField(c, _parse_datatype_string(SPARK_TYPES[spec.stored_types[c]]), True) for c in spec.columns
    ])


@dataclass(frozen=True)
class TableStore:
    """The curated zone under ``root``."""

    spark: SparkSession
    root: str
    database: str = "curated"

    def layout(self, spec: DatasetSpec) -> Layout:
        return Layout(f"{self.root}/processed/{spec.name}")

    def reject_path(self, spec: DatasetSpec) -> str:
        return f"{self.root}/rejected/{spec.reject_folder}"

    def audit_path(self) -> str:
        return f"{self.root}/audit"

    def exists(self, spec: DatasetSpec) -> bool:
        return self.layout(spec).current().number > 0

    def read(self, spec: DatasetSpec) -> DataFrame:
        """The stored table with its declared schema; empty when not created yet.

        A purge may remove the files of a table that has been rewritten since;
        use :meth:`reading` where that can happen.
        """
        return self.layout(spec).read(self.spark, stored_schema(spec))

    @contextmanager
    def reading(self, spec: DatasetSpec) -> Iterator[DataFrame]:
        """The stored table as it is now; its files stay until the block ends."""
        with self.layout(spec).reader() as version:
            yield self.layout(spec).read(self.spark, stored_schema(spec), version)

    # -- rejects ----------------------------------------------------------
    def write_rejects(self, rejects: DataFrame, spec: DatasetSpec) -> None:
        """Write rejected rows as JSON lines, one folder per file.

        Each file's folder is replaced as a whole, so loading a file again
        does not repeat its rejects.  Fields are the read columns (null fields
        omitted) and ``rejection_reason``.
        """
        # A file applied by several units rejects the same rows each time.
        rows = rejects.select("file_id", "sheet_index", "row_no", "record").dropDuplicates(["file_id", "sheet_index", "row_no"])
        part = (F.col("row_no") / REJECTS_PER_TASK).cast("int")
        self._write_lines(spread(rows, "file_id", "sheet_index", part).select("file_id", "record"), spec)

    def _write_lines(self, lines: DataFrame, spec: DatasetSpec) -> None:
        (lines.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("file_id").text(self.reject_path(spec)))

    def read_rejects(self, spec: DatasetSpec) -> DataFrame:
        """The stored reject lines: file_id, folder (below the root) and record, the line itself."""
        schema, path = "record string, file_id bigint", self.reject_path(spec)
        lines = self.spark.read.schema(schema).text(path) if fs.exists(path) else self.spark.createDataFrame([], schema)
        folder = F.concat(F.lit(f"rejected/{spec.reject_folder}/file_id="), F.col("file_id"))
        return lines.filter("record != ''").select("file_id", folder.alias("folder"), "record")

    def remove_rejects(self, spec: DatasetSpec, doomed) -> None:
        """Rewrite the reject lines of the files that hold lines for which the condition ``doomed`` is true.

        A file left without lines keeps one empty line, which readers skip.
        """
        lines = self.read_rejects(spec).withColumn("_doomed", F.coalesce(doomed, F.lit(False)))
        files = lines.filter("_doomed").select("file_id").distinct()
        left = files.join(lines.filter("not _doomed"), "file_id", "left").select("file_id", F.coalesce("record", F.lit("")).alias("record"))
        # The lines left are set aside first: the write replaces the files that they are read from.
        copy = f"{self.root}/_work/{uuid.uuid4().hex}"
        fs.claim(copy)
        left.write.parquet(copy)
        self._write_lines(spread(self.spark.read.schema(left.schema).parquet(copy), "file_id"), spec)
        fs.delete_dir(copy)

    # -- create or merge ----------------------------------------------------
    def merge(self, source: DataFrame, spec: DatasetSpec, removed: DataFrame | None = None) -> None:
        """Upsert ``source`` (typed, unique non-null keys) into the table; create it if absent.

        Stored rows whose key is in ``removed`` (unique keys) go first.
        """
        source = source.select(*spec.columns)
        layout, schema = self.layout(spec), stored_schema(spec)
        version = layout.current()
        if not version.number:
            self._write(source, spec)
        elif spec.partition_by is None:
            self._write(self._merged(layout.read(self.spark, schema, version), source, spec, removed), spec)
        else:
            touched = self._touched(layout.read(self.spark, schema, version), source, spec, removed)
            affected = layout.read(self.spark, schema, version, only=touched)
            self._write(self._merged(affected, source, spec, removed), spec, touched)

    def _write(self, rows: DataFrame, spec: DatasetSpec, replaced: Sequence[str] | None = None) -> None:
        """Write rows once and put them in force for the partitions in ``replaced``, by default for the whole table.

        Rows are dealt by date: a date's rows sit in few files, while adaptive
        execution splits a very large date across several tasks.  Rows are
        computed only once, as nothing has to be known of them in advance.
        """
        layout, part = self.layout(spec), spec.partition_by
        write = layout.new_write()
        writer = rows.write if part is None else rows.hint("rebalance", part).write.partitionBy(part)
        writer.parquet(f"{layout.data}/{write}")
        layout.commit(write, replaced)

    @staticmethod
    def _merged(target: DataFrame, source: DataFrame, spec: DatasetSpec, removed: DataFrame | None) -> DataFrame:
        if removed is not None:
            target = target.join(removed.select(spec.key), spec.key, "left_anti").select(*target.columns)
        return upsert(target, source, spec.key)

    @staticmethod
    def _touched(target: DataFrame, source: DataFrame, spec: DatasetSpec, removed: DataFrame | None) -> list[str]:
        """Folders of the partitions to write anew: the source's, and those that hold keys it updates or removes.

        Only key and partition of the target are read for this.
        """
        part, key = spec.partition_by, spec.key
        keys = source.select(key) if removed is None else source.select(key).union(removed.select(key))
        moved_from = target.select(key, part).join(keys, key, "left_semi").select(part)
        values = source.select(part).union(moved_from).distinct().collect()
        return [f"{part}={NULL_PARTITION if value is None else value}" for value, in values]

    # -- compaction ---------------------------------------------------------
    def compact(self, spec: DatasetSpec, target_bytes: int = 128 << 20) -> dict[str, int]:
        """Rewrite a partitioned table so each partition holds ceil(size / target) files.

        Rows are spread over a partition's files by a hash of the key, and all
        rows of one (partition, file) go to one task, so a partition smaller
        than the target ends up as exactly one file.  The pointer switches to
        all new files at once; the old ones stay until a purge.  Returns the
        number of files per partition folder.
        """
        part, key = spec.partition_by, spec.key
        layout = self.layout(spec)
        version = layout.current()
        sizes = {name: fs.folder_size(f"{layout.data}/{write}/{name}")[0] for name, write in version.folders.items()}
        plan = {name: max(1, -(-size // target_bytes)) for name, size in sizes.items()}
        rows = [(None if name.endswith(NULL_PARTITION) else name.partition("=")[2], count) for name, count in plan.items()]
        table = layout.read(self.spark, stored_schema(spec), version)
        files = self.spark.createDataFrame(rows, "_part string, _files int").withColumn(
            part, F.col("_part").cast(table.schema[part].dataType)).drop("_part")
        spread = table.join(F.broadcast(files), table[part].eqNullSafe(files[part]), "left").drop(files[part])
        bucket = F.pmod(F.xxhash64(F.col(key)), F.coalesce(F.col("_files"), F.lit(1)))
        laid_out = spread.withColumn("_bucket", bucket).repartition(part, "_bucket").drop("_files", "_bucket")
        write = layout.new_write()
        laid_out.write.partitionBy(part).parquet(f"{layout.data}/{write}")
        layout.commit(write)
        return plan

    # -- retention ------------------------------------------------------------
    def purge(self, specs: Sequence[DatasetSpec], reader_hours: float = 24) -> list[str]:
        """Remove the files that neither the tables nor an open reader needs; returns what is left of them.

        Only folders that this run wrote are removed.  Those of earlier runs are
        returned, to be removed with the means of the storage.  A stop half-way
        harms no table, and a second purge finds nothing more.
        """
        unneeded = [path for spec in specs for path in self.layout(spec).unneeded(reader_hours)]
        unneeded += [f"{self.root}/_work/{name}" for name in fs.child_dirs(f"{self.root}/_work")]
        for path in filter(fs.is_own, unneeded):
            fs.delete_dir(path)
        return [path for path in unneeded if not fs.is_own(path)]

    # -- catalog ------------------------------------------------------------
    def register(self, specs: Sequence[DatasetSpec]) -> None:
        """Make the stored tables and their current partitions queryable by name.

        A table's properties keep the version that the catalog knows, so only
        partitions that changed since are added, switched or dropped.  Queries
        by name see each partition switch on its own; :meth:`read` sees all at once.
        """
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")
        for spec in specs:
            layout = self.layout(spec)
            version = layout.current()
            if not version.number:
                continue
            name = f"{self.database}.{spec.name}"
            known = self._registered(name, layout)
            if known is None:
                # Absent, or the table of another store; its files are not touched.
                self.spark.sql(f"DROP TABLE IF EXISTS {name}")
                columns = ", ".join(f"{c} {SPARK_TYPES[spec.stored_types[c]]}" for c in spec.columns)
                part = f" PARTITIONED BY ({spec.partition_by})" if spec.partition_by else ""
                self.spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet{part} LOCATION '{layout.data}' TBLPROPERTIES ('layout'='{layout.data}')")
                known = 0
            self._switch_partitions(name, layout, known, version)
            self.spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('version'='{version.number}')")
            self.spark.sql(f"REFRESH TABLE {name}")

    def _registered(self, name: str, layout: Layout) -> int | None:
        """The version of this layout that the catalog knows; None if the name is free or taken."""
        if not self.spark.catalog.tableExists(name):
            return None
        properties = {row["key"]: row["value"] for row in self.spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
        return int(properties.get("version", 0)) if properties.get("layout") == layout.data else None

    def _switch_partitions(self, name: str, layout: Layout, known: int, version) -> None:
        before = layout.at(known).folders
        new = []
        for folder in sorted(layout.changed_since(known, version)):
            location = f"LOCATION '{layout.data}/{version.folders.get(folder)}/{folder}'"
            column, _, value = folder.partition("=")
            partition = f"PARTITION ({column}={'null' if value == NULL_PARTITION else repr(value)})"
            if folder == WHOLE:
                self.spark.sql(f"ALTER TABLE {name} SET {location}")
            elif folder not in version.folders:
                self.spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {partition}")
            elif folder in before:
                self.spark.sql(f"ALTER TABLE {name} {partition} SET {location}")
            else:
                new.append(f"{partition} {location}")
        for start in range(0, len(new), PARTITIONS_PER_STATEMENT):
            self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(new[start : start + PARTITIONS_PER_STATEMENT])}")

    def table_counts(self, specs) -> DataFrame:
        """Row count of each registered table, counted through the catalog."""
        frames = [
            self.spark.table(f"{self.database}.{s.name}").agg(F.count(F.lit(1)).alias("record_count"))
            .select(F.lit(s.name).alias("table_name"), "record_count")
            for s in specs if self.exists(s)
        ]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def record_counts(self, specs) -> DataFrame:
        """Count the registered tables, append the counts to the audit, and return them."""
        path = f"{self.audit_path()}/table_counts/run={uuid.uuid4().hex}"
        self.table_counts(specs).withColumn("counted_at", F.current_timestamp()).write.parquet(path)
        return self.spark.read.parquet(path).select("table_name", "record_count")
