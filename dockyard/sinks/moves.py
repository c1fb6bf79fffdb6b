"""Move objects between zones (landing, rejected, archived) on the executors.

Objects live at ``<objects_root>/<bucket>/<key>``.  The same key can be written
again while an earlier version is still being handled, so a move takes only the
version that was decided on: the one last changed at its ``landed_at``.  A
bucket that keeps replaced versions holds them at ``.versions/<key>/<time in
ms>``, and they are moved from there; elsewhere a replaced version is gone, and
the new one stays where it is.

What a run is about to move is written to a journal first.  If the run stops
and is repeated under the same name, an object that is at its destination
already counts as moved.  A failed move is reported and does not stop the run.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockyard.session import ship_package
from dockyard.sinks import fs

REPLACED_VERSIONS = ".versions"
MOVES = "file_id bigint, bucket string, object_key string, landed_ms bigint, reason string, destination string"


def spread(rows: DataFrame, *by) -> DataFrame:
    """Deal rows to tasks by columns, for work that takes its time per file and not per byte.

    With a number of tasks given, adaptive execution does not join small parts,
    which would leave thousands of files to one task.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *by)


def version_path(key: str, landed_ms: int) -> str:
    """Where a bucket keeps a version of an object that has been replaced."""
    return f"{REPLACED_VERSIONS}/{key}/{landed_ms}"


def _move(filesystem: pafs.FileSystem, bucket: str, key: str, landed_ms: int, destination: str, repeated: bool) -> str | None:
    """Move one version of an object; the reason if it cannot be moved."""
    is_file = lambda info: info.type == pafs.FileType.File
    current, replaced, there = filesystem.get_file_info([f"{bucket}/{key}", f"{bucket}/{version_path(key, landed_ms)}", f"{bucket}/{destination}"])
    if is_file(current) and current.mtime_ns // 1_000_000 == landed_ms:
        source = current.path
    elif is_file(replaced):
        source = replaced.path
    elif repeated and is_file(there):
        return None
    else:
        return "replaced by another version" if is_file(current) else "object not found"
    filesystem.create_dir(there.path.rpartition("/")[0], recursive=True)
    filesystem.move(source, there.path)
    return None


def move_objects(plan: DataFrame, objects_root: str, journal: str, run: str | None = None) -> DataFrame:
    """Move the objects of ``plan`` (file_id, bucket, object_key, landed_at, reason, destination).

    Returns the plan with ``moved`` and ``move_error`` as the journal, a folder,
    keeps it.  ``run`` names what a repetition repeats.  The versions of a key
    move in the order in which they landed, so a common destination ends up
    with the latest.
    """
    spark = plan.sparkSession
    ship_package(spark)
    folder = f"{journal}/run={run or uuid.uuid4().hex}"
    repeated = fs.exists(f"{folder}/planned/_SUCCESS")
    if not repeated:
        planned = plan.select("file_id", "bucket", "object_key", F.unix_millis("landed_at").alias("landed_ms"), "reason", "destination")
        planned.write.mode("overwrite").parquet(f"{folder}/planned")

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = fs.resolve(objects_root)
        for batch in batches:
            errors = []
            for bucket, key, landed_ms, destination in zip(batch["bucket"], batch["object_key"], batch["landed_ms"], batch["destination"]):
                try:
                    errors.append(_move(filesystem, f"{base}/{bucket}", key, landed_ms, destination, repeated))
                except OSError as error:  # one failed move must not stop the others
                    errors.append(f"{type(error).__name__}: {error}")
            yield batch.assign(moved=[error is None for error in errors], move_error=pd.Series(errors, dtype="object", index=batch.index))

    ordered = (spark.read.schema(MOVES).parquet(f"{folder}/planned").transform(spread, "bucket", "object_key")
               .sortWithinPartitions("bucket", "object_key", "landed_ms", "file_id"))
    ordered.mapInPandas(apply, f"{MOVES}, moved boolean, move_error string").write.mode("overwrite").parquet(f"{folder}/done")
    return spark.read.schema(f"{MOVES}, moved boolean, move_error string").parquet(f"{folder}/done")


def object_places(landed_files: DataFrame, journal: str) -> DataFrame:
    """Where each landed version lies after the journal's moves: its destination if it was moved, else its key."""
    spark = landed_files.sparkSession
    done = [f"{journal}/{run}/done" for run in fs.child_dirs(journal) if fs.exists(f"{journal}/{run}/done/_SUCCESS")]
    schema = f"{MOVES}, moved boolean, move_error string"
    moves = spark.read.schema(schema).parquet(*done) if done else spark.createDataFrame([], schema)
    moved = moves.filter("moved").groupBy("file_id").agg(F.max("destination").alias("destination"))
    return landed_files.select("file_id", "object_key").join(moved, "file_id", "left").select(
        "file_id", "object_key", F.coalesce("destination", "object_key").alias("location"), F.col("destination").isNotNull().alias("moved"))
