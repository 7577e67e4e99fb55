"""View snapshots: current and history views without a table format.

Overwriting a Parquet folder that the same plan reads fails and can leave
it empty, and dynamic partition overwrite leaves stale rows behind when a
key moves partition.  So every refresh of a current view writes a complete
new snapshot folder ``<view_root>/snapshots/<stamp>__<id>``; the newest
snapshot whose write committed (Spark's ``_SUCCESS`` marker) is the view.
A failed refresh therefore never damages the view readers see.  A small
marker file records the newest raw batch a snapshot covers, so the next
refresh reads only newer batches.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lakeloom.sinks import fs
from lakeloom.sinks.raw import MAX_RECORDS_PER_FILE

SNAPSHOTS = "snapshots"
MARKER = "_lakeloom_snapshot.json"


@dataclass(frozen=True)
class Snapshot:
    path: str
    covered_stamp: str | None
    row_count: int | None
    schema_json: str | None = None
    batches: int | None = None


class ViewStore:
    """The snapshots of one view under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def snapshots_dir(self) -> str:
        return f"{self.root}/{SNAPSHOTS}"

    def committed(self) -> list[str]:
        names = fs.list_dirs(self.spark, self.snapshots_dir)
        return [f"{self.snapshots_dir}/{n}" for n in names
                if fs.exists(self.spark, f"{self.snapshots_dir}/{n}/_SUCCESS")]

    def latest(self) -> Snapshot | None:
        """The newest committed snapshot, checking from the newest name down."""
        for name in reversed(fs.list_dirs(self.spark, self.snapshots_dir)):
            path = f"{self.snapshots_dir}/{name}"
            if fs.exists(self.spark, f"{path}/_SUCCESS"):
                meta = json.loads(fs.read_text(self.spark, f"{path}/{MARKER}") or "{}")
                return Snapshot(path, meta.get("covered_stamp"), meta.get("row_count"), meta.get("schema"),
                                meta.get("batches"))
        return None

    def read(self) -> DataFrame | None:
        """The newest committed snapshot (an empty one reads as zero rows)."""
        snap = self.latest()
        if snap is None:
            return None
        reader = self.spark.read
        if snap.schema_json:
            reader = reader.schema(T.StructType.fromJson(json.loads(snap.schema_json)))
        return reader.parquet(snap.path)

    def write(self, df: DataFrame, run_stamp: str, partition_by: Sequence[str] = (),
              meta: dict | Callable[[], dict] | None = None) -> Snapshot:
        """Write ``df`` as the newest snapshot and return it.

        ``meta`` (or a callable giving it once the data is written, e.g. from
        an ``Observation``) is stored beside the data; ``covered_stamp`` in it
        is the newest raw batch the snapshot includes.
        """
        return self._write(f"{run_stamp}__{uuid.uuid4().hex[:8]}", df, partition_by, meta)

    def write_after(self, snapshot: Snapshot, df: DataFrame, partition_by: Sequence[str] = ()) -> Snapshot:
        """Write a corrected copy of ``snapshot``: newer than it, covering the same batches."""
        name = snapshot.path.rsplit("/", 1)[-1]
        return self._write(f"{name}_{uuid.uuid4().hex[:4]}", df, partition_by,
                           {"covered_stamp": snapshot.covered_stamp, "batches": snapshot.batches})

    def _write(self, name: str, df: DataFrame, partition_by: Sequence[str],
               meta: dict | Callable[[], dict] | None) -> Snapshot:
        path = f"{self.snapshots_dir}/{name}"
        (df.write.mode("errorifexists").option("maxRecordsPerFile", str(MAX_RECORDS_PER_FILE))
         .partitionBy(*partition_by).parquet(path))
        info = meta() if callable(meta) else dict(meta or {})
        # Partition columns come last when read back, so the stored schema does too.
        fields = [f for f in df.schema.fields if f.name not in partition_by]
        fields += [df.schema[c] for c in partition_by]
        info["schema"] = T.StructType(fields).json()
        fs.write_text(self.spark, f"{path}/{MARKER}", json.dumps(info))
        return Snapshot(path, info.get("covered_stamp"), info.get("row_count"), info["schema"], info.get("batches"))


def write_history(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace the history view folder with ``df`` (all versions, all copies)."""
    (df.write.mode("overwrite").option("maxRecordsPerFile", str(MAX_RECORDS_PER_FILE))
     .option("partitionOverwriteMode", "static").partitionBy(*partition_by).parquet(path))
