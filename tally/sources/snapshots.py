"""The run-snapshot store.

Every ETL run writes its whole clean result as one snapshot, and earlier snapshots stay.
Layout under a root folder (a shared file system or object store)::

    root/run_id=<run_id>/part-*.parquet        published snapshots, one folder per run
    root/_attempts/<run_id>/<attempt>/...      in-progress writes, hidden from readers
    root/_runs/<run_id>.json                   commit record of a published run
    root/_rewrites/<name>/run_id=<run_id>/...  runs rewritten by maintenance jobs
    root/_manifest/<number>.json               rewritten runs and their folders, withdrawn and retired runs

A run is written into a private attempt folder and published by renaming that folder to
``run_id=<run_id>`` once Spark's job commit has finished, so readers never see a partial
snapshot.  An attempt stopped by a crash or lost executors leaves only its attempt folder,
which readers ignore (names starting with ``_`` are hidden) and a resumed run never reuses.
Folder renames are atomic on HDFS and local disks; on an object store without atomic
renames, write through a committer that publishes on job commit instead.

Maintenance jobs rewrite any number of runs at once.  They write the new files beside the old
ones and then add one manifest, which readers follow, so a reader sees the old or the new
history as a whole.  A job that stops earlier leaves files that nobody reads.  One
maintenance job may run at a time; ETL runs may be added meanwhile.  A withdrawn run keeps its
files, which readers pass over until it is restored.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tally.schema import CLEAN_COLUMNS, RUN_ID_FORMAT, SNAPSHOT_SCHEMA
from tally.sources.files import HadoopFiles


class SnapshotExistsError(RuntimeError):
    """The run id was already written."""


def new_run_id(now: datetime | None = None) -> str:
    """Run id from the UTC start time, ``yyyyMMdd_HHmmss``."""
    return (now or datetime.now(timezone.utc)).strftime(RUN_ID_FORMAT)


class SnapshotStore:
    """Append-only store of run snapshots under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._fs = HadoopFiles(spark, self.root)

    def run_folder(self, run_id: str) -> str:
        return f"{self.root}/run_id={run_id}"

    def is_published(self, run_id: str) -> bool:
        return self._fs.exists(f"run_id={run_id}")

    def published_runs(self) -> list[str]:
        """Runs that readers see."""
        withdrawn = current_manifest(self._fs)[0].withdrawn
        return sorted(n.split("=", 1)[1] for n in self._fs.list_names() if n.startswith("run_id=") and n.split("=", 1)[1] not in withdrawn)

    def write(self, df: DataFrame, run_id: str, sort: bool = True) -> str:
        """Write ``df`` as snapshot ``run_id`` and publish it; a reused id is an error.

        Rows are range-partitioned and sorted by (transaction_date, transaction_id), so
        each file covers a narrow date range and Parquet min/max statistics let date
        filters skip files.
        """
        if self.is_published(run_id):
            raise SnapshotExistsError(f"run {run_id} was already written under {self.root}")
        attempt = uuid.uuid4().hex
        staging = f"{self.root}/_attempts/{run_id}/{attempt}"
        out = df.select(*CLEAN_COLUMNS)
        if sort:
            out = out.repartitionByRange("transaction_date", "transaction_id").sortWithinPartitions(
                "transaction_date", "transaction_id")
        out.write.mode("errorifexists").parquet(staging)
        if self.is_published(run_id):
            raise SnapshotExistsError(f"run {run_id} was published by another writer")
        if not self._fs.rename(self._fs.path("_attempts", run_id, attempt), self._fs.path(f"run_id={run_id}")):
            raise RuntimeError(f"could not publish run {run_id}")
        return self.run_folder(run_id)

    def write_quarantine(self, df: DataFrame, run_id: str) -> None:
        """Write the removed rows of a run that is not published yet under ``_quarantine``.

        What a stopped attempt left there is set aside among the run's attempts."""
        attempt, folder = uuid.uuid4().hex, ("_quarantine", f"run_id={run_id}")
        df.write.mode("errorifexists").parquet(f"{self.root}/_attempts/{run_id}/quarantine-{attempt}")
        self._fs.mkdirs("_quarantine")
        if self._fs.exists(*folder):
            self._fs.rename(self._fs.path(*folder), self._fs.path("_attempts", run_id, f"stopped-{attempt}"))
        if not self._fs.rename(self._fs.path("_attempts", run_id, f"quarantine-{attempt}"), self._fs.path(*folder)):
            raise RuntimeError(f"could not store the quarantine of run {run_id}")

    def record(self, run_id: str, report: dict) -> None:
        """Store the run report next to the snapshot, marking the run complete."""
        self._fs.mkdirs("_runs")
        self._fs.write_text(json.dumps(report, default=str), "_runs", f"{run_id}.json")

    def scan(self, withdrawn: bool = False) -> DataFrame:
        """Every published snapshot as one table with its ``run_id``, with or without the withdrawn runs."""
        return scan_snapshots(self.spark, self.root, withdrawn)

    def rewritten_runs(self) -> set[str]:
        """Runs whose current files a maintenance job wrote."""
        return set(current_manifest(self._fs)[0].rewritten)

    def replace_runs(self, runs: list[str], rows: DataFrame, rows_per_file: int = 5_000_000, retired: bool | None = None) -> None:
        """Make ``rows`` (with ``run_id``) all that the store holds of ``runs``, in one step for readers.

        ``run_id`` may be an array: such a row is shuffled once and then written to each of its runs.
        ``retired`` says whether the runs now lack rows that other runs make up for; by default that stays as it is."""
        manifest, number = current_manifest(self._fs)
        folder = f"_rewrites/{uuid.uuid4().hex}"
        rows = rows.select(*CLEAN_COLUMNS, "run_id")
        if isinstance(rows.schema["run_id"].dataType, ArrayType):
            rows = rows.repartitionByRange("transaction_date", "transaction_id").withColumn("run_id", F.explode("run_id"))
        else:
            rows = rows.repartitionByRange("run_id", "transaction_date", "transaction_id")
        (rows.sortWithinPartitions("run_id", "transaction_date", "transaction_id")
         .write.option("maxRecordsPerFile", rows_per_file).partitionBy("run_id").parquet(f"{self.root}/{folder}"))
        marked = manifest.retired
        if retired is not None:
            marked = [r for r in marked if r not in runs] + (list(runs) if retired else [])
        self._switch(Manifest(manifest.rewritten | dict.fromkeys(runs, folder), manifest.withdrawn, marked), number)

    def withdraw(self, run_id: str) -> None:
        """Hide a run from all readers in one step; :meth:`restore` brings it back.

        A retired run cannot be withdrawn, since later runs' rows were dropped in favour of its own."""
        manifest, number = current_manifest(self._fs)
        if run_id not in self.published_runs():
            raise ValueError(f"run {run_id} is not in the store under {self.root}")
        if run_id in manifest.retired:
            raise ValueError(f"run {run_id} is retired: older runs no longer hold the rows that would take its place")
        self._switch(replace(manifest, withdrawn=[*manifest.withdrawn, run_id]), number)

    def restore(self, run_id: str) -> None:
        """Show a withdrawn run again."""
        manifest, number = current_manifest(self._fs)
        if run_id not in manifest.withdrawn:
            raise ValueError(f"run {run_id} is not withdrawn from the store under {self.root}")
        self._switch(replace(manifest, withdrawn=[r for r in manifest.withdrawn if r != run_id]), number)

    def write_successor(self, rows: DataFrame, root: str) -> SnapshotStore:
        """Write a new store under ``root`` with ``rows`` for all stored runs, withdrawn ones included.

        It takes over the run reports and which runs are withdrawn or retired, and appears under
        ``root`` in one step.  This store stays as it is."""
        draft = SnapshotStore(self.spark, f"{root.rstrip('/')}-draft-{uuid.uuid4().hex}")
        rows.select(*CLEAN_COLUMNS, "run_id").write.partitionBy("run_id").parquet(draft.root)
        manifest, _ = current_manifest(self._fs)
        for run_id in [*self.published_runs(), *manifest.withdrawn]:
            draft._fs.mkdirs(f"run_id={run_id}")
        draft._fs.mkdirs("_runs")
        for name in self._fs.list_names("_runs"):
            draft._fs.write_text(self._fs.read_text("_runs", name), "_runs", name)
        draft._switch(replace(manifest, rewritten={}), 0)
        new = SnapshotStore(self.spark, root)
        if new._fs.exists() or not new._fs.rename(draft._fs.path(), new._fs.path()):
            raise RuntimeError(f"could not publish the new store under {root}")
        return new

    def _switch(self, manifest: Manifest, number: int) -> None:
        """Make readers follow ``manifest``, which was derived from manifest ``number``."""
        self._fs.mkdirs("_manifest")
        draft = f"_draft-{uuid.uuid4().hex}"
        self._fs.write_text(json.dumps(asdict(manifest)), "_manifest", draft)
        name = f"{number + 1:09d}.json"
        if self._fs.exists("_manifest", name) or not self._fs.rename(self._fs.path("_manifest", draft), self._fs.path("_manifest", name)):
            raise RuntimeError(f"another maintenance job changed the store under {self.root}")


@dataclass(frozen=True)
class Manifest:
    """What maintenance jobs changed: the folder of each rewritten run, and the withdrawn and retired runs."""

    rewritten: dict[str, str] = field(default_factory=dict)
    withdrawn: list[str] = field(default_factory=list)
    retired: list[str] = field(default_factory=list)


def current_manifest(files: HadoopFiles) -> tuple[Manifest, int]:
    """The manifest that readers follow, and its number."""
    names = [n for n in files.list_names("_manifest") if not n.startswith("_")]
    return (Manifest(**json.loads(files.read_text("_manifest", names[-1]))), int(names[-1].split(".")[0])) if names else (Manifest(), 0)


def _quoted(runs: list[str]) -> str:
    return ", ".join("'" + run.replace("\\", "\\\\").replace("'", "\\'") + "'" for run in runs)


def snapshot_parts(spark: SparkSession, root: str, withdrawn: bool = False) -> list[tuple[str, str]]:
    """The folders that hold the store's current rows, each with the SQL condition on ``run_id`` for them."""
    manifest, _ = current_manifest(HadoopFiles(spark, root))
    hidden = set() if withdrawn else set(manifest.withdrawn)
    elsewhere = sorted(hidden | set(manifest.rewritten))
    parts = [(root, f"run_id NOT IN ({_quoted(elsewhere)})" if elsewhere else "true")]
    for folder in sorted(set(manifest.rewritten.values())):
        runs = sorted(r for r, f in manifest.rewritten.items() if f == folder and r not in hidden)
        if runs:
            parts.append((f"{root}/{folder}", f"run_id IN ({_quoted(runs)})"))
    return parts


def scan_snapshots(spark: SparkSession, root: str, withdrawn: bool = False) -> DataFrame:
    """Read all current snapshots under ``root`` (partition folders ``run_id=...``).

    The schema is fixed rather than inferred, and ``run_id`` stays a string.
    """
    tables = [spark.read.schema(SNAPSHOT_SCHEMA).option("basePath", folder).parquet(folder).where(condition).select(*CLEAN_COLUMNS, "run_id")
              for folder, condition in snapshot_parts(spark, root.rstrip("/"), withdrawn)]
    rows = tables[0]
    for table in tables[1:]:
        rows = rows.unionByName(table)
    return rows


def snapshots_up_to(snapshots: DataFrame, as_of_run: str) -> DataFrame:
    """Keep rows of runs at or before ``as_of_run`` (string order of run ids).

    On a partitioned store the filter prunes whole run folders.
    """
    return snapshots.where(F.col("run_id") <= F.lit(as_of_run))
