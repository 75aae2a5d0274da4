"""Spark session defaults and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "tally", shuffle_partitions: int | None = None,
                  **extra: str) -> SparkSession:
    """Create (or fetch) a session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run time, and
    its skew handling splits the partitions of hot keys (one customer can hold a large
    share of all transactions).  Timestamps are interpreted in UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        # Keep-first de-duplication filters row_number() == 1 over rare copies that sit in
        # different files.  The window group limit would add a full map-side sort to drop
        # almost nothing before the shuffle, so it is switched off.
        "spark.sql.optimizer.windowGroupLimitThreshold": "-1",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra)
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a folder every executor can reach (HDFS, object store).
    Only when nothing is configured -- a local session in tests -- a fresh local folder
    is created and registered.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="tally-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for intermediate tables."""
    base = checkpoint_dir(spark)
    return os.path.join(base, f"{name}-{os.getpid()}-{next(_counter)}")


def _count():
    n = 0
    while True:
        n += 1
        yield n


_counter = _count()


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make the ``tally`` package importable in Python workers (like ``--py-files``).

    Jobs with pandas UDFs run library functions on executors.  When the package is not
    installed there, it is zipped once per application and added with ``addPyFile``.
    """
    import importlib.util
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _shipped:
        return
    if os.environ.get("TALLY_INSTALLED_ON_EXECUTORS") == "1":
        _shipped.add(app)
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    spec = importlib.util.find_spec("tally")
    if spec is None or not spec.origin:
        return
    archive = os.path.join(tempfile.mkdtemp(prefix="tally-pkg-"), "tally.zip")
    root = os.path.dirname(package_dir)
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(archive)
    _shipped.add(app)
