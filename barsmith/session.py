"""Session helpers: table paths, a shared work folder and a configured SparkSession."""

from __future__ import annotations

import hashlib
import os
import tempfile
import threading
import zipfile

from pyspark.sql import DataFrame, SparkSession

# Session settings every job relies on: UTC wall clock for timestamp_ntz data,
# adaptive execution for skewed shuffles, Arrow for pandas kernels and stream state
# kept on disk rather than in executor memory.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "barsmith",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


_SHIPPED: set[str] = set()
_SHIP_LOCK = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of ``spark``'s executors.

    The package is zipped once per application and handed to
    ``SparkContext.addPyFile``, which serves it from the driver to every
    executor.  The archive goes under the shared work folder when that is a
    plain file system path; otherwise (remote storage) it is a driver-side file
    that only the driver's file server reads.
    """
    sc = spark.sparkContext
    with _SHIP_LOCK:
        if sc.applicationId in _SHIPPED:
            return
        pkg_dir = os.path.dirname(os.path.abspath(__file__))
        root = work_root(spark)
        if "://" in root:
            folder = tempfile.mkdtemp(prefix="barsmith-pyfiles-")
        else:
            folder = os.path.join(root, "barsmith-pyfiles", sc.applicationId)
            os.makedirs(folder, exist_ok=True)
        archive = os.path.join(folder, "barsmith.zip")
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
            for base, _, files in os.walk(pkg_dir):
                for f in files:
                    if f.endswith((".py", ".sql")):
                        full = os.path.join(base, f)
                        zf.write(full, os.path.join("barsmith", os.path.relpath(full, pkg_dir)))
        sc.addPyFile(archive)
        _SHIPPED.add(sc.applicationId)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    ship_package(spark)
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables, stores and stream state.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local session without
    that setting gets a fresh private folder, since a local folder is then
    visible to every task.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
        if root:
            root = os.path.dirname(root.rstrip("/"))
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="barsmith-")
        spark.sparkContext.setCheckpointDir(root)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return root


def output_path(spark: SparkSession, name: str, base_dir: str) -> str:
    """Folder for the table ``name`` derived from the input tables at ``base_dir``.

    Tables and model stores go under the setting ``spark.barsmith.tables``, or
    under the shared work folder where it is unset.  Give it a lasting folder
    on clusters that clear their checkpoints.
    """
    place = base_dir if "://" in base_dir else os.path.abspath(base_dir)
    tag = hashlib.sha1(place.encode()).hexdigest()[:10]
    root = spark.conf.get("spark.barsmith.tables", None) or os.path.join(work_root(spark), "barsmith-tables")
    return os.path.join(root, f"{name}-{tag}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into reliable checkpoint storage (survives executor loss)."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(work_root(spark), "rdd-checkpoints"))
    return df.checkpoint(eager=True)
