"""Session settings every job relies on, and the shared folder jobs write into."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import SparkSession

# Settings the JSON rules depend on: UTC wall times, last-wins duplicate JSON keys (as in
# Python's json module), and adaptive execution for skewed keys and small shuffles.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Keeps the state of streams on disk, so that it may outgrow an executor's memory.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the catalog jobs need, and ship this package to executors."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)
    ship_package(spark)
    return spark


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Add a zip of this package to the SparkContext once, so Python workers can import it."""
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="shelfwise-pkg-")
    archive = shutil.make_archive(os.path.join(out_dir, "shelfwise"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir=os.path.basename(package_dir))
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, staging and job tables.

    Uses the cluster's ``spark.checkpoint.dir``. Only when it is unset (a local session) does it
    create a fresh local folder and register it as the checkpoint directory.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not configured:
        configured = tempfile.mkdtemp(prefix="shelfwise-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared root for one run of one job."""
    root = shared_root(spark)
    return f"{root}/{label}-{uuid.uuid4().hex[:12]}"


_STEPS: ContextVar[list[str] | None] = ContextVar("steps", default=None)


def staged(df, label: str):
    """``df`` written once as Parquet in the shared folder and read back.

    Cuts the lineage in a way that survives lost executors, and gives the planner the table's true
    size, so that it broadcasts small tables and sorts large ones.
    """
    path = new_run_dir(df.sparkSession, label)
    if (steps := _STEPS.get()) is not None:
        steps.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def staged_result(job: Callable, label: str):
    """The DataFrame that ``job()`` returns, staged; then removes the tables that the job staged on its way.

    Nothing else may read those tables later. If the job fails, they stay for a look at what went wrong.
    """
    steps: list[str] = []
    outer = _STEPS.set(steps)
    try:
        result = job()
    finally:
        _STEPS.reset(outer)
    result = staged(result, label)
    context = result.sparkSession.sparkContext
    for step in steps:
        path = context._jvm.org.apache.hadoop.fs.Path(step)
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
    return result
