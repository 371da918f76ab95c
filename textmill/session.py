"""Session helpers: a recommended local session and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "textmill") -> SparkSession:
    """A session with the settings the jobs are tuned for (AQE on, UTC, no UI)."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present (a folder every executor can
    reach).  In local mode, where driver and executors share one machine, a
    fresh folder is made and registered when the setting is absent.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        path = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
        path = tempfile.mkdtemp(prefix="textmill-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def materialize(df):
    """``df.checkpoint()`` into the shared folder: computed once, lineage cut,
    and readable after an executor is lost."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique output folder for one run of ``job`` under the shared folder."""
    return os.path.join(shared_dir(spark), "textmill-runs", job, uuid.uuid4().hex)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    It is computed once, every executor can read it, and nothing has to be
    computed again when an executor is lost.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per application).

    Operators with pandas UDFs call this; the zipped package is distributed
    with ``addPyFile`` as for any Spark Python dependency.
    """
    import shutil

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="textmill-pkg-")
    archive = shutil.make_archive(os.path.join(staging, "textmill"), "zip",
                                  root_dir=os.path.dirname(pkg_dir), base_dir="textmill")
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
