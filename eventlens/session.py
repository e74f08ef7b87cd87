"""Session helpers: the shared work folder and per-run scratch folders.

Jobs that cut lineage, checkpoint a stream or keep state write under the folder the
cluster names in ``spark.checkpoint.dir``; it must be shared storage that every executor
and the driver can reach.  Nothing here falls back to a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint dir)."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running "
            "jobs that checkpoint or keep state"
        )
    return folder.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable by pointing the context at the work folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(work_dir(spark) + "/rdd")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared work folder."""
    return f"{work_dir(spark)}/eventlens/{job}/{uuid.uuid4().hex}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def ship_with_tasks(module) -> None:
    """Pickle ``module``'s functions by value, so Python code run on executors (pandas
    UDFs, grouped-map functions) does not require this package installed there."""
    import sys

    from pyspark import cloudpickle

    mod = sys.modules[module] if isinstance(module, str) else module
    cloudpickle.register_pickle_by_value(mod)
