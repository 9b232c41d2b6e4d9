"""Session-level helpers: where durable intermediate results go.

Loads cut their lineage at step boundaries so that surrogate ids, once
given, never change and a lost executor never forces a recomputation of
earlier steps.  They do so by writing each step's rows as Parquet into the
folder the cluster names in ``spark.checkpoint.dir`` (a shared file
system) and reading them back, and write
their result tables under ``spark.freightdesk.output.dir`` or, when that is
unset, next to the checkpoints.  A folder under ``/tmp`` is only made for a
local-mode session that names no checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

OUTPUT_CONF = "spark.freightdesk.output.dir"


def _local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder, taken from the session's settings."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not conf:
        if not _local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder; loads checkpoint their steps")
        conf = tempfile.mkdtemp(prefix="freightdesk-checkpoints-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and return the stable copy.

    One write job, then a lazy columnar read: unlike an eager ``checkpoint``
    the plan is not computed twice, and the copy survives lost executors.
    Reading the same files again gives the same partitions in the same
    order, which keeps surrogate ids assigned over the copy stable.
    """
    spark = df.sparkSession
    path = _step_path(spark)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def materialize_counted(df: DataFrame) -> tuple[DataFrame, int]:
    """``materialize`` that also returns the number of rows written.

    The count is observed during the write itself, so no second job runs.
    """
    spark = df.sparkSession
    path = _step_path(spark)
    obs = Observation(f"rows-{uuid.uuid4().hex}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path), int(obs.get["rows"])


def _step_path(spark: SparkSession) -> str:
    return f"{checkpoint_dir(spark).rstrip('/')}/freightdesk-steps/{uuid.uuid4().hex}"


def output_root(spark: SparkSession) -> str:
    """Folder under which load runs write their result tables."""
    out = spark.conf.get(OUTPUT_CONF, None)
    if out:
        return out.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/freightdesk-output"


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never reused folder for one run's tables."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{output_root(spark)}/{label}-{stamp}-{uuid.uuid4().hex[:8]}"
