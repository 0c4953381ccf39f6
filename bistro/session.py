"""Session helpers: a configured local session and the shared folder for job outputs.

Jobs never pick a machine-local folder on their own when running on a cluster. Lineage cuts and
intermediate tables go under the folder the cluster names in ``spark.checkpoint.dir``; only a
local-mode session without that setting gets a fresh folder under the system temp area.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "bistro") -> SparkSession:
    """A local session with the settings the operators assume: ANSI on, UTC, AQE, no UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Reads the checkpoint folder already set on the context or named by ``spark.checkpoint.dir``.
    Only when neither is set and the session runs in local mode does it create one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="bistro-checkpoint-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique output location under the shared folder."""
    base = shared_dir(spark)
    return f"{base.rstrip('/')}/bistro-{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint: materialise ``df`` in the shared folder and restart its lineage there.

    Used before iterative work (clustering) and wherever a result is read several times, so a lost
    executor costs a re-read of checkpoint files instead of a recomputation of the whole plan.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def table_path(data_dir: str, name: str) -> str:
    """Location of a landed table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet") if "://" not in data_dir else f"{data_dir.rstrip('/')}/{name}.parquet"
