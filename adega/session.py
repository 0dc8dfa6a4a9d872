"""Session helpers: building a local session and finding the shared work area.

On a cluster the shared folder is whatever ``spark.checkpoint.dir`` names; jobs
that must cut lineage or stage files put them below it, never in a
machine-local temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Delete checkpoint files once nothing refers to them; iterative jobs pin every round.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def local_session(
    app_name: str = "adega",
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(DEFAULT_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def sizing_conf(input_bytes: int, target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Shuffle and scan settings for an input of ``input_bytes``.

    Shuffle partitions are sized so each holds about ``target_partition_bytes``
    before adaptive coalescing merges small ones; scans split files into
    128 MB pieces. At 100 TB this gives about 400,000 shuffle partitions.
    """
    partitions = max(200, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(128 << 20),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
    }


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder.

    The folder is the one the cluster names in ``spark.checkpoint.dir`` (Spark
    creates a per-application subfolder below it). A local-mode session with
    no setting gets a fresh temporary folder, since its executors share the
    machine; any other session without the setting is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="adega-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def pin(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage.

    Used where a result is read several times or where recomputation could
    change it (sampled range bounds); it survives the loss of executors.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, setting ``fallback`` only when none is set."""
    if not spark.sparkContext.getCheckpointDir() and not spark.conf.get(
        "spark.checkpoint.dir", None
    ):
        spark.sparkContext.setCheckpointDir(fallback)
    return checkpoint_root(spark)


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name below the shared checkpoint folder for one run of a job."""
    return f"{checkpoint_root(spark).rstrip('/')}/adega/{name}-{uuid.uuid4().hex[:12]}"
