"""Session settings the library relies on, and the shared scratch location.

Jobs that cut lineage (global rankings) or write intermediate tables use the
folder that the cluster names in ``spark.checkpoint.dir``.  The library reads
that setting from the session and never invents a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

#: Session options that matter for correctness (time zone, ANSI arithmetic) and
#: for scale (adaptive execution re-plans joins and coalesces / splits skewed
#: shuffle partitions at runtime).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Streams that keep state hold it on local disk with bounded memory,
    # checkpointed with the query.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def apply_recommended_conf(spark: SparkSession) -> SparkSession:
    """Set the runtime options above on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Taken from the session: ``spark.checkpoint.dir`` (or the directory already
    set on the SparkContext).  When the session names none, a ``_checkpoints``
    folder beside the managed tables (``spark.sql.warehouse.dir``) is used, which
    every executor of a cluster can reach: checkpoints must survive the loss of
    an executor.
    """
    sc = spark.sparkContext
    location = sc.getCheckpointDir()
    if not location:
        location = spark.conf.get("spark.checkpoint.dir", None) or (
            spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        )
        sc.setCheckpointDir(location)
        location = sc.getCheckpointDir()
    return location.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """The rows of ``df``, computed once and kept in the shared checkpoint
    folder, so that neither a lost executor nor a second reader repeats the work."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/albaran-{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The rows of ``df``, written once to a new folder as a table: far smaller than
    a checkpoint, and readers take only the columns they need."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    """Number of partitions the session uses for shuffles."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def sizing_conf(input_bytes: int, cores: int, target_partition_bytes: int = 256 * 1024**2) -> dict[str, str]:
    """Partition sizing for a cluster with ``cores`` task slots reading
    ``input_bytes`` of raw lines.

    Scan splits of ``target_partition_bytes`` keep each task's input well
    inside executor memory; the initial shuffle partition count matches the
    number of scan splits (at least three waves of the cluster, at most 64k so
    shuffle bookkeeping stays bounded), and adaptive execution coalesces small
    partitions and splits skewed ones at runtime.  For 100 TB on 1,000
    executors of 8 cores this gives 256 MB splits and 64k shuffle partitions.
    """
    splits = max(1, -(-input_bytes // target_partition_bytes))
    shuffle = min(max(3 * cores, splits), 65536)
    return {
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(shuffle),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024**2),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(512 * 1024**2),
    }
