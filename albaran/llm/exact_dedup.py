"""Exact deduplication with a streaming query that remembers every text.

Documents land in a folder; a Structured Streaming aggregation reads each file
once and keeps, per digest of the text without white space, the best row (its
length, stable id and row locator) and the number of rows.  That state lives in
RocksDB on the executors' disks, is checkpointed to the shared folder and never
expires, so a document is recognised however much later its copy arrives.
Where a digest was hit more than once, the full bytes are compared as well.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from albaran.llm.text import documents, without_spaces
from albaran.session import checkpointed, scratch_path

STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # RocksDB otherwise reserves megabytes of disk per state partition up front.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # One memory budget for all state partitions of an executor, not one for each.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "128",
}


def land(docs: DataFrame, folder: str, digest: Callable[[Column], Column]) -> None:
    """Append the documents to the landing folder, each row with its digest,
    its length in code points and a locator that tells it from the rows of this
    and other landings: a hash of the landing's random name and the row's number."""
    name = F.lit(uuid.uuid4().hex)
    docs.select(
        F.struct("*").alias("doc"),
        digest(without_spaces("text")).alias("digest"),
        F.coalesce(F.char_length("text"), F.lit(0)).alias("length"),
        F.xxhash64(name, F.monotonically_increasing_id()).alias("locator"),
    ).write.mode("append").parquet(folder)


def absorb(spark: SparkSession, landing: str, memory: str) -> DataFrame:
    """Read what has landed since the last call into the keyed state in
    ``memory`` and return that state: digest, kept row, number of rows."""
    before = {key: spark.conf.get(key, None) for key in STATE_STORE}
    for key, value in STATE_STORE.items():
        spark.conf.set(key, value)
    try:
        rows = spark.readStream.schema(spark.read.parquet(landing).schema).parquet(landing)
        # the largest of (length, complement of the id, complement of the locator):
        # the longest original, then the smallest id; null ids lose
        best = F.max(F.struct("length", F.bitwise_not("doc.doc_id").alias("id"), F.bitwise_not("locator").alias("at")))
        query = (
            rows.groupBy("digest")
            .agg(best.alias("best"), F.count("*").alias("n"))
            .writeStream.format("noop")
            .outputMode("update")
            .option("checkpointLocation", memory)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        state = spark.read.format("statestore").load(memory)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value) if value else spark.conf.unset(key)
    best, n = (F.col("value")[f.name] for f in state.schema["value"].dataType.fields)
    return state.select(
        F.col("key.digest").alias("digest"),
        F.bitwise_not(best["id"]).alias("keep_id"),
        F.bitwise_not(best["at"]).alias("keep_at"),
        n.alias("group_size"),
    )


def _by_full_text(rows: DataFrame) -> DataFrame:
    """Groups of rows whose digests agree but whose texts do not: by the text itself."""
    best = F.max(F.struct("length", F.bitwise_not("doc.doc_id").alias("id"), F.bitwise_not("locator").alias("at")))
    return rows.groupBy("digest", without_spaces("doc.text").alias("full")).agg(
        best.alias("best"), F.count("*").alias("group_size")
    ).select(
        "digest", "full", F.bitwise_not("best.id").alias("keep_id"), F.bitwise_not("best.at").alias("keep_at"),
        "group_size",
    )


def mark_copies(docs: DataFrame, digest: Callable[[Column], Column] = lambda t: F.sha2(t, 256)) -> DataFrame:
    """Each row as ``doc`` with ``digest``, ``keep_id``, ``group_size`` and ``kept``.

    Texts are equal when they agree without white space; null counts as empty.
    Of equal texts the longest original stays, then the smallest doc_id; of
    rows repeated with one doc_id, exactly one.
    """
    spark = docs.sparkSession
    landing = scratch_path(spark, "landing")
    land(docs, landing, digest)
    groups = absorb(spark, landing, scratch_path(spark, "dedup-state"))
    rows = spark.read.parquet(landing)

    hits = rows.join(groups.where("group_size > 1").select("digest"), "digest")
    full = without_spaces("doc.text")
    compared = hits.groupBy("digest").agg(F.min(full).alias("a"), F.max(full).alias("b"))
    clashes = checkpointed(compared.where("a != b").select("digest"))
    marked = rows.join(groups, "digest", "left")
    if not clashes.isEmpty():
        apart = rows.join(clashes, "digest")
        exact = apart.withColumn("full", full).join(_by_full_text(apart), ["digest", "full"]).drop("full")
        marked = marked.join(clashes, "digest", "left_anti").unionByName(exact)
    return marked.select("doc", "digest", "keep_id", "group_size", (F.col("locator") == F.col("keep_at")).alias("kept"))


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays for it."""
    return mark_copies(documents(spark, folder).select("doc_id", "text")).select(
        "doc.doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")
    )
