"""Idempotent micro-batch sinks for Structured Streaming jobs.

``foreachBatch`` may run a micro-batch again after a failure (same batch id,
same rows). Writing each batch to its own ``batch_id=<n>`` folder in overwrite
mode makes a replay replace, not duplicate, its output; with the query's
checkpoint this gives exactly-once results.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class BatchFolderSink:
    """Append-style sink: every micro-batch's rows, replay-safe."""

    def __init__(self, folder: str):
        self.folder = folder

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.folder}/batch_id={batch_id}")

    def read(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.folder).drop("batch_id")


class KeyedUpdateSink:
    """Sink for update-mode aggregates: the current row of a key is its latest update.

    Each micro-batch writes the keys it updated; reading takes, per key, the row
    from the highest batch id (a grouped aggregate, reduced map-side).
    :meth:`compact` snapshots the current rows up to the latest batch; reads
    then start from the newest snapshot and only scan the batches after it
    (partition pruning on ``batch_id``), so reads stay cheap on long streams.
    With ``compact_every`` the running stream does so after every that many batches.
    """

    def __init__(self, folder: str, keys: list[str], compact_every: int | None = None):
        self.folder = folder
        self.keys = keys
        self.compact_every = compact_every
        self.snapshots = f"{folder.rstrip('/')}_snapshots"

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.folder}/batch_id={batch_id}")
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            self.compact(df.sparkSession)

    def _latest_snapshot(self, spark: SparkSession) -> int | None:
        jvm = spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.snapshots)
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(path):
            return None
        done = [st.getPath().getName() for st in fs.listStatus(path)]
        ids = [int(n.split("=", 1)[1]) for n in done if n.startswith("upto=")]
        return max(ids) if ids else None

    def read(self, spark: SparkSession) -> DataFrame:
        log = spark.read.parquet(self.folder)
        upto = self._latest_snapshot(spark)
        if upto is not None:
            snap = spark.read.parquet(f"{self.snapshots}/upto={upto}") \
                .withColumn("batch_id", F.lit(upto))
            log = snap.unionByName(log.filter(F.col("batch_id") > upto).select(*snap.columns))
        values = [c for c in log.columns if c not in self.keys and c != "batch_id"]
        latest = log.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
        return latest.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values])

    def compact(self, spark: SparkSession) -> int:
        """Write the current rows as a snapshot up to the newest batch; return its id.

        The snapshot is written under a temporary name and renamed when complete,
        so readers never pick up a half-written one.
        """
        upto = spark.read.parquet(self.folder).agg(F.max("batch_id")).first()[0]
        jvm = spark.sparkContext._jvm
        done = jvm.org.apache.hadoop.fs.Path(f"{self.snapshots}/upto={upto}")
        fs = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(done):
            tmp = f"{self.snapshots}/_writing-{uuid.uuid4().hex[:12]}"
            self.read(spark).write.parquet(tmp)
            if not fs.rename(jvm.org.apache.hadoop.fs.Path(tmp), done):
                raise OSError(f"could not move {tmp} to {done}")
        return upto
