"""Continuous loading of dump files into a stored catalog.

A file stream over the incoming folder is used only to discover new files
(``binaryFile`` with just the path selected, so file content is not read by
the stream). Each micro-batch takes all files that are waiting and appends them
at once, with the result of one append per file in order of their names. The
stream's checkpoint records which files are done, so a restart skips them. An
append shows all its rows by one commit: a micro-batch that stopped before it is
replayed on the catalog it began with, and one that stopped after it adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfscope.sources import catalog as C
from shelfscope.sources.dump import read_dump_text

# The fixed schema of Spark's binaryFile source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def start_dump_loader(spark: SparkSession, incoming: str, catalog_root: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Watch ``incoming`` and its subfolders for dump text files and append each to ``catalog_root``."""
    files = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA) \
        .option("recursiveFileLookup", "true").load(incoming).select("path")

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        paths = [r.path for r in batch.collect()]  # one row per new file, not data
        if paths:
            C.append_catalog(spark, read_dump_text(spark, paths), catalog_root, file_by_file=True)

    writer = files.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now \
        else writer.trigger(processingTime="1 minute")
    return writer.start()


def products_with_group_names(spark: SparkSession, catalog_root: str) -> DataFrame:
    """The catalog's products with their group names (NULL when the group is missing)."""
    t = C.read_catalog(spark, catalog_root)
    groups = t["product_group"].select("group_id", F.col("name").alias("group_name"))
    return t["product"].join(groups, "group_id", "left") \
        .select("asin", "title", "salesrank", "group_name")

