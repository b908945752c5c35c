"""Running file-backed streams to completion with exactly-once, restartable outputs.

Each stream keeps its progress in a checkpoint folder. Micro-batch handlers
write every output of batch ``b`` to ``.../batch=<b>`` with overwrite, so a
batch re-run after a failure replaces its own earlier partial output instead
of adding to it; and a committed batch is never replayed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def file_stream(spark: SparkSession, data_dir: str, name: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """A streaming read of the Parquet table ``name`` (new files become new batches)."""
    reader = spark.readStream.schema(schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # A pattern that matches this name alone: a stream takes a single file only by a pattern.
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parque[t]")


def batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's output, replacing any earlier attempt of the same batch."""
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def run_to_completion(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    name: str,
) -> None:
    """Process everything available now, then stop (restarting resumes after the last commit)."""
    query = (
        stream.writeStream.queryName(name)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_batches(spark: SparkSession, root: str, schema: T.StructType, after: int | None = None) -> DataFrame:
    """All batch outputs under ``root``, or those of batches later than ``after`` (empty when none was written)."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema)
    found = spark.read.schema(schema).parquet(root)
    if after is not None:
        found = found.where(F.col("batch") > after)
    return found.drop("batch")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``; a store that can't be read raises its error."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)
