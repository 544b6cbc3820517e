"""Sources, state folders and batch writers shared by the streaming jobs."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from encore.session import checkpoint_root

BATCH = "_batch"


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def stream_path(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch.

    File streams watch a folder or a glob; a single file is watched through
    a glob that matches only it.
    """
    if _is_file(spark, path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_stream(spark: SparkSession, path: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_path(spark, path))


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """Folder of one job's checkpoint and output, stable for the same source."""
    digest = hashlib.sha1(source.encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/streams/{job}-{digest}"


def drain(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish; re-raise its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(str(error))


def write_batch_partition(df: DataFrame, path: str, batch_id: int, *within: str) -> None:
    """Write one micro-batch's rows as its own partition, of ``within`` if given, replacing a replay."""
    (
        df.withColumn(BATCH, F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*within, BATCH)
        .parquet(path)
    )


def read_output(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows a job wrote so far, or none when it has written nothing yet."""
    if _exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
