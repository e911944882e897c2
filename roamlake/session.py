"""Session-level settings the jobs read: the shared folder for written state."""

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Jobs write lineage cuts, stream checkpoints and their outputs' staging
    there, so the folder must be visible to every executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        path = jdir.get() if jdir.isDefined() else None
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder shared by all executors"
        )
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, setting ``fallback`` only when none is set."""
    try:
        return shared_dir(spark)
    except RuntimeError:
        spark.conf.set("spark.checkpoint.dir", fallback)
        spark.sparkContext.setCheckpointDir(fallback)
        return shared_dir(spark)


def cut_lineage(df, label: str):
    """Write ``df`` once to the shared folder and return a DataFrame reading it back.

    Used where one intermediate feeds several branches of a plan: each branch
    then scans the written table instead of recomputing its lineage, and a
    lost executor recomputes from the table, not from the raw feed.  The table
    is removed when the application ends.  Raises when the session names no
    shared folder.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/roamlake-{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    delete_at_exit(spark, path)
    return spark.read.schema(df.schema).parquet(path)


def delete_at_exit(spark: SparkSession, path: str) -> None:
    """Have a folder that this run wrote removed when the application ends."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)
