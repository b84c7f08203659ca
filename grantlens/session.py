"""Session-level settings the library reads rather than sets."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for intermediate tables, stream progress and exports.

    It is the folder named by ``spark.checkpoint.dir`` (or set on the context).
    When the session names none, the library uses a folder under the session's
    table warehouse (``spark.sql.warehouse.dir``), which a cluster configures on
    shared storage, and registers it as the checkpoint folder.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        sc.setCheckpointDir(f"{base}/_grantlens_checkpoints")
        path = sc.getCheckpointDir()
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """A fresh, unused path under the shared folder (nothing is created yet)."""
    return f"{shared_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


class Scratch:
    """The intermediate folders one job run creates, so the run can remove them.

    Only folders made by ``stored`` with this object are ever removed, and only
    once the job has written the result that depended on them.
    """

    def __init__(self) -> None:
        self.paths: list[str] = []

    def remove(self, spark: SparkSession) -> None:
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        for path in self.paths:
            hpath = jvm.org.apache.hadoop.fs.Path(path)
            hpath.getFileSystem(conf).delete(hpath, True)
        self.paths = []


def stored(df: DataFrame, prefix: str, scratch: Scratch | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a fresh shared folder and read it back.

    Cuts the lineage like ``checkpoint()``, but the intermediate is compressed,
    column-pruned on later reads and readable by every executor. With a
    ``scratch`` the folder is recorded so the job can remove it when done.
    """
    path = new_folder(df.sparkSession, prefix)
    df.write.parquet(path)
    if scratch is not None:
        scratch.paths.append(path)
    return df.sparkSession.read.parquet(path)


def replace_partitions(df: DataFrame, path: str, *columns: str) -> None:
    """Write ``df`` partitioned by ``columns``, replacing only the partitions it has rows for."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*columns).parquet(path))
