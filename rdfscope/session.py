"""Session helpers: where jobs keep intermediate tables and write their outputs.

Intermediate tables and job outputs live under the folder that the session
names in ``spark.checkpoint.dir``, which must be storage that every executor
can reach. Only a session on one machine may leave it unset; they then go
below its warehouse folder.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's folder for reliable checkpoints, on shared storage."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        folder = sc.getConf().get("spark.checkpoint.dir")
        if not folder and not sc.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors can reach")
        sc.setCheckpointDir(folder or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints")
    return sc.getCheckpointDir()


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A path that does not exist yet, under the checkpoint folder, for one job run."""
    return f"{checkpoint_dir(spark).rstrip('/')}/outputs/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the reliable checkpoint folder and cut its lineage.

    Used where a plan would otherwise be evaluated twice with different
    results (sampled range bounds) and where a long lineage would make a
    lost executor expensive to recover. The frame is persisted while its
    checkpoint is written, so the plan runs once rather than once for the
    eager count and again for the checkpoint files. The partitioning of
    ``df`` is kept.
    """
    checkpoint_dir(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return kept.checkpoint(eager=True)
    finally:
        kept.unpersist()


class Workspace:
    """Intermediate Parquet tables of one run, in a new folder on shared storage.

    A table is computed once, compressed, and read back with column pruning;
    a lost executor costs a re-read. ``drop`` removes a table that this
    workspace wrote and that no later step reads.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        self._spark = spark
        self._folder = new_output_dir(spark, name)
        self._written: list[tuple[DataFrame, str]] = []

    def store(self, df: DataFrame) -> DataFrame:
        path = f"{self._folder}/table-{len(self._written)}"
        df.write.parquet(path, compression="zstd")
        table = self._spark.read.schema(df.schema).parquet(path)
        self._written.append((table, path))
        return table

    def drop(self, table: DataFrame) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(next(p for t, p in self._written if t is table))
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)
