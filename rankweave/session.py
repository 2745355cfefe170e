"""Session helpers: checkpoint folder, partition counts and size checks."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder of the session.

    The folder comes from the SparkContext or from ``spark.checkpoint.dir``;
    iteration state is cut there so that losing an executor never forces a
    recomputation from the start.  On a cluster a job without a shared
    checkpoint folder fails early with a clear message; only a local-mode
    session, where every task runs on one machine, gets a fresh folder of
    its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"no checkpoint folder: set {CHECKPOINT_CONF} to a folder shared by the cluster")
        # A single-machine session: its own scratch folder is shared by all tasks.
        import tempfile

        configured = tempfile.mkdtemp(prefix="rankweave-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


MIN_ROWS_PER_PARTITION = 50_000


def partitions_for(rows: int, rows_per_partition: int, floor: int, least: int = MIN_ROWS_PER_PARTITION) -> int:
    """Partition count for ``rows`` rows: enough for ``rows_per_partition``
    rows each, and up to ``floor`` (the session's shuffle partitions) as long
    as each keeps at least ``least`` rows, so small tables are not cut into
    many tiny files."""
    needed = int(math.ceil(rows / max(1, rows_per_partition)))
    useful = min(floor, int(math.ceil(rows / least)))
    return max(1, needed, useful)


def cut(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the reliable checkpoint folder and cut its
    lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


class States:
    """The states of a loop, stored one after another below the checkpoint
    folder, as columns and compressed.

    A state may depend on the one before it and no other.  Once it is complete,
    the one before that is removed, so a long loop needs no more disk than a
    short one.  Only folders that this object has written are removed.

    Spark drops shuffle files once the driver's garbage collection finds them
    unused, which a driver with little to do may put off for half an hour.  So
    it is asked for now and then."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.folder = scratch_folder(spark, label)
        self.written: list[str] = []
        self.count = 0

    def store(self, df: DataFrame) -> DataFrame:
        path = f"{self.folder}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        self.written.append(path)
        self.count += 1
        if self.count % 4 == 0:
            self.spark._jvm.System.gc()
        while len(self.written) > 2:
            old = self.spark._jvm.org.apache.hadoop.fs.Path(self.written.pop(0))
            old.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(old, True)
        return self.spark.read.schema(df.schema).parquet(path)


def bucketed(df: DataFrame, cols: list[str], buckets: int, label: str = "links") -> DataFrame:
    """Store ``df`` as a bucketed parquet table in the checkpoint folder and
    read it back.

    Scans of the table report hash partitioning on ``cols``, so joins on
    those columns shuffle only the other side: the table itself is written
    once and never moved again."""
    spark = df.sparkSession
    root = ensure_checkpoint_dir(spark).rstrip("/")
    tag = uuid.uuid4().hex
    name = f"rankweave_{label}_{tag}"
    df.repartition(buckets, *cols).write.bucketBy(buckets, *cols).option("path", f"{root}/{name}").saveAsTable(name)
    return spark.table(name)


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder name inside the checkpoint folder for outputs a job
    writes and reads back within the same run."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/rankweave-{label}-{uuid.uuid4().hex}"


def new_version() -> str:
    """A name for one write; later writes sort after earlier ones."""
    import time

    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def finished_writes(spark: SparkSession, pattern: str) -> list[str]:
    """The folders matching ``pattern`` that a Spark write has finished, in
    order of their names."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    marks = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
    return sorted(str(mark.getPath().getParent()) for mark in marks)
