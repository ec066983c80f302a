"""Computing an intermediate result once when several later steps read it."""

import datetime as dt
import uuid
import weakref

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Folders that `materialize` wrote in this process.
_folders: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def materialize(df: DataFrame) -> DataFrame:
    """Computes `df` once for several later uses.

    With a checkpoint folder on shared storage (spark.checkpoint.dir) the
    result is written there as a Parquet table, in a new folder per call, and
    read back: the lineage is cut, so a lost executor never replays the
    upstream scan, and the input is computed only once (an eager RDD
    checkpoint would compute it twice). Without one it is kept in executor
    memory, spilling to disk.
    """
    spark = df.sparkSession
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        return df.persist()
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    path = f"{root.rstrip('/')}/tables/{stamp}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    stored = spark.read.schema(df.schema).parquet(path)
    _folders[stored] = path
    return stored


def discard(*tables: DataFrame) -> None:
    """Frees what `materialize` stored for these results. Call it once all that
    was worked out from them is stored itself."""
    for df in tables:
        path = _folders.pop(df, None)
        if path:
            folder = df.sparkSession._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).delete(folder, True)
        else:
            df.unpersist()


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """`df` marked for broadcast when it has at most `max_rows` rows, else
    unchanged so the planner joins it by shuffling. Use on a materialized
    frame: the count is then a cheap read."""
    return F.broadcast(df) if df.count() <= max_rows else df
