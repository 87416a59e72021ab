"""Session helpers: where jobs may write scratch output."""

import gc
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
#: So many numbers take about 100 MB in an executor.
MOST_SENT = 4_000_000


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for scratch output that every executor can read.

    It is ``spark.checkpoint.dir`` when the session names one, else the
    checkpoint directory set on the Spark context. A local session with
    neither gets a fresh temporary folder as its checkpoint directory; a
    cluster session with neither is refused, since a machine-local folder is
    not shared.
    """
    base = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if base:
        return base.rstrip("/")
    context = spark.sparkContext
    base = context.getCheckpointDir()
    if base:
        return base.rstrip("/")
    if context.master.startswith("local"):
        context.setCheckpointDir(tempfile.mkdtemp(prefix="stockyard-"))
        return context.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        f"{CHECKPOINT_DIR_CONF} is not set: name a folder on shared storage that every executor can reach"
    )


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared folder for one run's output."""
    return f"{shared_dir(spark)}/stockyard/{purpose}-{uuid.uuid4().hex}"


def materialize(df, purpose: str):
    """Write ``df`` once as Parquet under the shared folder and return it read back.

    Used to share a small intermediate between several branches of a plan and to
    cut long lineage: later stages read the files instead of recomputing.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, purpose)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_ids(ids: DataFrame) -> DataFrame:
    """``ids``, a column of whole numbers, written once and then sent to every executor where there are at most ``MOST_SENT``.

    A large table joined with them stays where it is, while Spark may deal out all of it
    before it learns how few they are.
    """
    ids = materialize(ids, "ids")
    return F.broadcast(ids) if ids.count() <= MOST_SENT else ids


def release_shuffles(spark: SparkSession) -> None:
    """Frees the disk that shuffles of finished tables take.

    Spark deletes their files once the driver's JVM finds them unused, which can take so
    long that the shuffles of a long job pile up. This makes it look now.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()
