"""Spark session settings the jobs rely on."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every hostlens job expects.  ANSI mode stays on (Spark's default), so
# the library divides with try_divide wherever a zero divisor is possible.
JOB_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Capped per-stratum sampling keeps up to 10,000 rows per stratum; let the
    # optimizer trim partitions before the window shuffle up to that size.
    "spark.sql.optimizer.windowGroupLimitThreshold": "10000",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "hostlens",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or return) a session configured for the hostlens jobs.

    Meant for local runs and tests; on a cluster, pass these settings through
    spark-submit and call :func:`configure` on the provided session instead.
    """
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**JOB_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings of :data:`JOB_CONF` to an existing session."""
    for key, value in JOB_CONF.items():
        try:
            spark.conf.set(key, value)
        except Exception:  # static settings can only be given at start-up
            pass
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, choosing a scratch one only when unset.

    On a cluster ``spark.checkpoint.dir`` names a folder every executor can
    reach; it is read, never replaced, and a cluster session without it is an
    error (a machine-local folder would lose checkpoints with the machine).
    Local sessions without the setting get a fresh folder under the system
    temporary directory.
    """
    current = spark.conf.get("spark.checkpoint.dir", None) or \
        spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not current:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder every executor can reach")
        current = tempfile.mkdtemp(prefix="hostlens-ckpt-")
        spark.conf.set("spark.checkpoint.dir", current)
    spark.sparkContext.setCheckpointDir(current)
    return current


def settle(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint in the session's
    shared checkpoint folder.

    Meant for small aggregated results (one row per country, continent or OS
    identifier) that several branches of a plan read: without it each branch
    would scan and shuffle the host table again.  The files survive a lost
    executor, unlike cached blocks.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def table_root(spark: SparkSession) -> str:
    """Folder under the shared checkpoint location where jobs keep their tables."""
    return ensure_checkpoint_dir(spark).rstrip("/") + "/hostlens-tables"


def new_table(spark: SparkSession, name: str) -> str:
    """A place of its own for one stored table: no other call or user is ever given the same."""
    return f"{table_root(spark)}/{name}/{uuid.uuid4().hex}"
