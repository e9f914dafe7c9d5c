"""Session helpers: a configured SparkSession and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall time, ANSI casts that fail loudly,
# adaptive execution for runtime join selection, skew splitting and
# partition coalescing, and shuffle checksums that do not depend on row order:
# when a retried map task (after a lost executor) writes different rows than
# its first attempt, as a random tie key over recomputed input can, every task
# of the consuming stage is rerun instead of mixing both attempts' output.
DEFAULT_CONF = {
    "spark.sql.shuffle.orderIndependentChecksum.enabled": "true",
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",  # split a hot key even if that costs a shuffle
    "spark.ui.enabled": "false",
}


# Rows of a table for which a partition is added.
ROWS_PER_PARTITION = 200_000


@contextmanager
def partitions_for(rows: DataFrame) -> Iterator[None]:
    """Partitions that keep up with the size of ``rows``, for writes and streams that start inside.

    With a fixed number, what one task sorts and groups grows with the table. Merging
    partitions by their compressed bytes would undo this, as keys compress well. Smaller
    tables keep the session's settings, which hold again afterwards.
    """
    conf = rows.sparkSession.conf
    n = rows.count() // ROWS_PER_PARTITION
    more = {"spark.sql.shuffle.partitions": str(n), "spark.sql.files.minPartitionNum": str(n),
            "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    if n <= int(conf.get("spark.sql.shuffle.partitions")):
        more = {}
    before = {name: conf.get(name, None) for name in more}
    try:
        for name, value in more.items():
            conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            conf.unset(name) if value is None else conf.set(name, value)


def build_session(app_name: str = "martwright", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the library's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for checkpoints, snapshots and stream state.

    Read from ``spark.checkpoint.dir``. Only a local-mode session without that
    setting gets a folder of its own, because on a cluster a machine-local
    folder would not be visible to executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    folder = tempfile.mkdtemp(prefix="martwright-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/rdd-checkpoints")
    return spark.sparkContext.getCheckpointDir()


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared folder for one run."""
    return f"{shared_dir(spark)}/martwright/{label}-{uuid.uuid4().hex[:12]}"
