"""Session helpers: a local session for tests and tools, and the shared run folder.

Jobs write their tables below one folder per run. On a cluster that folder lies
in the shared storage the cluster names in ``spark.checkpoint.dir``; only a
local session without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

LOCAL_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(
    cores: int | str = "*", app: str = "tillroll", memory: str = "8g", conf: dict[str, str] | None = None
) -> SparkSession:
    """A local session with settings sized for one machine (tests, tools)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in {**LOCAL_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.driver.memory", memory)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` (or an already set checkpoint dir). Only a
    local-mode session without the setting gets a new temporary folder; a
    cluster session without it is an error, because a machine-local folder is
    not visible to the other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder in shared storage")
    folder = tempfile.mkdtemp(prefix="tillroll-ckpt-")
    sc.setCheckpointDir(folder)
    return folder


def new_run_folder(spark: SparkSession, label: str = "run") -> str:
    """A new folder, unique to this call, below the shared checkpoint folder."""
    root = checkpoint_root(spark)
    return f"{root}/tillroll/{label}-{uuid.uuid4().hex[:12]}"


FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_planning = threading.Lock()


def materialise(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` by a reliable checkpoint in the shared checkpoint folder.

    Used where a small intermediate result feeds many branches of a plan, so the
    (much larger) input is not re-read and re-shuffled once per branch, and a
    lost executor does not send the recomputation back to the raw lines. The
    shuffle files behind the checkpoint are deleted as soon as it is written.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    with _planning:  # the setting counts when a DataFrame is made
        before = spark.conf.get(FREE_SHUFFLES)
        spark.conf.set(FREE_SHUFFLES, "true")
        try:
            once = df.select("*")
        finally:
            spark.conf.set(FREE_SHUFFLES, before)
    return once.checkpoint(eager=True)
