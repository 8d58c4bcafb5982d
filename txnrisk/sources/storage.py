"""Publishing job outputs so that readers never see a half-written refresh.

Each run writes its tables under a new run folder and, only after every
table of the run is complete, writes a small commit marker.  Readers take
the newest committed run (and, for append runs, the runs it extends), so a
run that stops midway is invisible and a rerun never duplicates rows.
Nothing is deleted: earlier runs stay readable until an operator prunes
them.

Outputs live under a shared folder: the session setting
``spark.txnrisk.output.dir`` if given, else a ``txnrisk`` folder inside the
cluster's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import json
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OUTPUT_DIR_SETTING = "spark.txnrisk.output.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs."""
    configured = spark.conf.get(OUTPUT_DIR_SETTING, None)
    if configured:
        return configured.rstrip("/")
    ckpt = spark.conf.get("spark.checkpoint.dir", None)
    if not ckpt:
        ckpt = spark.sparkContext.getCheckpointDir()
    if not ckpt:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "No shared output folder: set spark.checkpoint.dir (or "
                f"{OUTPUT_DIR_SETTING}) to a folder every executor can reach")
        # A single-machine session: every task runs on this machine.
        ckpt = tempfile.mkdtemp(prefix="txnrisk-")
        spark.conf.set(OUTPUT_DIR_SETTING, ckpt)
        return ckpt
    return ckpt.rstrip("/") + "/txnrisk"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the context's reliable checkpoints at the cluster's checkpoint folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        ckpt = spark.conf.get("spark.checkpoint.dir", None) or f"{shared_dir(spark)}/checkpoints"
        sc.setCheckpointDir(ckpt)


def saved(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the cluster's checkpoint folder, so lost executors cost no recomputation."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def new_run_id() -> str:
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def _commits(spark: SparkSession, root: str) -> list[dict]:
    try:
        rows = spark.read.text(f"{root}/_commits/*").collect()
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":  # no commit yet
            return []
        raise
    return sorted((json.loads(r.value) for r in rows), key=lambda c: c["run"])


def publish(spark: SparkSession, root: str, tables: dict[str, DataFrame],
            mode: str = "overwrite", run_id: str | None = None,
            partition_by: dict[str, list[str]] | None = None) -> str:
    """Write ``tables`` as one run under ``root`` and commit it.

    ``mode`` is ``overwrite`` (readers see only this run) or ``append``
    (readers see this run on top of the previously committed ones).
    """
    if mode not in ("overwrite", "append"):
        raise ValueError(f"mode must be overwrite or append, not {mode!r}")
    run_id = run_id or new_run_id()
    previous = _commits(spark, root)
    for name, df in tables.items():
        writer = df.write.mode("errorifexists")
        if partition_by and name in partition_by:
            writer = writer.partitionBy(*partition_by[name])
        writer.parquet(f"{root}/run={run_id}/{name}")
    commit(spark, root, run_id, sorted(tables), mode, previous)
    return run_id


def commit(spark: SparkSession, root: str, run_id: str, tables: list[str],
           mode: str = "overwrite", previous: list[dict] | None = None) -> None:
    """Make a fully written run visible to readers."""
    previous = _commits(spark, root) if previous is None else previous
    marker = {"run": run_id, "mode": mode, "tables": tables,
              "parent": previous[-1]["run"] if previous else None}
    (spark.createDataFrame([(json.dumps(marker),)], "value string")
     .coalesce(1).write.mode("errorifexists").text(f"{root}/_commits/{run_id}"))


def committed_runs(spark: SparkSession, root: str) -> list[str]:
    """Runs a reader sees now: the latest overwrite run and the appends after it."""
    runs: list[str] = []
    for commit in reversed(_commits(spark, root)):
        runs.append(commit["run"])
        if commit["mode"] == "overwrite":
            break
    return list(reversed(runs))


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The committed rows of table ``name`` under ``root``."""
    runs = committed_runs(spark, root)
    if not runs:
        raise FileNotFoundError(f"nothing committed under {root}")
    frames = [spark.read.parquet(f"{root}/run={r}/{name}") for r in runs]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def published_counts(spark: SparkSession, root: str, run_id: str,
                     names: list[str]) -> DataFrame:
    """Row counts of the tables one run wrote, read back from storage."""
    parts = [spark.read.parquet(f"{root}/run={run_id}/{n}")
             .agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(n).alias("view"), "row_count") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
