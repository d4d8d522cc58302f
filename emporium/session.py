"""Spark session and shared-folder helpers."""

from __future__ import annotations

import tempfile
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "emporium", **conf) -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    ``master`` defaults to whatever ``spark-submit`` or the environment set.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    settings.update(conf)
    for k, v in settings.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, set up on the context if needed.

    Read from the context or from ``spark.checkpoint.dir``. Only a local-mode
    session, whose tasks all run on this machine, may fall back to a fresh
    temporary folder; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="emporium-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run's output."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/emporium-{purpose}-{uuid.uuid4().hex}"


def run_concurrently(actions, max_workers: int = 8) -> list:
    """Runs independent Spark actions from a few driver threads at once.

    Small jobs (a short table write) leave most executor cores idle; Spark's
    scheduler runs jobs from separate threads side by side. The first error
    is raised after all actions have finished.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(max_workers, len(actions)))) as pool:
        futures = [pool.submit(a) for a in actions]
        return [f.result() for f in futures]


def _file_system(spark: SparkSession, path: str):
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark._jsc.hadoopConfiguration())


def remove_folder(spark: SparkSession, path: str) -> None:
    """Deletes a folder that ``scratch_folder`` named for this run."""
    hpath, fs = _file_system(spark, path)
    fs.delete(hpath, True)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path`` (empty if it does not exist)."""
    hpath, fs = _file_system(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath))


def read_file(spark: SparkSession, path: str) -> str:
    """The whole text of a small file."""
    return spark.read.text(path, wholetext=True).first().value


def create_file(spark: SparkSession, path: str, text: str) -> bool:
    """Writes a small file that readers see whole or not at all; False if it exists already.

    The text goes to a hidden neighbour first, which then gets the file's name.
    """
    folder, name = path.rsplit("/", 1)
    hidden, fs = _file_system(spark, f"{folder}/.{name}.{uuid.uuid4().hex}")
    stream = fs.create(hidden, False)
    stream.write(bytearray(text.encode()))
    stream.close()
    hpath, _ = _file_system(spark, path)
    if not fs.exists(hpath) and fs.rename(hidden, hpath):
        return True
    fs.delete(hidden, False)
    return False
