"""Session-level helpers: the shared folder for checkpoints and job outputs.

On a cluster the shared folder is the one named by ``spark.checkpoint.dir``
(or set with ``SparkContext.setCheckpointDir``).  Only a local-mode session
without that setting gets a fresh temporary folder of its own, as in tests.
"""

from __future__ import annotations

import hashlib
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

_lock = threading.Lock()


class SharedFolderMissing(RuntimeError):
    """Raised on a cluster session that names no shared checkpoint folder."""


def shared_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting a private one only in local mode."""
    sc = spark.sparkContext
    with _lock:
        current = sc.getCheckpointDir()
        if current:
            return current.rstrip("/")
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="cleave-"))
        else:
            raise SharedFolderMissing(
                "set spark.checkpoint.dir to a folder every executor can reach"
            )
        return sc.getCheckpointDir().rstrip("/")


def job_dir(spark: SparkSession, name: str, root: str | None = None) -> str:
    """The folder under the shared folder for the outputs of job ``name`` over the tables in ``root``.

    It is the same in every run, so that a rerun replaces what an earlier one
    left, and a stream resumes.  Without ``root`` it is a new folder each time, for
    jobs that refuse to write over anything.
    """
    run = hashlib.md5(root.rstrip("/").encode()).hexdigest() if root else uuid.uuid4().hex
    return f"{shared_dir(spark)}/cleave-jobs/{name}-{run[:12]}"


def fresh_name(df: DataFrame | list[str], stem: str) -> str:
    """A helper column name that no column of ``df`` uses."""
    taken = set(df if isinstance(df, list) else df.columns)
    lowered = {c.lower() for c in taken}
    name = f"__{stem}"
    while name in taken or name.lower() in lowered:
        name = "_" + name
    return name


def fresh_names(df: DataFrame, *stems: str) -> list[str]:
    names: list[str] = []
    cols = list(df.columns)
    for stem in stems:
        n = fresh_name(cols + names, stem)
        names.append(n)
    return names
