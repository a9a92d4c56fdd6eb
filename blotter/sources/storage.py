"""Where jobs keep what they write, and how a run finds the newest complete output.

Jobs write into the shared folder the cluster names in ``spark.checkpoint.dir``
unless the caller passes an explicit output folder. Nothing is overwritten in
place and nothing is deleted: every run writes a folder of its own, and a
reader takes the newest folder that carries a completion marker. A job that is
stopped half-way therefore leaves the previous result readable, and a rerun
simply writes a newer version.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession

COMPLETE_MARKER = "_COMPLETE"

# Temporary work folders made for local-mode sessions without a checkpoint
# folder, one per application, so every job of a session finds the same root.
_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without one gets a fresh temporary folder, since
    there every task runs on this machine; a cluster session must name a
    shared folder, because a machine-local path is invisible to executors.
    """
    sc = spark.sparkContext
    found = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not found:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        app = sc.applicationId
        if app not in _LOCAL_ROOTS:
            _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="blotter-checkpoints-")
        found = _LOCAL_ROOTS[app]
    return found.rstrip("/")


def work_root(spark: SparkSession) -> str:
    """Root folder for job outputs: ``<checkpoint dir>/blotter``."""
    return f"{checkpoint_dir(spark)}/blotter"


def new_run_id(spark: SparkSession | None = None) -> str:
    """A sortable, unique run id: UTC time then a random suffix."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def run_folder(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """A folder unique to this run of ``job``: ``<root>/<job>/<run id>``."""
    root = (out_dir or work_root(spark)).rstrip("/")
    return f"{root}/{job}/{new_run_id(spark)}"


def _hadoop(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on any Hadoop-compatible file system."""
    fs, p = _hadoop(spark, path)
    return bool(fs.exists(p))


def child_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _hadoop(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def mark_complete(spark: SparkSession, folder: str, note: str = "") -> None:
    """Write the completion marker into ``folder`` once everything else is written."""
    fs, p = _hadoop(spark, f"{folder.rstrip('/')}/{COMPLETE_MARKER}")
    out = fs.create(p, False)
    try:
        out.write(bytearray(note.encode("utf-8")))
    finally:
        out.close()


def completion_note(spark: SparkSession, folder: str) -> str:
    """What :func:`mark_complete` noted in ``folder``."""
    fs, p = _hadoop(spark, f"{folder.rstrip('/')}/{COMPLETE_MARKER}")
    stream = fs.open(p)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def file_states(spark: SparkSession, path: str) -> list[str]:
    """Path, size and modification time of ``path``, or of each file in that folder."""
    fs, p = _hadoop(spark, path)
    return sorted(f"{s.getPath()} {s.getLen()} {s.getModificationTime()}" for s in fs.listStatus(p))


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Whether a folder carries the completion marker."""
    return exists(spark, f"{folder.rstrip('/')}/{COMPLETE_MARKER}")


def latest_complete(spark: SparkSession, parent: str) -> str | None:
    """The newest sub-folder of ``parent`` that carries a completion marker."""
    for name in reversed(child_folders(spark, parent)):
        folder = f"{parent.rstrip('/')}/{name}"
        if is_complete(spark, folder):
            return folder
    return None
