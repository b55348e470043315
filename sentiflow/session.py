"""Session helpers: a configured SparkSession, shared work folders and Hadoop file-system access.

Jobs that must materialize intermediate output (stream checkpoints, saved models, written
tables) place it under the cluster's shared checkpoint folder, read from ``spark.checkpoint.dir``.
Only a local session without that setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

_CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "sentiflow", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Create or get a session with the settings the jobs assume: UTC, AQE, no UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.variant.allowDuplicateKeys", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def setting(spark: SparkSession, key: str, value: str):
    """Jobs that run inside have this setting."""
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def prepare_session(spark: SparkSession) -> None:
    """Apply the one session setting the JSON validators rely on: duplicate keys are legal JSON."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for materialized state, from ``spark.checkpoint.dir``.

    A local session without the setting gets its own temporary folder, registered as the
    session's checkpoint folder; a cluster session without it is a configuration error.
    """
    root = spark.conf.get(_CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder on shared storage; jobs keep checkpoints, "
            "models and written tables there."
        )
    root = tempfile.mkdtemp(prefix="sentiflow-")
    spark.sparkContext.setCheckpointDir(root)
    try:
        spark.conf.set(_CHECKPOINT_CONF, root)
    except Exception:
        return root
    return spark.conf.get(_CHECKPOINT_CONF).rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/sentiflow/runs/{name}-{uuid.uuid4().hex[:12]}"


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A stable folder path under the checkpoint root, shared by runs in the same deployment."""
    return "/".join([checkpoint_root(spark), "sentiflow", *parts])


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs_and_path(spark, path)
    fs.mkdirs(p)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files in ``path`` (empty when it does not exist), in one call."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isFile()]


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file through the Hadoop file system (used for markers and notes)."""
    fs, p = _fs_and_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def publish_text_file(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small file in one step, so that readers see all of it or nothing; False if it already exists."""
    fs, target = _fs_and_path(spark, path)
    folder, _, name = path.rpartition("/")
    draft = f"{folder}/.{name}.{uuid.uuid4().hex}"
    write_text_file(spark, draft, text)
    _, source = _fs_and_path(spark, draft)
    if not fs.exists(target) and fs.rename(source, target):
        return True
    fs.delete(source, False)
    return False


def read_text_file(spark: SparkSession, path: str) -> str:
    """The text of a small file."""
    fs, p = _fs_and_path(spark, path)
    stream = fs.open(p)
    try:
        return bytes(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)).decode("utf-8")
    finally:
        stream.close()


def folder_size(spark: SparkSession, path: str) -> tuple[int, int]:
    """Bytes and number of the data files in a folder; names that start with ``_`` or ``.`` are no data."""
    fs, p = _fs_and_path(spark, path)
    files = [f for f in fs.listStatus(p) if f.isFile() and f.getPath().getName()[0] not in "_."]
    return sum(f.getLen() for f in files), len(files)


def write_report(spark: SparkSession, folder: str, report: dict) -> str:
    """Write a job's small summary (counts, accuracies) as ``_REPORT.json`` in its output folder.

    Spark's readers skip files whose names start with an underscore, so the folder still reads
    as data.
    """
    import json

    path = f"{folder.rstrip('/')}/_REPORT.json"
    write_text_file(spark, path, json.dumps(report, sort_keys=True, default=str))
    return path


def fingerprint(spark: SparkSession, path: str) -> str:
    """A short id of a file or folder's content: its path, total size and latest change time."""
    fs, p = _fs_and_path(spark, path)
    summary = fs.getContentSummary(p)
    status = fs.getFileStatus(p)
    raw = f"{fs.makeQualified(p).toString()}|{summary.getLength()}|{summary.getFileCount()}|{status.getModificationTime()}"
    return hashlib.sha1(raw.encode("utf-8")).hexdigest()[:16]
