"""Append-only folders of committed versions and per-batch outputs.

Jobs never delete or overwrite earlier output.  A "replacement" writes a new version folder and
marks it committed once Spark's job commit has finished; readers take the newest committed
version.  Micro-batch sinks write each attempt at a batch to a folder of its own, and then name
that attempt in the store's commit folder.  Readers see committed attempts only, so a batch that
stopped half-way and runs again replaces what it had written, and a committed one adds nothing.

``compact`` merges the outputs of many batches into few large files.  A manifest names the merged folders
and the batch ids inside; readers take the newest manifest and add the batches that it doesn't name.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.session import (
    folder_size,
    fresh_dir,
    list_dirs,
    list_files,
    path_exists,
    publish_text_file,
    read_text_file,
    setting,
    shared_dir,
    write_text_file,
)

COMMITTED = "_COMMITTED"
#: Folder of a micro-batch store with one empty file per committed batch, named ``<batch id>.<attempt>``, in folders of
#: so many batch ids each.  Looking up one id lists one of these folders, however old the store is.
COMMITS, COMMITS_TOGETHER = "_commits", 1000
#: Folder of the manifests, which are numbered; and the size that merged files should have.
MANIFESTS, FILE_BYTES = "_manifests", 256 << 20


def new_version_path(root: str) -> str:
    """A fresh version folder under ``root``; names sort by creation time."""
    return f"{root.rstrip('/')}/v={int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def mark_committed(spark: SparkSession, path: str) -> None:
    write_text_file(spark, f"{path.rstrip('/')}/{COMMITTED}", "")


def is_committed(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path.rstrip('/')}/{COMMITTED}")


def latest_version(spark: SparkSession, root: str) -> str | None:
    """The newest committed version folder under ``root``, or None."""
    names = sorted((n for n in list_dirs(spark, root) if n.startswith("v=")), reverse=True)
    for name in names:
        path = f"{root.rstrip('/')}/{name}"
        if is_committed(spark, path):
            return path
    return None


def write_version(df: DataFrame, root: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new committed version under ``root`` and return its folder."""
    path = new_version_path(root)
    writer = df.write.format(fmt).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    mark_committed(df.sparkSession, path)
    return path


def table_home(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where the versions of a job's written table for one data folder live, the same in every run."""
    return shared_dir(spark, "tables", f"{name}-{hashlib.sha1(data_dir.rstrip('/').encode()).hexdigest()[:12]}")


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


@dataclass(frozen=True)
class Manifest:
    """What the compactions so far have merged: folders under the store, and ranges of batch ids, ends included."""

    number: int = 0
    folders: list[str] = field(default_factory=list)
    ranges: list[list[int]] = field(default_factory=list)

    def covers(self, first: int, last: int) -> bool:
        return any(a <= first and last <= b for a, b in self.ranges)


def joined_ranges(ranges: list[list[int]]) -> list[list[int]]:
    """The same ids in as few ranges as possible."""
    out: list[list[int]] = []
    for a, b in sorted(ranges):
        if out and a <= out[-1][1] + 1:
            out[-1][1] = max(b, out[-1][1])
        else:
            out.append([a, b])
    return out


def latest_manifest(spark: SparkSession, root: str) -> Manifest:
    folder = f"{root.rstrip('/')}/{MANIFESTS}"
    numbers = [int(name.removesuffix(".json")) for name in list_files(spark, folder) if name[0].isdigit()]
    return Manifest(**json.loads(read_text_file(spark, f"{folder}/{max(numbers):09d}.json"))) if numbers else Manifest()


def _commits_together(spark: SparkSession, root: str, group: int) -> dict[int, str]:
    """By committed batch id of one group, the folder of the attempt that counts."""
    names = (name.partition(".") for name in list_files(spark, f"{root.rstrip('/')}/{COMMITS}/{group}"))
    return {int(batch): f"{batch_path(root, int(batch))}/{attempt}" for batch, _, attempt in names if attempt}


def _commits(spark: SparkSession, root: str, merged: Manifest) -> dict[int, str]:
    """Committed batches that the manifest doesn't name; wholly merged groups aren't listed any more."""
    found: dict[int, str] = {}
    for group in map(int, list_dirs(spark, f"{root.rstrip('/')}/{COMMITS}")):
        if not merged.covers(group * COMMITS_TOGETHER, (group + 1) * COMMITS_TOGETHER - 1):
            found |= _commits_together(spark, root, group)
    return {batch: path for batch, path in found.items() if not merged.covers(batch, batch)}


def is_batch_committed(spark: SparkSession, root: str, batch_id: int) -> bool:
    group = batch_id // COMMITS_TOGETHER
    return batch_id in _commits_together(spark, root, group) or latest_manifest(spark, root).covers(batch_id, batch_id)


def write_batch_once(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet") -> bool:
    """Write one micro-batch's rows unless that batch id is already committed; True when rows were written.

    Structured Streaming replays a batch id with the same input after a failure.  What an attempt wrote
    before it stopped stays invisible, because only the attempt that finished is committed.
    """
    spark = df.sparkSession
    if is_batch_committed(spark, root, batch_id):
        return False
    attempt = f"attempt-{uuid.uuid4().hex[:12]}"
    df.write.format(fmt).mode("errorifexists").save(f"{batch_path(root, batch_id)}/{attempt}")
    write_text_file(spark, f"{root.rstrip('/')}/{COMMITS}/{batch_id // COMMITS_TOGETHER}/{batch_id}.{attempt}", "")
    return True


def committed_batches(spark: SparkSession, root: str) -> list[int]:
    merged = latest_manifest(spark, root)
    return sorted([*_commits(spark, root, merged), *(i for a, b in merged.ranges for i in range(a, b + 1))])


def read_batches(spark: SparkSession, root: str, schema=None, fmt: str = "parquet") -> DataFrame | None:
    """All committed batches under ``root`` as one DataFrame (with a batch_id column)."""
    merged = latest_manifest(spark, root)  # first, so that a compaction in between moves no batch out of sight
    return _read(spark, root, merged.folders, _commits(spark, root, merged), schema, fmt)


def _read(spark: SparkSession, root: str, folders: list[str], commits: dict[int, str], schema=None, fmt: str = "parquet") -> DataFrame | None:
    reader = spark.read.format(fmt) if schema is None else spark.read.format(fmt).schema(schema)
    parts = [reader.load([f"{root.rstrip('/')}/{f}" for f in folders])] if folders else []
    if commits:
        parts.append(reader.option("basePath", root).load([commits[i] for i in sorted(commits)]))
    if len(parts) < 2:
        return parts[0] if parts else None
    old, new = (part.withColumn("batch_id", F.col("batch_id").cast("long")) for part in parts)
    return old.unionByName(new)


def compact(spark: SparkSession, root: str, file_bytes: int = FILE_BYTES) -> dict[str, int]:
    """Merge the batches written since the last compaction, and merged folders that are still small, into large files.

    Readers switch to the merged files when the manifest appears, in one step, and see the same rows before
    and after.  Batches that arrive meanwhile stay as they are; a merged batch that runs again adds nothing.  A
    compaction that stops halfway leaves no trace for readers.  Merged batches' own files stay on disk;
    ``merged_batch_folders`` lists them for whoever cleans up.  Returns the number of data files that readers open,
    before and after.
    """
    merged = latest_manifest(spark, root)
    commits = _commits(spark, root, merged)
    sizes = {name: folder_size(spark, f"{root.rstrip('/')}/{name}") for name in merged.folders}
    small = [name for name, (size, files) in sizes.items() if size < files * file_bytes / 2]
    recent = [folder_size(spark, path) for path in commits.values()]
    before = sum(files for _, files in [*sizes.values(), *recent])
    if not commits:
        return {"files_before": before, "files_after": before}
    size = sum(size for size, _ in [*recent, *(sizes[name] for name in small)])
    folder, files = f"merged/{uuid.uuid4().hex}", max(1, -(-size // file_bytes))
    _read(spark, root, small, commits).coalesce(files).write.mode("errorifexists").parquet(f"{root.rstrip('/')}/{folder}")
    now = Manifest(
        merged.number + 1, [*(name for name in merged.folders if name not in small), folder],
        joined_ranges([*merged.ranges, *([i, i] for i in commits)]),
    )
    if not publish_text_file(spark, f"{root.rstrip('/')}/{MANIFESTS}/{now.number:09d}.json", json.dumps(now.__dict__)):
        raise RuntimeError(f"another compaction of {root} has finished meanwhile; nothing was changed")
    return {"files_before": before, "files_after": sum(folder_size(spark, f"{root.rstrip('/')}/{name}")[1] for name in now.folders)}


def merged_batch_folders(spark: SparkSession, root: str) -> list[str]:
    """Folders of batches that readers no longer open, because their rows were merged."""
    merged = latest_manifest(spark, root)
    names = [name for name in list_dirs(spark, root) if name.startswith("batch_id=")]
    return [f"{root.rstrip('/')}/{name}" for name in names if merged.covers(*[int(name.partition("=")[2])] * 2)]


def read_batch(spark: SparkSession, root: str, batch_id: int, fmt: str = "parquet") -> DataFrame:
    """The rows of one committed batch."""
    commits = _commits_together(spark, root, batch_id // COMMITS_TOGETHER)
    return spark.read.format(fmt).load(commits[batch_id])


def latest_batch(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    """The newest committed batch id, or the newest one below ``before``; lists few commits, however many there are."""
    for group in sorted(map(int, list_dirs(spark, f"{root.rstrip('/')}/{COMMITS}")), reverse=True):
        ids = [i for i in _commits_together(spark, root, group) if before is None or i < before]
        if ids:
            return max(ids)
    return None


def read_latest_batch(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame | None:
    """The newest committed batch: the current state of a continuously replaced result."""
    newest = latest_batch(spark, root)
    return None if newest is None else read_batch(spark, root, newest, fmt)


def stored(df: DataFrame, name: str, *parts: str) -> DataFrame:
    """``df`` written to a new folder under the shared checkpoint folder, in a folder by ``parts`` if given, and read again.

    The copy cuts the lineage, fixes rows and partitions for later passes, and outlives executors.
    Shuffle files of the jobs that wrote it are removed at once, as nothing reads them again.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    with setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"):
        df.write.parquet(path, partitionBy=parts or None, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)
