"""Write one named UTF-8 file per row, from the executors, and list such a store.

Spark's file writers choose part-file names, but a snapshot store needs
``<root>/<project>/<pipeline>.json``. Each task writes the documents of its
rows through ``pyarrow.fs`` (local, HDFS or object storage): first whole into a
staging folder, then moved over the target, so readers never see half a file
and a repeated task ends with the same file. A file that already holds the
document is left alone. A key that would leave the root is refused.
"""

from __future__ import annotations

import posixpath
import sys
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipelens.storage import filesystem, qualified

#: Folder below the root with one table of rejects per run; the store's own files are all others.
REJECTS = "_rejects"
_BYTES_AT_ONCE = 8 << 20
#: Documents that a worker gets at once while it writes.
_ROWS_AT_ONCE = 200


def _put(fs: pafs.FileSystem, base: str, staging: str, key: str, document: bytes) -> None:
    """Make ``document`` the content of ``<base>/<key>``."""
    path = posixpath.normpath(posixpath.join(base, key))
    if not path.startswith(base + "/") or key.startswith("/"):
        raise ValueError(f"object key leaves the snapshot root: {key!r}")
    found = fs.get_file_info(path)
    if found.type == pafs.FileType.File and found.size == len(document):
        with fs.open_input_stream(path) as file:
            if file.read() == document:
                return
    fs.create_dir(posixpath.dirname(path), recursive=True)
    unfinished = f"{staging}/{uuid.uuid4().hex}"
    with fs.open_output_stream(unfinished) as out:
        out.write(document)
    fs.move(unfinished, path)


def _writer(root: str, folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (fs, base), (_, staging) = filesystem(root), filesystem(folder)
        for batch in batches:
            for key, document in zip(batch["object_key"], batch["document"]):
                if document.is_valid:
                    _put(fs, base.rstrip("/"), staging, key.as_py(), document.as_py().encode("utf-8"))
            rest = batch.filter(batch["document"].is_null())
            yield rest.select([c for c in rest.schema.names if c not in ("object_key", "document")])

    return write


@contextmanager
def documents_written(rows: DataFrame, root: str, folder: str):
    """``rows`` without a document, as a frame that writes the documents of the others when it is computed.

    ``rows`` has ``object_key`` (distinct), ``document`` and further columns, which the frame keeps. Files under way
    lie in ``<folder>/_unfinished``, which is removed at the end. Until then the session's Arrow batches are held to
    ``_ROWS_AT_ONCE`` rows, so that a worker's memory does not grow with the documents of its task.
    """
    root, staging = qualified(rows.sparkSession, root), qualified(rows.sparkSession, f"{folder}/_unfinished")
    fs, path = filesystem(staging)
    fs.create_dir(path, recursive=True)
    kept = rows.drop("object_key", "document").schema
    conf, name = rows.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = conf.get(name)
    try:
        if not 0 < int(before) <= _ROWS_AT_ONCE:
            conf.set(name, _ROWS_AT_ONCE)
        yield rows.mapInArrow(_writer(root, staging), kept)
    finally:
        conf.set(name, before)
        fs.delete_dir(path)


def write_documents(docs: DataFrame, root: str) -> None:
    """Write ``document`` of every row to ``<root>/<object_key>``; no other file changes."""
    unique = docs.select("object_key", "document").where("object_key is not null").dropDuplicates(["object_key"])
    folder = f"{root.rstrip('/')}/{REJECTS}/{uuid.uuid4().hex}"
    with documents_written(unique.withColumn("left", F.lit(0)), root, folder) as rest:
        rest.write.format("noop").mode("overwrite").save()
    fs, path = filesystem(qualified(docs.sparkSession, folder))
    fs.delete_dir(path)


def is_finished(spark: SparkSession, folder: str) -> bool:
    """True when a Spark job has written a table to ``folder`` to its end."""
    fs, path = filesystem(qualified(spark, folder))
    return fs.get_file_info(posixpath.join(path, "_SUCCESS")).type == pafs.FileType.File


def stored_files(spark: SparkSession, root: str) -> DataFrame:
    """``(path, content)`` of every file of a store, hidden ones included; ``path`` is relative to the root.

    Tasks list the folders below the root and read the files.
    """
    root = qualified(spark, root)
    tasks = 4 * spark.sparkContext.defaultParallelism

    def listed(recursive: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, base = filesystem(root)
            for batch in batches:
                for path, folder in zip(batch["path"].to_pylist(), batch["folder"].to_pylist()):
                    if not folder:
                        yield pa.RecordBatch.from_pydict({"path": [path], "folder": [False]})
                        continue
                    found = fs.get_file_info(pafs.FileSelector(posixpath.join(base, path), recursive=recursive))
                    kept = [f for f in found if not recursive or f.type == pafs.FileType.File]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([posixpath.relpath(f.path, base) for f in kept], pa.string()),
                         pa.array([f.type == pafs.FileType.Directory for f in kept], pa.bool_())], names=["path", "folder"],
                    )

        return entries

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = filesystem(root)
        held, size = [], 0
        for path in (p for batch in batches for p in batch["path"].to_pylist()):
            with fs.open_input_stream(posixpath.join(base, path)) as file:
                held.append({"path": path, "content": file.read().decode("utf-8")})
            size += len(held[-1]["content"])
            if size > _BYTES_AT_ONCE:
                yield pa.RecordBatch.from_pylist(held)
                held, size = [], 0
        if held:
            yield pa.RecordBatch.from_pylist(held)

    entry = "path string, folder boolean"
    top = spark.createDataFrame([(".", True)], entry).mapInArrow(listed(False), entry).where(F.col("path") != REJECTS)
    files = top.repartition(tasks, "path").mapInArrow(listed(True), entry)
    return files.repartition(tasks, "path").mapInArrow(contents, "path string, content string")


cloudpickle.register_pickle_by_value(sys.modules[__name__])
