"""Session settings the library relies on, and a session builder for command-line runs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables of this session.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  In local
    mode, where one machine is the whole cluster, an unset setting is filled in
    with a fresh local folder; on a cluster it must be set to shared storage.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        base = tempfile.mkdtemp(prefix="matchlake-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return sc.getCheckpointDir() or base


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None, app: str = "matchlake") -> SparkSession:
    """A session with adaptive execution on, the UI off and UTC as session time zone.

    The library itself never depends on the session time zone (it uses
    ``TIMESTAMP_NTZ`` throughout); UTC only makes printed values unsurprising.
    """
    cores = os.cpu_count() or 8
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        # Streaming state on local disk, so that it need not fit in executor memory.
        .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
    )
    return builder.getOrCreate()


def _storage(spark: SparkSession, path: str):
    """``path`` and the file system it lies in, as the cluster's storage settings name it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, in whatever storage it names."""
    hadoop_path, storage = _storage(spark, path)
    return bool(storage.exists(hadoop_path))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """The names of the files and folders in the folder ``path``."""
    hadoop_path, storage = _storage(spark, path)
    return sorted(found.getPath().getName() for found in storage.listStatus(hadoop_path))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder that the caller created itself in this run."""
    hadoop_path, storage = _storage(spark, path)
    storage.delete(hadoop_path, True)


def read_small_file(spark: SparkSession, path: str) -> str:
    """The text of a file of a few bytes."""
    hadoop_path, storage = _storage(spark, path)
    stream = storage.open(hadoop_path)
    try:
        return str(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Replace the file ``path`` in one step: readers find the old text or the new one, never a part."""
    jvm = spark.sparkContext._jvm
    new, storage = _storage(spark, f"{path}-{uuid.uuid4().hex}")
    stream = storage.create(new)
    stream.write(bytearray(text.encode()))
    stream.close()
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(storage.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(storage.makeQualified(new), storage.makeQualified(jvm.org.apache.hadoop.fs.Path(path)), options)


def ship_by_value(*modules) -> None:
    """Pickle the functions of ``modules`` by value, so Python workers need not import them.

    Functions given to ``applyInPandas``/``mapInPandas`` then run on executors
    where this package is not installed.
    """
    from pyspark import cloudpickle

    for module in modules:
        try:
            cloudpickle.register_pickle_by_value(module)
        except ValueError:
            pass
