"""Session settings that the jobs rely on, and the shared checkpoint folder."""

from __future__ import annotations

import os
import shutil
import tempfile
import threading
import uuid
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes: UTC wall-clock for timestamp_ntz arithmetic, adaptive execution so
# that skewed join and aggregation partitions are split at run time, and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Files that are renamed at the same time: each takes one short call to the file system.
RENAMES_AT_ONCE = 16


def build_session(master: str | None = None, app_name: str = "rollcall", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name a shared file system. Only a local-mode session without
    the setting gets a fresh folder of its own, since there the machine is the whole cluster.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="rollcall-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError("spark.checkpoint.dir must name a shared folder for this job")


_SCOPES = threading.local()


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the checkpoint root for one job's intermediate table.

    Inside ``scratch_scope`` the path is recorded, so that it is removed when the scope ends.
    """
    root = checkpoint_root(spark).rstrip("/")
    path = f"{root}/{label}-{uuid.uuid4().hex}"
    for made in getattr(_SCOPES, "stack", []):
        made.append(path)
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, by the path's own file system."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def _delete_path(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)


@contextmanager
def scratch_scope(spark: SparkSession):
    """Remove, when the block ends, the intermediate tables that the block wrote.

    A long-running stream writes intermediate tables in every micro-batch; wrapping the batch in
    a scope keeps the checkpoint folder from growing with the number of batches. Frames read
    from those tables must not be used after the block. Only paths made by ``scratch_path``
    inside the block are removed.
    """
    made: list[str] = []
    stack = getattr(_SCOPES, "stack", None)
    if stack is None:
        stack = _SCOPES.stack = []
    stack.append(made)
    try:
        yield made
    finally:
        stack.remove(made)
        for path in made:
            _delete_path(spark, path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder under the checkpoint root and read it back.

    Used where a result feeds several branches of a plan: the branches then scan a stored table
    instead of each recomputing (and re-planning) the work behind it, and a lost executor
    re-reads the table instead of replaying the lineage.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)


def rename_files(spark: SparkSession, out_dir: str, write) -> None:
    """Give files of a partitioned table names of their own in ``out_dir``, on any file system that Spark reaches.

    ``write`` stores a table that is partitioned by one column, with one file per value, in the new folder it is given. Each file is
    moved to ``out_dir`` under its partition's value, over any earlier file of that name. Only names pass through the driver.
    """
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    hadoop = jvm.org.apache.hadoop.fs
    target = hadoop.Path(out_dir)
    folder = hadoop.Path(target, f"_writing-{uuid.uuid4().hex}")
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    files = target.getFileSystem(conf)
    files.mkdirs(target)
    context = hadoop.FileContext.getFileContext(files.makeQualified(target).toUri(), conf)
    replace = gateway.new_array(getattr(hadoop, "Options$Rename"), 1)
    replace[0] = getattr(hadoop, "Options$Rename").OVERWRITE
    try:
        write(folder.toString())

        def move(partition) -> None:
            name = partition.getName().partition("=")[2]
            for path in [s.getPath() for s in files.listStatus(partition)]:
                if not path.getName().startswith("."):  # a checksum moves with its file
                    context.rename(files.makeQualified(path), files.makeQualified(hadoop.Path(target, name)), replace)

        with ThreadPoolExecutor(RENAMES_AT_ONCE) as pool:
            list(pool.map(move, [s.getPath() for s in files.listStatus(folder) if s.isDirectory()]))
    finally:
        files.delete(folder, True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers of a local-mode session.

    Executors run Python helpers (workbook decoding and encoding) that live in this package. On
    a cluster the package is deployed with ``--py-files`` or an environment; a local session
    gets a zip of the package added with ``addPyFile``.
    """
    sc = spark.sparkContext
    if not sc.master.startswith("local") or sc.applicationId in _SHIPPED:
        return
    import rollcall

    package_dir = os.path.dirname(os.path.abspath(rollcall.__file__))
    out = tempfile.mkdtemp(prefix="rollcall-pyfiles-")
    archive = shutil.make_archive(os.path.join(out, "rollcall"), "zip", root_dir=os.path.dirname(package_dir),
                                  base_dir=os.path.basename(package_dir))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
