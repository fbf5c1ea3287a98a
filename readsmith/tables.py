"""Table access and shared working folders.

Library functions take folders as arguments.  Intermediate results that must
outlive a single action (job outputs, lineage cuts) go under the cluster-wide
folder named by ``spark.checkpoint.dir``, never a machine-local temporary folder.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored in ``folder``."""
    return spark.read.parquet(posixpath.join(folder, f"{name}.parquet"))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; raises when it is unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the checkpoint root (not yet created)."""
    return posixpath.join(checkpoint_root(spark), "readsmith", f"{label}-{uuid.uuid4().hex}")


def filesystem(spark: SparkSession, path: str):
    """The Hadoop FileSystem holding ``path`` and the path as a Hadoop ``Path``."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = filesystem(spark, path)
    return bool(fs.exists(jpath))


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """Names of the plain files directly inside ``folder``."""
    fs, jpath = filesystem(spark, folder)
    return sorted(st.getPath().getName() for st in fs.listStatus(jpath) if st.isFile())


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, jsrc = filesystem(spark, src)
    _, jdst = filesystem(spark, dst)
    if not fs.rename(jsrc, jdst):
        raise RuntimeError(f"could not rename {src} to {dst}")


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (markers and logs, never data) through Hadoop FS."""
    fs, jpath = filesystem(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    fs, jpath = filesystem(spark, path)
    stream = fs.open(jpath)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in ``spark.checkpoint.dir``."""
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc._jsc.sc().getCheckpointDir().isEmpty():
        sc.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint(eager=True)


def _batch_dirs(spark: SparkSession, root: str) -> dict[int, list[str]]:
    """Complete attempt folders (holding ``_SUCCESS``) under ``root``, by batch id."""
    fs, jroot = filesystem(spark, root)
    out: dict[int, list[str]] = {}
    if not fs.exists(jroot):
        return out
    jvm = spark.sparkContext._jvm
    for st in fs.listStatus(jroot):
        name = st.getPath().getName()
        if not (st.isDirectory() and name.startswith("batch=")):
            continue
        if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.setdefault(int(name.split("=", 1)[1].split("-", 1)[0]), []).append(posixpath.join(root, name))
    return out


def batch_output_dir(spark: SparkSession, root: str, batch_id: int) -> str | None:
    """A fresh folder for one attempt of a micro-batch, or None when a complete attempt exists.

    A replayed batch therefore never writes twice and nothing is overwritten.
    """
    if batch_id in _batch_dirs(spark, root):
        return None
    return posixpath.join(root, f"batch={batch_id}-{uuid.uuid4().hex[:12]}")


def replayed_output_dir(root: str, batch_id: int) -> str:
    """A fresh folder for one attempt of a micro-batch whose state has to be computed again on a replay.

    Readers take one complete attempt per batch (``completed_batches``), so a batch written twice counts once.
    """
    return posixpath.join(root, f"batch={batch_id}-{uuid.uuid4().hex[:12]}")


def completed_batches(spark: SparkSession, root: str) -> list[str]:
    """One complete attempt folder per batch id, in batch order."""
    return [sorted(v)[0] for _, v in sorted(_batch_dirs(spark, root).items())]


def reused(df: DataFrame) -> DataFrame:
    """Keep ``df`` for reuse by several actions of one job (memory, spilling to executor disk).

    Lost partitions are recomputed from lineage; use ``checkpointed`` where the
    lineage is long (iterations) or where two passes must see identical rows.
    """
    from pyspark import StorageLevel

    return df.persist(StorageLevel.MEMORY_AND_DISK)
