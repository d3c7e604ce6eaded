"""Where jobs keep durable intermediate results and outputs.

Jobs never pick a machine-local temporary folder: durable state (checkpoints,
merged tables, default output folders) lives under the shared folder named
by ``spark.checkpoint.dir``, read from the running session.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session.

    Only a single-machine session (``local`` master) without a configured
    folder gets a fresh private one; on a cluster the setting is required.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="panelkit-"))
        d = spark.sparkContext.getCheckpointDir()
    return d.rstrip("/")


def default_output(spark: SparkSession, name: str, source: str) -> str:
    """Default output folder of a job over the tables in ``source``.

    ``<shared folder>/panelkit-output/<name>/<digest of source>``: rerunning a
    job on the same tables finds its own earlier output, progress or merged
    table, and different tables never share one.
    """
    digest = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/panelkit-output/{name}/{digest}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write under the configured shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a file or a folder that holds anything; looks at one entry at most."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(at) and files.listStatusIterator(at).hasNext()


def claim_output(spark: SparkSession, path: str) -> None:
    """Allow the library to write, and later replace, the folder at ``path``.

    A folder that is empty or does not exist yet is claimed: the claim is recorded under
    the shared folder, so it survives a run that stops part way.  A folder
    claimed by an earlier run may be replaced.  Any other existing folder
    belongs to someone else and is left alone: ``FileExistsError``.
    Default output folders (under ``<shared folder>/panelkit-output``) are
    the library's own and need no claim.
    """
    path = path.rstrip("/")
    root = shared_dir(spark)
    if path.startswith(f"{root}/panelkit-output/"):
        return
    digest = hashlib.sha1(path.encode()).hexdigest()[:16]
    claim = f"{root}/panelkit-claims/{digest}"
    if exists(spark, path):
        if not exists(spark, claim):
            raise FileExistsError(f"{path} exists and was not written by panelkit; choose another folder")
        return
    if not exists(spark, claim):
        spark.createDataFrame([(path,)], "path string").coalesce(1).write.mode("overwrite").text(claim)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the session's shared folder and read it back.

    Cuts the lineage: a lost executor costs a read, not a new computation.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/panelkit-stages/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
