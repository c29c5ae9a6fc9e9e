"""Where jobs keep their outputs and lineage cuts.

Jobs write into the shared folder the cluster names in ``spark.checkpoint.dir``.
Only a local-mode session without that setting gets a private folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import time
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; set one only for a local session that lacks it."""
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if path:
        return path.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    path = tempfile.mkdtemp(prefix="screenlens-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def work_dir(spark: SparkSession, job: str, source: str) -> str:
    """A stable output folder for one job over one input folder."""
    tag = re.sub(r"[^A-Za-z0-9_.-]", "_", os.path.basename(source.rstrip("/"))) or "data"
    address = source if "://" in source else os.path.abspath(source)
    digest = hashlib.sha1(address.encode()).hexdigest()[:10]
    return f"{checkpoint_root(spark)}/screenlens/{tag}-{digest}/{job}"


def input_mark(spark: SparkSession, *tables: str) -> str:
    """A short digest of the files of the tables at these addresses; it changes when a file is added or rewritten.

    Outputs kept under a name with this mark are found again only for the same input. Only the
    files' names, sizes and times are read.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(tables))
    file = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return hashlib.sha1(str(files.agg(F.count("*"), F.sum(file)).first()).encode()).hexdigest()[:10]


def at_once(spark: SparkSession, job: Callable, inputs: Iterable, most: int = 5) -> list:
    """The results of ``job`` for each input, up to ``most`` at a time.

    Steps that keep few cores busy then leave the others to Spark jobs of the other inputs.
    """
    with ThreadPoolExecutor(most) as pool:
        started = [pool.submit(inheritable_thread_target(spark)(job), x) for x in inputs]
        return [one.result() for one in started]


def new_version(base: str) -> str:
    """The address of a new folder for one run of a job that publishes its output under ``base``."""
    return f"{base}/version-{uuid.uuid4().hex}"


def publish(spark: SparkSession, version: str) -> None:
    """Make a finished version the one that readers find from now on.

    This adds one small file and replaces none, so a job that stops midway leaves the version
    before it readable, and readers of an older version aren't disturbed.
    """
    base, _, name = version.rpartition("/")
    entry = spark.createDataFrame([(name, time.time_ns())], "version string, published_at long")
    entry.coalesce(1).write.mode("append").parquet(f"{base}/published")


def published(spark: SparkSession, base: str) -> str | None:
    """The address of the version published last under ``base``, or None before the first."""
    entries = saved_table(spark, f"{base}/published")
    last = entries.orderBy(F.desc("published_at")).first() if entries is not None else None
    return f"{base}/{last['version']}" if last else None


def saved_table(spark: SparkSession, path: str, kind: str = "parquet") -> DataFrame | None:
    """A table written earlier, or None where there is none yet; other errors are raised."""
    try:
        return spark.read.format(kind).load(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
