"""Where jobs keep their outputs, state and checkpoints.

Outputs go under one shared root: the session setting ``fennec.output.dir``
when present, else a ``fennec`` folder in the session's warehouse directory
(shared storage on a cluster).  Streaming checkpoints and lineage cuts go
under the cluster's ``spark.checkpoint.dir``; only a session without one (a
local test) gets a folder next to the outputs.  Nothing here is ever a
machine-local temporary folder, and nothing is deleted.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_SETTING = "fennec.output.dir"
# Bumped whenever the stored layout of a derived dataset changes, so datasets
# written by an older version are never reused.
LAYOUT_VERSION = "1"


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *[p.strip("/") for p in parts]])


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get(OUTPUT_DIR_SETTING, None)
    if not root:
        root = _join(spark.conf.get("spark.sql.warehouse.dir"), "fennec")
    return root


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = _join(output_root(spark), "_checkpoints")
    return _join(root, "fennec")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``."""
    return _join(output_root(spark), job, uuid.uuid4().hex)


def run_checkpoint(spark: SparkSession, job: str) -> str:
    """A fresh streaming checkpoint folder for one run of ``job``."""
    return _join(checkpoint_root(spark), job, uuid.uuid4().hex)


def fresh_database(spark: SparkSession, job: str) -> str:
    """Create a uniquely named database whose managed tables live in a fresh
    folder under the output root, and return its name."""
    name = f"{job}_{uuid.uuid4().hex[:12]}"
    location = run_dir(spark, f"databases/{name}").replace("'", "\\'")
    spark.sql(f"CREATE DATABASE `{name}` LOCATION '{location}'")
    return name


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_fs(spark, path)
    return bool(fs.exists(p))


def source_fingerprint(spark: SparkSession, path: str) -> str:
    """Digest of the files under ``path`` (names, sizes, modification times),
    used to name datasets derived from that input."""
    p, fs = _hadoop_fs(spark, path)
    items = []
    it = fs.listFiles(p, True)
    while it.hasNext():
        st = it.next()
        items.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
    items.sort()
    return hashlib.sha1(("\n".join(items) + LAYOUT_VERSION).encode()).hexdigest()[:16]


def derived_dir(spark: SparkSession, job: str, source: str) -> str:
    """The folder of a dataset derived from ``source``; the same input gives
    the same folder, a changed input a new one."""
    return _join(output_root(spark), job, source_fingerprint(spark, source))
