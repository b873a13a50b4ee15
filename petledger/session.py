"""Session helpers: the shared working folder and tunable limits.

Intermediate tables and warehouse versions are written under the folder the
cluster names in ``spark.checkpoint.dir``, so they survive executor loss and
cut long lineages. Only a local session without that setting gets a private
temporary folder; a cluster session without it is refused.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Largest size of a lookup side to broadcast, by Spark's own estimate, which counts compressed files;
# larger sides use a salted shuffle join.
BROADCAST_MAX_BYTES_KEY = "petledger.broadcast.maxBytes"
DEFAULT_BROADCAST_MAX_BYTES = 16 << 20

# Number of salt buckets a hot join key is spread over when a side is too big to broadcast.
SALT_BUCKETS_KEY = "petledger.join.saltBuckets"
DEFAULT_SALT_BUCKETS = 16


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set up for checkpoint() as well."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if configured:
        if current is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current is not None:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="petledger-")
    sc.setCheckpointDir(folder)
    return folder


def run_dir(spark: SparkSession, kind: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/petledger-runs/{kind}-{uuid.uuid4().hex}"


def broadcast_max_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_MAX_BYTES_KEY, str(DEFAULT_BROADCAST_MAX_BYTES)))


def salt_buckets(spark: SparkSession) -> int:
    return int(spark.conf.get(SALT_BUCKETS_KEY, str(DEFAULT_SALT_BUCKETS)))


def build_session(master: str = "local[*]", app_name: str = "petledger") -> SparkSession:
    """A session with the settings the jobs are tuned for (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .getOrCreate()
    )
