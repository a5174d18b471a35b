"""Create a Spark session with this library's default settings."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Mapping

from pyspark.sql import SparkSession

# These can be set only at session startup.
STARTUP_SETTINGS = {
    # Beyond 2,000 shuffle partitions Spark reports average block sizes, which hide a hot key.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Recording the Python call site of every column slows down building large query plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# These apply only if neither the cluster nor the caller has set a value.
DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Streaming queries keep every id they have seen in state, which outgrows the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_session(
    app_name: str = "wordcast", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. `settings` override the library defaults."""
    startup_conf = {**STARTUP_SETTINGS, **(settings or {})}
    spark = (
        SparkSession.builder.appName(app_name).config(map=startup_conf).getOrCreate()
    )
    for key, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_local_checkpoint_folder(master: str) -> str:
    """Return the fallback checkpoint folder for local mode, or raise for any other master."""
    if not re.fullmatch(r"local(\[.*\])?", master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file://{tempfile.gettempdir()}"
