"""Session settings the jobs are designed around, and a builder that applies them.

* Adaptive query execution re-plans joins from measured sizes (broadcasting
  small dimensions), coalesces small shuffle partitions and splits skewed ones
  (a hot customer, a busy route or a busy date).
* The session time zone is UTC so that instants print and compare the same
  everywhere; the jobs themselves do not depend on it.
* ``spark.sql.shuffle.partitions`` is a starting point; AQE coalesces from it.
  On a large cluster, size it so each shuffle partition is a few hundred MB
  at the largest stage (for example total shuffle bytes / 256 MB).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app_name: str = "skyledger", master: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A SparkSession with :data:`RECOMMENDED_CONF` plus ``extra`` settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
