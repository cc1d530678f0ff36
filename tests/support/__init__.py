"""Shared test helpers: row builders, assertions and pure Python reference implementations of the jobs."""

# Run small tables through the same execution paths as large ones: multiple partitions and no automatic broadcast joins.
CLUSTER_LIKE_CONF = {
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
