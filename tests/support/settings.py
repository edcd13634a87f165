"""Spark configuration overrides that exercise large-scale code paths on small inputs."""

from tallyhouse.operators.hot_keys import HOT_KEY_THRESHOLD_CONF

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# Force shuffle joins, key salting and group splitting, and fail on any join without a join key.
LARGE_SCALE_CONF = NO_BROADCAST_CONF | {
    HOT_KEY_THRESHOLD_CONF: "3",
    "spark.sql.crossJoin.enabled": "false",
}

# Lower the AQE thresholds so that a partition of a few kilobytes is treated like a multi-gigabyte one.
SPLIT_SMALL_PARTITIONS_CONF = NO_BROADCAST_CONF | {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}

# Disable AQE so that every shuffle keeps its eight partitions.
NO_AQE_CONF = {"spark.sql.adaptive.enabled": "false"}
