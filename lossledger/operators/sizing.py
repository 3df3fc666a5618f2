"""Table size estimates and session broadcast limits."""

from __future__ import annotations

import operator
import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, to_json, zeroifnull
from pyspark.sql.types import AtomicType, BinaryType, StringType

from lossledger.session import is_local

BROADCAST_THRESHOLD = "spark.sql.autoBroadcastJoinThreshold"

# Spark compares its broadcast threshold with compressed file sizes. Sizes here are uncompressed,
# so the threshold is scaled by this factor.
COMPRESSION_ALLOWANCE = 4

# A hash table is about three times the size of its rows, so this uses about 5% of the heap.
HEAP_SHARE = 1 / 64

# Hard cap on both broadcast limits, regardless of configuration.
MAX_BROADCAST_BYTES = 2**29

_FIELD_BYTES = 8
_UNIT_BYTES = {"": 1, "k": 2**10, "m": 2**20, "g": 2**30, "t": 2**40, "p": 2**50}


def total_bytes(rows: DataFrame) -> Column:
    """Build an aggregate expression that estimates the uncompressed size of ``rows`` in bytes."""
    sizes = [lit(_FIELD_BYTES * (len(rows.columns) + 1)).cast("bigint")]
    for column in rows.schema:
        if isinstance(column.dataType, (StringType, BinaryType)):
            sizes.append(zeroifnull(octet_length(column.name)))
        elif not isinstance(column.dataType, AtomicType):
            sizes.append(zeroifnull(octet_length(to_json(column.name))))
    return zeroifnull(F.sum(reduce(operator.add, sizes)))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast threshold in uncompressed bytes; negative if disabled."""
    threshold = _parse_byte_size(spark.conf.get(BROADCAST_THRESHOLD))
    return min(threshold * COMPRESSION_ALLOWANCE, MAX_BROADCAST_BYTES)


def get_broadcast_memory_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size in uncompressed bytes, based on the smallest heap.

    If the session sets an explicit threshold, :func:`get_broadcast_threshold` applies instead.
    """
    if spark.conf.get(BROADCAST_THRESHOLD, None) is not None:
        return get_broadcast_threshold(spark)
    memory_keys = [
        "spark.driver.memory",
        *([] if is_local(spark) else ["spark.executor.memory"]),
    ]
    min_heap_bytes = min(
        _parse_byte_size(spark.conf.get(key, "1g")) for key in memory_keys
    )
    return min(int(min_heap_bytes * HEAP_SHARE), MAX_BROADCAST_BYTES)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _parse_byte_size(size: str) -> int:
    """Parse a Spark size string, such as ``64m``, into bytes."""
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * _UNIT_BYTES[unit]
