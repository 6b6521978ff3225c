"""Deterministic document ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def request_id(topic: Column, partition: Column, offset: Column, branch: Column) -> Column:
    """Lowercase hex SHA-256 of ``topic:partition:offset:branch``.

    The id is a pure function of the record identity and branch, so writing a
    request twice (a rerun, a retried batch) overwrites instead of adding.
    """
    return F.sha2(F.concat_ws(":", topic, partition.cast("string"),
                              offset.cast("string"), branch), 256)
