"""Plan shaping helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fence(df: DataFrame) -> DataFrame:
    """Compute ``df``'s columns once, before any later filter looks at them.

    The optimizer pushes a filter below the projections it sits on by
    substituting their expressions into the condition.  For a column built
    from a JSON parse that means parsing the value again for every reference
    in the filter.  A filter cannot move below a generator's output, so
    re-emitting the row through ``inline`` keeps later filters above it and
    each expression runs once per row.  It is a narrow, per-row step: no
    shuffle, no materialization.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
