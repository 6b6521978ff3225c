"""Text decoding of message bytes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_text(col: Column | str) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence by U+FFFD.

    Replacement follows the Unicode recommendation of maximal subparts, the
    same rule Python's ``bytes.decode("utf-8", "replace")`` applies.  Valid
    text is returned exactly; null stays null and empty bytes give "".
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))
