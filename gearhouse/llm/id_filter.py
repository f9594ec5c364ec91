"""A small filter of row ids, so that rows without a partner need not be shuffled to a join.

The filter has a fixed size.  It never loses an id; with very many ids it lets
more rows through, which the join then drops.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 24


def slot(row_id: str) -> Column:
    """The place of an id in the filter."""
    return F.shiftrightunsigned(F.xxhash64(row_id), 64 - BITS)


def id_filter(rows: DataFrame, row_id: str) -> np.ndarray:
    """The filter of all ids in ``rows``; at most 2 ** (BITS - 6) numbers pass through the driver."""
    bit = F.expr("shiftleft(1L, cast(slot % 64 as int))")
    words = rows.select(slot(row_id).alias("slot")).groupBy(F.expr("slot div 64").alias("word")).agg(F.bit_or(bit).alias("bits"))
    table = words.toArrow()
    result = np.zeros(1 << (BITS - 6), dtype=np.int64)
    result[np.array(table["word"], dtype=np.int64)] = np.array(table["bits"])
    return result


def passing(batch: pa.RecordBatch, ids: np.ndarray) -> pa.RecordBatch:
    """The rows of a batch whose ``slot`` column is in the filter."""
    slots = np.array(batch["slot"])
    return batch.filter(pa.array((ids[slots >> 6] >> (slots & 63) & 1).astype(bool)))
