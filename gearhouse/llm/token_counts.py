"""Lengths of documents in flat files of token ids, found by their separators alone.

The files hold nothing but fixed-size token ids, with an end-of-document id
after each document, and no index.  They are cut into blocks wherever the byte
count falls; each block is searched for separators in one vectorised pass, and
a prefix scan over the blocks' last separators gives the documents that cross
a border their true lengths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gearhouse.sources.store import materialize

BLOCK_BYTES = 32 << 20


def document_lengths(
    spark: SparkSession, folder: str, separator: int, *, dtype: str = "uint16", pattern: str = "*.bin", block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """``(file, document, first_token, n_tokens)``: every document of every file, numbered from 0.

    ``n_tokens`` leaves out the separator, so two separators in a row enclose
    an empty document.  Tokens after the last separator are a document; empty
    files have none.  ``dtype`` is the ids' numpy type, in little-endian order.
    Bytes after the last whole id are ignored.
    """
    width = np.dtype(dtype).itemsize
    per_block = max(1, block_bytes // width)
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    tokens = F.floor(F.col("length") / width)
    blocks = (
        files.select(F.col("path").alias("file"), tokens.alias("size"))
        .where("size > 0")
        .withColumn("start", F.explode(F.sequence(F.lit(0), F.col("size") - 1, F.lit(per_block))))
        .repartition("file", "start")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        for batch in batches:
            for file, size, start in zip(*(batch[c].to_pylist() for c in ("file", "size", "start")), strict=True):
                store, path = fs.FileSystem.from_uri(file)
                with store.open_input_file(path) as stream:
                    stream.seek(start * width)
                    raw = stream.read(min(per_block, size - start) * width)
                ends = np.flatnonzero(np.frombuffer(raw, dtype=np.dtype(dtype).newbyteorder("<")) == separator) + start
                if start + per_block >= size and (not len(ends) or ends[-1] < size - 1):
                    ends = np.append(ends, size)  # the rest of the file ends with it
                yield pa.record_batch([pa.array([file]), pa.array([start]), pa.array([ends])], names=["file", "start", "ends"])

    found = materialize(blocks.mapInArrow(search, "file string, start bigint, ends array<bigint>").where(F.size("ends") > 0))
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    # The scan sees one short row per block: its last separator and their number.
    borders = found.select("file", "start", F.element_at("ends", -1).alias("end"), F.size("ends").alias("n")).select(
        "file",
        "start",
        F.coalesce(F.max("end").over(before), F.lit(-1)).alias("last"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"),
    )
    stitched = found.join(borders, ["file", "start"])
    begins = F.concat(F.array("last"), F.slice("ends", F.lit(1), F.size("ends") - 1))
    return stitched.select("file", "earlier", F.posexplode(F.arrays_zip(begins.alias("begin"), F.col("ends").alias("end")))).select(
        "file",
        (F.col("earlier") + F.col("pos")).alias("document"),
        (F.col("col.begin") + 1).alias("first_token"),
        (F.col("col.end") - F.col("col.begin") - 1).alias("n_tokens"),
    )
