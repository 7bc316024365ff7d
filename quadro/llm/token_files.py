"""Token-id files: ORC stripes that tasks read in parallel.

ORC stores the ids with integer run-length encoding, keeps minima and maxima of
``doc_id`` per stripe and per row group, and a Bloom filter of document ids, so
a reader that wants a few documents skips all other stripes by metadata alone.
Documents lie in ascending ``doc_id`` order across and within the files.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import LongType

from quadro.llm.common import whole_text
from quadro.llm.tokens import encoder, sliced
from quadro.session import new_run_dir
from quadro.sources.tables import read_raw

ORC_OPTIONS = {
    "orc.bloom.filter.columns": "doc_id",
    "orc.create.index": "true",
    "orc.row.index.stride": "10000",
    "orc.stripe.size": str(64 << 20),
    "compression": "zstd",
}


def write_token_files(docs: DataFrame, path: str, tokenizer: str, spaced: bool = True, end_id: int = 0) -> None:
    """Encode every whole text of ``docs`` (doc_id, text), append ``end_id`` to
    each document and write the ids to the new folder ``path``.

    A null text counts as empty and yields the end id alone; null ids come
    first; repeated rows are written as often as they occur. Other columns are
    ignored. ``part`` and ``part_start`` locate a document within its file.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_text, end = encoder(tokenizer, spaced).encode, end_id.to_bytes(4, "little")
        part, done = TaskContext.get().partitionId(), 0
        for batch in sliced(batches):
            ids = [encode_text(text.as_py()) + end for text in batch.column("text")]
            counts = np.array([len(x) // 4 for x in ids], np.int64)
            ends = np.concatenate([[0], np.cumsum(counts)])
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(np.full(len(ids), part, np.int32)), pa.array(done + ends[:-1]),
                pa.array(counts), pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)),
                                                           pa.array(np.frombuffer(b"".join(ids), np.int32)))],
                names=["doc_id", "part", "part_start", "n_tokens", "ids"])
            done += int(ends[-1])

    kind = docs.schema["doc_id"].dataType.simpleString()
    # Rows that share an id, such as null, may fill several ranges.
    order = ["doc_id", "place"]
    ordered = (docs.select("doc_id", whole_text().alias("text"), F.monotonically_increasing_id().alias("place"))
               .repartitionByRange(*order).sortWithinPartitions(*order).drop("place"))
    ordered.mapInArrow(encode, f"doc_id {kind}, part int, part_start long, n_tokens long, ids array<int>").write.options(
        **ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token-file folder: doc_id, start (ids of all
    documents before it), n_tokens and ids. Only file totals, one row per
    file, meet in one place to give the starts."""
    files = spark.read.orc(path)
    totals = files.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(F.col("part").alias("file"), F.coalesce(F.sum("total").over(before), F.lit(0)).alias("file_start"))
    return files.join(F.broadcast(starts), F.col("part") == F.col("file")).select(
        "doc_id", (F.col("file_start") + F.col("part_start")).alias("start"), "n_tokens", "ids")


@pandas_udf(LongType())
def ids_crc32(ids: pd.Series) -> pd.Series:
    """CRC-32 of a list of ids as little-endian unsigned 32-bit integers."""
    return pd.Series([zlib.crc32(np.asarray(x, "<u4").tobytes()) for x in ids], dtype="int64")


def token_file_index(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Write the documents table as token files and index them from the files."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = new_run_dir(spark, "token-files")
    write_token_files(read_raw(spark, root, "documents"), path, tokenizer)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", ids_crc32("ids").alias("ids_crc32"))
