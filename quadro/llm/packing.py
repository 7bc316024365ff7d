"""Packing of documents into training sequences of one window length.

A document gives full windows and a remainder. Remainders are combined so that
whole ones fill a window exactly: shallow combinations (up to three equal
lengths and their complement) are enumerated, non-negative least squares on the
histogram of remainder lengths says how often to use each, and the counts are
rounded to what is there. What is left over is packed greedily as one stream,
cut at window ends. The last incomplete window is cut into powers of two, which
need no padding.

Only the histogram (one number per length below the window) reaches the driver;
documents are ranked within their length by running totals over small buckets.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadro.llm.common import whole_text, with_running_totals
from quadro.llm.tokens import encoder, sliced
from quadro.session import TEXT_TABLE_CODEC, persist_run_table
from quadro.sources.tables import read_raw

WINDOW = 4096
BUCKET_ROWS = 50_000
LEAST_BUCKETS = 64
PIECE = "struct<start: long, length: long, sequence_id: long, offset: long>"


def encode_documents(docs: DataFrame, tokenizer: str, spaced: bool, end_id: int) -> DataFrame:
    """doc_id, n_tokens and ids of every row, with ``end_id`` appended. Ids are
    stored in two bytes each if all ids of the document fit, else in four."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_text, end = encoder(tokenizer, spaced).encode, end_id.to_bytes(4, "little")
        for batch in sliced(batches):
            ids = [np.frombuffer(encode_text(text.as_py()) + end, "<u4") for text in batch.column("text")]
            stored = [x.astype("<u2") if x.max() < 1 << 16 else x for x in ids]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(x) for x in ids], pa.int64()),
                 pa.array([x.tobytes() for x in stored], pa.binary())], names=["doc_id", "n_tokens", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(
        encode, f"doc_id {kind}, n_tokens long, ids binary")


def solve_repeats(counts: np.ndarray, window: int, steps: int = 400) -> list[tuple[int, int, int]]:
    """How often to use which combination, as (length, times, repeats): a
    sequence of ``times`` remainders of ``length`` and one of what then lacks.
    ``counts[n]`` remainders have length n; no more than those are used."""
    length = np.concatenate([np.arange(1, (window - 1) // k + 1) for k in (1, 2, 3)])
    times = np.concatenate([np.full((window - 1) // k, k) for k in (1, 2, 3)])
    useful = (length * times < window) & ((times > 1) | (2 * length <= window))
    length, times = length[useful], times[useful]
    rest = window - length * times
    possible = (counts[length] > 0) & (counts[rest] > 0)
    length, times, rest = length[possible], times[possible], rest[possible]

    def used(x: np.ndarray) -> np.ndarray:
        return np.bincount(length, times * x, window) + np.bincount(rest, x, window)

    # Accelerated projected gradient; 36 bounds the squared norm of the matrix:
    # columns sum to at most 4, rows to at most 9.
    x = previous = np.zeros(len(length))
    for step in range(1, steps + 1):
        ahead = x + (step - 1) / (step + 2) * (x - previous)
        over = used(ahead) - counts
        previous, x = x, np.maximum(0, ahead - (times * over[length] + over[rest]) / 36)
    left, chosen = counts.astype(np.int64), []
    for i in np.argsort(-x, kind="stable"):
        a, k, b = int(length[i]), int(times[i]), int(rest[i])
        most = left[a] // (k + 1) if a == b else min(left[a] // k, left[b])
        if repeats := int(min(round(x[i]), most)):
            chosen.append((a, k, repeats))
            left[a] -= k * repeats
            left[b] -= repeats
    return chosen


def placements(chosen: list[tuple[int, int, int]], window: int) -> tuple[list[tuple[int, ...]], np.ndarray]:
    """Where the ranked remainders of each length go: rows (length, first rank,
    end rank, first sequence, remainders per sequence, first offset); and how
    many remainders of each length are placed."""
    rows, placed, sequence = [], np.zeros(window, np.int64), 0
    for a, k, repeats in chosen:
        for length, per, offset in ((a, k, 0), (window - a * k, 1, a * k)):
            first = int(placed[length])
            placed[length] += per * repeats
            rows.append((length, first, int(placed[length]), sequence, per, offset))
        sequence += repeats
    return rows, placed


def stream_pieces(start: Column, length: Column, before: Column, tokens: int, first_sequence: int, window: int) -> Column:
    """The pieces of a remainder that lies at ``start`` of the leftover stream
    of ``tokens`` ids; ``before`` ids of its document precede it."""
    whole = tokens // window * window
    tail = [whole]
    for power in range(window.bit_length(), -1, -1):
        if (tokens - whole) >> power & 1:
            tail.append(tail[-1] + (1 << power))
    bounds = F.array(*(F.lit(b).cast("long") for b in tail))
    next_window = (F.floor(start / window) + 1) * window
    inner = F.filter(F.concat(F.array(next_window), bounds), lambda b: (b > start) & (b < start + length)
                     & ((b <= whole) | F.array_contains(bounds, b)))
    cuts = F.array_sort(F.array_distinct(F.concat(F.array(start, start + length), inner)))

    def piece(i: Column) -> Column:
        at, end = F.get(cuts, i), F.get(cuts, i + 1)
        segment = F.size(F.filter(bounds, lambda b: b <= at))
        in_tail = at >= whole
        return F.struct(
            (before + at - start).alias("start"), (end - at).alias("length"),
            (first_sequence + F.when(in_tail, whole // window + segment - 1).otherwise(F.floor(at / window))).cast("long").alias("sequence_id"),
            F.when(in_tail, at - F.get(bounds, segment - 1)).otherwise(at % window).cast("long").alias("offset"))

    return F.transform(F.sequence(F.lit(0), F.size(cuts) - 2), piece).cast(f"array<{PIECE}>")


def plan_pieces(rows: DataFrame, window: int = WINDOW) -> DataFrame:
    """For a stored table of ``row`` and ``n_tokens`` (at least 1), the pieces
    of each row and the sequence and offset where each goes."""
    buckets = max(LEAST_BUCKETS, -(-rows.count() // BUCKET_ROWS))
    sized = rows.select("row", F.floor(F.col("n_tokens") / window).alias("full"), (F.col("n_tokens") % window).alias("rest"),
                        F.pmod(F.xxhash64("row"), F.lit(buckets)).alias("bucket"))
    counts = np.zeros(window, np.int64)
    for rest, n in sized.where("rest > 0").groupBy("rest").count().collect():  # at most one row per length
        counts[rest] = n
    chosen = solve_repeats(counts, window)
    table, placed = placements(chosen, window)
    tokens = int(((counts - placed) * np.arange(window)).sum())
    combined = sum(repeats for _, _, repeats in chosen)
    streamed = tokens // window + (tokens % window).bit_count()

    ranked = with_running_totals(sized, ["rest"], "bucket", [F.col("row")], {"rank": F.lit(1)})
    places = rows.sparkSession.createDataFrame(
        table, "place_length long, first long, end long, sequence long, per long, place_offset long")
    # The table has at most six rows per length below the window.
    placed_rows = persist_run_table(
        ranked.join(F.broadcast(places), (F.col("rest") == F.col("place_length")) & (F.col("rank") >= F.col("first"))
                    & (F.col("rank") < F.col("end")), "left").select(
            "row", "full", "rest", "bucket",
            (F.col("sequence") + F.floor((F.col("rank") - F.col("first")) / F.col("per"))).alias("sequence"),
            (F.col("place_offset") + (F.col("rank") - F.col("first")) % F.col("per") * F.col("rest")).alias("offset")),
        "packing-places")
    located = with_running_totals(placed_rows, [], "bucket", [F.col("row")], {
        "full_before": F.col("full"), "stream_start": F.when(F.col("sequence").isNull(), F.col("rest")).otherwise(0)})
    before = F.col("full") * window
    full = F.when(F.col("full") > 0, F.transform(F.sequence(F.lit(0).cast("long"), F.col("full") - 1), lambda i: F.struct(
        (i * window).alias("start"), F.lit(window).cast("long").alias("length"),
        (combined + streamed + F.col("full_before") + i).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
        ).cast(f"array<{PIECE}>")).otherwise(F.array().cast(f"array<{PIECE}>"))
    rest = (F.when(F.col("rest") == 0, F.array().cast(f"array<{PIECE}>"))
            .when(F.col("sequence").isNotNull(), F.array(F.struct(
                before.alias("start"), F.col("rest").alias("length"), F.col("sequence").alias("sequence_id"), "offset")).cast(f"array<{PIECE}>"))
            .otherwise(stream_pieces(F.col("stream_start"), F.col("rest"), before, tokens, combined, window)))
    return located.select(F.col("row").alias("planned"), F.concat(full, rest).alias("pieces"))


def pack_documents(docs: DataFrame, tokenizer: str, spaced: bool = False, end_id: int = 2, window: int = WINDOW) -> DataFrame:
    """Encode and pack all rows of ``docs`` (doc_id, text). One row per piece:
    doc_id, start, length, doc_tokens, sequence_id, offset and ids, the piece's
    ids as little-endian unsigned 32-bit integers.

    A null or empty text is its end id alone. Repeated rows, and rows with null
    or equal ids, are packed separately. Other columns are ignored.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc_id, n, ids, pieces in zip(*(c.to_pylist() for c in batch.columns)):
                values = np.frombuffer(ids, "<u2" if len(ids) == 2 * n else "<u4").astype("<u4", copy=False)
                found += [(doc_id, p["start"], p["length"], n, p["sequence_id"], p["offset"],
                           values[p["start"] : p["start"] + p["length"]].tobytes()) for p in pieces]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), [
                    batch.schema.field("doc_id").type, *[pa.int64()] * 5, pa.binary()])], names=names)

    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
    encoded = persist_run_table(
        encode_documents(docs, tokenizer, spaced, end_id).withColumn("row", F.monotonically_increasing_id()), "packing-ids",
        codec=TEXT_TABLE_CODEC)
    plan = plan_pieces(encoded.select("row", "n_tokens"), window)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return encoded.join(plan, F.col("row") == F.col("planned")).select("doc_id", "n_tokens", "ids", "pieces").mapInArrow(
        cut, f"doc_id {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def piece_index(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Pack ``docs`` and describe each piece, its ids by their checksum."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(docs, tokenizer).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def pack_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Pack the whole documents table into training sequences."""
    return piece_index(read_raw(spark, root, "documents"))
