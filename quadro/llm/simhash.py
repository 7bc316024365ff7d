"""SimHash near-duplicate detection with a covering code as anchors.

A fingerprint has 64 bits. Two texts are linked when their fingerprints differ
in at most ``max_bits`` bits, and near-duplicate groups are the connected
components of those links.

**Anchor-point covering.** The bits are cut into ``max_bits // 2 + 1`` blocks,
so a linked pair differs in at most one bit of some block. Each block is
covered by a Hamming code: every block value lies within one bit (the covering
radius) of exactly one codeword, its home anchor. A value one bit away from it
then lies within two bits (radius plus threshold) of that anchor. Fingerprints
are therefore replicated to all anchors within two bits, sixteen per 32-bit
block, and compared per anchor with the fingerprints that are at home there.
No linked pair is missed, and a bucket of one of 67 million anchors stays small.

Equal fingerprints are one point, so copies never multiply, and at most 43,745
points lie within three bits of any other: links grow in proportion to points.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from quadro.llm.common import ROW, connected_components, numbered
from quadro.session import persist_run_table
from quadro.sources.tables import read_raw

SEED = 42
LANES = np.uint64(0x0101010101010101)
# Shingles hashed before their bits are counted; bounds memory, also for very long texts.
BLOCK = 1 << 18


def shingle_hashes(text: str | None, words: int) -> Iterator[np.ndarray]:
    """XXH64 of every word shingle of ``text``, in blocks of bounded size."""
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return
    n = max(1, len(tokens) - words + 1)
    for start in range(0, n, BLOCK):
        part = tokens[start : start + BLOCK + words - 1]
        columns = [part[i:] for i in range(words)] if len(part) >= words else [[b" ".join(part)]]
        joined = map(b" ".join, zip(*columns)) if len(columns) > 1 else columns[0]
        yield np.fromiter(map(xxhash.xxh64_intdigest, joined, repeat(SEED)), np.uint64)


def bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of ``hashes`` have each bit set, lowest bit first. Eight bits
    of a hash are added at once in the eight bytes of a word, 255 hashes at a
    time so that no byte overflows."""
    starts = np.arange(0, len(hashes), 255)
    counts = np.empty((8, 8), np.int64)  # [bit within byte, byte]
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & LANES, starts)
        counts[bit] = lanes.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return counts.T.reshape(64)


def fingerprint(text: str | None, words: int) -> int:
    """The fingerprint of one text: a bit is set if more than half of the
    shingle hashes have it. A text without words has fingerprint zero."""
    total, counts = 0, np.zeros(64, np.int64)
    for hashes in shingle_hashes(text, words):
        total += len(hashes)
        counts += bit_counts(hashes)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<i8")[0])


def fingerprint_column(text: Column, words: int) -> Column:
    """The fingerprint of a text column as a (signed) long."""

    @pandas_udf("long")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, words) for t in texts], dtype="int64")

    return run(text)


def covering_flips(width: int) -> list[list[int]]:
    """For each syndrome of the Hamming code of ``width`` = 2**m - 1 bits, the
    bit masks that turn a value into the codewords within two bits, nearest
    first. Bit positions count from 1, as in the code's parity checks."""
    mask = {p: 1 << (p - 1) for p in range(1, width + 1)}
    flips = [[0]]
    for syndrome in range(1, width + 1):
        pairs = [mask[i] | mask[i ^ syndrome] for i in mask if i < i ^ syndrome <= width]
        flips.append([mask[syndrome], *pairs])
    return flips


def syndrome(value: Column, width: int) -> Column:
    """The parity checks of ``value``: 0 for a codeword, else the position of
    the bit that separates it from its nearest codeword."""
    checks = []
    for k in range(width.bit_length()):
        covered = sum(1 << (p - 1) for p in range(1, width + 1) if p >> k & 1)
        checks.append((F.bit_count(value.bitwiseAND(F.lit(covered))) % 2) * (1 << k))
    return sum(checks[1:], checks[0])


def near_links(points: DataFrame, max_bits: int) -> DataFrame:
    """All pairs (a, b) of distinct fingerprints in column ``fp`` that differ
    in at most ``max_bits`` bits, up to 30; a < b."""
    blocks = max_bits // 2 + 1
    bits = 64 // blocks
    width = (1 << ((bits + 1).bit_length() - 1)) - 1
    flips = F.array(*(F.array(*(F.lit(m).cast("long") for m in row)) for row in covering_flips(width)))
    value = F.call_function("shiftrightunsigned", F.col("fp"), F.col("block") * bits).bitwiseAND(F.lit((1 << width) - 1))
    placed = points.select("fp", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")).select(
        "fp", "block", value.alias("value"), F.element_at(flips, (syndrome(value, width) + 1).cast("int")).alias("flips"))
    homes = placed.select(F.col("fp").alias("a"), F.col("block").alias("home_block"),
                          F.col("value").bitwiseXOR(F.col("flips")[0]).alias("home"))
    copies = placed.select(F.col("fp").alias("b"), "block", "value", F.explode("flips").alias("flip")).select(
        "b", "block", F.col("value").bitwiseXOR(F.col("flip")).alias("anchor"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    # Both sides hold many rows for each stored point, which Spark's size
    # estimate leaves out: unhinted, it may send one of them to every executor.
    return homes.hint("merge").join(copies.hint("merge"), (F.col("home_block") == F.col("block")) & (F.col("home") == F.col("anchor"))
                      & (F.col("a") != F.col("b")) & near).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def simhash_groups(docs: DataFrame, words: int = 3, max_bits: int = 3) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, fingerprint (16
    hexadecimal digits) and component_id, the smallest doc_id reachable over
    links of at most ``max_bits`` differing bits.

    Texts are split at white space with A-Z lower-cased; shingles have ``words``
    words, a shorter text is one shingle. Null and empty texts have fingerprint
    zero and are linked like any other. Null ids never name a component unless
    all ids in it are null. Other columns are ignored.
    """
    prints = persist_run_table(docs.select("doc_id", fingerprint_column(F.col("text"), words).alias("fp")), "simhash")
    points = persist_run_table(prints.groupBy("fp").agg(F.min("doc_id").alias("least_id")), "simhash-points")
    linked = connected_components(near_links(points, max_bits), "simhash-components")
    rooted = points.join(linked, F.col("fp") == F.col("node"), "left").select(
        "fp", "least_id", F.coalesce("component", "fp").alias("root"))
    names = rooted.groupBy("root").agg(F.min("least_id").alias("component_id")).withColumnRenamed("root", "named")
    named = rooted.join(names, F.col("root") == F.col("named")).select(F.col("fp").alias("point"), "component_id")
    return prints.join(named, F.col("fp") == F.col("point")).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, the one with the
    smallest id (null last). Rows are told apart by their place, so null and
    repeated ids do not tie rows of different groups together."""
    rows = numbered(docs, "simhash-input")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(ROW).alias("row"))
    groups = persist_run_table(simhash_groups(rows.select(place.alias("doc_id"), "text"), words, max_bits), "simhash-groups")
    gone = groups.where("doc_id.row <> component_id.row").select(F.col("doc_id.row").alias("gone"))
    # The numbers compress so well that Spark would take them for few and collect them.
    return rows.join(gone.hint("merge"), rows[ROW] == gone["gone"], "left_anti").drop(ROW)


def simhash_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint the whole documents table and name each near-duplicate group."""
    return simhash_groups(read_raw(spark, root, "documents"))
