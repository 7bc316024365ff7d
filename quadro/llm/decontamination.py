"""Removal of training documents that repeat benchmark items word for word.

Each task turns its documents into shards of about a million words and builds a
suffix array of each: the word positions, sorted by the words that follow. Every
suffix of every test item is then looked up by binary search. It occurs where the
shard's suffixes begin with the same words; occurrences that continue each other
are joined to the longest verbatim matches.

Suffixes are sorted by doubling: the order by twice as many words follows from the
order by the first half and, where that is equal, by the second.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from quadro.llm.common import ROW, numbered
from quadro.session import persist_run_table
from quadro.sources.tables import read_raw

WINDOW = 10
WORDS = re.compile(rb"[0-9a-z\x80-\xff]+")  # of UTF-8 bytes with A-Z lower-cased
SHARD_WORDS = 1_000_000
# Test items travel to every task in blocks of about this many bytes; each block is a pass over the documents.
BLOCK_BYTES = 20_000_000
MATCHES = "struct<n_words: int, matches: array<struct<item_id: string, item_start: int, start: int, n_words: int>>>"


def begun_at(words: np.ndarray, offset: int) -> np.ndarray:
    """For each position the entry ``offset`` further on, 0 beyond the end."""
    return np.concatenate([words[offset:], np.zeros(min(offset, len(words)), np.int64)])


def joined_keys(words: np.ndarray, offset: int, base: int) -> np.ndarray:
    """One number per position for its entry and the one ``offset`` further on;
    0 if either is 0, so that unknown words and ends match nothing."""
    second = begun_at(words, offset)
    return np.where((words > 0) & (second > 0), words * base + second, 0)


def occurrences(shard: np.ndarray, items: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Look up the first ``length`` words from every position of ``items`` in the
    suffix array of ``shard``. Both hold word numbers, 0 for unknown words and
    ends. Returns the suffix array and, per position of the items, the first and
    last place in it (equal if there is none)."""
    width = 1
    while 2 * width <= length:
        base = int(max(shard.max(initial=0), items.max(initial=0))) + 1
        keys, sought = joined_keys(shard, width, base), joined_keys(items, width, base)
        known = np.nonzero(keys)[0]
        sorted_keys, ranks = np.unique(keys[known], return_inverse=True)
        shard = np.zeros(len(shard), np.int64)
        shard[known] = ranks + 1
        place = np.searchsorted(sorted_keys, sought)
        found = np.append(sorted_keys, -1)[place] == sought
        items = np.where(found & (sought > 0), place + 1, 0)
        width *= 2
    if rest := length - width:
        base = int(max(shard.max(initial=0), items.max(initial=0))) + 1
        shard, items = joined_keys(shard, rest, base), joined_keys(items, rest, base)
    known = np.nonzero(shard)[0]
    suffixes = known[np.argsort(shard[known])]
    ordered = shard[suffixes]
    return suffixes, np.searchsorted(ordered, items), np.where(items > 0, np.searchsorted(ordered, items, "right"), np.searchsorted(ordered, items))


class SoughtItems:
    """Benchmark items as numbered words, ready to be sought in shards."""

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        self.ids = [item_id for item_id, _ in items]
        self.vocabulary: dict[bytes, int] = {}
        words, owner, at, lengths = [], [], [], []
        for number, (_, text) in enumerate(items):
            own = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in WORDS.findall(text.lower())]
            words += [*own, 0]
            owner += [number] * (len(own) + 1)
            at += range(len(own) + 1)
            lengths += [min(window, len(own))] * (len(own) + 1)
        self.words, self.owner, self.at, self.lengths = (np.array(x, np.int64) for x in (words, owner, at, lengths))

    def numbers(self, text: bytes | None) -> np.ndarray:
        found = WORDS.findall((text or b"").lower())
        return np.fromiter(map(self.vocabulary.get, found, repeat(0)), np.int64, len(found))

    def longest_matches(self, shard: np.ndarray) -> np.ndarray:
        """Rows of start in the shard, item, start in the item and words, by start."""
        met = [np.zeros((0, 4), np.int64)]
        for length in np.unique(self.lengths[self.lengths > 0]):
            suffixes, first, last = occurrences(shard, self.words, int(length))
            asked = np.nonzero((last > first) & (self.lengths == length))[0]
            times = (last - first)[asked]
            query = np.repeat(asked, times)
            place = np.arange(times.sum()) - np.repeat(times.cumsum() - times, times) + np.repeat(first[asked], times)
            start, item, at = suffixes[place], self.owner[query], self.at[query]
            order = np.lexsort((start, start - at, item))
            start, item, at = start[order], item[order], at[order]
            new = np.ones(len(start), bool)
            new[1:] = (np.diff(item) != 0) | (np.diff(start - at) != 0) | (np.diff(start) != 1)
            heads = np.nonzero(new)[0]
            steps = np.diff(np.append(heads, len(start)))
            met.append(np.stack([start[heads], item[heads], at[heads], steps + length - 1], axis=1))
        rows = np.concatenate(met)
        return rows[np.lexsort(rows.T[::-1])]


def verbatim_matches(items: SoughtItems, text: Column) -> Column:
    """The number of words of a text, and its longest verbatim matches with the items."""

    @arrow_udf(MATCHES)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            counts, ends, found, shard, held, done = [], [0], [], [], 0, 0
            for i, text in enumerate(texts.cast(pa.large_binary())):
                words = items.numbers(text.as_py())
                counts.append(len(words))
                shard += [words, [0]]
                held += len(words) + 1
                if held >= SHARD_WORDS or i == len(texts) - 1:
                    matches = items.longest_matches(np.concatenate(shard).astype(np.int64))
                    starts = np.cumsum([0, *(n + 1 for n in counts[done:])])
                    owner = np.searchsorted(starts, matches[:, 0], "right") - 1
                    matches[:, 0] -= starts[owner]
                    ends += (ends[-1] + np.bincount(owner, minlength=len(starts) - 1).cumsum()).tolist()
                    found.append(matches)
                    shard, held, done = [], 0, len(counts)
            start, item, item_start, n_words = np.concatenate(found or [np.zeros((0, 4), np.int64)]).T
            fields = [pa.array([items.ids[i] for i in item], pa.string()), *(pa.array(x, pa.int32()) for x in (item_start, start, n_words))]
            rows = pa.StructArray.from_arrays(fields, ["item_id", "item_start", "start", "n_words"])
            yield pa.StructArray.from_arrays(
                [pa.array(counts, pa.int32()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows)], ["n_words", "matches"])

    return search(text)


def item_texts(items: DataFrame) -> tuple[DataFrame, int]:
    """The items (item_id, text) that have a text, and into how many blocks they go."""
    texts = items.where("text IS NOT NULL").select(F.col("item_id").cast("string").alias("item_id"), F.encode("text", "UTF-8").alias("text"))
    return texts, 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES


def one_block(texts: DataFrame, number: int, blocks: int, window: int) -> SoughtItems:
    own = texts.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number)
    return SoughtItems([(r.item_id, bytes(r.text)) for r in own.collect()], window)  # BLOCK_BYTES bounds it


def find_contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_words and matches, the
    longest verbatim matches with ``items`` (item_id, text) and where they lie.

    A match has at least ``window`` words, or the whole of a shorter item. Null and
    wordless texts match nothing. Repeated documents and repeated items are each
    reported; null item ids stay null. Other columns are ignored.
    """
    texts, blocks = item_texts(items)

    def search(rows: DataFrame, number: int) -> DataFrame:
        return rows.withColumn("found", verbatim_matches(one_block(texts, number, blocks, window), F.col("text"))).drop("text")

    if blocks == 1:
        return search(docs.select("doc_id", "text"), 0).select("doc_id", "found.*")
    rows = numbered(docs.select("doc_id", "text"), "contamination-input")
    passes = [persist_run_table(search(rows, number), "contamination") for number in range(blocks)]
    # A document has one row per block of items.
    return reduce(DataFrame.union, passes).groupBy(ROW).agg(
        F.first("doc_id").alias("doc_id"), F.max("found.n_words").alias("n_words"),
        F.flatten(F.collect_list("found.matches")).alias("matches")).drop(ROW)


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without the documents that hold a window of any item, with all
    columns. Null and empty texts stay."""
    texts, blocks = item_texts(items)
    for number in range(blocks):
        if number:
            docs = persist_run_table(docs, "uncontaminated")  # a task holds one block at a time
        found = verbatim_matches(one_block(texts, number, blocks, window), docs["text"])
        docs = docs.where(F.size(found["matches"]) == 0)
    return docs


def covered_words(matches: Column) -> Column:
    """How many words lie in at least one match."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["start"].alias("start"), (m["start"] + m["n_words"]).alias("end"))))
    return F.aggregate(
        spans, F.struct(F.lit(0).alias("end"), F.lit(0).alias("words")),
        lambda done, s: F.struct(F.greatest(done["end"], s["end"]).alias("end"),
                                 (done["words"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], done["end"]))).alias("words")),
        lambda done: done["words"])


def contamination_report(spark: SparkSession, root: str) -> DataFrame:
    """Search the whole documents table for passages of the benchmark table."""
    found = find_contamination(read_raw(spark, root, "documents"), read_raw(spark, root, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"])))
    return found.select("doc_id", F.col("n_words").cast("long").alias("n_words"), covered_words(F.col("matches")).cast("long").alias("n_hit"), items.alias("items")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))
