"""Tables stored in parts, of which a new version rewrites only some.

A store holds one or more tables, each divided into parts such as years or hash
buckets of a key. A version is a small file that names the folder of every part.
Changing a table writes new folders for the changed parts; committing adds a
version that names them and keeps all others as they are. Readers see whole
versions only, and a job that fails before it commits changes nothing.

One job at a time may change a store. Nothing is deleted, so every earlier
version stays readable.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence

from pyarrow import fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quadro.operators.quality import key_text
from quadro.session import RUN_TABLE_CODEC
from quadro.sources.files import filesystem
from quadro.sources.upserts import upsert_replace

PART = "_part"


class Store:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.fs, self.base = filesystem(self.path)
        numbers = [int(i.base_name.partition(".")[0]) for i in self.fs.get_file_info(
            pafs.FileSelector(f"{self.base}/versions", allow_not_found=True)) if i.base_name.endswith(".json")]
        self.number = max(numbers, default=0)
        self.tables: dict[str, dict] = {}
        if self.number:
            with self.fs.open_input_stream(self._version_file(self.number)) as stream:
                self.tables = json.loads(stream.read())

    def _version_file(self, number: int) -> str:
        return f"{self.base}/versions/{number:08d}.json"

    def parts(self, table: str) -> dict[str, str]:
        """The folder of every part, relative to the store."""
        return self.tables[table]["parts"]

    def read(self, table: str, parts: Iterable[object] | None = None) -> DataFrame:
        """A table, or only the given parts of it."""
        known, schema = self.parts(table), StructType.fromJson(self.tables[table]["schema"])
        chosen = known if parts is None else [str(p) for p in parts if str(p) in known]
        if not chosen:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.path}/{known[p]}" for p in chosen])

    def write(self, table: str, rows: DataFrame, part: Column, replaced: Iterable[object] | None = None,
              indexed: Sequence[str] = ()) -> dict:
        """Write ``rows`` as new folders for their parts and return the change to
        commit. ``replaced`` names the parts that the rows replace (None: all of
        the table); one without rows disappears. Files get Bloom filters on the
        columns ``indexed``, so a reader that wants few keys skips most of them."""
        folder = f"{table}/{uuid.uuid4().hex[:12]}"
        writer = rows.withColumn(PART, part.cast("string")).hint("rebalance", F.col(PART)).write.option("compression", RUN_TABLE_CODEC)
        for column in indexed:
            writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true")
        writer.partitionBy(PART).parquet(f"{self.path}/{folder}")
        found = self.fs.get_file_info(pafs.FileSelector(f"{self.base}/{folder}"))
        written = {i.base_name.partition("=")[2]: f"{folder}/{i.base_name}" for i in found if i.type == pafs.FileType.Directory}
        gone = {str(p) for p in replaced} if replaced is not None else self.tables.get(table, {}).get("parts", {}).keys()
        kept = {p: f for p, f in self.tables.get(table, {}).get("parts", {}).items() if p not in gone}
        return {table: {"schema": rows.schema.jsonValue(), "parts": kept | written}}

    def commit(self, *changes: dict) -> int:
        """Make all changes visible at once, as the next version."""
        tables = dict(self.tables)
        for change in changes:
            tables |= change
        self.fs.create_dir(f"{self.base}/versions", recursive=True)
        path = self._version_file(self.number + 1)
        if self.fs.get_file_info(path).type != pafs.FileType.NotFound:
            raise FileExistsError(f"another job changed {self.path} since this one read it")
        # a file appears under its name only when it is whole
        draft = f"{self.base}/versions/{uuid.uuid4().hex[:12]}.draft"
        with self.fs.open_output_stream(draft) as stream:
            stream.write(json.dumps(tables).encode())
        self.fs.move(draft, path)
        self.number, self.tables = self.number + 1, tables
        return self.number


# --------------------------------------------------------------- keyed tables
def key_bucket(keys: Sequence[str], buckets: int) -> Column:
    """The hash bucket of a row's key; equal key texts share a bucket."""
    return F.pmod(F.xxhash64(key_text(keys)), F.lit(buckets))


def create_keyed(store: Store, table: str, rows: DataFrame, keys: Sequence[str], buckets: int) -> int:
    """Store ``rows`` in hash buckets of their key."""
    change = store.write(table, rows, key_bucket(keys, buckets), indexed=keys)
    change[table] |= {"keys": list(keys), "buckets": buckets}
    return store.commit(change)


def upsert_keyed(store: Store, table: str, updates: DataFrame, upsert=upsert_replace) -> int:
    """Apply a batch to a keyed table by ``upsert(target, updates, keys)``. Only
    buckets that hold a key of the batch are read and written again."""
    keys, buckets = store.tables[table]["keys"], store.tables[table]["buckets"]
    touched = [r[0] for r in updates.select(key_bucket(keys, buckets)).distinct().collect()]  # at most ``buckets``
    if not touched:
        return store.number
    old = store.read(table, touched)
    change = store.write(table, upsert(old, updates, keys), key_bucket(keys, buckets), touched, keys)
    change[table] |= {"keys": keys, "buckets": buckets}
    return store.commit(change)
