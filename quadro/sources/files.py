"""File-level sources: listings, checksums and raw-file heads.

Listing a folder is metadata work on the driver (one entry per file); the
bytes are read on executors, one task per group of files, through
``pyarrow.fs`` so local, HDFS and object-store paths all work.
"""

from __future__ import annotations

from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession

MANIFEST_NAME = "SHA256SUMS"
_CHUNK = 8 * 1024 * 1024


def filesystem(root: str) -> tuple[pafs.FileSystem, str]:
    if "://" in root:
        return pafs.FileSystem.from_uri(root)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return pafs.LocalFileSystem(), root


def folder_signature(root: str) -> tuple:
    """Paths, sizes and modification times of all files below the folder
    (driver metadata), so a file added to a partition counts as a change."""
    fs, base = filesystem(root)
    infos = fs.get_file_info(pafs.FileSelector(base.rstrip("/"), recursive=True))
    return tuple(sorted((i.path, i.size or 0, i.mtime_ns) for i in infos))


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Every regular file below ``root`` (recursively, hidden and empty files
    included): caminho relative to the root with '/' separators, bytes."""
    fs, base = filesystem(root)
    base = base.rstrip("/")
    infos = fs.get_file_info(pafs.FileSelector(base, recursive=True))
    rows = [(i.path[len(base) + 1:].replace("\\", "/"), int(i.size)) for i in infos if i.type == pafs.FileType.File]
    return spark.createDataFrame(rows, "caminho string, bytes long")


def _hash_files(root: str, chunk_size: int = _CHUNK):
    """Executor-side hashing; self-contained so it ships by value."""

    def run(batches):
        import hashlib as hl

        import pandas as pdx
        from pyarrow import fs as afs

        if "://" in root:
            fsys, base = afs.FileSystem.from_uri(root)
        else:
            fsys, base = afs.LocalFileSystem(), root[len("file:"):] if root.startswith("file:") else root
        base = base.rstrip("/")
        for pdf in batches:
            digests = []
            for rel in pdf["caminho"]:
                h = hl.sha256()
                with fsys.open_input_stream(f"{base}/{rel}", compression=None) as stream:
                    while True:
                        chunk = stream.read(chunk_size)
                        if not chunk:
                            break
                        h.update(chunk)
                digests.append(h.hexdigest())
            yield pdx.DataFrame({"caminho": pdf["caminho"], "sha256": digests, "bytes": pdf["bytes"]})

    return run


def checksum_manifest(spark: SparkSession, root: str) -> DataFrame:
    """SHA-256 and size of every file below ``root`` except a manifest at the
    root, ordered by path as byte strings. Files are hashed on executors,
    streamed in chunks, so file size is not limited."""
    files = list_files(spark, root).where(f"caminho != '{MANIFEST_NAME}'")
    n = max(1, min(files.count(), spark.sparkContext.defaultParallelism * 4))
    hashed = files.repartition(n).mapInPandas(_hash_files(root), "caminho string, sha256 string, bytes long")
    return hashed.orderBy(hashed["caminho"].cast("binary"))


def write_manifest(spark: SparkSession, root: str, manifest: DataFrame) -> str:
    """Write ``<sha256>  <caminho>`` lines in row order to SHA256SUMS at the
    root, streamed a partition at a time (driver memory stays bounded). An
    earlier manifest is replaced: it describes files as they were."""
    fs, base = filesystem(root)
    path = f"{base.rstrip('/')}/{MANIFEST_NAME}"
    with fs.open_output_stream(path, compression=None) as out:
        for r in manifest.select("sha256", "caminho").toLocalIterator():
            out.write(f"{r['sha256']}  {r['caminho']}\n".encode())
    return path
