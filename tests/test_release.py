"""Release writing, checksums and document export round trips."""

import hashlib
import os
import tempfile

import pytest
from quadro.sources import files


def test_checksum_manifest_matches_hashlib_and_includes_hidden_and_empty(spark):
    root = tempfile.mkdtemp(prefix="run-sum-")
    os.makedirs(f"{root}/a/b")
    payloads = {"a/b/data.bin": os.urandom(3_000_000), "_hidden": b"x", ".dot": b"", "z.txt": "São".encode()}
    for rel, data in payloads.items():
        with open(f"{root}/{rel}", "wb") as fh:
            fh.write(data)
    first = files.checksum_manifest(spark, root).collect()
    files.write_manifest(spark, root, files.checksum_manifest(spark, root))
    second = files.checksum_manifest(spark, root).collect()
    assert first == second
    assert [r.caminho for r in first] == sorted(payloads, key=lambda p: p.encode())
    for r in first:
        assert r.sha256 == hashlib.sha256(payloads[r.caminho]).hexdigest() and r.bytes == len(payloads[r.caminho])
    lines = open(f"{root}/SHA256SUMS").read().splitlines()
    assert lines[0] == f"{first[0].sha256}  {first[0].caminho}"
    with open(f"{root}/z.txt", "wb") as fh:
        fh.write(b"changed")
    files.write_manifest(spark, root, files.checksum_manifest(spark, root))  # a stale manifest is replaced
    assert f"{hashlib.sha256(b'changed').hexdigest()}  z.txt" in open(f"{root}/SHA256SUMS").read().splitlines()
