"""Token ids in binary files: bit-packed at fixed width, in blocks of whole documents.

A file is a row of blocks. A block holds, little-endian:

- magic ``TIDS``, then bits per id, number of documents (unsigned 32-bit each)
- the documents' ids (signed 64-bit) and where each one's tokens end in the
  block, counted in tokens (unsigned 64-bit)
- the token ids, each in as many bits as the largest id of the vocabulary
  needs. Eight ids fill a whole number of bytes, so any span can be unpacked
  without reading what precedes it
- a line feed

Files are written by Spark's text writer, in the order of document ids, and so
reach any storage that Spark can write to.
"""

from __future__ import annotations

import json
import struct
import zlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklake.config import cut_lineage, new_run_dir
from tracklake.llm.subwords import library_encoder, pack, read_tokenizer, tokenizer_path
from tracklake.llm.tasks import map_batches, once

MAGIC = b"TIDS"
BLOCK_IDS = 1 << 20
BLOCKS_PER_FILE = 64
_HEAD = "<4sII"


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Ids at ``bits`` bits each, padded with zeros to a multiple of eight ids."""
    rows = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    rows.reshape(-1)[:len(ids)] = ids
    out = np.zeros((len(rows), bits), np.uint8)
    for i in range(8):
        byte, shift = divmod(i * bits, 8)
        moved = rows[:, i] << np.uint64(shift)
        for b in range(-(-(shift + bits) // 8)):
            out[:, byte + b] |= (moved >> np.uint64(8 * b)).astype(np.uint8)
    return out.tobytes()


def unpack_bits(packed: bytes | memoryview, bits: int, start: int, end: int) -> np.ndarray:
    """Ids ``start`` to ``end`` (exclusive) of a packed run."""
    first, last = start // 8, -(-end // 8)
    rows = np.frombuffer(packed, np.uint8, (last - first) * bits, first * bits).reshape(-1, bits)
    out = np.zeros((len(rows), 8), np.uint64)
    for i in range(8):
        byte, shift = divmod(i * bits, 8)
        for b in range(-(-(shift + bits) // 8)):
            out[:, i] |= rows[:, byte + b].astype(np.uint64) << np.uint64(8 * b)
        out[:, i] = out[:, i] >> np.uint64(shift) & np.uint64((1 << bits) - 1)
    return out.reshape(-1)[start - 8 * first:end - 8 * first].astype("<u4")


def write_block(keys: list[int], documents: list[bytes], bits: int) -> bytes:
    """One block from document ids and their packed 32-bit token ids."""
    ends = np.cumsum([len(d) // 4 for d in documents], dtype="<u8")
    ids = np.frombuffer(b"".join(documents), "<u4")
    return b"".join([struct.pack(_HEAD, MAGIC, bits, len(keys)), np.array(keys, "<i8").tobytes(), ends.tobytes(),
                     pack_bits(ids, bits)])


def read_blocks(content: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, int, memoryview]]:
    """Each block's document ids, token ends, bits per id and packed ids."""
    view, at = memoryview(content), 0
    while at < len(view):
        magic, bits, n = struct.unpack_from(_HEAD, view, at)
        if magic != MAGIC:
            raise ValueError(f"no block at byte {at}")
        at += struct.calcsize(_HEAD)
        keys, ends = np.frombuffer(view, "<i8", n, at), np.frombuffer(view, "<u8", n, at + 8 * n).astype(np.int64)
        at += 16 * n
        size = -(-int(ends[-1]) // 8) * bits
        yield keys, ends, bits, view[at:at + size]
        at += size + 1


def write_token_files(df: DataFrame, spec: str, path: str, end_id: int = 0,
                      key: str = "doc_id", text: str = "text") -> None:
    """Encode every text, end it with ``end_id`` and write the ids to new files under ``path``.

    Documents are ordered by ``key``, across files too. Null text is empty. A
    row without a key is left out, as nothing could refer to it.
    """
    bits = max(json.loads(spec)["model"]["vocab"].values()).bit_length()

    def run(batches: Iterator[dict]) -> Iterator[dict]:
        encode, end = once(("library", hash(spec)), lambda: library_encoder(spec)), pack([end_id])
        keys, documents, size = [], [], 0
        for b in batches:
            for k, t in zip(b["key"], b["text"]):
                keys.append(k)
                documents.append(encode(t) + end)
                size += len(documents[-1]) // 4
                if size >= BLOCK_IDS:
                    yield {"block": [write_block(keys, documents, bits)]}
                    keys, documents, size = [], [], 0
        if keys:
            yield {"block": [write_block(keys, documents, bits)]}

    rows = df.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).where("key is not null")
    ordered = rows.repartitionByRange("key").sortWithinPartitions("key", "text")
    (map_batches(ordered, run, "block binary").select(F.col("block").cast("string"))
     .write.option("maxRecordsPerFile", BLOCKS_PER_FILE).option("lineSep", "\n").text(path))


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """One row per stored document, read back from the files.

    Returns ``key``, start (ids of all documents before it), n_tokens and
    ids_crc32 (of the ids as little-endian unsigned 32-bit integers).
    """
    def run(batches: Iterator[dict]) -> Iterator[dict]:
        for b in batches:
            for file, content in zip(b["file"], b["content"]):
                before = 0
                for keys, ends, bits, packed in read_blocks(content):
                    ids = unpack_bits(packed, bits, 0, int(ends[-1])).tobytes()
                    starts = np.concatenate([[0], ends[:-1]])
                    yield {"file": [file] * len(keys), key: keys, "in_file": before + starts, "n_tokens": ends - starts,
                           "ids_crc32": [zlib.crc32(ids[4 * s:4 * e]) for s, e in zip(starts, ends)]}
                    before += int(ends[-1])

    files = (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
             .select(F.col("path").alias("file"), "content"))
    documents = cut_lineage(map_batches(
        files, run, f"file string, `{key}` long, in_file long, n_tokens long, ids_crc32 long"))
    # One row per file, so the unpartitioned window is over a short list.
    before = (documents.groupBy("file").agg(F.sum("n_tokens").alias("ids"), F.min(key).alias("first"))
              .select("file", (F.sum("ids").over(Window.orderBy("first", "file")) - F.col("ids")).alias("before")))
    return documents.join(before, "file").select(
        key, (F.col("before") + F.col("in_file")).alias("start"), "n_tokens", "ids_crc32")


def store_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents' token ids to files in the lake and list what the files hold."""
    path = new_run_dir(spark, "token-ids")
    spec = read_tokenizer(tokenizer_path("byte_bpe_50k.json", tokenizer_dir))
    write_token_files(spark.read.parquet(f"{root}/documents.parquet"), spec, path)
    return read_token_files(spark, path)
