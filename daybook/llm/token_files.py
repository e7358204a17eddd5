"""Token ids of a corpus in binary files that a trainer can map into memory.

The corpus is cut into shards by doc_id.  A shard file holds, one after another:

* the ids of its documents, concatenated, little-endian, in 2 bytes each if the
  vocabulary allows it and else in 4;
* the document boundaries in that array, Elias-Fano coded;
* the doc_ids, Elias-Fano coded as distances from the smallest;
* a footer of fixed size that says where these parts lie.

Writers stream ids to the file as they come, so a task's memory does not grow
with its shard.  Each attempt at a shard writes a file of its own; only files
listed in the manifest, which Spark commits, belong to the corpus.
"""

from __future__ import annotations

import json
import re
import uuid
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.elias_fano import EliasFano, encode
from daybook.llm.shared import map_texts
from daybook.llm.word_ids import WordIds

MAGIC = b"TOKSHARD"
FOOTER = np.dtype([("width", "<u8"), ("tokens", "<u8"), ("docs", "<u8"), ("without_id", "<u8"),
                   ("least_id", "<i8"), ("bounds_at", "<u8"), ("ids_at", "<u8"), ("magic", "S8")])
MANIFEST = "shard int, path string, docs long, tokens long"
ROWS_AT_ONCE = 256
READ_TOKENS = 1 << 22
REMEMBERED = 800_000  # words, about 150 bytes each


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))


class TextEncoder:
    """Encode whole texts to ids of a fixed width.

    A byte-level tokenizer starts a new piece at any space before a word, so
    the words of a text can be encoded apart.  That holds for tokenizers that
    split as GPT-2 does and have no normaliser; others get each text whole, and
    so do texts that contain one of the tokenizer's added tokens.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        spec = json.loads(tokenizer_json)
        split = spec.get("pre_tokenizer") or {}
        self.by_word = (split.get("type") == "ByteLevel" and split.get("use_regex", True)
                        and not split.get("add_prefix_space") and not spec.get("normalizer"))
        self.added = [t["content"] for t in spec.get("added_tokens", [])]
        vocab = self.tokenizer.get_vocab()
        size = max(vocab.values()) + 1
        self.dtype = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        lengths = np.zeros(size, np.int64)  # a byte-level token has a character for each byte
        lengths[list(vocab.values())] = list(map(len, vocab))
        self.words = WordIds(self._ids, lengths, self.dtype, remembered=REMEMBERED)

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.int64)
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_batch(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian bytes."""
        heads, split = [], []
        for text in texts:
            if not self.by_word or any(token in text for token in self.added):
                head, words = text, []
            elif re.search(r" (?:\s|$)", text):
                head, *words = re.split(r"(?= \S)", text)
                words = [w[1:] for w in words]
            else:
                head, *words = text.split(" ")
            heads.append(head)
            split.append(words)
        return [ids.astype(self.dtype).tobytes() + rest
                for ids, rest in zip(self._ids(heads), self.words.of(split))]


_encoders: dict[int, TextEncoder] = {}


def _encoder(tokenizer_json: str) -> TextEncoder:
    """One encoder for each tokenizer and worker process."""
    key = zlib.crc32(tokenizer_json.encode())
    if key not in _encoders:
        _encoders[key] = TextEncoder(tokenizer_json)
    return _encoders[key]


def _write_shard(folder: str, tokenizer_json: str, end_id: int):
    def write(batches):
        encoder = _encoder(tokenizer_json)
        end = np.array([end_id], encoder.dtype).tobytes()
        shard = TaskContext.get().partitionId()
        store, root = open_store(folder)
        name = f"shard-{shard:06d}-{uuid.uuid4().hex}.tok"
        sizes, doc_ids, without_id = [], [], 0
        out = None
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                coded = encoder.encode_batch([t or "" for t in part.column(1).to_pylist()])
                out = out or store.open_output_stream(f"{root}/{name}", compression=None)
                out.write(b"".join(x for ids in coded for x in (ids, end)))
                sizes.append(np.fromiter(map(len, coded), np.int64, len(coded)))
                without_id += part.column(0).null_count
                doc_ids.append(part.column(0).drop_null().to_numpy(zero_copy_only=False))
        if out is None:
            return
        width = encoder.dtype.itemsize
        bounds = np.concatenate([[0], np.cumsum(np.concatenate(sizes) // width + 1)])
        ids = np.concatenate(doc_ids)
        least = int(ids[0]) if len(ids) else 0
        coded_bounds, coded_ids = encode(bounds), encode(ids - least)
        tokens, docs = int(bounds[-1]), len(bounds) - 1
        out.write(coded_bounds)
        out.write(coded_ids)
        out.write(np.array([(width, tokens, docs, without_id, least, tokens * width,
                             tokens * width + len(coded_bounds), MAGIC)], FOOTER).tobytes())
        out.close()
        yield pa.RecordBatch.from_arrays(
            [pa.array([shard], pa.int32()), pa.array([f"{folder}/{name}"]),
             pa.array([docs], pa.int64()), pa.array([tokens], pa.int64())],
            ["shard", "path", "docs", "tokens"])
    return write


class Shard:
    """One shard file, opened for reading."""

    def __init__(self, path: str):
        store, inside = open_store(path)
        self.file = store.open_input_file(inside)
        size = self.file.size()
        self.footer = np.frombuffer(self.file.read_at(FOOTER.itemsize, size - FOOTER.itemsize), FOOTER)[0]
        if self.footer["magic"] != MAGIC:
            raise ValueError(f"{path} is not a complete shard file")
        at, ids_at = int(self.footer["bounds_at"]), int(self.footer["ids_at"])
        self.bounds = EliasFano(self.file.read_at(ids_at - at, at))
        self.id_gaps = EliasFano(self.file.read_at(size - FOOTER.itemsize - ids_at, ids_at))
        self.width = int(self.footer["width"])

    def doc_ids(self) -> list:
        ids = self.id_gaps.all().astype(np.int64) + int(self.footer["least_id"])
        return [None] * int(self.footer["without_id"]) + ids.tolist()

    def tokens(self, start: int, end: int) -> np.ndarray:
        """The ids at these places in the shard, as unsigned 32-bit integers."""
        data = self.file.read_at((end - start) * self.width, start * self.width)
        return np.frombuffer(data, f"<u{self.width}").astype("<u4")

    def document(self, i: int) -> np.ndarray:
        """The ids of the i-th document, the end id included."""
        return self.tokens(self.bounds.select(i), self.bounds.select(i + 1))


def write_token_files(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text and write the shards in ascending doc_id order.

    Returns the manifest (shard, path, docs, tokens), also stored below
    ``folder``.  ``end_id`` is appended to every document.  A null text counts
    as empty; rows without an id come first.
    """
    slim = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.col(text_col).cast("string").alias("text"))
    # The length only spreads rows that share an id.
    ordered = slim.repartitionByRange("doc_id", F.length("text")).sortWithinPartitions("doc_id")
    ordered.sparkSession.range(1).write.parquet(f"{folder}/created")  # makes the folder on any store
    manifest = map_texts(ordered, _write_shard(folder, tokenizer_json, end_id), MANIFEST)
    manifest.write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def _read_shards(frames):
    for frame in frames:
        for path, start in zip(frame["path"], frame["start"]):
            shard = Shard(path)
            bounds, ids = shard.bounds.all().astype(np.int64), shard.doc_ids()
            first = 0
            while first < len(ids):  # some documents at a time
                last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + READ_TOKENS, "right")) - 1)
                tokens = shard.tokens(bounds[first], bounds[last])
                cuts = bounds[first:last + 1] - bounds[first]
                yield pd.DataFrame({
                    "doc_id": pd.array(ids[first:last], "Int64"), "start": start + bounds[first:last],
                    "n_tokens": np.diff(cuts),
                    "ids_crc32": [zlib.crc32(tokens[a:b].tobytes()) for a, b in zip(cuts, cuts[1:])]})
                first = last


def read_token_files(manifest: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, read from the shard files.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the
    CRC-32 of the document's ids as little-endian unsigned 32-bit integers.
    """
    spark = manifest.sparkSession
    shards = manifest.orderBy("shard").toPandas()  # one row for each file
    shards["start"] = shards["tokens"].cumsum() - shards["tokens"]
    files = spark.createDataFrame(shards[["path", "start"]], "path string, start long")
    return files.repartition(max(1, len(shards))).mapInPandas(
        _read_shards, "doc_id long, start long, n_tokens long, ids_crc32 long")
