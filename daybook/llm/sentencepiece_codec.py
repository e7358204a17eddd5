"""SentencePiece models run by the ``tokenizers`` library, checked against SentencePiece.

``read_model`` parses the model file (a protobuf message).  ``Codec`` rebuilds
from it what SentencePiece does to a text: the normaliser, the marker that
stands for a space, the vocabulary with its scores or merges, and byte
fallback.  ``encode_documents`` encodes whole texts on Spark and compares every
result with SentencePiece itself.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.shared import map_texts
from daybook.llm.word_ids import WordIds

MARK = "▁"
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, USER_DEFINED, BYTE = 1, 2, 4, 6
ROWS_AT_ONCE = 256


def _fields(message: bytes):
    """(field number, value) of a protobuf message: an int, or bytes for the longer kinds."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        key = varint()
        kind = key & 7
        if kind == 0:
            value = varint()
        else:
            size = varint() if kind == 2 else {1: 8, 5: 4}[kind]
            value = message[at:at + size]
            at += size
        yield key >> 3, value


@dataclass
class Model:
    """What a SentencePiece model file says about encoding and decoding."""

    pieces: list[tuple[str, float, int]] = field(default_factory=list)  # text, score, type
    kind: int = UNIGRAM
    byte_fallback: bool = False
    charsmap: bytes = b""
    dummy_prefix: bool = True
    single_spaces: bool = True


def read_model(data: bytes) -> Model:
    model = Model()
    for number, value in _fields(data):
        if number == 1:  # a piece
            piece = dict(_fields(value))
            score = float(np.frombuffer(piece[2], "<f4")[0]) if 2 in piece else 0.0
            model.pieces.append((piece.get(1, b"").decode(), score, piece.get(3, NORMAL)))
        elif number == 2:  # how it was trained
            spec = dict(_fields(value))
            model.kind = spec.get(3, UNIGRAM)
            model.byte_fallback = bool(spec.get(35, 0))
        elif number == 3:  # the normaliser
            spec = dict(_fields(value))
            model.charsmap = spec.get(2, b"")
            model.dummy_prefix = bool(spec.get(3, 1))
            model.single_spaces = bool(spec.get(4, 1))
    return model


def merges(pieces: list[tuple[str, float, int]]) -> list[tuple[str, str]]:
    """Every way to join two pieces into a third, the best-scored result first."""
    usable = {p for p, _, kind in pieces if kind in (NORMAL, USER_DEFINED)}
    out = []
    for piece, _, _ in sorted((p for p in pieces if p[2] == NORMAL), key=lambda p: -p[1]):
        out += [(piece[:i], piece[i:]) for i in range(1, len(piece))
                if piece[:i] in usable and piece[i:] in usable]
    return out


class Codec:
    """Encode and decode whole texts with the ``tokenizers`` library.

    Unless some piece of the vocabulary holds a marker after another character,
    no piece reaches from one word into the next, and words are encoded apart.
    """

    def __init__(self, data: bytes):
        from tokenizers import AddedToken, Tokenizer, decoders, models, normalizers

        self.model = model = read_model(data)
        vocab = {piece: i for i, (piece, _, _) in enumerate(model.pieces)}
        unknown = next((i for i, p in enumerate(model.pieces) if p[2] == UNKNOWN), None)
        if model.kind == BPE:
            backend = models.BPE(vocab, merges(model.pieces), fuse_unk=True,
                                 unk_token=None if unknown is None else model.pieces[unknown][0],
                                 byte_fallback=model.byte_fallback)
        elif model.kind == UNIGRAM:
            backend = models.Unigram([(p, s) for p, s, _ in model.pieces], unknown,
                                     model.byte_fallback)
        else:
            raise ValueError(f"SentencePiece model type {model.kind} is neither unigram nor BPE")
        self.backend = Tokenizer(backend)
        self.backend.decoder = decoders.Sequence(
            [decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse()])
        own = [AddedToken(p, normalized=False) for p, _, kind in model.pieces if kind == USER_DEFINED]
        self.backend.add_tokens(own)
        self.charsmap = normalizers.Precompiled(model.charsmap) if model.charsmap else None
        self.by_word = not own and not any(re.search(f"[^{MARK}]{MARK}", p[0]) for p in model.pieces)
        lengths = np.array([1 if kind == BYTE else len(p.encode()) for p, _, kind in model.pieces])
        self.words = WordIds(self._ids, lengths, np.dtype("<i4"), MARK)
        self.lossy: set[str] = set()

    def normalise(self, text: str) -> str:
        """The text that is encoded, with plain spaces where the pieces have markers."""
        if self.charsmap:
            text = self.charsmap.normalize_str(text)
        if MARK in text:
            text = text.replace(MARK, " ")
        if self.model.single_spaces:
            text = re.sub(" +", " ", text).strip(" ")
        return " " + text if text and self.model.dummy_prefix else text

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        """Encode texts in one multithreaded call, and note words that don't decode to themselves."""
        marked = [t.replace(" ", MARK) for t in texts]
        ids = [e.ids for e in self.backend.encode_batch_fast(marked, add_special_tokens=False)]
        for text, back in zip(marked, self.backend.decode_batch(ids, skip_special_tokens=False)):
            if back != text.replace(MARK, " "):
                words = re.split(f"(?<!{MARK}){MARK}", text)[1:] if self.by_word else []
                if len(words) > 1:
                    self._ids([MARK + w for w in words])
                else:
                    self.lossy.add((words or [text])[0].replace(MARK, " "))
        return [np.array(i, np.int64) for i in ids]

    def encode_batch(self, texts: list[str]) -> tuple[list[np.ndarray], list[bool]]:
        """The ids of each text, and whether they decode to the normalised text again."""
        heads, split = [], []
        for text in map(self.normalise, texts):
            if not self.by_word:
                head, words = text, []
            elif "  " in text or text.endswith(" "):
                head, *words = re.split("(?<! )(?= )", text)
                words = [w[1:] for w in words]
            else:
                head, *words = text.split(" ")
            heads.append(head)
            split.append(words)
        first = self._ids(heads) if any(heads) else [np.zeros(0, np.int64)] * len(texts)
        ids = [np.concatenate([a.astype(np.int32), np.frombuffer(b, np.int32)])
               for a, b in zip(first, self.words.of(split))]
        exact = [not self.lossy or (head not in self.lossy and self.lossy.isdisjoint(words))
                 for head, words in zip(heads, split)]
        return ids, exact

    def decode_batch(self, ids: list) -> list[str]:
        """Texts from ids, without the space that encoding puts in front."""
        texts = self.backend.decode_batch([list(map(int, i)) for i in ids])
        return [t.removeprefix(" ") if self.model.dummy_prefix else t for t in texts]


@lru_cache(maxsize=2)
def codec(data: bytes) -> Codec:
    """One codec for each model and worker process."""
    return Codec(data)


@lru_cache(maxsize=2)
def _reference(data: bytes):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=data)


def encode_documents(docs: DataFrame, model: bytes, threads: int = 2, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Encode every whole text and check the result.

    Returns (doc_id, n_tokens, parity, round_trip, ids), one row per input row.
    ``parity`` tells whether SentencePiece gives the same ids; ``round_trip``
    whether they decode to the normalised text.  ``model`` holds the bytes of
    the model file; ``threads`` is the number of threads a task encodes with.
    A null or empty text has no ids.
    """

    def encode(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "true" if threads > 1 else "false"
        os.environ.setdefault("RAYON_NUM_THREADS", str(threads))
        own, reference = codec(model), _reference(model)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                texts = [t or "" for t in part.column(1).to_pylist()]
                ids, exact = own.encode_batch(texts)
                parity = [len(a) == len(b) and np.array_equal(a, b)
                          for a, b in zip(ids, reference.encode(texts, num_threads=threads))]
                sizes = np.fromiter(map(len, ids), np.int64, len(ids))
                ends = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(sizes), pa.array(parity), pa.array(exact),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))],
                    ["doc_id", "n_tokens", "parity", "round_trip", "ids"])

    slim = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.col(text_col).cast("string").alias("text"))
    return map_texts(slim, encode, "doc_id long, n_tokens long, parity boolean, "
                                   "round_trip boolean, ids array<int>")


def decode_documents(coded: DataFrame, model: bytes, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """Turn the ids of every document back into text: (doc_id, text), one row per input row.

    The text is the normalised one, as that is what was encoded.  No ids, or
    null, give an empty text.
    """

    def decode(batches):
        own = codec(model)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                texts = own.decode_batch([ids or [] for ids in part.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    slim = coded.select(F.col(id_col).cast("long").alias("doc_id"), F.col(ids_col).cast("array<int>").alias("ids"))
    return map_texts(slim, decode, "doc_id long, text string")
