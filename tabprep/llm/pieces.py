"""SentencePiece models on the ``tokenizers`` library.

The model file is read as the protocol buffer that it is, and its parts are
rebuilt one by one: the character map of the normaliser, white space as ``▁``,
the pieces with their unigram scores or, for BPE models, the merges that their
order implies, and bytes for characters without a piece.  Batches are encoded
and decoded on all threads of a task.  ``parity_report`` compares the ids with
those of the ``sentencepiece`` library itself.

Where no piece goes on behind a word, the ids of a text are those of its words
one after the other, so a task encodes each different word once.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabprep.llm import buffers as b

SPACE = "▁"
UNIGRAM, BPE = 1, 2
UNKNOWN, CONTROL, USER_DEFINED, BYTE = 2, 3, 4, 6
#: Bytes of text that are encoded at once.
BATCH = 1 << 20
#: Different words whose ids a task remembers.
MEMORY = 500_000


@dataclass
class PieceModel:
    pieces: list[tuple[str, float, int]] = field(default_factory=list)
    kind: int = UNIGRAM
    byte_fallback: bool = False
    charsmap: bytes = bytes()
    dummy_prefix: bool = True
    squeeze_spaces: bool = True


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of one protocol buffer message."""

    def varint(at: int) -> tuple[int, int]:
        value = shift = 0
        while True:
            value |= (data[at] & 0x7F) << shift
            at, shift = at + 1, shift + 7
            if data[at - 1] < 0x80:
                return value, at

    at = 0
    while at < len(data):
        key, at = varint(at)
        wire = key & 7
        if wire == 0:
            value, at = varint(at)
        else:
            size, at = varint(at) if wire == 2 else ({1: 8, 5: 4}[wire], at)
            value, at = data[at : at + size], at + size
        yield key >> 3, value


def read_model(data: bytes) -> PieceModel:
    """Parse a SentencePiece model file."""
    model = PieceModel()
    for number, value in _fields(data):
        if number == 1:
            parts = dict(_fields(value))
            score = struct.unpack("<f", parts[2])[0] if 2 in parts else 0.0
            model.pieces.append((parts.get(1, bytes()).decode(), score, parts.get(3, 1)))
        elif number == 2:
            parts = dict(_fields(value))
            model.kind, model.byte_fallback = parts.get(3, UNIGRAM), bool(parts.get(35, 0))
        elif number == 3:
            parts = dict(_fields(value))
            model.charsmap = parts.get(2, b"")
            model.dummy_prefix, model.squeeze_spaces = bool(parts.get(3, 1)), bool(parts.get(4, 1))
    if model.kind not in (UNIGRAM, BPE):
        raise ValueError("only unigram and BPE models are supported")
    return model


def build_tokenizer(model: PieceModel) -> Tokenizer:
    """The same model as a ``tokenizers`` pipeline."""
    from tokenizers import Regex, decoders, models, normalizers, pre_tokenizers

    unknown = next(i for i, (_, _, kind) in enumerate(model.pieces) if kind == UNKNOWN)
    steps: list = [normalizers.Precompiled(model.charsmap)] if model.charsmap else []
    if model.squeeze_spaces:
        steps += [normalizers.Replace(Regex("^ +| +$"), ""), normalizers.Replace(Regex(" {2,}"), " ")]
    steps.append(normalizers.Replace(" ", SPACE))
    if model.dummy_prefix:
        steps.append(normalizers.Prepend(SPACE))
    if model.kind == UNIGRAM:
        core = models.Unigram([(p, s) for p, s, _ in model.pieces], unknown, model.byte_fallback)
    else:
        plain = {p: i for i, (p, _, kind) in enumerate(model.pieces) if kind not in (UNKNOWN, CONTROL, BYTE)}
        score = {p: model.pieces[i][1] for p, i in plain.items()}
        merges = []
        for piece in plain:
            merges += [(piece[:k], piece[k:]) for k in range(1, len(piece)) if piece[:k] in plain and piece[k:] in plain]
        merges.sort(key=lambda m: (-score[m[0] + m[1]], plain[m[0] + m[1]]))
        core = models.BPE(
            {p: i for i, (p, _, _) in enumerate(model.pieces)},
            merges,
            unk_token=model.pieces[unknown][0],
            fuse_unk=True,
            byte_fallback=model.byte_fallback,
            cache_capacity=100_000,
        )
    tokenizer = Tokenizer(core)
    tokenizer.normalizer = normalizers.Sequence(steps)
    if not any(SPACE in p.lstrip(SPACE) for p, _, kind in model.pieces if kind not in (UNKNOWN, CONTROL)):
        # No piece goes on behind a word, so words can be encoded, and remembered, one by one.
        tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(f"{SPACE}*[^{SPACE}]+|{SPACE}+"), "isolated")
    ending = [decoders.Strip(" ", 1, 0)] if model.dummy_prefix else []
    tokenizer.decoder = decoders.Sequence([decoders.Replace(SPACE, " "), decoders.ByteFallback(), decoders.Fuse(), *ending])
    return tokenizer


def _word_by_word(model: PieceModel) -> bool:
    """Whether words can be encoded one by one: no piece spans two, and white space stays as it is."""
    spans = any(SPACE in p.lstrip(SPACE) for p, _, kind in model.pieces if kind not in (UNKNOWN, CONTROL))
    return not spans and not model.charsmap and not model.squeeze_spaces and model.dummy_prefix


class _Words:
    """Encodes texts word by word and remembers the words of a task, up to ``MEMORY`` of them.

    A word takes the spaces before it along; the last of them is the marker
    that the tokenizer itself puts before every input.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.marker = [tokenizer.token_to_id(SPACE)]
        self.forget()

    def forget(self) -> None:
        self.keys, self.at, self.size, self.ids = (np.zeros(0, kind) for kind in ("u8", "i8", "i8", "i4"))

    def learn(self, keys: np.ndarray, words: list[str]) -> None:
        found = [x.ids or self.marker for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        size = np.fromiter(map(len, found), np.int64, len(found))
        at = len(self.ids) + np.cumsum(size) - size
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.int32, int(size.sum()))])
        keys, at, size = (np.concatenate(x) for x in ((self.keys, keys), (self.at, at), (self.size, size)))
        order = np.argsort(keys)
        self.keys, self.at, self.size = keys[order], at[order], size[order]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and where each text's begin."""
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        space = data == 0x20
        begins = space.copy()
        begins[1:] &= ~space[:-1]
        heads = np.zeros(len(data) + 1, bool)
        heads[offsets] = True
        starts = np.flatnonzero(begins | heads[:-1])
        ends = np.append(starts[1:], len(data))
        words = starts + ~heads[starts]
        keys, first, number = np.unique(b.Spans(data).hash(words, ends), return_index=True, return_inverse=True)
        if len(self.keys) > MEMORY:
            self.forget()
        known = np.minimum(np.searchsorted(self.keys, keys), max(len(self.keys) - 1, 0))
        new = np.flatnonzero(self.keys[known] != keys) if len(self.keys) else np.arange(len(keys))
        if len(new):
            raw = data.tobytes()
            spans = zip(words[first[new]].tolist(), ends[first[new]].tolist(), strict=True)
            self.learn(keys[new], [raw[x:y].decode() for x, y in spans])
        place = np.searchsorted(self.keys, keys)[number]
        total = np.concatenate([[0], np.cumsum(self.size[place])])
        return self.ids[b.ranges(self.at[place], self.size[place])], total[np.searchsorted(starts, offsets)]


def _encode_texts(tokenizer: Tokenizer, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As :meth:`_Words.encode`, for texts and models whose words depend on each other."""
    texts = [data[x:y].tobytes().decode() for x, y in zip(offsets[:-1], offsets[1:], strict=True)]
    # An empty text has no ids, though the marker before the first word would give one.
    found = [x.ids if t else [] for x, t in zip(tokenizer.encode_batch_fast(texts, add_special_tokens=False), texts, strict=True)]
    ids = np.fromiter(chain.from_iterable(found), np.int32)
    return ids, np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int64)


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """Encode every whole text, and decode it again.

    Returns ``doc_id``, ``ids`` (array of int), ``decoded`` and ``rest``, which
    holds all columns of ``docs``.  Null texts are empty and have no ids.
    """
    parsed = read_model(model)
    serialized, by_word = build_tokenizer(parsed).to_str(), _word_by_word(parsed)
    mark = SPACE.encode()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "true"
        os.environ.setdefault("RAYON_NUM_THREADS", "2")
        tokenizer = Tokenizer.from_str(serialized)
        words = _Words(tokenizer)
        for batch in batches:
            for i, j, data, offsets in b.text_chunks(batch.column("text"), BATCH):
                if by_word and mark not in data.tobytes():
                    ids, first = words.encode(data, offsets)
                else:
                    ids, first = _encode_texts(tokenizer, data, offsets)
                arrays = pa.ListArray.from_arrays(pa.array(first.astype("i4")), pa.array(ids))
                decoded = _decoded(tokenizer, ids, first, parsed)
                columns = [batch.column("doc_id").slice(i, j - i), arrays, decoded, batch.column("rest").slice(i, j - i)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "ids", "decoded", "rest"])

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.struct("*").alias("rest"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(encode, b.with_rest(f"doc_id {kind}, ids array<int>, decoded string", rows.schema["rest"].dataType))


def _decoded(tokenizer: Tokenizer, ids: np.ndarray, first: np.ndarray, model: PieceModel) -> pa.Array:
    """Texts of the ids: the pieces' bytes end to end, without the marker before each text."""
    if not model.dummy_prefix or model.charsmap:
        return pa.array(tokenizer.decode_batch([ids[x:y].tolist() for x, y in zip(first[:-1], first[1:], strict=True)], skip_special_tokens=False))
    pieces = [bytes([int(p[1:-1], 16)]) if kind == BYTE else p.replace(SPACE, " ").encode() for p, _, kind in model.pieces]
    size = np.array([len(p) for p in pieces])
    table, at = np.frombuffer(bytes().join(pieces), np.uint8), np.cumsum(size) - size
    text = table[b.ranges(at[ids], size[ids])]
    ends = np.concatenate([[0], np.cumsum(size[ids])])[first]
    filled = np.diff(ends) > 0
    kept = np.delete(text, ends[:-1][filled])
    offsets = ends - np.concatenate([[0], np.cumsum(filled)])
    raw = pa.Array.from_buffers(pa.large_binary(), len(filled), [None, pa.py_buffer(offsets), pa.py_buffer(kept)])
    return raw.cast(pa.large_string()).cast(pa.string())


def parity_report(texts: list[str], model: bytes) -> list[str]:
    """The texts whose ids differ from those of the ``sentencepiece`` library."""
    import sentencepiece

    own, theirs = build_tokenizer(read_model(model)), sentencepiece.SentencePieceProcessor(model_proto=model)
    encoded = own.encode_batch(texts, add_special_tokens=False)
    return [t for t, e in zip(texts, encoded, strict=True) if (e.ids if t else []) != theirs.encode(t)]


def model_file(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """Read a model from ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encoded_with_check(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids`` and whether these decode to the very text (``round_trip``)."""
    return encode_documents(docs, model).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        "ids",
        (F.col("decoded") == F.coalesce("rest.text", F.lit(""))).alias("round_trip"),
    )


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every whole document."""
    return encoded_with_check(spark.read.parquet(f"{folder}/documents.parquet"), model_file())
