"""Byte-pair encoding with SentencePiece models, token by token.

A sequence of tokens is the model's encoding of a text exactly if every two
neighbours are: merging the characters of both again must give the same two
tokens.  So a text is encoded from left to right by its longest matching
tokens, stepping back to shorter ones where neighbours don't fit.  The tokens
before a position are always the encoding of the text so far, so a position
that led nowhere once never has to be tried again.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from gravewise.llm.batches import WordMemo, map_rows, read_table

SPACE = "▁"  # stands for a space in pieces
#: Runs of letters, single digits or runs of other characters, each with the spaces before it.
_FINE = re.compile(f"{SPACE}*(?:[^\\W\\d_¹²³]+|\\d|(?:[^\\w{SPACE}]|[_¹²³])+)|{SPACE}+")
#: Words with the spaces before them.
_WORDS = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")


class PieceEncoder:
    """Encodes like the ``sentencepiece`` library does for a byte-pair model.

    For models that leave texts unnormalised, put one space in front and write
    unknown characters as bytes; others are refused.
    """

    def __init__(self, model: bytes):
        spec = model_pb2.ModelProto.FromString(model)
        normal = [(i, p) for i, p in enumerate(spec.pieces) if p.type == p.NORMAL]
        if (spec.trainer_spec.model_type != spec.trainer_spec.BPE or not spec.trainer_spec.byte_fallback
                or spec.normalizer_spec.precompiled_charsmap or not spec.normalizer_spec.add_dummy_prefix
                or spec.normalizer_spec.remove_extra_whitespaces
                or any(p.type in (p.USER_DEFINED, p.UNUSED) for p in spec.pieces)
                or any(SPACE in p.piece.lstrip(SPACE) for _, p in normal)):
            raise ValueError("not a plain byte-pair model with byte fallback")
        self.ids = {p.piece: i for i, p in normal}
        # Both patterns cut between characters that no token joins, so chunks encode on their own.
        self.cut = _FINE if all(map(_FINE.fullmatch, self.ids)) else _WORDS
        self.scores = {p.piece: p.score for _, p in normal}
        self.bytes = [i for i, p in enumerate(spec.pieces) if p.type == p.BYTE]
        self.longest = ahocorasick.Automaton()
        for piece in self.ids:
            self.longest.add_word(piece, piece)
        self.longest.make_automaton()
        self.shorter = WordMemo(self._shorter, 200_000)
        self.fitting = WordMemo(self._fit, 500_000)  # by (left, right)
        self.chunks = WordMemo(self._chunk_ids, 400_000)

    def merge(self, text: str) -> list[str]:
        """The pieces left when the best-scored neighbours merge first, the leftmost of equals."""
        parts, scores = list(text), self.scores
        while True:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if at < 0:
                return parts
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def _fit(self, pair: tuple[str, str]) -> bool:
        left, right = pair
        return self.merge(left + right) == ([left, right] if left else [right])

    def _shorter(self, piece: str) -> str:
        """The next shorter token that starts the piece; a character alone always is one."""
        return next((piece[:k] for k in range(len(piece) - 1, 0, -1) if piece[:k] in self.ids),
                    piece[:1] if len(piece) > 1 else "")

    def split(self, text: str) -> list[str]:
        """The pieces of a text that already has its spaces replaced."""
        size, fitting, shorter, longest = len(text), self.fitting, self.shorter, self.longest.iter_long
        out, left, at, failed = [], "", 0, 0
        matches, start, match = None, -1, ""
        while at < size:
            if start < at:
                matches = matches or longest(text, at)
                last, match = next(matches, (size, SPACE))
                start = last + 1 - len(match)
            piece = match if start == at else text[at]  # a character that no token holds
            while failed >> at + len(piece) & 1 or not fitting[left, piece]:
                matches, start = None, -1
                piece = shorter[piece]
                while not piece:  # nothing fits here: give up the token before
                    failed |= 1 << at
                    at -= len(left)
                    piece = shorter[left]
                    out.pop()
                    left = out[-1] if out else ""
            out.append(piece)
            left = piece
            at += len(piece)
        return out

    def _chunk_ids(self, chunk: str) -> tuple[int, ...]:
        ids: list[int] = []
        for piece in self.split(chunk):
            if piece in self.ids:
                ids.append(self.ids[piece])
            else:
                ids += [self.bytes[b] for b in piece.encode("utf-8")]
        return tuple(ids)

    def encode(self, text: str) -> list[int]:
        if not text:
            return []
        self.fitting.trim()
        self.shorter.trim()
        self.chunks.trim()
        parts = self.cut.findall(SPACE + text.replace(" ", SPACE))
        return list(chain.from_iterable(map(self.chunks.__getitem__, parts)))


@lru_cache(maxsize=1)
def _loaded(model: bytes) -> tuple[PieceEncoder, sentencepiece.SentencePieceProcessor]:
    return PieceEncoder(model), sentencepiece.SentencePieceProcessor(model_proto=model)


def encode_documents(docs: DataFrame, model_path: str, text: str = "text",
                     key: str = "doc_id") -> DataFrame:
    """(doc_id, ids array<int>, decoded): every whole text as token ids, and the text they give.

    ``model_path`` is read once, by the driver.  No begin or end ids are added.
    A null or empty text has no ids and decodes to an empty text.  Repeated rows
    each get their row.
    """
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def make():
        encoder, library = _loaded(model.value)

        def one(doc_id, value):
            ids = encoder.encode(value or "")
            return doc_id, ids, library.decode(ids) if ids else ""

        return one

    source = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return map_rows(source, make, "doc_id long, ids array<int>, decoded string",
                    pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int32())),
                               ("decoded", pa.string())]))


def default_model() -> str:
    """``piece_bpe_32k.model`` in the folder TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of the encoding of every document, with the default model."""
    coded = encode_documents(read_table(spark, root, "documents"), default_model())
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
