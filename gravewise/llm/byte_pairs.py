"""Byte-level byte-pair encoding, in two tiers.

A text is cut into pre-tokens by a split pattern.  Most pre-tokens are tokens
themselves: a minimal perfect hash over the vocabulary finds their ids with one
probe.  The others start as linked bytes, and a heap gives the neighbours that
merge next: those whose union has the lowest rank, the leftmost of equals.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from gravewise.llm.batches import WordMemo, map_rows, read_table

#: Contractions, letters, numbers and other marks, each with one space before; then white space.
SPLIT = ("'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{numbers}]+| ?[^{spaces}{letters}{numbers}]+"
         "|[{spaces}]+(?![^{spaces}])|[{spaces}]+")

_MASK = (1 << 64) - 1
_STEP, _MIX = 0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9  # odd constants that spread hashes


class PerfectHash:
    """Every key has a slot of its own, and there are as many slots as keys.

    Keys are dealt over small buckets by their hash.  Each bucket stores the shift
    that sends its keys to free slots; the largest buckets choose first, and
    buckets of one key store the slot itself.
    """

    def __init__(self, keys: list[bytes]):
        size = self.size = len(keys)
        self.buckets = size // 2 + 1
        self.shifts = [0] * self.buckets
        self.order = [0] * size  # by slot: the number of its key
        hashes = np.array([xxh64_intdigest(k) for k in keys], np.uint64)
        bucket = (hashes % np.uint64(self.buckets)).astype(np.int64)
        members = np.split(np.argsort(bucket, kind="stable"), np.cumsum(np.bincount(bucket, minlength=self.buckets))[:-1])
        free = np.ones(size, bool)
        for b in sorted(range(self.buckets), key=lambda b: -len(members[b])):
            group = members[b]
            if len(group) < 2:
                break
            start = 0
            while True:
                shifts = np.arange(start, start + 64, dtype=np.uint64)
                slots = ((hashes[group, None] ^ (shifts * np.uint64(_STEP))) * np.uint64(_MIX) >> np.uint64(32)) \
                    % np.uint64(size)
                ordered = np.sort(slots, axis=0)
                fits = free[slots.astype(np.int64)].all(axis=0) & (ordered[1:] != ordered[:-1]).all(axis=0)
                if fits.any():
                    break
                start += 64
                if start > 1 << 24:
                    raise ValueError("two keys are equal")
            at = int(fits.argmax())
            self.shifts[b] = start + at
            for key, slot in zip(group.tolist(), slots[:, at].astype(np.int64).tolist()):
                self.order[slot], free[slot] = key, False
        spare = iter(np.flatnonzero(free).tolist())
        for b, group in enumerate(members):
            if len(group) == 1:
                slot = next(spare)
                self.order[slot], self.shifts[b] = int(group[0]), ~slot

    def slot(self, key: bytes) -> int:
        """The slot of a key; of anything else, some slot."""
        code = xxh64_intdigest(key)
        shift = self.shifts[code % self.buckets]
        if shift < 0:
            return ~shift
        return (((code ^ (shift * _STEP & _MASK)) * _MIX & _MASK) >> 32) % self.size


def _members(kind: str) -> str:
    """The characters of a class, as ranges for a character set.

    Taken from the regular expressions of ``tiktoken``, whose Unicode version
    differs from Python's.
    """
    single = tiktoken.Encoding(kind, pat_str=kind, special_tokens={},
                               mergeable_ranks={bytes([b]): b for b in range(256)})
    every = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))
    ranges: list[list[int]] = []
    for code in map(ord, single.decode(single.encode_ordinary(every))):
        if ranges and ranges[-1][1] == code - 1:
            ranges[-1][1] = code
        else:
            ranges.append([code, code])
    return "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in ranges)


class BytePairEncoder:
    """Encodes like the ``tiktoken`` library does without special tokens.

    ``ranks`` is the text of a rank file: a token in base64 and its rank on each line.
    """

    def __init__(self, ranks: bytes, split: str = SPLIT):
        lines = map(bytes.split, filter(None, ranks.splitlines()))
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        if any(bytes([b]) not in self.ranks for b in range(256)):
            raise ValueError("not a byte-level vocabulary")
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        keys = list(self.ranks)
        self.whole = PerfectHash(keys)
        self.entries = [(keys[k], self.ranks[keys[k]]) for k in self.whole.order]
        spaces = _members(r"\s")
        self.split = re.compile(split.format(letters=_members(r"\p{L}"), numbers=_members(r"\p{N}"), spaces=spaces))
        self.inner = re.compile(f"[{spaces}] [{spaces}]")
        self.parts = WordMemo(self._part_ids, 400_000)  # pre-tokens
        self.words = WordMemo(self._word_ids, 300_000)  # what stands between two spaces

    def merge(self, word: bytes) -> list[int]:
        """The ids left when neighbours merge in the order of their ranks."""
        rank_of, size = self.ranks.get, len(word)
        ends = list(range(1, size + 1))  # by start: the end of the part, where the next one starts
        before = list(range(-1, size))  # by start: the start of the part before
        # By start: rank and start of the merge with the next part, as one number; none is -1.
        due = [-1 if (rank := rank_of(word[i:i + 2])) is None else rank * size + i for i in range(size - 1)]
        heap = [merge for merge in due if merge >= 0]
        due.append(-1)
        heapify(heap)
        while heap:
            merge = heappop(heap)
            at = merge % size
            if due[at] != merge:
                continue  # one of the two parts has changed since
            middle = ends[at]
            end = ends[at] = ends[middle]
            due[middle] = due[at] = -1
            if end < size:
                before[end] = at
                rank = rank_of(word[at:ends[end]])
                if rank is not None:
                    due[at] = rank * size + at
                    heappush(heap, due[at])
            left = before[at]
            if left >= 0:
                rank = rank_of(word[left:end])
                due[left] = -1
                if rank is not None:
                    due[left] = rank * size + left
                    heappush(heap, due[left])
        ids, at = [], 0
        while at < size:
            ids.append(self.ranks[word[at:ends[at]]])
            at = ends[at]
        return ids

    def _part_ids(self, part: str) -> tuple[int, ...]:
        word = part.encode("utf-8")
        token, rank = self.entries[self.whole.slot(word)]
        return (rank,) if token == word else tuple(self.merge(word))

    def _word_ids(self, text: str) -> tuple[int, ...]:
        return tuple(chain.from_iterable(map(self.parts.__getitem__, self.split.findall(text))))

    def encode(self, text: str) -> list[int]:
        if not text:
            return []
        self.parts.trim()
        self.words.trim()
        # The pattern always cuts in front of a space, except inside a run of white space.
        if self.inner.search(text):
            return list(self._word_ids(text))
        first, *others = text.split(" ")
        return [*self._word_ids(first), *chain.from_iterable([self.words[" " + w] for w in others])]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=1)
def _loaded(ranks: bytes, split: str) -> BytePairEncoder:
    return BytePairEncoder(ranks, split)


def encode_documents(docs: DataFrame, ranks_path: str, text: str = "text", key: str = "doc_id",
                     split: str = SPLIT) -> DataFrame:
    """(doc_id, ids array<int>, decoded binary): every whole text as token ids, and the bytes they give.

    ``ranks_path`` is read once, by the driver.  A null or empty text has no ids.
    Repeated rows each get their row.
    """
    with open(ranks_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def make():
        encoder = _loaded(ranks.value, split)

        def one(doc_id, value):
            ids = encoder.encode(value or "")
            return doc_id, ids, encoder.decode(ids)

        return one

    source = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return map_rows(source, make, "doc_id long, ids array<int>, decoded binary",
                    pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int32())),
                               ("decoded", pa.binary())]))


def default_ranks() -> str:
    """``byte_bpe_50k.tiktoken`` in the folder TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def document_byte_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of the byte-level encoding of every document."""
    coded = encode_documents(read_table(spark, root, "documents"), default_ranks())
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
