"""Phrases whose words stand together more often than their parts would suggest.

Texts are kept as chunks of numbers, one per word.  Frequent words are numbered by
frequency, so the pairs of common words fall into a few tiles of the square of all
pairs: those are counted in dense arrays with one cell per pair, all other pairs
after sorting.  The pairs that are frequent everywhere are ranked by frequency again,
and two of them that overlap are a phrase of three words, and so on.

Which phrases are frequent is told by a bitmap of their hashes, whose size has a
bound.  Where hashes meet, some rare phrases are counted for nothing.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gravewise.llm.batches import read_table, split_by_keys
from gravewise.operators.ranking import global_row_number
from gravewise.session import scratch_path, ship_package

#: Words that a chunk holds before the next one starts, and bytes of a text split at a time.
CHUNK_WORDS, TEXT_BYTES = 1_000_000, 1 << 22
#: Chunks in a file; readers hold many rows of a file at a time.
FILE_CHUNKS = 4
#: Ranks on a side of a tile, tiles on a side of the square that can be dense, and pairs that make a tile dense.
SIDE, GRID, DENSE = 256, 16, 8192
#: The bitmap of frequent phrases has 2 to this power bits (64 MB) at most.
MAP_BITS = 29
#: Phrases are added up in so many groups at least, and in one for so many chunks.
GROUPS, GROUP_CHUNKS = 256, 4
#: Scores are whole numbers up to half of this.
SCALE = 2_000_000

#: Characters that end a phrase, as full stops; the tab as a space.
_SIGNS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r\t", b"." * 10 + b" ")

_INTS, _LONGS = pa.list_(pa.int32()), pa.list_(pa.int64())
_TEXTS = pa.schema([("chunk", pa.int64()), ("lang", pa.string()), ("size", pa.int64()), ("codes", pa.binary()),
                    ("word", pa.list_(pa.binary())), ("n", _INTS)])


def split_words(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text in lower case, with ``.`` where a phrase can't go on; long texts in parts."""
    at = 0
    text = text.lower().translate(_SIGNS)
    while at < len(text):
        end = text.find(b".", at + TEXT_BYTES)
        part = text[at:] if end < 0 else text[at:end]
        at += len(part)
        yield [*part.replace(b".", b" . ").split(), b"."]


def tile_pairs(left: np.ndarray, right: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(left, right, count) of the distinct pairs of ranks below ``size``, and the number of each given pair."""
    reach = SIDE * GRID
    tile = np.where((left < reach) & (right < reach), left // SIDE * GRID + right // SIDE, GRID * GRID).astype(np.uint16)
    sizes = np.bincount(tile, minlength=GRID * GRID + 1)
    dense = sizes >= DENSE
    dense[-1] = False
    order = np.argsort(tile, kind="stable")
    ends = np.cumsum(sizes)
    number = np.empty(len(left), np.int64)
    found, total = [], 0
    for t in np.flatnonzero(dense):
        here = order[ends[t] - sizes[t]:ends[t]]
        cells = left[here] % SIDE * SIDE + right[here] % SIDE
        counts = np.bincount(cells, minlength=SIDE * SIDE)
        used = np.flatnonzero(counts)
        number[here] = (np.cumsum(counts > 0) - 1 + total)[cells]
        found.append((t // GRID * SIDE + used // SIDE, t % GRID * SIDE + used % SIDE, counts[used]))
        total += len(used)
    rest = np.flatnonzero(~dense[tile])
    pairs, place, counts = np.unique(left[rest] * size + right[rest], return_inverse=True, return_counts=True)
    number[rest] = place + total
    found.append((pairs // max(size, 1), pairs % max(size, 1), counts))
    return *(np.concatenate(c) for c in zip(*found)), number


def _batch(schema: pa.Schema, *values) -> pa.RecordBatch:
    """One row; lists may be numpy arrays."""
    columns = []
    for value, field in zip(values, schema):
        if pa.types.is_list(field.type):
            items = pa.array(value, field.type.value_type)
            columns.append(pa.ListArray.from_arrays(pa.array([0, len(items)], pa.int32()), items))
        else:
            columns.append(pa.array([value], field.type))
    return pa.record_batch(columns, schema=schema)


def _stored(table: DataFrame, name: str, rows: int = 0) -> DataFrame:
    """The table, written once, with at most so many rows a file; 0 sets no limit."""
    path = scratch_path(table.sparkSession, name)
    table.write.options(maxRecordsPerFile=rows, compression="zstd").parquet(path)
    return table.sparkSession.read.parquet(path)


def _pack(numbers: np.ndarray, size: int = 4) -> bytes:
    """The numbers with ``size`` bytes each, compressed."""
    planes = numbers.astype(f"<i{size}").view(np.uint8).reshape(-1, size).T  # the high bytes together, as most are zero
    return zstandard.compress(planes.tobytes())


def _unpack(numbers: pa.Scalar, size: int = 4) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(numbers.as_py()), np.uint8).reshape(size, -1)
    return planes.T.copy().view(f"<i{size}").ravel()


def _number_words(docs: DataFrame, text: str, lang: str) -> DataFrame:
    """(chunk, lang, size, codes, word, n): texts by language, as numbers of the words of their chunk.

    Code 0 ends a phrase; code k stands for the k-th word.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, made = TaskContext.get().partitionId() << 32, 0
        open_chunks: dict[str, tuple[defaultdict, list]] = {}
        held: dict[str, int] = defaultdict(int)

        def close(name: str) -> pa.RecordBatch:
            nonlocal made
            numbers, parts = open_chunks.pop(name)
            codes = np.concatenate(parts)
            counts = np.bincount(codes)
            made += 1
            return _batch(_TEXTS, task + made, name, held.pop(name) - int(counts[0]), _pack(codes), list(numbers)[1:],
                          counts[1:])

        for batch in batches:
            for name, value in zip(*batch.columns):
                name = name.as_py()
                for words in split_words(value.as_py()):
                    if name not in open_chunks:
                        numbers: defaultdict = defaultdict()
                        numbers.default_factory = numbers.__len__
                        numbers[b"."]
                        open_chunks[name] = numbers, []
                    numbers, parts = open_chunks[name]
                    parts.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
                    held[name] += len(words)
                    if held[name] >= CHUNK_WORDS:
                        yield close(name)
                    elif sum(held.values()) >= 2 * CHUNK_WORDS:
                        yield close(max(held, key=held.__getitem__))
        for name in list(open_chunks):
            yield close(name)

    source = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"),
                         F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    return _stored(source.mapInArrow(run, "chunk long, lang string, size long, codes binary, word array<binary>, "
                                          "n array<int>"), "words", FILE_CHUNKS)


def hash_places(words: list[np.ndarray], bits: int) -> np.ndarray:
    """Where phrases, given by the ids of their first words, second words, ..., stand in a bitmap of 2^``bits``."""
    code = np.zeros(len(words[0]), np.uint64)
    for ids in words:
        code = (code ^ ids.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        code ^= code >> np.uint64(29)
    return ((code * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(64 - bits)).astype(np.int64)


def _bitmap(phrases: DataFrame, words: list[str]) -> np.ndarray:
    """The hashes of the phrases, as bits: 16 for each, and no more than 2^``MAP_BITS``."""
    bits = min(MAP_BITS, max(15, (16 * phrases.count()).bit_length()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([hash_places([c.to_numpy() for c in batch.columns], bits) + 1], ["place"])

    blocks = (phrases.select(*words).mapInArrow(run, "place long").groupBy(F.bitmap_bucket_number("place").alias("block"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")))
    bitmap = np.zeros((1 << bits - 15, 1 << 12), np.uint8)
    for block in blocks.toLocalIterator():
        bitmap[block["block"] - 1] = np.frombuffer(block["bits"], np.uint8)
    return bitmap.ravel()


def _lengthen(chunks: DataFrame, size: int, frequent: np.ndarray | None) -> DataFrame:
    """(codes, w1, w2, ..., n): the phrases of ``size`` words of each chunk, made of two that overlap.

    ``chunks`` has the same columns for phrases of one word less, of which only those
    in the bitmap ``frequent`` go on.  With a column ``code``, only some codes have a phrase.
    """
    known = None if frequent is None else chunks.sparkSession.sparkContext.broadcast(frequent)
    names = [f"w{k}" for k in range(1, size + 1)]
    schema = pa.schema([("codes", pa.binary()), *((w, _LONGS) for w in names), ("n", _INTS)])
    numbered = ["code"] if "code" in chunks.columns else []  # else the phrases follow their codes

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                codes = _unpack(batch.column(0)[at])
                words = [c[at].values.to_numpy() for c in batch.columns[1:]]
                code = words.pop(0) if numbered else np.arange(1, len(words[0]) + 1)
                counts = np.bincount(codes, minlength=code.max(initial=0) + 1)[code]
                order = np.argsort(-counts, kind="stable")
                if known is not None:
                    places = hash_places([w[order] for w in words], len(known.value).bit_length() + 2)
                    order = order[known.value[places >> 3] >> (places & 7) & 1 > 0]
                rank = np.full(max(codes.max(initial=0), code.max(initial=0)) + 1, -1, np.int64)
                rank[code[order]] = np.arange(len(order))
                symbols = rank[codes]
                here = np.flatnonzero((symbols[:-1] >= 0) & (symbols[1:] >= 0))
                left, right, counts, number = tile_pairs(symbols[here], symbols[here + 1], len(order))
                codes = np.zeros(len(codes), np.int32)
                codes[here] = number + 1
                yield _batch(schema, _pack(codes), *(w[order[left]] for w in words), words[-1][order[right]], counts)

    columns = ", ".join(f"{w} array<long>" for w in names)
    return _stored(chunks.select("codes", *numbered, *names[:-1]).mapInArrow(run, f"codes binary, {columns}, n array<int>"),
                   "phrases", FILE_CHUNKS)


def _with_ids(chunks: DataFrame, symbols: DataFrame, words: DataFrame) -> DataFrame:
    """(codes, code, w1): the chunks with the codes and ids of the frequent words in them."""
    symbols, _ = split_by_keys(symbols.drop("n"), words, "word")  # most rare words needn't be shuffled
    ids = symbols.join(words.select("lang", "word", "w1"), ["lang", "word"])
    ids = ids.groupBy("chunk").agg(F.collect_list(F.struct("code", "w1")).alias("ids"))
    return chunks.select("chunk", "codes").join(ids, "chunk").select("codes", "ids.code", "ids.w1")


def pack_phrases(words: list[np.ndarray], counts: np.ndarray, groups: int) -> tuple[np.ndarray, list[bytes]]:
    """The groups that the phrases fall into by their hash, and the phrases of each with their counts."""
    group = hash_places(words, 32) % groups
    order = np.lexsort((words[0], group))
    sizes = np.bincount(group, minlength=groups)
    used = np.flatnonzero(sizes)
    parts = np.split(order, np.cumsum(sizes[used])[:-1]) if len(used) else []
    return used, [_pack(np.concatenate([np.diff(words[0][at], prepend=0), *(c[at] for c in (*words[1:], counts))]), 8)
                  for at in parts]


def add_phrases(packed: pa.ChunkedArray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct phrases of a group, one in each column, and their counts."""
    parts = [_unpack(p, 8).reshape(size + 1, -1) for p in packed]
    for part in parts:
        np.cumsum(part[0], out=part[0])
    rows = np.concatenate(parts, axis=1)
    rows = rows[:, np.lexsort(rows[:-1])]
    first = np.append(True, (rows[:-1, 1:] != rows[:-1, :-1]).any(axis=0)).nonzero()[0]
    return rows[:-1, first], np.add.reduceat(rows[-1], first)


def _frequent_phrases(chunks: DataFrame, names: list[str], min_count: int) -> DataFrame:
    """(names, a): the phrases with at least so many places in all chunks.

    Most phrases of a chunk are rare, so there are far more of them than of anything else.
    They are shuffled in packs, one for each chunk and group, with a few bytes a phrase.
    """
    groups = max(GROUPS, chunks.count() // GROUP_CHUNKS)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                *words, counts = (c[at].values.to_numpy() for c in batch.columns)
                used, packed = pack_phrases(words, counts, groups)
                yield pa.record_batch([pa.array(used, pa.int64()), pa.array(packed, pa.binary())], ["group", "phrases"])

    def add(table: pa.Table) -> pa.Table:
        phrases, counts = add_phrases(table["phrases"], len(names))
        often = counts >= min_count
        return pa.table([*phrases[:, often], counts[often]], [*names, "a"])

    columns = ", ".join(f"{w} long" for w in names)
    return (chunks.select(*names, "n").mapInArrow(deal, "group long, phrases binary")
            .groupBy("group").applyInArrow(add, f"{columns}, a long"))


def _extend(longer: DataFrame, shorter: DataFrame, names: list[str]) -> DataFrame:
    """``longer`` with its language and text, from the phrases that are one word shorter.

    ``heads`` and ``tails`` hold the frequencies of a phrase's first and last words, by their number.
    """
    first = shorter.select(*names[:-1], "lang", F.col("phrase").alias("start"), "heads")
    rest = shorter.select(*(F.col(a).alias(b) for a, b in zip(names, names[1:])), "last", "tails")
    return (longer.join(first, names[:-1]).join(rest, names[1:])
            .select(*names, "lang", F.concat_ws(" ", "start", "last").alias("phrase"), "last", "a",
                    F.concat("heads", F.array("a")).alias("heads"), F.concat("tails", F.array("a")).alias("tails")))


def _exact(value: F.Column | int) -> F.Column:
    return (F.lit(value) if isinstance(value, int) else value).cast("decimal(19,0)")


def _weakest_cut(words: int) -> F.Column:
    """struct<score, cut, l, r> of the cut into two parts with the lowest score, the first of equals."""
    cuts = []
    for k in range(1, words):
        left, right = F.col("heads")[k - 1], F.col("tails")[words - k - 1]
        score = F.call_function("div", _exact(SCALE) * _exact(F.col("a")), _exact(left) + _exact(right))
        cuts.append(F.struct(score.alias("score"), F.lit(k).alias("cut"), left.alias("l"), right.alias("r")))
    return F.array_min(F.array(*cuts))


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = 4, min_count: int = 30,
                 covered: int = 80) -> DataFrame:
    """(lang, phrase, a, l, r, n, score): phrases of 2 to ``longest`` words with at least ``min_count`` places.

    Words are parted by spaces and tabs; punctuation and line ends also end phrases.
    ``a`` counts a phrase, ``l`` and ``r`` the two parts that tell least for it, and
    ``n`` all words of the language.  The score is 2a / (l + r) in millionths.
    Phrases are left out if a longer one has ``covered`` percent of their places.

    Null texts have no words, and a null language counts as ``und``.  Repeated rows
    count as often as they stand there.
    """
    ship_package(docs.sparkSession)
    chunks = _number_words(docs, text, lang)
    sizes = chunks.groupBy("lang").agg(F.sum("size").alias("n"))
    symbols = (chunks.select("chunk", "lang", F.posexplode(F.arrays_zip("word", "n")))
               .select("chunk", "lang", (F.col("pos") + 1).alias("code"), "col.*"))
    words = symbols.groupBy("lang", "word").agg(F.sum("n").alias("a")).filter(F.col("a") >= min_count)
    text = F.col("word").cast("string")
    # Each level is written, so that Spark knows its size when it plans joins.
    words = _stored(global_row_number(words, [F.desc("a"), F.asc("lang"), F.asc("word")], "w1").withColumns(
        {"phrase": text, "last": text, "heads": F.array("a"), "tails": F.array("a")}), "frequent")
    chunks, levels, bitmap = _with_ids(chunks, symbols, words), [words], None
    names = [f"w{k}" for k in range(1, longest + 1)]
    for size in range(2, longest + 1):
        chunks = _lengthen(chunks, size, bitmap)
        used = names[:size]
        levels.append(_stored(_extend(_frequent_phrases(chunks, used, min_count), levels[-1], used), "frequent"))
        bitmap = _bitmap(levels[-1], used) if size < longest else None
    found = []
    for size, phrases in enumerate(levels[1:], 2):
        if size < longest:
            used, longer = names[:size], levels[size]
            ends = longer.select(*(F.col(a).alias(b) for a, b in zip(names[1:], used)), "a")
            most = longer.select(*used, "a").union(ends).groupBy(*used).agg(F.max("a").alias("longer"))
            phrases = phrases.join(most, used, "left").filter(
                F.col("longer").isNull() | (_exact(100) * _exact(F.col("longer")) < _exact(covered) * _exact(F.col("a"))))
        found.append(phrases.select("lang", "phrase", "a", _weakest_cut(size).alias("cut")))
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    return every.join(sizes, "lang").select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of the documents."""
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (collocations(read_table(spark, root, "documents"))
            .withColumn("rank", F.row_number().over(best).cast("long")).filter(F.col("rank") <= 2000)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
