"""Counting word pieces without building them.

Greedy word-piece tokenisers take the longest piece that starts a word, then the
longest that continues it, and so on.  This automaton finds their number in one
pass over the word: a trie of the vocabulary whose nodes know how many pieces
are complete when the next character leads out of the trie, and where to go on.
"""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gravewise.llm.batches import WordMemo, map_rows, read_table
from gravewise.llm.pieces import SPACE, default_model

UNKNOWN = 1 << 32  # a word with an unknown part counts one of these


class PieceCounter:
    """Numbers of greedy longest-match pieces.

    ``pieces`` are strings; those that start a word have ``start`` in front.  A
    word that the pieces can't spell is one unknown piece.
    """

    def __init__(self, pieces: Iterable[str], start: str):
        self.start = start
        root: dict = {}
        self.root = root
        children, complete = [root], [False]
        self.number = {id(root): 0}
        for piece in pieces:
            node = root
            for c in piece:
                if c not in node:
                    node[c] = {}
                    self.number[id(node[c])] = len(children)
                    children.append(node[c])
                    complete.append(False)
                node = node[c]
            complete[self.number[id(node)]] = bool(piece)
        self.children = children
        # For every node: the node to go on from and the pieces that are then complete.
        self.fail: list[int | None] = [None] * len(children)
        self.popped = [0] * len(children)
        level = [(0, c, self.number[id(n)]) for c, n in root.items()]
        while level:
            below = []
            for parent, c, node in level:
                if complete[node]:
                    self.fail[node], self.popped[node] = 0, 1
                else:
                    back, popped = self.fail[parent], self.popped[parent]
                    while back is not None and c not in children[back]:
                        popped += self.popped[back]
                        back = self.fail[back]
                    if back is not None:
                        self.fail[node] = self.number[id(children[back][c])]
                        self.popped[node] = popped
                below += [(node, d, self.number[id(n)]) for d, n in children[node].items()]
            level = below

    def count(self, word: str) -> int:
        """The number of pieces of a word, or ``UNKNOWN``."""
        node, total = 0, 0
        children, fail, popped, number = self.children, self.fail, self.popped, self.number
        for c in self.start + word:
            while (child := children[node].get(c)) is None:
                total += popped[node]
                node = fail[node]
                if node is None:
                    return UNKNOWN
            node = number[id(child)]
        while node:
            total += popped[node]
            node = fail[node]
        return UNKNOWN if node is None else total


def count_pieces(docs: DataFrame, pieces: list[str], start: str, text: str = "text",
                 key: str = "doc_id") -> DataFrame:
    """(doc_id, n_words, n_pieces, n_unknown): word-piece lengths of every whole text.

    Words are separated by white space.  ``n_pieces`` counts a word that can't be
    spelt as one piece, and ``n_unknown`` counts those words.  A null or empty
    text has none.  Repeated rows each get their row.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(pieces)

    def make():
        lengths = WordMemo(PieceCounter(vocabulary.value, start).count)

        def one(doc_id, value):
            words = (value or "").split()
            lengths.trim()
            unknown, known = divmod(sum(map(lengths.__getitem__, words)), UNKNOWN)
            return doc_id, len(words), known + unknown, unknown

        return one

    source = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    names = ("doc_id", "n_words", "n_pieces", "n_unknown")
    return map_rows(source, make, ", ".join(f"{n} long" for n in names),
                    pa.schema([(n, pa.int64()) for n in names]))


def document_piece_counts(spark: SparkSession, root: str) -> DataFrame:
    """The greedy word-piece length of every document, with the pieces of the default model."""
    model = sentencepiece.SentencePieceProcessor(model_file=default_model())
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return count_pieces(read_table(spark, root, "documents"), pieces, start=SPACE)
