"""License notices in texts, found although they are misspelt or rewrapped.

A notice is a short run of words.  It may differ from the text by a few
inserted, deleted or replaced characters.  If a notice is cut into one piece
more than it may have edits, every occurrence holds at least one piece
unchanged; one pass of an Aho-Corasick automaton over the text finds those
pieces, and only the few places around them are compared by the ``regex``
library's bounded-error matching, which counts the edits.
"""

from __future__ import annotations

from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gravewise.llm.batches import map_rows, read_table, utf8


class Notice(NamedTuple):
    """A phrase of lower-case words joined by one space, its label, and the edits it may have."""
    phrase: str
    label: str
    edits: int


#: Names of licenses; those named exactly count as the base labels of a text.
LICENSE_NAMES = (
    Notice("gnu general public license", "gpl", 3),
    Notice("apache license", "apache", 1),
    Notice("cc by", "cc-by", 0),
    Notice("mit license", "mit", 1),
)
#: Typical sentences of licenses that need not name them.
LICENSE_SENTENCES = (
    Notice("gnu lesser general public license", "lgpl", 3),
    Notice("mozilla public license", "mpl", 2),
    Notice("creative commons attribution", "cc-by", 3),
    Notice("permission is hereby granted free of charge to any person obtaining a copy", "mit", 7),
    Notice("redistribution and use in source and binary forms with or without modification", "bsd", 7),
)

#: Everything but digits, letters and non-ASCII characters separates words.
_SEPARATORS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

_SPAN = pa.struct([("label", pa.string()), ("phrase", pa.string()), ("start_word", pa.int64()),
                   ("edits", pa.int32()), ("similarity", pa.float64()), ("found", pa.string())])


class NoticeFinder:
    """Finds all notices in a text of words joined by single spaces."""

    def __init__(self, notices: tuple[Notice, ...]):
        self.notices = notices
        self.patterns = [regex.compile(rf"(?b)(?<![^ ])(?:{regex.escape(n.phrase, literal_spaces=True)})"
                                       rf"{{e<={n.edits}}}(?![^ ])") for n in notices]
        seeds: dict[str, list[tuple[int, int]]] = {}
        for k, n in enumerate(notices):
            cuts = [len(n.phrase) * i // (n.edits + 1) for i in range(n.edits + 2)]
            for a, b in zip(cuts, cuts[1:]):
                seeds.setdefault(n.phrase[a:b], []).append((k, a))
        self.seeds = ahocorasick.Automaton()
        for piece, uses in seeds.items():
            self.seeds.add_word(piece, (len(piece), uses))
        self.seeds.make_automaton()

    def spans(self, words: str) -> list[tuple[int, int, int, int]]:
        """(notice, start, end, edits), by notice and start; spans of a notice don't overlap."""
        starts: dict[int, set[int]] = {}
        for end, (length, uses) in self.seeds.iter(words):
            for k, offset in uses:
                starts.setdefault(k, set()).add(end + 1 - length - offset)
        found, spaced = [], f" {words}" if starts else ""
        for k in sorted(starts):
            found += self._verify(k, sorted(starts[k]), words, spaced)
        return found

    def _verify(self, k: int, starts: list[int], words: str, spaced: str) -> list[tuple[int, int, int, int]]:
        phrase, _, edits = self.notices[k]
        hits = []
        for s in starts:
            e = s + len(phrase)
            if s >= 0 and words.startswith(phrase, s):
                if (s == 0 or words[s - 1] == " ") and (e == len(words) or words[e] == " "):
                    hits.append((0, s, e))
                    continue
            if edits:
                # A character inserted in front is only found behind the start of the window, so a space comes first.
                m = self.patterns[k].search(spaced, max(0, s - edits), e + edits + 2)
                # the pattern takes the end of the window for the end of a word
                if m and (m.end() == len(spaced) or spaced[m.end()] == " "):
                    hits.append((sum(m.fuzzy_counts), m.start() - (spaced[m.start()] != " "), m.end() - 1))
        taken: dict[int, tuple[int, int, int]] = {}
        size = len(phrase) - edits  # no span is shorter, so those kept never share a slot
        for n, s, e in sorted(set(hits)):  # fewest edits first
            near = (taken.get(s // size + d) for d in range(-2, 3))
            if not any(t and t[0] < e and s < t[1] for t in near):
                taken[s // size] = (s, e, n)
        return [(k, s, e, n) for s, e, n in sorted(taken.values())]


def find_notices(docs: DataFrame, notices: tuple[Notice, ...], text: str = "text",
                 key: str = "doc_id") -> DataFrame:
    """(key, n_words, spans): the notices in every whole text.

    Words are runs of ASCII letters and digits and of all other non-ASCII
    characters, in lower case; ``start_word`` counts them from 0.  A null or
    empty text has no words and an empty list.  Repeated rows each get their
    row.  Overlapping places of one notice yield the one with the fewest edits.
    """

    def make():
        finder = NoticeFinder(notices)

        def one(doc_id, value):
            words = utf8(value).lower().translate(_SEPARATORS).split()
            line = b" ".join(words).decode("utf-8")
            out, at, word = [], 0, 0
            for k, s, e, edits in sorted(finder.spans(line), key=lambda x: x[1]):
                word += line.count(" ", at, s)
                at = s
                n = notices[k]
                out.append({"label": n.label, "phrase": n.phrase, "start_word": word, "edits": edits,
                            "similarity": 1 - edits / len(n.phrase), "found": line[s:e]})
            return doc_id, len(words), out

        return one

    source = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return map_rows(
        source, make,
        "doc_id long, n_words long, spans array<struct<label string, phrase string, "
        "start_word long, edits int, similarity double, found string>>",
        pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("spans", pa.list_(_SPAN))]))


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """The license notices of every document.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe the
    places where a license is named exactly; ``labels`` adds misspelt names and
    typical license sentences.  ``score`` is the similarity of the closest
    notice, 0 without any.  Label lists without a label are empty strings.
    """
    names = [n.phrase for n in LICENSE_NAMES]
    found = find_notices(read_table(spark, root, "documents"), LICENSE_NAMES + LICENSE_SENTENCES)
    base = F.filter("spans", lambda s: (s.edits == 0) & s.phrase.isin(names))
    joined = lambda spans: F.array_join(F.array_sort(F.array_distinct(
        F.transform(spans, lambda s: s.label))), ",")
    return (found.withColumn("base", base)
            .select("doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
                    F.array_min("base.start_word").alias("first_word"),
                    F.array_max("base.start_word").alias("last_word"),
                    joined("base").alias("base_labels"), joined("spans").alias("labels"),
                    F.coalesce(F.array_max("spans.similarity"), F.lit(0.0)).alias("score"),
                    "spans"))
