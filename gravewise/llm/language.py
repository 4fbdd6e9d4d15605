"""Language identification by cross-parsing.

Every language is represented by a suffix automaton of labelled words, which
contains every substring of them.  A word is parsed with each automaton into the
longest phrases that the language's words contain; the more foreign a word, the
more phrases it takes.  The language whose automaton needs the fewest phrases
per letter wins.  Phrases end with the word, so words that repeat are parsed once.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterator
from itertools import zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gravewise.llm.batches import WordMemo, map_rows, read_table, small_side
from gravewise.session import ship_package

UNDETERMINED = "und"
#: Labelled texts sampled for each language, about, and the characters of different words taken from each, at most.
SAMPLE_TEXTS, SAMPLE_CHARS = 300, 20_000
#: Characters of different words from which a language's automaton is built, at most.
AUTOMATON_CHARS = 40_000

_WORD = re.compile(r"[^\W\d_]+")
_FIELD = 40  # bits of a sum of phrase counts


def suffix_automaton(text: str) -> dict:
    """The start state of the automaton of all substrings; a state maps characters to states."""
    following: list[dict] = [{}]
    length, link = [0], [-1]
    last = 0
    for c in text:
        new = len(following)
        following.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and c not in following[at]:
            following[at][c] = new
            at = link[at]
        if at >= 0:
            known = following[at][c]
            if length[known] == length[at] + 1:
                link[new] = known
            else:  # the known state also ends longer substrings: split those off
                copy = len(following)
                following.append(dict(following[known]))
                length.append(length[at] + 1)
                link.append(link[known])
                link[known] = link[new] = copy
                while at >= 0 and following[at].get(c) == known:
                    following[at][c] = copy
                    at = link[at]
        last = new
    states: list[dict] = [{} for _ in following]
    for state, steps in zip(states, following):
        state.update((c, states[k]) for c, k in steps.items())
    return states[0]


def phrases(word: str, start: dict) -> int:
    """How many substrings known to the automaton the word is cut into, longest first.

    An unknown character is a phrase.
    """
    count, state = 0, start
    for c in word:
        following = state.get(c)
        if following is None:
            count += state is not start
            following = start.get(c)
            if following is None:
                count += 1
                following = start
        state = following
    return count + (state is not start)


class LanguageModel:
    """Predicts one of the languages of ``words`` (language to text of labelled words)."""

    def __init__(self, words: dict[str, str]):
        self.languages = sorted(words)
        self.automata = [suffix_automaton(words[x]) for x in self.languages]
        self.counts = WordMemo(self._count)

    def _count(self, word: str) -> int:
        """Letters and phrase counts of a word as fields of one number, so that words add up."""
        total = sum(map(str.isalpha, word))
        if total:
            marked = f" {word} "
            for k, automaton in enumerate(self.automata, 1):
                total |= phrases(marked, automaton) << _FIELD * k
        return total

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and how clearly it won: 1 less its phrases over those of the next best."""
        self.counts.trim()
        total = sum(map(self.counts.__getitem__, _WORD.findall((text or "").lower())))
        if not total or not self.languages:
            return UNDETERMINED, 0.0
        letters = total & (1 << _FIELD) - 1
        rates = sorted(((total >> _FIELD * k & (1 << _FIELD) - 1) / letters, x)
                       for k, x in enumerate(self.languages, 1))
        return rates[0][1], 1.0 if len(rates) == 1 else 1 - rates[0][0] / rates[1][0]


def draw_words(text: str, seed: int) -> str:
    """Different words from all over a text, up to ``SAMPLE_CHARS`` characters.

    They come in the order in which words picked at random from the text would
    first appear, so frequent words tend to be early.
    """
    counts = Counter(_WORD.findall(text.lower()))
    rng = random.Random(seed)
    return " ".join(sorted(counts, key=lambda w: rng.expovariate(counts[w])))[:SAMPLE_CHARS]


def sample_words(labelled: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, str]:
    """Language to labelled words, from a hash-random sample of a bounded size.

    Of every language about ``SAMPLE_TEXTS`` texts of any length are drawn (all, if
    there are fewer); up to ``SAMPLE_CHARS`` characters of each reach the driver.
    The texts take turns in giving words, so that a long one doesn't crowd out others.
    What is drawn depends on texts and languages alone; equal texts count once.
    """
    rows = (labelled.select(F.xxhash64(text).alias("random"), F.col(lang).alias("lang"),
                            F.col(text).alias("text"))
            .filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")))
    sizes = small_side(rows.select("lang", "random").distinct().groupBy("lang").agg(F.count(F.lit(1)).alias("n")))
    drawn = (rows.join(sizes, "lang")
             .filter(F.pmod("random", F.lit(1 << 30)) * F.col("n") < (1 << 30) * SAMPLE_TEXTS)
             .groupBy("random", "lang").agg(F.first("text").alias("text")))
    words = map_rows(drawn, lambda: lambda seed, lang, text: (seed, lang, draw_words(text, seed)),
                     "random long, lang string, words string",
                     pa.schema([("random", pa.int64()), ("lang", pa.string()), ("words", pa.string())]))
    found: dict[str, list[list[str]]] = {}
    for row in sorted(words.collect()):
        found.setdefault(row["lang"], []).append(row["words"].split())
    return {x: f" {' '.join(dict.fromkeys(w for turn in zip_longest(*texts) for w in turn if w))} "[:AUTOMATON_CHARS]
            for x, texts in found.items()}


def identify_languages(docs: DataFrame, words: dict[str, str], text: str = "text",
                       key: str = "doc_id") -> DataFrame:
    """(doc_id, lang_pred, score): the language of every whole text.

    ``words`` comes from ``sample_words``.  A text without a letter, or null, is
    ``und`` with score 0.  Ties go to the first language by name.  Repeated rows
    each get their row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(words)

    def make():
        model = LanguageModel(shared.value)
        return lambda doc_id, value: (doc_id, *model.predict(value))

    source = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return map_rows(source, make, "doc_id long, lang_pred string, score double",
                    pa.schema([("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64())]))


def keep_identified(docs: DataFrame, words: dict[str, str], text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose language can be told, all columns as they were.

    Without ``words`` no language can be told from another; every text with a letter stays.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LanguageModel(shared.value)
        told = lambda value: model.predict(value)[0] != UNDETERMINED
        if not model.languages:
            told = lambda value: any(map(str.isalpha, value or ""))
        for batch in batches:
            known = [told(value.as_py()) for value in batch.column(text)]
            yield batch.filter(pa.array(known, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def held_out(key: str = "doc_id") -> F.Column:
    """True for the third of the documents that no model is fitted on."""
    return F.crc32(F.col(key).cast("string")) % 3 == 1


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learnt from two thirds of the labelled ones."""
    docs = read_table(spark, root, "documents")
    found = identify_languages(docs, sample_words(docs.filter(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
