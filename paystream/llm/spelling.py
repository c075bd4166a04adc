"""Spelling variants: words of a corpus that are one edit away from a far more frequent word.

One word of a pair is cut into two chunks, and a single edit leaves one of them
whole: it is still part of the other word, moved by one place at most. So the
longer word of a pair gives its two chunks, the other its grams of that length
at those places, and pairs that meet are verified.

A chunk that very many words share, such as a common ending, would bring all
of them together in pairs. These words meet on what remains of them when one
letter is left out, which few words have in common.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystream.llm.utf8 import slices
from paystream.session import shared_dir

LETTERS = "A-Za-zÀ-ÿ"
SHORTEST = 6
LEAST_OFTEN = 5
TIMES_AS_OFTEN = 5
# words of one chunk that are compared with each other's grams; beyond, leaving out letters costs less
MOST_COMPARED = 32
_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}


def word_counts(docs: DataFrame, text: str, shortest: int = SHORTEST) -> DataFrame:
    """word, n: how often each word of at least `shortest` letters occurs, A-Z lower-cased."""
    pattern = re.compile(f"(?<![{LETTERS}])[{LETTERS}]{{{shortest},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counts: Counter[str] = Counter()
            for body in batch.column(0):
                counts.update(pattern.findall((body.as_py() or "").translate(_LOWER)))
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    return docs.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _chunks(words: DataFrame) -> DataFrame:
    """Each word's two halves: the whole word's length, which half (0, 1), and its letters."""
    size = F.length("word")
    half = F.floor(size / 2).cast("int")
    parts = [(0, F.substring("word", F.lit(1), half)), (1, F.substring("word", half + 1, size))]
    return words.select("word", "n", F.inline(F.array(*(
        F.struct(size.alias("size"), F.lit(part).alias("part"), letters.alias("letters")) for part, letters in parts
    ))))


def _grams(words: DataFrame) -> DataFrame:
    """The grams of each word that can equal a chunk of a word as long or one longer: within one place of it."""
    found = []
    for longer in (0, 1):
        size = F.length("word") + longer
        half = F.floor(size / 2).cast("int")
        for part, place, length in ((0, F.lit(0), half), (1, half, size - half)):
            for shift in (-1, 0, 1):
                at = place + shift
                inside = (at >= 0) & (at + length <= F.length("word"))
                letters = F.when(inside, F.substring("word", at + 1, length))
                found.append(F.struct(size.alias("size"), F.lit(part).alias("part"), letters.alias("letters")))
    return words.select("word", "n", F.inline(F.array_distinct(F.array(*found)))).filter("letters IS NOT NULL")


def _one_edit(a: str, b: str) -> Column:
    return F.levenshtein(F.col(a), F.col(b), 1) == 1


def near_pairs(words: DataFrame, most_compared: int = MOST_COMPARED) -> DataFrame:
    """All pairs of distinct words (word, n, other, other_n) that one inserted, deleted or replaced letter tells apart."""
    place = ["size", "part", "letters"]
    sizes = _chunks(words).groupBy(place).agg(F.count("*").alias("sharing")).checkpoint()
    few, many = sizes.filter(F.col("sharing") <= most_compared).drop("sharing"), sizes.filter(F.col("sharing") > most_compared).drop("sharing")
    others = _grams(words).withColumnsRenamed({"word": "other", "n": "other_n"})
    met = _chunks(words).join(few, place).join(others, place).select("word", "n", "other", "other_n")
    crowded = _chunks(words).union(_grams(words).select("word", "n", *place)).join(many, place, "left_semi").select("word", "n").distinct()
    places = F.explode(F.sequence(F.lit(0), F.length("word")))
    left = F.concat(F.expr("left(word, at)"), F.expr("substring(word, at + 2)"))
    left = crowded.select("word", "n", places.alias("at")).select("word", "n", left.alias("left")).distinct()
    again = left.join(left.withColumnsRenamed({"word": "other", "n": "other_n"}), "left").select("word", "n", "other", "other_n")
    found = met.union(again).filter(_one_edit("word", "other"))
    first = F.col("word") < F.col("other")
    return found.select(
        F.when(first, F.col("word")).otherwise(F.col("other")).alias("word"), F.when(first, F.col("n")).otherwise(F.col("other_n")).alias("n"),
        F.when(first, F.col("other")).otherwise(F.col("word")).alias("other"), F.when(first, F.col("other_n")).otherwise(F.col("n")).alias("other_n"),
    ).distinct()


def roots(forms: DataFrame) -> DataFrame:
    """word, root: where following (word, form) ends. Every step doubles the distance that is covered."""
    forms = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = forms.select(F.col("word").alias("root"), F.col("root").alias("further"))
        forms = forms.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")).checkpoint()
        if forms.filter("moved").isEmpty():
            return forms.select("word", "root")
        forms = forms.select("word", "root")


def spelling_variants(
    docs: DataFrame, text: str = "text", shortest: int = SHORTEST, least_often: int = LEAST_OFTEN, times_as_often: int = TIMES_AS_OFTEN
) -> DataFrame:
    """Per word: word, form, root, n, n_near and form_n.

    Words are runs of Latin letters, A-Z lower-cased, of at least `shortest`
    letters that occur `least_often` times or more in all texts. `n_near` is
    the number of words one edit away. `form` is the most frequent of them (the
    first in code-point order of several) if it occurs `times_as_often` times
    as often as the word, else null; `root` is where following forms ends, or
    the word itself. Null and empty texts have no words; repeated rows count
    each time.
    """
    if shortest < 2:
        raise ValueError("words need two letters at least, one for each chunk")
    shared_dir(docs.sparkSession)
    words = word_counts(docs, text, shortest).filter(F.col("n") >= least_often).checkpoint()
    pairs = near_pairs(words)
    both = pairs.union(pairs.select("other", "other_n", "word", "n"))
    near = both.groupBy("word", "n").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("word"))).alias("best")
    )
    often = -F.col("best.less") >= F.col("n") * times_as_often
    near = near.select(
        "word", "n_near", F.when(often, F.col("best.word")).alias("form"), F.when(often, -F.col("best.less")).alias("form_n")
    ).checkpoint()
    return words.join(near, "word", "left").join(roots(near.filter("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), "form_n"
    )
