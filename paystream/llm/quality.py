"""Rule-based quality filter: a threshold table compiled into one projection.

Every signal is a built-in column expression, so the filter runs inside the
JVM next to the scan: no shuffle, no Python.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# the most frequent function words of English, German, French and Spanish
STOP_WORDS = (
    "the of and to in a is that for it was on with as be by this are from at "
    "der die und in den von das mit ist des im für auf ein eine zu "
    "de la le et les des en un une du que est pour qui dans sur par "
    "el los las y que del se por con una su para es al"
)
SYMBOL = "[#*$%&|<>]"
GAP = r"[\x20\x09-\x0D]+"
IN_WORD = r"[^\x20\x09-\x0D]"
WINDOW = 3


@dataclass(frozen=True)
class Rule:
    """Keep a document while `low <= 100 * part / whole <= high`; no whole means a plain count."""

    name: str
    part: str
    whole: str | None = None
    low: float | None = None
    high: float | None = None

    def fails(self) -> Column:
        """True where the document breaks the rule; an empty whole breaks none."""
        value = F.col(self.part) if self.whole is None else F.lit(100) * F.col(self.part)
        scale = F.lit(1) if self.whole is None else F.col(self.whole)
        broken = F.lit(False)
        if self.low is not None:
            broken = broken | (value < F.lit(self.low) * scale)
        if self.high is not None:
            broken = broken | (value > F.lit(self.high) * scale)
        return broken


SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_stop_words", "n_lines")
LENGTH_AND_REPEATS = (
    Rule("too_few_words", "n_words", low=50),
    Rule("repeated_words", "n_repeat_words", "n_words", high=50),
)
RATIOS = (
    Rule("word_length", "word_chars", "n_words", low=300, high=1000),
    Rule("symbols", "n_symbols", "n_words", high=10),
    Rule("stop_words", "n_stop_words", "n_words", low=6),
    Rule("repeated_lines", "n_dup_lines", "n_lines", high=50),
)


def quality_signals(docs: DataFrame, text: str = "text", stop_words: str = STOP_WORDS) -> DataFrame:
    """The input as struct `row`, and the counts that the rules compare.

    Words are runs of anything but ASCII white space. `n_repeat_words` counts
    the words that lie in a three-word window found at least twice in the
    text; `n_dup_lines` the lines with a word that equal an earlier line. A
    null or empty text has zero everywhere.
    """
    body = F.coalesce(F.col("row")[text], F.lit(""))
    counted = docs.select(F.struct("*").alias("row")).select(
        "row",
        F.array_remove(F.split(body, GAP), "").alias("words"),
        F.filter(F.split(body, "\n"), lambda line: line.rlike(IN_WORD)).alias("lines"),
        F.regexp_count(body, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
    )
    common = sorted({form for word in stop_words.split() for form in (word, word.capitalize())})
    windows = F.transform(
        F.slice("words", 1, F.greatest(F.size("words") - (WINDOW - 1), F.lit(0))),
        lambda word, i: F.xxhash64(word, *(F.get("words", i + k) for k in range(1, WINDOW))),
    )
    hashed = counted.select(
        "row", "n_symbols",
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("words").cast("long").alias("n_words"),
        F.size(F.filter("words", lambda word: word.isin(common))).cast("long").alias("n_stop_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        windows.alias("windows"),
    )
    # only texts with a repeated window pay for the sort that finds its places
    ordered = hashed.withColumn(
        "ordered",
        F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"),
            F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ),
    )
    repeated = F.filter(
        "ordered",
        lambda s, k: (s["h"] == F.get("ordered", k - 1)["h"]) | (s["h"] == F.get("ordered", k + 1)["h"]),
    )
    placed = ordered.withColumn("places", F.sort_array(F.transform(repeated, lambda s: s["i"])))
    # windows overlap: each one adds the words since the window before it, at most its own
    added = F.transform(
        "places", lambda p, k: F.least(F.lit(WINDOW), p - F.coalesce(F.get("places", k - 1), F.lit(-WINDOW)))
    )
    covered = F.aggregate(added, F.lit(0).cast("long"), lambda total, n: total + n)
    placed = placed.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long")))
    # a filter moves below projections and repeats their expressions there, but not below a generator
    return placed.select("row", F.inline(F.array(F.struct(*SIGNALS))))


def broken_rules(rules: tuple[Rule, ...]) -> Column:
    """Names of the rules that a document breaks, in table order."""
    return F.array_compact(F.array(*(F.when(rule.fails(), F.lit(rule.name)) for rule in rules)))


def fails_any(rules: tuple[Rule, ...]) -> Column:
    return reduce(lambda a, b: a | b, (rule.fails() for rule in rules))


def quality_verdicts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: the signals, `base_failed` (length or repetition), `kept`, and the rules it broke.

    Repeated rows give repeated results; a null or empty text breaks the
    length rule and isn't kept.
    """
    return quality_signals(docs, text).select(
        F.col("row")[key].alias(key),
        *SIGNALS,
        fails_any(LENGTH_AND_REPEATS).alias("base_failed"),
        (~fails_any(LENGTH_AND_REPEATS + RATIOS)).alias("kept"),
        broken_rules(LENGTH_AND_REPEATS + RATIOS).alias("broken_rules"),
    )


def keep_good_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that break no rule, with their own columns unchanged."""
    return quality_signals(docs, text).filter(~fails_any(LENGTH_AND_REPEATS + RATIOS)).select("row.*")
