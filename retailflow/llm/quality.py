"""Quality rules: a table of thresholds compiled into one projection.

Every rule bounds one ratio of a document. The ratios and the verdict are
built-in column expressions, so a scan, one projection and nothing else judge a
corpus: no shuffle and no Python on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.llm.columns import NOT_SPACE, let, words

#: Words in a repeated passage are counted over windows of this many words.
WINDOW = 5

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in is that it for was on are as with be this by at from or an have not "
    "le la les de des du un une et en que qui dans pour par sur au est pas avec plus ce "
    "der die das und den dem von mit ist im ein eine zu auf nicht auch sich für "
    "el los las y se del al por con su para es lo como más"
).split()


@dataclass(frozen=True)
class Rule:
    """``low <= ratio <= high`` for documents of at least ``from_words`` words."""

    ratio: str
    low: float = float("-inf")
    high: float = float("inf")
    from_words: int = 1


RULES = (
    Rule("mean_word_length", low=1.5, high=25.0),
    Rule("symbols_per_character", high=0.08),
    Rule("stop_word_share", low=0.03, from_words=40),
    Rule("duplicate_line_share", high=0.5),
)


def _repeat_words(tokens: Column) -> Column:
    """Words inside windows of five words that occur twice or more.

    Windows are compared by 64-bit hashes. Sorting brings equal windows together,
    so the work is n log n even for one endlessly repeated word. A text without
    repeats stops at the distinct count; of the others, a 64-bit mask of the
    repeated hashes sets most other windows aside before (hash, position) is sorted.
    """
    bit = lambda h: F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(h, F.lit(64)).cast("int"))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda at, i: F.least(
            F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - at, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeated_starts(order: Column) -> Column:
        def twice(entry: Column, i: Column) -> Column:
            same = [F.get(order, i + d)["h"] == entry["h"] for d in (-1, 1)]
            return F.coalesce(same[0], F.lit(False)) | F.coalesce(same[1], F.lit(False))

        return F.sort_array(F.transform(F.filter(order, twice), lambda entry: entry["at"]))

    def mask(ordered: Column) -> Column:
        repeated = F.filter(ordered, lambda h, i: h == F.get(ordered, i - 1))
        return F.aggregate(repeated, F.lit(0).cast("long"), lambda bits, h: bits.bitwiseOR(bit(h)))

    def count(windows: Column) -> Column:
        def order(bits: Column) -> Column:
            entries = F.transform(windows, lambda h, i: F.when(
                bits.bitwiseAND(bit(h)) != 0, F.struct(h.alias("h"), i.alias("at"))))
            return F.sort_array(F.filter(entries, lambda entry: entry.isNotNull()))

        return (F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0))
                .otherwise(let(let(let(let(F.sort_array(windows), mask), order), repeated_starts), covered)))

    def windows(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(hashes) - WINDOW),
                           lambda i: F.xxhash64(*(F.get(hashes, i + d) for d in range(WINDOW))))

    return (F.when(F.size(tokens) < WINDOW, F.lit(0))
            .otherwise(let(let(F.transform(tokens, lambda w: F.xxhash64(w)), windows), count)))


def _duplicate_lines(lines: Column) -> Column:
    return F.size(lines) - F.size(F.array_distinct(lines))


def measure(documents: DataFrame, text: str = "text") -> DataFrame:
    """One row per document: ``document`` (all its columns) and ``counts``."""
    body = F.coalesce(F.col(text), F.lit(""))
    split = documents.select(F.struct("*").alias("document"), body.alias("body"), words(body).alias("words"),
                             F.filter(F.split(body, "\n"), lambda line: line.rlike(NOT_SPACE)).alias("lines"))
    stop = F.filter("words", lambda w: w.isin(STOP_WORDS))
    return split.select("document", F.struct(
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("body", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        _duplicate_lines(F.col("lines")).cast("long").alias("n_dup_lines"),
        _repeat_words(F.col("words")).cast("long").alias("n_repeat_words"),
        F.size(stop).cast("long").alias("n_stop_words"),
    ).alias("counts"))


def judge(documents: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """``measure`` plus ``base_failed`` and ``kept``.

    ``base_failed``: under ten words, or over a fifth of the words in repeated
    windows. ``kept``: false if that holds or any rule is broken. A NULL, empty or
    blank text has no words and fails. Repeated rows are each judged; extra
    columns stay inside ``document``, whatever their names.
    """
    count = lambda name: F.col("counts")[name]
    per = lambda part, whole: F.when(count(whole) > 0, count(part) / count(whole)).otherwise(0.0)
    ratios = {
        "mean_word_length": per("word_chars", "n_words"),
        "symbols_per_character": per("n_symbols", "word_chars"),
        "stop_word_share": per("n_stop_words", "n_words"),
        "duplicate_line_share": per("n_dup_lines", "n_lines"),
    }
    broken = [(count("n_words") >= rule.from_words) & ~ratios[rule.ratio].between(rule.low, rule.high)
              for rule in rules]
    base = (count("n_words") < 10) | (100 * count("n_repeat_words") > 20 * count("n_words"))
    return (measure(documents, text).withColumn("base_failed", base)
            .withColumn("kept", ~reduce(lambda a, b: a | b, broken, F.col("base_failed"))))


def keep_good(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents that pass, with their own columns."""
    return judge(documents, rules).where("kept").select("document.*")
