"""Document quality by weak supervision.

Each rule looks at one statistic of a text and votes that the document is
good, votes that it is bad, or abstains.  No rule has to be right: expectation
maximisation estimates from the agreement between the rules alone how often
each one votes and how often it is right, and every document gets the
posterior probability of being good.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.staging import staged

BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5

# rule: a count, what it is a share of, the share up to which the rule votes good and that above which it votes bad.
# Every kind of junk is watched by two rules at least, because a vote that no other rule supports counts for little.
CEILINGS = {
    "symbols_per_word": ("n_symbols", "n_words", 0.05, 0.25),
    "marks_per_word": ("n_marks", "n_words", 0.40, 0.60),
    "marks_per_character": ("n_marks", "word_chars", 0.07, 0.10),
    "shouts_per_word": ("n_shouts", "n_words", 0.02, 0.20),
    "upper_case": ("n_upper", "word_chars", 0.10, 0.30),
    "repeated_words": ("n_repeat_words", "n_words", 0.05, 0.20),
    "duplicate_lines": ("n_dup_lines", "n_lines", 0.05, 0.20),
    "digits": ("n_digits", "word_chars", 0.10, 0.25),
}
MIN_WORDS, LONG_TEXT = 10, 50


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and use it several times."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeat_words(words: Column) -> Column:
    """Words inside 5-word windows that occur at least twice in the text."""
    def windows(h: Column) -> Column:
        each = F.transform(h, lambda x, i: F.xxhash64(x, *[F.get(h, i + k) for k in range(1, WINDOW)]))
        return F.slice(each, 1, F.greatest(F.size(h) - (WINDOW - 1), F.lit(0)))

    hashes = _let(F.transform(words, lambda w: F.xxhash64(w)), windows)

    def covered(places: Column) -> Column:
        reach = F.transform(places, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(places, i + 1) - p, F.lit(WINDOW))))
        return F.aggregate(reach, F.lit(0), lambda total, x: total + x)

    def repeated(pairs: Column) -> Column:
        def place(pair: Column, i: Column) -> Column:
            before = F.when(i > 0, F.get(pairs, i - 1)["h"])
            same = F.coalesce(before == pair["h"], F.lit(False)) | F.coalesce(F.get(pairs, i + 1)["h"] == pair["h"], F.lit(False))
            return F.when(same, pair["at"])
        return _let(F.sort_array(F.array_compact(F.transform(pairs, place))), covered)

    def count(found: Column) -> Column:
        pairs = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0)).otherwise(_let(pairs, repeated))

    return F.when(F.size(words) <= WINDOW, F.lit(0)).otherwise(_let(hashes, count))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Word, symbol, line and repetition counts of each whole text; a null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(F.translate(text, BLANKS, " " * len(BLANKS)), " "), "")
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    of_words = _let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), _repeat_words(w).cast("long").alias("n_repeat_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars")))
    of_lines = _let(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    marks = F.regexp_replace(text, r"[\p{L}\p{N}\s]+", "")
    of_marks = _let(marks, lambda m: F.struct(
        F.length(m).cast("long").alias("n_marks"),
        (F.length(m) - F.length(F.translate(m, SYMBOLS, ""))).cast("long").alias("n_symbols")))
    return docs.select("doc_id", of_words.alias("w"), of_lines.alias("l"), of_marks.alias("m"),
                       (F.length(text) - F.length(F.replace(text, F.lit("!!"), F.lit("")))).cast("long").alias("n_shouts"),
                       F.length(F.regexp_replace(text, r"[^0-9]+", "")).cast("long").alias("n_digits"),
                       F.length(F.regexp_replace(text, r"\P{Lu}+", "")).cast("long").alias("n_upper")
                       ).select("doc_id", "w.*", "l.*", "m.*", "n_shouts", "n_digits", "n_upper")


def votes() -> dict[str, Column]:
    """1 for good, -1 for bad, 0 for no opinion, over the columns of ``text_statistics``."""
    found = {}
    for name, (part, whole, good, bad) in CEILINGS.items():
        share = F.col(part) / F.greatest(F.col(whole), F.lit(1))
        found[name] = F.when(share > bad, -1).when(share <= good, 1).otherwise(0)
    found["length"] = F.when(F.col("n_words") < MIN_WORDS, -1).when(F.col("n_words") >= LONG_TEXT, 1).otherwise(0)
    return found


def fit_votes(patterns: DataFrame, rules: list[str], rounds: int = 25) -> tuple[float, dict[str, dict[int, tuple[float, float]]]]:
    """Estimate the share of good documents and each rule's vote probabilities.

    ``patterns`` has one row per combination of votes and its number of
    documents ``n``: at most 3 to the power of the number of rules, whatever
    the size of the corpus.  Returns the prior and, per rule and vote, the
    probability of that vote among good and among bad documents.
    """
    prior = 0.9
    table = {r: {1: (0.90, 0.60), 0: (0.09, 0.15), -1: (0.01, 0.25)} for r in rules}
    for _ in range(rounds):
        good = posterior(prior, table)
        sums = [F.sum(F.col("n") * good).alias("good"), F.sum("n").alias("n")]
        for r in rules:
            for vote in (1, 0, -1):
                hit = F.when(F.col(r) == vote, F.col("n")).otherwise(0)
                sums += [F.sum(hit * good).alias(f"{r}:{vote}:good"), F.sum(hit).alias(f"{r}:{vote}")]
        row = patterns.agg(*sums).first()
        if not row["n"]:
            break
        g, b = row["good"], row["n"] - row["good"]
        fresh = {r: {v: ((row[f"{r}:{v}:good"] + 1) / (g + 3), (row[f"{r}:{v}"] - row[f"{r}:{v}:good"] + 1) / (b + 3))
                     for v in (1, 0, -1)} for r in rules}
        moved = max(abs(x - y) for r in rules for v in fresh[r] for x, y in zip(fresh[r][v], table[r][v]))
        prior, table = min(max((g + 1) / (row["n"] + 2), 1e-6), 1 - 1e-6), fresh
        if moved < 1e-3:
            break
    return prior, table


def posterior(prior: float, table: dict[str, dict[int, tuple[float, float]]]) -> Column:
    """Probability that a document with these votes is good."""
    odds = [F.when(F.col(r) == 1, _log_ratio(by[1])).when(F.col(r) == -1, _log_ratio(by[-1])).otherwise(_log_ratio(by[0]))
            for r, by in table.items()]
    return 1 / (1 + F.exp(-reduce(lambda a, b: a + b, odds, F.lit(math.log(prior / (1 - prior))))))


def _log_ratio(pair: tuple[float, float]) -> float:
    return math.log(pair[0] / pair[1])


def judge_documents(docs: DataFrame) -> DataFrame:
    """Statistics, votes, posterior and verdict of every document.

    A document is kept if it passes the base limits (at least 10 words, at
    most a fifth of them in repeated 5-word windows) and is good with a
    probability of at least one half.  Null and empty texts have no words and
    fail.  Rows with equal ids are judged each by its own text; columns other
    than ``doc_id`` and ``text`` are not read.  An empty table gives none.
    """
    rules = votes()
    judged = staged(text_statistics(docs).withColumns(rules), "quality")
    patterns = staged(judged.groupBy(*rules).agg(F.count("*").alias("n")).coalesce(1), "vote-patterns")
    prior, table = fit_votes(patterns, list(rules))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (judged.withColumn("good_probability", posterior(prior, table)).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("good_probability") >= 0.5)))
