"""Document quality from weak rules that vote or abstain.

Counts of a text feed a handful of rules. Each rule votes for good text, for
bad text, or abstains. How far each rule can be trusted is not set by hand:
expectation-maximisation estimates, from how the rules agree over all
documents, how often each one votes for good and bad when the text is good
and when it is bad. A document's quality is then the posterior probability
of good text given its votes.

The votes of all documents are grouped into vote patterns (at most three to
the power of the number of rules), so the estimation works on a table whose
size does not depend on the corpus.

Defined results: a null or blank text has no words and all counts 0, and it
fails the base check. Repeated rows are judged alike, each on its own. An
empty table gives an empty result. Columns that the input has beside its text
are kept unless they have the name of a result column, which replaces them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowdeck.llm.text import bind, window_hashes, words
from flowdeck.sinks.tables import stage
from flowdeck.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
WINDOW = 8

#: name: (condition for a vote for good, condition for a vote for bad); neither: abstain
RULES = {
    "prose": ("n_words >= 20 AND word_chars BETWEEN 3 * n_words AND 12 * n_words AND 50 * n_symbols <= n_words"
              " AND 10 * n_repeat_words <= 3 * n_words AND 5 * n_capitals <= word_chars", "n_words < 5"),
    "symbols": (None, "10 * n_symbols > n_words"),
    "repeats": (None, "10 * n_repeat_words > 3 * n_words"),
    "repeated_lines": (None, "2 * n_dup_lines > n_lines"),
    "shouting": (None, "3 * n_capitals > word_chars"),
    "exclamations": (None, "5 * n_exclamations > n_words"),
    "word_length": (None, "word_chars < 2 * n_words OR word_chars > 15 * n_words"),
}
VOTES = (1, 0, -1)


def count_features(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts that the rules use, and ``base_failed``.

    A word counts as repeated when it lies in a window of eight words that
    occurs at least twice in the text; the first occurrence counts too.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    counted = docs.drop("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
                        "n_capitals", "n_exclamations", "base_failed", "_words", "_lines", "_marks")
    counted = counted.withColumns({
        "_words": words("text"),
        "_lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
    })
    return counted.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "_marks": F.regexp_replace(text, rf"[^{SYMBOLS}!\p{{Lu}}]+", ""),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": _repeated_words(F.col("_words")).cast("long"),
    }).withColumns({
        "n_symbols": F.length(F.regexp_replace("_marks", f"[^{SYMBOLS}]+", "")).cast("long"),
        "n_capitals": F.length(F.regexp_replace("_marks", r"\P{Lu}+", "")).cast("long"),
        "n_exclamations": F.length(F.regexp_replace("_marks", "[^!]+", "")).cast("long"),
        "base_failed": F.expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words"),
    }).drop("_words", "_lines", "_marks")


def _repeated_words(found: Column) -> Column:
    hashes = bind(F.transform(found, lambda word: F.xxhash64(word)), lambda each: window_hashes(each, WINDOW))
    # Most texts repeat no window: only the others pay for finding where.
    return bind(hashes, lambda windows: F.when(
        F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(_covered(windows)))


def _covered(windows: Column) -> Column:
    """Number of words in windows whose hash occurs more than once."""
    placed = F.sort_array(F.transform(windows, lambda value, at: F.struct(value.alias("h"), at.alias("at"))))
    repeated = bind(placed, lambda rows: F.filter(rows, lambda row, k: (
        F.coalesce(F.get(rows, k - 1)["h"] == row["h"], F.lit(False))
        | F.coalesce(F.get(rows, k + 1)["h"] == row["h"], F.lit(False)))))
    starts = F.sort_array(F.transform(repeated, lambda row: row["at"]))
    # Each window adds the words past the end of the one before it.
    return F.aggregate(
        starts, F.struct(F.lit(0).alias("end"), F.lit(0).alias("total")),
        lambda done, start: F.struct((start + WINDOW).alias("end"),
                                     (done["total"] + F.least(F.lit(WINDOW), start + WINDOW - done["end"]))
                                     .alias("total")),
        lambda done: done["total"])


def vote(rule: str) -> Column:
    """1 for good, 0 for bad, -1 to abstain."""
    good, bad = RULES[rule]
    said = F.when(F.expr(bad), 0)
    return (said.when(F.expr(good), 1) if good else said).otherwise(-1)


def _posterior(model: dict) -> Column:
    """Probability of good text given the ``vote_*`` columns."""
    log_odds = F.lit(math.log(model["prior"] / (1 - model["prior"])))
    for rule, chances in model["rules"].items():
        for value, (if_good, if_bad) in chances.items():
            log_odds = log_odds + F.when(F.col(f"vote_{rule}") == value, math.log(if_good / if_bad)).otherwise(0.0)
    return 1 / (1 + F.exp(-log_odds))


def estimate_accuracies(votes: DataFrame, rounds: int = 30) -> dict:
    """Prior of good text, and for each rule and vote its chance on good and on bad text.

    Starts from rules that are mostly right, and counts one made-up document
    for each vote so that no chance is ever 0. An abstention counts as a
    third kind of vote: a rule that only knows bad text tells something by
    keeping silent. Stops once no chance moves by more than 0.0001.
    """
    names = [f"vote_{rule}" for rule in RULES]
    patterns = stage(votes.groupBy(*names).agg(F.count(F.lit(1)).alias("n")), "vote_patterns").coalesce(1)
    model = {"prior": 0.8, "rules": {rule: {1: (0.6, 0.1), 0: (0.05, 0.4), -1: (0.35, 0.5)} for rule in RULES}}
    for _ in range(rounds):
        weighed = patterns.withColumn("good", F.col("n") * _posterior(model))
        sums = weighed.agg(F.sum("good").alias("good"), F.sum("n").alias("n"), *[
            F.sum(F.when(F.col(f"vote_{rule}") == value, F.col(name)).otherwise(0)).alias(f"{name} {value} {rule}")
            for rule in RULES for value in VOTES for name in ("good", "n")]).first().asDict()
        if not sums["n"]:
            return model
        good, total = sums["good"], sums["n"]
        fresh = {"prior": (good + 1) / (total + 2), "rules": {
            rule: {value: ((sums[f"good {value} {rule}"] + 1) / (good + 3),
                           (sums[f"n {value} {rule}"] - sums[f"good {value} {rule}"] + 1) / (total - good + 3))
                   for value in VOTES} for rule in RULES}}
        moved = max(abs(a - b) for rule in RULES for value in VOTES
                    for a, b in zip(fresh["rules"][rule][value], model["rules"][rule][value], strict=True))
        model = fresh
        if moved < 1e-4:
            break
    return model


def _judge(counted: DataFrame, least: float) -> DataFrame:
    votes = counted.withColumns({f"vote_{rule}": vote(rule) for rule in RULES})
    return (votes.withColumn("quality", _posterior(estimate_accuracies(votes)))
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= least))
            .drop(*[f"vote_{rule}" for rule in RULES]))


def judge_quality(docs: DataFrame, least: float = 0.5, keep_text: bool = True) -> DataFrame:
    """``docs`` with its counts, ``base_failed``, ``quality`` (0 to 1) and ``kept``.

    A document is kept if it passes the base check and its quality is at
    least ``least``. The counted rows are written once to the work folder,
    without their text unless ``keep_text``.
    """
    counted = count_features(docs)
    return _judge(stage(counted if keep_text else counted.drop("text"), "quality_counts"), least)


def quality_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """The counts and verdict of every document of ``documents``."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return judge_quality(docs, keep_text=False).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "quality")
