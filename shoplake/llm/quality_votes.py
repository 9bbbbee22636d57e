"""Document quality by weak supervision.

Simple rules look at counts of a text; each votes that the text is good or
bad, or abstains.  No rule decides alone.  Expectation-maximisation over the
whole corpus estimates how often each rule is right and how many texts are
good, without any labels, and each text gets the probability of being good
that its votes then give.

The estimation sees only how often each combination of votes occurs, at most
3 ** rules rows, however large the corpus is.

Results for odd rows: a NULL text has no words, like an empty one, and fails
the base checks; repeated rows are each judged and counted; an empty table
gives an empty result.  Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.texts import BLANKS, WORD, window_hashes
from shoplake.operators.scratch import materialize

WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MIN_PROBABILITY = 0.5
ROUNDS = 50
TOLERANCE = 1e-3
START = (0.999, 0.3)

SYMBOLS = "#*$%&|<>"


def _vote(good: str, bad: str) -> Column:
    return F.expr(f"CASE WHEN {bad} THEN -1 WHEN {good} THEN 1 ELSE 0 END").cast("byte")


def rules() -> dict[str, Column]:
    """The votes: 1 for a good text, -1 for a bad one, 0 to abstain."""
    return {
        "length_vote": _vote("n_words >= 50", "false"),
        "word_length_vote": _vote("word_chars BETWEEN 3 * n_words AND 9 * n_words", "word_chars < 2 * n_words OR word_chars > 20 * n_words"),
        "symbol_vote": _vote("100 * n_symbols <= n_words", "5 * n_symbols > n_words"),
        "mark_vote": _vote("100 * n_marks <= 7 * word_chars", "100 * n_marks > 10 * word_chars"),
        "line_vote": _vote("n_dup_lines = 0", "4 * n_dup_lines > n_lines"),
        "repeat_vote": _vote("50 * n_repeat_words <= n_words", "10 * n_repeat_words > n_words"),
        "capitals_vote": _vote("5 * n_capitals <= 2 * n_words", "n_capitals > n_words"),
        "exclamation_vote": _vote("50 * n_exclamations <= n_words", "5 * n_exclamations > n_words"),
    }


def _only(characters: str) -> Column:
    """How many characters of the text are in a regular expression's character class."""
    others = f"[{characters[1:]}]+" if characters[0] == "^" else f"[^{characters}]+"
    return F.char_length(F.regexp_replace("text", others, "")).cast("long")


def text_counts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the counts that the rules look at.

    ``n_repeat_words`` counts the words that lie in a 5-word window which
    occurs twice or more in the text.  Windows are hashed and sorted within
    the row, and only where a text has any equal ones.
    """
    t = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    lines = F.filter(F.split("text", "\n", -1), lambda x: x.rlike(WORD))
    t = t.select(
        "doc_id",
        F.array_remove(F.split("text", BLANKS), "").alias("words"),
        _only(SYMBOLS).alias("n_symbols"),
        _only("!").alias("n_exclamations"),
        _only(r"\p{Lu}").alias("n_capitals"),
        _only(r"^\p{L}\p{N}\s").alias("n_marks"),
        lines.alias("lines"),
    )
    counts = ["doc_id", "n_words", "word_chars", "n_symbols", "n_exclamations", "n_capitals", "n_marks", "n_lines", "n_dup_lines"]
    t = t.select(
        "*",
        F.size("words").cast("long").alias("n_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        window_hashes("words", WINDOW).alias("windows"),
    ).select(*counts, "windows")
    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    t = t.select(*counts, F.when(F.size(F.array_distinct("windows")) < F.size("windows"), placed).alias("placed"))
    equal = F.filter(
        "placed",
        lambda w, k: (F.get("placed", k - 1)["h"].eqNullSafe(w["h"])) | (F.get("placed", k + 1)["h"].eqNullSafe(w["h"])),
    )
    t = t.select(*counts, F.sort_array(F.transform(equal, lambda w: w["i"])).alias("starts"))
    covered = F.aggregate(
        F.transform("starts", lambda s, k: F.least(F.lit(WINDOW), F.coalesce(F.get("starts", k + 1) - s, F.lit(WINDOW)))),
        F.lit(0),
        lambda total, n: total + n,
    )
    return t.select(*counts, F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def _probability(rates: dict[str, tuple[float, float]], good: float) -> Column:
    """The probability that a text with these votes is good."""
    odds = F.lit(good / (1 - good))
    for vote, (of_good, of_bad) in rates.items():
        odds = odds * F.when(F.col(vote) > 0, of_good / (1 - of_bad)).when(
            F.col(vote) < 0, (1 - of_good) / of_bad).otherwise(1.0)
    return odds / (1 + odds)


def estimate(votes: DataFrame, names: list[str]) -> tuple[dict[str, tuple[float, float]], float]:
    """Each rule's accuracy on good and on bad texts, and the share of good texts.

    Expectation-maximisation over ``votes``, each combination of votes with its
    ``count``.  The start says which side means good: rules
    accuse one good text in 1000 and catch three bad ones in ten, as each looks for
    one fault only.  The estimates stay between 0.001 and
    0.999, so that no single vote decides alone.
    """
    rates, good = dict.fromkeys(names, START), 0.8
    for _ in range(ROUNDS):
        told = votes.select("*", _probability(rates, good).alias("p"))
        sums = [F.sum(F.expr("count * p")), F.sum("count")]
        for v in names:
            sums += [F.sum(F.expr(x)) for x in (
                f"if({v} > 0, count * p, 0)", f"if({v} <> 0, count * p, 0)",
                f"if({v} < 0, count * (1 - p), 0)", f"if({v} <> 0, count * (1 - p), 0)")]
        found = [float(x or 0) for x in told.agg(*sums).first()]
        share = lambda k, start: min(max((found[k] + start) / (found[k + 1] + 1), 0.001), 0.999)
        new = {v: (share(2 + 4 * k, START[0]), share(4 + 4 * k, START[1])) for k, v in enumerate(names)}
        change = max(abs(x - y) for v in names for x, y in zip(new[v], rates[v], strict=True))
        rates, good = new, share(0, 0.8)
        if change < TOLERANCE:
            break
    return rates, good


def judged(docs: DataFrame) -> DataFrame:
    """The counts, votes, ``base_failed``, ``probability`` and ``kept`` of every document."""
    votes = rules()
    counted = materialize(text_counts(docs).withColumns(votes), "votes")
    combinations = materialize(counted.groupBy(*votes).count().coalesce(1), "vote-combinations")
    rates, good = estimate(combinations, list(votes))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return counted.withColumn("base_failed", failed).withColumn("probability", _probability(rates, good)).withColumn(
        "kept", ~F.col("base_failed") & (F.col("probability") >= MIN_PROBABILITY)
    )


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Judge every document of the corpus."""
    result = judged(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return result.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "probability"
    )
