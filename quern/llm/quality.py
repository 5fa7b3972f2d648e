"""Quality rules learned from labelled documents.

Documents are described by a few text statistics.  A decision list is learned by
sequential covering: conditions "statistic below / from threshold on" are added to a rule
while they make it purer, the rule is cut back on rows it was not grown on, and what it
covers is set aside before the next rule is grown.  The outcome is an ordered Spark
``CASE WHEN`` expression that a person can read and change.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quern.functions.binding import bind_columns
from quern.llm.storage import sampled, stored

BLANK = r"[\x20\x09-\x0D]"
#: What the rules may test; every value is a double computed from one text.
FEATURES = ("n_words", "word_length", "symbols", "marks", "capitals", "digits", "repeated_lines", "repeated_words")

#: Characters counted for the statistics.
CHARACTERS = {"symbols": r"[#*$%&|<>]", "marks": r"[!?|=_~^@]", "capitals": r"\p{Lu}", "digits": "[0-9]"}


def _ratio(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole).otherwise(0.0)


def with_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with a struct ``_stats`` of counts for each ``text`` (NULL: all 0) and of the
    shares in ``FEATURES`` that the rules test.

    ``n_repeat_words`` counts the words inside three-word windows that occur twice or more
    in the text; windows are compared by 64-bit hashes.  ``n_dup_lines`` counts lines
    holding a word that equal an earlier line."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.when(text.contains("\n"), F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
    out = bind_columns(docs, ["*"], **{
        "_q_words": F.transform(F.array_remove(F.split(text, BLANK + "+"), ""), lambda w: F.xxhash64(w)),
        "_q_lines": F.coalesce(lines, F.array().cast("array<string>")),
        "_q_chars": F.length(text) - F.regexp_count(text, F.lit(BLANK)),
        **{f"_q_{name}": F.regexp_count(text, F.lit(pattern)) for name, pattern in CHARACTERS.items()},
    })
    words, keys, placed = F.col("_q_words"), F.col("_q_keys"), F.col("_q_placed")
    starts = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    out = bind_columns(out, ["*"], **{"_q_keys": F.transform(starts, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))})
    in_order = F.sort_array(F.transform(keys, lambda k, i: F.struct(k.alias("k"), i.alias("i"))))
    out = bind_columns(out, ["*"], **{"_q_placed": F.when(F.size(F.array_distinct(keys)) < F.size(keys), in_order)})

    def repeated(x: Column, j: Column) -> Column:
        before = (j > 0) & (F.get(placed, F.greatest(j - 1, F.lit(0)))["k"] == x["k"])
        return before | F.coalesce(F.get(placed, j + 1)["k"] == x["k"], F.lit(False))

    def cover(seen: Column, start: Column) -> Column:
        return F.struct((seen["n"] + start + 3 - F.greatest(seen["end"], start)).alias("n"), (start + 3).alias("end"))

    shared = F.sort_array(F.transform(F.filter(placed, repeated), lambda x: x["i"]))
    covered = F.aggregate(shared, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), cover, lambda seen: seen["n"])
    counts = {
        "n_words": F.size(words), "word_chars": F.col("_q_chars"), "n_symbols": F.col("_q_symbols"),
        "n_dup_lines": F.size("_q_lines") - F.size(F.array_distinct("_q_lines")), "n_repeat_words": F.coalesce(covered, F.lit(0)),
    }
    out = bind_columns(out, ["*"], **{"_q_counts": F.struct(*[c.cast("bigint").alias(name) for name, c in counts.items()])})
    c = F.col("_q_counts")
    features = {
        "n_words": c["n_words"].cast("double"), "word_length": _ratio(c["word_chars"], c["n_words"]), "symbols": _ratio(c["n_symbols"], c["n_words"]),
        "marks": _ratio(F.col("_q_marks"), c["n_words"]), "capitals": _ratio(F.col("_q_capitals"), c["word_chars"]),
        "digits": _ratio(F.col("_q_digits"), c["word_chars"]), "repeated_lines": _ratio(c["n_dup_lines"], F.size("_q_lines")),
        "repeated_words": _ratio(c["n_repeat_words"], c["n_words"]),
    }
    out = bind_columns(out, ["*"], **{"_stats": F.struct(c.alias("counts"), F.struct(*[features[f].alias(f) for f in FEATURES]).alias("features"))})
    return out.select(*docs.columns, "_stats")


def base_failed(stats: str = "_stats") -> Column:
    """Too short (under 50 words), or mostly repeated three-word windows."""
    c = F.col(f"{stats}.counts")
    return (c["n_words"] < 50) | (100 * c["n_repeat_words"] > 50 * c["n_words"])


@dataclass(frozen=True)
class Condition:
    feature: str
    threshold: float
    above: bool

    def column(self, features: Column) -> Column:
        value = features[self.feature]
        return value >= self.threshold if self.above else value < self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.above else '<'} {self.threshold:g}"


Rule = tuple[Condition, ...]


def _holds(rule: Rule, features: Column) -> Column:
    return reduce(lambda a, b: a & b, [c.column(features) for c in rule], F.lit(True))


def _information(bad: float, good: float) -> float:
    return math.log2((bad + 1) / (bad + good + 2))


def _best_condition(rows: DataFrame, cuts: dict[str, list[float]]) -> tuple[Condition | None, int]:
    """The condition that gains most on ``rows`` (FOIL's measure), and the bad rows seen.

    Rows are counted per statistic and threshold interval in one aggregation; the driver
    gets those counts alone."""
    place = lambda f: F.size(F.filter(F.array(*map(F.lit, cuts[f])), lambda t: t <= F.col("features")[f]))
    spots = F.array(*[F.struct(F.lit(f).alias("f"), place(f).alias("bin")) for f in cuts])
    table = rows.select("bad", F.explode(spots).alias("s")).groupBy("s.f", "s.bin").agg(F.sum("bad").alias("bad"), F.count("*").alias("n")).collect()
    best, gain, bad_rows = None, 0.0, 0
    for f, thresholds in cuts.items():
        bins = {r["bin"]: (r["bad"], r["n"] - r["bad"]) for r in table if r["f"] == f}
        bad, good = (sum(x[i] for x in bins.values()) for i in (0, 1))
        bad_rows, below = bad, [0, 0]
        for i, threshold in enumerate(thresholds):
            below = [below[k] + bins.get(i, (0, 0))[k] for k in (0, 1)]
            for above, (p, n) in ((False, below), (True, (bad - below[0], good - below[1]))):
                score = p * (_information(p, n) - _information(bad, good))
                if score > gain + 1e-9:
                    best, gain = Condition(f, threshold, above), score
    return best, bad_rows


def learn_rules(
    labelled: DataFrame, most_rules: int = 6, most_conditions: int = 3, least_precision: float = 0.9, least_covered: int = 3, thresholds: int = 40
) -> list[Rule]:
    """Rules that pick out bad rows of ``labelled`` (``features``, a struct of ``FEATURES``;
    ``bad``, 0 or 1; ``held_out``, whether the row is kept for pruning).

    A rule stays only if, on rows it was not grown on, it covers ``least_covered`` bad rows
    or more and at least ``least_precision`` of what it covers is bad.  Without bad rows
    the list is empty."""
    points = [i / thresholds for i in range(1, thresholds)]
    found = labelled.groupBy("bad").agg(*[F.percentile_approx(f"features.{f}", points, 10_000).alias(f) for f in FEATURES]).collect()
    cuts = {f: sorted({x for r in found for x in r[f] or []}) for f in FEATURES}
    cuts, rules, left = {f: c for f, c in cuts.items() if c}, [], labelled
    while cuts and len(rules) < most_rules:
        rule: Rule = ()
        while len(rule) < most_conditions:
            more, bad = _best_condition(left.filter(~F.col("held_out") & _holds(rule, F.col("features"))), cuts)
            if more is None or not bad:
                break
            rule += (more,)
        if not rule:
            break
        cut = [_holds(rule[:k], F.col("features")).cast("int") for k in range(1, len(rule) + 1)]
        sums = left.filter("held_out").agg(*[F.coalesce(F.sum(x * v), F.lit(0)) for x in cut for v in (F.col("bad"), 1 - F.col("bad"))]).first()
        scored = [((p - n) / (p + n) if p + n else -1.0, p, -k, k) for k, (p, n) in enumerate(zip(sums[::2], sums[1::2]), 1)]
        worth, covered, _, size = max(scored)
        if covered < least_covered or worth < 2 * least_precision - 1:
            break
        rules.append(rule[:size])
        left = left.filter(~_holds(rule[:size], F.col("features")))
    return rules


def decision(rules: list[Rule], features: Column) -> Column:
    """The ordered list as one expression: the number of the first rule that holds, else 0."""
    out = F.lit(0)
    for k in range(len(rules), 0, -1):
        out = F.when(_holds(rules[k - 1], features), k).otherwise(out)
    return out


def train(docs: DataFrame, labels: DataFrame, most_labelled: int = 20_000) -> list[Rule]:
    """Learn rules from ``docs`` (``doc_id, text``) and ``labels`` (``doc_id, quality``: 0 is bad).

    Uses ``most_labelled`` labels at most, picked by a hash of the id; labels without an id
    or quality and documents that the base rules reject are left out."""
    usable = labels.filter("doc_id is not null and quality is not null").select("doc_id", (F.col("quality") == 0).cast("int").alias("bad"))
    picked = sampled(usable, most_labelled, "doc_id", "bad")
    texts = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")  # no more rows than most_labelled
    held_out = F.pmod(F.xxhash64(F.lit(1), F.col("doc_id")), F.lit(3)) == 0
    rows = with_statistics(texts).filter(~base_failed()).select(F.col("_stats.features").alias("features"), "bad", held_out.alias("held_out"))
    return learn_rules(stored(rows, "quality"))


def judged(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``_stats`` and ``_quality``, a struct of ``base_failed``, ``rule`` (the number of
    the learned rule that rejects the row, else 0) and ``kept``.

    A NULL text has no words and fails.  Without usable labels only the base rules count."""
    rules = train(docs, labels)
    rated = with_statistics(docs).withColumn("_q_failed", base_failed()).withColumn("_q_rule", decision(rules, F.col("_stats.features")))
    verdict = F.struct(
        F.col("_q_failed").alias("base_failed"), F.col("_q_rule").alias("rule"), (~F.col("_q_failed") & (F.col("_q_rule") == 0)).alias("kept")
    )
    return rated.select(*[F.col(c) for c in docs.columns], "_stats", verdict.alias("_quality"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the base rules and the learned rules keep."""
    return judged(docs, labels).filter("_quality.kept").select(*docs.columns)
