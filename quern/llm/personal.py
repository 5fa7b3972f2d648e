"""Personal data and secrets in texts, found by labelers that vote and a classifier trained on their votes.

Broad patterns propose candidate spans.  Four simple labelers judge each one: a format
rule, a gazetteer (known top-level domains, calling codes, card issuers, routable
addresses), the words before it, and whether it is cut out of a longer token.  None is
reliable alone and no span is labelled, so expectation-maximisation estimates from their
agreement how far each can be trusted and how likely each candidate is real.  A logistic
classifier trained on those estimates then decides, as one Spark expression.

Addresses and numbers that pass the format rule of their kind are always reported; the classifier
adds others that look real, such as phone numbers written without a country code, and decides
alone on secrets: keys, tokens and passwords, which have no format of their own.  Passwords
that look like words may be missed.
"""

from __future__ import annotations

import math
from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quern.functions.binding import bind_columns
from quern.llm.storage import stored

KINDS = ("email", "ip", "card", "phone")
ALL_KINDS = (*KINDS, "secret")
LABELERS = ("format", "gazetteer", "context", "whole")
FEATURES = (*LABELERS, "separated", "short")

#: Where candidates of each kind start and end.  Possessive repeats and the checks on what
#: comes before keep the time linear on long runs of letters or digits.
CANDIDATES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "national": r"(?<![0-9+(.-])(?<![0-9+]\x20)\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9.-])",
    # what is assigned to a telling name, or any long run of letters and digits
    "secret": r"(?<=(?:key|token|secret|passw(?:or)?d|pwd)[\"']?\x20?[:=]\x20?[\"']?)[^\s\"'=:,;]{6,}+"
    r"|(?<![A-Za-z0-9+/_.-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])[A-Za-z0-9+/_-]{20,}+",
}
#: A character that every candidate holds; texts without it are not searched.
NEEDS = {"email": "@", "phone": "+"}
#: Likewise, a pattern that must occur.
NEEDS_MATCH = {"national": "[0-9]{2}", "secret": r"[0-9]|[:=]"}

TOP_LEVEL_DOMAINS = r"\.(com|org|net|edu|gov|int|mil|info|biz|io|ai|app|dev|eu|uk|de|fr|es|it|nl|ch|at|be|pl|se|no|fi|dk|pt|ie|us|ca|mx|br|ar|au|nz|jp|cn|kr|in|ru|za)$"
CALLING_CODES = r"^\+(1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])"
CARD_ISSUERS = r"^(4|5[1-5]|2[2-7]|3[47]|6011|65|35)"
TOKEN_FORMS = r"^(AKIA|ASIA|AIza|gh[opsu]_|sk-|xox[abp]-|eyJ)|^([0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{64})$"
ROUTABLE = r"^(?!0+\.|127\.|22[4-9]\.|2[345][0-9]\.)"
CONTEXT = {
    "email": r"(?i)(mail|contact|write|correo|adresse)\W{0,3}\w{0,4}\W{0,3}$",
    "ip": r"(?i)\b(ip|host|server|address|login|from)\W{0,3}\w{0,4}\W{0,3}$",
    "card": r"(?i)(card|visa|mastercard|credit|tarjeta|carte|karte)\W{0,3}\w{0,6}\W{0,3}$",
    "phone": r"(?i)(phone|tel|call|mobile|cell|fax|telefon|móvil)\W{0,3}\w{0,4}\W{0,3}$",
    "secret": r"(?i)(key|token|secret|passw(or)?d|pwd|bearer)[\"']?\s{0,2}[:=]?\s{0,2}[\"']?$",
}
OCTET = r"0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits ends in its Luhn check digit."""
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda c, i: c.cast("int") * (1 + i % 2))
    return F.aggregate(doubled, F.lit(0), lambda n, x: n + x - F.when(x > 9, 9).otherwise(0)) % 10 == 0


def well_formed(form: Column, value: Column) -> Column:
    """The format rule of each form of candidate."""
    length = F.length(_digits(value))
    return (
        F.when(form == "email", True)
        .when(form == "ip", value.rlike(rf"^{OCTET}(\.{OCTET}){{3}}$"))
        .when((form == "card") & length.between(14, 19), passes_luhn(_digits(value)))
        .when(form == "phone", length.between(10, 15))
        .when(form == "secret", F.regexp_count(value, F.lit("[A-Za-z][0-9]")) >= 3)
        .otherwise(False)
    )


def _yes(condition: Column, otherwise: int | Column) -> Column:
    return F.when(condition, 1).otherwise(otherwise)


def _conceivable(form: Column, value: Column) -> Column:
    """Whether a candidate could be real even if it fails its format rule."""
    length = F.length(_digits(value))
    return (
        F.when(form == "ip", well_formed(form, value)).when(form == "card", length.between(12, 19)).when(form == "phone", length.between(7, 15)).otherwise(True)
    )


def _votes(form: Column, value: Column, before: Column, after: Column) -> dict[str, Column]:
    """Each labeler's vote (1: real, -1: not, 0: no opinion) and two further features."""
    kind = F.when(form == "national", "phone").otherwise(form)
    listed = (
        F.when(kind == "email", _yes(F.lower(value).rlike(TOP_LEVEL_DOMAINS), 0))
        .when(kind == "ip", _yes(value.rlike(ROUTABLE), -1))
        .when(kind == "card", _yes(_digits(value).rlike(CARD_ISSUERS), -1))
        .when(kind == "secret", _yes(value.rlike(TOKEN_FORMS), 0))
        .otherwise(F.when(form == "national", 0).otherwise(_yes(value.rlike(CALLING_CODES), -1)))
    )
    told = reduce(lambda a, k: a.when(kind == k, _yes(before.rlike(CONTEXT[k]), -1 if k == "secret" else 0)), ALL_KINDS, F.when(F.lit(False), 0))
    return {
        "format": _yes(well_formed(form, value), F.when(form == "secret", 0).otherwise(-1)),  # a password may look like a word
        "gazetteer": listed,
        "context": told,
        "whole": _yes(~before.rlike(r"[\p{L}0-9_]$") & ~after.rlike(r"^[\p{L}0-9_]"), -1),
        "separated": _yes(value.rlike(r"[0-9][\x20()-]+[0-9]"), 0),
        "short": _yes(F.length(value) < 12, 0),
    }


def _described(form: str, values: Column, between: Column) -> Column:
    """Each of ``values`` with what lies around it, given the pieces of text ``between`` them."""

    def one(value: Column, i: Column) -> Column:
        gap = F.get(between, i)
        return F.struct(
            F.lit(form).alias("form"), i.alias("i"), value.alias("value"), F.length(gap).alias("gap"),
            F.right(gap, F.lit(30)).alias("before"), F.left(F.get(between, i + 1), F.lit(1)).alias("after"),
        )

    return F.transform(values, one)


def candidates(docs: DataFrame) -> DataFrame:
    """``row, doc_id, found``: every row of ``docs`` with the candidates in its text, each with
    its form, value, surroundings and the length of the text since the last one of its form."""
    text = F.coalesce(F.col("text"), F.lit(""))
    found = {}
    for form, pattern in CANDIDATES.items():
        possible = text.contains(NEEDS[form]) if form in NEEDS else text.rlike(NEEDS_MATCH.get(form, "[0-9]"))
        found[f"_q_{form}"] = F.when(possible, F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    out = bind_columns(docs.select("doc_id", "text"), ["*"], **found)
    lists = []
    for form, pattern in CANDIDATES.items():
        values, between = F.col(f"_q_{form}"), F.col(f"_q_gaps_{form}")
        out = bind_columns(out, ["*"], **{f"_q_gaps_{form}": F.when(F.size(values) > 0, F.split(text, pattern, -1))})
        lists.append(F.coalesce(_described(form, values, between), F.array()))
    return out.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.concat(*lists).alias("found"))


def estimate(patterns: dict[tuple[int, ...], float], rounds: int = 60) -> dict[tuple[int, ...], float]:
    """How likely candidates with each combination of votes are real, from how often each
    combination occurs, by expectation-maximisation.

    Assumes that labelers err independently.  Every labeler starts out right four times in
    five, and keeps a few made-up votes of that kind so that small samples stay sane."""
    belief = {v: sum(v) > 0 and 0.9 or 0.3 for v in patterns}
    for _ in range(rounds):
        total = sum(patterns.values())
        real = sum(n * belief[v] for v, n in patterns.items())
        prior = (real + 1) / (total + 2)
        trust = []
        for k in range(len(LABELERS)):
            seen = {(y, x): (4.0 if (x > 0) == y and x else 1.0) for y in (True, False) for x in (-1, 0, 1)}
            for v, n in patterns.items():
                seen[True, v[k]] += n * belief[v]
                seen[False, v[k]] += n * (1 - belief[v])
            sums = {y: sum(seen[y, x] for x in (-1, 0, 1)) for y in (True, False)}
            trust.append({(y, x): n / sums[y] for (y, x), n in seen.items()})
        for v in patterns:
            yes = math.log(prior) + sum(math.log(t[True, x]) for t, x in zip(trust, v))
            no = math.log(1 - prior) + sum(math.log(t[False, x]) for t, x in zip(trust, v))
            belief[v] = 1 / (1 + math.exp(max(-50.0, min(50.0, no - yes))))
    return belief


def fit(rows: list[tuple[tuple[int, ...], float, float]], steps: int = 300, rate: float = 0.5, shrink: float = 1e-3) -> list[float]:
    """Weights (the last is the constant) of a logistic classifier for rows of features, the
    share that is real, and their number."""
    weights, total = [0.0] * (len(FEATURES) + 1), sum(n for _, _, n in rows) or 1.0
    for _ in range(steps):
        slope = [shrink * w for w in weights]
        for x, real, n in rows:
            z = sum(w * v for w, v in zip(weights, (*x, 1)))
            error = (1 / (1 + math.exp(-max(-50.0, min(50.0, z)))) - real) * n / total
            slope = [s + error * v for s, v in zip(slope, (*x, 1))]
        weights = [w - rate * s for w, s in zip(weights, slope)]
    return weights


def classifiers(spans: DataFrame) -> dict[str, list[float]]:
    """A classifier for each kind, from the counts of vote and feature combinations alone."""
    counts = spans.groupBy("kind", *FEATURES).count().collect()  # at most a few thousand combinations
    by_kind: dict[str, dict[tuple[int, ...], int]] = defaultdict(dict)
    for r in counts:
        by_kind[r["kind"]][tuple(r[f] for f in FEATURES)] = r["count"]
    out = {}
    for kind, rows in by_kind.items():
        patterns: dict[tuple[int, ...], float] = defaultdict(float)
        for x, n in rows.items():
            patterns[x[: len(LABELERS)]] += n
        belief = estimate(patterns)
        out[kind] = fit([(x, belief[x[: len(LABELERS)]], n) for x, n in sorted(rows.items())])
    return out


def personal_spans(docs: DataFrame, least: float = 0.9) -> DataFrame:
    """``doc_id, spans`` for every row of ``docs`` (``doc_id, text``; NULL text: empty).

    ``spans`` holds ``start, kind, end, value, base`` in order of start and kind; offsets
    count code points, the end is exclusive.  ``base`` spans are of ``KINDS`` and pass their format rule;
    others, secrets among them, have a probability of ``least`` or more by the trained classifier.  Candidates of one form never overlap: they are
    found from left to right, and one that fails is not tried again at another place.
    """
    rows = stored(candidates(docs), "personal")
    found = rows.select("row", F.inline("found"))
    line = Window.partitionBy("row", "form").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.length("value")).over(line)
    form, value = F.col("form"), F.col("value")
    spans = found.withColumn("end", end).withColumn("start", F.col("end") - F.length(value))
    spans = spans.filter(_conceivable(form, value)).withColumn("kind", F.when(form == "national", "phone").otherwise(form))
    spans = stored(bind_columns(spans, ["row", "kind", "start", "end", "value"], **_votes(form, value, F.col("before"), F.col("after"))), "personal")
    score = F.when(F.lit(False), F.lit(0.0))
    for kind, weights in classifiers(spans).items():
        terms = [F.lit(w) * F.col(f) for w, f in zip(weights, FEATURES)]
        score = score.when(F.col("kind") == kind, reduce(lambda a, b: a + b, terms, F.lit(weights[-1])))
    base = (F.col("format") == 1) & F.col("kind").isin(*KINDS)
    span = F.struct("start", F.array_position(F.array(*map(F.lit, ALL_KINDS)), F.col("kind")).alias("turn"), "end", "kind", "value", base.alias("base"))
    kept = spans.filter(base | (score >= math.log(least / (1 - least)))).groupBy("row").agg(F.sort_array(F.collect_list(span)).alias("spans"))
    joined = rows.select("row", "doc_id").join(kept, "row", "left")
    return joined.select("doc_id", F.coalesce("spans", F.array().cast(kept.schema["spans"].dataType)).alias("spans"))
