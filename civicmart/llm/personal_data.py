"""Find personal data in texts by weak supervision, with DataFrame operations alone.

Patterns with checks find e-mail addresses, IP addresses, payment cards and phone numbers; these always count. Looser
patterns propose further spans: long numbers and secret-like strings. Labelers vote on every span: its shape, words
before it from a gazetteer, what stands next to it, and how varied its characters are. Expectation-maximisation over
the counts of all vote patterns estimates how reliable each labeler is, and so how likely each pattern means personal
data. With these labels a naive Bayes classifier over kind, length and votes is trained, which decides on the
proposed spans. Only counts by pattern come to the driver, of which there are a few hundred at most.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A character that marks spans; where a text has it already, another private one takes its place.
_MARK, _OTHER = "\ue000", "\ue001"
#: The base patterns find what their plain forms find, but try each run of characters from its start only.
BASE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9]){15,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
PROPOSED = {
    "number": r"(?<![0-9A-Za-z])[0-9](?:[ ./-]?[0-9]){8,}+",
    "secret": r"(?<![0-9A-Za-z])(?=[A-Za-z]*+[0-9])[0-9A-Za-z]{20,}+",
}
#: Words that announce personal data, in English, German, French and Spanish.
GAZETTEER = (
    "account card call contact email fax iban id key mail mobile number passport password phone secret social tel "
    "telephone token visa anruf ausweis handy karte konto nummer passwort telefon appel carte compte courriel "
    "portable clave correo cuenta llamar movil tarjeta telefono"
).split()
_SPAN = "array<struct<start:bigint,end:bigint,said:string,before:string>>"
VOTES = ("shape", "gazetteer", "context", "varied")


def _spans(text: Column, pattern: str) -> Column:
    """Leftmost matches that do not overlap, with places in code points and up to 40 characters before each."""
    parts = F.split(F.regexp_replace(text, F.lit(pattern), F.lit(f"{_MARK}$0{_MARK}")), _MARK)
    start = F.struct(
        F.lit(0).cast("long").alias("at"), F.lit(False).alias("match"), F.lit("").alias("before"),
        F.array().cast(_SPAN).alias("spans"),
    )

    def step(seen: Column, part: Column) -> Column:
        end = seen["at"] + F.length(part)
        span = F.struct(seen["at"].alias("start"), end.alias("end"), part.alias("said"), seen["before"].alias("before"))
        return F.struct(
            end.alias("at"),
            (~seen["match"]).alias("match"),
            F.right(part, F.lit(40)).alias("before"),
            F.when(seen["match"], F.array_append(seen["spans"], span)).otherwise(seen["spans"]).alias("spans"),
        )

    return F.aggregate(parts, start, step, lambda seen: seen["spans"])


def _digits(said: Column) -> Column:
    return F.regexp_replace(said, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit is right: from the end, every second digit counts twice, digit by digit."""
    at = F.sequence(F.lit(1), F.length(digits))
    backwards = F.reverse(digits)

    def add(total: Column, i: Column) -> Column:
        digit = F.substr(backwards, i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(at, F.lit(0), add) % 10 == 0


def _holds(kind: str, said: Column) -> Column:
    """The check that a base match must pass."""
    length = F.length(_digits(said))
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
        return said.rlike(f"^{part}(?:\\.{part}){{3}}$")
    if kind == "card":
        return length.between(16, 19) & F.when(length.between(16, 19), _luhn(_digits(said))).otherwise(False)
    return length.between(8, 15) if kind == "phone" else F.lit(True)


def _named(kind: str, text: Column) -> Column:
    """The spans of one kind, base ones only if they pass their check."""
    spans = _spans(text, (BASE | PROPOSED)[kind])
    if kind in BASE:
        spans = F.filter(spans, lambda x: _holds(kind, x["said"]))
    fields = ("start", "end", "said", "before")
    return F.transform(spans, lambda x: F.struct(F.lit(kind).alias("kind"), *(x[y].alias(y) for y in fields)))


def _found(text: Column) -> Column:
    """All spans of a text, by kind, then start."""
    clean = F.translate(F.coalesce(text, F.lit("")), _MARK, _OTHER)
    return F.concat(*(_named(kind, clean) for kind in (*BASE, *PROPOSED)))


def _votes(span: Column) -> dict[str, Column]:
    """What each labeler says of a span: 1 for personal data, 0 against."""
    said, before = span["said"], F.lower(span["before"])
    words = "|".join(GAZETTEER)
    long_enough = F.when(span["kind"] == "number", F.length(_digits(said)).between(9, 19)).otherwise(F.length(said) >= 32)
    return {
        "shape": (span["kind"].isin(*BASE) | long_enough).cast("int"),
        "gazetteer": before.rlike(f"(?:^|[^a-z])(?:{words})[^a-z]+(?:[a-z]+[^a-z]+)?$").cast("int"),
        "context": before.rlike("(?:^|[\\s:=\"'(<\\[|])$").cast("int"),
        "varied": (F.size(F.array_distinct(F.split(_digits(said), ""))) >= 5).cast("int"),
    }


def labeler_reliability(counts: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """For each pattern of votes the probability of personal data, by expectation-maximisation.

    Labelers err independently, each at its own rate for either case. They start out right four times in five.
    """
    total, share = sum(counts.values()), 0.5
    width = len(next(iter(counts), ()))
    right = {True: [0.8] * width, False: [0.2] * width}  # rate of votes for personal data in either case
    found: dict[tuple[int, ...], float] = {}
    for _ in range(rounds):
        for votes in counts:
            yes, no = (
                math.prod(p if v else 1 - p for v, p in zip(votes, right[case])) * prior
                for case, prior in ((True, share), (False, 1 - share))
            )
            found[votes] = yes / (yes + no)
        for case in (True, False):
            weight = {v: n * (found[v] if case else 1 - found[v]) for v, n in counts.items()}
            whole = sum(weight.values())
            right[case] = [(sum(w for v, w in weight.items() if v[i]) + 1) / (whole + 2) for i in range(width)]
        share = (sum(n * found[v] for v, n in counts.items()) + 1) / (total + 2)
    return found


def find_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with ``spans``: an array of ``kind, start, end, said``, by kind, then start.

    ``docs`` has ``text``; other columns pass through, but for one named ``spans``. Places count code points from 0,
    ``end`` is exclusive. Kinds are those of ``BASE``, then those of ``PROPOSED``, which the trained classifier
    accepts. Null and empty texts have none.
    """
    docs = docs.drop("spans", "_found")
    found = docs.withColumn("_found", _found(F.col("text")))
    one = found.select(F.explode("_found").alias("span"))
    size = F.least(F.floor(F.log2(F.length(F.col("span.said")))), F.lit(9)).cast("int")
    votes = _votes(F.col("span"))
    rows = one.select(F.col("span.kind").alias("kind"), size.alias("size"), *(x.alias(k) for k, x in votes.items()))
    rows = rows.groupBy("kind", "size", *VOTES).count().collect()

    patterns: dict[tuple[int, ...], int] = defaultdict(int)
    for x in rows:
        patterns[tuple(x[v] for v in VOTES)] += x["count"]
    likely = labeler_reliability(patterns)
    weights: dict[tuple, list[float]] = defaultdict(lambda: [1.0, 1.0])
    for x in rows:
        p = likely[tuple(x[v] for v in VOTES)]
        for feature in (("all", 0), *((f, x[f]) for f in ("kind", "size", *VOTES))):
            weights[feature][0] += x["count"] * p
            weights[feature][1] += x["count"] * (1 - p)

    def odds(feature: str, value: Column) -> Column:
        """How much the value changes the odds of personal data, as learnt."""
        prior = math.log(weights["all", 0][0] / weights["all", 0][1])
        change = F.lit(0.0)
        for (name, seen), (yes, no) in weights.items():
            if name == feature:
                change = F.when(value == seen, math.log(yes / no) - prior).otherwise(change)
        return change

    def accepted(span: Column) -> Column:
        score = F.lit(math.log(weights["all", 0][0] / weights["all", 0][1])) + odds("kind", span["kind"])
        score += odds("size", F.least(F.floor(F.log2(F.length(span["said"]))), F.lit(9)).cast("int"))
        for name, vote in _votes(span).items():
            score += odds(name, vote)
        return score > 0

    base = F.filter("_found", lambda x: x["kind"].isin(*BASE))
    found = found.withColumns({"_base": base, "_more": F.filter("_found", lambda x: ~x["kind"].isin(*BASE))})

    def apart(span: Column) -> Column:
        return ~F.exists("_base", lambda b: (b["start"] < span["end"]) & (span["start"] < b["end"]))

    more = F.filter("_more", lambda x: apart(x) & accepted(x))
    spans = F.transform(F.concat("_base", more), lambda x: F.struct(*(x[y].alias(y) for y in ("kind", "start", "end", "said"))))
    return found.withColumn("spans", spans).drop("_found", "_base", "_more")
