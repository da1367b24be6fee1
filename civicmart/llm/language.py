"""Tell each text's language by combining what its letters say with where it comes from.

Letters: hashed letter trigrams under one multinomial model for each language, and one model under which all
trigrams are equally likely, for what is no known language. Origin: how likely a language is on a host, estimated
from the letters of all its texts and drawn towards the estimate for its domain, that towards its address suffix, and
that towards the whole corpus, the more so the fewer texts there are. Declaration: how much a declared language tag
changes the odds, estimated in the same way. Only sums by host and tag are shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmart.llm.session import checkpointed, sent_if_small, text_slices

BUCKETS = 1 << 14
#: Neighbouring trigrams overlap, so each counts for a third.
TEMPER = 1 / 3
#: Texts that a group's own share must have to weigh as much as the group above.
SMOOTHING = 20.0
UNKNOWN_SHARE = 0.001


def _letter_classes() -> np.ndarray:
    """Bytes as the model sees them: letters in lower case, all ASCII characters that are none as one space."""
    classes = np.arange(256, dtype=np.uint32)
    classes[:128] = 32
    for letter in range(97, 123):
        classes[letter] = classes[letter - 32] = letter
    return classes


def trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each letter trigram of all texts, and the text it is in."""
    texts = texts.fill_null("").cast(pa.large_binary())
    lengths = np.array([len(x.as_buffer()) for x in texts], np.int64)
    seen = _letter_classes()[np.frombuffer(b" ".join(texts.to_pylist()) + b" ", np.uint8)]
    owner = np.repeat(np.arange(len(texts)), lengths + 1)
    if len(seen) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    code = (seen[:-2] << 16 | seen[1:-1] << 8 | seen[2:]).astype(np.uint32)
    # A space between letters is in three trigrams; the one with the letters around it is enough.
    whole = (seen[:-2] != 32) & (seen[2:] != 32) & (owner[:-2] == owner[2:])
    return (code[whole] * np.uint32(2654435761) >> np.uint32(18)).astype(np.int64), owner[:-2][whole]


class LetterModel:
    """Trigram log-probabilities for each language; the last row is for no known language."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = languages
        shares = (counts + 0.1) / (counts.sum(axis=1, keepdims=True) + 0.1 * BUCKETS)
        self.logs = np.log(np.vstack([shares, np.full((1, BUCKETS), 1 / BUCKETS)])).astype(np.float32)

    def likelihoods(self, texts: pa.Array) -> np.ndarray:
        found = np.zeros((len(texts), len(self.logs)))
        for start in range(0, len(texts), 500):
            buckets, owner = trigrams(texts.slice(start, 500))
            for i, logs in enumerate(self.logs):
                sums = np.bincount(owner, logs[buckets], min(500, len(texts) - start))
                found[start : start + 500, i] = TEMPER * sums
        return found


def train_letter_model(labelled: DataFrame, most: int = 1000) -> LetterModel:
    """Fit the model on rows with ``text`` and ``lang``, about ``most`` for each language, chosen by hash.

    Rows without either are left out. The sums that come to the driver have one row for each language and bucket.
    """
    rows = labelled.select("text", "lang").where("text is not null and lang is not null")
    sizes = sent_if_small(rows.groupBy("lang").agg(F.count("*").alias("_rows")))
    chosen = rows.join(sizes, "lang").where(F.pmod(F.xxhash64("text"), F.col("_rows")) < most).select("text", "lang")

    def count(batches):
        for batch in (x for whole in batches for x in text_slices(whole)):
            languages = batch["lang"].dictionary_encode()
            buckets, owner = trigrams(batch["text"])
            of = languages.indices.to_numpy()[owner] if len(owner) else owner
            key, n = np.unique(of * BUCKETS + buckets, return_counts=True)
            names = languages.dictionary.take(pa.array(key // BUCKETS))
            yield pa.record_batch([names, pa.array(key % BUCKETS), pa.array(n)], names=["lang", "bucket", "n"])

    sums = chosen.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    found = sums.collect()
    languages = sorted({x["lang"] for x in found})
    counts = np.zeros((len(languages), BUCKETS))
    for x in found:
        counts[languages.index(x["lang"]), x["bucket"]] = x["n"]
    return LetterModel(languages, counts)


def _drawn(sums: Column, above: Column) -> Column:
    """Shares of a group's sums, drawn towards the shares of the group above."""
    total = F.aggregate(sums, F.lit(0.0), lambda a, x: a + x)
    return F.zip_with(sums, above, lambda x, y: (x + SMOOTHING * y) / (total + SMOOTHING))


def _summed(frame: DataFrame, keys: list[Column], n: int) -> DataFrame:
    sums = frame.groupBy(*keys).agg(*(F.sum(F.col("_sums")[i]).alias(f"_{i}") for i in range(n)))
    return sums.withColumn("_sums", F.array(*(f"_{i}" for i in range(n)))).drop(*(f"_{i}" for i in range(n)))


def identify_languages(
    docs: DataFrame, model: LetterModel, host: Column | None = None, declared: Column | None = None
) -> DataFrame:
    """The documents with ``language`` and ``certainty``, its probability given all evidence.

    ``docs`` has ``text``; other columns pass through, but for ones with those two names. ``host`` is the site or
    source that a document comes from, ``declared`` the language tag it came with; either may be null or left out.
    ``language`` is null, and the document rejected, where no known language explains the letters, or there are none.
    """
    docs = docs.drop("language", "certainty", "_host", "_tag", "_letters", "_prior", "_change")
    n = len(model.logs)
    letters = F.arrow_udf(lambda texts: pa.array(list(model.likelihoods(texts)), pa.list_(pa.float64())), "array<double>")
    text = F.coalesce(host if host is not None else F.lit(None), F.lit("")).cast("string")
    tag = F.lower(F.regexp_extract((declared if declared is not None else F.lit(None)).cast("string"), "^[A-Za-z]+", 0))
    evidence = docs.withColumns({"_host": F.lower(text), "_tag": F.coalesce(tag, F.lit(""))})
    evidence = evidence.withColumn("_letters", letters("text"))

    def shares(logs: Column) -> Column:
        return F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))

    weights = evidence.select("_host", "_tag", shares(F.col("_letters")).alias("_raw"))
    total = F.aggregate("_raw", F.lit(0.0), lambda a, x: a + x)
    weights = weights.select("_host", "_tag", F.transform("_raw", lambda x: x / total).alias("_sums"))
    by_origin = checkpointed(_summed(weights, ["_host", "_tag"], n))

    whole = np.array(_summed(by_origin, [], n).first()["_sums"] or [0.0] * n, float)
    whole = (whole + 1) / (whole + 1).sum()
    whole[-1] = UNKNOWN_SHARE
    corpus = F.array(*(F.lit(float(x)) for x in whole))
    labels = F.split(F.col("_host"), "\\.")
    suffix = F.element_at(labels, -1).alias("_suffix")
    domain = F.array_join(F.slice(labels, F.greatest(F.lit(1), F.size(labels) - 1), F.lit(2)), ".").alias("_domain")
    suffixes = _summed(by_origin, [suffix], n).select("_suffix", _drawn(F.col("_sums"), corpus).alias("_above"))
    domains = _summed(by_origin, [domain, suffix], n).join(suffixes, "_suffix")
    domains = domains.select("_domain", _drawn(F.col("_sums"), F.col("_above")).alias("_above"))
    hosts = _summed(by_origin, [F.col("_host"), domain], n).join(domains, "_domain")
    hosts = hosts.select(F.col("_host").alias("_of"), _drawn(F.col("_sums"), F.col("_above")).alias("_prior"))
    tags = _summed(by_origin.where("_tag != ''"), [F.col("_tag").alias("_as")], n)
    change = F.zip_with(_drawn(F.col("_sums"), corpus), corpus, lambda x, y: F.log(x / y))
    tags = tags.select("_as", change.alias("_change"))

    hosts, tags = sent_if_small(hosts), sent_if_small(tags)
    joined = evidence.join(hosts, F.col("_host") == F.col("_of"), "left").join(tags, F.col("_tag") == F.col("_as"), "left")
    change = F.coalesce("_change", F.array(*[F.lit(0.0)] * n))
    scores = [F.col("_letters")[i] + F.log(F.col("_prior")[i]) + change[i] for i in range(n)]
    joined = joined.withColumn("_scores", F.array(*scores))
    best = F.array_position("_scores", F.array_max("_scores")).cast("int")
    # With no trigram all models give 0: only a text with letters has a language.
    known = F.array(*map(F.lit, [*model.languages, None]))
    lettered = F.col("text").rlike("\\p{L}")
    certainty = 1 / F.aggregate(shares(F.col("_scores")), F.lit(0.0), lambda a, x: a + x)
    result = joined.withColumns({"language": F.when(lettered, F.element_at(known, best)), "certainty": certainty})
    return result.drop("_host", "_tag", "_letters", "_of", "_prior", "_as", "_change", "_scores")
