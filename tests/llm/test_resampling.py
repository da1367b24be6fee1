"""Importance resampling against a plain version, and its table of n-grams against dictionaries."""

import math
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from civicmart.llm.interning import Strings, WordRuns
from civicmart.llm.resampling import resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text, longest):
    words = WORD.findall(re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))
    return [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)], len(words)


@pytest.fixture(scope="module")
def texts():
    dice = random.Random(5)
    words = ["".join(dice.choices("abcdeé漢9", k=dice.randint(1, 6))) for _ in range(300)] + ["w" * 40, "w" * 41]
    made = [dice.choice([" ", ", ", "\n"]).join(dice.choices(words, k=dice.randint(0, 90))) for _ in range(300)]
    return made + [None, "", "... !", "Ab" * 4000, " ".join(dice.choices(words, k=30_000)), made[0], made[0].upper()]


@pytest.mark.parametrize("longest, percent", [(1, 10), (3, 50)])
def test_draw_is_the_plain_versions(spark, texts, longest, percent):
    rows = [(i, t, 0) for i, t in enumerate(texts)]
    target = [t for t in texts[:40]] + [None]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int").repartition(4)
    found = {r.doc_id: r for r in resample(
        docs, spark.createDataFrame([(t,) for t in target], "text string"), percent, longest, buckets=500).collect()}

    def counted(many):
        return Counter(crc32(x.encode()) % 500 for t in many for x in features(t, longest)[0])

    corpus, wanted = counted(texts), counted(target)
    s, t = sum(corpus.values()), sum(wanted.values())
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s + 500) / ((corpus[b] + 1) * (t + 500)))) for b in range(500)]
    scores, long_enough = {}, []
    for i, text, _ in rows:
        held, words = features(text, longest)
        weight = sum(gain[crc32(x.encode()) % 500] for x in held) // max(1, len(held))
        h = int(sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        scores[i] = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        assert (found[i].n_features, found[i].weight, found[i].score) == (len(held), weight, scores[i])
        if words >= 20:
            long_enough.append(i)
    order = sorted(long_enough, key=lambda i: (-scores[i], i))[: percent * len(long_enough) // 100]
    assert {r.doc_id: r["rank"] for r in found.values() if r["rank"]} == {i: k + 1 for k, i in enumerate(order)}
    assert len(found) == len(rows)


def test_ties_go_to_the_smaller_id_and_empty_tables_draw_nothing(spark):
    docs = spark.createDataFrame([(7, "a " * 30)] * 10 + [(8, None)], "doc_id long, text string")
    ranks = [r["rank"] for r in resample(docs, docs, percent=40).collect()]
    assert sorted(x for x in ranks if x) == [1, 2, 3, 4] and len(ranks) == 11
    none = docs.limit(0)
    assert resample(none, docs).count() == 0 and resample(docs, none).count() == 11


def test_each_distinct_run_has_one_slot(texts):
    from xxhash import xxh64_intdigest

    for strings, _ in WordRuns(pa.array(texts)).runs(2):
        said = [strings.data[a : a + n].tobytes() for a, n in zip(strings.starts, strings.lengths)]
        assert strings.xxhash64().tolist() == [xxh64_intdigest(x) for x in said]
        slots, _ = strings.interned()
        assert len(set(slots.tolist())) == len(set(said)) == len(set(zip(slots.tolist(), said)))


def test_equal_hashes_do_not_join_different_strings(monkeypatch):
    monkeypatch.setattr(Strings, "xxhash64", lambda self: np.zeros(len(self.starts), np.uint64))
    slots, _ = next(WordRuns(pa.array(["one two one three two one"])).runs(1))[0].interned()
    assert slots.tolist() == [slots[0], slots[1], slots[0], slots[3], slots[1], slots[0]] and len(set(slots)) == 3
