"""Link documents whose sets of word shingles are similar, with no similar pair lost.

Sets are joined on combinations of shingles. A hash deals a document's shingles into classes, so many that two
similar sets must agree in several whole classes: each shingle that only one of them has spoils one class at most.
All shingles of a class together are one combination, and a document's combinations in a common order (most shingles
first) begin with a prefix that shares at least one combination with every similar document's.

Prefixes are longer than that by a few, so similar documents share more than a few combinations. A document that
shares only a few with all others has no partner. A combination that many documents hold, such as one out of a widely
copied passage, tells little: a document with only a few such combinations ignores them and joins on its rare ones
alone. Only documents made almost wholly of frequent combinations, which large groups of near copies are, join on
them. Documents that a combination connects are compared shingle by shingle, in blocks, inside tasks; equal sets are
compared once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmart.llm.components import connected, smallest_reached
from civicmart.llm.session import checkpointed, sent_if_small, shuffle_partitions
from civicmart.llm.shingles import mixed, shingle_sets

#: The low bits of a combination's number hold its size band; 0 marks a document's own row.
BAND_BITS = 10
#: More documents than this make a combination frequent.
FREQUENT = 8
#: Documents that one task compares with as many others at a time.
BLOCK = 512
#: Documents whose shingles a task holds at a time.
SLICE = 2_000
#: Up to so many documents with possible partners, their numbers are sent to the texts instead of moving all texts.
SENT = 500_000
_INDEX = "combination long, shingle_set long, doc_id long, n_shingles int"


@lru_cache(maxsize=100_000)
def size_bands(percent: int, size: int) -> list[tuple[int, int, int, int]]:
    """For a set of this size, the bands it is compared in: band, classes, prefix length, frequent ones ignored.

    Similar sets are in the same band of sizes or in neighbouring ones, so a set is in its own band and the next.
    """
    band, top = 1, 1
    while top < size:
        band, top = band + 1, max(top + 1, top * 100 // percent)
    found = []
    for b, most in ((band, top), (band + 1, max(top + 1, top * 100 // percent))):
        # |x| + |y| = s and 100 |x & y| >= percent |x | y| leave at most this many shingles in one set only.
        apart = 2 * most * (100 - percent) // (100 + percent)
        spare = apart // 6
        found.append((b, apart + 1 + 2 * spare, apart + 1 + spare, spare))
    return found


def ignored_by_band(percent: int, bands: int = 1 << BAND_BITS) -> list[int]:
    """For each band, how many frequent combinations a document may have and still ignore them."""
    ignored, top = [0, 0], 1
    while len(ignored) < bands:
        top = max(top + 1, top * 100 // percent)
        ignored.append(2 * top * (100 - percent) // (100 + percent) // 6)
        if top > 1 << 40:
            break
    return ignored


def combinations(shingles: np.ndarray, percent: int) -> np.ndarray:
    """The numbers of the combinations in the set's prefixes."""
    spread, found = mixed(shingles), []
    for band, classes, prefix, _ in size_bands(percent, len(shingles)):
        dealt = (shingles % np.uint64(classes)).astype(np.int64)
        content, held = np.zeros(classes, np.uint64), np.bincount(dealt, minlength=classes)
        np.add.at(content, dealt, spread)
        content = mixed(content + np.arange(1, classes + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))
        first = np.lexsort((content, -held))[:prefix]
        found.append(content[first] >> np.uint64(BAND_BITS) << np.uint64(BAND_BITS) | np.uint64(band))
    return np.concatenate(found)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """As many documents as a task keeps the shingles of at a time."""
    for batch in batches:
        yield from (batch.slice(i, SLICE) for i in range(0, batch.num_rows, SLICE))


def _index(words: int, percent: int):
    """A row for each document, and for each distinct set of a slice of them one for each combination."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            sets = shingle_sets(batch["text"], words)
            sizes = np.array([len(x) for x in sets], np.int32)
            names = np.array([mixed(x + x.sum(dtype=np.uint64)).sum(dtype=np.uint64) for x in sets], np.uint64)
            own = (mixed(np.arange(len(sets), dtype=np.uint64) + names) >> BAND_BITS << BAND_BITS).view(np.int64)
            yield pa.record_batch([own, names.view(np.int64), batch["doc_id"], sizes], names=_NAMES)
            distinct = [i for i in np.unique(names, return_index=True)[1] if sizes[i]]
            for start in range(0, len(distinct), 500):
                some = distinct[start : start + 500]
                each = [combinations(sets[i], percent) for i in some]
                of = np.repeat(names[some], [len(x) for x in each]).view(np.int64)
                empty = pa.nulls(len(of), pa.int64())
                yield pa.record_batch(
                    [np.concatenate(each).view(np.int64), of, empty, np.zeros(len(of), np.int32)], names=_NAMES
                )

    return run


_NAMES = [x.split(" ")[0] for x in _INDEX.split(", ")]


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of one partition of the index, the documents' rows and the combinations that several sets hold.

    Their ``n_shingles`` is the number of sets that hold the combination.
    """
    keys, sets = [], []
    for batch in batches:
        combination = batch["combination"].to_numpy()
        own = (combination & ((1 << BAND_BITS) - 1)) == 0
        if own.any():
            yield batch.filter(pa.array(own))
        keys.append(combination[~own])
        sets.append(batch["shingle_set"].to_numpy()[~own])
    if not keys:
        return
    key, of = np.concatenate(keys), np.concatenate(sets)
    order = np.argsort(key)
    key, of = key[order], of[order]
    more = np.concatenate(([False], key[1:] == key[:-1]))
    several = more | np.concatenate((more[1:], [False]))[: len(key)]
    pairs = np.unique(np.stack([key[several], of[several]]), axis=1)  # the same set from several batches
    key, count = np.unique(pairs[0], return_counts=True)
    held = np.repeat(count, count)
    key, of, held = pairs[0][held > 1], pairs[1][held > 1], held[held > 1].astype(np.int32)
    for at in range(0, len(key), 100_000):
        some = slice(at, at + 100_000)
        yield pa.record_batch([key[some], of[some], pa.nulls(len(key[some]), pa.int64()), held[some]], names=_NAMES)


def _as_sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            sets = pa.array([x.tobytes() for x in shingle_sets(batch["text"], words)], pa.binary())
            others = [x for x in batch.schema.names if x != "text"]
            yield pa.record_batch([*(batch[x] for x in others), sets], names=[*others, "shingles"])

    return run


def common_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set on the left has in common with each on the right."""
    known, counts = np.intersect1d(np.concatenate(left), np.concatenate(right)), np.zeros((len(left), len(right)))
    sides = []
    for sets in (left, right):
        rows = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
        flat = np.concatenate(sets)
        at = np.searchsorted(known, flat)
        hit = at < len(known)
        hit[hit] = known[at[hit]] == flat[hit]
        order = np.argsort(at[hit], kind="stable")
        sides.append((rows[hit][order], at[hit][order]))
    for start in range(0, len(known), 4096):
        tables = []
        for (rows, at), sets in zip(sides, (left, right)):
            a, b = np.searchsorted(at, (start, start + 4096))
            table = np.zeros((len(sets), min(4096, len(known) - start)), np.float32)
            table[rows[a:b], at[a:b] - start] = 1
            tables.append(table)
        counts += tables[0] @ tables[1].T
    return counts


def _similar(percent: int):
    """Links within one block of documents or between two: per set, how many and the smallest id that they reach."""

    def run(table: pa.Table) -> pa.Table:
        ids = table["doc_id"].to_numpy()
        copies = table["copies"].to_numpy().astype(np.float64)
        block = table["block"].to_numpy()
        sets = [np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()]
        left, right = (np.flatnonzero(block == table[x][0].as_py()) for x in ("i", "j"))
        sizes = np.array([len(x) for x in sets], np.float64)
        n_links, a, b = np.zeros(len(ids), np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        if len(left) and len(right):
            common = common_counts([sets[i] for i in left], [sets[i] for i in right])
            linked = 100 * common >= percent * (sizes[left][:, None] + sizes[right][None, :] - common)
            linked[left[:, None] == right[None, :]] = False
            n_links[left] = linked @ copies[right]
            n_links[right] = linked.T @ copies[left]
            a, b = (side[x] for side, x in zip((left, right), np.nonzero(linked)))
        some = n_links > 0
        return pa.table({"a": ids[some], "b": smallest_reached(ids, a, b)[some], "n_links": n_links[some]})

    return run


def link_similar(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, n_links``.

    Documents are linked if their sets of ``words``-word shingles share at least ``percent`` of 100 parts of their
    union. ``component_id`` is the smallest doc_id that links reach, the document's own included; ``n_links`` counts
    the other documents linked to it directly. White space separates words; A-Z count as lower case. A document of
    fewer words has its whole text as its one shingle. Null and empty texts have no shingles and no links. Columns
    other than ``doc_id`` and ``text`` are not read. Rows without doc_id get their result on a row without doc_id.
    """
    texts = docs.select("doc_id", "text")
    parts = shuffle_partitions(docs.sparkSession)
    index = texts.mapInArrow(_index(words, percent), _INDEX).repartition(parts, "combination").mapInArrow(_shared, _INDEX)
    index = checkpointed(index)
    band = F.col("combination").bitwiseAND((1 << BAND_BITS) - 1)
    sized = index.where(band == 0).select("doc_id", "shingle_set", "n_shingles")
    same = sized.where("n_shingles > 0").groupBy("shingle_set", "n_shingles")
    same = checkpointed(same.agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")))

    shared = index.where(band != 0).select(
        "combination", "shingle_set", band.cast("int").alias("band"), (F.col("n_shingles") > FREQUENT).alias("often")
    )
    enough = F.element_at(F.array(*map(F.lit, ignored_by_band(percent))), F.col("band") + 1)
    partnered = (
        shared.groupBy("shingle_set", "band")
        .agg(F.count("*").alias("_all"), F.count_if("often").alias("_often"))
        .where(F.col("_all") > enough)
        .select("shingle_set", "band", (F.col("_often") > enough).alias("_mostly"))
    )
    used = shared.join(partnered, ["shingle_set", "band"]).where("_mostly or not often")
    firsts = used.groupBy("combination").agg(F.min("shingle_set").alias("b"))
    candidates = connected(used.join(firsts, "combination").select(F.col("shingle_set").alias("a"), "b"))

    groups = candidates.groupBy("component").agg(F.count("*").alias("_members"))
    blocks = F.ceil(F.col("_members") / BLOCK)
    members = (
        candidates.join(groups, "component")
        .join(same, F.col("node") == F.col("shingle_set"))
        .select(F.col("first_id").alias("_id"), "copies", "component", blocks.cast("int").alias("blocks"))
        .withColumn("block", F.pmod(F.xxhash64("_id"), F.col("blocks")).cast("int"))
    )
    rows = texts.join(sent_if_small(members, SENT), F.col("doc_id") == F.col("_id")).drop("_id")
    sets = rows.mapInArrow(
        _as_sets(words), "doc_id long, copies long, component long, blocks int, block int, shingles binary"
    )
    paired = sets.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    paired = paired.withColumns({"i": F.least("block", "_other"), "j": F.greatest("block", "_other")})
    compared = paired.groupBy("component", "i", "j").applyInArrow(_similar(percent), "a long, b long, n_links long")
    links = checkpointed(compared)

    labels = connected(links.select("a", "b")).withColumnRenamed("node", "first_id")
    counts = links.groupBy(F.col("a").alias("first_id")).agg(F.sum("n_links").alias("_links"))
    by_set = same.join(labels, "first_id", "left").join(counts, "first_id", "left")
    by_set = by_set.select(
        F.col("shingle_set").alias("_set"),
        F.coalesce("component", "first_id").alias("_component"),
        (F.coalesce("_links", F.lit(0)) + F.col("copies") - 1).alias("_n_links"),
        F.col("n_shingles").alias("_n"),
    )
    return sized.join(by_set, (F.col("shingle_set") == F.col("_set")) & (F.col("n_shingles") == F.col("_n")), "left").select(
        "doc_id",
        F.col("n_shingles").cast("long").alias("n_shingles"),
        F.coalesce("_component", "doc_id").alias("component_id"),
        F.coalesce("_n_links", F.lit(0)).cast("long").alias("n_links"),
    )
