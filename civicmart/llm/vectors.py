"""Link embeddings that are nearly the same, through an index of coarse lists and product-quantised residuals.

A vector belongs to the list of its nearest centre and is coded there by its residual, one codeword for each
subspace. As a query it probes every list whose cell lies near enough to hold a neighbour. There a table of distances
from the query to all codewords gives its distance to each coded vector by look-ups; the coding error, which is known
for each vector, tells which can be neighbours at all, and these are compared exactly. Long lists are cut into
blocks, compared pair by pair, and equal vectors are indexed once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmart.llm.components import connected, smallest_reached
from civicmart.llm.session import checkpointed

#: Rows, at most, that train the centres and codewords.
TRAINED = 20_000
#: Vectors for each list that the number of lists aims at, and lists at most: their centres go to every task.
LIST_SIZE, MOST_LISTS = 500, 4096
SUBSPACES, CODEWORDS = 8, 256
#: Vectors of a list that one task compares with as many queries.
BLOCK = 1024


def clustered(rows: np.ndarray, centres: int, rounds: int, seed: int) -> np.ndarray:
    """Centres of the rows by Lloyd's method; a centre that loses all its rows stays where it was."""
    found = rows[np.random.default_rng(seed).permutation(len(rows))[:centres]].copy()
    for _ in range(rounds):
        nearest = nearest_centres(rows, found)
        counts = np.bincount(nearest, minlength=len(found))
        order = np.argsort(nearest, kind="stable")
        filled = np.flatnonzero(counts)
        starts = (np.cumsum(counts) - counts)[filled]
        found[filled] = np.add.reduceat(rows[order], starts, axis=0) / counts[filled, None]
    return found


def nearest_centres(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    half = (centres**2).sum(axis=1) / 2
    parts = [np.argmax(rows[i : i + 4096] @ centres.T - half, axis=1) for i in range(0, len(rows), 4096)]
    return np.concatenate(parts) if parts else np.zeros(0, np.int64)


class Quantiser:
    """Centres of the lists and codewords for the residuals, trained on a bounded sample of unit vectors."""

    def __init__(self, sample: np.ndarray, lists: int, near: float):
        dims = sample.shape[1]
        pad = -dims % SUBSPACES
        self.centres = clustered(sample, lists, 12, 1)
        residuals = np.pad(sample - self.centres[nearest_centres(sample, self.centres)], ((0, 0), (0, pad)))
        split = residuals.reshape(len(sample), SUBSPACES, -1)
        words = [clustered(split[:, s], min(CODEWORDS, len(sample)), 8, 2 + s) for s in range(SUBSPACES)]
        self.words = np.stack(words)
        self.reach = near * min(1.0, 4 / np.sqrt(dims))
        self.apart = np.sqrt(np.maximum(0, ((self.centres[:, None] - self.centres[None]) ** 2).sum(axis=2)))

    def split(self, rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
        residuals = rows - centres
        padded = np.pad(residuals, ((0, 0), (0, self.words.shape[2] * SUBSPACES - rows.shape[1])))
        return padded.reshape(len(rows), SUBSPACES, -1)

    def codes(self, rows: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each row's codewords and the length of what they miss."""
        split = self.split(rows, self.centres[own])
        codes = np.stack([nearest_centres(split[:, s], self.words[s]) for s in range(SUBSPACES)], axis=1)
        missed = split - self.words[np.arange(SUBSPACES), codes]
        return codes.astype(np.uint8), np.sqrt((missed**2).sum(axis=(1, 2)))

    def probes(self, rows: np.ndarray, own: np.ndarray) -> np.ndarray:
        """Which lists each row searches: those whose border with its own list's cell is within reach.

        A neighbour lies at most ``near`` away, in some direction. Over the line between two centres a random
        direction covers 1/sqrt(dimensions) of that, and four times as much is allowed for.
        """
        squares = (self.centres**2).sum(axis=1) - 2 * rows @ self.centres.T
        further = squares - squares[np.arange(len(rows)), own][:, None]
        return further <= 2 * self.reach * self.apart[own]

    def distances(self, queries: np.ndarray, centre: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Of each query to each coded vector of the list, summed from tables of distances to the codewords."""
        split = self.split(queries, centre)
        total = np.zeros((len(queries), len(codes)), np.float32)
        for s in range(SUBSPACES):
            words = self.words[s]
            table = (split[:, s] ** 2).sum(1)[:, None] - 2 * split[:, s] @ words.T + (words**2).sum(1)
            total += table.astype(np.float32)[:, codes[:, s]]
        return np.sqrt(np.maximum(total, 0))


def _rows(column: pa.Array) -> np.ndarray:
    return np.stack([np.frombuffer(x, np.float64) for x in column.to_pylist()])


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _valid(dims: int):
    """Vectors with a direction, as 64-bit numbers; shorter ones end in zeros."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = [], []
            for vec_id, values in zip(batch["vec_id"].to_pylist(), batch["embedding"].to_pylist()):
                if vec_id is None or not values or None in values:
                    continue
                row = np.zeros(dims)
                row[: len(values)] = values
                with np.errstate(over="ignore", invalid="ignore"):
                    row /= np.abs(row).max() or 1.0  # so that squares neither overflow nor vanish
                if np.isfinite(row).all() and row.any():
                    ids.append(vec_id)
                    found.append(row.tobytes())
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(found, pa.binary())], names=["vec_id", "vector"])

    return run


def _placed(quantiser: Quantiser):
    """A row in the vector's own list, and one as a query in each list it probes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                some = batch.slice(start, 2000)
                rows = _unit(_rows(some["vector"]))
                own = nearest_centres(rows, quantiser.centres)
                codes, missed = quantiser.codes(rows, own)
                query, searched = np.nonzero(quantiser.probes(rows, own))
                n, at = len(rows), np.concatenate((np.arange(len(rows)), query))
                coded = [x.tobytes() for x in codes] + [None] * len(query)
                columns = [some[x].take(pa.array(at)) for x in ("vec_id", "copies", "vector")]
                columns += [pa.array(np.concatenate((own, searched)).astype(np.int32)), pa.array(coded, pa.binary())]
                columns.append(pa.array(np.concatenate((missed, np.zeros(len(at) - n)))))
                yield pa.record_batch(columns, names=["vec_id", "copies", "vector", "list", "codes", "missed"])

    return run


def _searched(quantiser: Quantiser, cosine: float):
    """Links between a block of a list's vectors and a block of its queries."""
    near = np.sqrt(2 - 2 * cosine) + 1e-3

    def run(table: pa.Table) -> pa.Table:
        coded = table["codes"].is_valid().to_numpy()
        ids, copies = table["vec_id"].to_numpy(), table["copies"].to_numpy()
        members, queries = np.flatnonzero(coded), np.flatnonzero(~coded)
        n_links, a, b = np.zeros(len(ids), np.int64), [], []
        if len(members) and len(queries):
            raw = _rows(table["vector"])
            norms = np.linalg.norm(raw, axis=1)
            codes = np.stack([np.frombuffer(x, np.uint8) for x in table["codes"].to_pylist() if x is not None])
            missed, centre = table["missed"].to_numpy()[members], quantiser.centres[table["list"][0].as_py()]
            for start in range(0, len(queries), 256):
                some = queries[start : start + 256]
                close = quantiser.distances(raw[some] / norms[some, None], centre, codes) <= near + missed
                x, y = np.nonzero(close & (ids[some][:, None] != ids[members][None]))
                x, y = some[x], members[y]
                for cut in range(0, len(x), 100_000):
                    i, j = x[cut : cut + 100_000], y[cut : cut + 100_000]
                    linked = np.einsum("ij,ij->i", raw[i], raw[j]) / (norms[i] * norms[j]) >= cosine
                    n_links += np.bincount(i[linked], copies[j[linked]], len(ids)).astype(np.int64)
                    a.append(i[linked])
                    b.append(j[linked])
        reached = smallest_reached(ids, np.concatenate(a), np.concatenate(b)) if a else ids
        some = (n_links > 0) | (reached != ids)
        return pa.table({"a": ids[some], "b": reached[some], "n_links": n_links[some]})

    return run


def link_near_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """One row per vector: ``vec_id, n_links, component_id, kept``.

    ``vectors`` has ``vec_id`` and ``embedding`` (an array of numbers); other columns are not read. Two vectors are
    linked if their cosine in double precision is at least ``cosine``; no pair below it is. The index finds
    neighbours in nearly all cases (the tests measure the share). Vectors that are null, empty or zero, or hold null
    or non-finite numbers, link with nothing. Shorter vectors count as ending in zeros. Of each group that links
    connect the smallest vec_id is ``component_id``, and that vector is ``kept``. Rows that repeat a vec_id count as
    copies of its vector. Rows without vec_id link with nothing.
    """
    shape = vectors.agg(F.max(F.size("embedding")).alias("dims"), F.count("*").alias("rows")).first()
    dims = max(1, shape["dims"] or 1)
    valid = vectors.select("vec_id", "embedding").mapInArrow(_valid(dims), "vec_id long, vector binary")
    # Copies go by digest: of each distinct vector one row is indexed.
    by_digest = valid.withColumn("digest", F.sha2("vector", 256))
    distinct = by_digest.groupBy("digest").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), F.first("vector").alias("vector")
    )
    distinct = checkpointed(distinct)
    indexed = distinct.count()
    everything = vectors.select("vec_id")
    if not indexed:
        return everything.select(
            "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept")
        )
    chosen = F.pmod(F.xxhash64("digest"), F.lit(1 << 20)) < min(1.0, 0.9 * TRAINED / indexed) * (1 << 20)
    sample = distinct.where(chosen).select("vector").limit(TRAINED).collect() or distinct.select("vector").limit(1).collect()
    lists = min(MOST_LISTS, -(-indexed // LIST_SIZE), len(sample))
    quantiser = Quantiser(_unit(np.stack([np.frombuffer(x["vector"], np.float64) for x in sample])), lists, np.sqrt(2 - 2 * cosine))

    placed = distinct.select(F.col("first_id").alias("vec_id"), "copies", "vector").mapInArrow(
        _placed(quantiser), "vec_id long, copies long, vector binary, list int, codes binary, missed double"
    )
    placed = checkpointed(placed)
    sizes = placed.groupBy("list").agg(F.count("codes").alias("members"), F.count("*").alias("rows"))
    blocks = sizes.select(
        "list",
        F.ceil(F.col("members") / BLOCK).cast("int").alias("member_blocks"),
        F.ceil((F.col("rows") - F.col("members")) / (4 * BLOCK)).cast("int").alias("query_blocks"),
    )
    is_query = F.col("codes").isNull()
    own_blocks = F.greatest(F.lit(1), F.when(is_query, F.col("query_blocks")).otherwise(F.col("member_blocks")))
    others = F.greatest(F.lit(1), F.when(is_query, F.col("member_blocks")).otherwise(F.col("query_blocks")))
    dealt = (
        placed.join(blocks, "list")
        .withColumn("own", F.pmod(F.xxhash64("vec_id"), own_blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), others.cast("long") - 1)))
        .withColumn("i", F.when(is_query, F.col("other")).otherwise(F.col("own")))
        .withColumn("j", F.when(is_query, F.col("own")).otherwise(F.col("other")))
        .select("vec_id", "copies", "vector", "list", "codes", "missed", "i", "j")
    )
    found = dealt.groupBy("list", "i", "j").applyInArrow(_searched(quantiser, cosine), "a long, b long, n_links long")
    found = checkpointed(found)

    labels = connected(found.select("a", "b")).withColumnRenamed("node", "first_id")
    counts = found.groupBy(F.col("a").alias("first_id")).agg(F.sum("n_links").alias("links"))
    groups = (
        distinct.select("digest", "first_id", "copies")
        .join(labels, "first_id", "left")
        .join(counts, "first_id", "left")
        .select(
            F.col("digest").alias("_digest"),
            F.coalesce("component", "first_id").alias("component_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    results = by_digest.select("vec_id", "digest").join(groups, F.col("digest") == F.col("_digest"))
    results = results.select("vec_id", "n_links", "component_id")
    # Vectors without a direction have no digest; they stand alone.
    alone = everything.join(results.select("vec_id").distinct(), "vec_id", "left_anti")
    alone = alone.select("vec_id", F.lit(0).cast("long"), F.col("vec_id"))
    return results.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
