"""Pack tokenised documents into training sequences, similar documents next to one another.

Each document's hashed word vector is projected to a few dimensions. A Hilbert curve through these puts documents
that are near one another close together in one order. The corpus is range-sorted along the curve, with splitters
taken from a sample, and each partition's documents are laid end to end and cut into sequences. What is left at a
partition's end becomes shorter sequences whose lengths are powers of two, so nothing is padded.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmart.llm.pair_merging import PairTable, join_pairs
from civicmart.llm.session import shuffle_partitions, text_slices

#: Dimensions of the curve and bits for each.
DIMENSIONS, BITS = 4, 8
#: Documents for each partition that the sample for scale and splitters aims at.
SAMPLED = 50
#: New words after which a task forgets those that have not come up since as many.
REMEMBERED = 100_000
#: Simple words whose symbols are joined at a time: joining takes many times their own memory.
JOINED = 20_000
_PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: itself if printable, else one from 256 up."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


#: A word of its own between others, so that the tokens of many words at once can be told apart.
BETWEEN = "~"
#: Marks that are tokens of their own beside a word of letters.
MARKS = ".,;:!?()\""
#: Words that fall into runs of letters, single digits and runs of other signs; apostrophes and special tokens differ.
#: Of letters beyond ASCII they have those up to U+00FF, whose first UTF-8 byte is always the same.
SIMPLE = r"^[!-&(-;=-~À-ÖØ-öø-ÿ]+$"


def _byte_kinds() -> np.ndarray:
    """For each byte of a simple word: 0 in letters, 1 for digits, 2 for other signs."""
    return np.array([0 if c > 127 or chr(c).isalpha() else 1 if chr(c).isdigit() else 2 for c in range(256)], np.int8)


def _lower_bytes() -> np.ndarray:
    """Each byte of a simple word as it is in lower case."""
    lower = np.array([ord(chr(c).lower()) for c in range(128)] + [*range(128, 256)], np.uint8)
    for letter in "ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞ":
        lower[letter.encode()[1]] = letter.lower().encode()[1]
    return lower


class WordTokenizer:
    """Ids from a vocabulary that lower-cases texts and never joins words across white space.

    The distinct words of a batch are tokenised once. Simple ones, nearly all in most texts, are joined in arrays, all at
    once. Of the others, each is remembered: words of letters, without the marks beside them, are joined in arrays too,
    and the rest takes the tokenizer's whole way. Words that have not come up for long are forgotten.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.known: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}
        self.between = self.ids(BETWEEN)
        if len(self.between) != 1:
            raise ValueError(f"{path} has no token for {BETWEEN!r}")
        model = json.loads(self.tokenizer.to_str())["model"]
        vocabulary, end = model["vocab"], model["end_of_word_suffix"] or ""
        merges = [x.split(" ") if isinstance(x, str) else x for x in model["merges"]]
        # Symbols are ids from 1 up.
        self.pairs = PairTable({
            (vocabulary[a] + 1, vocabulary[b] + 1): (rank, vocabulary[a + b] + 1) for rank, (a, b) in enumerate(merges)
        })
        letters = _byte_letters()
        self.inner = np.array([vocabulary[letters[b]] + 1 for b in range(256)], np.int32)
        self.last = np.array([vocabulary[letters[b] + end] + 1 for b in range(256)], np.int32)
        self.kinds, self.lower = _byte_kinds(), _lower_bytes()

    def ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.dtype)

    def words(self, words: list[str]) -> list[bytes]:
        """The ids of each word."""
        if len(self.known) >= REMEMBERED:
            self.known, self.before = {}, self.known
        known, before = self.known, self.before
        known[""] = b""  # what white space at a text's ends leaves beside it
        runs, others, marked = {}, [], []
        for word in words:
            if word in known:
                continue
            if word in before:
                known[word] = before[word]
                continue
            core = word.strip(MARKS)
            if not core or core == word and core.isalpha():
                runs[word] = None
            elif core.isalpha() and "İ" not in core:
                parts = [x for x in word.partition(core) if x]
                marked.append((word, parts))
                runs.update((x, None) for x in parts if x not in known)
            else:
                others.append(word)
        # Lower case depends on what is beside these two, and other signs may have to be composed first.
        plain = [x for x in runs if x.isascii() or "Σ" not in x and "İ" not in x and is_normalized("NFC", x)]
        if len(plain) < len(runs):
            others += runs.keys() - set(plain)
        self._join(plain)
        self._encode([x for x in others if BETWEEN not in x])
        known.update((x, self.ids(x).tobytes()) for x in others if BETWEEN in x)
        known.update((word, b"".join([known[x] for x in parts])) for word, parts in marked)
        return [known[x] for x in words]

    def _remember(self, words: list[str], ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        data, size = ids.astype(self.dtype).tobytes(), self.dtype.itemsize
        bounds = zip(words, (starts * size).tolist(), (ends * size).tolist(), strict=True)
        self.known.update((x, data[a:b]) for x, a, b in bounds)

    def _join(self, words: list[str]) -> None:
        """Tokenise runs of letters or of marks, each of which is joined by itself."""
        if not words:
            return
        letters = np.frombuffer("\n".join([*words, ""]).lower().encode(), np.uint8)
        line = letters == 10
        ends = np.append(line[1:], False)[~line]
        first = np.concatenate(([True], ends[:-1]))
        letters = letters[~line]
        left = join_pairs(np.where(ends, self.last[letters], self.inner[letters]), first, self.pairs)
        up_to = np.cumsum(left >= 0)[ends]
        self._remember(words, left[left >= 0] - 1, np.concatenate(([0], up_to[:-1])), up_to)

    def _encode(self, words: list[str]) -> None:
        """Tokenise any words the whole way, kept apart by a sign that none of them has."""
        for start in range(0, len(words), 20_000):
            some = words[start : start + 20_000]
            ids = self.ids(f" {BETWEEN} ".join(some))
            ends = np.append(np.flatnonzero(ids == self.between), len(ids))
            self._remember(some, ids, np.concatenate(([0], ends[:-1] + 1)), ends)

    def texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in one array, and where each text's ids start and end."""
        words = pc.ascii_split_whitespace(texts.fill_null(""))
        coded = words.flatten().dictionary_encode()
        simple = pc.match_substring_regex(coded.dictionary, SIMPLE)
        joined, sizes = self._simple(coded.dictionary.filter(simple))
        others = self.words(coded.dictionary.filter(pc.invert(simple)).to_pylist())
        ids = np.concatenate((joined, np.frombuffer(b"".join(others), self.dtype)))
        if not len(ids):
            return ids, np.zeros(len(texts) + 1, np.int64)
        # Where each distinct word's ids are: those of simple words come first.
        simple = simple.to_numpy(zero_copy_only=False)
        order = np.concatenate((np.flatnonzero(simple), np.flatnonzero(~simple)))
        sizes = np.concatenate((sizes, np.array([len(x) // self.dtype.itemsize for x in others], np.int64)))
        lengths, begins = np.empty_like(sizes), np.empty_like(sizes)
        lengths[order], begins[order] = sizes, np.cumsum(sizes) - sizes
        code = coded.indices.to_numpy()
        each = lengths[code]
        ends = np.cumsum(each)
        at = np.repeat(begins[code] - (ends - each), each) + np.arange(ends[-1])
        of_text = np.concatenate(([0], np.cumsum(words.value_lengths().to_numpy(zero_copy_only=False))))
        return ids[at], np.concatenate(([0], ends))[of_text]

    def _simple(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of simple words, and how many each word has."""
        ids, sizes = [np.zeros(0, self.dtype)], [np.zeros(0, np.int64)]
        for start in range(0, len(words), JOINED):
            some = words.slice(start, JOINED)
            bounds = np.concatenate(([0], np.cumsum(pc.binary_length(some).to_numpy().astype(np.int64))))
            letters = np.frombuffer("".join(some.to_pylist()).encode(), np.uint8)
            kinds = self.kinds[letters]
            first = kinds == 1
            first[1:] |= kinds[1:] != kinds[:-1]
            first[bounds[:-1]] = True
            letters = self.lower[letters]
            symbols = np.where(np.append(first[1:], True), self.last[letters], self.inner[letters])
            left = join_pairs(symbols, first, self.pairs)
            kept = left >= 0
            ids.append((left[kept] - 1).astype(self.dtype))
            sizes.append(np.diff(np.concatenate(([0], np.cumsum(kept)))[bounds]))
        return np.concatenate(ids), np.concatenate(sizes)


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions along the Hilbert curve of points with ``bits``-bit coordinates, one row each (Skilling's method)."""
    x = cells.astype(np.int64).T.copy()
    bit = 1 << (bits - 1)
    while bit > 1:
        low = bit - 1
        for i in range(len(x)):
            high = (x[i] & bit) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            x[i] ^= swap
        bit >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip, bit = np.zeros_like(x[0]), 1 << (bits - 1)
    while bit > 1:
        flip ^= np.where((x[-1] & bit) != 0, bit - 1, 0)
        bit >>= 1
    x ^= flip
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for row in x:
            key = key << 1 | (row >> b) & 1
    return key


@lru_cache(maxsize=1)
def _random_vectors() -> np.ndarray:
    """One for each token id."""
    return np.random.default_rng(5).standard_normal((1 << 16, DIMENSIONS), np.float32)


def _projected(ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Each document's mean over random vectors, one for each token id."""
    table = _random_vectors()
    found = np.zeros((len(bounds) - 1, DIMENSIONS))
    filled = np.flatnonzero(np.diff(bounds))
    for start in range(0, len(filled), 500):
        some = filled[start : start + 500]
        first, last = bounds[some[0]], bounds[some[-1] + 1]
        sums = np.add.reduceat(table[ids[first:last] & 0xFFFF], bounds[some] - first, axis=0)
        found[some] = sums / np.diff(bounds)[some][:, None]
    return found


def _places(points: np.ndarray, centre: np.ndarray, spread: np.ndarray, salt: np.ndarray) -> np.ndarray:
    """Sort keys: the place on the curve, then a hash, so that equal documents can go to several partitions."""
    even = 1 / (1 + np.exp(-1.7 * np.clip((points - centre) / spread, -9, 9)))  # near the normal distribution's
    return hilbert_keys((even * (1 << BITS)).astype(np.int64), BITS) << 24 | salt & 0xFFFFFF


def _sampled(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (x for whole in batches for x in text_slices(whole)):
            ids, bounds = _tokenizer(path).texts(batch["text"])
            points = pa.array(list(_projected(ids, bounds)), pa.list_(pa.float64()))
            yield pa.record_batch([points, pa.array(np.diff(bounds)), batch["salt"]], names=["point", "n", "salt"])

    return run


def _tokenised(path: str, end_id: int, centre: np.ndarray, spread: np.ndarray, splitters: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (x for whole in batches for x in text_slices(whole)):
            tokenizer = _tokenizer(path)
            ids, bounds = tokenizer.texts(batch["text"])
            place = _places(_projected(ids, bounds), centre, spread, batch["salt"].to_numpy())
            end = np.array([end_id], tokenizer.dtype).tobytes()
            tokens = [ids[a:b].tobytes() + end for a, b in zip(bounds[:-1], bounds[1:])]
            part = np.searchsorted(splitters, place, side="right").astype(np.int32)
            yield pa.record_batch(
                [batch["doc_id"], pa.array(part), pa.array(place), pa.array(tokens, pa.binary())],
                names=["doc_id", "part", "place", "tokens"],
            )
        # The worker stays for later tasks, of other jobs too.
        pa.default_memory_pool().release_unused()

    return run


def _packed(length: int, dtype: str):
    """Lay one sorted partition's documents end to end and cut."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, names = TaskContext.get().partitionId() << 40, [x.split(" ")[0] for x in _PIECES.split(", ")]
        sequence, held, offset = first, [], 0  # pieces of the sequence that is not full yet

        def rows(pieces: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*pieces))
            arrays = [pa.array(x, pa.int64()) for x in columns[:-1]]
            return pa.record_batch([*arrays, pa.array(columns[-1], pa.binary())], names=names)

        done: list[tuple] = []
        for batch in batches:
            for doc_id, tokens in zip(batch["doc_id"].to_pylist(), batch["tokens"].to_pylist()):
                ids, at = np.frombuffer(tokens, dtype), 0
                while at < len(ids):
                    size = min(length - offset, len(ids) - at)
                    piece = ids[at : at + size].astype("<u4").tobytes()
                    held.append((doc_id, at, size, len(ids), sequence, offset, piece))
                    at, offset = at + size, offset + size
                    if offset == length:
                        done, held, sequence, offset = done + held, [], sequence + 1, 0
                        if len(done) >= 1000:
                            yield rows(done)
                            done = []
        # The rest: its length in binary gives sequences that need no padding.
        left, room = offset, 0
        for doc_id, at, size, total, _, _, piece in held:
            while size:
                if not room:
                    room = full = 1 << (left.bit_length() - 1)
                    left, sequence = left - full, sequence + 1
                cut = min(size, room)
                done.append((doc_id, at, cut, total, sequence, full - room, piece[: 4 * cut]))
                at, size, room, piece = at + cut, size - cut, room - cut, piece[4 * cut :]
        if done:
            yield rows(done)

    return run


def pack_sequences(docs: DataFrame, length: int = 2048, end_id: int = 1, vocabulary: str | None = None) -> DataFrame:
    """One row per piece of a document: ``doc_id, start, length, doc_tokens, sequence_id, offset, ids``.

    A document's tokens are its text's ids, then ``end_id``; each lies in exactly one piece. ``start`` is the piece's
    place in the document, ``offset`` that in its sequence, ``ids`` its tokens as little-endian 32-bit numbers.
    Sequences have ``length`` tokens or a smaller power of two. ``vocabulary`` is a tokenizer file for lower-case
    words, by default ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names. A null or empty text has only
    ``end_id``. Columns other than ``doc_id`` and ``text`` are not read. Repeated rows are packed each.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    parts = shuffle_partitions(docs.sparkSession)
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id").alias("salt"))
    share = min(1.0, SAMPLED * parts / max(1, docs.count()))
    sample = texts.where(F.pmod("salt", F.lit(1 << 20)) < share * (1 << 20)).select("text", "salt")
    rows = sample.mapInArrow(_sampled(path), "point array<double>, n long, salt long").collect()
    points = np.array([x["point"] for x in rows] or [[0.0] * DIMENSIONS])
    centre, spread = points.mean(axis=0), points.std(axis=0) + 1e-9
    places = _places(points, centre, spread, np.array([x["salt"] for x in rows] or [0]))
    order = np.argsort(places)
    tokens = np.cumsum(np.array([x["n"] + 1 for x in rows] or [1])[order])
    splitters = places[order][np.searchsorted(tokens, tokens[-1] * np.arange(1, parts) / parts)]

    tokenised = texts.mapInArrow(
        _tokenised(path, end_id, centre, spread, splitters), "doc_id long, part int, place long, tokens binary"
    )
    along = tokenised.repartitionById(parts, F.col("part")).sortWithinPartitions("place", "doc_id")
    return along.select("doc_id", "tokens").mapInArrow(_packed(length, _tokenizer(path).dtype.str), _PIECES)
