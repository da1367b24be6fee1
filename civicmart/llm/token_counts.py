"""Count the tokens of texts without writing the tokens out.

A byte-pair vocabulary joins the two neighbouring symbols whose joint piece has the best rank, again and again. Here
all distinct words of a batch are joined at the same time: they lie in one ragged array of symbols, and in each step
every word joins its own best pair wherever it occurs. What is left at the end is counted, not named.

Words are cut where no piece of the vocabulary reaches across, so a text without spaces is not one long word either.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmart.llm.pair_merging import PairTable, join_pairs

#: How vocabularies write a space.
SPACE = "▁"
#: Words that are joined at a time.
WORDS = 1 << 20


class TokenCounter:
    """Numbers of tokens as the ``sentencepiece`` library gives them for a byte-pair vocabulary with byte fallback."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        plain = [
            i for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
        ]
        pieces = [model.id_to_piece(i) for i in plain]
        scores = np.array([model.get_score(i) for i in plain])
        rank = dict(zip(pieces, np.unique(-scores, return_inverse=True)[1].tolist()))
        # Symbols: characters that pieces consist of, from 1 up, then pieces. 0 is any other character.
        letters = sorted(set("".join(pieces)))
        symbol = {x: i + 1 for i, x in enumerate(letters)}
        for x in pieces:
            symbol.setdefault(x, len(symbol) + 1)
        self.letter = np.zeros(0x110000, np.int32)
        self.letter[[ord(x) for x in letters]] = np.arange(1, len(letters) + 1)
        self.known = np.zeros(0x110000, bool)
        self.known[[ord(x) for x in letters if x in rank]] = True
        self.joined = np.zeros((len(letters) + 1, len(letters) + 1), bool)
        pairs = {}
        for piece, r in rank.items():
            for i in range(1, len(piece)):
                self.joined[symbol[piece[i - 1]], symbol[piece[i]]] = True
                if piece[:i] in symbol and piece[i:] in symbol:
                    pairs[symbol[piece[:i]], symbol[piece[i:]]] = (r, symbol[piece])
        self.pairs = PairTable(pairs)
        for text in ("One  two\tthree \n", "Ａ é ﬁ ½", "<s> </s> <0x41> ▁x", " a"):
            if self.counts(pa.array([text]))[0] != len(model.encode(text)):
                raise ValueError(f"{path} rewrites texts or has pieces of its user's own; neither is supported")

    def tokens(self, points: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Tokens of each word; ``points`` has the characters of all words, ``starts`` where each word begins."""
        symbols = self.letter[points]
        cut = np.zeros(len(points), bool)
        cut[starts] = True
        cut[1:] |= ~self.joined[symbols[:-1], symbols[1:]]
        left = join_pairs(symbols, cut, self.pairs)
        utf8 = 1 + (points >= 0x80).astype(np.int64) + (points >= 0x800) + (points >= 0x10000)
        alone = np.where(self.known[points], 1, utf8)  # a character without a piece is written as its bytes
        return np.add.reduceat(np.where(left == symbols, alone, left >= 0), starts)

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text."""
        texts = pc.replace_substring(texts.fill_null("").cast(pa.large_string()), SPACE, " ")
        space, none = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
        marked = pc.if_else(pc.equal(texts, none), texts, pc.binary_join_element_wise(space, texts, none))
        ends = np.frombuffer(marked.buffers()[1], np.int64)[marked.offset : marked.offset + len(marked) + 1]
        data = marked.buffers()[2]
        letters = np.frombuffer(data, np.uint8, ends[-1]) if data else np.zeros(0, np.uint8)
        # A word begins with the first of its spaces; all texts that are not empty begin with one.
        begins = letters == 32
        begins[1:] &= letters[:-1] != 32
        begins[ends[:-1][ends[:-1] < ends[1:]]] = True
        begins = np.append(np.flatnonzero(begins), ends[-1])
        begins = begins[begins >= ends[0]]
        totals = np.zeros(len(begins), np.int64)
        for i in range(0, len(begins) - 1, WORDS):
            bounds = begins[i : i + WORDS + 1]
            words = pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, [None, pa.py_buffer(bounds), data])
            coded = words.dictionary_encode()
            spelt, lengths = coded.dictionary, pc.utf8_length(coded.dictionary).to_numpy()
            points = np.frombuffer("".join(spelt.to_pylist()).replace(" ", SPACE).encode("utf-32-le"), np.uint32)
            tokens = self.tokens(points, np.cumsum(lengths) - lengths)
            totals[i + 1 : i + len(bounds)] = tokens[coded.indices.to_numpy()]
        return np.diff(np.cumsum(totals)[np.searchsorted(begins, ends)])


@lru_cache(maxsize=2)
def _counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def _counted(path: str, names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 2_000):
                batch = whole.slice(start, 2_000)
                tokens = pa.array(_counter(path).counts(batch["text"]))
                yield pa.record_batch([tokens if x == "n_tokens" else batch[x] for x in names], names=names)

    return run


def count_tokens(docs: DataFrame, vocabulary: str | None = None, limit: int = 4096) -> DataFrame:
    """``doc_id`` with the text's ``n_bytes`` in UTF-8, its ``n_tokens`` and whether these are ``over_limit``.

    ``vocabulary`` is a ``sentencepiece`` byte-pair model, by default ``piece_bpe_32k.model`` in the folder that
    TOKENIZER_DIR names. Numbers are those of the library, without tokens for a text's begin or end; strings that look
    like special tokens are text. A null or empty text has 0 bytes and tokens. Repeated rows are counted each. Columns
    other than ``doc_id`` and ``text`` are not read.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    names = ["doc_id", "n_bytes", "n_tokens"]
    kinds = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long"
    return texts.mapInArrow(_counted(path, names), kinds).withColumn("over_limit", F.col("n_tokens") > limit)
