"""Token counts against the tokenizer library itself."""

import os
import random

import pytest

from civicmart.llm.token_counts import count_tokens


def test_counts_are_the_librarys(spark):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    dice = random.Random(1)
    letters = [*"aaabcdeett  .,\n\t▁éü漢字😀0123-=", "the", "ing", " ", "\x00", "<s>", "</s>"]
    texts = ["".join(dice.choices(letters, k=dice.randint(0, 60))) for _ in range(2000)]
    texts += [None, "", " ", "   ", "a" * 5000, "漢字" * 3000, "ab" * 3000, "the " * 50_000, texts[0], texts[0]]
    texts += ["".join(dice.choices("abcdefghijklmnopqrstuvwxyz", k=9000))]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    found = {r.doc_id: r for r in count_tokens(docs).collect()}
    for i, text, _ in rows:
        tokens = len(model.encode(text or ""))
        assert (found[i].n_bytes, found[i].n_tokens) == (len((text or "").encode()), tokens)
        assert found[i].over_limit == (tokens > 4096)
    assert count_tokens(docs.limit(0)).count() == 0


def test_other_vocabularies_are_refused(spark, tmp_path):
    (tmp_path / "none.model").write_text("not a model")
    with pytest.raises(Exception, match="none.model|parse|Internal"):
        count_tokens(spark.createDataFrame([(1, "x")], "doc_id long, text string"), str(tmp_path / "none.model")).collect()
