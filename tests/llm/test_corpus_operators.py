"""The corpus operators against plain Python versions, over small rows that the tests make up."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from civicmart.llm.exact_dedup import equal_texts, first_of_equal_texts
from civicmart.llm.html_text import extract_main_text
from civicmart.llm.jaccard import link_similar
from civicmart.llm.language import identify_languages, train_letter_model
from civicmart.llm.line_dedup import drop_shared_lines
from civicmart.llm.mixing import mix_sources, repeated_by_mix
from civicmart.llm.packing import pack_sequences
from civicmart.llm.personal_data import find_personal_data
from civicmart.llm.queries import sharded_documents
from civicmart.llm.sharding import deal_to_shards, write_shards
from civicmart.llm.vectors import link_near_vectors

SCHEMA = "doc_id long, text string, source string, size string, kept string, bucket string, spans string"
LINE = "This line is long enough to count, and six documents hold it"


def made_up_rows():
    """Invented words; near copies of one text, copies, shared lines, nulls, an empty and a very long text."""
    dice = random.Random(3)
    words = ["".join(dice.choices("abcdefghijklmnopqrstuvwxyz", k=dice.randint(2, 9))) for _ in range(3000)]
    texts = [" ".join(dice.choices(words, k=dice.randint(1, 120))) for _ in range(60)]
    base = dice.choices(words, k=90)
    for i in range(40):
        copy = base.copy()
        for _ in range(i % 9):
            copy[dice.randrange(90)] = dice.choice(words)
        texts.append(" ".join(copy))
    texts += [texts[0], texts[0].replace(" ", "\t\n "), None, None, "", " ", " ".join(dice.choices(words, k=30_000))]
    texts += [f"{dice.choice(words)}\n  {LINE.upper() if i % 2 else LINE}\nend" for i in range(6)]
    return [(i + 1, t, dice.choice(["a", "a", "b", "c", None]), "x", "x", "x", "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shared_lines_stay_in_the_last_document(docs, rows, none):
    found = {r.doc_id: r for r in drop_shared_lines(docs).collect()}
    holders = defaultdict(set)
    for i, text, *_ in rows:
        for line in (text or "").split("\n"):
            if len(line.strip()) >= 40:
                holders[line.strip().lower()].add(i)
    shared = {line: max(held) for line, held in holders.items() if len(held) >= 5}
    assert LINE.lower() in shared
    for i, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if shared.get(x.strip().lower(), i) == i]
        assert (found[i].text, found[i].n_lines, found[i].n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert drop_shared_lines(none).count() == 0


def test_equal_texts(docs, rows, none):
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[re.sub("[ \t-\r]+", " ", text or "")].append(i)
    expected = {i: (min(g), len(g), i == min(g)) for g in groups.values() for i in g}
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in equal_texts(docs).collect()} == expected
    assert first_of_equal_texts(docs.union(docs)).count() == len(groups)
    assert equal_texts(none).count() == 0


@pytest.mark.parametrize("words, percent", [(4, 85), (5, 80), (2, 60)])
def test_similar_documents(docs, rows, none, words, percent):
    sets = {}
    for i, text, *_ in rows:
        seen = (text or "").lower().split()
        sets[i] = {tuple(seen[k : k + words]) for k in range(max(len(seen) - words + 1, min(1, len(seen))))}
    near = {i: {j for j in sets if j != i and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) > 0} for i in sets}
    expected = {}
    for i in sorted(sets):
        todo = [i]
        while todo:
            j = todo.pop()
            if j not in expected:
                expected[j] = (len(sets[j]), i, len(near[j]))
                todo.extend(near[j])
    found = link_similar(docs, words, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in found} == expected
    assert link_similar(none).count() == 0


def test_mix_comes_near_its_targets(docs, rows, none):
    found = mix_sources(docs).collect()
    sizes, taken, targets = Counter(), Counter(), {}
    for r in found:
        assert r.size == len((r.text or "").split()) and r.taken == r.copies * r.size <= 3 * r.size
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        targets[r.source] = r.target
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    assert all(targets[s] <= 3 * sizes[s] + 1e-6 for s in sizes)
    longest = {s: max(r.size for r in found if r.source == s) for s in sizes}
    assert all(abs(taken[s] - targets[s]) <= longest[s] / 2 + 1 for s in sizes)
    assert sorted(r.taken for r in found) == sorted(r.taken for r in mix_sources(docs.repartition(2)).collect())
    assert repeated_by_mix(mix_sources(docs)).count() == sum(r.copies for r in found)
    assert mix_sources(none).count() == 0


def test_shards_have_no_gaps(docs, rows, none):
    found = deal_to_shards(docs, 4, bucket_bytes=2000).collect()
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 4)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert sorted((r.doc_id, r.text or "") for r in found) == sorted((i, t or "") for i, t, *_ in rows)
    assert deal_to_shards(none, 4).count() == 0


def test_written_shards_hold_whole_texts(docs, rows, tmp_path):
    stored = write_shards(deal_to_shards(docs.select("doc_id", "text"), 4, bucket_bytes=2000), str(tmp_path / "shards"))
    assert {r.doc_id: r.text for r in stored.collect()} == {i: t for i, t, *_ in rows}
    assert len(list(tmp_path.glob("shards/shard=*"))) == 4
    for shard in tmp_path.glob("shards/shard=*"):
        files = sorted(str(x) for x in shard.glob("*.parquet"))
        slots = [r.slot for file in files for r in docs.sparkSession.read.parquet(file).collect()]
        assert slots == list(range(len(slots)))


def test_sharding_query_stores_the_documents(spark, docs, rows, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = sharded_documents(spark, str(tmp_path))
    assert "text" in spark.read.parquet(*found.inputFiles()).columns
    assert {r.doc_id: (r.size, r.text_crc32) for r in found.collect()} == {
        i: (len((t or "").encode()) + 1, crc32((t or "").encode())) for i, t, *_ in rows}


def test_packing_round_trip(docs, rows, none):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    odd = docs.select("doc_id", "text").union(
        docs.sparkSession.createDataFrame([(900, "It's ÉTÉ, ΣΑΣ 12 é don't stop İx 漢字")], "doc_id long, text string"))
    whole, sequences = defaultdict(list), defaultdict(list)
    for r in pack_sequences(odd, length=256).collect():
        whole[r.doc_id].append((r.start, r.ids))
        sequences[r.sequence_id].append((r.offset, r.length))
    for r in odd.collect():
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1]
        assert b"".join(x for _, x in sorted(whole[r.doc_id])) == b"".join(x.to_bytes(4, "little") for x in ids)
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 256 and end & (end - 1) == 0
    assert pack_sequences(none).count() == 0


def test_personal_data(spark, none):
    # Addresses and numbers are made up for the test.
    text = "Mail a.b@mail.example.com or +1 (555) 010-9999; host 10.0.0.256, 10.0.0.25; card 4111 1111 1111 1111. \U0001f600 x@y.z"
    docs = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "7" * 50_000), (5, "no data here")], "doc_id long, text string")
    found = {r.doc_id: r.spans for r in find_personal_data(docs).collect()}
    said = [(x.kind, x.said) for x in found[1]]
    assert said == [("email", "a.b@mail.example.com"), ("email", "x@y.z"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"),
                    ("phone", "+1 (555) 010-9999")]
    assert all(text[x.start : x.end] == x.said for x in found[1])
    assert found[2] == found[3] == found[5] == []
    assert find_personal_data(none).count() == 0


def test_near_vectors_find_what_brute_force_finds(spark):
    import numpy as np

    dice = np.random.default_rng(2)
    rows = dice.standard_normal((1500, 32))
    rows[:400] = rows[0] + 0.28 * dice.standard_normal((400, 32))
    rows[400:410] = rows[400]
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    expected = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    odd = [(5000, None), (5001, [0.0] * 32), (5002, [float("nan")] * 32), (5003, [1.0, None]), (5004, [])]
    given = [(i, x.tolist()) for i, x in enumerate(rows)] + odd
    found = {r.vec_id: r for r in link_near_vectors(spark.createDataFrame(given, "vec_id long, embedding array<double>")).collect()}
    assert len(found) == len(given) and all(found[i].n_links == 0 and found[i].kept for i, _ in odd)
    links = np.array([found[i].n_links for i in range(1500)])
    assert (links <= expected).all() and links.sum() >= 0.99 * expected.sum() > 1000


def test_page_text(spark):
    boilerplate = "<div class='top'><p>Welcome to the site</p></div><nav><li>Menu</li></nav>"
    pages = [(i, f"https://a.example.com/{i}", f"<body>{boilerplate}<div><p>Story &amp; <b>number</b>\n {i}<br><p>ends</div></body>") for i in range(8)]
    pages += [
        (100, None, "<article><h1>Title</h1><p>One<script>x()</script></p><div class='comments'>Nice!</div></article><p>Beside</p>"),
        (101, "https://b.example.com/", None),
        (102, "", "<p>cut <a href='x"),
    ]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert all(found[i] == f"Story & number {i}\nends" or found[i] == f"Story & number {i}" for i in range(8))
    assert found[100] == "Title\nOne" and found[101] == "" and found[102].startswith("cut")


def test_unique_pages_stay_on_a_host_of_copies(spark):
    # Made-up sites: most addresses give the same text, whole or beside a part that varies, and a few pages are their own.
    top = "<div class='top'><p>Welcome to the site</p></div>"
    pages = []
    for site, copies, total in [("few", 5, 6), ("many", 75, 100)]:
        for i in range(total):
            said = "Gone" if i < copies else f"Story {i}"
            article = f"<article><h1>Title</h1><p>{said}</p></article>"
            for kind, body in [("plain", f"<div><p>{said}</p></div>"), ("article", article), ("noted", f"<div><p>{said}</p></div><h6>Asked for {i}</h6>")]:
                pages.append((said, kind, i, f"https://{kind}.{site}.example/?session={i}", f"<html><body>{top}{body}</body></html>"))
    found = extract_main_text(spark.createDataFrame(pages, "said string, kind string, i int, url string, html string")).collect()
    assert len(found) == len(pages)
    for r in found:
        if r.kind == "article":
            assert r.text == f"Title\n{r.said}"
        elif r.said != "Gone" or r.kind == "plain":
            assert r.said in r.text.split("\n")
        if "many" in r.url and r.kind != "article":
            assert "Welcome" not in r.text


def test_names_of_the_layout_cut_no_text(spark):
    # Made-up pages with class names as blog software gives them.
    bodies = [
        "<body class='single has-sidebar'><div><p>Story</p></div><div class='sidebar'>Beside</div></body>",
        "<body class='search comments'><p>Story</p><div id='cookie-banner'>Beside</div></body>",
        "<body><article class='post share-enabled'><p>Story</p><p class='share'>Beside</p></article></body>",
        "<body><article class='related'><p>Story</p><ol class='comment-list'>Beside</ol></article></body>",
        "<body><div class='layout no-sidebar'><p>Story</p></div><div role='navigation'>Beside</div></body>",
        "<body><form><main class='search'><p>Story</p></main>Beside</form></body>",
    ]
    pages = [(i, None, f"<html class='no-ads menu'>{body}</html>") for i, body in enumerate(bodies)]
    found = extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == dict.fromkeys(range(len(bodies)), "Story")


def test_teasers_do_not_replace_the_story(spark):
    # Made-up pages: cards that lead to other stories are articles too.
    cards = "".join(f"<article class='card'><h3>Teaser {i}</h3></article>" for i in range(3))
    story = "<p>The story is told here at length.</p><p>It goes on and ends.</p>"
    bodies = [f"<div class='content'>{story}</div>{cards}", f"{cards}<main>{story}</main>", f"<article>{story}</article><div>More</div>"]
    pages = [(i, "https://cards.example/", f"<body>{x}</body>") for i, x in enumerate(bodies)]
    found = extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    texts = {r.page_id: r.text for r in found}
    whole = "The story is told here at length.\nIt goes on and ends."
    assert texts[0] == texts[2] == whole and texts[1].endswith(whole)
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert extract_main_text(none).count() == 0


def test_language_of_held_out_texts(spark, none):
    letters = {"aa": "abcde", "bb": "vwxyz"}
    dice = random.Random(4)
    made = [(i, " ".join("".join(dice.choices(letters[x], k=5)) for _ in range(20)), x) for i, x in enumerate(["aa", "bb"] * 60)]
    docs = spark.createDataFrame(made, "doc_id long, text string, lang string")
    model = train_letter_model(docs.where("doc_id < 60"))
    odd = spark.createDataFrame([(500, None, None), (501, "", None), (502, "12 34 !!", None)], docs.schema)
    found = identify_languages(docs.where("doc_id >= 60").union(odd), model, F.lit("x.example.org"), F.lit(None)).collect()
    assert all(r.language == r.lang for r in found) and len(found) == 63


def test_simple_and_other_words_get_the_tokenizers_ids():
    from civicmart.llm.packing import WordTokenizer
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    parts = [*"abzAZ019'\"<>|.,-_ \t\n~!?()@#ÀÖØÞßöÿ×÷ñĀΣİ中½\x00\x7f\xa0", "'s", "'RE", "<|endoftext|>", "é", "É́"]
    draw = random.Random(3)
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 40))) for _ in range(3000)]
    ids, bounds = WordTokenizer(path).texts(pa.array(texts))
    found = [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    assert found == [x.ids for x in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]


def test_many_new_words_need_little_memory():
    import tracemalloc

    from civicmart.llm.packing import WordTokenizer

    tokenizer = WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = pa.array([" ".join(f"word{i}x{j}" for j in range(1000)) for i in range(200)])
    tracemalloc.start()
    ids, bounds = tokenizer.texts(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(bounds) == 201
    # The result and where each word's ids go; joining all words at once took three times as much.
    assert peak < 40 * len(ids)


def test_texts_are_sliced_by_size():
    from civicmart.llm.session import text_slices

    batch = pa.record_batch([pa.array(range(7)), pa.array(["abc", None, "x" * 50, "", "de", "f" * 9, "g"])], names=["i", "text"])
    assert [x["i"].to_pylist() for x in text_slices(batch, 10)] == [[0, 1], [2, 3, 4], [5, 6]]
    assert not list(text_slices(batch.slice(0, 0)))
