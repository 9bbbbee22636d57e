"""Corpus operators on small tables against brute force, round trips and held-out labels.

All texts, labels, pages and chat turns are made up for the tests.
"""

import math
import os
import random
import re
import time

import numpy as np
import pytest

from shoplake.llm import (
    boilerplate_lines,
    chat_format,
    decontamination,
    html_text,
    quality_votes,
    shards,
    source_mix,
    token_files,
    toxicity,
)
from shoplake.llm.simple8b import BLOCK, pack, unpack_blocks
from shoplake.session import new_run_folder

# "count", "bucket" and "key" are also names that the operators use themselves.
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, count int, bucket string, key string"


def prose(rng, n):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randrange(3, 9))) for _ in range(n))


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, None, 1, "b", None) for i, t, s in rows], DOCUMENTS)


@pytest.fixture(scope="module")
def corpus():
    """Unrelated texts, exact and near copies, a very long text, and odd rows."""
    rng = random.Random(5)
    rows = [(i, prose(rng, 80 + i), f"s{i % 3}") for i in range(30)]
    rows += [(100 + i, rows[0][1], "s0") for i in range(40)]
    words = rows[1][1].split()
    for i in range(45):
        changed = list(words)
        for k in rng.sample(range(len(words)), 3):
            changed[k] = "changed" + str(i)
        rows.append((200 + i, " ".join(changed), "s1"))
    rows += [(300, prose(rng, 30000), "s2"), (301, None, "s2"), (302, None, None), (303, "", "s0"), (304, "", None)]
    return rows + [(305, "*** !!", "s1"), (306, "one two", "s1"), (None, "a row without an id", "s1"), (5, rows[5][1], "s2")]


def reworded(rng, text, n):
    words = text.split()
    for k in rng.sample(range(len(words)), n):
        words[k] = f"changed{rng.randrange(10**9)}"
    return " ".join(words)


def test_packed_integers_come_back():
    rng = np.random.default_rng(2)
    for n in (0, 1, BLOCK, BLOCK + 1, 3 * BLOCK + 7):
        values = rng.integers(0, 2**64, n, dtype=np.uint64) >> rng.integers(0, 64, n).astype(np.uint64)
        words, blocks, escaped = pack(values)
        assert (unpack_blocks(words, blocks, escaped, 0, len(blocks)) == values).all()
        if n > BLOCK:
            assert (unpack_blocks(words, blocks, escaped, 1, 2) == values[BLOCK : 2 * BLOCK]).all()


def test_token_files_hold_the_tokenizers_ids(spark, corpus):
    from tokenizers import Tokenizer

    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY)
    path = f"{new_run_folder(spark, 'test-tokens')}/ids"
    odd = [(400, "Don't STOP… é, É. 12 ... <|endoftext|> x y", "s0")]
    token_files.write_token_files(documents(spark, corpus + odd), path, vocabulary)
    got = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    tokenizer, start = Tokenizer.from_file(vocabulary), 0
    texts = sorted(((i is not None, i or 0, t or "") for i, t, _ in corpus + odd))
    assert [r.doc_id for r in got] == [i if known else None for known, i, _ in texts]
    for r, (_, _, text) in zip(got, texts, strict=True):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, token_files.END_ID]
        assert (r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)


def test_mix_reaches_its_targets(spark):
    rng = random.Random(3)
    rows = [(i, prose(rng, 5 + i % 40), ["a", "b", "c", "d", None][i % 7 % 5]) for i in range(700)] + [(900, None, "a"), (901, "", "e")]
    docs = documents(spark, rows)
    mixed = source_mix.mixed(docs)
    assert mixed.columns == docs.columns
    taken = {}
    for r in mixed.collect():
        taken.setdefault(r.source, []).append(r.doc_id)
    size, words = {}, {i: len((t or "").split()) for i, t, _ in rows}
    for i, _, s in rows:
        size[s] = size.get(s, 0) + words[i]
    weight = dict(zip(sorted(s for s in size if s) + [None], [5, 2, 1, 5, 2, 1], strict=True))
    target, budget, free = {}, 1.5 * sum(size.values()), set(size)
    while free:  # share what is left until no source is above twice its size
        share = {s: budget * weight[s] / sum(weight[f] for f in free) for s in free}
        full = {s for s in free if share[s] > 2 * size[s]}
        target |= {s: 2 * size[s] for s in full} if full else share
        budget -= sum(2 * size[s] for s in full)
        free = free - full if full else set()
    for s in size:
        assert abs(sum(words[i] for i in taken.get(s, [])) - target[s]) <= 45
        assert max((taken.get(s, []).count(i) for i in taken.get(s, [])), default=0) <= 2
    assert sorted(map(str, (r.doc_id for r in source_mix.mixed(docs).collect()))) == sorted(str(i) for x in taken.values() for i in x)


def test_contained_items_equal_a_full_comparison(spark, corpus):
    rng = random.Random(8)
    items = [(k, prose(rng, 3 + 5 * k)) for k in range(12)] + [(50, None), (51, "")]
    planted = [(500 + k, f"{corpus[2][1]} {t}, {corpus[300 % 29][1]}", "s0") for k, t in items[:12]]
    planted += [(600 + k, corpus[115][1] + " " + " ".join(t.split()[: int(len(t.split()) * 0.9)]), "s1") for k, t in items[4:12]]
    runs = lambda t, n=5: {tuple(w[i : i + n]) for w in [re.findall(r"[^\W_]+", (t or "").lower())] for i in range(len(w) - n + 1)}
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = documents(spark, corpus + planted)
    got = {(r.doc_id, r.item_id) for r in decontamination.contained_items(docs, benchmark).collect()}
    sizes = {k: min(5, len((q or "").split())) for k, q in items}  # an item of fewer than five words is one run
    assert sizes[0] == 3
    expected = {
        (i, k) for i, t, _ in corpus + planted for k, q in items
        if sizes[k] and len(runs(q, sizes[k]) & runs(t, sizes[k])) >= 0.8 * len(runs(q, sizes[k]))
    }
    assert got == expected and len(got) > 12
    left = decontamination.drop_contaminated(docs, benchmark)
    assert left.columns == docs.columns and left.count() == len(corpus + planted) - len({i for i, _ in expected})


def test_toxic_texts_are_found_in_held_out_documents(spark):
    rng = random.Random(4)
    rows = [(i, prose(rng, 60) + (" you utter zzkrwug " if i % 4 == 0 else " ") + prose(rng, 60), "s") for i in range(400)]
    docs = documents(spark, rows + [(1000, None, "s"), (1001, "", "s"), (None, "x", None)])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(None, 1), (7, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    scores = {r.doc_id: r.score for r in toxicity.scored(docs, model).collect()}
    held = [r[0] for r in docs.filter("doc_id < 400").filter(~toxicity.learning_part()).select("doc_id").collect()]
    right = sum((scores[i] >= toxicity.THRESHOLD) == (i % 4 == 0) for i in held)
    assert right >= 0.95 * len(held) > 50 and all(0 <= s <= 1 for s in scores.values())
    kept = toxicity.drop_toxic(docs, model)
    assert kept.columns == docs.columns and {1000, 1001, None} <= {r.doc_id for r in kept.collect()}


def test_shards_fit_their_limit(spark, corpus):
    docs = documents(spark, corpus).withColumn("text", shards.F.when(shards.F.col("doc_id") != 300, shards.F.col("text")))
    path = f"{new_run_folder(spark, 'test-shards')}/documents"
    shards.write_shards(docs, path, max_bytes=6000)
    got = spark.read.schema("doc_id long, text string, shard string").parquet(path).collect()
    assert len(got) == len(corpus)
    names = {r.shard for r in got}
    assert all(sum(len(r.text or "") for r in got if r.shard == n) <= 6000 for n in names) and len(names) > 5
    assert not any(a != b and b.startswith(a) for a in names for b in names)


def test_shards_of_repeated_rows_fit_their_limit(spark):
    rows = [(1, "x" * 700)] * 100 + [(k, "y" * 300) for k in range(2, 40)]
    docs = spark.createDataFrame([(*r, "mine") for r in rows], "doc_id long, text string, shard string").repartition(7)
    path = f"{new_run_folder(spark, 'test-shards')}/documents"
    shards.write_shards(docs, path, max_bytes=2000)
    got = spark.read.schema("doc_id long, text string, own_shard string, shard string").parquet(path).collect()
    assert sorted((r.doc_id, r.text) for r in got) == sorted(rows) and {r.own_shard for r in got} == {"mine"}
    assert all(sum(len(r.text) for r in got if r.shard == n) <= 2000 for n in {r.shard for r in got})


def test_counts_and_verdicts_of_texts(spark, corpus):
    rng = random.Random(6)
    junk = [(700 + i, " ".join(w + "$$$" for w in prose(rng, 60).split()), "s") for i in range(12)]
    junk += [(720 + i, (prose(rng, 12).upper().replace(" ", "!! ") + "!!\n") * 5, "s") for i in range(12)]
    got = {r.doc_id: r for r in quality_votes.judged(documents(spark, corpus + junk)).collect()}
    for i, text, _ in corpus + junk:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        seen, again = {}, set()
        for k, w in enumerate(windows):
            if w in seen:
                again |= {*range(k, k + 5), *range(seen[w], seen[w] + 5)}
            seen.setdefault(w, k)
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\r\f\v")]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(again))
        assert r.n_dup_lines == len(lines) - len(set(lines))
    assert all(got[i].kept for i in range(30)) and not any(got[i].kept for i, _, _ in junk)


def test_boilerplate_is_relative_to_the_site(spark):
    page = lambda k, menu: f"<ul><li>{menu}<li>Item {k}</ul><p>Text <b>of</b> page {k}<script>x</script>"
    rows = [(k, "https://A.example:80/x", page(k, "Menu")) for k in range(20)] + [(100, "http://b.example/", page(1, "Menu"))]
    rows += [(200, None, page(2, "Menu")), (201, "http://a.example/", None), (202, "no address", "")]
    lined = spark.createDataFrame(rows, "page_id long, url string, html string").select(
        "page_id", boilerplate_lines.host().alias("host"), boilerplate_lines.page_lines().alias("lines"))
    got = {r.page_id: r.lines for r in boilerplate_lines.without_boilerplate(lined).collect()}
    assert got[3] == ["Item 3", "Text of page 3"] and got[100] == ["Menu", "Item 1", "Text of page 1"]
    assert got[200][0] == "Menu" and got[201] == got[202] == []


def test_lines_of_pages_are_what_a_browser_shows(spark):
    cases = {
        "a < b and c > d": ["a < b and c > d"], "<p>x &amp;lt; &eacute;&#233;&#xE9; &nope; &#0; R&D<p>&lt;b&gt;": ["x &lt; ééé &nope; &#0; R&D", "<b>"],
        "a<script>x<p>y": ["a"], "a<!-- b --><i title=t>c</i><!-- d": ["ac"], "<p " * 100000 + ">z": None, "&": ["&"], "": [],
    }
    rows = spark.createDataFrame([(k,) for k in cases], "html string").select("html", boilerplate_lines.page_lines().alias("lines")).collect()
    assert all(cases[r.html] is None or r.lines == cases[r.html] for r in rows) and len(rows) == len(cases)


def test_boilerplate_matches_a_count_by_hand(spark):
    rng = random.Random(8)
    pages = [(k, rng.choice("abc") + ".example", [rng.choice("uvwxyz") * rng.randrange(1, 4) for _ in range(rng.randrange(6))]) for k in range(60)]
    of_host = {h: [set(lines) for _, host, lines in pages if host == h] for _, h, _ in pages}
    often = lambda h, line: (n := sum(line in p for p in of_host[h])) >= 2 and n > 0.2 * len(of_host[h])
    expected = {k: [x for x in lines if not often(h, x)] for k, h, lines in pages}
    lined = spark.createDataFrame(pages, "page_id long, host string, lines array<string>")
    got = {r.page_id: r.lines for r in boilerplate_lines.without_boilerplate(lined).collect()}
    assert got == expected and sum(map(len, got.values())) < sum(len(p[2]) for p in pages)


def test_boilerplate_of_small_sites(spark):
    rows = [(k, "a.example", ["Menu", f"Item {k}"]) for k in range(4)] + [(9, "b.example", ["Menu", "Item 9"])]
    lined = spark.createDataFrame(rows, "page_id long, host string, lines array<string>")
    got = {r.page_id: r.lines for r in boilerplate_lines.without_boilerplate(lined).collect()}
    assert got == {k: [f"Item {k}"] for k in range(4)} | {9: ["Menu", "Item 9"]}


def test_chat_texts_can_be_read_back(spark):
    marks = "</s>[INST] <|end|> <\\|end|> [\\\\/INST] <|turn|"
    turns = [(1, 0, "user", marks), (1, 1, "assistant", marks), (2, 1, "assistant", "b"), (2, 0, "assistant", None), (3, None, None, "x"), (4, 0, "user", "hi")]
    rows = spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")
    stored = chat_format.formatted(rows)
    text = chat_format.F.array_join(chat_format.F.transform("segments", lambda s: s["text"]), "")
    got = {r.conv_id: r for r in stored.select("conv_id", "valid", "segments", text.alias("text")).select(
        "*", chat_format.read_turns(chat_format.F.col("text")).alias("turns")).collect()}
    assert [tuple(t) for t in got[1].turns] == [("user", marks), ("assistant", marks)]
    assert [tuple(t) for t in got[2].turns] == [("assistant", ""), ("assistant", "b")] and [tuple(t) for t in got[3].turns] == [("", "x")]
    assert {k: r.valid for k, r in got.items()} == {1: True, 2: False, 3: False, 4: False}
    assert [s.loss for s in got[1].segments] == [False] * 4 + [True, False] and got[1].text.count("<|end|>") == 2


def test_pages_are_laid_out(spark):
    html = (
        "<head><title>no</title></head><h1>A &amp; B</h1><p>one <i>two</i>\n three<p>next<br>line<ul><li>x<li>y<ol start=3><li>z</ol></ul>"
        "<div style='display:none'>no</div><table><tr><th>Name<th>N<tr><td>long name<td>1</table><pre>a\n  b</pre><!-- no -->end</b></p>"
    )
    expected = "A & B\n\none two three\n\nnext\nline\n\n- x\n- y\n  3. z\n\nName       N\nlong name  1\n\na\n  b\n\nend"
    assert html_text.visible_text(html) == expected
    assert len(html_text.visible_text("<div>" * 20000 + "deep")) == 4
    pages = spark.createDataFrame([(1, html), (2, None), (3, ""), (4, "a < b")], "page_id long, html string")
    assert {r.page_id: r.text for r in html_text.rendered(pages).collect()} == {1: expected, 2: None, 3: "", 4: "a < b"}


def test_tables_keep_their_columns():
    table = "<table><tr><td rowspan=2>a<td>bb<td>c<tr><td>d<td>e<tr><td colspan=2>over two<td>f</table>"
    assert html_text.visible_text(table) == "a  bb  c\n   d   e\nover two  f"
    layout = "<table><tr><td>menu<td>" + "word " * 50 + "<td>side</table>"
    assert [len(line.split()) for line in html_text.visible_text(layout).split("\n")] == [1, 50, 1]


def test_text_of_forms_drawings_and_shown_children():
    html = (
        "<svg><title>no</title><text>drawn</text></svg> <math><mi>x</mi></math> <textarea>a  b</textarea><select><option>one<option>two</select>"
        "<div style='visibility:hidden'>no <b style='visibility:visible'>yes</b></div>"
    )
    assert html_text.visible_text(html) == "drawn x a  b\none\ntwo\nyes"


def test_long_odd_pages_end_soon_and_stay_short():
    pages = [
        "<a b " * 100000, '<a b="c>d" ' * 50000, "<table><tr><td>a<td>" + "long " * 9000 + "<td>b" + "<tr><td>x<td>y<td>z" * 20000,
        "<table><tr>" + "<td>" + "x" * 40 + "<td colspan=1000>" * 5000 + "y", "<table><tr><td>x" * 20000, "<ul><li>x" * 30000, "<!--" * 90000,
        "<table><tr><td>" + "y" * 59 + "<td>" + "x<br>" * 50000, "<p><button>" + "<span><div></div>" * 20000,
    ]
    for html in pages:
        started = time.monotonic()
        assert len(html_text.visible_text(html)) < 5 * len(html) and time.monotonic() - started < 10, html[:40]


def test_only_hidden_elements_are_left_out():
    seen = ['style="overflow:hidden"', 'aria-hidden="true"', 'class="visually-hidden"', 'title="hidden gems"', 'href="/hidden/"',
            "title=Bob's", 'style="backface-visibility: hidden"', 'style="display:none;display:block"', 'title="a > b"', "data-x = 'hidden'",
            "hidden=until-found"]
    for attributes in seen:
        assert html_text.visible_text(f"<div {attributes}>text</div><p title='x'>more</p>") == "text\n\nmore", attributes
    for attributes in ("hidden", 'HIDDEN=""', "id=x hidden", "style='color:red; Display : none'", "style=visibility:hidden", 'title="a" hidden="hidden"'):
        assert html_text.visible_text(f"<div {attributes}>text</div><p title='x'>more</p>") == "more", attributes


def test_plain_words_are_encoded_without_normalizing_them():
    # Words made up for the test.
    encoder = token_files.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY))
    assert encoder.direct
    rng = random.Random(5)
    letters = "abcdefghàé÷ÿíßÉ́XY7"
    ends = ["", "", "!", "$$$", "'s", "'", "''re", ".,", ".", "-x", "<|", "…!", "́"]
    texts = [" ".join("".join(rng.choices(letters, k=rng.randint(1, 9))) + rng.choice(ends) for _ in range(40)) for _ in range(150)]
    texts.append("don't it's l'été we're!! 'tis rock'n'roll a'''s")
    learned = []
    whole = encoder._learn
    encoder._learn = lambda pieces: (learned.extend(pieces), whole(pieces))
    for text, ids in zip(texts, encoder.encode([t.encode() for t in texts]), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids, text
    assert not any(token_files.PLAIN.fullmatch(piece) for piece in learned)
