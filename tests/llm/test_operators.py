"""Text-corpus operators against plain versions of their results. All texts, pages and vectors are made up here."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from habitlake.llm import (byte_network, components, licence_scan, packing, page_wrappers, piece_codec, quality_rules,
                           sketch_dedup, token_archive, token_ids, vector_graph, web_archive)

DRAW = random.Random(1)
WORDS = [f"{a}{b}" for a in ("ba", "ke", "lo", "mi", "su") for b in ("ra", "ten", "vi", "dol", "pum", "x")]
prose = lambda n, draw=DRAW: " ".join(draw.choice(WORDS) for _ in range(n))
#: Null, empty, blank, short, odd white space, repeated, symbols, a long text without spaces, a long one with repeats.
ODD = [None, "", " \n ", "one", "a  b\t\tc\n\n d ", "x y z x y z x y z x y z x y z", "a#b $c% &d|<e>", "é▁ü 日本 😀", "q" * 5000,
       (prose(40) + "\n") * 50, "same text twice", "same text twice"]
DOCS = "doc_id long, text string, score string"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], DOCS).repartition(3)


def found(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def plain_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    covered = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def test_text_statistics_match_a_plain_count(spark):
    texts = ODD + [" ".join(DRAW.choice("ab") for _ in range(DRAW.randrange(40))) for _ in range(40)]
    rows = quality_rules.with_statistics(documents(spark, texts)).select("row.doc_id", "*")
    for i, r in found(rows).items():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_statistics(texts[i]), texts[i]


def test_rules_separate_symbol_noise_and_keep_columns(spark):
    noisy = lambda: " ".join(w + "%%%" for w in prose(60).split())
    texts = [noisy() if i % 4 == 0 else prose(60) for i in range(200)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(0, 200, 2)], "doc_id long, quality int")
    rules = quality_rules.learn_rules(quality_rules.labelled_statistics(docs, labels))
    judged = quality_rules.judge(docs, rules)
    assert {r.doc_id for r in judged.filter("kept").select("row.doc_id").collect()} == {i for i in range(200) if i % 4}
    assert judged.select("row.*").columns == docs.columns
    assert quality_rules.learn_rules(quality_rules.labelled_statistics(docs, labels.limit(0))) == []


def test_network_learns_and_scores_odd_texts(spark):
    draw = random.Random(2)
    good, bad = [prose(50, draw) for _ in range(80)], [prose(50, draw).upper().replace(" ", "!! ") for _ in range(80)]
    net = byte_network.train([t.encode() for t in good[:60] + bad[:60]], np.array([1] * 60 + [0] * 60), epochs=4)
    rows = found(byte_network.score(documents(spark, good[60:] + bad[60:] + ODD), net).select("row.doc_id", "score"))
    right = sum((rows[i].score >= byte_network.KEEP_AT) == (i < 20) for i in range(40))
    assert right >= 38 and len(rows) == 40 + len(ODD) and all(0 <= r.score <= 1 for r in rows.values())
    assert rows[40].score == rows[41].score


def test_winning_chunks_have_the_whole_gradient():
    draw = np.random.default_rng(5)
    net = byte_network.Network.fresh()
    chunks, first = byte_network.chunked([bytes(draw.integers(1, 256, n, dtype=np.uint8)) for n in (30, 40_000, 0, 9_000)])
    good, weight = np.array([1, 0, 1, 0], np.float32), np.ones(4, np.float32)
    some, at = byte_network._winners(net, chunks, first)
    assert len(some) < len(chunks) / 2
    for a, b in zip(byte_network._gradients(net, chunks, first, good, weight), byte_network._gradients(net, some, at, good, weight), strict=True):
        assert np.allclose(a, b, atol=1e-4)


def test_chunks_cover_every_byte():
    for n in (0, 1, 511, 512, 513, 1016, 1017, 5000):
        text = bytes(DRAW.randrange(1, 256) for _ in range(n))
        chunks, _ = byte_network.chunked([text])
        joined = b"".join(c[:byte_network.STEP].tobytes() for c in chunks) + chunks[-1][byte_network.STEP:].tobytes()
        assert joined[:n] == text and not any(joined[n:])


def linked(sets, threshold):
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]):
                x, y = top(a), top(b)
                root[max(x, y)] = min(x, y)
    return {i: top(i) for i in sets}


def test_near_duplicates_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(sketch_dedup, "LONG_LIST", 12)  # so that both ways of comparing run
    draw, base = random.Random(4), prose(90, random.Random(9)).split()
    edited = lambda n: " ".join(prose(1, draw) + "q" if draw.random() < n / 90 else w for w in base)
    texts = ODD + [edited(k % 6) for k in range(60)] + [prose(60, draw) + " " + " ".join(base[:40]) for _ in range(20)] + ["AB c d", "ab C D"]
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for i, t in enumerate(texts)}
    sets = {i: {tuple(w[k:k + 3]) for k in range(max(1, len(w) - 2))} if w else set() for i, w in words.items()}
    rows = found(sketch_dedup.near_duplicates(documents(spark, texts), 3, 85))
    assert {i: r.component_id for i, r in rows.items()} == linked(sets, 85)
    assert all(r.n_shingles == len(sets[i]) and r.kept == (i == r.component_id) for i, r in rows.items())


def test_short_texts_and_their_extended_copies_are_linked(spark):
    texts = []
    for k in (470, 1419, 1763, 2048):  # pairs at 85 percent whose hashes order differently as signed numbers
        words = [f"w{k}x{i}" for i in range(72)]
        texts += [" ".join(words[:62]), " ".join(words)]
    rows = found(sketch_dedup.near_duplicates(documents(spark, texts), 3, 85))
    assert [rows[i].component_id for i in range(8)] == [0, 0, 2, 2, 4, 4, 6, 6]


def test_components_of_a_long_chain(spark):
    chain = spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.component for r in components.components(chain).collect()} == {0}


def test_packed_pieces_give_each_document_back(spark):
    path, texts = token_ids.vocabulary_path(), ODD + [prose(DRAW.randrange(900)) for _ in range(20)]
    rows = packing.pack(documents(spark, texts), path).collect()
    encode = token_ids.encoder(path)
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert b"".join(bytes(r.ids) for r in own) == encode(text).tobytes()
    for s in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == s), key=lambda r: r.offset):
            assert r.offset == at
            at += len(r.ids) // 4
        assert at <= packing.CAPACITY


def test_ids_are_those_of_the_tokenizers_library():
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encode = token_ids.encoder(token_ids.vocabulary_path())
    for text in [t or "" for t in ODD] + [prose(200), "it's  <|endoftext|>  x\n\n\ty"]:
        assert encode(text).tolist() == [*library.encode(text, add_special_tokens=False).ids, 0]


@pytest.mark.parametrize("used", [0, 1, 2, 300, 40_000])
def test_huffman_words_decode(used):
    draw = np.random.default_rng(used)
    ids = np.append(draw.zipf(1.3, 5000) % max(1, used), np.arange(used)).astype(np.int64) if used else np.empty(0, np.int64)
    lengths = token_archive.word_lengths(np.bincount(ids, minlength=1))
    assert (1.0 / (1 << lengths[lengths > 0].astype(int))).sum() <= 1
    bits, starts = token_archive.encode(ids, lengths, token_archive.code_words(lengths))
    assert np.array_equal(token_archive.decode(bits, starts, len(ids), token_archive.decoding_table(lengths)), ids)


def test_token_archive_round_trip(spark, tmp_path):
    texts = ODD + [prose(300) for _ in range(10)]
    token_archive.write_archive(documents(spark, texts), str(tmp_path / "a"), token_ids.vocabulary_path())
    rows, start = found(token_archive.read_archive(spark, str(tmp_path / "a"))), 0
    for i, text in enumerate(texts):
        ids = token_ids.encoder(token_ids.vocabulary_path())(text)
        assert bytes(rows[i].ids) == ids.tobytes() and rows[i].start == start
        start += len(ids)


def test_web_archive_round_trip(spark, tmp_path):
    import gzip

    big = "".join(chr(DRAW.randrange(33, 0x3000)) for _ in range(3000))
    pages = [(1, "http://a.test/x y", big), (2, None, big), (3, "http://a.test", None), (4, "u", ""), (5, "u", "short"), (6, "u", "short"),
             (7, "http://b.test", "z" * (17 << 20))]
    path = str(tmp_path / "w")
    web_archive.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    rows = found(web_archive.read_archives(spark, path), "page_id")
    assert {i: bytes(rows[i].content).decode() for i in rows} == {i: "" if i == 1 else html or "" for i, _, html in pages}
    assert [(rows[i].record_type, rows[i].refers_to) for i in (1, 2, 5)] == [("revisit", 2), ("response", None), ("response", None)]
    files = [p for p in (tmp_path / "w").rglob("part-*") if p.is_file()]
    assert sum(gzip.decompress(p.read_bytes()).count(b"WARC/1.1\r\n") for p in files) == len(pages)
    damaged = bytearray(gzip.compress(web_archive.record(1, "u", b"abc", "00" * 20, None)))
    with pytest.raises((ValueError, zlib.error)):
        list(web_archive.read_records(iter([bytes(damaged)])))


def test_archives_are_bounded_by_bytes(spark, tmp_path):
    pages = spark.createDataFrame([(i, None, prose(200, random.Random(i))) for i in range(60)], "page_id long, url string, html string")
    web_archive.write_archives(pages.coalesce(1), str(tmp_path / "w"), 5_000)
    sizes = [p.stat().st_size for p in (tmp_path / "w").rglob("part-*") if p.is_file()]
    assert len(sizes) > 5 and max(sizes) < 7_000
    assert sorted(found(web_archive.read_archives(spark, str(tmp_path / "w")), "page_id")) == list(range(60))
    web_archive.write_archives(pages.limit(0), str(tmp_path / "empty"))
    assert web_archive.read_archives(spark, str(tmp_path / "empty")).count() == 0


def test_pieces_are_those_of_the_library(spark):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=piece_codec.model_path())
    texts = ODD + [prose(50), "  two  spaces ", "▁▁ marks", " a"]
    rows = found(piece_codec.round_trip(documents(spark, texts), piece_codec.model_path()))
    for i, text in enumerate(texts):
        ids = library.encode(text or "")
        assert rows[i].ids == ids and rows[i].decoded == library.decode(ids)


def test_vectors_lie_in_their_nearest_regions_however_many_passes(spark):
    draw = np.random.default_rng(5)
    vectors, middles = draw.normal(size=(50, 8)), draw.normal(size=(12, 8))
    kinds = ["a", "b"]
    placed = spark.createDataFrame([(kinds[i % 2], 8, i, 1, v.tolist()) for i, v in enumerate(vectors)],
                                   "label string, width int, first long, n long, v array<double>")
    centres = spark.createDataFrame([(kinds[i % 2], 8, i, v.tolist()) for i, v in enumerate(middles)],
                                    "label string, width int, region long, c array<double>")
    needs = spark.createDataFrame([("a", 8, 3), ("b", 8, 2), ("c", 8, 3)], "label string, width int, need int")
    cosine = vectors @ (middles / np.linalg.norm(middles, axis=1, keepdims=True)).T
    true = {i: sorted(range(i % 2, 12, 2), key=lambda k: -cosine[i, k])[:3 - i % 2] for i in range(50)}
    for held in (1000, 30):
        got = vector_graph.nearest_regions(placed, centres, needs, held).collect()
        assert {r["first"]: r.regions for r in got} == true and len(got) == 50


def test_vectors_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_graph, "REGION", 60)  # several regions for a label
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(12, 16))
    rows = [(i, (centres[i % 12] + draw.normal(0, 0.28, 16)).tolist(), i % 2) for i in range(240)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, rows[0][1], None), (904, rows[0][1], 0), (905, [1.0, None], 0)]
    got = found(vector_graph.similar_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")), "vec_id")
    sound = rows + [odd[4]]
    unit = np.array([v for _, v, _ in sound])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([x for *_, x in sound])
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    true, seen = int(near.sum()) - len(near), sum(got[i].n_links for i, *_ in sound)
    assert 0.9 * true <= seen <= true and len(got) == 246
    assert all(got[i].n_links == 0 and got[i].component_id == i for i in (900, 901, 902, 903, 905))
    assert vector_graph.audited_recall(unit) >= 0.9


def test_a_repeated_id_keeps_all_its_rows(spark):
    rows = [(1, [1.0, 0.0], 0), (1, None, 0), (2, [1.0, 0.01], 0), (3, [0.0, 1.0], 0)]
    got = vector_graph.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got) == [(1, 0, 1), (1, 1, 1), (2, 1, 1), (3, 0, 3)]


def test_links_between_many_regions_are_found(spark, monkeypatch):
    monkeypatch.setattr(vector_graph, "REGION", 60)
    draw = np.random.default_rng(6)
    unit = draw.normal(size=(600, 64))
    near = unit + draw.normal(0, 0.36, unit.shape)  # cosines around 0.94
    vectors = np.concatenate([unit, near])
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    true = (vectors @ vectors.T >= 0.93).sum(1) - 1
    got = found(vector_graph.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")), "vec_id")
    assert true.sum() > 600 and [got[i].n_links for i in range(1200)] == true.tolist()


@pytest.mark.parametrize("size", [120, 1000])
def test_tight_groups_near_each_other_are_linked(size):
    draw = np.random.default_rng(7)
    middle = draw.normal(size=(2, 64))
    middle[1] = middle[0] + 0.3 * middle[1]
    unit = np.concatenate([*(m + draw.normal(0, 0.05, (size, 64)) for m in middle), draw.normal(size=(500, 64))])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    assert (unit[:size] @ unit[size:2 * size].T >= 0.93).mean() > 0.9
    assert vector_graph.audited_recall(unit) == 1


def test_main_text_without_surroundings(spark):
    page = lambda i, extra="": (
        f"<html><head><title>t</title><script>'</p>'</script></head><body><nav><a>menu</a></nav><div class='ad'>buy</div>{extra}"
        f"<article><h1>Title&amp;{i}</h1><p><b>First\n line<br>goes on<p>second &eacute;</p></article>"
        "<div id=comments><p>reader says a lot of words here</p></div><footer>foot</footer></body></html>")
    pages = [(i, "http://h.test/" + str(i), page(i, "<aside>side</aside>" if i % 2 else "")) for i in range(4)]
    pages += [(10, None, None), (11, "bad", ""), (12, "http://o.test", "<p>only text &lt;here&gt;")]
    rows = found(page_wrappers.main_texts(spark.createDataFrame(pages, "page_id long, url string, html string")), "page_id")
    assert all(rows[i].text == f"Title&{i}\n\nFirst line goes on\n\nsecond é" for i in range(4))
    assert [rows[i].text for i in (10, 11, 12)] == ["", "", "only text <here>"]


def test_elements_around_the_article_are_read():
    words = "The article has a sentence of its own."
    for around in ('<body class="post has-sidebar">{}', '<div class="content no-sidebar"><article>{}</article></div>', "<form>{}</form>",
                   '<div class="widget"><p>{}</div>', '<div id="side"><main>{}</main></div>'):
        html = f"<nav>Home</nav>{around.format(f'<p>{words}</p>')}<div class=ad>Buy</div>"
        assert page_wrappers.article_text(html) == words, html
    assert page_wrappers.article_text(f"<nav>{words}</nav><article>Short</article><div class=comments>{words}</div>") == "Short"


def test_names_within_an_article():
    read = page_wrappers.article_text
    assert read('<article><header class="entry-header"><h1>My title</h1></header><p>Text</article>') == "My title\n\nText"
    assert read('<article><p>Text<section class="notice-of-death"><p>He died</section></article>') == "Text\n\nHe died"
    assert read('<article><p>Text<p class="share">Share this<p>More<ul><li class="ad">Buy<li>One</ul></article>') == "Text\n\nMore\n\nOne"
    assert read("<article><p>Text<footer>By us</footer></article><header>Site</header>") == "Text"


def test_the_wrapper_finds_an_article_without_telling_names(spark):
    draw = random.Random(9)
    texts = [prose(60, draw) for _ in range(9)]
    pages = [(i, f"http://h.test/{i}", f'<div class="upper"><p>{prose(4, draw)}</div><div class="middle"><p>{t}</div><div class="lower">{prose(3, draw)}</div>')
             for i, t in enumerate(texts)]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    assert {i: r.text for i, r in found(page_wrappers.main_texts(rows), "page_id").items()} == dict(enumerate(texts))
    assert all(page_wrappers.article_text(html) != t for (_, _, html), t in zip(pages, texts, strict=True))


def test_text_that_a_host_repeats_is_template(spark):
    draw = random.Random(8)
    texts = [prose(30, draw) for _ in range(12)]
    pages = [(i, f"http://h.test/{i}", f'<body class="page-{i}"><div class="box">{"Welcome to our pages. " * 20}</div>'
              f'<div class="text" id="post-{i}"><p>{t}</p><p>Printed on paper</p></div>') for i, t in enumerate(texts)]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(4)
    assert {i: r.text for i, r in found(page_wrappers.main_texts(rows), "page_id").items()} == dict(enumerate(texts))


def test_licence_notices(spark):
    texts = ["intro\nReleased under the MIT License.", None, "", "He lost his driving license", "Licensed under CC BY-NC 4.0.",
             "This work is licensed under the GNU General Public License, version 3."]
    rows = found(licence_scan.licence_notices(documents(spark, texts)).filter("confirmed"))
    assert {i: (r.family, r.paragraph) for i, r in rows.items()} == {0: ("mit", 1), 4: ("cc-by-nc", 0), 5: ("gpl", 0)}


def test_notices_that_no_unit_was_trained_on(spark):
    texts = {"This data set may be used under the terms of CC BY-NC-SA 4.0": ("cc-by-nc-sa", "4.0"),
             "Free software under the GNU General Public License, version 2, since 1999": ("gpl", "2"),
             "// SPDX-License-Identifier: MIT": ("mit", ""), "The code is covered by the Boost Software License 1.0": ("boost", "1.0"),
             "Our tables are shared under the Open Database License v1.0": ("odbl", "1.0"), "Published under the Creative Commons BY-SA 3.0 licence": ("cc-by-sa", "3.0"),
             "# SPDX-License-Identifier: LGPL-3.0-only": ("lgpl", "3.0"), "Licensed under the Quux Quibble Licence": None, "She renewed her fishing license": None}
    rows = found(licence_scan.licence_notices(documents(spark, list(texts))).filter("family <> 'unknown'"))
    assert {i: (r.family, r.version) for i, r in rows.items()} == {i: x for i, x in enumerate(texts.values()) if x}


def test_wrapped_licence_notices(spark):
    texts = ["intro\n\nThis work is licensed under a Creative Commons\nAttribution-NonCommercial 4.0 International License\nmore text",
             "Released under the MIT License\nLicensed under CC BY-SA 4.0"]
    rows = licence_scan.licence_notices(documents(spark, texts)).filter("confirmed").collect()
    assert sorted((r.doc_id, r.paragraph, r.family) for r in rows) == [(0, 2, "cc-by-nc"), (1, 0, "mit"), (1, 1, "cc-by-sa")]


def test_licence_notices_anywhere_in_a_line(spark):
    texts = [f"{prose(300)} Released under the MIT License. {prose(300)} Licensed under CC BY-SA 4.0. {prose(30)}",
             "The code is released under the MIT License, the texts are licensed under CC BY-SA 4.0",
             "Released under the GNU GPL v3", "# dedicated to the public\n# domain under CC0 by waiving all rights to the work worldwide"]
    rows = licence_scan.licence_notices(documents(spark, texts)).filter("confirmed").collect()
    assert sorted((r.doc_id, r.paragraph, r.family, r.version) for r in rows) == [
        (0, 0, "cc-by-sa", "4.0"), (0, 0, "mit", ""), (1, 0, "cc-by-sa", "4.0"), (1, 0, "mit", ""), (2, 0, "gpl", "3"), (3, 0, "cc0", "")]


def test_empty_tables(spark):
    docs = documents(spark, ["x"]).limit(0)
    assert sketch_dedup.near_duplicates(docs).count() == 0
    assert packing.pack(docs, token_ids.vocabulary_path()).count() == 0
    assert piece_codec.round_trip(docs, piece_codec.model_path()).count() == 0
    assert licence_scan.licence_notices(docs).count() == 0
    assert byte_network.score(docs, byte_network.train([], np.array([]))).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert page_wrappers.main_texts(pages).count() == 0
    assert vector_graph.similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
