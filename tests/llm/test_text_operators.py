"""Operators on single texts against brute force, on texts made up for the tests."""

import base64
import random

import numpy as np
import tiktoken
import xxhash

from textmill.llm import byte_bpe, decontamination, fingerprints, html_text, language, licenses, simhash, toxicity

ODD = [None, "", " ", "\n\n", "a", "  a  b   c ", "Don't  stop\t\n now!!", "漢字 и ñ 😀é", "a" * 5000, "the " * 3000, "x\x1c\x85y ½²"]


def random_texts(n, letters="ab c\n  'strvemld.é漢1½!"):
    r = random.Random(5)
    return ["".join(r.choice(letters) for _ in range(r.randint(0, 80))) for _ in range(n)]


def test_bpe_equals_the_library_and_decodes(docs):
    path = byte_bpe.default_vocabulary()
    with open(path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = ODD + random_texts(2000)
    frame = docs(list(enumerate(texts)))
    coded = byte_bpe.encode_documents(frame, path)
    rows = coded.select("doc_id", "n_tokens", "token_ids", byte_bpe.decode_column(frame.sparkSession, coded["token_ids"], path).alias("back"))
    for r in rows.collect():
        text = texts[r["doc_id"]] or ""
        ids = library.encode_ordinary(text)
        assert np.frombuffer(bytes(r["token_ids"]), "<u4").tolist() == ids
        assert r["n_tokens"] == len(ids) and bytes(r["back"]).decode() == text


def test_simhash_of_a_text_by_definition():
    for text in ODD + random_texts(300):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text) % 2**64 == want


def windows(words, item, size):
    spans = [item[i : i + size] for i in range(len(item) - size + 1)] if len(item) >= size else [item]
    return {p for s in spans for i in range(len(words) - len(s) + 1) if words[i : i + len(s)] == s for p in range(i, i + len(s))}


def test_decontamination_equals_a_search_for_every_window(docs, spark):
    r = random.Random(7)
    sentence = lambda n: " ".join(r.choice("red blue Green one two".split()) for _ in range(n))
    items = [(str(i), sentence(r.randint(0, 9))) for i in range(12)] + [("7", "red"), (None, "one two two one"), ("9", None)]
    texts = [None, "", "---"] + [sentence(r.randint(0, 60)) for _ in range(80)]
    found = decontamination.find_matches(docs(list(enumerate(texts))), spark.createDataFrame(items, "item_id string, text string"), 5)
    for row in found.collect():
        words = decontamination.words_of(row["text"])
        by_item = [(name, windows(words, decontamination.words_of(t), 5)) for name, t in items if decontamination.words_of(t)]
        hit = set().union(*(w for _, w in by_item))
        assert row["n_words"] == len(words)
        assert {p for s in row["spans"] for p in range(s["first"], s["end"])} == hit
        assert sorted(row["matched_items"]) == sorted({name for name, w in by_item if w and name})


def test_matched_passages_are_cut(docs, spark):
    item = "one two three four five six seven eight nine ten eleven"
    frame = docs([(1, f"Before, {item.title()}! After."), (2, "Clean text."), (3, None)])
    left = decontamination.remove_matches(frame, spark.createDataFrame([("1", item)], "item_id string, text string"))
    assert sorted(left.collect()) == [(1, "Before, ! After."), (2, "Clean text."), (3, None)]


def test_sketches_merge_and_estimate_containment():
    r = random.Random(1)
    text = lambda n: "".join(r.choice("abcdefgh ") for _ in range(n))
    short, rest = text(3000), text(60000)
    a, b = fingerprints.sketch(short), fingerprints.sketch(short + rest)
    assert fingerprints.containment(a, b) == 1.0
    assert abs(fingerprints.likeness(a, b) - 3000 / 63000) < 0.02
    both = fingerprints.merge(a, fingerprints.sketch(rest))
    assert len(np.setxor1d(both, b)) <= 8  # only shingles across the join differ
    assert fingerprints.likeness(fingerprints.sketch(None), fingerprints.sketch("")) == 1.0


def test_what_stands_around_an_article():
    """Made-up pages: comments go however long they are, wrappers of the whole page stay."""
    article = "<h1>Title</h1>" + "".join(f"<p>Paragraph {i}, which is short.</p>" for i in range(4))
    wanted = "\n".join(["Title", *[f"Paragraph {i}, which is short." for i in range(4)]])
    talk = "".join(f"<li class='comment-item'><article><p>Reader {i} has, as always, much more to say, {'and more, ' * 20} than that.</p></article></li>" for i in range(12))
    for name in ("comment-list", "comments-area", "post-comments", "comments"):
        for tag in ("article", "div", "main"):
            assert html_text.main_text(f"<body><{tag}>{article}<ol class='{name}'>{talk}</ol></{tag}></body>") == wanted
            assert html_text.main_text(f"<body><{tag}>{article}</{tag}><section id='{name}'>{talk}</section></body>") == wanted
    menu, letter = "<nav><a href=x>Menu</a></nav>", "<form><p>Get our letter, every week, by mail.</p><label>Mail</label><input></form>"
    assert html_text.main_text(f"<body><form>{menu}<div>{article}</div><button>Go</button></form></body>") == wanted
    assert html_text.main_text(f"<body>{menu}<div>{article}{letter}</div></body>") == wanted
    assert html_text.main_text(f"<body><main><header>{article[:14]}</header>{article[14:]}</main></body>") == wanted
    assert html_text.main_text(f"<body><div class='content has-sidebar'>{article[14:]}</div></body>") == wanted[6:]


def test_main_text_of_made_up_pages():
    page = (
        "<html><head><title>T</title><script>var a='</p>'</script></head><body><header>Site</header><nav><ul><li><a href=x>Menu</a></ul></nav>"
        "<div class='cookie-notice'>We use cookies, many of them.</div><div id=c><h1>Head &amp; line</h1><p>One,\n two&nbsp;three.<p>Four <b>five</b>"
        "<form>Mail <input></form></div><aside>See also</aside><section class='comments'><p>First, of all!</p></section><footer>&copy; me</footer>"
    )
    assert html_text.main_text(page) == "Head & line\nOne, two three.\nFour five"
    assert [html_text.main_text(x) for x in (None, "", "<p>", "plain")] == ["", "", "", "plain"]
    assert html_text.main_text("<div>" * 5000 + "deep") == "deep"


def test_long_articles_keep_their_title_lead_and_end():
    menu = "<div><ul>" + "".join(f"<li><a href='/{n}'>Link {n}</a></li>" for n in range(9)) + "</ul></div>"
    for count in (3, 20, 200):
        body = [f"Paragraph {n}, with some words, and a few more of them." for n in range(count)]
        inner = "<div>" + "".join(f"<p>{x}</p>" for x in body) + "</div>"
        for open_, close in (("<article>", "</article>"), ("<main>", "</main>"), ("<div>", "</div>"), ("<div><div>", "</div></div>")):
            for within in (inner, f"<div>{inner}</div>"):
                page = f"<body>{menu}{open_}<h1>Title</h1><p>The lead.</p>{within}<section><h2>Note</h2><p>Short.</p></section><p>The end.</p>{close}</body>"
                assert html_text.main_text(page).split("\n") == ["Title", "The lead.", *body, "Note", "Short.", "The end."]


def test_words_within_class_names_do_not_hide_the_article():
    for name in ("content has-sidebar", "no-sidebar", "post comments-open"):
        page = f"<div class='{name}'><h1>Title</h1><p>All of the text, in one paragraph.</p><div class='share-links'>Tell all</div></div><div class='sidebar'>Other.</div>"
        assert html_text.main_text(page) == "Title\nAll of the text, in one paragraph."
    parts = "".join(f"<div class='page-widget'><p>Part {n} of the text.</p></div>" for n in range(4))
    assert html_text.main_text(parts).count("Part") == 4


def test_related_licences():
    index = licenses.TemplateIndex(licenses.TEMPLATES)
    gnu = "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    for text, name in [
        ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.", "CC-BY-NC-4.0"),
        ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "CC-BY-SA-4.0"),
        ("This work is licensed under the Creative Commons Attribution 4.0 International License.", "CC-BY-4.0"),
        (gnu.format("program", "General Public License", "2"), "GPL-2.0"),
        (gnu.format("program", "General Public License", "3"), "GPL-3.0"),
        (gnu.format("library", "Lesser General Public License", "2.1"), "LGPL-2.1"),
        (gnu.format("program", "Affero General Public License", "3"), "AGPL-3.0"),
        ("This code is licensed under the terms of the BSD license.", "BSD"),
        ("This code is licensed under the terms of the MIT license.", "MIT"),
    ]:
        assert [found for found, _ in index.scan(text)] == [name], text
        assert [found for found, _ in index.scan(f"Some words first. {text} And 3 more after it.")] == [name], text
    assert index.scan("This work is licensed under a Creative Commons Attribution 3.0 International License.") == []


def test_licences_by_brute_force():
    index = licenses.TemplateIndex(licenses.TEMPLATES)
    for name, text in licenses.TEMPLATES:
        assert dict(index.scan(f"Some words before.\n{text.upper()}\nAnd after."))[name] == 1.0
    assert index.scan(None) == index.scan("") == index.scan("The licence of a poet.") == []


def test_licences_inside_other_text():
    index = licenses.TemplateIndex(licenses.TEMPLATES)
    for name, text in licenses.TEMPLATES:
        comment = " *\n".join(f" * {line}\n" for line in ["Reads the settings of a user.", *text.split(", "), "Called once at the start."])
        for within in (f"See the docs. {text} Contributions are welcome by pull request.", f"see the docs {text} and more", comment, comment.replace("*", "#")):
            assert index.scan(within) == [(name, 1.0)]


def test_language_of_held_out_texts(docs, spark):
    r = random.Random(2)
    words = {"xx": "kala mika sato rino", "yy": "brunt strelk drungs welpt"}
    rows = [(i, " ".join(r.choice(words[lang].split()) for _ in range(8)), lang) for i, lang in enumerate(["xx", "yy"] * 60)]
    model = language.train(spark.createDataFrame(rows[:80], "doc_id long, text string, lang string"))
    frame = spark.createDataFrame([*rows[80:], (900, None, "und"), (901, "123 !", "und")], "doc_id long, text string, lang string")
    found = frame.select("lang", language.language_column(spark, frame["text"], model).alias("p")).collect()
    assert all(r["p"]["lang_pred"] == r["lang"] and 0 <= r["p"]["score"] <= 1 for r in found)


def test_toxicity_finds_the_sentence_behind_the_label(docs, spark):
    r = random.Random(3)
    clean = lambda: " ".join(r.choice("sun moon tree river stone".split()) for _ in range(6))
    rows = [(i, f"{clean()}. {clean()} grobnik {clean()}. {clean()}" if i % 2 else f"{clean()}. {clean()}") for i in range(200)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(150)], "doc_id long, toxic int")
    model = toxicity.train(docs(rows), labels)
    frame = docs([*rows[150:], (900, None), (902, "")])
    for row in frame.select("doc_id", toxicity.toxicity_column(spark, frame["text"], model).alias("t")).collect():
        assert (row["t"]["score"] >= 0.5) == (row["doc_id"] % 2 == 1)
        assert all("grobnik" in s for s in row["t"]["offending"])



def test_toxicity_in_scripts_without_spaces(docs, spark):
    r = random.Random(8)
    clean = lambda: "".join(r.choice("\u5929\u5730\u6c34\u706b\u5c71\u6708\u65e5\u6797") for _ in range(12)) + "\u3002"
    bad = "\u661f\u9f99\u8c37"  # stands for an insult, made up for the test
    rows = [(i, clean() + (clean()[:5] + bad + clean() if i % 2 else clean()) + clean()) for i in range(200)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(150)], "doc_id long, toxic int")
    model = toxicity.train(docs(rows), labels)
    frame = docs(rows[150:])
    for row in frame.select("doc_id", toxicity.toxicity_column(spark, frame["text"], model).alias("t")).collect():
        assert (row["t"]["score"] >= 0.5) == (row["doc_id"] % 2 == 1)
        assert [bad in s for s in row["t"]["offending"]] == [True] * (row["doc_id"] % 2)


def test_long_unspaced_texts_are_not_remembered():
    with open(byte_bpe.default_vocabulary(), "rb") as f:
        encoder = byte_bpe.Encoder(f.read())
    r = random.Random(2)
    texts = ["".join(r.choice("abcdefgh,;") for _ in range(3000)) for _ in range(20)] + ["few short words"]
    assert encoder.encode(texts) == [encoder.encode([text])[0] for text in texts]
    assert set(encoder.known) == {"few", " short", " words"}
