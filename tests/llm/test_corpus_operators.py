"""Operators that compare documents with each other, against brute force on made-up rows."""

import hashlib
import random
import tracemalloc

import numpy as np

from textmill.llm import fingerprints, line_dedup, simhash, url_filter
from textmill.llm.components import connected_components


def test_components_of_random_links(spark):
    r = random.Random(4)
    links = [(r.randrange(120), r.randrange(120)) for _ in range(80)] + [(i, i + 1) for i in range(200, 260)]
    root = {n: n for pair in links for n in pair}
    for _ in root:
        for u, v in links:
            root[u] = root[v] = min(root[u], root[v])
    found = dict(connected_components(spark.createDataFrame(links, "u long, v long")).collect())
    assert all(found.get(n, n) == low for n, low in root.items())


def test_near_duplicates_equal_all_pairs(docs):
    r = random.Random(6)
    base = [[r.choice("abcdefghijklmnop") * r.randint(1, 3) for _ in range(r.randint(1, 60))] for _ in range(40)]
    texts = [None, "", *[" ".join(b) for b in base for _ in range(2)]]
    for b in base:
        for _ in range(4):
            words = list(b)
            words[r.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    prints = [simhash.fingerprint(t) % 2**64 for t in texts]
    group = list(range(len(texts)))
    for _ in range(12):
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 3)
    rows = simhash.near_duplicates(docs(list(enumerate(texts)))).collect()
    assert {r["doc_id"]: (int(r["fingerprint"], 16), r["component_id"]) for r in rows} == dict(enumerate(zip(prints, group, strict=True)))
    kept = simhash.keep_one_of_each(docs(list(enumerate(texts)))).collect()
    assert {r["doc_id"] for r in kept} == set(group)


def test_crowded_groups_are_divided_without_loss(docs, monkeypatch):
    monkeypatch.setattr(simhash, "GROUP_LIMIT", 2)
    prints = [0, 1, 3, 7, 15, 31, 2**40 + 2**41 + 2**42 + 2**43]
    frame = docs([(p, "") for p in prints]).withColumnRenamed("doc_id", "fp")
    found = dict(connected_components(simhash.near_links(frame)).collect())
    assert {p: found.get(p, p) for p in prints} == {p: 0 if p < 32 else p for p in prints}


def test_edited_texts_follow_the_order_of_ids(docs):
    texts = {i * 7 % 101: "text %d " % i * (i % 9) for i in range(101)}
    ids = sorted(texts, reverse=True)
    rows = fingerprints.compare_with_edits(docs(list(texts.items()))).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]]
        following = texts[ids[(ids.index(row["doc_id"]) + 1) % len(ids)]]
        third = len(text) // 3
        edited = text[: len(text) - third] + following[:third]
        assert row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert row["near_next"] == fingerprints.likeness(fingerprints.sketch(text), fingerprints.sketch(following))
    assert fingerprints.compare_with_edits(docs([])).count() == 0


def test_repeated_passage_stays_in_the_first_document_only(docs):
    passage = " ".join(f"Sentence number {n} of the shared passage says this." for n in range(8))
    rows = [(3, f"own words of three {passage} More of three."), (1, f"First. {passage}"), (2, "Nothing shared here at all."), (4, None), (5, "")]
    left = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(docs(rows)).collect()}
    assert passage in left[1] and left[2] == rows[2][1] and left[4] is None and left[5] == ""
    assert "number 3" not in left[3] and left[3].startswith("own words of three") and left[3].endswith("More of three.")


def test_text_between_repeated_lines_stays(docs):
    head, foot = (" ".join(f"{w}{n}" for n in range(12)) for w in ("head", "foot"))
    bodies = ["\u5929\u6c14\u5f88\u597d\u3002" * 40, "a\tb\tc\n" * 30, "\n".join(f"item {n}" for n in range(50))]
    rows = [(n, f"{head}\n{body}\n{foot}") for n, body in enumerate(["First.", *bodies])]
    left = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(docs(rows)).collect()}
    assert all(body.strip() in left[n] for n, body in enumerate(bodies, 1))


def test_common_lines_stay_unless_one_document_has_them_together(docs):
    lines = [f"Common line {n} has a few words of its own." for n in range(6)]
    rows = [(n, f"{line}\nOnly document {n} says this.") for n, line in enumerate(lines)]
    rows += [(10, "\n".join(lines)), (11, "\n".join(reversed(lines))), (12, "\n".join(["New.", *lines[2:], "End."]))]
    left = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(docs(rows)).collect()}
    assert left == dict(rows) | {12: "New.\nEnd."}


def test_alignment_finds_all_common_blocks():
    r = random.Random(3)
    for _ in range(300):
        passages = [[100 * k + n for n in range(r.randint(1, 5))] for k in range(1, 5)]
        own = iter(range(1000, 2000))
        earlier, later, wanted = [], [], set()
        for passage in r.sample(passages, 4):
            earlier += [next(own), *passage]
        for passage in r.sample(passages, r.randint(0, 4)):
            later += [next(own), *passage]
            wanted |= {len(later) - k for k in range(1, len(passage) + 1)} if len(passage) >= 3 else set()
        blocks = line_dedup.common_blocks(earlier, later, [7] * len(later), 20)
        found = {place for a, b in blocks for place in range(a, b)}
        assert found >= wanted and all(later[place] < 1000 for place in found) and (wanted or not found)
        pairs = line_dedup.align(earlier, later)
        assert pairs == sorted(pairs) and all(earlier[y] == later[x] for x, y in pairs)
        assert [y for _, y in pairs] == sorted({y for _, y in pairs})


def test_short_lines_beside_a_repeated_passage_go_too(docs):
    passage = " ".join(f"word{n}" for n in range(30))
    head, foot = "Read our news every day.", "Terms of use apply here."
    rows = [(n, f"{head}\nText {n}.\n{passage}\nMore {n}.\n{foot}") for n in range(3)] + [(3, f"{head}\nOther text.")]
    left = {r["doc_id"]: r["text"].split() for r in line_dedup.drop_repeated_lines(docs(rows)).collect()}
    assert left == {0: rows[0][1].split(), 1: ["Text", "1.", "More", "1."], 2: ["Text", "2.", "More", "2."], 3: rows[3][1].split()}


def test_repeated_lists_and_scripts_without_spaces_are_found(docs):
    han, thai = ("".join(chr(start + n * 7 % 40) for n in range(150)) for start in (0x4E00, 0x0E01))
    passages = [
        "\n".join(f"item {n}" for n in range(40)), "\n".join(f"{n}\t{n * n}" for n in range(40)),
        "\u3002".join(han[n : n + 15] for n in range(0, 150, 15)) + "\u3002", " ".join(thai[n : n + 15] for n in range(0, 150, 15)),
    ]
    rows = [(n, f"{own}\n{p}") for n, (own, p) in enumerate((own, p) for own in ("One.", "The other\none.") for p in passages)]
    left = {r["doc_id"]: r["text"].strip() for r in line_dedup.drop_repeated_lines(docs(rows)).collect()}
    assert left == dict(rows[:4]) | {n: "The other\none." for n in range(4, 8)}
    # A passage inside a paragraph, without white space around it.
    inside = [(1, passages[2]), (2, f"\u65b0\u3002{passages[2]}\u5b8c")]
    assert {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(docs(inside)).collect()} == {1: passages[2], 2: "\u65b0\u3002\u5b8c"}


def test_longest_rule_wins(spark):
    urls = {
        "https://www.example.com/en/1": ("example.com/en/", "block"), "http://a.www.example.com/en/": ("www.example.com/en/", "allow"),
        "https://EXAMPLE.com/fr?x=/en/": ("com/", "allow"), "http://b.net/es/1#f": ("net/es/", "block"), "http://b.net/es": (None, "allow"),
        "https://x.com": (None, "allow"), "no address": (None, "allow"), None: (None, "allow"),
    }
    urls["https://www.example.com/en/1"] = ("www.example.com/en/", "allow")
    urls["https://m.example.com/en/1"] = ("example.com/en/", "block")
    rules = spark.createDataFrame(url_filter.CRAWL_RULES, "host string, path string, verdict string")
    pages = spark.createDataFrame([(u,) for u in urls] * 2, "url string")
    rows = url_filter.judge(pages, rules).collect()
    assert len(rows) == 2 * len(urls) and all((r["rule"], r["verdict"]) == urls[r["url"]] for r in rows)


def test_rules_equal_a_search_through_all_of_them(spark):
    r = random.Random(9)
    hosts = ["com", "a.com", "b.a.com", "x.b.a.com", "net", ""]
    paths = ["", "/", "/a", "/a/", "/a/b/", "/a/b/c", "//", "/b/a/b/"]
    rules = [(h, p, r.choice(["allow", "block"])) for h in hosts for p in paths if r.random() < 0.4]
    urls = [f"http://{r.choice(hosts)}{r.choice(paths)}{r.choice(['', 'a', 'b/c', '/b/'])}" for _ in range(300)]
    deep = "http://b.a.com" + "/a" * 30_000
    frame = spark.createDataFrame([(u,) for u in [*urls, deep]], "url string")
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    for row in url_filter.judge(frame, table).collect():
        host, path = row["host"], row["path"]
        fits = [x for x in rules if (host == x[0] or host.endswith("." + x[0]) and x[0]) and path.startswith(x[1])]
        best = max(fits, key=lambda x: (len(x[0] + x[1]), len(x[0]), x[2] == "block"), default=(None, None, "allow"))
        assert (row["rule"], row["verdict"]) == (best[0] + best[1] if fits else None, best[2])
    assert url_filter.judge(frame, table.limit(0)).where("verdict = 'allow' and rule is null").count() == 301


def test_a_full_simhash_group_needs_little_memory():
    members = np.random.default_rng(1).integers(-(2**63), 2**63, simhash.GROUP_LIMIT)
    members[1::2] = members[::2] ^ 1
    tracemalloc.start()
    found, lowest = simhash.linked_in_group(members, 3)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert dict(zip(found.tolist(), lowest.tolist())) == {max(a, b): min(a, b) for a, b in members.reshape(-1, 2).tolist()}
    assert peak < 64e6
