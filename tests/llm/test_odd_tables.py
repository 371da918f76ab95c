"""Empty tables, nulls, repeated rows and columns whose names the operators use themselves."""

import pytest
from pyspark.sql import functions as F

from textmill.llm import byte_bpe, decontamination, html_text, licenses, line_dedup, simhash, toxicity, url_filter

#: Names of columns that the operators add or use on the way.
TAKEN = (
    "_id _version _toxicity _cut _found _row version repeats fp root component_id fingerprint key size place hash first_id "
    "n_words spans matched_items item_id toxic score part lead common best"
).split()

PASSAGE = " ".join(f"Sentence number {n} of the shared passage says this." for n in range(8))
ITEM = "one two three four five six seven eight nine ten eleven"
ROWS = [
    (1, f"First. {PASSAGE}"), (2, f"Other words before. {PASSAGE}"), (2, f"Other words before. {PASSAGE}"), (3, None), (None, None),
    (None, "No id here."), (4, ""), (5, f"Before {ITEM} after."), (6, "word " * 50_000), (7, "A grobnik stands here."),
]


@pytest.fixture
def crowded(docs):
    """Documents with a column of every taken name, holding the row's own mark."""

    def make(rows):
        frame = docs(rows)
        mark = F.concat_ws("|", F.lit("mark"), F.coalesce(F.col("doc_id").cast("string"), F.lit("none")))
        return frame.select("*", *[mark.alias(c) for c in TAKEN])

    return make


def stages(spark):
    items = spark.createDataFrame([("a", ITEM), (None, None)], "item_id string, text string")
    labels = spark.createDataFrame([(7, 1), (1, 0), (2, 0), (None, 1), (3, None)], "doc_id long, toxic int")
    return {
        "toxicity": lambda d: toxicity.drop_toxic(d, labels),
        "lines": lambda d: line_dedup.drop_repeated_lines(d).select(d.columns),
        "near duplicates": simhash.keep_one_of_each,
        "benchmark": lambda d: decontamination.remove_matches(d, items),
        "tokens": lambda d: byte_bpe.encode_documents(d).select(d.columns),
    }


@pytest.mark.parametrize("name", ["toxicity", "lines", "near duplicates", "benchmark", "tokens"])
def test_other_columns_stay_as_they_are(spark, crowded, name):
    frame = crowded(ROWS)
    out = stages(spark)[name](frame)
    assert out.columns == frame.columns
    rows = out.collect()
    assert rows and all(r[c] == f"mark|{'none' if r['doc_id'] is None else r['doc_id']}" for r in rows for c in TAKEN)
    if name in ("lines", "benchmark", "tokens"):
        assert sorted(str(r["doc_id"]) for r in rows) == sorted(str(i) for i, _ in ROWS)


@pytest.mark.parametrize("name", ["toxicity", "lines", "near duplicates", "benchmark", "tokens"])
def test_an_empty_table_stays_empty(spark, crowded, name):
    frame = crowded([])
    out = stages(spark)[name](frame)
    assert out.columns == frame.columns and out.count() == 0


def test_operators_on_pages_and_texts_keep_every_row(spark, docs):
    pages = spark.createDataFrame([(1, None, None), (1, None, None), (2, "", ""), (None, "http://a.com/x", "<p>One, two.</p>")], "page_id long, url string, html string")
    pages = pages.withColumns({c: F.lit("other") for c in ("host", "path", "rule", "verdict", "suffix", "digest", "prefix", "text")})
    rules = spark.createDataFrame([(None, None, "block"), ("com", "/", "allow")], "host string, path string, verdict string")
    assert url_filter.judge(pages, rules).count() == 4
    assert url_filter.judge(pages.limit(0), rules).count() == 0
    assert sorted(r["text"] for r in html_text.extract_pages(pages).collect()) == ["", "", "", "One, two."]
    texts = docs(ROWS)
    found = texts.select(licenses.license_column(spark, F.col("text"), [*licenses.TEMPLATES, ("", ""), ("none", "")]).alias("found"))
    assert found.count() == len(ROWS) and found.where(F.size("found") > 0).count() == 0
