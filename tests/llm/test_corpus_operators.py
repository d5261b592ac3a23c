"""Operators over document tables against brute-force versions, and on odd rows. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
import time
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from moodstream.llm import shingle_join
from moodstream.llm.byte_bpe import SPLIT_PATTERN, TreeCodec, encode_texts, read_ranks
from moodstream.llm.components import stored
from moodstream.llm.contamination import drop_contaminated, find_contained
from moodstream.llm.html_text import extract_main_text, main_text
from moodstream.llm.language_id import fit_dictionaries, identify_language
from moodstream.llm.nearest import top_inner_products
from moodstream.llm.quality import fit_quality, score_quality
from moodstream.llm.repeated_passages import COVER, PERIOD, cover_prints, open_prints, remove_repeated, without_repeats
from moodstream.llm.secrets import find_secrets, p_random, redact_secrets, spans_text
from moodstream.llm.shingle_join import keep_one_each, near_duplicates
from moodstream.llm.url_rules import SiteRule, judge_urls

#: Columns that operators use inside; a caller's table may have them too.
CLASHING = ("a", "b", "entry", "group", "h", "item", "n", "root", "slice", "value", "words")


def words(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefghij", k=r.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    base, passage = words(1, 200), words(2, 120)
    near = base.split()
    near[100] = "changed"
    return [None, "", " \n\t ", "one two", "One  TWO", base, base, " ".join(near), words(3, 90) + " " + passage,
            passage + " " + words(4, 60), "x" * 1500, words(5, 30_000), "é" * 300 + " " + words(6, 20), words(7, 9) + " " + passage[50:600]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return rows.select("*", *[F.lit("kept").alias(c) for c in CLASHING])


def shingles(text: str | None) -> frozenset:
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return frozenset(tuple(found[i:i + 5]) for i in range(max(len(found) - 4, 1))) if found else frozenset()


def test_the_cover_meets_every_distance():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_repeated_passages_equal_brute_force(docs, texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + 400] for d in data for i in range(len(d) - 399))
    rows = {r["doc_id"]: r for r in remove_repeated(docs).collect()}
    assert len(rows) == len(texts)
    for i, d in enumerate(data):
        gone = bytearray(len(d))
        for at in range(len(d) - 399):
            if seen[d[at:at + 400]] > 1:
                gone[at:at + 400] = b"\1" * 400
        assert (rows[i]["n_bytes"], rows[i]["n_removed"]) == (len(d), sum(gone)), i
        assert rows[i]["n_spans"] == len(re.findall(b"\1+", bytes(gone)))
        assert rows[i]["a"] == "kept"


def test_a_slice_of_texts_takes_little_working_memory():
    texts = pa.chunked_array([[words(7000 + i % 300, 400) for i in range(900)]])
    tracemalloc.start()
    repeated = np.unique(cover_prints(texts, 400))
    found = open_prints(texts, 400, repeated, repeated)
    results = list(without_repeats(texts, 400, np.unique(np.concatenate([repeated, found]))))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [r[0] for r in results] == [len(t.as_py()) for t in texts]
    assert peak < 100 << 20


def test_near_duplicates_equal_brute_force(spark):
    r, rows = random.Random(5), []
    for k in range(12):
        text = words(100 + k, r.randint(3, 80)).split()
        for _ in range(6):
            copy = list(text)
            for _ in range(r.randint(0, 3)):
                copy[r.randrange(len(copy))] = r.choice("xyz")
            rows.append(" ".join(copy))
    rows += [None, "", "one two", "ONE two"]
    sets, group = [shingles(t) for t in rows], list(range(len(rows)))
    for i, x in enumerate(sets):
        for j in range(i):
            if x and 100 * len(x & sets[j]) >= 75 * len(x | sets[j]):
                group = [group[j] if g == group[i] else g for g in group]
    found = near_duplicates(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["n_shingles"] for r in found} == {i: len(s) for i, s in enumerate(sets)}
    by_group, wanted = defaultdict(set), defaultdict(set)
    for r in found:
        by_group[r["group"] if r["group"] is not None else f"none {r['doc_id']}"].add(r["doc_id"])
    for i, g in enumerate(group):
        wanted[g].add(i)
    assert sorted(map(sorted, by_group.values())) == sorted(map(sorted, wanted.values()))


def test_documents_that_share_a_passage_are_not_compared_in_pairs(spark, monkeypatch):
    compared = []

    def count_pairs(table, name):
        written = stored(table, name)
        compared.append(written.count() if name == "pairs" else 0)
        return written

    monkeypatch.setattr(shingle_join, "stored", count_pairs)
    passage = words(70, 234)
    rows = [(k, f"{passage} {words(71 + k, 70)}") for k in range(60)]
    rows.append((60, f"{rows[0][1]} more"))
    found = {r["doc_id"]: r["group"] for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[0] == found[60] and len(set(found.values())) == 60
    assert sum(compared) <= len(rows)


def test_one_near_duplicate_stays_with_its_columns(docs):
    kept = keep_one_each(docs, ["doc_id"])
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert {0, 1, 2, 3, 5} <= {r["doc_id"] for r in rows} and not {4, 6, 7} & {r["doc_id"] for r in rows}
    assert all(r[c] == "kept" for r in rows for c in CLASHING)


def test_contained_items_equal_brute_force(spark, docs, texts):
    items = [(1, words(2, 120)[:300]), (2, words(9, 40)), (3, None), (4, ""), (5, "one two"), (5, "one two"), (6, words(5, 50)),
             (7, " ".join(texts[5].split()[10:13]).upper()), (8, texts[5].split()[-1])]
    found = {(r["doc_id"], r["item_id"]) for r in
             find_contained(docs, spark.createDataFrame(items, "item_id long, text string"), ["doc_id"]).collect()}
    spaced = lambda t: f" {' '.join((t or '').lower().split())} "
    wanted = {(d, i) for i, t in items for d, text in enumerate(texts)
              if shingles(t) and (spaced(t) in spaced(text) if len(t.split()) < 5 else
                                  len(shingles(t) & shingles(text)) >= 0.75 * len(shingles(t)))}
    assert found == wanted and {(5, 7), (5, 8)} <= wanted
    kept = drop_contaminated(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert {r["doc_id"] for r in kept.collect()} == set(range(len(texts))) - {d for d, _ in wanted}


def test_secrets_are_found_and_redacted(spark):
    # These credentials are made up for the test.
    rows = [(1, 'é password = "abcdefghijkl" end'), (2, "Token: short"), (3, "AKIA" + "Q7" * 8), (4, "x " + "0f" * 9), (5, None), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r[0]: r[1] for r in find_secrets(docs, limits={}).select("doc_id", spans_text(F.col("secrets"))).collect()}
    assert found == {1: "assign:2:26", 2: "", 3: "access:0:20", 4: "hex:2:20", 5: "", 6: ""}
    hidden = {r["doc_id"]: r["text"] for r in redact_secrets(docs, limits={}).collect()}
    assert hidden == {1: 'é [redacted]" end', 2: "Token: short", 3: "[redacted]", 4: "x [redacted]", 5: None, 6: ""}


def test_random_strings_are_found_and_names_are_not(spark):
    r = random.Random(3)
    # Random strings made up for the test stand in for keys.
    keys = ["".join(r.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=40)) for _ in range(200)]
    names = [words(i, 12).replace(" ", "_")[:40] for i in range(200)]
    docs = spark.createDataFrame([(i, f"see {t} there") for i, t in enumerate(keys + names)], "doc_id long, text string")
    found = {r["doc_id"] for r in find_secrets(docs).where(F.size("secrets") > 0).collect()}
    assert len([i for i in found if i < 200]) >= 150 and len([i for i in found if i >= 200]) <= 15


def test_a_lone_long_random_string_is_found(spark):
    r = random.Random(12)
    # Random strings made up for the test stand in for keys; each is the only long string of its table.
    keys = ["".join(r.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=90)) for _ in range(60)]
    p = [x["p"] for x in spark.createDataFrame([(k,) for k in keys], "t string").select(p_random(F.col("t")).alias("p")).collect()]
    key = next(k for k, value in zip(keys, p, strict=True) if 0.1 < value < 0.45)
    docs = spark.createDataFrame([(1, f"see {key} there"), (2, "see " + "abcdefghij" * 9)], "doc_id long, text string")
    assert {x["doc_id"]: x["text"] for x in redact_secrets(docs).collect()} == {1: "see [redacted] there", 2: "see " + "abcdefghij" * 9}


def test_tokens_equal_the_library(spark, docs, texts):
    import tiktoken
    codec = TreeCodec(read_ranks(), leaf_chars=64)
    whole = tiktoken.Encoding("whole", pat_str=SPLIT_PATTERN, mergeable_ranks={t: r for r, t in codec.token_bytes.items()}, special_tokens={})
    for text in [t for t in texts if t] + ["  \n\n  a" * 90, "it's 12345 " * 60, "ab" * 700, "漢字" * 300, "!?" * 400, " " * 900]:
        ids = codec.encode(text)
        assert ids == whole.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()
    for r in encode_texts(docs).collect():
        assert bytes(r["tokens"]["decoded"]) == (texts[r["doc_id"]] or "").encode()
        assert r["tokens"]["n_tokens"] * 4 == len(r["tokens"]["ids"])


def test_languages_of_held_out_texts(spark):
    sounds = {"aa": ["the", "and", "tion", "ing", "wh"], "bb": ["sch", "ung", "keit", "ü", "ein"], "cc": ["ção", "que", "mente", "os", "ado"]}
    r = random.Random(1)
    text = lambda lang: " ".join("".join(r.choices(sounds[lang], k=r.randint(1, 3))) for _ in range(60))
    rows = [(i, text(lang), lang) for i, lang in enumerate(list(sounds) * 60)]
    docs = spark.createDataFrame(rows + [(900, None, "aa"), (901, "12 34 ! ½ ²", "aa"), (902, "", None)], "doc_id long, text string, lang string")
    found = identify_language(docs.where("doc_id >= 90"), fit_dictionaries(docs.where("doc_id < 90"))).collect()
    assert all(r["language"]["lang"] == ("und" if r["doc_id"] >= 900 else r["lang"]) for r in found)
    assert all(0 <= r["language"]["score"] <= 1 for r in found)


def test_rules_judge_urls(spark):
    rules = [SiteRule("allow", "org"), SiteRule("block", "example.org", "/es/"), SiteRule("block", "com", "/de/")]
    wanted = {"https://a.Example.ORG/es/1?x": ("example.org/es/", "block"), "http://example.org/en": ("org/", "allow"),
              "http://b.com/de/x": ("com/de/", "block"), "http://b.com/DE/x": (None, "allow"), "b.org/es/": (None, "allow"),
              "http://my-casino.net/": (None, "block"), "": (None, "allow"), None: (None, "allow"), "http://borg/": (None, "allow")}
    rows = spark.createDataFrame([(u, "x") for u in [*wanted, "http://b.com/de/x"]], "url string, site string")
    found = judge_urls(rows, rules).collect()
    assert len(found) == len(wanted) + 1
    assert all((r["rule"], r["verdict"]) == wanted[r["url"]] for r in found)


def test_the_article_of_a_page(spark):
    page = ("<html><head><title>T</title></head><body><nav><a href=x>Menu</a></nav><article><h1>A &amp; B</h1><p>First,  of\nall, this.</p>"
            "<p>Then <b>more</b></p><script>no()</script></article><div class='comments'><p>I say, no, never.</p></div><footer>End</footer></body></html>")
    assert main_text(page) == "A & B First, of all, this. Then more"
    pages = spark.createDataFrame([(page,), (None,), ("",), ("<" * 3000,), ("<div>" * 5000 + "deep, text",)], "html string")
    assert extract_main_text(pages).count() == 5
    assert main_text(None) == main_text("") == ""


def test_whole_articles_are_kept():
    part = lambda k: f"<p>Part {k} says this, that, and more of it, at some length.</p>" * 3
    text = lambda k: " ".join([f"Part {k} says this, that, and more of it, at some length."] * 3)
    side = "<div class='sidebar'><p>Aside, briefly.</p></div>"
    assert main_text(f"<body><div class='layout has-sidebar'><article>{part(1)}</article>{side}</div></body>") == text(1)
    assert main_text(f"<body><div class='layout has-sidebar'><div>{part(1)}</div>{side}</div></body>") == text(1)
    assert main_text(f"<body><article>{part(1)}</article><div class='comments'>{part(2) * 9}</div></body>") == text(1)
    sections = "".join(f"<section><div>{part(k)}</div></section>" for k in range(3))
    assert main_text(f"<body><div>{sections}</div></body>") == " ".join(text(k) for k in range(3))


def test_a_named_wrapper_keeps_its_article():
    article = "<p>The river rose again, and the town, tired of it, built a wall.</p>" * 14
    blurb = "<div>" + "We write about towns, rivers and walls. " * 10 + "</div>"
    text = " ".join(["The river rose again, and the town, tired of it, built a wall."] * 14)
    assert main_text(f"<body><div class='layout has-sidebar'><article>{article}</article></div>{blurb}</body>") == text
    comments = f"<div class='comments'><article>{article * 2}</article></div>"
    assert main_text(f"<body><div class='layout has-sidebar'><article>{article}</article></div>{comments}</body>") == text
    assert main_text(f"<body><div class='has-comments'><article>{article}</article></div>{blurb}</body>") == text


def test_broken_markup_is_read_once():
    start = time.process_time()
    pieces = ("<div>", "</section>", '<p "', "<a ", "<b>", "</i>", '<a href="x> ', "<a b='\">", "<!--", "<script", "<div></div>", "<header>")
    for first in pieces:
        for then in pieces:
            main_text(first * 20_000 + then * 20_000)
    assert main_text("<div>" * 100_000 + "</section>" * 60_000 + "text, at last") == "text, at last"
    assert time.process_time() - start < 100  # quadratic time would take hours


def test_odd_tags():
    assert main_text("<p title='a > b'>One, two</p><p class=\"x>three</p>") == "One, two three"
    assert main_text("<div>5 < 6, and 7 > 6") == "5 < 6, and 7 > 6"
    assert main_text("<p>One, two<a href='x") == "One, two"


def test_nearest_vectors_equal_brute_force(spark):
    r = random.Random(8)
    rows = [(i, [r.uniform(-1, 1) for _ in range(6)]) for i in range(150)] + [(200 + i, [0.5] * 6) for i in range(40)]
    odd = [(300, None), (350, [None] * 6), (400, [float("nan")] * 6), (450, [float("inf")] * 6)]
    found = defaultdict(list)
    for x in top_inner_products(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0).orderBy("rank").collect():
        found[x["query_id"]].append((x["vec_id"], x["score"]))
    scaled = {i: [int(256 * x // 1) for x in v] for i, v in rows}
    for q in (i for i in scaled if i % 50 == 0):
        scores = sorted((-sum(x * y for x, y in zip(scaled[q], v, strict=True)), i) for i, v in scaled.items() if i != q)
        assert found.pop(q) == [(i, -s) for s, i in scores[:5]]
    assert not found


def test_quality_of_held_out_documents(spark):
    r = random.Random(4)
    rows = []
    for i in range(900):
        text = words(1000 + i, 60)
        if i % 3 == 1:
            text = " ".join("".join(r.choices("#$%&*+=<>@", k=6)) for _ in range(40))
        elif i % 3 == 2:
            text = text[:150] + " you idiot and stupid loser, pathetic trash " + text[150:]
        rows.append((i, text))
    docs = spark.createDataFrame(rows + [(2000, None), (2001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 != 1), int(i % 3 == 2)) for i in range(600)] + [(5, None, None)], "doc_id long, quality int, toxic int")
    found = {r["doc_id"]: r["quality_scores"]["accepted"] for r in score_quality(docs, fit_quality(docs, labels)).collect()}
    assert found[2000] and found[2001]
    right = sum(found[i] == (i % 3 == 0) for i in range(600, 900))
    assert right >= 285


def test_a_long_clean_document_is_accepted(spark):
    r = random.Random(6)
    ordinary, rude = words(50, 400).split(), [w + "x" for w in words(51, 20).split()]

    def text(n: int, share: float) -> str:
        return " ".join(r.choice(rude if r.random() < share else ordinary) for _ in range(n))

    rows = [(i, text(80, 0.15 if i % 4 == 0 else 0.004)) for i in range(800)]
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(800)], "doc_id long, quality int, toxic int")
    model = fit_quality(spark.createDataFrame(rows, "doc_id long, text string"), labels)
    long = [(1, text(40_000, 0.004)), (2, text(20_000, 0.004) + " " + text(80, 0.3) + " " + text(20_000, 0.004))]
    found = score_quality(spark.createDataFrame(long, "doc_id long, text string"), model).collect()
    assert {r["doc_id"]: r["quality_scores"]["accepted"] for r in found} == {1: True, 2: False}


def test_unreviewed_documents_train_the_scorer_too(spark):
    rude = " you idiot and stupid loser, pathetic trash "
    rows = [(i, words(5000 + i, 60) + (rude if i % 5 == 0 else "")) for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    # The reviewers have seen 124 documents, four of them toxic: too few to learn from alone.
    labels = spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(150) if i % 5 or i < 20], "doc_id long, quality int, toxic int")
    found = {r["doc_id"]: r["quality_scores"]["accepted"] for r in score_quality(docs, fit_quality(docs, labels)).collect()}
    assert sum(found[i] == (i % 5 > 0) for i in range(1000)) >= 990


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for found in (remove_repeated(none), near_duplicates(none), find_contained(none, items, ["doc_id"]), find_secrets(none), encode_texts(none),
                  identify_language(none, fit_dictionaries(none.withColumn("lang", F.lit("aa")))), score_quality(none, fit_quality(none, labels))):
        assert found.count() == 0
    assert drop_contaminated(docs, items).count() == docs.count()
