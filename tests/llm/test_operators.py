"""Corpus operators on small tables with nulls, empty texts, repeated rows and clashing columns.

All texts, labels and credentials here are made up for the tests.
"""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadpulse.llm.additive_model import train
from roadpulse.llm.components import connected_components
from roadpulse.llm.decontamination import covered, find_benchmark_text
from roadpulse.llm.fertility import judge_fertility
from roadpulse.llm.html_text import extract_main_text, main_text
from roadpulse.llm.language_model import fill_block, levels, read_levels, score_texts
from roadpulse.llm.mixing import rake, sample_to_targets
from roadpulse.llm.near_duplicates import near_duplicate_components
from roadpulse.llm.passages import remove_repeated_passages
from roadpulse.llm.quality import score_quality, train_quality
from roadpulse.llm.secrets import find_secrets, labelled_strings, redacted, train_ratios
from roadpulse.llm.url_filter import judge_urls
from tests.conftest import data_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_words string"


def made_up_texts() -> list[tuple]:
    """Random sentences, copies with a few changed words, a shared passage, and odd rows."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(300)]
    passage = rng.choices(words, k=30)
    rows = []
    for i in range(60):
        text = rng.choices(words, k=rng.randint(30, 200))
        if i % 5 == 0:
            text[10:10] = passage
        rows.append(text)
        for _ in range(i % 4):
            copy = list(text)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append(copy)
    texts = [" ".join(x) for x in rows] + [None, "", " \n\t", "one", "One", "one two three", "a b c d e", "x " * 3000]
    out = [(i, text, "en" if i % 3 else None, f"s{i % 4}", "clash") for i, text in enumerate(texts)]
    return out + [out[0], out[0], (None, texts[1], None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_texts(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text: str | None) -> list[str]:
    return (text or "").split()


def test_near_duplicates_equal_brute_force(docs, no_docs):
    rows = [x for x in made_up_texts() if x[0] is not None]
    sets = {}
    for doc_id, text, *_ in rows:
        words = words_of(text and text.lower())
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if a < b and group[a] != group[b] and 100 * len(x & y) >= 80 * len(x | y) > 0:
                    low, high = sorted((group[a], group[b]))
                    group = {i: low if g == high else g for i, g in group.items()}
        break
    found = near_duplicate_components(docs).collect()
    assert len(found) == docs.count()
    assert {x["doc_id"]: (x["n_shingles"], x["component_id"]) for x in found if x["doc_id"] is not None} == {
        i: (len(sets[i]), group[i]) for i in sets}
    assert near_duplicate_components(no_docs).count() == 0


def test_components_follow_long_chains(spark):
    links = spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(links).collect()
    assert {x["node"] for x in found} == set(range(41)) and {x["component"] for x in found} == {0}
    assert connected_components(links.limit(0)).count() == 0


def test_passages_equal_brute_force(docs, no_docs):
    seen, expected = {}, {}
    for doc_id, text in sorted({(x[0] if x[0] is not None else -1, x[1]) for x in made_up_texts()}, key=lambda x: x[0]):
        words, hit = words_of(text), set()
        for i in range(len(words) - 19):
            if seen.setdefault(tuple(words[i:i + 20]), (doc_id, i)) != (doc_id, i):
                hit.update(range(i, i + 20))
        expected[doc_id] = " ".join(x for i, x in enumerate(words) if i not in hit)
    found = remove_repeated_passages(docs).collect()
    assert {-1 if x["doc_id"] is None else x["doc_id"]: x["kept"] for x in found} == expected
    assert len(found) == docs.count() and any(x["n_removed"] for x in found)
    assert remove_repeated_passages(no_docs).count() == 0


def test_benchmark_search_equals_brute_force(spark, docs, no_docs, monkeypatch):
    texts = [x[1] for x in made_up_texts()]
    items = [(1, " ".join(words_of(texts[0])[5:40])), (2, "one two"), (3, None), (4, ""), (None, " ".join(words_of(texts[3])[:20])), (1, texts[6])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = [(i, tuple(w[j:j + 13])) for i, t in items for w in [words_of(t)] for j in range(max(1, len(w) - 12)) if w]
    for pass_bytes in (1 << 20, 100):
        monkeypatch.setattr("roadpulse.llm.decontamination.PASS_BYTES", pass_bytes)
        found = find_benchmark_text(docs, benchmark, ["doc_id", "text", "n_words"])
        assert found.columns == ["doc_id", "text", "n_words", "hit_spans", "item_ids"]
        for row in found.withColumn("hits", covered(F.col("hit_spans"))).collect():
            words, hit, ids = words_of(row["text"] and row["text"].lower()), set(), set()
            for item, window in windows:
                for i in range(len(words) - len(window) + 1):
                    if tuple(words[i:i + len(window)]) == window:
                        hit.update(range(i, i + len(window)))
                        ids |= {str(item)} - {"None"}
            assert (row["n_words"], row["hits"], set(row["item_ids"])) == (len(words), len(hit), ids)
    assert find_benchmark_text(docs, benchmark.limit(0), ["doc_id"]).where("size(hit_spans) > 0").count() == 0
    assert find_benchmark_text(no_docs, benchmark, ["doc_id"]).count() == 0


def test_language_model_keeps_exact_base_and_beats_it(docs, no_docs):
    tokens = {x[0]: [*words_of(x[1] and x[1].lower()), None] for x in made_up_texts()}
    counts = Counter(t for x in made_up_texts() for t in tokens[x[0]])
    total, kinds = sum(counts.values()), len(counts)
    found = score_texts(docs, docs).collect()
    assert len(found) == docs.count()
    for row in found:
        own = tokens[row["doc_id"]]
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (kinds + 1))) for t in own)
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(own), len(own), total)
        assert row["base_score"] == pytest.approx(base)
    assert sum(x["score"] for x in found) > sum(x["base_score"] for x in found)
    assert all(x["n_known"] == 0 and x["base_score"] == pytest.approx(0, abs=1e-6) for x in score_texts(docs, no_docs).collect())


def test_language_model_knows_pairs_seen_once(spark):
    words = [f"w{i}" for i in range(200)]
    texts = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(reversed(words)))], "doc_id long, text string")
    known, unseen = (x["score"] for x in score_texts(texts, texts.where("doc_id = 1")).orderBy("doc_id").collect())
    assert known > unseen + 100
    again = score_texts(texts, F.col("doc_id") == 1).orderBy("doc_id").collect()
    assert [x["score"] for x in again] == pytest.approx([known, unseen])


@pytest.mark.parametrize("size", [100, 400_000])
def test_count_filter_errs_as_rarely_at_any_size(size):
    keys = np.random.default_rng(2).integers(0, 2**63, 2 * size, dtype=np.uint64)
    counts = np.arange(size) % 50 + 1
    bits, highest = fill_block(keys[:size], counts), int(levels(counts).max())
    assert (read_levels(bits, keys[:size], highest) >= levels(counts)).all()
    assert (read_levels(bits, keys[size:], highest) > 0).mean() < 0.03


def test_additive_model_learns_an_interaction():
    rng = np.random.default_rng(1)
    features = rng.uniform(-1, 1, (4000, 3))
    labels = ((features[:, 0] > 0) ^ (features[:, 1] > 0)).astype(float)
    model = train(features[:3000], labels[:3000])
    assert ((model.score(features[3000:]) > 0.5) == labels[3000:]).mean() > 0.9


def test_quality_scores_held_out_texts(spark, docs, no_docs):
    junk = docs.withColumn("text", F.regexp_replace("text", " ", "### ")).withColumn("doc_id", F.col("doc_id") + 1000)
    both = docs.where("length(text) > 100").unionByName(junk.where("length(text) > 100"))
    labels = both.where("doc_id % 3 > 0").selectExpr("doc_id", "cast(doc_id < 1000 as int) as quality")
    scores = score_quality(both, train_quality(both, labels), ["doc_id"]).where("doc_id % 3 = 0").collect()
    assert scores and all((x["score"] > 0.5) == (x["doc_id"] < 1000) for x in scores)
    model = train_quality(no_docs, labels)
    assert {x["score"] for x in score_quality(docs, model, ["doc_id"]).collect()} == {0.5}


def test_secrets_have_their_places_and_models_find_others(spark, docs):
    rng = random.Random(3)
    secret = lambda n: "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=n))
    samples = [(secret(30), True) for _ in range(300)] + [("connectionManagerFactoryBuilder"[i % 9:], False) for i in range(300)]
    ratios = train_ratios(spark.createDataFrame(samples, "value string, random boolean"))
    lone = secret(40)
    text = f'é Password: "hunter2hunter2" secret=token:abcdefghijk AKIA{"Q" * 14} {"0af" * 12} {lone} connectionManagerFactoryBuilderFactory'
    rows = spark.createDataFrame([(1, text, "clash"), (2, None, None), (3, "", "x")], "doc_id long, text string, secrets string")
    found = {x["doc_id"]: x for x in find_secrets(rows, ratios, ["doc_id", "text", "secrets"]).withColumn(
        "clean", redacted(F.col("text"), F.col("secrets"))).collect()}
    assert [(x["kind"], text[x["start"]:x["end"]]) for x in found[1]["secrets"]] == [
        ("assign", 'Password: "hunter2hunter2'), ("access", "AKIA" + "Q" * 14), ("hex", "0af" * 12), ("random", lone)]
    assert found[1]["clean"] == 'é [secret]" secret=token:abcdefghijk [secret] [secret] [secret] connectionManagerFactoryBuilderFactory'
    assert found[2]["secrets"] == found[3]["secrets"] == [] and found[2]["clean"] is None
    assert set(train_ratios(labelled_strings(docs.limit(0)))) == {0.0}


def test_raking_meets_all_marginals(docs, no_docs):
    cells = {("a", "x"): 100.0, ("a", "y"): 10.0, ("b", "x"): 5.0, ("b", "y"): 50.0, ("c", "x"): 0.0}
    factors = rake(cells, [{"a": 0.3, "b": 0.7}, {"x": 0.5, "y": 0.5}])
    weight = {cell: factors[cell] * cells[cell] for cell in factors}
    share = lambda axis, name: sum(x for cell, x in weight.items() if cell[axis] == name) / sum(weight.values())
    assert share(0, "a") == pytest.approx(0.3) and share(1, "x") == pytest.approx(0.5)
    assert sample_to_targets(docs, ["doc_id", "text"], fraction=1.0).count() == docs.count()
    assert sample_to_targets(no_docs, ["doc_id"]).count() == 0


def test_each_of_many_sources_meets_its_target(spark):
    rows = [(i, f"{i} " + "word " * 99, "en", f"s{i % 80}" if i < 4000 else "large") for i in range(12000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    lifted = {x["stratum_source"]: x["probability"] for x in sample_to_targets(docs, []).collect()}
    assert len(lifted) == 81 and min(lifted[f"s{i}"] for i in range(80)) > 2 * lifted["large"]
    targets = [{f"s{i}": 1 / 80 for i in range(80)}, {"en": 1.0}, {"short prose": 0.5, "prose": 0.5}]
    found = {x["stratum_source"] for x in sample_to_targets(docs, [], 0.2, targets).collect()}
    assert found == {f"s{i}" for i in range(80)}


def test_tokenizer_rules_judge_odd_rows(docs, no_docs):
    found = {x["doc_id"]: x for x in judge_fertility(docs, ["doc_id", "n_words"]).collect()}
    repeated = next(x[0] for x in made_up_texts() if x[1] and x[1].startswith("x x"))
    assert found[repeated]["base_failed"] and found[repeated]["n_repeat_words"] == 3000
    assert any(x["kept"] for x in found.values()) and not any(x["kept"] and x["base_failed"] for x in found.values())
    assert judge_fertility(no_docs, ["doc_id"]).count() == 0


def test_tokenizer_rules_reject_junk_at_any_share(spark):
    rng = random.Random(5)
    letters = "abcdefghijklmnopqrstuvwxyz"
    junk = lambda: " ".join("".join(rng.choices(letters, k=rng.randint(3, 9))) for _ in range(120))  # made up: random letters
    common = ("the people of this town have often said that their old bridge should be closed while workers look for damage and "
              "children walk home from school along another road which takes them past many shops before evening comes").split()
    prose = lambda: " ".join(rng.choices(common, k=120))
    for bad in (2, 35):
        rows = [(i, junk() if i < bad else prose(), "en", "clash") for i in range(100)]
        docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, kept string")
        assert {x["doc_id"] for x in judge_fertility(docs, ["doc_id", "kept"]).where("not kept").collect()} == set(range(bad))


LONG = " ".join(["Long sentence of an article."] * 5)


@pytest.mark.parametrize("page, text", [
    (f'<div class="layout has-sidebar"><article><p>{LONG}</p></article></div>', [LONG]),
    (f"<article><p>{LONG}</p></article><p>a</p><p>b</p><p>c</p><p>d</p><article><p>{LONG}</p></article>", [LONG, *"abcd", LONG]),
    (f"<div title=it's><p title=\"5\" tall\">{LONG}</p></div>", [LONG]),
    (f"<p>{LONG}</p><ul>{'<li>item</li>' * 8}</ul><p>{LONG}</p><p>{LONG}</p>", [LONG, *["item"] * 8, LONG, LONG]),
    (f"<form><article><h1>Head</h1><p>{LONG}</p></article></form>", ["Head", LONG]),
    (f"<div><h1>Head</h1><p>by me</p><div><p>{LONG}</p></div></div><div>Copyright</div>", ["Head", "by me", LONG]),
    (f"<p>{LONG}</p><p><a href=/>{LONG}</a></p>", [LONG]),
    ("<nav>Home</nav><p>Few words</p>", ["Few words"]),
])
def test_main_text_of_odd_markup(page, text):
    assert main_text(page).split("\n") == text


def test_main_text_is_the_same_without_article_tags(spark):
    for row in spark.read.parquet(f"{data_dir('sf0.01')}/pages.parquet").where("html is not null").collect():
        text = main_text(row["html"])
        assert text and text == main_text(row["html"].replace("<article", "<div").replace("</article", "</div"))
        assert text == main_text(row["html"].replace("<article>", "").replace("</article>", ""))


def test_main_text_without_boilerplate(spark):
    article = "<p>" + "Long sentence of an article. " * 5 + "</p>"
    page = ("<html><head><title>T</title></head><body class='has-sidebar'><nav><a href='/'>Home</a></nav><div class=\"cookie-notice\">We use cookies"
            f"</div><div id=content><h2>Head &amp; tail</h2>{article}<p>a<br>b &lt;c</p>{article}</div><div id='comments'><p>{'Nice post! ' * 30}</p></div>"
            "<form>Search <input></form><footer>&copy; us</footer></body></html>")
    line = " ".join(["Long sentence of an article."] * 5)
    assert main_text(page) == f"Head & tail\n{line}\na b <c\n{line}"
    assert main_text("<article><p>Short.<p>a &am") == "Short.\na &am"
    pages = spark.createDataFrame([(1, None, "x"), (2, "", "y"), (3, page, "z")], "page_id long, html string, text string")
    assert [x["n_chars"] for x in extract_main_text(pages, ["page_id", "text"]).orderBy("page_id").collect()] == [0, 0, len(main_text(page))]


def test_url_rules_equal_direct_matching(spark):
    rules = [("allow", "com", "/"), ("block", "bad.com", "/x/"), ("allow", "ok.bad.com", "/x/"), ("block", "net", "/fr/")]
    urls = [None, "", "no scheme", "http://BAD.com/x/1?q", "https://ok.bad.com/x/#a", "http://a.net/fr/", "http://a.net/de/", "http://notbad.com", "http://z.com/"]
    urls += [f"http://h{i}.{'bad.com' if i % 2 else 'net'}/{'x' if i % 3 else 'fr'}/{i}" for i in range(300)]
    pages = spark.createDataFrame([(i, url, "clash") for i, url in enumerate(urls)], "page_id long, url string, host string")
    for row in judge_urls(pages, rules, ["page_id", "url", "host"]).collect():
        fits = [(len(h + p), len(h), h + p, verdict) for verdict, h, p in rules
                if row["host"] and (row["host"] == h or row["host"].endswith("." + h)) and row["path"].startswith(p)]
        assert (row["rule"], row["verdict"]) == (max(fits)[2:] if fits else (None, "allow"))
    assert {x["verdict"] for x in judge_urls(pages, [], ["page_id"]).collect()} == {"allow"}
    assert judge_urls(pages.limit(0), rules, ["page_id"]).count() == 0
