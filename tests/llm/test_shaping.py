"""Mixing, packing, preferences and URL rules on small made-up rows."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from anemolog.llm import packing, preferences, source_mix, url_filter

DOCS = "doc_id bigint, text string, source string, size int"


def mix_rows():
    rows = [(k, "word " * (1 + k % 7), "abc"[k % 3], 0) for k in range(90)]
    return [*rows, (90, None, "a", 0), (91, "", None, 0), (92, "x " * 300, None, 0), (93, "only", "d", 0), (93, "only", "d", 0)]


def test_sources_meet_targets_and_reruns_agree(spark):
    docs = spark.createDataFrame(mix_rows(), DOCS)
    rows = source_mix.mix_sources(docs, key_ranges=4).collect()
    assert len(rows) == 95
    assert sorted(map(str, rows)) == sorted(map(str, source_mix.mix_sources(docs.repartition(5), key_ranges=4).collect()))
    sources = {r.source: r for r in rows}
    for source, any_row in sources.items():
        own = [r for r in rows if r.source == source]
        assert sum(r.size for r in own) == any_row.source_size
        assert abs(sum(r.taken for r in own) - any_row.target) <= 0.5
        assert all(r.taken <= 2 * r.size for r in own)
    total = sum(r.source_size for r in sources.values())
    assert sum(r.target for r in sources.values()) == pytest.approx(1.5 * total)


def test_a_heavier_document_is_drawn_first_more_often(spark):
    rows = [(k, ("good " if k % 2 else "#### ") * 10, "s", 0) for k in range(2000)]
    taken = source_mix.mix_sources(spark.createDataFrame(rows, DOCS), budget_share=0.3).toPandas()
    share = taken[taken.taken > 0].doc_id.mod(2).mean()
    assert share > 0.8


def test_drawn_documents_are_whole_and_near_the_target(spark):
    docs = spark.createDataFrame([(r[0], f"{r[0]}\n{r[1]}" if r[1] else r[1], *r[2:]) for r in mix_rows() if r[0] != 93], DOCS)
    texts = {r.doc_id: r.text for r in docs.collect()}
    drawn = source_mix.draw_mix(docs)
    assert drawn.columns == docs.columns
    rows = drawn.collect()
    assert all(r.text == texts[r.doc_id] for r in rows)
    for source, target in {(r.source, r.target) for r in source_mix.mix_sources(docs).collect()}:
        longest = max(len((t or "").split()) for k, t in texts.items() if k in {r.doc_id for r in rows if r.source == source})
        assert abs(sum(len(r.text.split()) for r in rows if r.source == source) - target) <= longest / 2 + 0.5
    assert source_mix.draw_mix(docs.limit(0)).count() == 0


def brute_targets(sizes, weights, share, most):
    """Fill all sources at the speed of their weights; one that is full leaves its share to the others."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    target, left = dict.fromkeys(order, 0.0), share * sum(sizes.values())
    while left > 1e-9 and (open_ones := [s for s in order if target[s] < most * sizes[s] - 1e-9]):
        unit = min(left / sum(weight[s] for s in open_ones), *[(most * sizes[s] - target[s]) / weight[s] for s in open_ones])
        for s in open_ones:
            target[s] += unit * weight[s]
        left -= unit * sum(weight[s] for s in open_ones)
    return target


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 900, "c": 20, None: 500}, {"a": 7}, {"a": 5, "b": 5, "c": 0, "d": 40, "e": 1}])
def test_targets_match_brute_force(spark, sizes):
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size bigint")
    got = {r.source: r.target for r in source_mix.source_targets(rows).collect()}
    assert got == pytest.approx(brute_targets(sizes, (3, 1, 2), 1.5, 2))


@pytest.mark.parametrize("weight", [0.1, 0.4, 1.0])
def test_documents_of_any_weight_spread_over_the_key_ranges(spark, weight):
    draws = spark.range(20000).select(source_mix.key_range(-F.log((F.col("id") + 0.5) / 20000) / weight, 100).alias("part"))
    counts = [r["count"] for r in draws.groupBy("part").count().collect()]
    assert max(counts) <= 20000 * 10 / 100 and len(counts) > 30


def test_differencing_balances_windows():
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 500, 400).tolist()
    groups = packing.difference(sizes, 20)
    loads = [sum(sizes[i] for i in g) for g in groups]
    assert sorted(i for g in groups for i in g) == list(range(400))
    assert max(loads) - min(loads) <= 5


@pytest.mark.parametrize("lengths", [[], [1], [64], [200, 1, 63], [30] * 50, list(range(1, 90))])
def test_packing_holds_every_token_once_without_padding(lengths):
    sequences = packing.pack(lengths, 64)
    seen = {(doc, at) for s in sequences for doc, start, length in s for at in range(start, start + length)}
    assert len(seen) == sum(lengths) == sum(p[2] for s in sequences for p in s)
    for load in (sum(p[2] for p in s) for s in sequences):
        assert load <= 64 and load & (load - 1) == 0


def test_packed_ids_are_those_of_the_tokenizer(spark):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    texts = {0: None, 1: "", 2: "Hello, WORLD's  end\x1cof é\u0301 <|endoftext|>x", 3: "It's 42nd " * 700, 4: "tail"}
    rows = packing.pack_documents(spark.createDataFrame([(k, t, None, 0) for k, t in texts.items()], DOCS), vocabulary).collect()
    tokenizer = Tokenizer.from_file(vocabulary)
    for doc, text in texts.items():
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], np.uint32)
        pieces = sorted((r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == doc)
        assert [p[0] for p in pieces] == [0, *np.cumsum([p[1] for p in pieces])[:-1]]
        assert pieces[-1][0] + pieces[-1][1] == len(ids)
        assert all(zlib.crc32(ids[a:a + n].tobytes()) == code for a, n, code in pieces)


def test_preferences_share_the_longest_prefix(spark):
    # Made-up chat turns.
    ask, good, bad, more = ("user", "Why?"), ("assistant", "Because."), ("assistant", "No."), ("user", None)
    pairs = [(1, [ask, good, more, good], [ask, good, more, bad]), (2, [ask], [ask, bad]), (3, None, [(None, "x")]), (4, [ask], [ask]), (5, [], [])]
    schema = "conv_id bigint, chosen array<struct<role:string,text:string>>, rejected array<struct<role:string,text:string>>"
    rows = {r.conv_id: r for r in preferences.format_preferences(spark.createDataFrame(pairs, schema)).collect()}
    assert [rows[k].prompt_turns for k in range(1, 6)] == [3, 1, 0, 1, 0]
    assert rows[1].prompt == "<|user|>\nWhy?<|end|>\n<|assistant|>\nBecause.<|end|>\n<|user|>\n<|end|>\n"
    spoken = lambda text, spans: [text[s.start:s.end] for s in spans]
    assert spoken(rows[1].chosen_text, rows[1].chosen_spans) == ["Because.<|end|>"]
    assert spoken(rows[1].rejected_text, rows[1].rejected_spans) == ["No.<|end|>"]
    assert rows[2].chosen_text == "" and rows[3].rejected_text == "<|user|>\nx<|end|>\n" and rows[3].rejected_spans == []


def test_turns_are_gathered_in_order_without_repeats(spark):
    turns = spark.createDataFrame([(1, 2, "user", "c"), (1, 0, "user", "a"), (1, 1, "assistant", None), (1, 0, "user", "a")], "conv_id int, turn int, role string, text string")
    assert [t.text for t in preferences.gather_turns(turns).first().turns] == ["a", None, "c"]


def brute_verdict(url, rules, listed):
    def split(u):
        if u is None or "://" not in u:
            return "", ""
        rest = u.split("://", 1)[1]
        rest = rest[:min(len(rest), *(rest.find(c) % (len(rest) + 1) for c in "?#"))]
        host, slash, path = rest.partition("/")
        return host.lower(), slash + path
    host, path = split(url)
    fits = [(len(h + p), v, h + p) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    if fits:
        return host, path, max(fits)[2], max(fits)[1]
    return host, path, None, "block" if host and (host, path) in map(split, listed) else "allow"


@pytest.mark.parametrize("most_blocks", [1, 1 << 18])
def test_url_verdicts_match_brute_force(spark, most_blocks):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("a.org", "/x", "block"), ("org", "", "allow"), ("com", "/d/e", "block")]
    listed = ["http://bad.com/page?x=1", "http://worse.com", "nothing"]
    urls = [None, "", "no scheme", "http://net", "http://NET/", "https://a.example.net/en/1", "http://a.example.net/de/1", "http://myexample.net/en/",
            "http://b.a.org/xyz/1", "http://a.org/y", "http://x.com/d/ef/g", "http://x.com/d/", "http://bad.com/page#top", "http://bad.com/page/", "http://worse.com?q",
            "://", "http://a.org?x://y/", "http://a..net/", "http://com/d/e", "http://bad.com/page#top"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    got = url_filter.filter_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"),
                                 spark.createDataFrame([(u,) for u in listed], "url string"), most_blocks=most_blocks)
    assert {r.page_id: tuple(r)[1:] for r in got.collect()} == {k: brute_verdict(u, rules, listed) for k, u in enumerate(urls)}


def test_listed_pages_of_one_folder_and_long_addresses_make_few_keys(spark):
    pages = spark.range(300).select("id", F.concat(F.lit("http://a.b.com/x/y/"), "id").alias("url"))
    endless = spark.createDataFrame([(300, "http://" + "a." * 50_000 + "com/" + "x/" * 200_000)], "id bigint, url string")
    rules = spark.createDataFrame([("com", "/x/x/", "block"), (None, "/", "block")], "host string, path string, verdict string")
    reach = url_filter._rule_reach(rules.where("host IS NOT NULL"))
    keys = url_filter._lookup_keys(url_filter.host_of("url"), url_filter.path_of("url"), *reach)
    assert pages.union(endless).select(F.max(F.size(keys))).first()[0] <= 5
    got = {r.id: r.verdict for r in url_filter.filter_urls(pages.union(endless), rules, pages.where("id % 2 = 0"), id_col="id").collect()}
    assert got == {k: "block" if k % 2 == 0 else "allow" for k in range(300)} | {300: "block"}
    no_rules = url_filter.filter_urls(pages, rules.limit(0), pages.where("id % 2 = 0"), id_col="id")
    assert no_rules.where("verdict = 'block'").count() == 150


def test_filter_never_misses_a_key():
    keys = np.random.default_rng(2).integers(-2**62, 2**62, 5000)
    bits = np.zeros((200, 8), np.uint64)
    place, words = url_filter._block_and_words(keys, 200)
    np.bitwise_or.at(bits, place, words)
    assert url_filter.may_hold(bits, keys).all()
    assert url_filter.may_hold(bits, keys + 1).mean() < 0.02


def test_words_coded_apart_equal_whole_texts_coded_at_once():
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    with open(path, "rb") as file:
        encoder = packing._Encoder(file.read())
    # Made-up texts for the test: marks, digits, contractions, odd white space and letters beyond ASCII.
    texts = ["", None, "A<|endoftext|>B Hello", "it's fine... ok!!! a,b c1d2 x#$", "İstanbul É x y", "\x1c\x85 a\x0bb\x0cc",
             "don't. 's. s' (a) a( )", "fine, fine. FINE!"]
    for ids, text in zip(encoder.encode(pa.array(texts), 2), texts, strict=True):
        assert ids.tolist() == [*encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
