"""Exact and near duplicates against brute force. All texts are made up for the tests."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from anemolog.llm import exact_dedup, near_dedup, source_mix
from anemolog.llm.graph import connected_components

SCHEMA = "doc_id bigint, text string, keep_id string, source string"


def rows_of(texts):
    return [(i, t, "clash", None) for i, t in texts]


def expected_groups(texts):
    norm = {(i, re.sub(r"[\x20\x09-\x0D]+", " ", t or "")) for i, t in texts}
    groups = {}
    for i, t in norm:
        groups.setdefault(t, []).append(i)
    return {(i, min(groups[t]), len(groups[t]), i == min(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for i, t in norm}


def odd_texts():
    rng = random.Random(3)
    long = " ".join(rng.choice("abcdefgh") * 3 for _ in range(400))
    return [(1, None), (2, ""), (3, " \n"), (4, "a  b"), (5, "a\tb"), (6, "a b "), (7, long), (8, long), (9, long + "x"), (9, long + "x"),
            (10, long[:-1]), (11, "é" * 50), (12, "é" * 50), (13, "é" * 49)]


def test_exact_groups_match_brute_force_with_small_blocks(spark):
    texts = odd_texts()
    docs = spark.createDataFrame(rows_of(texts), SCHEMA)
    got = exact_dedup.group_equal_texts(docs, block_chars=16)
    assert {tuple(r) for r in got.collect()} == expected_groups(texts)


def test_contents_decide_when_sort_keys_collide(spark):
    texts = odd_texts()
    docs = spark.createDataFrame(rows_of(texts), SCHEMA)
    colliding = lambda *content: F.pmod(F.xxhash64(*content), F.lit(2))
    got = exact_dedup.group_equal_texts(docs, block_chars=64, sort_key=colliding)
    assert {tuple(r) for r in got.collect()} == expected_groups(texts)


def test_dropping_keeps_columns_and_one_row_per_text(spark):
    docs = spark.createDataFrame(rows_of(odd_texts()), SCHEMA)
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4, 6, 7, 9, 10, 11, 13]
    assert exact_dedup.drop_exact_duplicates(docs.limit(0)).count() == 0


def near_texts():
    rng = random.Random(5)
    words = [f"w{k}" for k in range(900)]
    texts = [None, "", "one two", "One  TWO", "one two three"]
    for _ in range(12):
        base = rng.choices(words, k=60)
        for changes in range(6):
            copy = list(base)
            for _ in range(changes):
                copy[rng.randrange(60)] = rng.choice(words)
            texts.append(" ".join(copy))
    shared = " ".join(rng.choices(words, k=80))
    texts += [shared + " " + " ".join(rng.choices(words, k=90)) for _ in range(20)]
    return list(enumerate(texts))


def expected_components(texts, size, percent):
    sets = {}
    for i, t in texts:
        w = (t or "").lower().split()
        sets[i] = {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    reach = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and reach[b] < reach[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    reach[a], changed = reach[b], True
    return {(i, len(sets[i]), reach[i], reach[i] == i) for i in sets}


def test_near_duplicates_match_brute_force(spark):
    texts = near_texts()
    docs = spark.createDataFrame(rows_of(texts), SCHEMA)
    got = {tuple(r) for r in near_dedup.link_near_duplicates(docs, words=4).collect()}
    assert got == expected_components(texts, 4, 80)


def test_crowded_nodes_branch_and_split_without_losing_links(spark):
    texts = near_texts()
    docs = spark.createDataFrame(rows_of(texts), SCHEMA)
    got = {tuple(r) for r in near_dedup.link_near_duplicates(docs, words=4, node_size=3, depth=1, trees=24).collect()}
    assert got == expected_components(texts, 4, 80)


def test_near_duplicates_of_an_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert near_dedup.drop_near_duplicates(docs).count() == 0


def test_components_of_a_long_chain(spark):
    order = list(range(40))
    random.Random(1).shuffle(order)
    edges = spark.createDataFrame([(order[k], order[k + 1]) for k in range(39)] + [(100, 101), (7, 7)], "a bigint, b bigint")
    got = {r.vertex: r.component for r in connected_components(edges).collect()}
    assert got == {v: 0 for v in order} | {100: 100, 101: 100}


def test_stages_keep_columns_named_like_their_own(spark):
    rows = [(1, "a b c d e f g", 1, "x", 5), (2, "a b  c d e f g", 2, "y", 6), (3, "other words stand in this text", 3, None, 7)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, id int, block_key string, copies int").withColumns(
        {name: F.lit("kept") for name in ("source", "doc", "block_text", "dropped_id", "text_sha256")})
    for stage in (exact_dedup.drop_exact_duplicates, near_dedup.drop_near_duplicates):
        out = stage(docs)
        assert out.columns == docs.columns
        assert {tuple(r) for r in out.collect()} <= {tuple(r) for r in docs.collect()}
        assert {r.doc_id for r in out.collect()} == {1, 3}
    mixed = source_mix.draw_mix(docs, budget_share=1.0)
    assert mixed.columns == docs.columns
    assert {tuple(r) for r in mixed.collect()} == {tuple(r) for r in docs.collect()}
