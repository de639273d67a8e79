"""The filter audit against SQL and against plain Python. All made-up rows are for the tests only."""

import random
from itertools import permutations

import numpy as np
import pytest

from anemolog.llm import filter_audit
from tests.compare import assert_same, duckdb_frame

KEY = ["part", "filter_order", "step"]


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_documents_match_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_same(filter_audit.document_audit(spark, tables), duckdb_frame(tables, filter_audit.FILTER_AUDIT_SQL), KEY)


def expected(rows, filters):
    out = {}
    for part in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == part]
        shapley = dict.fromkeys(filters, 0)
        for order in permutations(filters):
            left = list(mine)
            for step, own in enumerate(order, 1):
                fails = lambda r, f: bool(r[2 + filters.index(f)])
                removed = [r for r in left if fails(r, own)]
                left = [r for r in left if not fails(r, own)]
                shapley[own] += len(removed)
                alone = sum(fails(r, own) and not any(fails(r, f) for f in filters if f != own) for r in mine)
                out[part, "".join(order), step] = [len(left), len(removed), sum(fails(r, own) for r in mine) - len(removed), alone,
                                                   sum(bool(r[-1]) for r in removed), own]
        for key, row in out.items():
            if key[0] == part:
                row[-1] = shapley[row[-1]]
    return {(*key, *row) for key, row in out.items()}


def test_orders_match_plain_python_over_many_ranges(spark):
    rng = random.Random(2)
    mark = lambda: rng.choice([True, False, None])
    rows = [(rng.choice(["a", "b", "", None]), rng.choice([1, 2, k, None]), mark(), mark(), mark(), mark()) for k in range(400)]
    docs = spark.createDataFrame(rows, "lang string, doc_id bigint, A boolean, B boolean, C boolean, rare boolean")
    got = filter_audit.audit_filters(docs, "lang", "doc_id", "ABC", ["rare"], range_rows=16)
    assert got.columns == ["lang", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "rare_lost", "shapley"]
    assert {tuple(r) for r in got.collect()} == expected(rows, "ABC")
    assert filter_audit.audit_filters(docs.limit(0), "lang", "doc_id", "ABC", ["rare"]).count() == 0


def test_merges_of_sorted_lists():
    rng = np.random.default_rng(1)
    for sizes in [(0, 0, 0), (5, 0, 3), (100, 4, 30), (1, 1, 1)]:
        lists = [np.unique(rng.integers(0, 120, n)) for n in sizes]
        assert filter_audit.union(*lists).tolist() == sorted(set().union(*map(set, (x.tolist() for x in lists))))
        for other in lists:
            assert filter_audit.difference(lists[0], other).tolist() == sorted(set(lists[0].tolist()) - set(other.tolist()))
            assert filter_audit.overlap(lists[0], other) == len(set(lists[0].tolist()) & set(other.tolist()))
