"""Shingle and vector joins against comparisons of every pair."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from moneytrail.llm.grouped import whole_groups
from moneytrail.llm.shingle_join import link_documents
from moneytrail.llm.shingles import shingle_sets
from moneytrail.llm.vector_links import link_vectors
from moneytrail.operators.components import components


def _roots(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def _shingles(text, k):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def test_shingle_sets_match_plain_python():
    texts = [None, "", " ", "A b", "a B", "a b c d e", "É é", "a  b\tc\nd\x0be", "x" * 50, "a b c d a b c d"]
    for array in (pa.array(texts), pa.array(["skip me please now", *texts]).slice(1)):
        found = shingle_sets(array, 3)
        for i, one in enumerate(texts):
            for j, other in enumerate(texts):
                assert len(np.intersect1d(found[i], found[j])) == len(_shingles(one, 3) & _shingles(other, 3)), (one, other)
    assert shingle_sets(pa.array([], pa.string()), 3) == []


def _copies(rng):
    """Families of edited copies, documents around one common passage, and odd rows."""
    word = lambda: f"w{rng.randrange(3_000)}"
    passage = [word() for _ in range(40)]
    for _ in range(8):
        base = [word() for _ in range(rng.choice([12, 60, 300]))]
        for _ in range(rng.randint(8, 25)):
            copy = list(base)
            for _ in range(rng.randint(0, 1 + len(base) // 25)):
                copy[rng.randrange(len(copy))] = word()
            yield " ".join(copy)
    for _ in range(40):
        yield " ".join([word() for _ in range(rng.randint(5, 40))] + passage)
    yield from (None, None, "", "", " \n", "one", "One", "one two", "x " * 30_000, "x y z " * 9_000)


@pytest.mark.parametrize(("k", "percent", "group_rows"), [(5, 80, 512), (4, 85, 7), (2, 60, 16)])
def test_documents_link_like_all_pairs(spark, monkeypatch, k, percent, group_rows):
    monkeypatch.setattr("moneytrail.llm.shingle_join.GROUP_ROWS", group_rows)
    monkeypatch.setattr("moneytrail.llm.shingle_join.QUERY_ROWS", group_rows)
    texts = list(_copies(random.Random(k)))
    docs = spark.createDataFrame([(i * 3, text, -1, "clash") for i, text in enumerate(texts)], "doc_id long, text string, n long, id string")
    sets = {i * 3: _shingles(text, k) for i, text in enumerate(texts)}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    want = _roots(sets, links)
    found = link_documents(docs, k=k, percent=percent).collect()
    assert len(links) > 100 and len(found) == len(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), want[i]) for i, s in sets.items()}


def test_documents_with_repeated_or_missing_ids(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (7, "A b c d e f")], "doc_id long, text string")
    found = sorted(link_documents(docs).collect(), key=lambda r: r.doc_id or 0)
    assert [(r.doc_id, r.component_id) for r in found] == [(None, None), (1, 1), (1, 1), (7, 1)]
    assert link_documents(docs.limit(0)).count() == 0


def test_components_of_paths_stars_and_loops(spark):
    rng = random.Random(2)
    edges = [(i, i + 1) for i in range(100, 160)] + [(500, 500 + i) for i in range(1, 50)] + [(9, 9), (3, 2), (2, 3), (None, 4)]
    edges += [(rng.randrange(1_000, 1_200), rng.randrange(1_000, 1_200)) for _ in range(120)]
    rng.shuffle(edges)
    found = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    known = [(a, b) for a, b in edges if a is not None]
    want = _roots({n for edge in known for n in edge}, known)
    assert found == {n: root for n, root in want.items() if n != root}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_groups_stay_whole_across_batches():
    keys = [1, 1, 2, 3, 3, 3, 3, 3, 4, 5, 5]
    for size in range(1, 12):
        batches = [pa.RecordBatch.from_pydict({"key": keys[i : i + size]}) for i in range(0, len(keys), size)]
        groups = [table["key"].to_pylist()[a:b] for table, bounds in whole_groups(iter(batches), "key") for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        assert groups == [[1, 1], [2], [3] * 5, [4], [5, 5]]
    assert list(whole_groups(iter([]), "key")) == []


@pytest.mark.parametrize("block_rows", [1_024, 20])
def test_vectors_link_like_all_pairs(spark, block_rows):
    rng = np.random.Generator(np.random.PCG64(4))
    vectors = list(rng.standard_normal((300, 16)))
    for size, noise in ((60, 0.05), (20, 0.15), (5, 0.2)):
        centre = rng.standard_normal(16)
        vectors += list(centre + noise * rng.standard_normal((size, 16)))
    vectors += [vectors[-1], vectors[-1], vectors[-1] * 3e200, vectors[-1] * 1e-200]
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [float("inf")] * 16, [None] + [1.0] * 15]
    rows = [(i * 2, [float(x) for x in v], i % 3) for i, v in enumerate(vectors)] + [(1 + 2 * i, v, 0) for i, v in enumerate(odd)]
    found = {r.vec_id: r for r in link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, copies int"), block_rows=block_rows).collect()}
    assert len(found) == len(rows)
    scaled = np.array([v / np.abs(v).max() for v in vectors])
    unit = scaled / np.linalg.norm(scaled, axis=1)[:, None]
    close = unit @ unit.T >= 0.95
    np.fill_diagonal(close, False)
    links = [found[i * 2].n_links for i in range(len(vectors))]
    assert (links <= close.sum(axis=1)).all() and sum(links) >= 0.97 * close.sum() > 1_000
    want = _roots(range(len(vectors)), [(int(a), int(b)) for a, b in zip(*np.nonzero(close), strict=True)])
    wrong = sum(found[i * 2].component_id != 2 * root for i, root in want.items())
    assert wrong <= 0.02 * len(vectors)
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())
    assert all(found[1 + 2 * i].n_links == 0 and found[1 + 2 * i].kept for i in range(len(odd)))


def test_no_vectors(spark):
    assert link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
