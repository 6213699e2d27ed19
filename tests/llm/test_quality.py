"""Quality measures against plain Python, and the statistics behind the cutoffs."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from moneytrail.llm.quality import binomial_cdf, calibrate, cutoffs, judge, measure

TEXTS = [
    None, "", " \n\t ", "one", "one two three", "a b c a b c", "a a a a a a", "a b c d a b c x a b c d", "x\nx\n \n\nx \nx\ty\x0bz\x0c w\r",
    "#hash *star* <b>&amp;</b> | 5% $", "É é ü ß A B", "same line\nsame line\nother\nsame line", "w1 w2 w3 " * 40 + "end", "no repeats here at all " + " ".join(map(str, range(300))),
    " nbsp wide stays in words",
]


def _expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    repeated = {i + j for i, w in enumerate(windows) if w in often for j in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), len(lines), len(re.findall("[A-Z]", text)))


def test_measures_match_plain_python(spark):
    docs = spark.createDataFrame([(i, text, 7, 7) for i, text in enumerate(TEXTS)] + [(1, "", 7, 7)], "doc_id long, text string, n_words int, lines int")
    found = measure(docs).collect()
    assert len(found) == len(TEXTS) + 1
    for row in found:
        assert tuple(row)[1:] == _expected(TEXTS[row.doc_id]), TEXTS[row.doc_id]


@pytest.mark.parametrize(("k", "n", "p"), [(0, 100, 0.05), (3, 200, 0.05), (40, 1_000, 0.05), (49, 1_000, 0.05)])
def test_binomial_sums_are_exact(k, n, p):
    exact = sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1))
    assert binomial_cdf(k, n, p) == pytest.approx(exact, rel=1e-9)


def test_binomial_of_huge_counts():
    assert binomial_cdf(10**7, 10**9, 0.01) == 1.0
    assert 0 < binomial_cdf(10**7 - 10_000, 10**9, 0.01) < 0.001


def test_cutoffs_reject_few_good_documents_or_stay_off():
    counts = [(0, "r", 0, 5_000), (0, "r", 40, 50), (0, "r", 80, 3), (1, "r", 0, 20)]
    found = cutoffs(counts, ["r"], max_loss=0.005, error=0.05)
    assert found == {(0, "r"): 41}
    assert cutoffs(counts, ["r"], max_loss=0.05)[0, "r"] == 1


def test_good_documents_stay_and_marked_ones_go(spark):
    good = [(i, " ".join(f"w{i}x{j}" for j in range(60))) for i in range(1_500)]
    bad = [(10_000 + i, " ".join(f"w{i}x{j}%%%" for j in range(60))) for i in range(50)]
    docs = spark.createDataFrame(good + bad + [(-1, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1) for i, _ in good] + [(i, 0) for i, _ in bad[:20]] + [(None, None), (5, 1)], "doc_id long, quality int")
    measured = measure(docs)
    found = judge(measured, calibrate(measured, labels)).collect()
    assert all(r.kept == (0 <= r.doc_id < 10_000) for r in found) and sum(r.base_failed for r in found) == 1
    assert calibrate(measured, labels.limit(0)) == {} and judge(measured.limit(0), {}).count() == 0
