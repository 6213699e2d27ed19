"""Collocations against plain counting, on a small corpus with odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from moneytrail.llm.collocations import collocations, frequent_phrases

SCHEMA = "text string, lang string, phrase string, n int"


@pytest.fixture(scope="module")
def rows():
    """Made up: few words, so that phrases repeat and overlap themselves, and every kind of separator."""
    rng = random.Random(5)
    words = ["a", "A", "b", "ça", "d e", "f-g", "x", "-", "日本"]
    joints = [" ", "  ", "\t", " ", " ", ". ", ",", ";", ":", "!", "?", "\n", "\r", "\x0b", "\x0c"]
    texts = [("".join(rng.choice(words) + rng.choice(joints) for _ in range(rng.randint(0, 60))), rng.choice(["en", "fr", None, "und"])) for _ in range(150)]
    texts += [(None, "en"), ("", None), (" \n", "xx"), ("a b a b a b " * 40, "de"), ("a b a b a b " * 40, "de"), ("one", "one")]
    return [(text, lang, "clash", 1) for text, lang in texts]


def counted(rows):
    found, totals = defaultdict(Counter), Counter()
    for text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for k in range(1, 6):
                for i in range(len(words) - k + 1):
                    found[lang or "und"][tuple(words[i : i + k])] += 1
    return found, totals


def expected(rows, least, top):
    listed = []
    for lang, f in counted(rows)[0].items():
        n, ranked = counted(rows)[1][lang], []
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        held = {q for p, a in candidates.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if a >= f[q := p[i : i + k]]}
        for p, a in candidates.items():
            score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            if p not in held:
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            listed.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(listed)


@pytest.mark.parametrize(("least", "top"), [(3, 2_000), (12, 7)])
def test_the_same_as_plain_counting(spark, rows, least, top):
    found = collocations(spark.createDataFrame(rows, SCHEMA).repartition(3), least=least, top=top)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    wanted = expected(rows, least, top)
    assert len(wanted) > 10 and sorted(map(tuple, found.collect())) == wanted


def test_counts_survive_a_full_table_of_keys(spark, rows, monkeypatch):
    monkeypatch.setattr("moneytrail.llm.collocations._is_in", lambda table, keys: keys == keys)
    found = frequent_phrases(spark.createDataFrame(rows, SCHEMA), least=5).where("words > 0").collect()
    assert {(r.lang, r.phrase): r.n for r in found} == {(lang, " ".join(p)): n for lang, f in counted(rows)[0].items() for p, n in f.items() if n >= 5}


def test_no_rows_give_no_phrases(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
