"""Phrases against plain counting, on small made-up rows."""

import random
import re
from collections import Counter

import pytest

from opsgraph.llm import phrases


def expected(rows, least, most):
    f, n = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\v\f\r]", text):
            words = re.findall(r"[^ \t]+", piece)
            n[lang] += len(words)
            f.update((lang, *words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    frequent = {p: a for p, a in f.items() if len(p) > 2 and a >= least}
    found = []
    for p, a in frequent.items():
        if any(len(q) > len(p) and p[1:] in (q[1:3], q[2:]) and q[0] == p[0] and 100 * b >= 50 * a for q, b in frequent.items()):
            continue
        cuts = [(10**6 * a * a // (f[p[:k + 1]] * f[(p[0], *p[k + 1:])]), k) for k in range(1, len(p) - 1)]
        score, k = min(cuts)
        found.append((p[0], -score, -a, " ".join(p[1:]).encode(), f[p[:k + 1]], f[(p[0], *p[k + 1:])]))
    found.sort()
    rank, rows = Counter(), []
    for lang, score, a, phrase, left, right in found:
        rank[lang] += 1
        if rank[lang] <= most:
            rows.append((lang, rank[lang], phrase.decode(), -a, left, right, n[lang], -score))
    return rows


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(9)
    words = ["New", "York", "city", "the", "of", "é", "a\x01b", "x\xa0y", "中文", "No.", "well,", "one\ttwo", "\n", "end!"]
    rows = [(rng.choice(["en", "fr", None]), " ".join(rng.choices(words, [9, 9, 4, 20, 9, 3, 2, 2, 3, 2, 2, 2, 1, 1], k=rng.randrange(60))))
            for _ in range(400)]
    return [*rows, ("en", None), (None, ""), ("de", " \t\n"), ("de", "the " * 3000), ("und", "New York city of " * 40)]


@pytest.mark.parametrize("range_words", [50, 2_000_000])
def test_counts_in_ranges_of_any_size(spark, rows, range_words):
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(4)
    got = {(r.lang, r.phrase): r.f for r in phrases.phrase_counts(docs, 5, range_words=range_words).collect()}
    f = Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n\v\f\r]", (text or "").lower()):
            words = re.findall(r"[^ \t]+", piece)
            f[(lang or "und", "")] += len(words)
            f.update((lang or "und", " ".join(words[i:i + k])) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    assert got == {p: n for p, n in f.items() if n >= 5}


def test_collocations_equal_plain_counting(spark, rows):
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    got = sorted(tuple(r) for r in phrases.collocations(docs, 10, 40).collect())
    assert got == sorted(expected(rows, 10, 40)) and len(got) > 60
    assert phrases.collocations(docs.limit(0)).count() == 0
