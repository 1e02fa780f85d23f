import random
from collections import Counter

import pyarrow as pa
import pytest

from ledgerline.llm import letter_trie, spelling


def _near(a, b):
    """One edit apart, by trying all edits of the shorter word."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _expected(words, least=7, least_count=2, ratio=10):
    count = {w: n for w, n in Counter(words).items() if len(w) >= least and n >= least_count}
    near = {w: [v for v in count if _near(v, w)] for w in count}
    form = {}
    for w in count:
        best = min(near[w], key=lambda v: (-count[v], v), default=None)
        form[w] = best if best is not None and count[best] >= ratio * count[w] else None
    rows = []
    for w in count:
        root = w
        while form[root]:
            root = form[root]
        rows.append((w, form[w], root, count[w], len(near[w]), count.get(form[w])))
    return sorted(rows)


def _made_up_words(count, letters="aabcdeé", size=(3, 6), seed=2):
    r = random.Random(seed)
    return ["".join(r.choices(letters, k=r.randint(*size))) for _ in range(count)]


@pytest.mark.parametrize("letters", ["ab", "enitaor", "xyzäöж\U0001f600"])
def test_trie_finds_all_near_words(letters):
    words = sorted(set(_made_up_words(600, letters, (1, 7))))
    found = set()
    for known in (words[:40], words[40:]):
        for a, b, mutual in letter_trie.near_pairs(pa.array(words), pa.array(known)):
            pairs = [(words[i], known[j]) for i, j in zip(a.tolist(), b.tolist())]
            found |= set(pairs) if mutual else set(pairs) | {(y, x) for x, y in pairs}
    assert found == {(a, b) for a in words for b in words if _near(a, b)}


@pytest.mark.parametrize("slice_words", [7, 100_000])
def test_forms_equal_brute_force(spark, slice_words):
    words = [w for i, w in enumerate(_made_up_words(500)) for _ in range(1 + (i % 7 == 0) * 15 + (i % 50 == 0) * 200)]
    table = spark.createDataFrame([(w, 1) for w in words], "word string, n int").selectExpr("*", "2 AS key", "3 AS form")
    got = spelling.spelling_forms(table, least=3, slice_words=slice_words)
    expected = _expected(words, least=3)
    assert sorted(tuple(r) for r in got.collect()) == expected
    assert any(r[1] and r[1] != r[2] for r in expected)


def test_odd_texts(spark):
    long = "e" * 300_000
    texts = ["Weather WEATHER weather× weather1weather", None, "", "Étés жweather", long, long, long + "e", long + "e", "weathe"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "NULL AS word")
    got = spelling.spelling_forms(spelling.letter_runs(docs, 7), ratio=2).collect()
    assert {(r.word[:9], len(r.word), r.n, r.n_near) for r in got} == {("weather", 7, 5, 0), ("e" * 9, 300_000, 2, 1), ("e" * 9, 300_001, 2, 1)}
    assert spelling.spelling_forms(spelling.letter_runs(docs.limit(0))).count() == 0

