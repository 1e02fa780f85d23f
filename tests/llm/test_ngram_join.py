import random
import re

import numpy as np
import pytest

from ledgerline.llm import ngram_join, overlap


def _expected(rows, words, num, den):
    """All pairs, by brute force."""
    sets = {}
    for i, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k : k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                common, union = len(sets[a] & sets[b]), len(sets[a] | sets[b])
                if union and den * common >= num * union and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return sorted((i, len(sets[i]), group[i]) for i in sets)


def _texts(seed):
    """Made-up word salad: families of edited copies, short and odd texts."""
    r = random.Random(seed)
    vocabulary = ["".join(r.choices("abcdeéß", k=r.randint(1, 6))) for _ in range(300)]
    texts = [None, "", " \t\n", "one", "One", "two words", "a b c", "A b c", "a b c d"]
    for _ in range(14):
        base = r.choices(vocabulary, k=r.choice([5, 12, 30, 60, 200]))
        for _ in range(r.randint(1, 7)):
            copy = list(base)
            for _ in range(r.randint(0, max(1, len(base) // 25))):
                copy[r.randrange(len(copy))] = r.choice(vocabulary)
            base = copy if r.random() < 0.5 else base
            texts.append(r.choice([" ", "  ", "\n"]).join(copy))
    r.shuffle(texts)
    return list(enumerate(texts, 100))


@pytest.mark.parametrize(("words", "num", "den", "slice_ngrams"), [(3, 9, 10, 500_000), (5, 4, 5, 500_000), (3, 4, 5, 150)])
def test_groups_match_all_pairs(spark, words, num, den, slice_ngrams):
    rows = _texts(words + num)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component_id string")
    got = ngram_join.linked_documents(docs, words, (num, den), slice_ngrams=slice_ngrams)
    assert sorted(map(tuple, got.collect())) == _expected(rows, words, num, den)


def test_copies_that_come_before_the_first_document(spark):
    rows = _texts(4)
    rows += [(i + 1000, t) for i, t in rows if t]
    docs = spark.createDataFrame(rows[::-1], "doc_id long, text string").coalesce(1)
    got = ngram_join.linked_documents(docs, 3, (9, 10))
    assert sorted(map(tuple, got.collect())) == _expected(rows, 3, 9, 10)


def test_empty_table_and_rows_without_id(spark):
    schema = "doc_id long, text string"
    assert ngram_join.linked_documents(spark.createDataFrame([], schema)).collect() == []
    docs = spark.createDataFrame([(None, "a b c d e f"), (4, "a b c d e f"), (None, "z"), (5, "q"), (5, "q")], schema)
    got = ngram_join.linked_documents(docs).collect()
    assert sorted(map(str, map(tuple, got))) == ["(4, 2, 4)", "(5, 1, 5)", "(5, 1, 5)", "(None, 1, None)", "(None, 2, 4)"]


def test_chained_sets_do_not_meet_in_one_block(spark):
    keyed = spark.createDataFrame([(i, key) for i in range(6) for key in (i, i + 1)], "id long, key long")
    blocks = sorted(map(tuple, ngram_join._blocks(keyed).collect()))
    assert blocks == [(0, 0), (0, 1), (1, 1), (1, 2), (2, 2), (2, 3), (3, 3), (3, 4), (4, 4), (4, 5)]


def test_linked_sets_share_a_key():
    r = np.random.default_rng(4)
    for num, den in ((4, 5), (9, 10)):
        for size in (4, 9, 12, 25, 60, 150, 400, 3000):
            for _ in range(150):
                # As different as a link allows: elements removed, replaced or both.
                most = (den - num) * size // num
                out = int(r.integers(0, min(most, (den - num) * size // den) + 1))
                a = np.unique(r.integers(0, 2**64, size, np.uint64))
                b = r.permutation(a)[out:]
                while den * len(b) >= num * (len(a) + len(b) + 1 - (size - out)) and len(b) - (size - out) < most - out:
                    b = np.append(b, r.integers(0, 2**64, 1, np.uint64))
                b, common = np.unique(b), size - out
                if den * common >= num * (len(a) + len(b) - common) and len(np.setxor1d(a, b)):
                    assert len(np.intersect1d(overlap.signatures(a, num, den), overlap.signatures(b, num, den)))
