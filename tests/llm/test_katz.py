import math
import random
import re
from collections import Counter

import numpy as np

from ledgerline.llm import katz


def _brute(rows, learns):
    """The same model with plain dictionaries."""
    texts = {i: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for i, t in rows}
    words = Counter(w for i, t in texts.items() if learns(i) for w in t)
    total = sum(words.values())

    def pairs(t):
        return list(zip(["<start>", *t], t))

    both = Counter(p for i, t in texts.items() if learns(i) for p in pairs(t))
    factor = [katz.good_turing(np.array([sum(n == k for n in c.values()) for k in range(1, 7)], float)) for c in (words, both)]

    def discounted(n, f):
        return n * (f[n] if n <= 5 else 1)

    single = {w: discounted(n, factor[0]) / (total + 1) for w, n in words.items()}
    unknown, after, seen = 1 - sum(single.values()), {}, Counter()
    for (h, w), n in both.items():
        seen[h] += n
        after.setdefault(h, []).append((w, n))
    backoff = {h: (1 - sum(discounted(n, factor[1]) for _, n in x) / (seen[h] + 1)) / (1 - sum(single[w] for w, _ in x)) for h, x in after.items()}

    def p(h, w):
        if both[h, w]:
            return discounted(both[h, w], factor[1]) / (seen[h] + 1)
        return backoff.get(h, 1) * single.get(w, unknown)

    for h in list(after)[:20]:
        assert abs(sum(p(h, w) for w in words) + p(h, "<unknown>") - 1) < 1e-9
    each = math.log10(total + 0.1 * (len(words) + 1))
    return {i: (len(t), sum(w in words for w in t), total, sum(math.log10(words[w] + 0.1) - each for w in t), sum(math.log10(p(h, w)) for h, w in pairs(t))) for i, t in texts.items()}


def test_matches_plain_dictionaries(spark):
    r = random.Random(7)
    # Made-up texts: a few frequent words and a long tail.
    rows = [(i, " ".join(r.choice(["the", "of", "Of", "é"]) if r.random() < 0.5 else f"w{int(r.paretovariate(0.6)) % 5000}" for _ in range(r.randint(0, 60)))) for i in range(600)]
    rows += [(600, None), (601, ""), (602, "never seen before words"), (-5, "the of")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS score")
    want = _brute(rows, katz.in_training)
    got = katz.score_texts(docs, katz.in_training).collect()
    assert len(got) == len(rows)
    for x in got:
        assert np.allclose(tuple(x)[1:], want[x.doc_id]), (x, want[x.doc_id])


def test_beats_single_words_on_held_out_documents(spark, data_root):
    got = katz.score_documents_job(spark, f"{data_root}/sf0.01").where("held_out").selectExpr("sum(score) AS s", "sum(base_score) AS b").first()
    assert got.s > got.b


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a"), (3, "b a " * 50_000), (3, "b a " * 50_000), (4, "b")], "doc_id long, text string")
    got = {x.doc_id: x for x in katz.score_texts(docs, lambda i: True).collect()}
    assert got.keys() == {3, 4} and got[3].n_tokens == 100_001 and got[3].score < got[4].score < 0
    assert katz.score_texts(docs.limit(0), lambda i: True).collect() == []
    blank = katz.score_texts(docs.where("doc_id = 4"), lambda i: False).first()
    assert (blank.n_known, blank.train_tokens, blank.base_score, blank.score) == (0, 0, 0, 0)


def test_many_buckets(spark):
    r = random.Random(3)
    rows = [(i, " ".join(f"w{r.randrange(400)}" for _ in range(40))) for i in range(100)]  # made-up words
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    want = _brute(rows, katz.in_training)
    for x in katz.score_texts(docs, katz.in_training, bucket_tokens=50).collect():
        assert np.allclose(tuple(x)[1:], want[x.doc_id])
