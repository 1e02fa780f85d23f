import random
import re
from collections import defaultdict

from ledgerline.llm import mixing


def _targets(sizes, weights, most):
    """Share again and again until no source is above its bound."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, free = {}, set(order)
    while free:
        left = sum(sizes.values()) - sum(target.values())
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        above = {s for s in free if share[s] > most * sizes[s]}
        if not above:
            return target | share
        target |= {s: most * sizes[s] for s in above}
        free -= above
    return target


def test_targets_and_budgets(spark):
    r = random.Random(3)
    rows = []
    for i in range(400):
        source = r.choice(["a", "a", "a", "a", "b", "c", "é", "Z", None, "tiny"])
        words = r.randint(0, 40) if source != "tiny" else 1
        rows.append((i, " ".join(["w"] * words) if r.random() < 0.95 else None, source, "x"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target string")
    got = mixing.mix_sources(docs, run_documents=30).collect()
    again = mixing.mix_sources(docs.repartition(3), run_documents=30).collect()
    assert sorted(got) == sorted(again) and len(got) == len(rows)
    sizes, taken, of = defaultdict(int), defaultdict(int), {i: s for i, _, s, _ in rows}
    for x in got:
        sizes[of[x.doc_id]] += x["size"]
        taken[of[x.doc_id]] += x.taken
        assert 0 <= x.taken <= 3 * x["size"]
    want = _targets(sizes, (5, 2, 1), 3)
    for x in got:
        assert x.source_size == sizes[of[x.doc_id]] and abs(x.target - want[of[x.doc_id]]) < 1e-6
    assert all(abs(taken[s] - want[s]) <= 1 for s in want)


def test_mixed_documents_hold_the_words_taken(spark):
    rows = [(1, " a\tb  c d\n", "x"), (2, "e f", "x"), (3, "g h i j k l m", "y"), (4, None, "y"), (5, "n", "z"), (6, "", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = {x.doc_id: x.taken for x in mixing.mix_sources(docs).collect()}
    words, texts = defaultdict(int), dict((i, t) for i, t, _ in rows)
    mixed = mixing.take_mix(docs)
    assert mixed.columns == docs.columns
    for x in mixed.collect():
        assert texts[x.doc_id].startswith(x.text)
        words[x.doc_id] += len(re.findall(r"\S+", x.text))
    assert dict(words) == {i: n for i, n in taken.items() if n}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.mix_sources(docs).count() == 0 and mixing.take_mix(docs).count() == 0
