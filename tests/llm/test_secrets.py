import hashlib
import itertools
import random
import re
import time

import numpy as np

from ledgerline.llm import secrets

# All credentials in this file are made up for the tests.


def test_patterns_equal_their_definition():
    r = random.Random(8)
    parts = ["token", "API_KEY", "apikey", "passwd", '"', "'", " ", "  ", ":", "=", "abc", "12345678", "ſecret", "Key", "é", "AKIA", "AKIAAKIA", "ABCDEFGH12345678", "deadbeef" * 3, "0f", "\n"]
    plain = {
        "assign": re.compile("((?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY]))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"),
        "access": re.compile("AKIA[A-Z0-9]+"), "hex": re.compile("[0-9a-f]+"),
    }
    for _ in range(5000):
        text = "".join(r.choices(parts, k=r.randint(1, 10)))
        want = [(m.start(), m.end(), "assign") for m in plain["assign"].finditer(text) if len(m[2]) >= 6]
        want += [(m.start(), m.end(), k) for k, n in (("access", 20), ("hex", 24)) for m in plain[k].finditer(text) if len(m[0]) >= n]
        assert secrets.pattern_spans(text) == sorted(want, key=lambda s: (s[0], secrets.KINDS.index(s[2])))


def test_long_texts_take_time_in_proportion():
    # One word of punctuation, and many credentials with as many other values between them.
    for text in ("1" + "!" * 300_000 + "a", "'" * 300_000 + "=", "token=abc123 id=77 " * 20_000):
        start = time.monotonic()
        found = secrets.find(text, secrets.Tagger())
        assert time.monotonic() - start < 20
        assert len(found) == text.count("token")


def test_covered_equals_its_definition():
    r = random.Random(2)
    for _ in range(500):
        spans = sorted((a, a + r.randint(1, 9), "hex") for a in r.choices(range(40), k=r.randint(0, 5)))
        a = r.randrange(40)
        b = a + r.randint(1, 5)
        assert secrets.Covered(spans).meets(a, b) == any(s < b and a < e for s, e, _ in spans)


def test_tags_are_the_best_of_all():
    r = np.random.default_rng(1)
    tagger = secrets.Tagger()
    tagger.weights, tagger.moves, tagger.first = r.normal(size=tagger.weights.shape), r.normal(size=(3, 3)), r.normal(size=3)
    run = r.normal(size=(5, len(tagger.weights)))

    def score(tags):
        return tagger.first[tags[0]] + sum(run[i] @ tagger.weights[:, t] for i, t in enumerate(tags)) + sum(tagger.moves[a, b] for a, b in zip(tags, tags[1:]))

    assert tuple(tagger.tag(run)) == max(itertools.product(range(3), repeat=5), key=score)
    x, y = run[None], np.array([[0, 1, 2, 0, 1]])
    grad = tagger._gradient(x, y, np.ones((1, 5), bool))[1]
    total = np.logaddexp.reduce([score(t) for t in itertools.product(range(3), repeat=5)])
    before = score(y[0]) - total
    tagger.moves[1, 2] += 1e-5
    total = np.logaddexp.reduce([score(t) for t in itertools.product(range(3), repeat=5)])
    assert abs((score(y[0]) - total - before) / 1e-5 - grad[1, 2]) < 1e-3


def test_model_adds_secrets_and_spares_other_words(spark, data_root):
    r = random.Random(6)
    lines = [f"The line has {r.choice(['password=', 'token = ', 'AKIA'])}{''.join(r.choices('0123456789abcdef', k=18))} in it" for _ in range(300)]
    lines = [x.upper() if "AKIA" in x else x for x in lines]
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").select("doc_id", "text")
    docs = docs.unionByName(spark.createDataFrame([(-i, x) for i, x in enumerate(lines, 1)], docs.schema))
    tagger = secrets.train(docs)
    for text, value in (("set credential = \"b7db7aa4a5fcc78305\" here", "b7db7aa4a5fcc78305"), ("The db_pwd=9c8f6006a3af39d897 is", "9c8f6006a3af39d897")):
        assert [text[a:b] for a, b, k in secrets.find(text, tagger) if k == "model"] == [value]
    plain = "See 42.144.35.254, call +1 (988) 555-2485, mail bosbt.42@mail8.example.com at 10:30: 3. card 4041894974608795 from 2024-01-05"
    assert secrets.find(plain, tagger) == []
    found = secrets.scan(docs, tagger).selectExpr("count(*) AS n", "count_if(exists(spans, s -> s.kind = 'model')) AS added").first()
    assert found.n == docs.count() and found.added <= 0.01 * found.n


def test_digest_covers_the_patterns_spans(spark, data_root):
    folder = f"{data_root}/sf0.1"
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    got = secrets.scan_documents_job(spark, folder).collect()
    assert len(got) == len(docs) and any(r.n_hex for r in got)
    for r in got:
        spans = secrets.pattern_spans(docs[r.doc_id] or "")
        text = ",".join(f"{k}:{a}:{b}" for a, b, k in spans)
        assert r.base_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(k == kind for *_, k in spans) for kind in secrets.KINDS[:3]]
        assert set(text.split(",")) <= {*r.spans.split(","), ""}


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "é token: abcdef1"), (3, "x " * 200_000 + "1" * 100_000)], "doc_id long, text string").selectExpr("*", "1 AS spans")
    got = secrets.scan(docs, None).collect()
    assert [(r.doc_id, [tuple(s) for s in r.spans]) for r in got] == [(1, []), (2, []), (None, [("assign", 2, 16)]), (3, [("hex", 400_000, 500_000)])]
    assert secrets.train(docs.limit(2)) is None


def test_finds_credentials_of_letters_only(spark):
    r = random.Random(3)
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
    words = "the of and house river because under people walk green credential".split()
    rows = []
    for i in range(600):
        plain = " ".join(r.choices(words, k=12))
        rows.append((i, f"{plain} {r.choice(['password', 'secret', 'token'])} = {''.join(r.choices(letters, k=16))} {plain}" if i % 2 else f"{plain}: {plain}"))
    tagger = secrets.train(spark.createDataFrame(rows, "doc_id long, text string"))
    text = "the green credential = QwErTyUiOpAsDfGh under people"
    assert [text[a:b] for a, b, _ in secrets.find(text, tagger)] == ["QwErTyUiOpAsDfGh"]
    tagged = {"the password is correct horse battery staple"[a:b] for run in secrets.signal_runs("the password is correct horse battery staple") for a, b in run}
    assert {"correct", "horse", "battery", "staple"} <= tagged
