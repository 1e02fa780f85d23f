import random
import re

from ledgerline.llm import licenses
from ledgerline.llm.suffix_automaton import SuffixAutomaton


def _phrase_places(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    places = []
    for label, phrase in licenses.PHRASES:
        wanted = phrase.lower().split()
        places += [(i, label) for i in range(len(words)) if words[i : i + len(wanted)] == wanted]
    return len(words), sorted(places)


def test_matching_statistics_equal_brute_force():
    r = random.Random(4)
    for _ in range(60):
        templates = [[r.choice([b"a", b"b", b"c"]) for _ in range(r.randint(1, 9))] for _ in range(4)]
        automaton = SuffixAutomaton(templates, 2)
        runs = {tuple(t[i:j]) for t in templates for i in range(len(t)) for j in range(i + 1, len(t) + 1)}
        text = [r.choice([b"a", b"b", b"c", b"other"]) for _ in range(40)]
        steps = {at: (length, state, last) for at, length, state, last in automaton.read(text)}
        longest = [max((k for k in range(1, at + 1) if tuple(text[at - k : at]) in runs), default=0) for at in range(len(text) + 2)]
        for at in range(1, len(text) + 1):
            length, state, last = steps.get(at, (0, 0, False))
            assert length == longest[at]
            run = tuple(text[at - length : at])
            if length:
                assert last == (at == len(text) or run + (text[at],) not in runs)
            if length >= 2:
                assert sorted(automaton.ends[state]) == [(n, i) for n, t in enumerate(templates) for i in range(length, len(t) + 1) if tuple(t[i - length : i]) == run]
            closed = {n for size, n in automaton.closed[state] if size <= length} if length else set()
            assert closed == {n for n, t in enumerate(templates) if text[max(0, at - len(t)) : at] == t}


def test_documents_equal_brute_force(spark, data_root):
    folder = f"{data_root}/sf0.01"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = licenses.license_labels_job(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        n_words, places = _phrase_places(texts[r.doc_id])
        starts = [at for at, _ in places] or [None]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (n_words, len(places), min(starts), max(starts))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(r.base_labels.split(",")) <= set(r.labels.split(",")) and 0 <= r.score <= 1
    assert any("GPL-3.0" in r.labels for r in rows)


def test_changed_notices():
    finder = licenses.LicenseFinder(licenses.PHRASES, licenses.NOTICES)
    text = "Released under the MIT License".split()

    def labels(words):
        return [n["label"] for n in finder.find(licenses.words_of(" ".join(words).encode()))[1]]

    full = [t for label, t in licenses.NOTICES if label == "MIT"][-1].split()
    assert labels(text) == ["MIT"] and labels(full) == ["MIT"]
    assert labels(full[:30] + ["and", "now", "other", "words"] + full[32:]) == ["MIT"]  # a passage was replaced
    assert labels(["so"] + full * 3 + ["on"]) == ["MIT"] * 3
    assert labels(full[: len(full) // 2]) == []  # half a notice
    assert labels(full[60:] + full[:60]) == []  # halves in the wrong order
    spans = finder.find(licenses.words_of(" ".join(["so", *full]).encode()))[1]
    assert (spans[0]["start"], spans[0]["end"], spans[0]["covered"]) == (1, len(licenses.words_of(" ".join(full).encode())) + 1, 1.0)


def test_odd_rows(spark):
    long = "Licensed under CC BY-NC 4.0. " * 20_000
    rows = [(1, None), (1, ""), (None, "MIT license mit LICENSE"), (2, "\u2002..."), (3, long)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS id", "2 AS phrases", "3 AS n_words")
    got = licenses.find_licenses(docs).selectExpr("doc_id", "n_words", "size(phrases)", "size(notices)").collect()
    assert [tuple(r) for r in got] == [(1, 0, 0, 0), (1, 0, 0, 0), (None, 4, 2, 0), (2, 1, 0, 0), (3, 140_000, 20_000, 20_000)]
    assert licenses.find_licenses(docs.limit(0)).count() == 0
