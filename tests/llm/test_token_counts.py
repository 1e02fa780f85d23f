import os
import random

from tokenizers import Tokenizer, models

from ledgerline.llm import token_counts


def _library(pieces):
    """The same vocabulary in a tokenizer library, with a byte fallback."""
    vocabulary = [("<unk>", 0.0), *((f"<0x{b:02X}>", 0.0) for b in range(256)), *pieces.items()]
    return Tokenizer(models.Unigram(vocabulary, 0, True))


def test_counts_equal_a_tokenizer_library():
    r = random.Random(4)
    pieces = token_counts.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    # Few scores make many ties.
    tied = {p: float(-r.randint(1, 3)) for p in ["a", "b", "ab", "ba", "aab", "bb", "\u2581", "\u2581a", "\u2581\u2581", "\u2581ab", "é", "c\u2581d", "d"]}
    for vocabulary, parts in ((pieces, ["th", "e", "ing", " ", "  ", "é", "ß", "日", "🙂", "\n", "Q", "zz", "7"]), (tied, list("aabb  écd日"))):
        counter, library = token_counts.TokenCounter(vocabulary), _library(vocabulary)
        for _ in range(3000):
            text = "".join(r.choices(parts, k=r.randint(1, 14)))
            want = len(library.encode((" " + text).replace(" ", token_counts.GAP)).ids)
            assert counter.count(text) == want, repr(text)


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (None, "a"), (3, "a b " * 50_000), (3, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS n_tokens")
    got = token_counts.count_tokens(docs, {"a": -1.0, "\u2581a": -1.0, "b": -1.0, "\u2581": -1.0}).collect()
    assert sorted(map(str, map(tuple, got))) == ["(1, 0)", "(2, 0)", "(3, 1)", "(3, 150001)", "(None, 1)"]
    assert token_counts.count_tokens(docs.limit(0), {"a": -1.0}).count() == 0
