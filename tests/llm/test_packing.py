import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from ledgerline.llm import packing


def test_ids_equal_the_tokenizer_library():
    path = packing.default_tokenizer()
    with open(path, encoding="utf-8") as f:
        bpe = packing.ByteBpe(f.read())
    whole, r = Tokenizer.from_file(path), random.Random(1)
    # Made-up strings of awkward characters.
    parts = ["a", "the", "Zug", "é", "ß", " ", "  ", "\n", "\t ", "\u00a0", "\u2003", "\x1c", "'s", "'", "12", "²", "日本", "🙂", "_", "...", "<|endoftext|>", "<|", "\r\n"]
    for _ in range(3000):
        text = "".join(r.choices(parts, k=r.randint(0, 12)))
        assert bpe.ids(text).tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)


def test_assignment_fills_sequences_at_even_cost():
    r = random.Random(2)
    for choices, spread in (([1, 5, 90, 700, 2047, 2048, 2049, 9000], 1), (range(20, 600), 0.05)):
        lengths = [r.choice(choices) for _ in range(700)]
        load, cost = defaultdict(int), defaultdict(float)
        for _, _, n, s in packing.assign(lengths):
            assert n > 0
            load[s] += n
            cost[s] += n + n * n / 1024
        assert len(load) == -(-sum(lengths) // 2048) and max(load.values()) <= 2048
        assert np.std(list(cost.values())) <= spread * np.mean(list(cost.values()))


def test_every_id_is_packed_once(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = {x.doc_id: x.text for x in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    whole, pieces, sequences = Tokenizer.from_file(packing.default_tokenizer()), defaultdict(list), defaultdict(list)
    for x in packing.pack_documents_job(spark, folder).collect():
        pieces[x.doc_id].append(x)
        sequences[x.sequence_id].append((x.offset, x.length))
    assert pieces.keys() == docs.keys()
    for i, found in pieces.items():
        ids, at = np.array([*whole.encode(docs[i], add_special_tokens=False).ids, 1], "<u4"), 0
        for x in sorted(found, key=lambda x: x.start):
            assert x.start == at and x.doc_tokens == len(ids) and x.ids_crc32 == zlib.crc32(ids[at : at + x.length].tobytes())
            at += x.length
        assert at == len(ids)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 2048


def test_odd_rows(spark):
    rows = [(1, None, 5), (None, "", 5), (2, "word " * 5000, 5), (2, "word " * 5000, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, offset long")
    got = packing.pack(docs, packing.default_tokenizer(), gathered=3000).collect()
    assert sum(x.length for x in got) == 2 + 2 * max(x.doc_tokens for x in got)
    assert packing.pack(docs.limit(0), packing.default_tokenizer()).count() == 0
