"""Pack tokenised documents into training sequences of equal length and even attention cost."""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

SEQUENCE = 2048
END_ID = 1
# Tokens that one task gathers before it packs them.
GATHERED = 2_000_000
# Cost of attention between two tokens of a document, against that of one token.
PAIR_COST = 1 / 1024

_SPLIT = re.compile(r"(?<=\S) (?=\S)")
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_CACHED = 500_000


class ByteBpe(dict):
    """Token ids of a byte-level BPE tokenizer file, with the ids of words remembered.

    No token of such a tokenizer spans a space with characters on both sides, so a text is encoded
    piece by piece, each piece with the space before it. The dictionary holds the ids of pieces.
    """

    def __init__(self, file: str):
        super().__init__()
        self.whole = Tokenizer.from_str(file)
        spec = json.loads(file)
        self.added = [t["content"] for t in spec.get("added_tokens", [])]
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that the file writes as themselves
        letters = {chr(b): b for b in shown}
        letters |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
        ranks = {bytes(letters[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in self.added}
        self.bpe = tiktoken.Encoding("file", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self.bpe.encode_ordinary(" " + piece), np.uint32).tobytes()
        if len(piece) < 40:
            if len(self) >= _CACHED:
                self.clear()
            self[piece] = ids
        return ids

    def ids(self, text: str) -> np.ndarray:
        if any(t in text for t in self.added):
            return np.array(self.whole.encode(text, add_special_tokens=False).ids, np.uint32)
        first, *rest = _SPLIT.split(text)
        start = np.array(self.bpe.encode_ordinary(first), np.uint32).tobytes()
        return np.frombuffer(start + b"".join([self[p] for p in rest]), np.uint32)


def assign(lengths: list[int], size: int = SEQUENCE, pair_cost: float = PAIR_COST) -> list[tuple[int, int, int, int]]:
    """Pieces (document, start, length, sequence) that fill as few sequences as possible.

    Whole sequences are cut from the start of long documents. What remains is taken in descending
    length; each goes to the sequence of the lowest cost so far that has room, where a piece costs
    its length plus ``pair_cost`` times its square. One that fits nowhere is cut over the
    sequences of the lowest cost.
    """
    pieces, rest, used = [], [], 0
    for doc, n in enumerate(lengths):
        for start in range(0, n - size + 1, size):
            pieces.append((doc, start, size, used))
            used += 1
        if n % size:
            rest.append((n % size, doc, n - n % size))
    open_ = [(0.0, used + i, size) for i in range(-(-sum(r[0] for r in rest) // size))]
    for n, doc, start in sorted(rest, key=lambda r: (-r[0], r[1])):
        passed = []
        while open_ and open_[0][2] < n:
            passed.append(heapq.heappop(open_))
        parts = [heapq.heappop(open_)] if open_ else []
        while not parts or sum(p[2] for p in parts) < n:
            parts.append(passed.pop(0))
        for cost, sequence, room in parts:
            length = min(n, room)
            pieces.append((doc, start, length, sequence))
            n, start = n - length, start + length
            if room > length:
                heapq.heappush(open_, (cost + length + pair_cost * length * length, sequence, room - length))
        for entry in passed:
            heapq.heappush(open_, entry)
    return pieces


def _packer(file: str, size: int, end_id: int, gathered: int, id_type: pa.DataType):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, ids, docs, held = ByteBpe(file), [], [], 0
        number = TaskContext.get().partitionId() << 32

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal number
            pieces = sorted(assign([len(d) for d in docs], size), key=lambda p: (p[3], p[0], p[1]))
            offsets, at = [], {}
            for _, _, length, sequence in pieces:
                offsets.append(at.get(sequence, 0))
                at[sequence] = offsets[-1] + length
            columns = [
                pa.array([ids[d] for d, *_ in pieces], id_type), pa.array([p[1] for p in pieces], pa.int64()),
                pa.array([p[2] for p in pieces], pa.int64()), pa.array([docs[d][s : s + n].tobytes() for d, s, n, _ in pieces], pa.binary()),
                pa.array([len(docs[d]) for d, *_ in pieces], pa.int64()), pa.array([number + p[3] for p in pieces], pa.int64()),
                pa.array(offsets, pa.int64()),
            ]
            number += len(at)
            yield pa.RecordBatch.from_arrays(columns, ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            for i, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(i)
                docs.append(np.append(bpe.ids(text.as_py() or ""), np.uint32(end_id)))
                held += len(docs[-1])
                if held >= gathered:
                    yield from flush()
                    ids, docs, held = [], [], 0
        if docs:
            yield from flush()

    return run


def pack(
    docs: DataFrame, tokenizer: str, size: int = SEQUENCE, end_id: int = END_ID, id_col: str = "doc_id",
    text_col: str = "text", gathered: int = GATHERED,
) -> DataFrame:
    """Pieces of documents, packed: (``id_col``, start, length, ids, doc_tokens, sequence_id, offset).

    ``tokenizer`` is the path of a byte-level BPE file; ``end_id`` follows each document. ``ids``
    holds the piece's token ids, 32 bits each, little-endian. Each task packs the documents it
    reads, ``gathered`` tokens at a time, so nothing is shuffled and only one sequence's worth of
    padding arises each time. Rows are packed as they are: null texts are empty, repeated rows are
    packed again. Other columns are ignored.
    """
    with open(tokenizer, encoding="utf-8") as f:
        file = f.read()
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    kind = "id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return rows.mapInArrow(_packer(file, size, end_id, gathered, pa.int64()), kind).withColumnRenamed("id", id_col)


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pack_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens; pieces carry a checksum of their ids."""
    packed = pack(spark.read.parquet(f"{data_dir}/documents.parquet"), default_tokenizer())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
