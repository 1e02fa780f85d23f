"""Count the tokens of a unigram tokenizer without building them."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GAP = "\u2581"  # stands for a space in pieces
_CACHED = 500_000
_UNITS = re.compile(" *[^ ]+| +")


def read_pieces(model: str) -> dict[str, float]:
    """Ordinary pieces of a sentencepiece model file with their scores."""
    m = sentencepiece.SentencePieceProcessor(model_file=model)
    usual = (i for i in range(m.get_piece_size()) if not (m.is_control(i) or m.is_unknown(i) or m.is_byte(i) or m.is_unused(i)))
    return {m.id_to_piece(i): m.get_score(i) for i in usual}


class TokenCounter(dict):
    """Number of pieces in the best split of a text: the one with the highest sum of scores.

    An Aho-Corasick automaton finds all pieces; the best score and its number of pieces are carried
    from each character to the next. Of equal scores, the split whose last piece is longer wins. A
    character that is no piece costs 10 more than the worst piece and counts as its UTF-8 bytes.

    If pieces have gaps only in front, texts split before each gap and counts of words are
    remembered in the dictionary.
    """

    def __init__(self, pieces: dict[str, float]):
        super().__init__()
        self.pieces = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.unknown = min(pieces.values()) - 10
        self.by_word = not any(GAP in piece.lstrip(GAP) for piece in pieces)

    def __missing__(self, unit: str) -> int:
        text = unit.replace(" ", GAP)
        best, count, single = [0.0], [0], -1
        found = iter(self.pieces.iter(text))
        end, match = next(found, (len(text), None))
        for at, char in enumerate(text):
            top, n, longest = None, 0, 0
            single = False
            while end == at:
                length, score = match
                single |= length == 1
                score += best[at + 1 - length]
                if top is None or score > top or score == top and length > longest:
                    top, n, longest = score, count[at + 1 - length] + 1, length
                end, match = next(found, (len(text), None))
            if not single and (top is None or best[at] + self.unknown > top):
                top, n = best[at] + self.unknown, count[at] + len(char.encode())
            best.append(top)
            count.append(n)
        if len(unit) < 40:
            if len(self) >= _CACHED:
                self.clear()
            self[unit] = count[-1]
        return count[-1]

    def count(self, text: str) -> int:
        """Tokens of a text; a gap is put before it, as the tokenizer does."""
        if not text:
            return 0
        units = _UNITS.findall(" " + text) if self.by_word else [" " + text]
        return sum([self[u] for u in units])


def count_tokens(docs: DataFrame, pieces: dict[str, float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token count of each whole text: (``id_col``, n_tokens), one row per input row.

    Null and empty texts have none. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(pieces)
        for batch in batches:
            counts = [counter.count(t.as_py() or "") for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], ["id", "n_tokens"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, n_tokens long").withColumnRenamed("id", id_col)


def count_tokens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document under the unigram reading of the 32,000-piece vocabulary."""
    pieces = read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), pieces)
