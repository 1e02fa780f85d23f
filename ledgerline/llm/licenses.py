"""Find license notices in texts, whole or with small changes.

All notices and phrases form one suffix automaton (``suffix_automaton``). A text streams through it once; the
long matches are then chained, in the order of both text and notice, into the spans that a notice covers.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.suffix_automaton import SuffixAutomaton

LEAST = 4  # words of a match that may be part of a notice
GAP = 12  # words of the text between two matches of one notice
COVERED = 0.8  # share of a notice's words that a text must hold

# Phrases that name a license wherever they stand.
PHRASES = [
    ("gpl", "GNU General Public License"),
    ("apache", "Apache License"),
    ("cc-by", "CC BY"),
    ("mit", "MIT License"),
]

# Standard notices, by SPDX license identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", """you may not use this file except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0. Unless required by applicable law or agreed to in writing, software
        distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,
        either express or implied. See the License for the specific language governing permissions and limitations
        under the License."""),
    ("BSD-2-Clause", """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice,
        this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above
        copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
        materials provided with the distribution."""),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("GPL-2.0", "licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option)
        any later version."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial portions of the
        Software."""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
]

_WORD = re.compile(rb"[a-z0-9\x80-\xff]+")
_SPAN = "label string, start long, end long, covered double"
_RESULT = f"n_words long, phrases array<struct<label string, start long>>, notices array<struct<{_SPAN}>>"


def words_of(text: bytes) -> list[bytes]:
    """Words of a UTF-8 text: runs of letters, digits and characters beyond ASCII, A-Z lower-cased."""
    return _WORD.findall(text.lower())


class LicenseFinder:
    """Finds phrases (label, text) and notices (label, text) in texts."""

    def __init__(self, phrases: list[tuple[str, str]], notices: list[tuple[str, str]], least: int = LEAST, gap: int = GAP, covered: float = COVERED):
        self.labels = [label for label, _ in phrases + notices]
        templates = [words_of(text.encode()) for _, text in phrases + notices]
        if not all(templates):
            raise ValueError("a phrase or notice has no words")
        self.sizes = [len(words) for words in templates]
        self.phrases, self.least, self.gap, self.covered = len(phrases), least, gap, covered
        self.automaton = SuffixAutomaton(templates, least)

    def find(self, words: list[bytes]) -> tuple[list[dict], list[dict]]:
        """Places of phrases and spans of notices, by first word."""
        places, matches = [], defaultdict(list)
        closed, ends = self.automaton.closed, self.automaton.ends
        for at, length, state, last in self.automaton.read(words):
            for size, number in closed[state]:
                if size <= length and number < self.phrases:
                    places.append((at - size, self.labels[number]))
            if last and length >= self.least:
                for number, end in ends[state]:
                    if number >= self.phrases:
                        matches[number].append((at, end, length))
        spans = sorted({span for number, found in matches.items() for span in self._chains(number, found)})
        return (
            [{"label": label, "start": start} for start, label in sorted(places)],
            [{"label": label, "start": start, "end": end, "covered": covered} for start, end, label, covered in spans],
        )

    def _chains(self, number: int, matches: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, str, float]]:
        """Spans of the text that hold enough of a notice: (first word, end, label, share of the notice).

        ``matches`` are (end in the text, end in the notice, length), in the order of the text. A match goes on
        from one that ends earlier in both and at most ``gap`` words before it; what overlaps counts once.
        """
        best: list[tuple[int, int]] = []  # words covered by the best chain to each match, its first word
        oldest = 0
        for at, end, length in matches:
            while matches[oldest][0] < at - self.sizes[number] - self.gap:
                oldest += 1
            top = (length, at - length)
            for (before, reached, _), (covered, start) in zip(matches[oldest : len(best)], best[oldest:]):
                new = min(length, at - before, end - reached)
                if new > 0 and at - length - before <= self.gap:
                    top = max(top, (covered + new, start))
            best.append(top)
        fullest: dict[int, tuple[int, int]] = {}
        for (covered, start), (at, _, _) in zip(best, matches):
            if covered >= self.covered * self.sizes[number]:
                fullest[start] = max(fullest.get(start, (0, 0)), (covered, at))
        free = 0
        for start, (covered, at) in sorted(fullest.items()):
            if start >= free:
                yield start, at, self.labels[number], covered / self.sizes[number]
                free = at


def find_licenses(
    docs: DataFrame, phrases: list[tuple[str, str]] = PHRASES, notices: list[tuple[str, str]] = NOTICES,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """License phrases and notices in each whole text: (``id_col``, n_words, phrases, notices), a row per input row.

    ``phrases`` are all places (label, start) where a phrase's words stand one after another. ``notices`` are
    spans (label, start, end, covered) with at least four fifths of a notice's words in order, in runs of
    four and more with few other words between. Positions count words from 0, ends are exclusive.
    Null and empty texts have no words and nothing else. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = LicenseFinder(phrases, notices)
        kinds = [pa.int64(), pa.list_(pa.struct({"label": pa.string(), "start": pa.int64()})), pa.list_(
            pa.struct({"label": pa.string(), "start": pa.int64(), "end": pa.int64(), "covered": pa.float64()})
        )]
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                words = words_of(text.as_py() or b"")
                rows.append((len(words), *finder.find(words)))
            columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], ["id", "n_words", "phrases", "notices"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, {_RESULT}").withColumnRenamed("id", id_col)


def license_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """License labels of every document, with the places of the phrases that name one."""
    found = find_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))

    def joined(labels):
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    named, noticed = F.col("phrases.label"), F.col("notices.label")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"), F.array_max("phrases.start").alias("last_word"),
        joined(named).alias("base_labels"), joined(F.concat(named, noticed)).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.covered"), F.lit(0.0))).alias("score"),
    )
