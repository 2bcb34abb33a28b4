"""The word index numbers words like a reader would, and finds phrases across lines."""

from __future__ import annotations

import string
import unicodedata
from collections import defaultdict

from quire.operators import indexing
from quire.operators.words import record_lines


def test_index_and_phrases(spark, monkeypatch):
    monkeypatch.setattr(indexing, "LINES_PER_TASK", 2)
    # Made-up lines: a Greek question mark and a composed and a decomposed accent, lines of marks only, a lone CR.
    texts = {"a.txt": ["The caf\u00e9, the", "-- \u037e", "CAFE\u0301 (again)", "", "the\rcaf\u00e9 ; the"], "b.txt": ["  ", "the"], "c.txt": ["..."]}
    rows = [(i, path, i + 1, line) for path, lines in texts.items() for i, line in enumerate(lines)]
    lines = record_lines(spark.createDataFrame(rows, "line_id long, path string, line_no long, value string"), keep=("line_id", "path", "line_no"))
    index = indexing.word_index(lines, block_words=4).cache()
    want = defaultdict(list)
    for path, records in texts.items():
        plain = [unicodedata.normalize("NFC", word).lower().strip(string.punctuation) for record in records for word in record.replace("\r", " ").split(" ")]
        for number, word in enumerate(filter(None, plain), 1):
            want[word, path, (number - 1) // 4].append(number)
    assert {(row.word, row.path, row.block): row.positions for row in index.collect()} == want

    def places(phrase: str) -> list[tuple]:
        return sorted(tuple(row) for row in indexing.phrase_places(index, phrase).collect())

    assert places("the CAFÉ") == [("a.txt", 1), ("a.txt", 3), ("a.txt", 6)]
    assert places("the café the café") == [("a.txt", 1)]
    assert places("the") == [("a.txt", 1), ("a.txt", 3), ("a.txt", 6), ("a.txt", 8), ("b.txt", 1)]
    assert places("--") == [] and places("unknown") == []
