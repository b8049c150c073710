"""Benchmark passages in documents, found by multi-pattern search over words.

Every run of ``window`` consecutive words of a benchmark item is a pattern.
Searching reads a document from pattern end to pattern end: a table says how far
each pair of words lies from the end of any pattern, so most positions are
skipped.  Where the distance is nil, only patterns ending in that pair are compared.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import alphanumeric_words


class PatternTables:
    """Shift table and suffix buckets of patterns that all have ``length`` words."""

    def __init__(self, length: int):
        self.length, self.block = length, min(2, length)
        self.shift: dict[tuple, int] = {}
        self.buckets: dict[tuple, dict[tuple, set[str]]] = defaultdict(dict)

    def add(self, pattern: tuple, item: str) -> None:
        for end in range(self.block, self.length + 1):
            pair, distance = pattern[end - self.block : end], self.length - end
            self.shift[pair] = min(distance, self.shift.get(pair, distance))
        self.buckets[pattern[-self.block :]].setdefault(pattern, set()).add(item)

    def occurrences(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """(first word, items) of every place where a pattern stands."""
        length, block, shift = self.length, self.block, self.shift.get
        furthest, end, last = length - block + 1, length, len(words)
        while end <= last:
            pair = tuple(words[end - block : end])
            distance = shift(pair, furthest)
            if not distance:
                items = self.buckets[pair].get(tuple(words[end - length : end]))
                if items:
                    yield end - length, items
                distance = 1
            end += distance


def pattern_tables(items: Iterable[tuple[str, str | None]], window: int) -> list[PatternTables]:
    """One table for each pattern length; an item shorter than ``window`` is one pattern."""
    tables: dict[int, PatternTables] = {}
    for item, text in items:
        words = alphanumeric_words(text)
        length = min(window, len(words))
        for start in range(len(words) - length + 1 if length else 0):
            tables.setdefault(length, PatternTables(length)).add(tuple(words[start : start + length]), item)
    return list(tables.values())


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list[tuple[str, str]]]:
    """The benchmark's (item_id, text) in lists of about ``block_bytes``, one at a time; at least one list."""
    block, size = [], 0
    for item, text in benchmark.select(F.col("item_id").cast("string"), F.coalesce("text", F.lit(""))).toLocalIterator():
        if size >= block_bytes:
            yield block
            block, size = [], 0
        block.append(("null" if item is None else item, text))
        size += len(text)
    yield block


def merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same places as spans that don't touch, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _search(sent, window: int):
    """A function of (text, hits, items) that adds what the items in ``sent`` hit; hits are starts and ends in turn."""

    @F.pandas_udf("n_words long, n_hit long, hits array<int>, items array<string>")
    def search(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        tables = pattern_tables(sent.value, window)
        for texts, all_hits, all_items in batches:
            rows = []
            for text, hits, items in zip(texts, all_hits, all_items, strict=True):
                words, found = alphanumeric_words(text), set(items)
                spans = list(zip(hits[::2], hits[1::2], strict=True))
                for table in tables:
                    for start, owners in table.occurrences(words):
                        found |= owners
                        if spans and spans[-1][0] <= start <= spans[-1][1]:
                            spans[-1] = (spans[-1][0], max(spans[-1][1], start + table.length))
                        else:
                            spans.append((start, start + table.length))
                spans = merged(spans)
                rows.append((len(words), sum(e - s for s, e in spans), [x for span in spans for x in span], sorted(found)))
            yield pd.DataFrame(rows, columns=["n_words", "n_hit", "hits", "items"])

    return search


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = 1_000_000) -> DataFrame:
    """Words of each document that lie in a benchmark passage, and whose passages they are.

    ``docs`` is (doc_id, text), ``benchmark`` (item_id, text).  Returns per row
    of ``docs``: doc_id, n_words, n_hit, n_items, items_sha256 (of the ids as
    text, sorted, joined by commas) and contaminated.  A null text has no words;
    a null item_id counts as the id "null".  An item of fewer than ``window``
    words matches as a whole, one without words never.  Repeated rows give a row each.

    The benchmark goes to the tasks in blocks of ``block_bytes`` of text; each
    block searches all documents and adds to what earlier ones found.
    """
    nothing = F.struct(F.array().cast("array<int>").alias("hits"), F.array().cast("array<string>").alias("items"))
    found = docs.select("doc_id", "text", nothing.alias("found"))
    for block in _blocks(benchmark, block_bytes):
        search = _search(docs.sparkSession.sparkContext.broadcast(block), window)
        found = found.select("doc_id", "text", search("text", "found.hits", "found.items").alias("found"))
    return found.select(
        "doc_id",
        "found.n_words",
        "found.n_hit",
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"),
    )
