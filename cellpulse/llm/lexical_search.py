"""Ranked lexical search in reverse: the queries wait in the tasks and the documents stream past them.

The queries' terms form an inverted index that every task holds.  A document's
term counts are looked up in it once, which scores the document for all queries
that share a term with it.  Each task keeps a bounded heap of the best documents
for each query; the heaps are merged at the end.
"""

import math
from collections.abc import Iterator
from heapq import heappush, heappushpop
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from .words import alphanumeric_words

#: Percent of a document's length that counts towards its score's damping; the rest is the same for all.
LENGTH_PERCENT = 90


def inverted_index(texts: list[str | None]) -> tuple[dict[bytes, int], np.ndarray, np.ndarray]:
    """(terms, starts, queries): term number t stands in ``queries[starts[t]:starts[t + 1]]``."""
    terms: dict[bytes, int] = {}
    pairs = [(terms.setdefault(word, len(terms)), query) for query, text in enumerate(texts) for word in set(alphanumeric_words(text))]
    numbers, queries = np.array(sorted(pairs), np.int64).reshape(-1, 2).T
    return terms, np.searchsorted(numbers, np.arange(len(terms) + 1)), queries.copy()


def term_counts(text: str | None, terms: dict[bytes, int]) -> tuple[int, np.ndarray, np.ndarray]:
    """(words in the text, numbers of the ``terms`` it holds, how often each occurs)."""
    words = alphanumeric_words(text)
    numbers = np.fromiter(map(terms.get, words, repeat(-1)), np.int64, len(words))
    return len(words), *np.unique(numbers[numbers >= 0], return_counts=True)


def _statistics(docs: DataFrame, sent) -> tuple[int, int, np.ndarray]:
    """(documents with a word, words in all, documents that hold each term); a number per term comes back, never documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = sent.value[0]
        holding, filled, words = np.zeros(len(terms), np.int64), 0, 0
        for batch in batches:
            for text in batch["text"]:
                n, found, _ = term_counts(text.as_py(), terms)
                holding[found] += 1
                filled += n > 0
                words += n
        seen = np.flatnonzero(holding)
        yield pa.RecordBatch.from_pydict({"term": pa.array([-2, -1, *seen.tolist()], pa.int64()), "n": pa.array([filled, words, *holding[seen].tolist()], pa.int64())})

    totals = dict(docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect())
    holding = np.zeros(len(sent.value[0]), np.int64)
    for term, n in totals.items():
        if term >= 0:
            holding[term] = n
    return totals.get(-2, 0), totals.get(-1, 0), holding


def _best(docs: DataFrame, sent, first_number: int, id_type, top: int) -> DataFrame:
    """(number, item_id, doc_id, score): the ``top`` documents for each query within each task."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, starts, queries, weights, filled, words, names = sent.value
        heaps, entry_score = [[] for _ in names], np.ones(len(names), np.int64)
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                n, found, times = term_counts(text.as_py(), terms)
                if not len(found):
                    continue
                damping = 100 - LENGTH_PERCENT + LENGTH_PERCENT * n * filled // words
                gains = weights[found] * (1_000_000_000 * times // (1000 * times + 8 * damping))
                holders = starts[found + 1] - starts[found]
                places = np.repeat(starts[found] - np.cumsum(holders) + holders, holders) + np.arange(holders.sum())
                scores = np.zeros(len(names), np.int64)
                np.add.at(scores, queries[places], np.repeat(gains, holders))
                for query in np.flatnonzero(scores >= entry_score).tolist():
                    heap, entry = heaps[query], (int(scores[query]), doc_id is not None, -(doc_id or 0))
                    if len(heap) < top:
                        heappush(heap, entry)
                    else:
                        heappushpop(heap, entry)
                    if len(heap) == top:
                        entry_score[query] = heap[0][0]
        rows = [(first_number + query, names[query], -negated if known else None, score) for query, heap in enumerate(heaps) for score, known, negated in heap]
        kinds = (pa.int64(), to_arrow_type(id_type), pa.int64(), pa.int64())
        columns = zip(*rows, strict=True) if rows else ([] for _ in kinds)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["number", "item_id", "doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, f"number long, item_id {id_type.simpleString()}, doc_id long, score long")


def _blocks(items: DataFrame, block_bytes: int) -> Iterator[list[tuple]]:
    """The queries' (item_id, text) in lists of about ``block_bytes`` of text, one at a time; at least one list."""
    block, size = [], 0
    for item_id, text in items.select("item_id", "text").toLocalIterator():
        if size >= block_bytes:
            yield block
            block, size = [], 0
        block.append((item_id, text))
        size += len(text or "")
    yield block


def search_documents(docs: DataFrame, items: DataFrame, top: int = 10, block_bytes: int = 4_000_000) -> DataFrame:
    """The ``top`` documents of ``docs`` (doc_id, text) for each query of ``items`` (item_id, text).

    Terms are runs of letters, digits and non-ASCII characters, with A-Z in
    lower case.  A rare term weighs more than a frequent one, further
    occurrences add less and less, and long documents are damped.  Scores are
    whole numbers, so they don't depend on the order of the work.

    Returns item_id, rank (from 1), doc_id and score.  Equal scores rank by
    ascending doc_id, a null doc_id last.  Documents that share no term with a query
    are left out, so a null or empty text is never found, and a query without
    terms gives no rows.  Each row of ``items`` is a query of its own, also
    where ids repeat, and each row of ``docs`` a document.

    Queries go to the tasks in blocks of ``block_bytes`` of text; each block
    reads the documents twice, once for how many hold each term.
    """
    context, id_type = docs.sparkSession.sparkContext, items.schema["item_id"].dataType
    found, first_number = None, 0
    for block in _blocks(items, block_bytes):
        names, texts = [item_id for item_id, _ in block], [text for _, text in block]
        terms, starts, queries = inverted_index(texts)
        filled, words, holding = _statistics(docs, context.broadcast((terms,)))
        weights = np.array([math.floor(1000 * math.log((2 * filled + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
        best = _best(docs, context.broadcast((terms, starts, queries, weights, filled, words, names)), first_number, id_type, top)
        found, first_number = best if found is None else found.union(best), first_number + len(block)
    order = Window.partitionBy("number").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")
