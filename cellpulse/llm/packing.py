"""Packing documents into training sequences of a fixed token length.

Documents become pieces of at most one sequence.  Every task packs its share of
the pieces by best fit.  Nearly full sequences are final; underfull ones are
merged as items of further rounds of best fit, in ever fewer tasks.
"""

import unicodedata
import zlib
from array import array
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .bpe import DISPUTED, load_tokenizer, merger, special_strings, tokenizer_path
from .tables import stored
from .words import Memo

#: How the word-level BPE tokenizer cuts a text; what lies between is dropped.
WORD_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"

PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


class WordTokens:
    """A text's token ids as little-endian 32-bit numbers.

    White space never matters to this tokenizer, so each run between blanks is
    encoded alone and remembered for a while.
    """

    def __init__(self, path: str):
        self.tokenizer, self.special = load_tokenizer(path), special_strings(path)
        self.cut, self.encoder = regex.compile(WORD_PIECES), merger(path, r"[^\n]+\n")
        self.runs = Memo(self._encode)

    def _encode(self, run: str) -> bytes:
        if any(s in run for s in self.special) or not run.isascii() and DISPUTED.search(run):
            ids = self.tokenizer.encode(run, add_special_tokens=False).ids
        else:
            pieces = self.cut.findall(unicodedata.normalize("NFC", run).lower())
            ids = self.encoder.encode_ordinary("\n".join(pieces) + "\n") if pieces else []
        return array("I", ids).tobytes()

    def __call__(self, text: str) -> bytes:
        return b"".join(map(self.runs.__getitem__, text.replace("\n", " ").split(" ")))


def pieces_of(docs: DataFrame, path: str, capacity: int, end_id: int) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): each text's ids and the end id, cut only where longer than a sequence."""
    end = array("I", [end_id]).tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = WordTokens(path)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = encode(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            names = ("doc_id", "piece", "start", "length", "ids_crc32")
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            columns = zip(*rows, strict=True) if rows else ([] for _ in names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECE)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bin, offset, tokens in the bin) per item: longest first, each into the fullest bin that has room for it."""
    bins, offsets = np.zeros((2, len(lengths)), np.int64)
    rooms: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms, opened = 0, 0  # bit r is set while some bin has exactly r tokens left
    for item in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[item])
        fitting = open_rooms >> size
        if fitting:
            left = size + (fitting & -fitting).bit_length() - 1
            chosen = rooms[left].pop()
            if not rooms[left]:
                open_rooms ^= 1 << left
        else:
            left, chosen, opened = capacity, opened, opened + 1
        bins[item], offsets[item] = chosen, capacity - left
        if left > size:
            rooms[left - size].append(chosen)
            open_rooms |= 1 << (left - size)
    filled = np.bincount(bins, lengths, opened).astype(np.int64)
    return bins, offsets, filled[bins]


def packed(items: DataFrame, level: int, n_items: int, capacity: int, per_task: int) -> DataFrame:
    """``items`` with their bin, offset and the bin's tokens (``filled``); dealt evenly over tasks, each of which packs its own.

    Dealing mixes long and short items in every task, however the table is ordered.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if held:
            first_bin = (level << 24 | TaskContext.get().partitionId()) << 28
            bins, offsets, filled = best_fit(np.concatenate([batch["length"].to_numpy() for batch in held]), capacity)
            table = pa.Table.from_batches(held)
            for name, values in (("bin", first_bin + bins), ("offset", offsets), ("filled", filled)):
                table = table.append_column(name, pa.array(values))
            yield from table.to_batches()

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in items.schema.fields)
    return items.repartition(-(-n_items // per_task) or 1).mapInArrow(pack, f"{fields}, bin long, offset long, filled long")


def pack_documents(docs: DataFrame, path: str | None = None, capacity: int = 4096, end_id: int = 1, nearly_full: float = 0.995, per_task: int = 50_000) -> DataFrame:
    """Place every document of ``docs`` (doc_id, text) in sequences of at most ``capacity`` tokens.

    Returns a row per piece: doc_id, piece, start, length, ids_crc32,
    sequence_id and offset.  ``ids_crc32`` is the checksum of the piece's ids as
    little-endian 32-bit numbers.  A document is its ids and ``end_id``; only
    one longer than a sequence is cut.  A null or empty text is the end id
    alone; a null doc_id stays null; repeated rows are packed each; an empty
    table gives no rows.

    Each task packs about ``per_task`` pieces by best fit.  Sequences filled to
    the share ``nearly_full`` are done.  All others are the items of the next
    round, in fewer tasks, until a round saves less than one in a thousand.
    """
    pieces = stored(pieces_of(docs, tokenizer_path(path, "word_bpe_49k.json"), capacity, end_id), "token_pieces")
    placed = stored(packed(pieces, 0, pieces.count(), capacity, per_task), "packed_pieces")
    rounds, last = [], placed
    while True:
        underfull = last.where((F.col("offset") == 0) & (F.col("filled") < nearly_full * capacity)).select(F.col("bin").alias("item"), F.col("filled").alias("length"))
        waiting = underfull.count()
        if waiting < 2:
            break
        last = stored(packed(underfull, len(rounds) + 1, waiting, capacity, per_task), "merged_sequences")
        saved = waiting - last.where("offset = 0").count()
        if saved:
            rounds.append(last.select("item", "bin", "offset"))
        if saved * 1000 < waiting:
            break

    final = placed.select(*pieces.columns, F.col("bin").alias("sequence_id"), "offset")
    if rounds:
        final = moved_on(final.withColumnRenamed("sequence_id", "bin"), reduce(lambda later, earlier: moved_on(earlier, later), reversed(rounds)))
        final = final.select(*pieces.columns, F.col("bin").alias("sequence_id"), "offset")
    return final


def moved_on(placed: DataFrame, later: DataFrame) -> DataFrame:
    """``placed`` (..., bin, offset) after whole bins have moved into those of ``later`` (item, bin, offset)."""
    later = later.select(F.col("item").alias("bin"), F.col("bin").alias("new_bin"), F.col("offset").alias("further"))
    columns = [c for c in placed.columns if c not in ("bin", "offset")]
    moved = placed.join(later, "bin", "left")
    return moved.select(*columns, F.coalesce("new_bin", "bin").alias("bin"), (F.col("offset") + F.coalesce("further", F.lit(0))).alias("offset"))
