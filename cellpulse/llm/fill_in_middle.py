"""Fill-in-the-middle training texts: a document is cut in three and its middle moved to the end.

Whole batches of documents are handled as one array of bytes.  A difference array
holds how much further each piece moves than the one before it; its running
sum gives every byte its new place, and one scatter writes all outputs.  Texts
are restored by the same sums and a gather.
"""

import hashlib
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
FORMS = np.array(["plain", "psm", "spm"])
LETTER = np.array([65 <= c <= 90 or 97 <= c <= 122 for c in range(256)])


def bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(data, ends): the texts' UTF-8 bytes one after the other, and where each text ends, after a leading 0; null is empty."""
    column = column.fill_null("").cast(pa.large_binary())
    _, ends, data = column.buffers()
    ends = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]] if data else np.zeros(0, np.uint8)
    return data, ends - ends[0]


def texts_of(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    column = pa.Array.from_buffers(pa.large_string(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)])
    return column.cast(pa.string())


def chunks(batch: pa.RecordBatch, text: str, chunk_bytes: int) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices of about ``chunk_bytes`` of text, which bounds the arrays that a slice needs."""
    (_, ends), first = bytes_of(batch[text]), 0
    while first < len(batch):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + chunk_bytes, "right")) - 1)
        yield batch.slice(first, last - first)
        first = last


def moves(starts: np.ndarray, shifts: np.ndarray, size: int) -> np.ndarray:
    """The place of each of ``size`` bytes after its piece's shift; pieces are in order of ``starts`` and may be empty."""
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, starts, np.diff(shifts, prepend=0))
    return np.cumsum(steps[:-1]) + np.arange(size)


def sentinels(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where <P>, <S> and <M> stand within one text."""
    at = np.flatnonzero(data[: max(0, len(data) - 2)] == ord("<"))
    at = at[(data[at + 2] == ord(">")) & np.isin(data[at + 1], np.frombuffer(b"PSM", np.uint8))]
    return at[at + 3 <= ends[np.searchsorted(ends, at, "right")]]


def draws(doc_ids: list[int | None], seed: int) -> np.ndarray:
    """Four numbers of 32 bits per document, from its id alone."""
    digests = (hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).digest() for i in doc_ids)
    return np.array([struct.unpack(">4I", d[:16]) for d in digests], np.int64).reshape(-1, 4).T


def transformed(batch: pa.RecordBatch, seed: int, plain_percent: int, suffix_first_percent: int) -> pa.RecordBatch:
    data, ends = bytes_of(batch["text"])
    starts, stops = ends[:-1], ends[1:]
    characters = (data & 0xC0) != 0x80
    units = characters.copy()
    units[1:] &= ~(LETTER[data[1:]] & LETTER[data[:-1]])
    units[starts[stops > starts]] = True
    unit_places = np.append(np.flatnonzero(units), len(data))
    first = np.searchsorted(unit_places, ends)
    n = np.diff(first)

    one, two, three, four = draws(batch["doc_id"].to_pylist(), seed)
    one, two = one % (n + 1), two % (n + 1)
    cut, resume = unit_places[first[:-1] + np.minimum(one, two)], unit_places[first[:-1] + np.maximum(one, two)]
    marked = np.isin(np.arange(len(n)), np.searchsorted(ends, sentinels(data, ends), "right") - 1)
    form = np.where((n == 0) | marked | (three % 100 >= 100 - plain_percent), 0, np.where(four % 100 < suffix_first_percent, 2, 1))
    moved, suffix_first = form > 0, form == 2

    # Nine more bytes per transformed text; by form, each piece also passes the pieces and sentinels now before it.
    new_ends = np.append(0, np.cumsum(stops - starts + 9 * moved))
    base, prefix, middle, suffix = new_ends[:-1] - starts, cut - starts, resume - cut, stops - resume
    shifts = np.stack([
        base + moved * np.where(suffix_first, suffix + 6, 3),
        base + moved * (suffix + 9),
        base + moved * np.where(suffix_first, 3 - prefix - middle, 6 - middle),
    ], axis=1)
    pieces = np.stack([starts, cut, resume], axis=1)
    out = np.empty(new_ends[-1], np.uint8)
    out[moves(pieces.ravel(), shifts.ravel(), len(data))] = data
    heads = (pieces + shifts)[moved] - 3
    for sign, places in zip((PREFIX, MIDDLE, SUFFIX), heads.T, strict=True):
        out[places[:, None] + np.arange(3)] = np.frombuffer(sign, np.uint8)

    counted = np.append(0, np.cumsum(characters))
    sizes = [pa.array(counted[b] - counted[a], pa.int64(), mask=~moved) for a, b in ((starts, cut), (cut, resume))]
    columns = [batch["doc_id"], pa.array(n, pa.int64()), pa.array(FORMS[form], pa.string()), *sizes, texts_of(out, new_ends)]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])


def restored(output: pa.Array, form: pa.Array) -> pa.Array:
    """The original texts, from the outputs and their forms alone."""
    data, ends = bytes_of(output)
    form = np.asarray(form.to_pylist(), dtype=object)
    moved = form != "plain"
    heads = np.zeros((len(form), 3), np.int64) + ends[:-1, None]
    signs = sentinels(data, ends)
    heads[moved] = signs[moved[np.searchsorted(ends, signs, "right") - 1]].reshape(-1, 3) + 3
    tails = np.column_stack([heads[:, 1:] - 3, ends[1:]])
    tails[~moved] = ends[:-1][~moved, None] + np.diff(ends)[~moved, None] * [0, 0, 1]
    order = np.where((form == "spm")[:, None], [1, 2, 0], [0, 2, 1])  # where prefix, middle and suffix stand
    heads, tails = np.take_along_axis(heads, order, 1), np.take_along_axis(tails, order, 1)
    old_ends = np.append(0, np.cumsum((tails - heads).sum(1)))
    starts = np.append(0, np.cumsum((tails - heads).ravel()))[:-1]
    return texts_of(data[moves(starts, heads.ravel() - starts, old_ends[-1])], old_ends)


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20, chunk_bytes: int = 1 << 22) -> DataFrame:
    """Training texts from ``docs`` (doc_id, text) in which the middle comes last.

    A text is cut at two of its units; a unit is a run of ASCII letters or any
    other character.  Returns per row: doc_id, n (units), form, prefix_chars,
    middle_chars and output.  The form is ``psm`` (<P> prefix <S> suffix <M>
    middle), ``spm`` (<S> suffix <P> prefix <M> middle) or ``plain`` (the text
    itself, with null sizes).  Plain are about ``plain_percent`` of the texts and
    all that are null, empty or hold one of the three signs already.

    Cuts and form depend on ``seed`` and doc_id alone: repeated rows give the same
    output, also when a task is repeated, and null ids are all drawn alike.
    """

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch, "text", chunk_bytes):
                yield transformed(chunk, seed, plain_percent, suffix_first_percent)

    schema = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(transform, schema)


def restore_texts(examples: DataFrame, chunk_bytes: int = 1 << 22) -> DataFrame:
    """``examples`` (of ``fill_in_middle``) with a column ``restored``, the text each output was made from; a null text comes back empty."""

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch, "output", chunk_bytes):
                yield pa.RecordBatch.from_arrays([*chunk.columns, restored(chunk["output"], chunk["form"])], [*chunk.schema.names, "restored"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in examples.schema.fields)
    return examples.mapInArrow(restore, f"{fields}, restored string")
