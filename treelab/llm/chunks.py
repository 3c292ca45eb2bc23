"""Remove repeated passages with content-defined chunks.

A gear hash rolls over the bytes of a text: shift left by one, add a fixed random number for the
new byte. Bytes leave the 32-bit hash after 32 steps, so the places where its top bits are zero
depend on the last 32 bytes only. Chunks end there. After an insertion the boundaries fall on the
same text again, so a passage that two documents share is cut into the same chunks. Chunks with
equal digests are one; the earliest stays and the others are taken out.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treelab.llm.earlier import (
    DIGITS,
    MARKED,
    REMOVED,
    cut_out,
    earlier_rows,
    in_order,
    mix64,
    repeats_in_order,
    spans_by_document,
)
from treelab.llm.words import as_text, utf8_bytes
from treelab.plans.workspace import run_dir, write_table

#: Shorter chunks would often be equal by chance.
LEAST_BYTES = 40
#: A byte ends a chunk with a chance of one in 2^5.
CUT_BITS = 5
SLICE = 1 << 20

GEAR = (mix64(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)


def gear_cuts(data: np.ndarray) -> np.ndarray:
    """Positions after which the gear hash asks for a cut, in ascending order."""
    found = []
    for begin in range(0, len(data), SLICE):
        lead = min(begin, 31)
        hashes = GEAR[data[begin - lead:begin + SLICE]]
        for step in (1, 2, 4, 8, 16):  # hashes over the last 2, 4, 8, 16 and 32 bytes
            longer = hashes.copy()
            longer[step:] += hashes[:-step] << np.uint32(step)
            hashes = longer
        found.append(np.flatnonzero(hashes[lead:] >> np.uint32(32 - CUT_BITS) == 0) + begin + 1)
    return np.concatenate(found) if found else np.zeros(0, np.int64)


def chunk_ends(cuts: list[int], start: int, end: int, least: int = LEAST_BYTES) -> list[int]:
    """Ends of the chunks of data[start:end]; all but a text's only chunk have `least` bytes."""
    ends, last = [], start
    for cut in cuts:
        if cut - last >= least and end - cut >= least:
            ends.append(cut)
            last = cut
    return [*ends, end] if end > start else []


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = utf8_bytes(batch.column(1))
        cuts, view = gear_cuts(data), data.tobytes()
        bounds = np.searchsorted(cuts, offsets, "right")
        ids, digests, rows, starts, sizes = batch.column(0).to_numpy(), [], [], [], []
        for row in range(len(ids)):
            begin, end = int(offsets[row]), int(offsets[row + 1])
            at = begin
            for stop in chunk_ends(cuts[bounds[row]:bounds[row + 1]].tolist(), begin, end):
                digests.append(blake2b(view[at:stop], digest_size=16).digest())
                rows.append(row)
                starts.append(at - begin)
                sizes.append(stop - at)
                at = stop
        both = np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2)
        yield earlier_rows(both[:, 0], both[:, 1], ids[np.array(rows, np.int64)], np.array(starts, np.int64), np.array(sizes, np.int32))


def remove_repeated_chunks(docs: DataFrame) -> DataFrame:
    """(doc_id, kept, spans) per row of docs (doc_id, a whole number, and text): the bytes that stay,
    and the byte spans of chunks that occur earlier, in a document with a smaller doc_id or before in
    the same one.

    Null and empty texts have no chunks. Rows without a doc_id are left out, and rows that repeat one
    are the same document. Other columns are ignored. A copy of a text loses all its chunks.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint").alias("doc_id"), as_text("text").alias("text"))
    marked = write_table(in_order(texts.mapInArrow(_chunks, DIGITS)).mapInArrow(repeats_in_order(False), MARKED),
                         run_dir(docs.sparkSession, "repeated_chunks"))
    repeats = spans_by_document(marked)
    return (texts.join(repeats, texts["doc_id"] == repeats["of"], "left").select("doc_id", "text", "runs")
            .mapInArrow(cut_out(1), REMOVED))
