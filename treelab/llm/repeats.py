"""Remove every byte that lies in a long string which also occurs earlier in the corpus.

The suffixes of all texts are put in order only as deep as the threshold, most significant digit
first; groups that are equal at that depth are exactly the repeated strings. Each pass drops the
suffixes that its digit leaves alone in their group, so later passes see few of them.

1. The first digit of a window (the first `length` bytes of a suffix) is its anchor: the short
   string inside it with the least hash. Neighbouring windows share their anchor, so a whole run
   of them is one row. Equal windows have equal anchors, and lie in rows with equal first digits.
2. The second digit is the run's whole text. Of runs with both digits equal, all but the earliest
   are repeats. Runs alone with their anchor hold no repeat and leave.
3. What remains are runs that share an anchor but not the whole text: the edges of repeats. Their
   windows are ordered one by one, by the hash of their first half and of the whole.

Rows are range-partitioned on both digits, so a passage found everywhere spreads over many tasks,
and equal rows of one batch are settled before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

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
from treelab.llm.words import utf8_bytes
from treelab.plans.workspace import run_dir, write_table

LENGTH = 100
ANCHOR = 40
SLICE = 1 << 19

_BASE = 0x9E3779B97F4A7C15 | 1
_PLACE = np.uint64((1 << 20) - 1)


class RollingHash:
    """Hashes of any substrings of a byte array, from running sums of a polynomial."""

    codes = mix64(np.arange(1, 257, dtype=np.uint64))
    powers = np.ones(1, np.uint64)
    inverse = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        if len(self.powers) <= len(data):
            n = max(len(data), SLICE + 1024)
            for name, base in (("powers", _BASE), ("inverse", pow(_BASE, -1, 1 << 64))):
                steps = np.full(n + 1, np.uint64(base))
                steps[0] = 1
                setattr(type(self), name, np.cumprod(steps, dtype=np.uint64))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.codes[data] * self.powers[:len(data)], out=self.sums[1:])

    def of(self, start, end) -> np.ndarray:
        """Hashes of data[start:end]; start and end are equally long arrays or slices."""
        return mix64((self.sums[end] - self.sums[start]) * self.inverse[start])


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum over every `width` consecutive values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - (width - span)], values[width - span:]) if span < width else values


def window_runs(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH, anchor: int = ANCHOR) -> tuple[np.ndarray, ...]:
    """(anchor hash, text hash, text number, start in the text, windows) of every run of windows
    that share an anchor. Works in slices of fixed size, whatever the length of the texts."""
    found = []
    for begin in range(0, max(len(data) - length + 1, 0), SLICE):
        piece = data[begin:begin + SLICE + length - 1]
        windows = len(piece) - length + 1
        hashes = RollingHash(piece)
        grams = hashes.of(slice(0, len(piece) - anchor + 1), slice(anchor, len(piece) + 1))
        places = _least((grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64), length - anchor + 1) & _PLACE
        low = np.clip(offsets[:-1] - begin, 0, windows)
        high = np.clip(offsets[1:] - length + 1 - begin, 0, windows)
        inside = np.zeros(windows + 1, np.int32)
        np.add.at(inside, low[high > low], 1)
        np.add.at(inside, high[high > low], -1)
        at = np.flatnonzero(np.cumsum(inside[:-1]))
        if not len(at):
            continue
        first = np.flatnonzero(np.concatenate(([True], (np.diff(at) > 1) | (np.diff(places[at].astype(np.int64)) != 0))))
        start = at[first]
        end = at[np.concatenate((first[1:], [len(at)])) - 1] + 1
        place = places[start].astype(np.int64)
        whole = mix64(hashes.of(start, end + length - 1) + ((end - start) << 20 | place - start).astype(np.uint64))
        text = np.searchsorted(offsets, start + begin, "right") - 1
        found.append((grams[place], whole, text, start + begin - offsets[text], end - start))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else tuple(np.zeros(0, np.int64) for _ in range(5))


def _digits(length: int, anchor: int):
    def digits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8_bytes(batch.column(1))
            one, two, text, start, windows = window_runs(data, offsets, length, anchor)
            yield earlier_rows(one, two, batch.column(0).to_numpy()[text], start, windows)
    return digits


def _edge_windows(length: int):
    """Every window of the runs listed with a text, as rows for the sort."""
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            found = []
            for row, runs in enumerate(batch.column(2)):
                data = np.frombuffer(batch.column(1)[row].as_py().encode("utf-8", "surrogatepass"), np.uint8)
                for start, count in sorted((r["start"], r["windows"]) for r in runs.as_py()):
                    hashes = RollingHash(data[start:start + count + length - 1])
                    at = np.arange(count)
                    found.append((hashes.of(at, at + length // 2), hashes.of(at, at + length), np.full(count, ids[row]), at + start))
            if found:
                one, two, doc, start = (np.concatenate(x) for x in zip(*found, strict=True))
                yield earlier_rows(one, two, doc, start, np.ones(len(one), np.int32))
    return windows


def remove_repeats(docs: DataFrame, length: int = LENGTH, anchor: int = ANCHOR) -> DataFrame:
    """(doc_id, kept, spans) per row of docs (doc_id, a whole number, and text): the bytes that stay,
    and the byte spans taken out.

    A byte goes when a string of `length` bytes around it also starts earlier: in a document with a
    smaller doc_id, or before in the same one. Strings are judged on the texts as given and never
    span two documents. Null is an empty text, shorter texts stay whole, rows without a doc_id are
    left out, and rows that repeat a doc_id are the same document. Other columns are ignored. What
    stays is bytes, since a span may end inside a character.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "repeats")
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).alias("text"))
    runs = write_table(in_order(texts.mapInArrow(_digits(length, anchor), DIGITS), by_range=True).mapInArrow(repeats_in_order(True), MARKED), f"{folder}/runs")
    edges = spans_by_document(runs.where("not repeated"))
    windows = (texts.join(edges, texts["doc_id"] == edges["of"]).select("doc_id", "text", "runs")
               .mapInArrow(_edge_windows(length), DIGITS))
    single = write_table(in_order(windows).mapInArrow(repeats_in_order(False), MARKED), f"{folder}/windows")
    repeats = spans_by_document(runs.where("repeated").unionByName(single))
    return (texts.join(repeats, texts["doc_id"] == repeats["of"], "left").select("doc_id", "text", "runs")
            .mapInArrow(cut_out(length), REMOVED))
