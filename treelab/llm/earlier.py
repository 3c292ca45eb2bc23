"""Find which strings of a corpus occur earlier, and cut them out of the texts.

A string is a row with two hashes of its content, its document and its start. Rows are put in the
order of both hashes, where equal strings lie side by side, the earliest first: the one with the
smallest doc_id, then the smallest start. All others of a group are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def mix64(x: np.ndarray) -> np.ndarray:
    """Bijective scrambling of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


DIGITS = "one bigint, two bigint, doc_id bigint, start bigint, windows int, repeated boolean"
MARKED = "doc_id bigint, start bigint, windows int, repeated boolean"
REMOVED = "doc_id bigint, kept binary, spans array<struct<start:bigint,end:bigint>>"
NAMES = ["one", "two", "doc_id", "start", "windows", "repeated"]


def earlier_rows(one, two, doc, start, windows) -> pa.RecordBatch:
    """Rows for the sort. Among rows of this batch with equal digits only the earliest still has to
    be compared; the others are repeats already, and get digits that spread them evenly."""
    one, two, doc, start = one.astype(np.uint64), two.astype(np.uint64), doc.astype(np.int64), start.astype(np.int64)
    order = np.lexsort((start, doc, two, one))
    one, two, doc, start, windows = one[order], two[order], doc[order], start[order], windows[order]
    same = np.concatenate(([False], (one[1:] == one[:-1]) & (two[1:] == two[:-1])))[:len(one)]
    head = np.maximum.accumulate(np.where(same, 0, np.arange(len(one)))) if len(one) else order
    repeated = same & ((doc != doc[head]) | (start != start[head]))
    one = np.where(repeated, mix64(doc.astype(np.uint64) + mix64(start.astype(np.uint64))), one)
    return pa.RecordBatch.from_arrays(
        [pa.array(one.view(np.int64)), pa.array(two.view(np.int64)), pa.array(doc), pa.array(start),
         pa.array(windows.astype(np.int32)), pa.array(repeated)], NAMES)


def repeats_in_order(edges: bool):
    """Over rows in the order of their digits: keep the repeats and, with edges, the earliest row of
    each text whose anchor has other texts too. The first and last anchor of a batch count as such,
    since their group may go on elsewhere."""
    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            one, two, doc, start = (batch.column(k).to_numpy() for k in range(4))
            known = batch.column(5).to_numpy(zero_copy_only=False)
            same = np.concatenate(([False], (one[1:] == one[:-1]) & (two[1:] == two[:-1])))
            head = np.maximum.accumulate(np.where(same, 0, np.arange(n)))
            head_doc, head_start = doc[head], start[head]
            if last is not None and last[:2] == (one[0], two[0]):
                head_doc, head_start = np.where(head == 0, last[2], head_doc), np.where(head == 0, last[3], head_start)
            last = (one[-1], two[-1], head_doc[-1], head_start[-1])
            repeated = known | (doc != head_doc) | (start != head_start)
            keep = repeated
            if edges:
                change = np.flatnonzero(np.concatenate(([True], one[1:] != one[:-1])))
                ends = np.concatenate((change[1:], [n]))
                several = two[change] != two[ends - 1]
                several[[0, -1]] = True
                keep = repeated | np.repeat(several, ends - change)
            yield pa.RecordBatch.from_arrays(
                [batch.column(2), batch.column(3), batch.column(4), pa.array(repeated)],
                ["doc_id", "start", "windows", "repeated"]).filter(pa.array(keep))
    return groups


def cut_out(length: int):
    """Over (doc_id, text, runs): take out, from each start, as many bytes as windows of `length`
    bytes cover that start at consecutive bytes."""
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, spans = [], []
            for text, runs in zip(batch.column(1), batch.column(2), strict=True):
                data = (text.as_py() or "").encode("utf-8", "surrogatepass")
                merged: list[list[int]] = []
                for start, end in sorted((r["start"], r["start"] + r["windows"] + length - 1) for r in runs.as_py() or ()):
                    if merged and start <= merged[-1][1]:
                        merged[-1][1] = max(end, merged[-1][1])
                    else:
                        merged.append([start, end])
                cuts = [0, *(x for span in merged for x in span), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(cuts[::2], cuts[1::2], strict=True)))
                spans.append([{"start": a, "end": b} for a, b in merged])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(kept, pa.binary()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))], ["doc_id", "kept", "spans"])
    return remove


def in_order(rows: DataFrame, by_range: bool = False) -> DataFrame:
    """rows sorted by their hashes, equal strings in one partition. by_range also spreads rows that
    share the first hash only, at the price of reading the input twice."""
    dealt = rows.repartitionByRange("one", "two") if by_range else rows.repartition("one", "two")
    return dealt.sortWithinPartitions("one", "two", "doc_id", "start")


def spans_by_document(marked: DataFrame) -> DataFrame:
    """(of, runs): all rows found in each document."""
    return marked.groupBy(F.col("doc_id").alias("of")).agg(F.collect_list(F.struct("start", "windows")).alias("runs"))
