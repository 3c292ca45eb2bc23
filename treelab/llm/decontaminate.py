"""Find benchmark passages in documents with Wu-Manber multi-pattern search over words.

Patterns are windows of consecutive benchmark words. The search reads a document through a
frame as long as the pattern. The last two words of the frame form a block. A shift table
says how far the frame may jump when that block ends no pattern; blocks that occur in no
pattern allow the longest jump. Where the shift is zero, the patterns that end in this block
are looked up by their first block too, and compared with the text.

Patterns of one length share a set of tables, so a short benchmark item never shortens the
jumps of the long ones. Documents are only mapped, never shuffled. Benchmark items travel to
the tasks in parts of a fixed size, and each part is one more pass over the same rows.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treelab.plans.workspace import run_dir, write_table

WINDOW_WORDS = 10
PART_BYTES = 8 << 20

#: A to Z become a to z; ASCII other than letters and digits becomes a blank.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
             for b in range(256))


def folded_words(text: str | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters."""
    return (text or "").encode("utf-8", "surrogatepass").translate(FOLD).split()


class Matcher:
    """Wu-Manber tables for patterns that all have the same number of words.

    Both tables are addressed by hashes, so they are flat arrays. Blocks that share a place in the shift table take the
    shorter jump. Patterns are kept as places in the folded benchmark text, where occurrences are confirmed: about 40 bytes a word in all.
    """

    def __init__(self, length: int, items: Iterable[tuple[int, list[bytes]]]):
        """items: (owner, words), each with at least `length` words; its patterns are the windows of that many."""
        self.length, self.block = length, min(2, length)
        longest = min(length - self.block + 1, 255)
        text, blocks, jumps = bytearray(), array("q"), array("B")
        begins, ends, keys, owners = array("q"), array("q"), array("q"), array("i")
        for owner, words in items:
            starts = [len(text), *(len(text) + k for k in accumulate(len(w) + 1 for w in words))]
            text += b" ".join(words) + b" "
            for end in range(self.block, len(words) + 1):
                blocks.append(hash(tuple(words[end - self.block:end])))
                jumps.append(min(max(length - end, 0), longest))
            for start in range(len(words) - length + 1):
                begins.append(starts[start])
                ends.append(starts[start + length] - 1)
                keys.append(self._key(words, start))
                owners.append(owner)
        self.text = bytes(text)
        places = 1 << max(8 * len(blocks), 256).bit_length()
        shift = np.full(places, longest, np.uint8)
        np.minimum.at(shift, np.frombuffer(blocks, np.int64) & (places - 1), np.frombuffer(jumps, np.uint8))
        self.shift, self.last_place = shift.tobytes(), places - 1
        buckets = 1 << max(len(keys), 256).bit_length()
        bucket = np.frombuffer(keys, np.int64) & (buckets - 1)
        order = np.argsort(bucket, kind="stable")
        self.last_bucket = buckets - 1
        # Read through memoryviews, single values come much faster than from arrays.
        self.bounds = memoryview(np.concatenate(([0], np.cumsum(np.bincount(bucket, minlength=buckets)))).astype(np.int32))
        self.begins, self.ends, self.owners = (memoryview(np.frombuffer(a, a.typecode)[order]) for a in (begins, ends, owners))

    def _key(self, words: list[bytes], start: int) -> int:
        """Hash of the last and the first block of a frame."""
        end = start + self.length
        return hash((*words[end - self.block:end], *words[start:start + self.block]))

    def search(self, words: list[bytes]) -> Iterator[tuple[int, set[int]]]:
        """Start and owners of each place where a pattern occurs."""
        length, two, shift, last_place, bounds = self.length, self.block == 2, self.shift, self.last_place, self.bounds
        end, n = length, len(words)
        while end <= n:
            jump = shift[hash((words[end - 2], words[end - 1]) if two else (words[end - 1],)) & last_place]
            if jump:
                end += jump
                continue
            start = end - length
            bucket = self._key(words, start) & self.last_bucket
            first, after = bounds[bucket], bounds[bucket + 1]
            if first < after:
                frame = b" ".join(words[start:end])
                found = {self.owners[k] for k in range(first, after) if self.text[self.begins[k]:self.ends[k]] == frame}
                if found:
                    yield start, found
            end += 1


def build_matchers(texts: list[str], window: int = WINDOW_WORDS) -> list[Matcher]:
    """One matcher per pattern length; owners are positions in texts."""
    by_length: dict[int, list[int]] = defaultdict(list)
    for k, text in enumerate(texts):
        by_length[min(window, len(folded_words(text)))].append(k)
    return [Matcher(length, ((k, folded_words(texts[k])) for k in owners)) for length, owners in sorted(by_length.items()) if length]


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Union of half-open spans, in order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            if end > merged[-1][1]:
                merged[-1] = (merged[-1][0], end)
        else:
            merged.append((start, end))
    return merged


FOUND = "n_words bigint, hits array<struct<start:int,end:int>>, items array<string>"
FOUND_ARROW = [("n_words", pa.int64()),
               ("hits", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
               ("items", pa.list_(pa.string()))]


def _search_part(docs: DataFrame, text: str, part, window: int) -> DataFrame:
    """docs with the hits of one broadcast part of the benchmark added to those it carries."""
    kept = [c for c in docs.columns if c not in ("n_words", "hits", "items")]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts = part.value
        matchers = build_matchers(texts, window)
        for batch in batches:
            counts, hits, items = [], [], []
            before_hits, before_items = batch.column("hits"), batch.column("items")
            for row, value in enumerate(batch.column(text)):
                words = folded_words(value.as_py())
                spans, found = [], set()
                for matcher in matchers:
                    for start, which in matcher.search(words):
                        spans.append((start, start + matcher.length))
                        found |= which
                counts.append(len(words))
                if found:
                    spans += [(s["start"], s["end"]) for s in before_hits[row].as_py()]
                    hits.append([{"start": s, "end": e} for s, e in merge_spans(spans)])
                    items.append(sorted({*before_items[row].as_py(), *(ids[k] for k in found if ids[k] is not None)}))
                else:
                    hits.append(before_hits[row].as_py())
                    items.append(before_items[row].as_py())
            new = [pa.array(v, kind) for v, (_, kind) in zip((counts, hits, items), FOUND_ARROW, strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *new],
                                             [*kept, *(name for name, _ in FOUND_ARROW)])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*kept).schema)
    return docs.mapInArrow(search, f"{fields}, {FOUND}")


def benchmark_parts(benchmark: DataFrame, part_bytes: int = PART_BYTES) -> Iterator[tuple[list[str | None], list[str]]]:
    """Item ids (as strings, or None) and texts in parts of about part_bytes, one part at a time."""
    spark = benchmark.sparkSession
    items = (benchmark.where("text is not null")
             .select(F.col("item_id").cast("string").alias("id"), "text").distinct())
    total = items.agg(F.sum(F.octet_length("text") + 64)).first()[0]
    if not total:
        return
    n = -(-total // part_bytes)
    if n > 1:
        items = write_table(items.withColumn("part", F.pmod(F.xxhash64("id", "text"), F.lit(n))),
                            run_dir(spark, "benchmark_parts"))
    for k in range(n):
        rows = (items.where(F.col("part") == k) if n > 1 else items).select("id", "text").collect()
        yield [r["id"] for r in rows], [r["text"] for r in rows]


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", window: int = WINDOW_WORDS,
                  part_bytes: int = PART_BYTES) -> DataFrame:
    """docs with n_words, hits (merged word spans, end exclusive) and items (sorted ids).

    docs: any columns; one output row per input row, in any number of copies. Columns of docs
    named n_words, hits or items are replaced. benchmark: item_id, text; other columns are
    ignored, rows without a text have no passages, those without an id have hits but aren't listed
    in items, and rows that share an id count as one item. An item with fewer than `window` words is one pattern. Documents without text
    or words have no hits; an empty benchmark hits nothing.
    """
    spark = docs.sparkSession
    out = docs.drop("n_words", "hits", "items")
    out = out.withColumns({"n_words": F.lit(0).cast("bigint"),
                           "hits": F.array().cast("array<struct<start:int,end:int>>"),
                           "items": F.array().cast("array<string>")})
    parts = 0
    for part in benchmark_parts(benchmark, part_bytes):
        out = _search_part(out, text, spark.sparkContext.broadcast(part), window)
        parts += 1
    return out if parts else _search_part(out, text, spark.sparkContext.broadcast(([], [])), window)


def decontaminate(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents in which no benchmark passage occurs, with their own columns."""
    rest = [c for c in docs.columns if c != "text"]
    found = find_passages(docs.select(F.struct(*rest).alias("doc"), "text"), benchmark, **options)
    return found.where(F.size("hits") == 0).select(*["text" if c == "text" else f"doc.{c}" for c in docs.columns])
