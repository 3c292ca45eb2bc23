"""Groups of near-duplicate documents: circulant MinHash, banding and exact verification.

Circulant MinHash needs two permutations only. The first scatters the shingles over a circle
of 2^32 places. The second gives each place its rank, and coordinate k of the signature is the
least rank after turning the circle by k places. Coordinates are hashed in bands; documents
that share a band are candidates.

Copies (documents with one set of shingles) are folded into one representative before any
comparison. In each band bucket all members are first compared with its smallest one. In
groups of copies that settles nearly everything. Buckets whose other members are still in different
components are then compared exhaustively, block against block, so no link is lost and no
list of all pairs is ever written. Every link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treelab.llm.components import components
from treelab.llm.lookups import likely_in
from treelab.plans.workspace import run_dir, write_table

SHINGLE_WORDS = 5
THRESHOLD = 75  # percent of the union
BANDS, ROWS = 32, 4
BLOCK_SHINGLES = 1 << 20

#: A to Z become a to z; every other byte stays.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

_M1, _M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix64(x: np.ndarray) -> np.ndarray:
    """Bijective scrambling of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * _M1
    x = (x ^ (x >> np.uint64(27))) * _M2
    return x ^ (x >> np.uint64(31))


def _rank32(x: np.ndarray) -> np.ndarray:
    """The second permutation: a bijective scrambling of 32-bit places."""
    x = (x ^ (x >> np.uint32(16))) * np.uint32(0x21F0AAAD)
    x = (x ^ (x >> np.uint32(15))) * np.uint32(0x735A2D97)
    return x ^ (x >> np.uint32(15))


def shingle_set(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word shingles of a text."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return np.zeros(0, np.uint64)
    codes = np.fromiter(map(hash_word, words), np.uint64, len(words))
    width = min(size, len(words))
    rolled = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        rolled = _mix64(rolled * _ODD + codes[k:len(words) - width + 1 + k])
    return np.unique(rolled)


_SEEN: dict[bytes, int] = {}


def hash_word(word: bytes) -> int:
    """64-bit hash of a word, the same in every process; recent words are remembered."""
    code = _SEEN.get(word)
    if code is None:
        from hashlib import blake2b

        if len(_SEEN) > 200_000:
            _SEEN.clear()
        code = _SEEN[word] = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
    return code


def signature(shingles: np.ndarray, size: int = BANDS * ROWS) -> np.ndarray:
    """Circulant MinHash: coordinate k is the least rank of the places turned by k."""
    places = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
    turns = np.arange(size, dtype=np.uint32)[None, :]
    parts = [_rank32(places[k:k + 512] - turns).min(axis=0) for k in range(0, len(places), 512)]
    return np.minimum.reduce(parts)


def band_keys(sig: np.ndarray, bands: int = BANDS) -> np.ndarray:
    """One 64-bit key for each band of the signature."""
    table = sig.reshape(bands, -1).astype(np.uint64)
    keys = np.arange(1, bands + 1, dtype=np.uint64) * _ODD
    for column in table.T:
        keys = _mix64(keys * _ODD + column)
    return keys


def set_digest(shingles: np.ndarray) -> bytes:
    """128 bits that equal sets share."""
    return np.array([shingles.sum(), _mix64(shingles * _ODD).sum()], np.uint64).tobytes()


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_id, number of shingles, a digest of the set, and the band keys."""
    for batch in batches:
        sizes, digests, keys = [], [], []
        for value in batch.column(1):
            found = shingle_set(value.as_py())
            sizes.append(len(found))
            if len(found):
                digests.append(set_digest(found))
                keys.append(band_keys(signature(found)).astype(np.int64))
            else:
                digests.append(None)
                keys.append(np.zeros(0, np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
             pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "digest", "bands"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sets of (id, digest, text), of those texts that have the digest."""
    for batch in batches:
        sets = [shingle_set(value.as_py()) for value in batch.column(2)]
        right = [set_digest(x) == digest.as_py() for x, digest in zip(sets, batch.column(1), strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([x.tobytes() for x in sets], pa.binary())], ["id", "shingles"]).filter(pa.array(right, pa.bool_()))


def _linked(shared: int, one: int, two: int, threshold: int) -> bool:
    return 100 * shared >= threshold * (one + two - shared)


def _confirm(threshold: int):
    """Keep the pairs (a, b, set of a, set of b) whose sets overlap enough."""
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, two in zip(batch.column(2), batch.column(3), strict=True):
                x, y = np.frombuffer(one.as_py(), np.uint64), np.frombuffer(two.as_py(), np.uint64)
                small, large = sorted((len(x), len(y)))
                keep.append(100 * small >= threshold * large
                            and _linked(len(np.intersect1d(x, y, assume_unique=True)), small, large, threshold))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return confirm


def spanning_links(ids: list[int], groups: list[int], sides: list[int], sets: list[np.ndarray],
                   threshold: int) -> list[tuple[int, int]]:
    """Links that join different groups, compared side 0 against sides 0 and 1 (one side alone:
    all members with each other). Links that add nothing to those already found are left out."""
    root = {g: g for g in groups}

    def find(g: int) -> int:
        while root[g] != g:
            root[g] = g = root[root[g]]
        return g

    across = 1 in sides
    targets = [k for k, s in enumerate(sides) if s == 1] if across else list(range(len(ids)))
    lengths = np.array([len(sets[k]) for k in targets])
    every = np.concatenate([sets[k] for k in targets]) if targets else np.zeros(0, np.uint64)
    owner = np.repeat(np.arange(len(targets)), lengths)
    order = np.argsort(every, kind="stable")
    every, owner = every[order], owner[order]
    links = []
    for k in (k for k, s in enumerate(sides) if s == 0):
        low = np.searchsorted(every, sets[k], "left")
        count = np.searchsorted(every, sets[k], "right") - low
        places = np.repeat(low - np.concatenate(([0], np.cumsum(count)[:-1])), count) + np.arange(count.sum())
        shared = np.bincount(owner[places], minlength=len(targets))
        for t in np.flatnonzero(100 * shared >= threshold * (lengths + len(sets[k]) - shared)):
            other = targets[t]
            if ids[other] != ids[k] and find(groups[k]) != find(groups[other]):
                root[find(groups[k])] = find(groups[other])
                links.append((ids[k], ids[other]))
    return links


def _compare_blocks(threshold: int):
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found = spanning_links(rows["id"].tolist(), rows["component"].tolist(), rows["side"].tolist(),
                               [np.frombuffer(x, np.uint64) for x in rows["shingles"]], threshold)
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")
    return compare


def near_duplicate_groups(docs: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """One row per doc_id: n_shingles, component_id and kept.

    docs: doc_id (a whole number) and text. Documents are linked when 100 * intersection is at
    least threshold * union of their sets of five-word shingles; component_id is the smallest
    doc_id that links reach, and kept marks the document of that id. A text of fewer words is
    one shingle. Null, empty and blank texts have no shingles and are linked with nothing. Rows
    that repeat a doc_id give one row, and one of their texts counts, always the same. Rows
    without a doc_id are left out.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "near_duplicates")
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")
    described = texts.mapInArrow(_describe, "doc_id bigint, n_shingles bigint, digest binary, bands array<bigint>")
    described = write_table(described.groupBy("doc_id").agg(F.max(F.struct("digest", "n_shingles", "bands")).alias("x"))
                            .select("doc_id", "x.*"), f"{folder}/described")

    # Copies: one representative per set of shingles.
    copies = write_table(described.where("digest is not null").groupBy("digest").agg(
        F.min("doc_id").alias("id"), F.min_by("bands", "doc_id").alias("bands"), F.first("n_shingles").alias("size")),
        f"{folder}/copies")

    # Buckets with two members or more; those with the same members are one.
    bands = copies.select("id", F.explode("bands").alias("band"))
    buckets = bands.groupBy("band").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub <> last").drop("last")
    buckets = write_table(buckets, f"{folder}/buckets")
    shared = write_table(likely_in(bands, "band", buckets).join(buckets, "band").join(copies.select("id", "digest", "size"), "id"), f"{folder}/shared")
    alike = shared.groupBy("band", "hub").agg(F.count("*").alias("members"), F.sum("size").alias("shingles"),
                                              F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("who"))
    once = alike.groupBy("hub", "members", "who").agg(F.min_by(F.struct("band", "shingles"), "band").alias("x")).select("x.*")
    members = write_table(shared.join(once, "band").select("band", "hub", "shingles", "id", "digest"), f"{folder}/members")
    # Texts of one doc_id that differ in white space only give equal sets here, which adds no link.
    wanted = members.select("id", "digest").distinct()
    sets = (likely_in(texts, "doc_id", wanted).withColumnRenamed("doc_id", "id").join(wanted, "id")
            .select("id", "digest", "text").distinct().mapInArrow(_sets, "id bigint, shingles binary"))
    sets = write_table(sets, f"{folder}/sets")

    pairs = members.where("id <> hub").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct()
    hubs = likely_in(sets, "id", pairs.select("a")).select(F.col("id").alias("a"), F.col("shingles").alias("one"))
    others = sets.select(F.col("id").alias("b"), F.col("shingles").alias("two"))
    stars = write_table(pairs.join(hubs, "a").join(others, "b").select("a", "b", "one", "two")
                        .mapInArrow(_confirm(threshold), "a bigint, b bigint"), f"{folder}/stars")

    # What the stars left apart: members of one bucket in different components. Hubs are done.
    found = write_table(components(stars), f"{folder}/star_components")
    placed = members.where("id <> hub").join(found, members["id"] == found["node"], "left").select(
        "band", "shingles", "id", F.coalesce("component", "id").alias("component"))
    apart = placed.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y")
    blocks = F.ceil(F.col("shingles") / F.lit(BLOCK_SHINGLES)).cast("int")
    rest = write_table(placed.join(apart.select("band"), "band"), f"{folder}/rest")
    parts = (rest.withColumn("blocks", blocks)
             .withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("band", "id", "component", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"),
                     F.when(F.col("own") <= F.col("other"), 0).otherwise(1).alias("side")))
    links = (parts.join(likely_in(sets, "id", rest.select("id")), "id").groupBy("band", "x", "y")
             .applyInPandas(_compare_blocks(threshold), "a bigint, b bigint"))
    links = write_table(stars.unionByName(links), f"{folder}/links")

    groups = components(links)
    placed = copies.join(groups, copies["id"] == groups["node"], "left").select(
        "digest", F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "doc_id")
    return described.join(placed, "digest", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """One document of each group of near duplicates, with its own columns.

    Every row is a document, whatever its doc_id: rows with a null or shared doc_id stay unless their texts are alike. Null, empty and
    blank texts are linked with nothing, so all of them stay. An empty table stays empty.
    """
    rows = write_table(docs.withColumn("_row", F.monotonically_increasing_id()), run_dir(docs.sparkSession, "near_duplicate_rows"))
    groups = near_duplicate_groups(rows.select(F.col("_row").alias("doc_id"), "text"), **options)
    return rows.join(groups.where("kept").select(F.col("doc_id").alias("_row")), "_row", "left_semi").select(*docs.columns)
