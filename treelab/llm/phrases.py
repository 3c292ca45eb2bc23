"""Phrases whose words occur together often, found by dynamic itemset counting.

Texts are dealt into shards, which are scanned in a cycle. Counting starts with single words. A longer phrase
joins in at the next shard once both its parts, the phrase without its last word and the one without its
first, have reached the threshold, and is counted until it has met every shard once. Lengths are thus
counted side by side, and phrases with a rare part are never counted at all.

Texts are split into words once. Scans read the words' 32-bit hashes and know phrases by 64-bit ones. The parts that have reached the threshold are passed to them as bitmaps,
which may let in a phrase too early or keep it too long, but never miss one. So no frequent phrase is
lost, and the phrases found are then counted exactly, by their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from treelab.llm.near_duplicates import _ODD, _mix64, hash_word
from treelab.llm.words import as_text
from treelab.plans.workspace import run_dir, write_table

LONGEST = 4
THRESHOLD = 30
SHARDS = 2
RANKED_PARTS = 64
TOP = 2000
SCALE = 2_000_000
COVERED = 80  # percent of a phrase's occurrences that lie in one longer phrase
WORDS_AT_ONCE = 1 << 20

#: A bitmap has 16 bits for each phrase, up to 64 MB; beyond that, more phrases pass than need to.
BITS_EACH, MOST_BITS, BUCKET_BITS = 16, 1 << 29, 1 << 15

#: Piece ends become full stops, tabs become spaces and A to Z become a to z.
FOLD = bytes(46 if chr(b) in ".,;:!?\n\v\f\r" else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256))


#: The code of a full stop, which no word has.
STOP = 0


class WordCodes(dict):
    """32-bit hashes by word, made when first asked for; it starts anew after half a million words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = code = STOP if word == b"." else (int(hash_word(word)) & 0xFFFFFFFF) or 1
        return code


_CODES = WordCodes()


def _streams(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[str], np.ndarray, list[bytes], np.ndarray]]:
    """Texts end to end, about a million words at a time: the languages, the language number of each
    word, the words, and their codes. A full stop stands for every end of a piece or text."""
    for batch in batches:
        languages, codes = np.unique(np.array(batch.column(0).to_pylist(), object), return_inverse=True) if len(batch) else ([], [])
        words, owner, lengths = [], [], []
        for k, text in enumerate(batch.column(1)):
            found = text.as_py().encode("utf-8", "surrogatepass").translate(FOLD).replace(b".", b" . ").split()
            found.append(b".")
            words += found
            owner.append(codes[k])
            lengths.append(len(found))
            if len(words) >= WORDS_AT_ONCE or k == len(batch) - 1:
                yield list(languages), np.repeat(owner, lengths), words, np.fromiter(map(_CODES.__getitem__, words), np.uint32, len(words))
                words, owner, lengths = [], [], []


def _encode(shards: int):
    """Deal texts into shards, as the codes of about a million words of one language a row."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in range(shards):
                for languages, owner, _, codes in _streams([batch.take(pa.array(range(shard, batch.num_rows, shards), pa.int64()))]):
                    rows = [codes[owner == k].tobytes() for k in range(len(languages))]
                    yield pa.RecordBatch.from_arrays([pa.array(languages, pa.string()), pa.array(rows, pa.binary()),
                                                      pa.array([shard] * len(rows), pa.int32())], ["lang", "codes", "shard"])
    return encode


def _holds(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys & np.uint64(8 * len(bitmap) - 1)
    return (bitmap[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _phrases(languages: list[str], owner: np.ndarray, codes: np.ndarray, known: np.ndarray,
             longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each length: where phrases start whose two parts are both known, their hashes, the hashes
    of both parts (of single words, their own), and which of the phrases are known themselves."""
    seeds = np.array([hash_word(b"language " + x.encode("utf-8", "surrogatepass")) for x in languages], np.uint64)
    places = np.flatnonzero(codes != STOP)
    hashes = codes.astype(np.uint64)
    keys = _mix64(seeds[owner[places]] * _ODD + hashes[places])
    first = last = keys
    for length in range(1, longest + 1):
        passed = _holds(known, keys)
        yield length, places, keys, (first, last), passed
        places, keys = places[passed], keys[passed]
        follow = np.flatnonzero(places[1:] == places[:-1] + 1)
        first, last, places = keys[follow], keys[follow + 1], places[follow]
        keys = _mix64(first * _ODD + hashes[places + length])


def _scan(shared, words_too: bool, longest: int):
    """Count the words, if wanted, and every longer phrase whose two parts are known, one of them
    for less than a cycle."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, fresh = shared.value
        for language, row in ((x, y) for batch in batches for x, y in zip(*batch.columns, strict=True)):
            codes = np.frombuffer(row.as_buffer(), np.uint32)
            for length, _, keys, (first, last), _ in _phrases([language.as_py()], np.zeros(len(codes), np.int8), codes, known, longest):
                if length > 1:
                    keys = keys[_holds(fresh, first) | _holds(fresh, last)]
                elif not words_too:
                    continue
                found, n = np.unique(keys, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(np.full(len(found), length, np.int32)),
                                                  pa.array(n.astype(np.int64))], ["key", "length", "n"])
    return scan


def _count_exactly(shared, longest: int):
    """Count phrases in the bitmap by their words. All words of a language are counted as length 0."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for languages, owner, words, codes in _streams(batches):
            rows = []
            for length, places, keys, _, passed in _phrases(languages, owner, codes, shared.value, longest):
                if length == 1:
                    totals = np.bincount(owner[places], minlength=len(languages))
                    rows += [(language, "", 0, int(n)) for language, n in zip(languages, totals, strict=True) if n]
                _, first, n = np.unique(keys[passed], return_index=True, return_counts=True)
                rows += [(languages[owner[at]], b" ".join(words[at:at + length]).decode("utf-8", "surrogatepass"), length, many)
                         for at, many in zip(places[passed][first].tolist(), n.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(list(x), t) for x, t in zip(
                zip(*rows, strict=True) if rows else ([], [], [], []), (pa.string(), pa.string(), pa.int32(), pa.int64()), strict=True)],
                ["lang", "phrase", "length", "n"])
    return count


def key_bitmaps(keys: DataFrame, marked: Column) -> tuple[np.ndarray, np.ndarray]:
    """The column key, a 64-bit number, as a bitmap of 4 KB to 64 MB, depending on the number of keys,
    and another one of the marked keys only."""
    bits, wanted = BUCKET_BITS, keys.count() * BITS_EACH
    while bits < min(wanted, MOST_BITS):
        bits *= 2
    place = F.pmod("key", F.lit(bits)) + 1
    placed = keys.select(F.bitmap_bucket_number(place).alias("bucket"), F.bitmap_bit_position(place).alias("bit"), marked.alias("marked"))
    buckets = placed.groupBy("bucket").agg(F.bitmap_construct_agg("bit"), F.expr("bitmap_construct_agg(bit) FILTER (WHERE marked)"))
    out = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
    for bucket, *parts in buckets.toLocalIterator() if wanted else ():
        at = (bucket - 1) * BUCKET_BITS // 8
        for bitmap, part in zip(out, parts, strict=True):
            bitmap[at:at + BUCKET_BITS // 8] = np.frombuffer(part, np.uint8)
    return out


def frequent_phrases(docs: DataFrame, threshold: int = THRESHOLD, longest: int = LONGEST, shards: int = SHARDS) -> DataFrame:
    """(lang, phrase, length, n): every phrase of 1 to longest words that occurs at least threshold
    times in its language, overlaps included, and each language's number of words as length 0.

    docs: lang and text, read twice. Phrases don't cross any of . , ; : ! ? or a line end. Words are told apart by spaces and
    tabs, with A to Z in lower case, and joined by one space. A null language is called und, a null text has no
    words, and repeated rows count as often as they occur.
    """
    spark = docs.sparkSession
    context = spark.sparkContext
    folder = run_dir(spark, "phrases")
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), as_text(F.col("text").cast("string")).alias("text"))
    encoded = "lang string, codes binary, shard int"
    texts.mapInArrow(_encode(shards), encoded).write.partitionBy("shard").parquet(f"{folder}/codes")
    dealt = spark.read.schema(encoded).parquet(f"{folder}/codes")

    state = spark.createDataFrame([], "key bigint, length int, n bigint, start int, reached int")
    step = 0
    while True:
        growing = state.where(F.col("reached").isNotNull() & (F.col("length") < longest))
        known, fresh = key_bitmaps(growing, F.col("reached") >= step - shards)
        if step >= shards and not fresh.any():
            break
        shared = context.broadcast((known, fresh))
        found = dealt.where(F.col("shard") == step % shards).select("lang", "codes").mapInArrow(
            _scan(shared, step < shards, longest), "key bigint, length int, n bigint")
        merged = state.unionByName(found.withColumns({"start": F.lit(step), "reached": F.lit(None).cast("int")})).groupBy("key", "length").agg(
            F.sum("n").alias("n"), F.min("start").alias("start"), F.min("reached").alias("reached"))
        # A phrase that stayed below the threshold for its whole cycle is out.
        merged = merged.where((F.col("n") >= threshold) | (F.col("start") > step - shards + 1)).withColumn(
            "reached", F.when(F.col("n") >= threshold, F.coalesce("reached", F.lit(step))))
        state = write_table(merged, f"{folder}/state/{step}")
        shared.destroy()
        step += 1

    shared = context.broadcast(key_bitmaps(state.where(F.col("n") >= threshold), F.lit(False))[0])
    counts = texts.mapInArrow(_count_exactly(shared, longest), "lang string, phrase string, length int, n bigint")
    counts = counts.groupBy("lang", "phrase", "length").agg(F.sum("n").alias("n")).where((F.col("n") >= threshold) | (F.col("length") == 0))
    counts = write_table(counts, f"{folder}/phrases")
    shared.destroy()
    return counts


def collocations(docs: DataFrame, threshold: int = THRESHOLD, top: int = TOP, covered: int = COVERED, longest: int = LONGEST) -> DataFrame:
    """The top phrases of two words or more of each language: lang, rank, phrase, a, l, r, n, score.

    A phrase that occurs a times is cut after one of its words into parts that occur l and r times. Its score is
    floor(2,000,000 a / (l + r)) at the cut where that is lowest, the first of equal ones. n is the language's number of
    words. Phrases that lie within a longer frequent one in at least `covered` percent of their occurrences are left
    out. Ties in score go to the more frequent phrase, then by text. See frequent_phrases for odd rows.
    """
    counts = frequent_phrases(docs, threshold, longest)
    words = F.split("phrase", " ", -1)
    phrases = counts.where("length > 1").select("lang", "phrase", "length", F.col("n").alias("a"), words.alias("words"))
    span = lambda at, size: F.array_join(F.slice("words", at, size), " ")

    # Every shorter phrase inside a longer one, with the count of the most frequent such.
    starts = F.flatten(F.transform(F.sequence(F.lit(2), F.col("length") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("length") - size + 1), lambda at: span(at, size))))
    inside = phrases.where("length > 2").select("lang", F.explode(starts).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    exact = lambda c: F.col(c).cast("decimal(20,0)")
    kept = phrases.join(inside, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * exact("longer") < covered * exact("a")))

    part = lambda name, n: counts.where("length > 0").select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    cuts = kept.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("length") - 1))).select(
        "lang", "phrase", "a", "k", span(F.lit(1), F.col("k")).alias("first"), span(F.col("k") + 1, F.col("length") - F.col("k")).alias("rest"))
    cuts = cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
    score = F.expr(f"cast({SCALE} * cast(a as decimal(20,0)) div (cast(l as decimal(20,0)) + r) as bigint)")
    scored = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    # A language's best phrases are among the best of its parts, so no task ranks all phrases of a large language.
    order = (F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.select("lang", "phrase", "a", "cut.*")
    for group in (("lang", F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS))), ("lang",)):
        ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("rank") <= top)
    totals = counts.where("length = 0").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
