"""Corpus jobs over a folder of tables, one function per result: (spark, folder) -> DataFrame.

Each reads <folder>/documents.parquet (doc_id, text, lang, source, n_chars), and where it needs
them benchmark.parquet (item_id, text), pages.parquet (page_id, url, html) or embeddings.parquet
(vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from treelab.llm import (
    chunks,
    decontaminate,
    line_chunks,
    mixing,
    near_duplicates,
    nearest_vectors,
    page_text,
    phrases,
    quality,
    repeats,
    sharding,
    whitening,
)
from treelab.llm.personal_data import PATTERNS, find_personal_data


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, how many of them lie in passages of benchmark items, and a
    digest of the items found."""
    found = decontaminate.find_passages(read_table(spark, folder, "documents").select("doc_id", "text"),
                                        read_table(spark, folder, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the size of its set of word shingles, its group of near duplicates and
    whether it is the one that stays."""
    return near_duplicates.near_duplicate_groups(read_table(spark, folder, "documents"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and slot; shards hold equally many rows, and equal texts meet."""
    placed = sharding.shard_documents(read_table(spark, folder, "documents").select("doc_id", "text"), keep_text=False)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources takes, and where its copies go."""
    mixed = mixing.mix_sources(read_table(spark, folder, "documents").select("doc_id", "text", "source"), keep_text=False)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extract_pages(read_table(spark, folder, "pages"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: bytes in strings of 100 bytes that occur earlier, and a digest of the rest."""
    return _kept_bytes(repeats.remove_repeats(read_table(spark, folder, "documents")))


def _kept_bytes(found: DataFrame) -> DataFrame:
    n_removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", (F.octet_length("kept") + n_removed).alias("n_bytes"), n_removed.alias("n_removed"),
                        F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def repeated_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: bytes in content-defined chunks that occur earlier, and a digest of the rest."""
    return _kept_bytes(chunks.remove_repeated_chunks(read_table(spark, folder, "documents")))


def repeated_line_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: lines in blocks that occur earlier, and the text without them."""
    found = line_chunks.remove_repeated_blocks(read_table(spark, folder, "documents"))
    n_removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, r: n + r["last"] - r["first"] + 1)
    return found.select("doc_id", F.col("n_lines").cast("bigint").alias("n_lines"), n_removed.alias("n_removed"), "removed", "text")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its text statistics, whether it fails the plain rules, and whether it is kept."""
    judged = quality.judge_documents(read_table(spark, folder, "documents").select("doc_id", "text", "lang", "source"), keep_text=False)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many mail addresses, IP addresses, card and phone numbers it holds, a digest
    of their places, and the places of all personal data found."""
    found = find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in PATTERNS],
                        F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def _whole_steps(vector: str, steps: int, offset: int = 0) -> Column:
    """Every component as its number of whole steps of 1/steps, counted from -offset. A vector that holds a
    null or a number that is not finite becomes null."""
    return F.when(nearest_vectors.finite_vector(F.col(vector)),
                  F.transform(vector, lambda x: F.floor(x.cast("double") * steps) + offset))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five embeddings nearest to every fiftieth one, by inner product in steps of 1/256."""
    rows = read_table(spark, folder, "embeddings").select("vec_id", _whole_steps("embedding", 256).alias("x"))
    found = nearest_vectors.nearest_vectors(rows, rows.where(F.col("vec_id") % 50 == 0))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen uncorrelated components of every embedding, with their share of the variance."""
    rows = read_table(spark, folder, "embeddings").select("vec_id", _whole_steps("embedding", 64, 1_000_000).alias("x"))
    white, fitted = whitening.whiten(rows)
    explained = F.array(*[F.lit(float(x)) for x in fitted.explained]) if fitted else F.array().cast("array<double>")
    return white.select(F.col("id").alias("vec_id"), "component", F.lit(fitted.n if fitted else 0).cast("bigint").alias("n"), "deviation", "whitened",
                        F.get(explained, F.col("component") - 1).alias("explained"),
                        F.lit(fitted.identity_error if fitted else 0.0).alias("identity_error"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of every language whose words occur together most."""
    return phrases.collocations(read_table(spark, folder, "documents").select("lang", "text"))
