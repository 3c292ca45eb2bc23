"""Mix sources to target weights with exact quotas.

Every source's documents are permuted and laid end to end as one line of words, cut into blocks
of equal length. A source's quota is the blocks its target covers; targets beyond the source's
own size go round the line again. A splitting tree shares the quotas among the output shards:
at each node the left half draws its blocks without replacement from what the node holds, so the
number it gets from each source is a multivariate hypergeometric draw, made here one source
after the other. Leaves thus get whole blocks that add up exactly. Each shard takes the next
unused blocks of every source and is shuffled by itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from treelab.llm.ranks import line_up, with_row_ids
from treelab.llm.words import let, word_count
from treelab.plans.workspace import run_dir, write_table

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MOST_REPEATS = 2
BLOCK_WORDS = 2048
SHARDS = 8


def hypergeometric(good: Column, total: Column, draws: Column, chance: Column) -> Column:
    """How many of `good` marked items are among `draws` taken from `total`, for a uniform chance
    in [0, 1): the inverse of the distribution, summed over all counts within 12 deviations."""
    number = lambda c: c.cast("double")
    mean = number(draws) * good / F.greatest(total, F.lit(1))
    spread = F.ceil(12 * F.sqrt(mean * (1 - number(good) / F.greatest(total, F.lit(1))))) + 12
    low = F.greatest(F.lit(0), draws - total + good, F.floor(mean) - spread)
    high = F.least(good, draws, F.floor(mean) + spread)

    def ratio(p: Column, x: Column) -> Column:  # chance of x + 1 over that of x
        return (number(p["good"]) - x) * (number(p["draws"]) - x) / (
            (x + 1.0) * (number(p["total"]) - p["good"] - p["draws"] + x + 1.0))

    def pick(p: Column) -> Column:
        steps = F.when(p["high"] > p["low"], F.sequence(p["low"], p["high"] - 1)).otherwise(F.array().cast("array<bigint>"))
        start = F.struct(F.lit(1.0).alias("weight"), F.lit(1.0).alias("sum"))
        whole = F.aggregate(steps, start, lambda s, x: let(s["weight"] * ratio(p, x), lambda w: F.struct(
            w.alias("weight"), (s["sum"] + w).alias("sum"))), lambda s: s["sum"])

        def find(goal: Column) -> Column:
            first = F.struct(F.lit(1.0).alias("weight"), F.lit(1.0).alias("sum"), p["low"].alias("at"))
            return F.aggregate(steps, first, lambda s, x: let(s["weight"] * ratio(p, x), lambda w: F.struct(
                w.alias("weight"), (s["sum"] + w).alias("sum"),
                F.when(s["sum"] <= goal, x + 1).otherwise(s["at"]).alias("at"))), lambda s: s["at"])
        return let(whole * p["chance"], find)

    whole = lambda c: c.cast("bigint")
    return let(F.struct(whole(good).alias("good"), whole(total).alias("total"), whole(draws).alias("draws"),
                         whole(low).alias("low"), whole(high).alias("high"), chance.alias("chance")), pick)


def _uniform(*keys: Column) -> Column:
    """A repeatable number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / F.lit(float(1 << 53))


def split_quotas(quotas: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """(shard, source_no, blocks) from rows (source_no, blocks): a tree of multivariate
    hypergeometric splits. Shards differ by one block at most in total, and a source's blocks add
    up to its quota."""
    nodes = quotas.agg(F.sort_array(F.collect_list(F.struct("source_no", "blocks"))).alias("held")).select(
        F.lit(0).alias("first"), F.lit(shards).alias("width"), "held")
    width = shards
    while width > 1:
        left = F.when(F.col("width") > 1, F.ceil(F.col("width") / 2)).otherwise(F.col("width")).cast("int")
        every = F.aggregate("held", F.lit(0).cast("bigint"), lambda n, q: n + q["blocks"])
        nodes = nodes.withColumns({"left": left, "every": every})
        share = F.when(F.col("width") > 1, F.ceil(F.col("every") * F.col("left") / F.col("width"))).otherwise(F.col("every"))
        start = F.struct(F.col("every").alias("total"), share.cast("bigint").alias("draws"),
                         F.array().cast("array<bigint>").alias("taken"))

        def draw(s: Column, q: Column) -> Column:
            chance = _uniform(F.lit(seed), F.col("first"), F.col("width"), q["source_no"])
            return let(hypergeometric(q["blocks"], s["total"], s["draws"], chance), lambda x: F.struct(
                (s["total"] - q["blocks"]).alias("total"), (s["draws"] - x).alias("draws"),
                F.concat(s["taken"], F.array(x)).alias("taken")))

        nodes = nodes.withColumn("taken", F.aggregate("held", start, draw, lambda s: s["taken"]))
        half = lambda keep: F.zip_with("held", "taken", lambda q, x: F.struct(
            q["source_no"].alias("source_no"), (x if keep else q["blocks"] - x).alias("blocks")))
        sides = F.array(F.struct(F.col("first"), F.col("left").alias("width"), half(True).alias("held")),
                        F.struct((F.col("first") + F.col("left")).alias("first"),
                                 (F.col("width") - F.col("left")).alias("width"), half(False).alias("held")))
        nodes = nodes.select(F.explode(sides).alias("node")).select("node.*").where("width > 0")
        width = -(-width // 2)
    return nodes.select(F.col("first").alias("shard"), F.explode("held").alias("q")).select("shard", "q.*")


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = TOTAL_SHARE, most: float = MOST_REPEATS) -> DataFrame:
    """(source, source_size, source_no, target) from rows (source, source_size).

    Sources in code point order, null last, weigh `weights` in turn and split `share` times all
    words. A target stops at `most` times its source's size, and the others take over the excess by
    weight. In ascending order of the level at which sources reach that limit, the first one that
    does not reach it fixes the level of all that follow.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    numbered = (sizes.withColumn("source_no", F.row_number().over(in_order) - 1)
                .withColumn("weight", F.get(cycle, F.pmod("source_no", F.lit(len(weights)))))
                .withColumn("limit", F.col("source_size") * float(most)))
    by_level = Window.orderBy(F.col("limit") / F.col("weight"), "source_no")
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    after = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = Window.partitionBy()
    level = (F.sum("source_size").over(whole) * share - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    levels = numbered.withColumn("level", level)
    reached = F.min(F.when(F.col("limit") >= F.col("level") * F.col("weight"), F.struct(F.col("limit") / F.col("weight"), "source_no", "level"))).over(whole)
    return levels.select("source", "source_size", "source_no", F.least(
        "limit", F.coalesce(reached["level"] * F.col("weight"), F.col("limit"))).alias("target"))


def mix_sources(docs: DataFrame, text: str = "text", source: str = "source", keys: tuple[str, ...] = ("doc_id",),
                shards: int = SHARDS, block_words: int = BLOCK_WORDS, seed: int = 0,
                keep_text: bool = True) -> DataFrame:
    """docs with size (words), source_size, target, taken (words the mix takes, repeats counted) and
    copies: one entry per copy in the mix with its shard, block, words and place (sort a shard by
    place to read it shuffled).

    All copies are whole but the last one of a source, which is cut where the target ends. keys fix
    the permutation, so reruns agree; rows equal in all keys may swap. Documents without words, and
    null text, have size 0 and no copies. Null is a source of its own. Repeated rows count as often
    as they occur. Columns of docs with a result's name are replaced, and with keep_text off the text is left out; an empty table stays empty.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "mix")
    dropped = {"size", "source_size", "target", "taken", "copies", "row_id", "mix_source"} | (set() if keep_text else {text})
    rows = with_row_ids(docs.select(*[c for c in docs.columns if c not in dropped], F.col(source).alias("mix_source"),
                                    word_count(text).alias("size")), "mixed_rows")
    n_rows = rows.count()
    targets = write_table(source_targets(rows.groupBy(F.col("mix_source").alias("source")).agg(
        F.sum("size").alias("source_size"))), f"{folder}/targets")
    quotas = targets.select("source_no", F.ceil(F.round("target") / block_words).cast("bigint").alias("blocks"))
    up_to = Window.partitionBy("source_no").orderBy("shard")
    ends = (split_quotas(quotas, shards, seed).withColumn("end", F.sum("blocks").over(up_to))
            .groupBy("source_no").agg(F.sort_array(F.collect_list("end")).alias("ends")))
    plan = write_table(targets.join(ends, "source_no"), f"{folder}/plan")

    lined = line_up(rows.select("row_id", "mix_source", "size", *keys), "mix_source", ["size", *keys], "start", n_rows,
                    "size")
    placed = lined.withColumn("key", F.xxhash64(*keys)).join(plan, lined["mix_source"].eqNullSafe(plan["source"]))
    stop = F.round("target").cast("bigint")

    def copy(turn: Column) -> Column:
        begin = F.col("start") + turn * F.col("source_size")
        block = F.floor(begin / block_words)
        return F.struct(F.size(F.filter("ends", lambda e: e <= block)).alias("shard"), block.alias("block"),
                        F.least(F.col("size"), stop - begin).alias("words"),
                        F.xxhash64(F.lit(seed), "key", turn).alias("place"))

    turns = F.sequence(F.lit(0).cast("bigint"), F.floor(F.col("target") / F.greatest("source_size", F.lit(1))))
    copies = F.filter(F.transform(turns, copy), lambda c: c["words"] > 0)
    taken = F.aggregate("copies", F.lit(0).cast("bigint"), lambda n, c: n + c["words"])
    placed = placed.select("row_id", "source_size", "target", copies.alias("copies")).withColumn("taken", taken)
    return rows.join(placed, "row_id").select(*[c for c in rows.columns if c not in ("row_id", "mix_source")],
                                              "source_size", "target", "taken", "copies")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix as rows with the columns of docs: each document as often as the mix takes it. Of a
    copy that was cut, the whole document stays if at least half of it was taken."""
    mixed = mix_sources(docs.select(F.struct(*docs.columns).alias("doc"), "doc_id", "text", "source"), keep_text=False, **options)
    whole = F.filter("copies", lambda c: 2 * c["words"] >= F.col("size"))
    return mixed.select("doc", F.explode(whole)).select("doc.*")
