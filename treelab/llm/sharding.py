"""Deal documents into shards of equal row counts that keep linked documents together.

Balanced label propagation: linked documents start spread evenly over the shards. In every
round each one looks at how many of its neighbours each shard holds and asks to move where most
of them are. Moves are granted within quotas: a shard takes in what it has room for, and two
full shards may swap equally many. In every third round, only shards with room may be asked for, so that
groups larger than a shard fill the next one; a round without moves is followed by one of the other
kind. Documents without links then fill each shard up to its exact capacity. Neighbours are counted per
group of linked documents, never pair by pair.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from treelab.llm.ranks import line_up, with_row_ids
from treelab.llm.words import as_text
from treelab.plans.workspace import run_dir, write_table

SHARDS = 8
ROUNDS = 15


def grant_moves(wanted: dict[tuple[int, int], int], room: list[int]) -> dict[tuple[int, int], int]:
    """How many of the wanted moves (from, to) may happen: equal swaps between two shards, and
    beyond them what each shard has room for, shared in proportion."""
    granted = {(a, b): min(n, wanted.get((b, a), 0)) for (a, b), n in wanted.items()}
    for to, free in enumerate(room):
        more = {a: n - granted[a, b] for (a, b), n in wanted.items() if b == to}
        total = sum(more.values())
        for a, n in more.items():  # each gets its share of what is left
            part = n if total <= free else n * free // total
            granted[a, to] += part
            free, total = free - part, total - n
    return granted


def _preferred(counts: list[Column], open_shards: set[int], step: int) -> Column:
    """The shard with most neighbours among the row's own and the open ones. Ties go to open
    shards, then by a hash of the group and round: all members choose alike, and anew in each round."""
    choices = [F.when(F.lit(b in open_shards) | (F.col("shard") == b),
                      F.struct(n.alias("n"), F.lit(b in open_shards).alias("open"),
                               F.xxhash64("link", F.lit(b), F.lit(step)).alias("tie"), F.lit(b).alias("shard")))
               for b, n in enumerate(counts)]
    return F.array_max(F.array(*choices))["shard"]


def _per_shard(rows: DataFrame, shards: int) -> list[int]:
    found = {r["shard"]: r["n"] for r in rows.groupBy("shard").agg(F.count("*").alias("n")).collect()}
    return [found.get(b, 0) for b in range(shards)]


def assign_shards(rows: DataFrame, shards: int = SHARDS, rounds: int = ROUNDS) -> DataFrame:
    """(row_id, shard) for a written table of row_id and link; rows with equal links belong
    together, a null link has no neighbours. Shard sizes differ by one row at most."""
    spark = rows.sparkSession
    folder = run_dir(spark, "sharding")
    total = rows.count()
    capacity = [total // shards + (b < total % shards) for b in range(shards)]

    sizes = rows.where("link is not null").groupBy("link").agg(F.count("*").alias("members")).where("members > 1")
    linked = write_table(rows.join(sizes, "link").select("row_id", "link", F.lit(0).alias("all")), f"{folder}/linked")
    linked_ids = linked.select("row_id")
    state = write_table(line_up(linked, "all", ["row_id"], "at", total)
                        .select("row_id", "link", F.pmod("at", F.lit(shards)).cast("int").alias("shard")), f"{folder}/0")
    load, idle, only_open = _per_shard(state, shards), 0, False
    for step in range(1, rounds + 1):
        room = [c - n for c, n in zip(capacity, load, strict=True)]
        every = set(range(shards))
        only_open = not only_open if idle else step % 3 == 0
        open_shards = {b for b, free in enumerate(room) if only_open and free > 0} or every
        near = state.groupBy("link").agg(*[F.count_if(F.col("shard") == b).alias(f"near{b}") for b in range(shards)])
        wishes = write_table(state.join(near, "link").select(
            "row_id", "link", "shard", _preferred([F.col(f"near{b}") for b in range(shards)], open_shards, step).alias("goal")),
            f"{folder}/wishes{step}")
        wanted = {(r["shard"], r["goal"]): r["n"] for r in
                  wishes.where("shard <> goal").groupBy("shard", "goal").agg(F.count("*").alias("n")).collect()}
        granted = grant_moves(wanted, room)
        if not any(granted.values()):
            idle += 1
            if idle == 2:  # neither kind of round moves anything
                break
            continue
        idle = 0
        move = F.col("shard") * shards + F.col("goal")
        queue = line_up(wishes.withColumn("move", move), "move", ["link", "row_id"], "at", total)
        quota = reduce(lambda rest, flow: F.when(F.col("move") == flow[0][0] * shards + flow[0][1], flow[1]).otherwise(rest),
                       granted.items(), F.lit(0))
        state = write_table(queue.select("row_id", "link", F.when(F.col("at") < quota, F.col("goal"))
                                         .otherwise(F.col("shard")).alias("shard")), f"{folder}/{step}")
        for (a, b), n in granted.items():
            load[a] -= n
            load[b] += n

    single = rows.join(linked_ids, "row_id", "left_anti").select("row_id", F.lit(0).alias("all"))
    single = line_up(write_table(single, f"{folder}/single"), "all", ["row_id"], "at", total)
    ends, end = [], 0
    for c, n in zip(capacity, load, strict=True):
        end += c - n
        ends.append(end)
    shard = reduce(lambda rest, b: F.when(F.col("at") < ends[b], b).otherwise(rest), reversed(range(shards)), F.lit(shards))
    return state.select("row_id", "shard").unionByName(single.select("row_id", shard.alias("shard")))


def shard_documents(docs: DataFrame, shards: int = SHARDS, text: str = "text", link: str | None = None,
                    keep_text: bool = True) -> DataFrame:
    """docs with size (UTF-8 bytes plus one), text_crc32, shard (0 to shards - 1) and slot (the
    row's gapless number in its shard, from 0).

    Documents with equal text, or with an equal value in the column `link`, are linked. Null text
    counts as no bytes and links with nothing. Repeated rows are rows of their own and linked with
    each other. An empty table gives an empty result. Columns of docs with a result's name are replaced;
    with keep_text off, the text is left out.
    """
    spark = docs.sparkSession
    dropped = {"size", "text_crc32", "shard", "slot", "row_id", "link"} | (set() if keep_text else {text})
    linked_by = F.col(link) if link else F.when(F.octet_length(text) > 0, F.col(text))
    described = docs.select(*[c for c in docs.columns if c not in dropped],
                            (F.octet_length(as_text(text)) + 1).cast("bigint").alias("size"),
                            F.crc32(as_text(text).cast("binary")).alias("text_crc32"),
                            F.when(linked_by.isNotNull(), F.unhex(F.md5(linked_by.cast("binary")))).alias("link"))
    rows = with_row_ids(described, "sharded_rows")
    placed = write_table(assign_shards(rows.select("row_id", "link"), shards), run_dir(spark, "shards"))
    placed = line_up(placed, "shard", ["row_id"], "slot", placed.count())
    return rows.join(placed, "row_id").drop("row_id", "link")
