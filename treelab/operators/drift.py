"""How far the columns of a new table have moved from those of an old one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from treelab.operators.prefix import running_totals
from treelab.plans.workspace import write_table


def feature_drift(old: DataFrame, new: DataFrame, texts: Sequence[str], numbers: Sequence[str], out_dir: str) -> DataFrame:
    """One row per column: n_old and n_new (values that aren't null), null_old and null_new (shares of nulls, null for
    a table without rows) and distance, from 0 (equal shares) to 1 (no overlap), null if either table has no values.

    A number's distance is the largest gap between the tables' shares of values up to any value
    (Kolmogorov-Smirnov); a text's is half the sum of all gaps between the shares of equal texts. Rows are first
    counted per value, so a frequent value is one row from then on.
    """
    columns = [*texts, *numbers]
    both = write_table(old.select(*columns, F.lit(False).alias("is_new")).unionByName(new.select(*columns, F.lit(True).alias("is_new"))),
                       f"{out_dir}/both")

    def sizes(c: str) -> Column:
        is_new = F.col("is_new")
        n_old, n_new = F.count(F.when(~is_new, F.col(c))), F.count(F.when(is_new, F.col(c)))
        return F.struct(F.lit(c).alias("feature"), n_old.alias("n_old"), n_new.alias("n_new"),
                        F.try_divide(F.count_if(~is_new) - n_old, F.count_if(~is_new)).alias("null_old"),
                        F.try_divide(F.count_if(is_new) - n_new, F.count_if(is_new)).alias("null_new"))

    totals = write_table(both.agg(F.array(*map(sizes, columns)).alias("x")).select(F.inline("x")), f"{out_dir}/totals")

    def counts(names: Sequence[str]) -> DataFrame:
        values = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in names]))
        return both.select(values.alias("x"), "is_new").select("x.*", "is_new").where("value is not null").groupBy("feature", "value").agg(
            F.count_if(~F.col("is_new")).alias("old"), F.count_if("is_new").alias("new"))

    # totals has one row per column.
    by_size = F.broadcast(totals.select("feature", "n_old", "n_new").where("n_old > 0 and n_new > 0"))
    up_to = running_totals(counts(numbers), ["feature"], "value", ["old", "new"]).join(by_size, "feature")
    gaps = up_to.groupBy("feature").agg(F.max(F.abs(F.col("cum_old") / F.col("n_old") - F.col("cum_new") / F.col("n_new"))).alias("distance"))
    shares = counts(texts).join(by_size, "feature")
    halves = shares.groupBy("feature").agg((F.sum(F.abs(F.col("old") / F.col("n_old") - F.col("new") / F.col("n_new"))) / 2).alias("distance"))
    return write_table(totals.join(gaps.unionByName(halves), "feature", "left"), f"{out_dir}/drift")
