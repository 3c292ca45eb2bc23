"""Recent demand as features of the hourly tree, as it was known when the predicted day began."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from treelab.functions.schemas import HOUR_FEATURES, HOUR_KEY, HOUR_LABEL
from treelab.functions.text import is_valid_date
from treelab.operators.current import CURRENT_HOUR_RECORDS_SQL, current_hour_records, keyed_hour_records, latest_per_key
from treelab.operators.features import zero_filled
from treelab.plans.demand import fit_demand, with_side
from treelab.plans.workspace import write_split_table, write_table

RECENT_DAYS = 28
RECENT_FEATURES = ["day_mean", "hour_mean"]


def recent_changes(deliveries: DataFrame, days: int = RECENT_DAYS) -> DataFrame:
    """(station_id, hr, day, n, total): by how much the known records of the last `days` days change at the midnight that
    begins day, in number and summed count.

    A version of a record counts from the first midnight after both its day and its delivery, until a later version replaces it
    or its day is more than `days` days past. Versions are reduced to the last one before each midnight first, so a record
    has at most `days` of them, however often it is delivered.
    """
    day = F.to_date("dteday")
    dated = keyed_hour_records(deliveries).where(is_valid_date(F.col("dteday")))
    known = dated.withColumn("begin", F.date_add(F.greatest(day, F.to_date("loaded_at")), 1)).where(F.col("begin") <= F.date_add(day, days))
    versions = latest_per_key(known, [*HOUR_KEY, "begin"], ["loaded_at", "instant"], [*HOUR_KEY, "begin", HOUR_LABEL])
    replaced = F.lead("begin").over(Window.partitionBy(*HOUR_KEY).orderBy("begin"))
    counted = versions.withColumn("end", F.coalesce(replaced, F.date_add(day, days + 1))).where(F.col(HOUR_LABEL).isNotNull())
    change = lambda at, sign: F.struct(F.col(at).alias("day"), F.lit(sign).alias("n"), (sign * F.col(HOUR_LABEL)).alias("total"))
    return (counted.select("station_id", "hr", F.explode(F.array(change("begin", 1), change("end", -1))).alias("x"))
            .groupBy("station_id", "hr", "x.day").agg(F.sum("x.n").alias("n"), F.sum("x.total").alias("total")))


def with_recent_demand(deliveries: DataFrame, days: int = RECENT_DAYS) -> DataFrame:
    """Current hourly records with a known count and a valid day, with two means of the station's counts on the `days` days before:
    day_mean over all hours, hour_mean over the record's own hour. Null where nothing was known.

    Only deliveries loaded before the record's day began count, reduced to current records as of then. Running totals
    over a station are taken after that reduction, so a station holds a few rows per hour of the calendar. Counts are whole
    numbers, for which these totals are exact.
    """
    records = current_hour_records(deliveries).where(F.col(HOUR_LABEL).isNotNull() & is_valid_date(F.col("dteday"))).withColumn("day", F.to_date("dteday"))
    both = records.unionByName(recent_changes(deliveries, days), allowMissingColumns=True)

    def mean(*group: str):
        # By range, so all changes at the same midnight count.
        until_now = Window.partitionBy(*group).orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
        n = F.coalesce(F.sum("n").over(until_now), F.lit(0))
        return F.when(n > 0, F.sum("total").over(until_now) / n)

    means = both.repartition("station_id").withColumns({"day_mean": mean("station_id"), "hour_mean": mean("station_id", "hr")})
    return means.where(F.col("instant").isNotNull()).drop("day", "n", "total")


def recent_history_tree(spark: SparkSession, bike_hours: DataFrame, out_dir: str, seed: int = 42) -> DataFrame:
    """instant, station_id, side, day_mean, hour_mean, cnt and prediction of every record, by the limit-24 tree with recent demand
    as two more features (0.0 where unknown), fitted on the train side only.

    Also writes <out_dir>/model and /metrics: rmse of the holdout, and of always predicting the train mean.
    """
    features = [*HOUR_FEATURES, *RECENT_FEATURES]
    rows = with_recent_demand(bike_hours).select(
        "instant", "station_id", HOUR_LABEL, *[F.col(c).alias(f"known_{c}") for c in RECENT_FEATURES], *zero_filled(features))
    train, test = write_split_table(with_side(rows, ["instant"], seed), f"{out_dir}/rows")
    model = fit_demand(train, 24, seed=seed, features=features)
    model.write().save(f"{out_dir}/model")
    scored = write_table(model.transform(train.unionByName(test)).select(
        "instant", "station_id", "side", *[F.col(f"known_{c}").alias(c) for c in RECENT_FEATURES], HOUR_LABEL, "prediction"), f"{out_dir}/scored")
    mean = train.agg(F.avg(HOUR_LABEL).alias("mean"))
    error = lambda guess: F.sqrt(F.avg(F.pow(F.col(guess) - F.col(HOUR_LABEL), 2)))
    # mean is a single row.
    write_table(scored.where("side = 'test'").crossJoin(F.broadcast(mean)).agg(
        F.count("*").alias("n_test"), error("prediction").alias("test_rmse"), error("mean").alias("train_mean_rmse")), f"{out_dir}/metrics")
    return scored


# Means of recent demand per record, as known when its day began, in SQL.
RECENT_DEMAND_SQL = f"""
WITH records AS (SELECT instant, station_id, hr, CAST(dteday AS DATE) AS day FROM ({CURRENT_HOUR_RECORDS_SQL})
                 WHERE cnt IS NOT NULL AND TRY_CAST(dteday AS DATE) IS NOT NULL),
delivered AS (SELECT station_id, hr, TRY_CAST(trim(dteday) AS DATE) AS day, loaded_at, instant, cnt FROM bike_hours WHERE hr IS NOT NULL),
asked AS (SELECT DISTINCT station_id, day FROM records),
known AS (SELECT a.station_id, a.day AS at, d.hr, d.day, arg_max({{'cnt': d.cnt}}, (d.loaded_at, d.instant)).cnt AS cnt
          FROM asked a JOIN delivered d ON a.station_id = d.station_id AND d.loaded_at < a.day
               AND d.day BETWEEN a.day - 28 AND a.day - 1
          GROUP BY ALL)
SELECT instant, (SELECT avg(cnt) FROM known k WHERE k.station_id = r.station_id AND k.at = r.day) AS day_mean,
       (SELECT avg(cnt) FROM known k WHERE k.station_id = r.station_id AND k.at = r.day AND k.hr = r.hr) AS hour_mean
FROM records r
"""
