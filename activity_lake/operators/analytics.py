"""Per-athlete training analytics over the enriched activity table.

Design rule for scale: one athlete may own a large share of all activities,
so nothing sorts or collects an athlete's raw rows in one task. Per-athlete
windows run over small pre-aggregated rows (one per athlete-day or route),
or over (athlete, day) slices, and top-k windows get Spark's partial group
limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from activity_lake.functions import iso_week_year
from activity_lake.operators import gold


def _rank_within(df: DataFrame, keys: list[str], order: list[Column], name: str = "rank",
                 fn=F.row_number) -> DataFrame:
    return df.withColumn(name, fn().over(Window.partitionBy(*keys).orderBy(*order)).cast("int"))


def top_longest_activities(silver: DataFrame, k: int = 5) -> DataFrame:
    """Each athlete's `k` longest activities (ties by smallest activity_id)."""
    ranked = _rank_within(
        silver.where(F.col("athlete_id").isNotNull()),
        ["athlete_id"], [F.col("distance_km").desc_nulls_last(), F.col("activity_id").asc()],
    )
    return ranked.where(F.col("rank") <= k).select(
        "athlete_id", "rank", "activity_id", "distance_km", "day", "sport_type"
    )


def monthly_distance_leaderboard(silver: DataFrame, k: int = 10) -> DataFrame:
    """Athletes ranked by monthly distance per sport; rank ties keep all tied rows."""
    totals = (
        silver.where(F.col("athlete_id").isNotNull() & F.col("sport_type").isNotNull())
        .groupBy("year", "month", "sport_type", "athlete_id")
        .agg(F.sum("distance_km").alias("total_distance_km"))
    )
    ranked = _rank_within(totals, ["year", "month", "sport_type"],
                          [F.col("total_distance_km").desc_nulls_last()], fn=F.rank)
    return ranked.where(F.col("rank") <= k).select(
        "year", "month", "sport_type", "athlete_id", "total_distance_km", "rank"
    )


def best_pace_progression(silver: DataFrame, sport: str = "Run", min_km: float = 5.0) -> DataFrame:
    """Activities that set a new best pace for their athlete, in start order.

    A running minimum over an athlete's whole history would sort all of that
    athlete's runs in one task. Instead the history is cut at day boundaries:
    the best pace before each day comes from a window over one row per
    athlete-day, and the running minimum inside a day from a window over that
    day's runs only. Unknown start times sort last.
    """
    runs = silver.where(
        (F.col("sport_type") == sport) & (F.col("distance_km") >= min_km)
        & (F.col("pace_min_per_km") > 0) & F.col("athlete_id").isNotNull()
    ).select("athlete_id", "activity_id", "start_date", "day", "pace_min_per_km")
    day_best = runs.groupBy("athlete_id", "day").agg(F.min("pace_min_per_km").alias("day_best"))
    before_day = day_best.select(
        F.col("athlete_id").alias("_a"), F.col("day").alias("_d"),
        F.min("day_best").over(
            Window.partitionBy("athlete_id").orderBy(F.col("day").asc_nulls_last())
            .rowsBetween(Window.unboundedPreceding, -1)
        ).alias("best_before_day"),
    )
    in_day = Window.partitionBy("athlete_id", "day").orderBy(
        F.col("start_date").asc_nulls_last(), F.col("activity_id").asc()
    ).rowsBetween(Window.unboundedPreceding, -1)
    with_prev = runs.withColumn("best_in_day", F.min("pace_min_per_km").over(in_day))
    joined = with_prev.join(
        before_day, (F.col("athlete_id") == F.col("_a")) & F.col("day").eqNullSafe(F.col("_d")), "left"
    ).select("athlete_id", "activity_id", "start_date", "pace_min_per_km",
             F.least("best_before_day", "best_in_day").alias("previous_best"))
    return joined.where(
        F.col("previous_best").isNull() | (F.col("pace_min_per_km") < F.col("previous_best"))
    )


def start_hour_profile(silver: DataFrame) -> DataFrame:
    """Activities per athlete and wall-clock start hour, with the athlete's share."""
    counts = (
        silver.where(F.col("start_date_local").isNotNull())
        .groupBy("athlete_id", F.hour("start_date_local").cast("int").alias("hour"))
        .agg(F.count(F.lit(1)).alias("activities"))
    )
    total = F.sum("activities").over(Window.partitionBy("athlete_id"))
    return counts.withColumn("share", F.col("activities") / total)


def location_grid_counts(silver: DataFrame) -> DataFrame:
    """Activities and distinct athletes per one-degree start cell."""
    return (
        silver.where(F.col("start_lat").isNotNull() & F.col("start_lng").isNotNull())
        .groupBy(F.floor("start_lat").cast("int").alias("lat_cell"),
                 F.floor("start_lng").cast("int").alias("lng_cell"))
        .agg(F.count(F.lit(1)).alias("activities"),
             F.countDistinct("athlete_id").alias("athletes"))
    )


def frequent_routes(silver: DataFrame, k: int = 3) -> DataFrame:
    """Each athlete's `k` most repeated identical route polylines."""
    routes = (
        silver.where(F.col("athlete_id").isNotNull() & F.col("summary_polyline").isNotNull()
                     & (F.col("summary_polyline") != ""))
        .groupBy("athlete_id", "summary_polyline")
        .agg(F.count(F.lit(1)).alias("activities"),
             F.sum("distance_km").alias("total_distance_km"))
    )
    ranked = _rank_within(routes, ["athlete_id"],
                          [F.col("activities").desc(), F.col("summary_polyline").asc()], "route_rank")
    return ranked.where(F.col("route_rank") <= k).select(
        "athlete_id", "route_rank", "summary_polyline", "activities", "total_distance_km"
    )


def commute_summary(silver: DataFrame) -> DataFrame:
    return (
        silver.where(F.col("commute"))
        .groupBy("athlete_id", "year")
        .agg(F.count(F.lit(1)).alias("commutes"), F.sum("distance_km").alias("commute_km"))
    )


def athlete_tenure(silver: DataFrame, athletes: DataFrame) -> DataFrame:
    """First/last active day, counts and profile creation time per athlete.

    Aggregates first and joins the athlete dimension to the per-athlete rows,
    so the join handles one row per athlete instead of every activity.
    """
    per_athlete = (
        silver.where(F.col("athlete_id").isNotNull())
        .groupBy("athlete_id")
        .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"),
             F.count(F.lit(1)).alias("activities"),
             F.countDistinct("day").alias("active_days"))
    )
    return per_athlete.join(
        athletes.select("athlete_id", F.col("created_at").alias("profile_created_at")),
        "athlete_id", "left",
    )


def speeds(silver: DataFrame) -> DataFrame:
    """Average speed of every activity with an athlete and a sport type."""
    return silver.where(F.col("athlete_id").isNotNull() & F.col("sport_type").isNotNull()
                        & F.col("avg_speed_kmh").isNotNull()).select(
        "activity_id", "athlete_id", "sport_type", "avg_speed_kmh")


def usual_speeds(speeds: DataFrame, min_group: int = 10) -> DataFrame:
    """Mean and population standard deviation of speed per athlete and sport
    type, for groups of `min_group` or more activities."""
    return speeds.groupBy("athlete_id", "sport_type").agg(
        F.count(F.lit(1)).alias("n"), F.avg("avg_speed_kmh").alias("mean"),
        F.stddev_pop("avg_speed_kmh").alias("sd"),
    ).where((F.col("n") >= min_group) & (F.col("sd") > 0))


def anomalous_speed_activities(speeds: DataFrame, usual: DataFrame, z_limit: float = 4.0) -> DataFrame:
    """Activities more than `z_limit` standard deviations from their usual speed.

    Read both inputs from written tables where one athlete may own a large
    share of the activities, so that the join can split that athlete's rows.
    """
    return speeds.join(usual, ["athlete_id", "sport_type"]).where(
        F.abs(F.col("avg_speed_kmh") - F.col("mean")) > F.lit(z_limit) * F.col("sd")
    ).select("activity_id", "athlete_id", "sport_type", "avg_speed_kmh",
             ((F.col("avg_speed_kmh") - F.col("mean")) / F.col("sd")).alias("z"))


def weekly_summary(silver: DataFrame) -> DataFrame:
    """Volume per athlete and ISO week, keyed by the ISO week-numbering year."""
    return (
        silver.withColumn("week_year", iso_week_year("day"))
        .groupBy("athlete_id", "week_year", "week")
        .agg(F.count(F.lit(1)).alias("num_activities"),
             F.sum("distance_km").alias("total_distance_km"),
             F.sum("moving_time_min").alias("total_time_min"),
             F.sum("total_elevation_gain").alias("total_elevation"))
    )


def year_over_year_distance(monthly: DataFrame) -> DataFrame:
    """Each athlete-month's distance beside the same month one year earlier."""
    prev = monthly.select(
        F.col("athlete_id").alias("p_athlete"), (F.col("year") + 1).alias("p_year"),
        F.col("month").alias("p_month"), F.col("total_distance_km").alias("prev_year_distance_km"),
    )
    joined = monthly.join(
        prev,
        monthly["athlete_id"].eqNullSafe(prev["p_athlete"]) & (monthly["year"] == prev["p_year"])
        & (monthly["month"] == prev["p_month"]),
        "left",
    )
    prev_km = F.col("prev_year_distance_km")
    return joined.select(
        "athlete_id", "year", "month", "total_distance_km", "prev_year_distance_km",
        F.when(prev_km.isNotNull() & (prev_km != 0),
               F.col("total_distance_km") / prev_km - F.lit(1.0)).alias("change_ratio"),
    )


def gear_usage(silver: DataFrame, gear: DataFrame) -> DataFrame:
    """Use of each gear id with its recorded type and lifetime distance.

    Aggregates activities per gear first, then joins the gear dimension.
    """
    used = (
        silver.where(F.col("gear_id").isNotNull() & (F.col("gear_id") != ""))
        .groupBy("gear_id")
        .agg(F.count(F.lit(1)).alias("activities"), F.sum("distance_km").alias("used_km"),
             F.min("day").alias("first_used"), F.max("day").alias("last_used"),
             F.countDistinct("athlete_id").alias("athletes"))
    )
    return used.join(gear.select("gear_id", "gear_type", "gear_distance"), "gear_id", "left").select(
        "gear_id", "gear_type", "activities", "used_km", "first_used", "last_used",
        (F.col("gear_distance") / F.lit(1000.0)).alias("recorded_km"), "athletes",
    )


def shoe_mileage_alerts(silver: DataFrame, latest_gear: DataFrame) -> DataFrame:
    """Unretired gear whose logged km reached its own notification distance (km)."""
    watch = latest_gear.where(
        (F.col("notification_distance") > 0) & ~F.coalesce(F.col("retired"), F.lit(False))
    ).select(F.col("id").alias("gear_id"),
             F.col("notification_distance").cast("double").alias("notification_km"))
    used = silver.where(F.col("gear_id").isNotNull()).groupBy("gear_id").agg(
        F.sum("distance_km").alias("used_km")
    )
    return used.join(watch, "gear_id").where(F.col("used_km") >= F.col("notification_km")).select(
        "gear_id", "used_km", "notification_km"
    )


def daily_distance(silver: DataFrame) -> DataFrame:
    """One row per athlete and active day with the day's distance."""
    return (
        silver.where(F.col("athlete_id").isNotNull())
        .groupBy("athlete_id", "day")
        .agg(F.sum("distance_km").alias("distance_km"))
    )


def rolling_training_load(silver: DataFrame) -> DataFrame:
    """7- and 28-day trailing distance per athlete on each active day, and their ratio."""
    days = daily_distance(silver).withColumn("_d", F.unix_date("day"))
    w = Window.partitionBy("athlete_id").orderBy("_d")
    d7 = F.sum("distance_km").over(w.rangeBetween(-6, 0))
    d28 = F.sum("distance_km").over(w.rangeBetween(-27, 0))
    out = days.select("athlete_id", "day", d7.alias("distance_7d"), d28.alias("distance_28d"))
    return out.withColumn("acute_chronic", F.col("distance_7d") / (F.col("distance_28d") / F.lit(4.0)))


def activity_streaks(silver: DataFrame) -> DataFrame:
    """Each athlete's longest run of consecutive active days (earliest on ties)."""
    days = silver.where(F.col("athlete_id").isNotNull() & F.col("day").isNotNull()).select(
        "athlete_id", "day"
    ).distinct()
    islands = days.withColumn(
        "_grp",
        F.unix_date("day") - F.row_number().over(Window.partitionBy("athlete_id").orderBy("day")),
    ).groupBy("athlete_id", "_grp").agg(
        F.count(F.lit(1)).alias("length"), F.min("day").alias("streak_start"),
        F.max("day").alias("streak_end"),
    )
    per_athlete = Window.partitionBy("athlete_id")
    best = islands.withColumn("active_days", F.sum("length").over(per_athlete)).withColumn(
        "_r", F.row_number().over(per_athlete.orderBy(F.col("length").desc(), F.col("streak_start")))
    )
    return best.where("_r = 1").select(
        "athlete_id", F.col("length").cast("int").alias("longest_streak_days"),
        "streak_start", "streak_end", F.col("active_days").cast("long"),
    )


def approx_distinct_athletes_per_day(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and HyperLogLog++ distinct athletes per day (mergeable partial sketches)."""
    return silver.groupBy("day").agg(
        F.count(F.lit(1)).alias("exact_rows"),
        F.approx_count_distinct("athlete_id", rsd).alias("athletes"),
    )


def approx_pace_quantiles_by_sport(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of pace per sport from mergeable quantile sketches."""
    q = F.percentile_approx("pace_min_per_km", [0.5, 0.9], accuracy)
    return (
        silver.where(F.col("sport_type").isNotNull() & F.col("pace_min_per_km").isNotNull())
        .groupBy("sport_type")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("sport_type", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def moving_time_model(silver: DataFrame) -> DataFrame:
    """Per sport, the least-squares line moving_time_min = intercept + slope * distance_km.

    Closed form from population moments, so each sport is one mergeable
    aggregation: slope = cov(x, y) / var(x), r2 = cov^2 / (var(x) var(y)).
    """
    rows = silver.where(F.col("sport_type").isNotNull() & (F.col("moving_time_min") > 0)
                        & F.col("distance_km").isNotNull())
    m = rows.groupBy("sport_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("distance_km").alias("_x0"), F.max("distance_km").alias("_x1"),
        F.avg("distance_km").alias("_mx"), F.avg("moving_time_min").alias("_my"),
        F.var_pop("distance_km").alias("_vx"), F.var_pop("moving_time_min").alias("_vy"),
        F.covar_pop("distance_km", "moving_time_min").alias("_cxy"),
    ).where((F.col("n") >= 2) & (F.col("_x0") < F.col("_x1")) & (F.col("_vx") > 0))
    slope = F.col("_cxy") / F.col("_vx")
    return m.select(
        "sport_type", "n", (F.col("_my") - slope * F.col("_mx")).alias("intercept"),
        slope.alias("slope"),
        F.when(F.col("_vy") > 0,
               F.col("_cxy") * F.col("_cxy") / (F.col("_vx") * F.col("_vy"))).alias("r2"),
    )


def per_athlete_summaries() -> dict[str, object]:
    """The gold summaries keyed by athlete as well."""
    return {
        "daily": lambda s: gold.daily_summary(s, ["athlete_id"]),
        "monthly": lambda s: gold.monthly_summary(s, ["athlete_id"]),
        "sport": lambda s: gold.type_summary(s, ["athlete_id"]),
        "records": lambda s: gold.personal_records_with_activities(s, ["athlete_id"]),
    }
