"""What changed: between two fetches of an activity list, and in published months."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from activity_lake.schemas import ACTIVITY


def list_changes(elements: DataFrame, schema: T.StructType = ACTIVITY) -> DataFrame:
    """Activities added, removed or edited between an athlete's two latest runs.

    `elements` are the checked page elements of both runs, with `run` 1 for the
    later and 2 for the earlier. Of an id repeated within a run, the element on
    the highest page counts, there the last. Ids that either run holds in an
    element that does not fit the schema are left out, for their values are
    unknown.
    """
    place = F.struct("page", "element_index")
    rows = elements.select(
        "athlete_id", F.get_json_object("element", "$.id").try_cast("bigint").alias("activity_id"), "run",
        place.alias("place"), F.col("misfit").isNotNull().alias("unfit"), F.from_json("element", schema).alias("a"),
    ).where("activity_id IS NOT NULL")
    both = rows.groupBy("athlete_id", "activity_id").agg(
        F.max_by("a", F.when(F.col("run") == 1, F.col("place"))).alias("later"),
        F.max_by("a", F.when(F.col("run") == 2, F.col("place"))).alias("earlier"),
        F.bool_or("unfit").alias("unfit"),
    ).where("NOT unfit")
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"later.{n}").eqNullSafe(F.col(f"earlier.{n}")), F.lit(n)) for n in sorted(schema.names)]))
    change = (F.when(F.col("earlier").isNull(), F.lit("added"))
              .when(F.col("later").isNull(), F.lit("removed"))
              .when(F.size("differing") > 0, F.lit("edited")))
    return (
        both.withColumn("differing", differing).withColumn("change", change).where("change IS NOT NULL")
        .select("athlete_id", "activity_id", "change",
                F.when(F.col("change") == "edited", F.array_join("differing", ",")).alias("changed_fields"))
    )


def monthly_restatements(then: DataFrame, now: DataFrame) -> DataFrame:
    """How the months of the enriched activities `then` differ from those `now`.

    An activity that moved to another month counts as removed from one and added
    to the other. Months without any change are left out.
    """
    def side(df: DataFrame, is_now: bool) -> DataFrame:
        km = F.col("distance_km")
        return df.select("activity_id", "year", "month", F.when(F.lit(not is_now), km).alias("then_km"),
                         F.when(F.lit(is_now), km).alias("now_km"))

    # One row per activity and month; a side's distance is NULL where it lacks the activity.
    per_activity = side(then, False).unionByName(side(now, True)).groupBy("activity_id", "year", "month").agg(
        F.max("then_km").alias("then_km"), F.max("now_km").alias("now_km"))
    was, is_ = F.col("then_km").isNotNull(), F.col("now_km").isNotNull()
    return per_activity.groupBy("year", "month").agg(
        F.count_if(is_ & ~was).alias("added"),
        F.count_if(was & ~is_).alias("removed"),
        F.count_if(F.col("then_km") != F.col("now_km")).alias("edited"),
        F.count("then_km").alias("activities_then"),
        F.count("now_km").alias("activities_now"),
        F.coalesce(F.sum("then_km"), F.lit(0.0)).alias("distance_then_km"),
        F.coalesce(F.sum("now_km"), F.lit(0.0)).alias("distance_now_km"),
    ).where("added + removed + edited > 0")
