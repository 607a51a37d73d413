"""Connected components and the spatial-temporal linking that feeds them.

Components are found by iterative minimum-label propagation over an edge
DataFrame. Each round's labels are written to the shared folder and read back, so
a lost executor never replays more than one round, and plans and size estimates
don't grow with the rounds. The loop on the driver only asks whether a label
changed; no data passes through it.
"""

from __future__ import annotations

import itertools
import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from activity_lake.session import shared_dir
from activity_lake.sources.lake import remove_written, written


def connected_components(edges: DataFrame) -> DataFrame:
    """(vertex, component) for every vertex of `edges` (src, dst); the
    component id is the smallest vertex of the component. Vertices may be of
    any orderable type."""
    spark = edges.sparkSession
    folder = f"{shared_dir(spark)}/components/{uuid.uuid4().hex}"
    both = edges.select("src", "dst").union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = written(both.where("src != dst").distinct(), f"{folder}/edges")
    labels = written(both.groupBy(F.col("src").alias("vertex")).agg(F.least(F.col("src"), F.min("dst")).alias("label")),
                     f"{folder}/labels_0")
    for step in itertools.count(1):
        # A vertex offers the smallest label among its neighbours to itself and to
        # the vertex that its label names, then takes the label of its label. So
        # whole groups of vertices move together, and few rounds are needed.
        offered = both.join(labels.withColumnRenamed("vertex", "dst"), "dst").groupBy(F.col("src").alias("vertex")).agg(
            F.min("label").alias("offer"))
        nxt = labels.join(offered, "vertex").select(
            F.explode(F.array("vertex", "label")).alias("vertex"), F.least("label", "offer").alias("label"),
        ).groupBy("vertex").agg(F.min("label").alias("label"))
        further = nxt.select(F.col("vertex").alias("label"), F.col("label").alias("further"))
        nxt = written(nxt.join(further, "label").select("vertex", F.least("label", "further").alias("label")),
                      f"{folder}/labels_{step}")
        settled = nxt.join(labels.withColumnRenamed("label", "old"), "vertex").where("label != old").isEmpty()
        remove_written(spark, f"{folder}/labels_{step - 1}")
        labels = nxt
        if settled:
            remove_written(spark, f"{folder}/edges")
            return labels.select("vertex", F.col("label").alias("component"))


def _face_links(p: DataFrame, widths: dict[str, float]) -> DataFrame:
    """Links between cells that share a face, without pairing their points.

    Across a face only one coordinate can be out of range. For each point and
    each of its six face neighbours, the neighbour's point nearest across
    the face among other athletes' points (the extreme of that coordinate,
    kept for the neighbour's two best athletes) is linked when in range. Any
    in-range pair across the face stays connected through such links and the
    in-cell stars, so the components are those of all pairs.
    """
    cell = ["ct", "cy", "cx"]
    per_athlete = p.groupBy(*cell, "athlete_id").agg(
        F.first("shared").alias("shared"), F.first("rep").alias("rep"),
        *[agg(c).alias(f"{side}_{c}") for c in widths for side, agg in (("hi", F.max), ("lo", F.min))],
        *[pick("activity_id", c).alias(f"{side}_{c}_id") for c in widths
          for side, pick in (("hi", F.max_by), ("lo", F.min_by))],
    )
    node = F.when(F.col("shared"), F.col("rep"))
    extremes = None
    for c in widths:
        for side in ("hi", "lo"):
            part = per_athlete.select(
                *cell, F.lit(c).alias("dim"), F.lit(side).alias("side"), "athlete_id",
                F.col(f"{side}_{c}").alias("value"),
                node.otherwise(F.col(f"{side}_{c}_id")).alias("cand_node"))
            extremes = part if extremes is None else extremes.unionByName(part)
    order = F.when(F.col("side") == "hi", -F.col("value")).otherwise(F.col("value"))
    best = extremes.withColumn("_r", F.row_number().over(
        Window.partitionBy(*cell, "dim", "side").orderBy(order, "athlete_id"))).where("_r <= 2")
    cands = best.groupBy(*cell, "dim", "side").agg(F.sort_array(F.collect_list(
        F.struct("_r", "athlete_id", "value", "cand_node"))).alias("cands"))
    # A point looks down (at the cell below, its highest values) and up
    # (at the cell above, its lowest values) along each coordinate.
    looks = [F.struct(F.lit(c).alias("dim"), F.lit(step).alias("step"),
                      F.lit("hi" if step == -1 else "lo").alias("side")) for c in widths for step in (-1, 1)]
    probe = p.select("ct", "cy", "cx", "athlete_id", "node", *widths, F.explode(F.array(*looks)).alias("o"))
    cell_of = {"t": "ct", "lat": "cy", "lng": "cx"}
    probe = probe.select(
        *[(F.col(k) + F.when(F.col("o.dim") == c, F.col("o.step")).otherwise(F.lit(0))).alias(k)
          for c, k in cell_of.items()],
        F.col("o.dim").alias("dim"), F.col("o.side").alias("side"), F.col("athlete_id").alias("q_athlete"),
        F.col("node").alias("q_node"),
        F.coalesce(*[F.when(F.col("o.dim") == c, F.col(c)) for c in widths]).alias("q_value"),
        F.coalesce(*[F.when(F.col("o.dim") == c, F.lit(float(w))) for c, w in widths.items()]).alias("width"),
    )
    first, second = F.get(F.col("cands"), 0), F.get(F.col("cands"), 1)
    cand = F.when(first["athlete_id"] != F.col("q_athlete"), first).otherwise(second)
    hits = probe.join(cands, [*cell, "dim", "side"]).select("q_node", "width", "q_value", cand.alias("c")).where(
        F.col("c").isNotNull() & (F.abs(F.col("q_value") - F.col("c.value")) <= F.col("width")))
    return hits.select(F.least("q_node", "c.cand_node").alias("src"), F.greatest("q_node", "c.cand_node").alias("dst"))


def group_links(points: DataFrame, max_seconds: int = 300, max_degrees: float = 0.002) -> DataFrame:
    """Edges between activities of different athletes that started within
    `max_seconds` and `max_degrees` (latitude and longitude) of each other,
    up to edges that the components do not need.

    Points are bucketed into cells of exactly the thresholds. Two points in
    one cell are always within range, so a cell holding two or more athletes
    is one group: its points are linked to the cell's smallest id (its
    representative) instead of to each other. Cells sharing a face are linked
    through per-cell extremes (`_face_links`), without pairing points. Pairs
    across cells that share only an edge or a corner are matched by an
    equi-join on the cell key and checked exactly. An end in a cell of
    several athletes is replaced by that cell's representative, and repeated
    edges are dropped before the shuffle.
    """
    p = points.select(
        "activity_id", "athlete_id", "t", "lat", "lng",
        F.floor(F.col("t") / max_seconds).alias("ct"),
        F.floor(F.col("lat") / max_degrees).alias("cy"),
        F.floor(F.col("lng") / max_degrees).alias("cx"),
    )
    cells = p.groupBy("ct", "cy", "cx").agg(
        F.min("activity_id").alias("rep"),
        (F.min("athlete_id") != F.max("athlete_id")).alias("shared"))
    p = p.join(cells, ["ct", "cy", "cx"]).withColumn(
        "node", F.when(F.col("shared"), F.col("rep")).otherwise(F.col("activity_id")))
    in_cell = p.where(F.col("shared") & (F.col("activity_id") != F.col("rep"))).select(
        F.col("activity_id").alias("src"), F.col("rep").alias("dst"))
    faces = _face_links(p, {"t": max_seconds, "lat": max_degrees, "lng": max_degrees})
    offsets = [(a, b, c) for a in (-1, 0, 1) for b in (-1, 0, 1) for c in (-1, 0, 1)
               if sum(x != 0 for x in (a, b, c)) >= 2]
    # Each point visits the 20 cells sharing only an edge or a corner; a pair is checked once (src < dst).
    shifted = p.select(
        F.explode(F.array(*[F.struct(F.lit(a).alias("dt"), F.lit(b).alias("dy"), F.lit(c).alias("dx"))
                            for a, b, c in offsets])).alias("o"),
        *[F.col(c).alias(f"a_{c}") for c in ("activity_id", "athlete_id", "t", "lat", "lng", "ct", "cy", "cx",
                                             "node")],
    ).select("*", (F.col("a_ct") + F.col("o.dt")).alias("ct"), (F.col("a_cy") + F.col("o.dy")).alias("cy"),
             (F.col("a_cx") + F.col("o.dx")).alias("cx"))
    across = shifted.join(p, ["ct", "cy", "cx"]).where(
        (F.col("a_activity_id") < F.col("activity_id"))
        & (F.col("a_athlete_id") != F.col("athlete_id"))
        & (F.abs(F.col("a_t") - F.col("t")) <= max_seconds)
        & (F.abs(F.col("a_lat") - F.col("lat")) <= max_degrees)
        & (F.abs(F.col("a_lng") - F.col("lng")) <= max_degrees)
    ).select(F.least("a_node", "node").alias("src"), F.greatest("a_node", "node").alias("dst"))
    return in_cell.union(across.union(faces).where(F.col("src") != F.col("dst")).distinct())


def group_activities(silver: DataFrame, max_seconds: int = 300, max_degrees: float = 0.002) -> DataFrame:
    """Activities in groups of two or more, with the group's id, size and athletes."""
    points = silver.where(F.col("athlete_id").isNotNull() & F.col("start_lat").isNotNull()
                          & F.col("start_lng").isNotNull() & F.col("start_date").isNotNull()).select(
        "activity_id", "athlete_id", F.unix_seconds("start_date").alias("t"),
        F.col("start_lat").alias("lat"), F.col("start_lng").alias("lng"))
    comps = connected_components(group_links(points, max_seconds, max_degrees))
    members = comps.join(points.select("activity_id", "athlete_id"),
                         comps["vertex"] == points["activity_id"])
    stats = members.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"),
                                             F.countDistinct("athlete_id").alias("group_athletes"))
    return members.join(stats, "component").select(
        "activity_id", F.col("component").alias("group_id"), "group_size", "group_athletes")


def start_location_clusters(silver: DataFrame, cell_degrees: float = 0.005) -> DataFrame:
    """Per athlete, places trained from: start cells merged with occupied neighbours.

    Starts are snapped to a grid of `cell_degrees` (about 500 m); an athlete's
    occupied cells that touch (8-neighbourhood) form one place. Clusters are
    numbered per athlete by activities, most used first.
    """
    pts = silver.where(F.col("athlete_id").isNotNull() & F.col("start_lat").isNotNull()
                       & F.col("start_lng").isNotNull()).select(
        "athlete_id", "start_lat", "start_lng",
        F.floor(F.col("start_lat") / cell_degrees).alias("cy"),
        F.floor(F.col("start_lng") / cell_degrees).alias("cx"))
    cells = pts.groupBy("athlete_id", "cy", "cx").agg(
        F.count(F.lit(1)).alias("n"), F.sum("start_lat").alias("slat"), F.sum("start_lng").alias("slng"))
    key = F.struct("athlete_id", "cy", "cx")
    offsets = [(a, b) for a in (-1, 0, 1) for b in (-1, 0, 1) if (a, b) != (0, 0)]
    nb = cells.select("athlete_id", "cy", "cx", F.explode(F.array(*[
        F.struct(F.lit(a).alias("dy"), F.lit(b).alias("dx")) for a, b in offsets])).alias("o"))
    nb = nb.select(key.alias("src"), F.struct("athlete_id", (F.col("cy") + F.col("o.dy")).alias("cy"),
                                              (F.col("cx") + F.col("o.dx")).alias("cx")).alias("dst"))
    edges = nb.join(cells.select(key.alias("dst")), "dst").select("src", "dst")
    comps = connected_components(edges)
    # Cells without an occupied neighbour are one-cell places of their own.
    labelled = cells.select(key.alias("vertex"), "athlete_id", "n", "slat", "slng").join(comps, "vertex", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "vertex"))
    places = labelled.groupBy("athlete_id", "component").agg(
        F.sum("n").alias("activities"), (F.sum("slat") / F.sum("n")).alias("center_lat"),
        (F.sum("slng") / F.sum("n")).alias("center_lng"), F.count(F.lit(1)).alias("cells"))
    w = Window.partitionBy("athlete_id").orderBy(F.col("activities").desc(), F.col("component"))
    return places.withColumn("cluster_id", F.row_number().over(w).cast("int")).select(
        "athlete_id", "cluster_id", "activities", "center_lat", "center_lng", "cells")
