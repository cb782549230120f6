"""Radius clustering of devices into replacement projects.

Two located devices are neighbours when their great-circle distance is at most
the radius; clusters are the connected components of that relation (so chains
can span far more than the radius). This equals density clustering with a
minimum of two samples, where every point with a neighbour is a core point.

At scale the work is kept proportional to the number of distinct coordinates and
never quadratic in a dense group:

1. devices collapse to distinct coordinates (devices share their site's
   coordinates, and one campus may hold a third of all devices);
2. coordinates fall into cubes of side chord(eps)/sqrt(3) on the unit sphere. Any
   two points in one cube are within the radius, so a cube is connected without
   testing a single pair inside it;
3. cubes at most two steps apart are compared by the boxes around their points. Boxes
   that lie wholly within the radius are neighbours and boxes wholly beyond it are not.
   Of the rest, cubes with few points have them tested by the haversine distance, and
   dense cubes are split in halves along each axis and compared again, until one close
   pair is found. So two dense cubes cost about as much as the border between them;
4. components over cubes come from min-label propagation in which all nodes of a label
   follow the lowest label that one of them meets, a reliable checkpoint each round,
   until no label changes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetrisk import config
from fleetrisk.functions.numeric import count_where, mean_one_decimal, sum_or_zero, tenths_count, tenths_sum
from fleetrisk.operators.ordering import global_row_number
from fleetrisk.operators.reports import ranked
from fleetrisk.session import BROADCAST_MAX_ROWS, broadcast_if_small, cut_lineage

# Pairs of points that two cubes may have to be tested directly.
FEW_PAIRS = 10_000
# Halvings after which points are tested directly, whatever their number.
DEEPEST = 25
AXES = ("x", "y", "z")
NOISE = -1
UNLOCATED = -2


def eps_radians(radius_miles: float) -> float:
    return radius_miles * config.KM_PER_MILE / config.EARTH_RADIUS_KM


def haversine_radians(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Central angle between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2.0) * F.asin(F.sqrt(a))


def _located(view: DataFrame) -> Column:
    return F.col("latitude").isNotNull() & F.col("longitude").isNotNull()


def _points(view: DataFrame) -> DataFrame:
    """Distinct coordinates with their device count and smallest hostname (nulls last)."""
    return (
        view.filter(_located(view))
        .groupBy("latitude", "longitude")
        .agg(
            F.count(F.lit(1)).alias("devices"),
            F.min(
                F.struct(
                    F.col("hostname").isNull().alias("nh"), F.coalesce(F.col("hostname"), F.lit("")).alias("h")
                )
            ).alias("_host"),
        )
    )


def _side(eps: float) -> float:
    """Side of a cube in which any two points are within the radius."""
    return 2.0 * math.sin(eps / 2.0) / math.sqrt(3.0)


def _cells(points: DataFrame, eps: float) -> DataFrame:
    lat, lon = F.radians("latitude"), F.radians("longitude")
    placed = points.withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})
    return placed.withColumns({f"c{c}": F.floor(F.col(c) / _side(eps)) for c in AXES})


def _parts(pts: DataFrame, side: float, level: int) -> DataFrame:
    """Cubes after ``level`` halvings: their points' number and bounding box, and the cube they were cut from."""
    cell = F.array(*[F.floor(F.col(c) / (side / 2**level)) for c in AXES])
    bounds = [f(c).alias(f"{name}_{c}") for c in AXES for name, f in (("low", F.min), ("high", F.max))]
    parts = pts.groupBy("node", cell.alias("cell")).agg(F.count(F.lit(1)).alias("n"), *bounds)
    return parts.withColumn("parent", F.transform("cell", lambda c: F.floor(c / 2)))


def _distances(a: Column, b: Column) -> tuple[Column, Column]:
    """Squares of the smallest and largest distance that points of two boxes can have."""
    nearest, furthest = F.lit(0.0), F.lit(0.0)
    for c in AXES:
        one, other = a[f"low_{c}"] - b[f"high_{c}"], b[f"low_{c}"] - a[f"high_{c}"]
        nearest += F.pow(F.greatest(one, other, F.lit(0.0)), F.lit(2))
        furthest += F.pow(F.least(one, other), F.lit(2))
    return nearest, furthest


def close_cubes(pts: DataFrame, eps: float) -> DataFrame:
    """(a, b) for cubes that hold a pair of points within the radius; points have node, cx, cy, cz, x, y, z."""
    side, reach = _side(eps), (2.0 * math.sin(eps / 2.0)) ** 2
    steps = [(x, y, z) for x in range(-2, 3) for y in range(-2, 3) for z in range(-2, 3) if (x, y, z) > (0, 0, 0)]
    offsets = F.array(*[F.array(*[F.lit(d).cast("long") for d in step]) for step in steps])
    whole = _parts(pts, side, 0)
    packed = F.struct(*whole.columns)
    # A pair of cubes is looked at from one side only, and a cube is connected in itself.
    shifted = whole.select(packed.alias("a"), "cell", F.explode(offsets).alias("step")).select(
        "a", F.zip_with("cell", "step", lambda c, d: c + d).alias("cell")
    )
    pairs = shifted.join(whole.select(packed.alias("b"), "cell"), "cell").select("a", "b")
    edges, level = None, 0
    while True:
        nearest, furthest = _distances(F.col("a"), F.col("b"))
        pairs = pairs.withColumns({"nearest": nearest, "furthest": furthest})
        pairs = cut_lineage(pairs.filter(F.col("nearest") <= reach * (1 + 1e-9)))
        sure = F.col("furthest") <= reach * (1 - 1e-9)
        few = (F.col("a.n") * F.col("b.n") <= FEW_PAIRS) | F.lit(level >= DEEPEST)
        cell = F.array(*[F.floor(F.col(c) / (side / 2**level)) for c in AXES])

        def points(name: str, cell: Column = cell) -> DataFrame:
            return pts.select(F.struct("node", cell.alias("cell")).alias(name), *[F.col(c).alias(f"{c}_{name}") for c in ("latitude", "longitude")])

        tested = (
            pairs.filter(~sure & few)
            .select(*[F.struct(f"{x}.node", f"{x}.cell").alias(x) for x in "ab"])
            .join(points("a"), "a")
            .join(points("b"), "b")
            .filter(haversine_radians(F.col("latitude_a"), F.col("longitude_a"), F.col("latitude_b"), F.col("longitude_b")) <= F.lit(eps))
        )
        ends = [F.col(f"{x}.node").alias(x) for x in "ab"]
        found = pairs.filter(sure).select(*ends).union(tested.select(*ends)).distinct()
        edges = found if edges is None else edges.union(found)
        dense = pairs.filter(~sure & ~few)
        if dense.isEmpty():
            return edges.distinct()
        level += 1
        # One close pair settles two cubes; the others are compared by their halves.
        settled = edges.select(F.col("a").alias("node_a"), F.col("b").alias("node_b"))
        dense = dense.join(settled, (F.col("a.node") == F.col("node_a")) & (F.col("b.node") == F.col("node_b")), "left_anti")
        halves = _parts(pts, side, level)
        packed = F.struct(*halves.columns)
        for x in "ab":
            inner = halves.select(packed.alias(f"half_{x}"), F.struct("node", F.col("parent").alias("cell")).alias(f"of_{x}"))
            dense = dense.join(inner, F.struct(f"{x}.node", f"{x}.cell") == F.col(f"of_{x}"))
        pairs = dense.select(F.col("half_a").alias("a"), F.col("half_b").alias("b"))


def _cell_graph(cells: DataFrame, eps: float) -> tuple[DataFrame, DataFrame]:
    """Cube nodes (ordered by their smallest point key) and cube-to-cube edges."""
    key = F.struct(
        F.col("_host.nh").alias("nh"), F.col("_host.h").alias("h"), F.col("latitude").alias("la"),
        F.col("longitude").alias("lo"),
    )
    nodes = cells.groupBy("cx", "cy", "cz").agg(F.min(key).alias("_key"), F.sum("devices").alias("devices"))
    nodes = global_row_number(nodes, [F.col("_key")], "node").select("cx", "cy", "cz", "node", "devices", "_key")
    nodes = cut_lineage(nodes)
    pts = cells.join(nodes.select("cx", "cy", "cz", "node"), on=["cx", "cy", "cz"])
    return nodes, close_cubes(pts, eps)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, label) with label = smallest node id of the node's component.

    Each round takes the smallest label among a node's neighbours, and then the smallest
    one found by any node of the same label, so whole groups join at once. Then it jumps
    to the label of that label (pointer jumping), until no label changes. Labels only
    fall, so the rounds end by themselves. Label tables hold one row per node; when the node count passes the broadcast size
    check they are broadcast, leaving one shuffle (the neighbour minimum) per round,
    and otherwise every join is a shuffle join.
    """
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = cut_lineage(both)
    small = nodes.limit(BROADCAST_MAX_ROWS + 1).count() <= BROADCAST_MAX_ROWS

    def side(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if small else df

    labels = nodes.select("node", F.col("node").alias("label"))
    while True:
        nbr = both.join(side(labels.withColumnRenamed("node", "b")), on="b").groupBy("a").agg(
            F.min("label").alias("_nbr")
        )
        met = labels.join(side(nbr.withColumnRenamed("a", "node")), on="node", how="left")
        best = met.groupBy("label").agg(F.min("_nbr").alias("_best"))
        hop = labels.join(side(best), on="label", how="left").select("node", F.least("label", "_best").alias("label"))
        # Pointer jumping: take the label of the node the label points at.
        target = hop.select(F.col("node").alias("_t"), F.col("label").alias("_tl"))
        jumped = hop.join(side(target), F.col("label") == F.col("_t"), "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("_tl"), F.col("label"))).alias("label")
        )
        # The changed flag is computed in the same job that saves the round's labels,
        # so the convergence test only reads the small saved table. Saving every round
        # keeps each round's plan short.
        old = labels.withColumnRenamed("label", "_old")
        staged = jumped.join(side(old), on="node").withColumn("_changed", F.col("label") != F.col("_old"))
        staged = cut_lineage(staged.drop("_old"))
        labels = staged.select("node", "label")
        if staged.filter(F.col("_changed")).limit(1).count() == 0:
            return labels


def point_clusters(view: DataFrame, radius_miles: float) -> DataFrame:
    """Per distinct coordinate: its cluster id (>= 0) or -1 when it is a lone device."""
    eps = eps_radians(radius_miles)
    cells = cut_lineage(_cells(_points(view), eps))
    nodes, edges = _cell_graph(cells, eps)
    comp = connected_components(nodes.select("node"), edges)
    sized = nodes.join(comp, on="node").groupBy("label").agg(F.sum("devices").alias("devices"))
    multi = sized.filter(F.col("devices") >= 2).select("label")
    numbered = global_row_number(multi, [F.col("label")], "_n").select(
        "label", (F.col("_n") - 1).cast("int").alias("cluster_id")
    )
    node_cluster = comp.join(numbered, on="label", how="left").select(
        "node", F.coalesce(F.col("cluster_id"), F.lit(NOISE)).alias("cluster_id")
    )
    return (
        cells.join(nodes.select("cx", "cy", "cz", "node"), on=["cx", "cy", "cz"])
        .join(node_cluster, on="node")
        .select("latitude", "longitude", "cluster_id")
    )


def cluster_by_radius(view: DataFrame, radius_miles: float = 5) -> DataFrame:
    """(device_id, hostname, cluster_id) for every view row."""
    return clustered_view(view, radius_miles).select("device_id", "hostname", "cluster_id")


def clustered_view(view: DataFrame, radius_miles: float = 5) -> DataFrame:
    """The view rows with their cluster_id.

    Clusters are numbered from 0 by their smallest hostname (nulls last); a lone
    located device is -1, an unlocated one -2, and every row is -2 when fewer than
    two rows are located. Only located rows are joined, so the others form no hot key.
    """
    unlocated = F.lit(UNLOCATED).alias("cluster_id")
    if view.filter(_located(view)).limit(2).count() < 2:
        return view.select("*", unlocated)
    points = cut_lineage(point_clusters(view, radius_miles))
    labelled = view.filter(_located(view)).join(broadcast_if_small(points), on=["latitude", "longitude"])
    rest = view.filter(~_located(view)).select("*", unlocated)
    return labelled.select(*view.columns, F.col("cluster_id").cast("int").alias("cluster_id")).unionByName(rest)


def cluster_summary(clustered: DataFrame) -> DataFrame:
    """One line per cluster (id >= 0): size, risk, states, sample sites, centre, cost, savings."""
    rows = clustered.filter(F.col("cluster_id") >= 0)
    per = rows.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("device_count"),
        tenths_sum(F.col("risk_score")).alias("_s"),
        tenths_count(F.col("risk_score")).alias("_n"),
        count_where(F.col("risk_tier") == "Critical").alias("critical_count"),
        count_where(F.col("risk_tier") == "High").alias("high_count"),
        F.avg("latitude").alias("center_lat"),
        F.avg("longitude").alias("center_lon"),
        sum_or_zero(F.col("total_cost")).alias("total_cost"),
    )
    # Distinct values first, so each collected list is bounded by the distinct
    # states (or three site names), never by the cluster's device count.
    states = (
        rows.filter(F.col("state").isNotNull()).select("cluster_id", "state").distinct()
        .groupBy("cluster_id").agg(F.array_join(F.array_sort(F.collect_list("state")), ", ").alias("states"))
    )
    sites = rows.filter(F.col("site_name").isNotNull()).select("cluster_id", "site_name").distinct()
    first3 = (
        sites.withColumn(
            "_r", F.row_number().over(Window.partitionBy("cluster_id").orderBy("site_name"))
        )
        .filter(F.col("_r") <= 3)
        .groupBy("cluster_id")
        .agg(F.array_join(F.array_sort(F.collect_list("site_name")), "; ").alias("sample_sites"))
    )
    out = per.join(states, "cluster_id", "left").join(first3, "cluster_id", "left")
    return out.select(
        F.col("cluster_id").cast("int").alias("cluster_id"),
        "device_count",
        mean_one_decimal(F.col("_s"), F.col("_n")).alias("avg_risk_score"),
        "critical_count",
        "high_count",
        F.coalesce(F.col("states"), F.lit("")).alias("states"),
        F.coalesce(F.col("sample_sites"), F.lit("")).alias("sample_sites"),
        "center_lat",
        "center_lon",
        "total_cost",
        ((F.col("device_count") - 1) * F.lit(config.SAVINGS_PER_CLUSTERED_DEVICE)).alias("estimated_savings"),
    ).orderBy(F.desc("avg_risk_score"), "cluster_id")


def cluster_kpis_at(summary: DataFrame, radius_miles: int) -> DataFrame:
    return summary.agg(
        F.count(F.lit(1)).alias("clusters"),
        F.coalesce(F.sum("device_count"), F.lit(0)).cast("long").alias("clustered_devices"),
        sum_or_zero(F.col("estimated_savings")).alias("total_savings"),
    ).select(F.lit(radius_miles).cast("int").alias("radius_miles"), "*")


def top_clusters(summary: DataFrame, k: int = 10) -> DataFrame:
    out = ranked(summary, [F.desc("avg_risk_score"), F.asc("cluster_id")], k)
    return out.select(
        F.col("rank").cast("int").alias("rank"), "cluster_id", "device_count", "states", "avg_risk_score",
        "total_cost", "estimated_savings",
    )
