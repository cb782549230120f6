"""Radius clustering jobs over the default view, with SQL statements of each.

The SQL finds neighbours by comparing every pair of distinct coordinates and
components by a recursive reachability closure: the brute-force definition the
distributed Spark plan must agree with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetrisk.config import OFFERED_RADII_MILES
from fleetrisk.operators import geo
from fleetrisk.plans.fleet_sql import MEAN_SCORE_1DP, VIEW_CTES
from fleetrisk.plans.views import planning_view
from fleetrisk.session import cut_lineage, job_dir
from fleetrisk.sources.csv_export import write_csv

REPORT_RADIUS_MILES = 5


def cluster_by_radius(spark: SparkSession, table_dir: str) -> DataFrame:
    return geo.cluster_by_radius(planning_view(spark, table_dir), REPORT_RADIUS_MILES)


def cluster_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    return geo.cluster_summary(geo.clustered_view(planning_view(spark, table_dir), REPORT_RADIUS_MILES))


def cluster_kpis(spark: SparkSession, table_dir: str) -> DataFrame:
    view = planning_view(spark, table_dir)
    parts = [
        geo.cluster_kpis_at(geo.cluster_summary(geo.clustered_view(view, r)), r) for r in OFFERED_RADII_MILES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def top_clusters(spark: SparkSession, table_dir: str) -> DataFrame:
    return geo.top_clusters(cluster_summary(spark, table_dir))


def radius_cluster_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Twenty riskiest five-mile clusters; the full summary is written as CSV with header."""
    summary = cut_lineage(cluster_summary(spark, table_dir))
    out = job_dir(spark, "cluster_summary_csv")
    write_csv(summary, out)
    return summary.orderBy(F.desc("avg_risk_score"), "cluster_id").limit(20)


def clusters_sql(radius_miles: float) -> str:
    eps = geo.eps_radians(radius_miles)
    return f""",
pts AS (
  SELECT latitude AS la, longitude AS lo, count(*) AS devices,
    min(struct_pack(nh := hostname IS NULL, h := coalesce(hostname, ''))) AS host
  FROM view WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1, 2),
pk AS (SELECT *, struct_pack(nh := host.nh, h := host.h, la := la, lo := lo) AS k FROM pts),
e AS (
  SELECT a.k AS ka, b.k AS kb FROM pk a JOIN pk b ON a.k <> b.k
  AND 2.0 * asin(sqrt(pow(sin((radians(b.la) - radians(a.la)) / 2), 2)
      + cos(radians(a.la)) * cos(radians(b.la)) * pow(sin((radians(b.lo) - radians(a.lo)) / 2), 2)))
      <= {eps!r}),
reach(src, dst) AS (SELECT k, k FROM pk UNION SELECT r.src, e.kb FROM reach r JOIN e ON e.ka = r.dst),
comp AS (SELECT src AS k, min(dst) AS label FROM reach GROUP BY src),
sized AS (SELECT c.label, sum(p.devices) AS dev FROM comp c JOIN pk p ON p.k = c.k GROUP BY c.label),
num AS (SELECT label, row_number() OVER (ORDER BY label) - 1 AS cid FROM sized WHERE dev >= 2),
pc AS (SELECT p.la, p.lo, coalesce(n.cid, -1) AS cid FROM pk p JOIN comp c ON c.k = p.k
       LEFT JOIN num n ON n.label = c.label),
clustered AS (
  SELECT v.*, CAST(CASE WHEN (SELECT count(*) FROM pts) = 0 OR (SELECT sum(devices) FROM pts) < 2 THEN -2
       WHEN v.latitude IS NULL OR v.longitude IS NULL THEN -2 ELSE pc.cid END AS INTEGER) AS cluster_id
  FROM view v LEFT JOIN pc ON pc.la = v.latitude AND pc.lo = v.longitude),
summary AS (
  SELECT CAST(cluster_id AS INTEGER) AS cluster_id, count(*) AS device_count,
    {MEAN_SCORE_1DP} AS avg_risk_score,
    count(*) FILTER (WHERE risk_tier = 'Critical') AS critical_count,
    count(*) FILTER (WHERE risk_tier = 'High') AS high_count,
    coalesce(array_to_string(list_sort(list_distinct(list(state))), ', '), '') AS states,
    coalesce(array_to_string(list_slice(list_sort(list_distinct(list(site_name))), 1, 3), '; '), '')
      AS sample_sites,
    avg(latitude) AS center_lat, avg(longitude) AS center_lon, coalesce(sum(total_cost), 0.0) AS total_cost,
    (count(*) - 1) * 1500.0::DOUBLE AS estimated_savings
  FROM clustered WHERE cluster_id >= 0 GROUP BY cluster_id)"""


def _with_clusters(radius_miles: float, select: str) -> str:
    return f"WITH RECURSIVE {VIEW_CTES}{clusters_sql(radius_miles)}\n{select}"


CLUSTER_BY_RADIUS_SQL = _with_clusters(5, "SELECT device_id, hostname, cluster_id FROM clustered")
CLUSTER_SUMMARY_SQL = _with_clusters(5, "SELECT * FROM summary ORDER BY avg_risk_score DESC, cluster_id")
TOP_CLUSTERS_SQL = _with_clusters(
    5,
    """SELECT CAST(row_number() OVER (ORDER BY avg_risk_score DESC, cluster_id) AS INTEGER) AS rank, cluster_id,
         device_count, states, avg_risk_score, total_cost, estimated_savings
       FROM summary ORDER BY avg_risk_score DESC, cluster_id LIMIT 10""",
)
RADIUS_CLUSTER_REPORT_SQL = _with_clusters(
    5, "SELECT * FROM summary ORDER BY avg_risk_score DESC, cluster_id LIMIT 20"
)
CLUSTER_KPIS_SQL = "\nUNION ALL\n".join(
    f"""({_with_clusters(r, f'''SELECT CAST({r} AS INTEGER) AS radius_miles, count(*) AS clusters,
         CAST(coalesce(sum(device_count), 0) AS BIGINT) AS clustered_devices,
         coalesce(sum(estimated_savings), 0.0) AS total_savings FROM summary''')})"""
    for r in OFFERED_RADII_MILES
)
