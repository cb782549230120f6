"""The fleet build written as plain SQL (DuckDB dialect), as an independent check.

The constants here restate the fleet rules over the input tables registered as
views under their own names. Tests run them in DuckDB and compare with the Spark
jobs. ``FLEET_CTES`` and ``VIEW_CTES`` are WITH-clause bodies that report SQL
builds on.
"""

from __future__ import annotations


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def _key(x: str) -> str:
    return f"upper({_trim(x)})"


def _is(x: str, *values: str) -> str:
    vals = ", ".join(f"'{v}'" for v in values)
    return f"coalesce({x} IN ({vals}), false)"


def _uptime(x: str) -> str:
    d = f"regexp_extract({x}, '^(\\d+)(?:d|\\s*day)', 1)"
    return f"CASE WHEN {d} <> '' THEN TRY_CAST({d} AS DOUBLE) END"


def model_list_sql(x: str) -> str:
    s = _trim(x)
    s = f"regexp_replace({s}, '^\\[[''\"](.*?)[''\"]\\]$', '\\1')"
    s = _trim(f"split_part({s}, ',', 1)")
    s = f"regexp_replace({s}, '^[''\"]+|[''\"]+$', '', 'g')"
    return f"coalesce({s}, '')"


def strip_suffix_sql(x: str) -> str:
    return _trim(f"regexp_replace({_key(x)}, '[/-](K9|K9M|K8|B|E|I|T|L|S|D)$', '')")


def _date(x: str) -> str:
    d = f"regexp_extract({_trim(x)}, '^(\\d{{4}}-\\d{{2}}-\\d{{2}})(?: \\d{{1,2}}:\\d{{2}}(?::\\d{{2}}(?:\\.\\d+)?)?)?$', 1)"
    return f"TRY_CAST(NULLIF({d}, '') AS DATE)"


def catalog_date_sql(column: str) -> str:
    """A date from catalog rows ``e`` (exact model) and ``f`` (its fallback)."""
    return _date(f"CASE WHEN coalesce(e.has_date, false) THEN e.{column} ELSE f.{column} END")


def device_type_sql(x: str) -> str:
    t = _trim(x)
    return f"""CASE WHEN {t} IS NULL OR {t} = '' THEN 'Unknown' ELSE coalesce(CASE lower({t})
        WHEN 'switch' THEN 'Switch' WHEN 'application switch' THEN 'Switch'
        WHEN 'switches and hubs' THEN 'Switch' WHEN 'managed' THEN 'Switch'
        WHEN 'l3switch' THEN 'L3 Switch' WHEN 'router' THEN 'Router' WHEN 'routers' THEN 'Router'
        WHEN 'voice gateway' THEN 'Voice Gateway' WHEN 'unified ap' THEN 'Access Point'
        WHEN 'access point' THEN 'Access Point' WHEN 'wireless controller' THEN 'Wireless Controller'
        WHEN 'wlc' THEN 'Wireless Controller' WHEN 'firewall' THEN 'Firewall'
        WHEN 'unknown' THEN 'Unknown' END, {t}) END"""


def _fallback(kind: str) -> str:
    costs = {
        "Switch": (3500, 1200), "L3 Switch": (5000, 1500), "Router": (5000, 1800),
        "Voice Gateway": (2500, 900), "Access Point": (800, 400),
        "Wireless Controller": (15000, 3000), "Firewall": (8000, 2500), "Unknown": (4000, 1500),
    }
    i = 0 if kind == "device" else 1
    whens = " ".join(f"WHEN '{t}' THEN {float(v[i])}" for t, v in costs.items())
    return f"CASE device_type {whens} END"


_STD = """device_id, hostname, source, raw_device_type, model, serial_number, ip_address,
    software_version, status_raw, support_level, uptime_days"""

FLEET_CTES = f"""
conf_wired AS (
  SELECT 'NA-' || coalesce(host_name, 'nan') AS device_id, host_name AS hostname, 'NA' AS source,
    device_type AS raw_device_type, device_model AS model, serial_number, device_ip AS ip_address,
    software_version, device_status AS status_raw, CAST(NULL AS VARCHAR) AS support_level,
    {_uptime('uptime')} AS uptime_days, record_id, 3 AS prio
  FROM wired_inventory
  WHERE {_is(f"lower({_trim('device_status')})", 'active')}
    AND NOT {_is(f"lower({_trim('device_type')})", 'wireless controller')}
),
conf_wireless AS (
  SELECT 'CC-' || coalesce(hostname, 'nan') AS device_id, hostname, 'CatCtr' AS source,
    {_trim('family')} AS raw_device_type, {model_list_sql('platform_id')} AS model, serial_number,
    CAST(NULL AS VARCHAR) AS ip_address, software_version, reachability_status AS status_raw,
    device_support_level AS support_level, {_uptime('up_time')} AS uptime_days, record_id, 0 AS prio
  FROM wireless_inventory
  WHERE {_is(f"lower({_trim('family')})", 'unified ap', 'wireless controller')}
    AND {_is(f"lower({_trim('reachability_status')})", 'reachable', 'ping reachable')}
),
conf_aps AS (
  SELECT 'PA-' || coalesce(name, 'nan') AS device_id, name AS hostname, 'PrimeAP' AS source,
    'Unified AP' AS raw_device_type, model, serial_number, ip_address, software_version,
    status AS status_raw, CAST(NULL AS VARCHAR) AS support_level, CAST(NULL AS DOUBLE) AS uptime_days,
    record_id, 1 AS prio
  FROM ap_inventory
),
conf_controllers AS (
  SELECT 'WL-' || coalesce(device_name, 'nan') AS device_id, device_name AS hostname,
    'PrimeWLC' AS source, 'Wireless Controller' AS raw_device_type, manufacturer_part_number AS model,
    manufacturer_serial_number AS serial_number, ip_address, software_version,
    reachability AS status_raw, CAST(NULL AS VARCHAR) AS support_level,
    CAST(NULL AS DOUBLE) AS uptime_days, record_id, 2 AS prio
  FROM controller_inventory
  WHERE {_is(f"upper({_trim('reachability')})", 'REACHABLE')}
),
unioned AS (
  SELECT * FROM conf_wired UNION ALL SELECT * FROM conf_wireless
  UNION ALL SELECT * FROM conf_aps UNION ALL SELECT * FROM conf_controllers
),
dedup AS (
  SELECT {_STD} FROM (
    SELECT *, row_number() OVER (PARTITION BY hostname ORDER BY prio, record_id) AS rn FROM unioned
  ) WHERE rn = 1
),
coded AS (
  SELECT {_STD},
    CASE WHEN length({_key('hostname')}) >= 2 THEN substr({_key('hostname')}, 1, 2) END AS affiliate_code,
    CASE WHEN length({_key('hostname')}) >= 5 THEN substr({_key('hostname')}, 3, 3) END AS site_code
  FROM dedup
),
open_sites AS (
  SELECT * FROM coded c
  WHERE NOT EXISTS (
    SELECT 1 FROM closed_sites s WHERE s.site_cd IS NOT NULL AND {_key('s.site_cd')} = c.site_code
  )
),
addr AS (
  SELECT site_key, site_name, street_address_1 AS street_address, city, state, zip FROM (
    SELECT *, {_key('site_code')} AS site_key,
      row_number() OVER (PARTITION BY {_key('site_code')} ORDER BY sheet_row) AS rn
    FROM site_addresses
  ) WHERE rn = 1 AND site_key IS NOT NULL AND site_key <> ''
),
loc AS (
  SELECT site_key, latitude, longitude, county, call_group, owner FROM (
    SELECT *, {_key('site_code')} AS site_key,
      row_number() OVER (PARTITION BY {_key('site_code')} ORDER BY sheet_row) AS rn
    FROM site_locations
  ) WHERE rn = 1 AND site_key IS NOT NULL AND site_key <> ''
),
located AS (
  SELECT o.*, a.site_name, a.street_address, a.city, a.state, a.zip,
    l.latitude, l.longitude, l.county, l.call_group, l.owner
  FROM open_sites o
  LEFT JOIN addr a ON a.site_key = {_key('o.site_code')}
  LEFT JOIN loc l ON l.site_key = {_key('o.site_code')}
),
cat AS (
  SELECT {_key('model')} AS exact_key, {strip_suffix_sql('model')} AS strip_key, sheet_row,
    (eos IS NOT NULL OR eol IS NOT NULL) AS has_date, eos, eol, category, repl_device,
    device_cost, labor_cost, material_cost, tax_oh
  FROM model_catalog
),
cat_fallback AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY strip_key ORDER BY sheet_row) AS rn
    FROM cat WHERE strip_key IS NOT NULL
  ) WHERE rn = 1
),
cat_joined AS (
  SELECT d.*, coalesce(e.has_date, false) AS use_exact,
    e.has_date AS e_has, e.eos AS e_eos, e.eol AS e_eol, e.category AS e_cat, e.repl_device AS e_repl,
    e.device_cost AS e_dc, e.labor_cost AS e_lc, e.material_cost AS e_mc, e.tax_oh AS e_tx,
    f.has_date AS f_has, f.eos AS f_eos, f.eol AS f_eol, f.category AS f_cat, f.repl_device AS f_repl,
    f.device_cost AS f_dc, f.labor_cost AS f_lc, f.material_cost AS f_mc, f.tax_oh AS f_tx
  FROM located d
  LEFT JOIN cat e ON e.exact_key = {_key('d.model')}
  LEFT JOIN cat_fallback f ON f.strip_key = {strip_suffix_sql('d.model')}
),
catalogued AS (
  SELECT * EXCLUDE (use_exact, e_has, e_eos, e_eol, e_cat, e_repl, e_dc, e_lc, e_mc, e_tx,
                    f_has, f_eos, f_eol, f_cat, f_repl, f_dc, f_lc, f_mc, f_tx),
    CASE WHEN use_exact THEN e_has ELSE coalesce(f_has, false) END AS catalog_matched,
    {_date('CASE WHEN use_exact THEN e_eos ELSE f_eos END')} AS eos_date,
    {_date('CASE WHEN use_exact THEN e_eol ELSE f_eol END')} AS eol_date,
    CASE WHEN use_exact THEN e_cat ELSE f_cat END AS model_category,
    CASE WHEN use_exact THEN e_repl ELSE f_repl END AS replacement_model,
    CASE WHEN use_exact THEN e_dc ELSE f_dc END AS device_cost,
    CASE WHEN use_exact THEN e_lc ELSE f_lc END AS labor_cost,
    CASE WHEN use_exact THEN e_mc ELSE f_mc END AS material_cost,
    CASE WHEN use_exact THEN e_tx ELSE f_tx END AS tax_oh
  FROM cat_joined
),
typed AS (
  SELECT * EXCLUDE (catalog_matched), {device_type_sql('raw_device_type')} AS device_type FROM catalogued
),
costed AS (
  SELECT * REPLACE (
      coalesce(device_cost, {_fallback('device')}) AS device_cost,
      coalesce(labor_cost, {_fallback('labor')}) AS labor_cost,
      coalesce(material_cost, 0.0) AS material_cost,
      coalesce(tax_oh, 0.0) AS tax_oh)
  FROM typed
),
totalled AS (
  SELECT *, coalesce(device_cost, 0.0) + coalesce(labor_cost, 0.0) + material_cost + tax_oh AS total_cost
  FROM costed
),
flagged AS (
  SELECT *,
    coalesce(days_to_eos < 0, false) AS is_past_eos,
    coalesce(days_to_eol < 0, false) AS is_past_eol,
    coalesce(days_to_eol BETWEEN 0 AND 365, false) AS is_approaching_eol,
    coalesce(days_to_eos BETWEEN 0 AND 180, false) AS is_approaching_eos
  FROM (
    SELECT *, CAST(date_diff('day', DATE '2026-02-28', eos_date) AS INTEGER) AS days_to_eos,
      CAST(date_diff('day', DATE '2026-02-28', eol_date) AS INTEGER) AS days_to_eol
    FROM totalled
  )
),
staged AS (
  SELECT *,
    CASE WHEN eos_date IS NULL AND eol_date IS NULL THEN 'Unknown - No Lifecycle Data'
         WHEN is_past_eol THEN 'Critical - Past EoL'
         WHEN is_past_eos THEN 'High Risk - Past EoS'
         WHEN is_approaching_eol THEN 'Approaching EoL (<1yr)'
         WHEN is_approaching_eos THEN 'Approaching EoS (<6mo)'
         ELSE 'Active - Supported' END AS lifecycle_stage,
    CAST(CAST(is_past_eol AS INTEGER) * 50 + CAST(is_past_eos AS INTEGER) * 20
      + CAST(is_approaching_eol AS INTEGER) * 15 + CAST(is_approaching_eos AS INTEGER) * 8 AS DOUBLE)
      + least(greatest(coalesce(uptime_days, 0.0) / 3650.0, 0.0), 1.0) * 7.0 AS raw_risk
  FROM flagged
),
scored AS (
  SELECT *, CASE WHEN m.raw_max > 0 THEN round_even(raw_risk / m.raw_max * 100.0 * 10.0, 0) / 10.0
                 ELSE 0.0 END AS risk_score
  FROM staged, (SELECT max(raw_risk) AS raw_max FROM staged) m
),
fleet AS (
  SELECT device_id, hostname, source, raw_device_type, model, serial_number, ip_address,
    software_version, status_raw, support_level, uptime_days, affiliate_code, site_code, site_name,
    street_address, city, state, zip, latitude, longitude, county, call_group, owner, eos_date,
    eol_date, model_category, replacement_model, device_cost, labor_cost, material_cost, tax_oh,
    device_type, total_cost, days_to_eos, days_to_eol, is_past_eos, is_past_eol, is_approaching_eol,
    is_approaching_eos, lifecycle_stage, risk_score,
    CASE WHEN risk_score <= 25 THEN 'Low' WHEN risk_score <= 50 THEN 'Medium'
         WHEN risk_score <= 75 THEN 'High' ELSE 'Critical' END AS risk_tier,
    round_even(total_cost * (risk_score / 100.0) * 100.0, 0) / 100.0 AS risk_cost_exposure
  FROM scored
)"""

# The default view: fleet rows whose device_id is not registered as an exception.
VIEW_CTES = (
    FLEET_CTES
    + """,
view AS (
  SELECT f.*, false AS is_exception FROM fleet f
  WHERE NOT EXISTS (SELECT 1 FROM exception_register r WHERE r.device_id = f.device_id)
)"""
)


def mean_one_decimal_sql(c: str) -> str:
    """Exact mean of one-decimal values rounded half to even, in integer tenths."""
    s = f"sum(CAST(round_even({c} * 10.0, 0) AS BIGINT))"
    n = f"count({c})"
    q = f"({s} // {n})"
    up = f"CASE WHEN 2 * ({s} % {n}) > {n} THEN 1 WHEN 2 * ({s} % {n}) = {n} AND {q} % 2 = 1 THEN 1 ELSE 0 END"
    return f"(CASE WHEN {n} > 0 THEN ({q} + {up}) / 10.0::DOUBLE END)"


MEAN_SCORE_1DP = mean_one_decimal_sql("risk_score")


def with_fleet(select: str) -> str:
    """A query over the fleet CTEs."""
    return f"WITH {FLEET_CTES}\n{select}"


def with_view(select: str) -> str:
    """A query over the default view (fleet without registered exceptions)."""
    return f"WITH {VIEW_CTES}\n{select}"


BUILD_FLEET_SQL = with_fleet("SELECT * FROM fleet")
