"""Rule tables and constants of the replacement-planning model.

Everything here is a plain value; operators turn these into literal Spark
expressions (maps, CASE chains) so the rules run inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Evaluation date for every lifecycle question.
AS_OF = dt.date(2026, 2, 28)

# Canonical device type for each raw alias; aliases are matched after trimming
# surrounding white space and lower-casing.
DEVICE_TYPE_ALIASES: dict[str, str] = {
    "switch": "Switch",
    "application switch": "Switch",
    "switches and hubs": "Switch",
    "managed": "Switch",
    "l3switch": "L3 Switch",
    "router": "Router",
    "routers": "Router",
    "voice gateway": "Voice Gateway",
    "unified ap": "Access Point",
    "access point": "Access Point",
    "wireless controller": "Wireless Controller",
    "wlc": "Wireless Controller",
    "firewall": "Firewall",
    "unknown": "Unknown",
}

# Fallback replacement costs in dollars per canonical type: (device cost, labor cost).
FALLBACK_COSTS: dict[str, tuple[float, float]] = {
    "Switch": (3500.0, 1200.0),
    "L3 Switch": (5000.0, 1500.0),
    "Router": (5000.0, 1800.0),
    "Voice Gateway": (2500.0, 900.0),
    "Access Point": (800.0, 400.0),
    "Wireless Controller": (15000.0, 3000.0),
    "Firewall": (8000.0, 2500.0),
    "Unknown": (4000.0, 1500.0),
}

# Source names, id prefixes and dedup priority (lower wins; any other source is 9).
SOURCE_WIRED = "NA"
SOURCE_WIRELESS = "CatCtr"
SOURCE_ACCESS_POINTS = "PrimeAP"
SOURCE_CONTROLLERS = "PrimeWLC"
SOURCE_PRIORITY: dict[str, int] = {"CatCtr": 0, "PrimeAP": 1, "PrimeWLC": 2, "NA": 3}
OTHER_SOURCE_PRIORITY = 9

# Variant suffixes removed (one, after '-' or '/') to form the catalog fallback key.
MODEL_VARIANT_SUFFIXES = ("K9", "K9M", "K8", "B", "E", "I", "T", "L", "S", "D")

# Lifecycle stage labels, in display order.
STAGE_CRITICAL = "Critical - Past EoL"
STAGE_HIGH = "High Risk - Past EoS"
STAGE_APPROACHING_EOL = "Approaching EoL (<1yr)"
STAGE_APPROACHING_EOS = "Approaching EoS (<6mo)"
STAGE_ACTIVE = "Active - Supported"
STAGE_UNKNOWN = "Unknown - No Lifecycle Data"
STAGE_ORDER = (
    STAGE_CRITICAL,
    STAGE_HIGH,
    STAGE_APPROACHING_EOL,
    STAGE_APPROACHING_EOS,
    STAGE_ACTIVE,
    STAGE_UNKNOWN,
)

# Risk tiers, most severe first.
TIER_ORDER = ("Critical", "High", "Medium", "Low")

NOT_AVAILABLE = "Not Available"

# Radius clustering: sphere radius and mile conversion, offered radii, savings per merged device.
EARTH_RADIUS_KM = 6371.0
KM_PER_MILE = 1.60934
OFFERED_RADII_MILES = (1, 5, 10, 25)
SAVINGS_PER_CLUSTERED_DEVICE = 1500.0

# Budget allocation defaults (dollars).
DEFAULT_BUDGET = 10_000_000.0


@dataclass(frozen=True)
class RiskRules:
    """Weights and windows of the rule-based lifecycle risk score."""

    as_of: dt.date = AS_OF
    past_eol_points: int = 50
    past_eos_points: int = 20
    approaching_eol_points: int = 15
    approaching_eos_points: int = 8
    uptime_points: float = 7.0
    uptime_full_days: float = 3650.0
    approaching_eol_days: int = 365
    approaching_eos_days: int = 180
    # Upper bound (inclusive) of each tier on the rounded 0..100 score.
    tier_bounds: tuple[tuple[float, str], ...] = field(
        default=((25.0, "Low"), (50.0, "Medium"), (75.0, "High"))
    )
    top_tier: str = "Critical"


DEFAULT_RULES = RiskRules()
