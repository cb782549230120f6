"""Column expressions over raw export text.

All of them are built-in Spark expressions, so they run inside whole-stage codegen
on the executors; none of them calls back into Python.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetrisk.config import DEVICE_TYPE_ALIASES, MODEL_VARIANT_SUFFIXES

# Surrounding white space of any kind (spaces, tabs, line breaks), unlike Spark's
# trim(), which removes spaces only.
_SPACES = " \t\n\v\f\r"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Text without surrounding white space; null stays null."""
    return F.btrim(col_(c).cast("string"), F.lit(_SPACES))


def norm_key(c: Column | str) -> Column:
    """Join key form of a code: trimmed and upper-cased."""
    return F.upper(trim_ws(c))


def affiliate_code(hostname: Column | str) -> Column:
    """Characters 1-2 of the trimmed, upper-cased hostname when it has at least 2."""
    h = norm_key(hostname)
    return F.when(F.length(h) >= 2, F.substring(h, 1, 2))


def site_code(hostname: Column | str) -> Column:
    """Characters 3-5 of the trimmed, upper-cased hostname when it has at least 5."""
    h = norm_key(hostname)
    return F.when(F.length(h) >= 5, F.substring(h, 3, 3))


def uptime_days(text: Column | str) -> Column:
    """Whole days from uptime text such as '40d:23h:12m:0s' or '12 days, 3:00:00'.

    The leading integer must start the (untrimmed) text and be followed by 'd', or by
    optional white space and 'day'; matching is case-sensitive. Anything else is null.
    """
    digits = F.regexp_extract(col_(text), r"^(\d+)(?:d|\s*day)", 1)
    return F.when(digits != "", digits.try_cast("double"))


def clean_model_list(text: Column | str) -> Column:
    """First model name of a platform field that may hold a list written as text.

    "['M1', 'M2']" and 'M1, M2' both give 'M1'; null gives ''.
    """
    s = trim_ws(text)
    s = F.regexp_replace(s, r"^\[['\"](.*?)['\"]\]$", "$1")
    s = trim_ws(F.substring_index(s, ",", 1))
    s = F.regexp_replace(s, r"^['\"]+|['\"]+$", "")
    return F.coalesce(s, F.lit(""))


_SUFFIX_PATTERN = "[/-](" + "|".join(MODEL_VARIANT_SUFFIXES) + ")$"


def model_key(model: Column | str) -> Column:
    """Exact catalog key of a model: trimmed and upper-cased."""
    return norm_key(model)


def strip_model_suffix(model: Column | str) -> Column:
    """Catalog fallback key: the model key without one trailing variant suffix."""
    return trim_ws(F.regexp_replace(model_key(model), _SUFFIX_PATTERN, ""))


def literal_map(mapping: dict) -> Column:
    """A literal MapType column of a small rule table."""
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def normalize_device_type(raw: Column | str) -> Column:
    """Canonical device type by alias; blank or null is 'Unknown', other text passes trimmed."""
    t = trim_ws(raw)
    return F.when(t.isNull() | (t == ""), F.lit("Unknown")).otherwise(
        F.coalesce(literal_map(DEVICE_TYPE_ALIASES)[F.lower(t)], t)
    )
