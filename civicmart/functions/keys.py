"""Key and code helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Written in place of a null key part, so that keys stay distinct.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"

# The 27 state codes.
STATE_CODES = (
    "AC AL AP AM BA CE DF ES GO MA MT MS MG PA PB PR PE PI RJ RN RS RO RR SC SP SE TO"
).split()

# The five macro-regions.
REGIONS = ["Norte", "Nordeste", "Sudeste", "Sul", "Centro-Oeste"]


def surrogate_key(*cols: Column) -> Column:
    """Lower-case hex MD5 of the parts as text joined by ``-``; nulls become a sentinel."""
    parts = [F.coalesce(c.cast("string"), F.lit(NULL_KEY_PART)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def standardize_sigla_uf(col: Column) -> Column:
    """Trim and upper-case a state code."""
    return F.upper(F.trim(col))


def standardize_ibge_code(col: Column) -> Column:
    """A municipality code as text, without padding or truncation."""
    return col.cast("string")
