"""DuckDB SQL fragments mirroring the column functions, for the reference queries.

The reference queries restate what each job returns in plain SQL over the same
tables; tests run them in DuckDB and compare the rows with the Spark result.
"""

from sightline.functions.dates import sql_date_text, sql_utc_time
from sightline.functions.names import sql_clean_collapse, sql_clean_drop, sql_clean_spaced, sql_trim

T = sql_utc_time("eventDate")
CLEAN = sql_clean_collapse("scientificName")
DROP = sql_clean_drop("scientificName")
SPACED = sql_clean_spaced("scientificName")
GENERALISED = f"coalesce(lower({sql_trim('sensitive')}) = 'alreadygeneralised', false)"
VALID_POINT = (
    "(decimalLatitude IS NOT NULL AND decimalLongitude IS NOT NULL AND NOT isnan(decimalLatitude) "
    "AND NOT isnan(decimalLongitude) AND decimalLatitude BETWEEN -90 AND 90 AND decimalLongitude BETWEEN -180 AND 180)"
)


def date_text(expr: str) -> str:
    return sql_date_text(expr)


def month_text(expr: str) -> str:
    return f"strftime(date_trunc('month', {expr}), '%Y-%m-%d')"


def trim(expr: str) -> str:
    return sql_trim(expr)


# Occurrences with the derived columns most queries use.
OCC = f"(SELECT *, {T} AS t, {CLEAN} AS clean_name FROM occurrences)"
