"""Domain constants and expressions for statuses, current types, power bands and charge points."""

from pyspark.sql import Column
from pyspark.sql.functions import array_size, coalesce, expr, greatest, lit

from chargelake.functions.text import sql_string_literal

SOURCE_NAME = "REGISTRY_API"

# Default country filter for reports.
DEFAULT_COUNTRY = "US"

# Status titles used by the source.
PLANNED = "Planned For Future Date"
OPERATIONAL = "Operational"

# Source current types and their mapping to the charger types used in reports.
SINGLE_PHASE = "AC (Single-Phase)"
THREE_PHASE = "AC (Three-Phase)"
DIRECT_CURRENT = "DC"
CHARGER_TYPES = {SINGLE_PHASE: "AC", THREE_PHASE: "AC", DIRECT_CURRENT: "DC"}
UNKNOWN_TYPE = "Unknown"
CHARGER_TYPE_LABELS = ("AC", "DC", UNKNOWN_TYPE)

# Power bands with inclusive upper bounds in kW. All other connectors fall into TOP_BAND.
POWER_BANDS = {
    "Slow (<= 7 kW)": 7,
    "Fast (> 7 kW and <= 22 kW)": 22,
    "Rapid (> 22 kW and <= 50 kW)": 50,
}
TOP_BAND = "Ultra-Rapid (> 50 kW)"
POWER_BAND_LABELS = (*POWER_BANDS, TOP_BAND)

# SQL for per-phase power from a connector's rated voltage and amperage; null unless both are positive.
VOLTS_TIMES_AMPS_KW = (
    "IF(voltage > 0 AND amperage > 0, double(voltage) * amperage / 1000, NULL)"
)


def charger_type_sql(power_type: str) -> str:
    """Return SQL mapping a power type to 'AC', 'DC' or 'Unknown' by exact match. Null maps to 'Unknown'."""
    cases = " ".join(
        f"WHEN {sql_string_literal(title)} THEN {sql_string_literal(label)}"
        for title, label in CHARGER_TYPES.items()
    )
    return f"CASE {power_type} {cases} ELSE {sql_string_literal(UNKNOWN_TYPE)} END"


def power_band_sql(power_kw: str) -> str:
    """Return SQL selecting the first matching power band. Null power falls into the top band."""
    cases = " ".join(
        f"WHEN {power_kw} <= {max_kw} THEN {sql_string_literal(label)}"
        for label, max_kw in POWER_BANDS.items()
    )
    return f"CASE {cases} ELSE {sql_string_literal(TOP_BAND)} END"


def derive_location_status(status_title: str) -> Column:
    """Map the planned status to 'PLANNED' and everything else, including null, to 'ACTIVE'."""
    return expr(
        f"IF({status_title} = {sql_string_literal(PLANNED)}, 'PLANNED', 'ACTIVE')"
    )


def charge_point_count(number_of_points: Column | str) -> Column:
    """Return a site's charge point count, defaulting null to 1 and clamping negative values to 0."""
    return greatest(coalesce(number_of_points, lit(1)), lit(0)).cast("bigint")


def array_size_or_zero(array: Column | str) -> Column:
    return coalesce(array_size(array), lit(0))
