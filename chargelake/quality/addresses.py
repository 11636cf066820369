"""Standardisation of streets, cities, states and postcodes.

Streets and postcodes are standardised by rule. Place names have no reference data, so the canonical
spelling is derived from the table itself: the variant used by the most sites within a country.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count_distinct,
    expr,
    lit,
    lower,
    map_from_arrays,
    nullif,
    regexp_extract,
    regexp_replace,
    split,
    try_element_at,
    upper,
    when,
)

from chargelake.functions.text import (
    composed,
    normalize_whitespace,
    normalize_case,
    normalize_for_matching,
)
from chargelake.operators.hot_keys import look_up
from chargelake.operators.staging import stage
from chargelake.quality.spellings import most_frequent_spelling
from chargelake.sources.dataset import Dataset

# Street type abbreviations and their expansions.
STREET_TYPES = {
    "av": "Avenue",
    "ave": "Avenue",
    "blvd": "Boulevard",
    "cir": "Circle",
    "ct": "Court",
    "dr": "Drive",
    "hwy": "Highway",
    "ln": "Lane",
    "pkwy": "Parkway",
    "pl": "Place",
    "rd": "Road",
    "sq": "Square",
    "st": "Street",
    "ter": "Terrace",
}

# Abbreviations for compass directions and other place name prefixes.
DIRECTIONS = {
    "n": "North",
    "e": "East",
    "s": "South",
    "w": "West",
    "ne": "Northeast",
    "nw": "Northwest",
    "se": "Southeast",
    "sw": "Southwest",
}
NAME_PREFIXES = {"ft": "Fort", "mt": "Mount", "st": "Saint", "ste": "Sainte"}

# Each pattern has one capture group, the abbreviation. A street name ends at the end of the line or before a unit.
_ANY_TYPE = "|".join((*STREET_TYPES, *STREET_TYPES.values()))
_ANY_DIRECTION = "|".join((*DIRECTIONS, *DIRECTIONS.values()))
_NAME_END = r"(?:\z|,| #| (?:apt|bldg|fl|floor|ste|suite|unit)\b)"
_SHORT_STREET_TYPE = rf"(?i)(?<=[^0-9] )({'|'.join(STREET_TYPES)})\.?(?=(?: (?:{_ANY_DIRECTION})\.?)?{_NAME_END})"
_LEADING_DIRECTION = (
    rf"(?i)(?<=\A|[0-9] )({'|'.join(DIRECTIONS)})\.?(?= (?!(?:{_ANY_TYPE})\b))"
)
_TRAILING_DIRECTION = (
    rf"(?i)(?<=[^0-9] (?:{_ANY_TYPE}) )({'|'.join(DIRECTIONS)})\.?(?={_NAME_END})"
)
_NAME_PREFIX = rf"\b({'|'.join(NAME_PREFIXES | DIRECTIONS)})(?= \p{{L}}{{3}})"

_STATE_CODE = r"^(\p{L}{2,3}|(\p{L}{1,5}\. ?)+)\z"
_ZIP_PLUS_FOUR = r"^(\d{5}) ?-? ?(\d{4})\z"
_CANADIAN_POSTCODE = r"^([A-Z]\d[A-Z])-?(\d[A-Z]\d)\z"


def with_standard_street(df: DataFrame, street_col: str) -> DataFrame:
    """Title-case a street column and expand its street type and directions. Expects normalised whitespace."""
    df = df.withColumn(street_col, normalize_case(street_col))
    df = df.withColumn(
        street_col,
        _expand_abbreviation(col(street_col), _SHORT_STREET_TYPE, STREET_TYPES),
    )
    for pattern in (_LEADING_DIRECTION, _TRAILING_DIRECTION):
        df = df.withColumn(
            street_col, _expand_abbreviation(col(street_col), pattern, DIRECTIONS)
        )
    return df


def _expand_abbreviation(
    text: Column, pattern: str, expansions: Mapping[str, str]
) -> Column:
    """Replace the first abbreviation matching `pattern` with its expansion."""
    expansion_map = map_from_arrays(
        lit(list(expansions)), lit(list(expansions.values()))
    )
    expansion = try_element_at(expansion_map, lower(regexp_extract(text, pattern, 1)))
    return coalesce(
        call_function("concat_ws", expansion, split(text, pattern, 2)), text
    )


def standardise_postcode(postcode_col: str) -> Column:
    """Upper-case and format a single-spaced postcode: five digits in the US, two groups of three in Canada."""
    return regexp_replace(
        regexp_replace(upper(postcode_col), _ZIP_PLUS_FOUR, "$1"),
        _CANADIAN_POSTCODE,
        "$1 $2",
    )


def standardise_places(places: DataFrame) -> DataFrame:
    """Add canonical `city` and `county` to distinct (`country`, `raw_city`, `raw_county`) rows with `sites` counts."""
    cleaned = stage(
        places.withColumns(
            {
                name: normalize_whitespace(composed(f"raw_{name}"))
                for name in ("city", "county")
            }
        )
    )
    standardised = cleaned
    for name in ("city", "county"):
        keyed = standardised.withColumn("key", _name_key(name)).drop(name)
        standardised = look_up(
            keyed, _most_frequent_spellings(cleaned, name), ["country", "key"]
        ).drop("key")
    return _expand_state_codes(stage(standardised))


def _name_key(name_col: str) -> Column:
    return lower(
        _expand_abbreviation(
            normalize_for_matching(name_col), _NAME_PREFIX, NAME_PREFIXES | DIRECTIONS
        )
    )


def _most_frequent_spellings(places: DataFrame, name_col: str) -> DataFrame:
    """Return the spelling used by the most sites for each country and match key.

    The `key` column ignores differences in case, punctuation and abbreviation.
    """
    spellings = places.groupBy("country", name_col).agg(F.sum("sites").alias("sites"))
    canonical = spellings.groupBy("country", _name_key(name_col).alias("key")).agg(
        most_frequent_spelling(name_col, "sites").alias(name_col)
    )
    cased_name = when(col(name_col).rlike(_STATE_CODE), col(name_col)).otherwise(
        normalize_case(name_col)
    )
    return canonical.filter("key != ''").withColumn(name_col, cased_name)


def _expand_state_codes(places: DataFrame) -> DataFrame:
    """Replace state codes with full state names from the same country.

    A candidate state must start with the code's first letter and contain the remaining letters in order. In
    addition, most of the code's sites must be in cities that also appear under that state. If several states
    qualify, the one with the most such sites is chosen. If none does, the code is left unchanged.
    """
    is_code = col("county").rlike(_STATE_CODE)
    with_city = places.filter("city IS NOT NULL").withColumn(
        "initial", expr("lower(left(county, 1))")
    )
    codes = (
        with_city.filter(is_code)
        .groupBy("country", "initial", "city", "county")
        .agg(F.sum("sites").alias("sites"))
    )
    full_names = (
        with_city.filter(~is_code)
        .selectExpr("country", "initial", "city", "county AS state")
        .distinct()
    )
    is_subsequence = expr(
        r"lower(state) LIKE regexp_replace(lower(county), r'(\p{L})\P{L}*', '$1%')"
    )
    candidates = codes.join(full_names, ["country", "initial", "city"]).filter(
        is_subsequence
    )
    candidate_counts = candidates.groupBy("country", "county", "state").agg(
        F.sum("sites").alias("sites")
    )

    totals = codes.groupBy("country", "county").agg(F.sum("sites").alias("all_sites"))
    majority_matches = candidate_counts.join(totals, ["country", "county"]).filter(
        "2 * sites > all_sites"
    )
    state_lookup = majority_matches.groupBy("country", "county").agg(
        most_frequent_spelling("state", "sites").alias("state")
    )
    resolved = look_up(places, state_lookup, ["country", "county"])
    return resolved.withColumn("county", coalesce("state", "county")).drop("state")


def standardise_addresses(locations: DataFrame) -> DataFrame:
    """Standardise the country, state, city, street, second address line and postcode of each location row."""
    place_keys = ["country", "raw_county", "raw_city"]
    df = locations.withColumn("country", upper(normalize_whitespace("country_code")))
    df = df.withColumnsRenamed({"county": "raw_county", "city": "raw_city"}).fillna(
        "", place_keys
    )
    places = standardise_places(
        df.groupBy(*place_keys).agg(count_distinct("source_location_id").alias("sites"))
    )
    second_line = expr(
        "IF(startswith(address, name), substring(address, length(name) + 1), NULL)"
    )
    non_ascii_names = (
        locations.select("name").filter("octet_length(name) > length(name)").distinct()
    )
    enriched = look_up(df, places.drop("sites"), place_keys)
    enriched = look_up(
        enriched, non_ascii_names.withColumn("composed", composed("name")), ["name"]
    )
    address_columns = {
        "street": coalesce("composed", "name"),
        "unit": second_line,
        "postal_code": "postal_code",
    }
    cleaned = enriched.withColumns(
        {name: normalize_whitespace(text) for name, text in address_columns.items()}
    )
    return with_standard_street(cleaned, "street").select(
        "location_id",
        "source_location_id",
        nullif("country", lit("")).alias("country_code"),
        "county",
        "city",
        "street",
        "unit",
        standardise_postcode("postal_code").alias("postal_code"),
        nullif(regexp_extract("postal_code", _ZIP_PLUS_FOUR, 2), lit("")).alias(
            "postal_extension"
        ),
    )


def address_standardisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the stored addresses so that reports do not split one place into several groups.

    Normalises case, whitespace and Unicode form, and expands street types, directions and state codes.
    """
    return standardise_addresses(Dataset(spark, data_dir).locations)
