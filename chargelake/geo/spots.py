"""Group sites by distinct coordinates, so that co-located sites are processed only once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

COORDINATE_COLUMNS = ("latitude", "longitude")


def group_by_coordinates(sites: DataFrame) -> DataFrame:
    """Return one row per coordinate pair, with the lowest site id as `id` and the site count as `sites`."""
    return sites.groupBy(*COORDINATE_COLUMNS).agg(
        F.min("site_id").alias("id"), count("*").alias("sites")
    )
