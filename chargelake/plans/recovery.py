"""Recover documents that the bronze load quarantined because of a type mismatch."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, when

from chargelake.errors import DataError
from chargelake.functions.json_text import parse_json_permissive
from chargelake.operators.hot_keys import look_up, look_up_with_staging
from chargelake.operators.staging import Measured, stage_with_metrics
from chargelake.plans import bronze
from chargelake.plans.bronze import POSITION_COLUMN
from chargelake.plans.entities import ROW_KEY
from chargelake.schemas import SITE_DOCUMENT_SCHEMA
from chargelake.sources.dataset import AS_OF, Dataset
from chargelake.sources.lakehouse import Lakehouse
from chargelake.sources.tables import Table

log = logging.getLogger(__name__)


def recovered_table(lake: Lakehouse) -> Table:
    """Return the table of bronze rows recovered by the last replay."""
    return lake.table("bronze", "recovered_rows")


def replay_quarantine(
    lake: Lakehouse, run_time: datetime, storage_path: str
) -> DataFrame:
    """Move repairable lines from the quarantine into bronze, and return their rows as read back.

    Values that do not match their declared type become null; nothing is inferred, and undeclared fields are not
    recovered. Lines left without an ID stay in quarantine. Existing bronze rows are not rewritten.

    The new rows are first numbered and persisted under the quarantine's version. Rerunning an interrupted replay,
    with any run time, therefore appends only the missing rows, and rerunning a completed one appends nothing.

    Raises:
        DataError: if bronze and its quarantine do not come from the same completed load.
    """
    table = bronze.bronze_table(lake)
    quarantine = bronze.quarantine_table(lake)
    recovered = recovered_table(lake)
    if not table.loads() or not quarantine.holds_load(table.loads()[-1]):
        raise DataError(
            f"{table.name} and its quarantine do not come from one finished load"
        )

    lines = _repair_lines(quarantine.read())
    replay_id = f"quarantine_{quarantine.version}"
    if recovered.holds_load(replay_id):
        table.append(recovered.read().join(table.read(), list(ROW_KEY), "left_anti"))
    else:
        new_rows = bronze.bronze_rows(lines, run_time, storage_path)
        table.append(
            recovered.replace(
                _offset_positions(new_rows, lines, table.read()), replay_id
            ).read()
        )
    quarantine.replace(
        lines.rows.filter("NOT accepted").select(quarantine.read().columns),
        table.loads()[-1],
    )
    log.info(
        "%d of %d quarantined lines have moved to %s",
        lines.metrics["accepted"],
        lines.count,
        table.name,
    )

    min_positions = (
        recovered.read().groupBy("id").agg(F.min(POSITION_COLUMN).alias("_first"))
    )
    return (
        look_up(table.read(), min_positions, ["id"], "inner")
        .filter(f"{POSITION_COLUMN} >= _first")
        .drop("_first")
    )


def _repair_lines(quarantined: DataFrame) -> Measured:
    """Permissively parse lines with type mismatches into `document`, and flag those with an ID as `accepted`."""
    document = when(
        col("reason") == bronze.WRONG_TYPE,
        parse_json_permissive("line", SITE_DOCUMENT_SCHEMA),
    )
    # Wrap the parse in a generator so the optimizer does not inline it into the dependent column.
    parsed = quarantined.withColumn("document", explode(array(document)))
    return bronze.stage_parsed(
        parsed.withColumn("accepted", col("document.ID").isNotNull())
    )


def _offset_positions(df: DataFrame, lines: Measured, existing: DataFrame) -> DataFrame:
    """Offset the recovered rows' positions by each site's highest existing position."""
    site_ids = (
        lines.rows.filter("accepted").select(col("document.ID").alias("id")).distinct()
    )
    max_positions = (
        existing.groupBy("id")
        .agg(F.max(POSITION_COLUMN).alias("_highest"))
        .join(site_ids, "id", "left_semi")
    )
    joined = look_up_with_staging(df, stage_with_metrics(max_positions), ["id"], "left")
    return joined.withColumn(
        POSITION_COLUMN, expr(f"{POSITION_COLUMN} + coalesce(_highest, 0)")
    ).select(df.columns)


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bronze, recover the documents quarantined for type mismatches, and return their rows.

    An invalid value, such as a power written as '7,2 kW', becomes null instead of excluding the whole site.
    """
    lake = Lakehouse.temporary(spark)
    landing_dir = bronze.restore_landing_tree(lake, Dataset(spark, data_dir))
    bronze.load_bronze(lake, landing_dir, AS_OF)
    return replay_quarantine(lake, AS_OF, landing_dir.path).drop(
        *bronze.METADATA_COLUMNS
    )
