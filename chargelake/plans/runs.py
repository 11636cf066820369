"""End-to-end pipeline runs, from API responses or landed files to the gold views.

Each layer reads only the persisted output of the previous one. A run is identified by its run time:
restarting with the same run time skips completed steps, so nothing is merged twice.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from chargelake.functions.charging import DEFAULT_COUNTRY
from chargelake.functions.times import make_load_id
from chargelake.plans.bronze import bronze_table, load_bronze, restore_landing_tree
from chargelake.plans.gold import GoldViews
from chargelake.plans.landing import document_tree, land
from chargelake.plans.silver import (
    ENTITIES,
    SilverLoad,
    create_temp_lakehouse,
    read_network,
)
from chargelake.sources.dataset import AS_OF, Dataset
from chargelake.sources.files import Folder
from chargelake.sources.lakehouse import Lakehouse


def load_tables(
    lake: Lakehouse,
    landing_dir: Folder,
    polygons: DataFrame,
    run_time: datetime,
    open_schema: bool = False,
) -> None:
    """Overwrite bronze from a directory of landed files and merge it into the silver tables."""
    if not bronze_table(lake).has_load(make_load_id(run_time)):
        load_bronze(lake, landing_dir, run_time, open_schema)
    SilverLoad(lake, run_time, polygons).run()


def refresh_from_files(
    lake: Lakehouse,
    landing_dir: Folder,
    polygons: DataFrame,
    run_time: datetime,
    country: str = DEFAULT_COUNTRY,
    open_schema: bool = False,
) -> GoldViews:
    """Run bronze, silver and gold on a directory of landed files."""
    load_tables(lake, landing_dir, polygons, run_time, open_schema)
    return GoldViews(lake, country).publish()


def run_from_responses(
    lake: Lakehouse,
    responses: DataFrame,
    polygons: DataFrame,
    run_time: datetime,
    country: str = DEFAULT_COUNTRY,
    open_schema: bool = False,
) -> GoldViews:
    """Run all four layers on captured API responses. Previously landed pulls are also included."""
    if not bronze_table(lake).has_load(make_load_id(run_time)):
        land(lake, responses)
    return refresh_from_files(
        lake, document_tree(lake), polygons, run_time, country, open_schema
    )


def run_summary(views: GoldViews) -> DataFrame:
    """Return a single row with the silver row counts and the gold KPIs."""
    network = read_network(views.lake)
    dfs_by_metric = {
        "location_rows": network.locations,
        "evse_rows": network.evses,
        "connector_rows": network.connectors,
        "null_id_connectors": network.connectors.filter("connector_id IS NULL"),
    }
    row_counts = (
        df.agg(count("*")).scalar().alias(name) for name, df in dfs_by_metric.items()
    )
    return views.read("gold_kpis").select(*row_counts, "*")


def end_to_end_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new lakehouse from the captured responses and return its charger counts per state.

    Landing, bronze, silver and gold run in order. All pulls are included, so a site contributes rows for each
    time it was fetched.
    """
    dataset = Dataset(spark, data_dir)
    views = run_from_responses(
        Lakehouse.temporary(spark), dataset.responses, dataset.polygons, AS_OF
    )
    return views.read("gold_count_by_state")


def end_to_end_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh populated silver tables from landed files, simulating a restart before gold.

    The restart skips all merges because they are already complete. Returns a single row with the table row counts
    and the gold KPIs.
    """
    dataset = Dataset(spark, data_dir)
    lake = create_temp_lakehouse(dataset, *ENTITIES)
    landing_dir = restore_landing_tree(lake, dataset)
    load_tables(lake, landing_dir, dataset.polygons, AS_OF)
    return run_summary(
        refresh_from_files(lake.reopened(), landing_dir, dataset.polygons, AS_OF)
    )
