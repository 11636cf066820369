"""Bronze layer: ingest a directory tree of JSON files into one flat table with load metadata."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    from_json,
    lit,
    when,
)

from chargelake.functions.charging import SOURCE_NAME
from chargelake.functions.json_text import (
    ANY_OBJECT_SCHEMA,
    STRICT_OPTIONS,
    with_parsed_json,
    with_original_number_text,
)
from chargelake.functions.text import has_content, quoted_name, sql_string_literal
from chargelake.functions.times import as_utc, instant, make_load_id
from chargelake.operators.flatten import (
    flat_schema,
    flat_size_sql,
    flatten,
    require_distinct_names,
)
from chargelake.operators.hot_keys import HotKeys
from chargelake.operators.open_schema import widened_schema
from chargelake.operators.parallel import run_in_parallel
from chargelake.operators.staging import Measured, stage_with_count
from chargelake.schemas import SITE_DOCUMENT_SCHEMA
from chargelake.settings import HOT_KEY_ROWS
from chargelake.sources.archive import restore_tree
from chargelake.sources.dataset import AS_OF, Dataset
from chargelake.sources.files import Folder
from chargelake.sources.json_tree import read_lines
from chargelake.sources.lakehouse import Lakehouse
from chargelake.sources.tables import Table

log = logging.getLogger(__name__)

# Despite its name, this column holds the row number within each site.
POSITION_COLUMN = "connections_num_of_points"
METADATA_COLUMNS = (
    "source_name",
    "created_timestamp",
    "ingest_timestamp",
    "storage_path",
)
DECLARED_COLUMNS = flat_schema(SITE_DOCUMENT_SCHEMA, lower_case=True)

# Quarantine reason for a JSON object with a value that does not match the declared schema.
WRONG_TYPE = "wrong_type"


def bronze_table(lake: Lakehouse) -> Table:
    return lake.table("bronze", "bronze_poi")


def quarantine_table(lake: Lakehouse) -> Table:
    return lake.table("bronze", "quarantined_lines")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into `document` using the declared schema and add an `accepted` flag."""
    parsed = with_parsed_json(lines, "document", "line", SITE_DOCUMENT_SCHEMA)
    return with_original_number_text(
        parsed.withColumn("accepted", col("document.ID").isNotNull()),
        "document",
        "line",
    )


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return rejected lines with their file path and reason: 'not_an_object', 'wrong_type' or 'no_id'."""
    rejected = with_parsed_json(
        parsed.filter("NOT accepted"), "object", "line", ANY_OBJECT_SCHEMA
    )
    reason = when(col("document").isNotNull(), "no_id").when(
        col("object").isNotNull(), WRONG_TYPE
    )
    return rejected.select(
        "file_path", reason.otherwise("not_an_object").alias("reason"), "line"
    )


def stage_parsed(parsed: DataFrame) -> Measured:
    """Stage parsed lines, counting the `accepted` lines and the `flat_rows` that flattening will produce."""
    flat_rows = f"sum(IF(accepted, {flat_size_sql(parsed.schema['document'].dataType, 'document')}, 0))"
    return stage_with_count(
        parsed,
        accepted=count_if("accepted"),
        flat_rows=expr(f"coalesce({flat_rows}, 0)"),
    )


def flatten_sites(
    parsed: Measured, *passthrough_cols: str
) -> tuple[DataFrame, HotKeys]:
    """Return the flattened accepted documents, passthrough columns first, and the site keys too large for one task."""
    documents = parsed.rows.filter("accepted").select(*passthrough_cols, "document.*")
    flattened = flatten(documents, lower_case=True)
    hot_keys = HotKeys(("id",), ())
    if parsed.metrics["flat_rows"] > HOT_KEY_ROWS.of(flattened.sparkSession):
        hot_keys = HotKeys.find(
            documents, ["id"], weight=flat_size_sql(documents.schema)
        )
    if hot_keys.hashes:
        # A hot key's rows may all come from one document, so distribute the explode across tasks.
        flattened = hot_keys.ordinary(flattened).union(
            hot_keys.hot(flatten(documents, lower_case=True, spread=True))
        )
    return flattened, hot_keys


def bronze_rows(parsed: Measured, run_time: datetime, storage_path: str) -> DataFrame:
    """Flatten site documents, assign deterministic row numbers within each site, and add load metadata."""
    flattened, hot_keys = flatten_sites(parsed)
    require_distinct_names(
        (name,) for name in (*flattened.columns, POSITION_COLUMN, *METADATA_COLUMNS)
    )
    order_by = [
        "connections_id",
        *(
            quoted_name(name)
            for name in flattened.columns
            if name not in ("id", "connections_id")
        ),
    ]
    numbered = hot_keys.in_order(flattened, order_by, totals={POSITION_COLUMN: "1"})
    created_timestamp = as_utc(run_time).strftime("%Y-%m-%dT%H:%M:%SZ")
    metadata_values = (
        lit(SOURCE_NAME),
        lit(created_timestamp),
        instant(run_time),
        lit(storage_path),
    )
    return numbered.withColumns(dict(zip(METADATA_COLUMNS, metadata_values)))


def load_bronze(
    lake: Lakehouse, landing_dir: Folder, run_time: datetime, open_schema: bool = False
) -> Table:
    """Overwrite the bronze and quarantine tables from the `.json` files under `landing_dir`.

    `open_schema` enables schema evolution: undeclared fields are kept, so new source fields reach
    the table without a code change.
    """
    # Parse once and stage. For accepted lines, null out the columns that are not read downstream.
    unused_cols = ("file_path", "document" if open_schema else "line")
    nulled_cols = {name: expr(f"IF(accepted, NULL, {name})") for name in unused_cols}
    parsed = stage_parsed(parse_lines(read_lines(landing_dir)).withColumns(nulled_cols))
    log.info(
        "read %s: %d of %d lines accepted",
        landing_dir.path,
        parsed.metrics["accepted"],
        parsed.count,
    )
    documents = (
        _with_undeclared_fields(parsed.rows.filter("accepted"))
        if open_schema
        else parsed
    )

    table = bronze_table(lake)
    quarantine = quarantine_table(lake)
    load_id = make_load_id(run_time)
    draft, _ = run_in_parallel(
        lake.spark,
        lambda: table.draft(
            bronze_rows(documents, run_time, landing_dir.path), load_id
        ),
        lambda: quarantine.replace(rejected_lines(parsed.rows), load_id),
    )
    table.publish(draft)
    log.info("load %s has replaced %s", load_id, table.name)
    return table


def _with_undeclared_fields(lines: DataFrame) -> Measured:
    schema = widened_schema(lines, "line", SITE_DOCUMENT_SCHEMA)
    log.info("the open schema gives %d columns", len(flat_schema(schema)))
    parsed = lines.withColumn(
        "document", explode(array(from_json("line", schema, STRICT_OPTIONS)))
    )
    return stage_parsed(
        with_original_number_text(parsed, "document", "line").select(
            "accepted", "document"
        )
    )


def profile_column_completeness(bronze: DataFrame) -> DataFrame:
    """Profile each document column in a bronze table: whether it is declared, its type and its non-null count."""
    column_stats = (
        f"""struct({sql_string_literal(field.name)} AS column_name, {field.name in DECLARED_COLUMNS.names} AS declared,
            '{field.dataType.simpleString()}' AS data_type,
            count({quoted_name(field.name)}) AS filled_rows, count(*) AS total_rows)"""
        for field in bronze.schema
        if field.name not in (POSITION_COLUMN, *METADATA_COLUMNS)
    )
    return bronze.selectExpr(f"array({', '.join(column_stats)}) AS facts").selectExpr(
        "inline(facts)"
    )


def restore_landing_tree(lake: Lakehouse, dataset: Dataset) -> Folder:
    """Restore the dataset's archived landing files into the lakehouse."""
    return restore_tree(dataset.landed_lines, lake.folder("landing", "restored"))


def bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bronze from the archived landing files and read the table back.

    Each document produces one row per combination of connection, comment and that comment's tags.
    Lines that are not valid site documents under the declared schema are quarantined.
    """
    lake = Lakehouse.temporary(spark)
    return load_bronze(
        lake, restore_landing_tree(lake, Dataset(spark, data_dir)), AS_OF
    ).read()


def bronze_load_open_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bronze with a schema inferred from the files and profile the resulting columns.

    New source fields reach the table without a code change. Returns one row per document column, with
    its stored type and non-null count.
    """
    lake = Lakehouse.temporary(spark)
    landing_dir = restore_landing_tree(lake, Dataset(spark, data_dir))
    return profile_column_completeness(
        load_bronze(lake, landing_dir, AS_OF, open_schema=True).read()
    )


def bronze_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines that the bronze load quarantines, by file and reason, to show which files need attention."""
    lines = Dataset(spark, data_dir).json_lines.selectExpr(
        "file_path", "line_text AS line"
    )
    rejected = rejected_lines(parse_lines(lines.filter(has_content(col("line")))))
    return rejected.groupBy("file_path", "reason").agg(count("*").alias("lines"))
