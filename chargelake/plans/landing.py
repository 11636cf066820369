"""Landing layer: write captured API responses as JSON Lines files, one folder per pull."""

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat,
    count,
    explode,
    expr,
    from_json,
    inline,
    isnull,
    length,
    lit,
    sha2,
    struct,
    substring_index,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from chargelake.functions.charging import array_size_or_zero
from chargelake.functions.json_text import (
    ANY_OBJECT_SCHEMA,
    MICROSECOND_TIMESTAMP_OPTIONS,
    STRICT_OPTIONS,
    integer_id,
    with_json_array_elements,
    with_parsed_json,
)
from chargelake.functions.text import sql_string_literal
from chargelake.functions.times import format_path_timestamp
from chargelake.operators.parallel import ensure_parallelism
from chargelake.schemas import (
    API_RESPONSE_SCHEMA,
    BIGINT,
    STRING,
    extend_schema,
    build_schema,
)
from chargelake.sources.dataset import Dataset
from chargelake.sources.files import Folder
from chargelake.sources.json_tree import read_lines, write_lines
from chargelake.sources.lakehouse import Lakehouse

log = logging.getLogger(__name__)

DOCUMENTS = "documents"
REJECTED = "rejected_responses"

_SUCCEEDED = "status_code <=> 200"
_ALL_OBJECTS = "forall(objects, element -> element IS NOT NULL)"


def document_tree(lake: Lakehouse) -> Folder:
    """Return the folder that the landing job writes and the bronze job reads."""
    return lake.folder("landing", DOCUMENTS)


def _rejection_reason(is_array_of_objects: str) -> Column:
    """Return the rejection reason, or null if the status is 200 and the body is one complete JSON array of objects."""
    return expr(
        f"IF({_SUCCEEDED}, IF({is_array_of_objects}, NULL, 'bad_body'), 'bad_status')"
    )


def split_responses(responses: DataFrame) -> DataFrame:
    """Add `documents` (each body's array elements as JSON strings) and the rejection `reason`, if any."""
    with_documents = with_json_array_elements(
        responses, "documents", expr(f"IF({_SUCCEEDED}, body, NULL)")
    )
    # As text, an object is indistinguishable from a string containing one. Reparse only bodies that may have such strings.
    is_ambiguous = " OR ".join(
        f"contains(body, {sql_string_literal(prefix)})" for prefix in ('"{', r'"\u007')
    )
    parsed = with_parsed_json(
        with_documents,
        "objects",
        expr(f"IF({is_ambiguous}, body, NULL)"),
        ArrayType(ANY_OBJECT_SCHEMA),
    )
    all_start_with_brace = "forall(documents, text -> startswith(text, '{'))"
    return parsed.withColumn(
        "reason",
        _rejection_reason(
            f"IF({is_ambiguous}, {_ALL_OBJECTS}, {all_start_with_brace})"
        ),
    ).drop("objects")


def land(lake: Lakehouse, responses: DataFrame) -> int:
    """Land documents from accepted responses, quarantine rejected responses, and return the document count.

    Both outputs are written in a single pass over the bodies. Each pull's folders are then moved into
    place whole, so a rerun overwrites only the pulls in its input.
    """
    is_accepted = col("reason").isNull()
    rejection_lines = array(
        to_json(
            struct(*API_RESPONSE_SCHEMA.names, "reason"), MICROSECOND_TIMESTAMP_OPTIONS
        )
    )
    metrics = Observation()
    staging_dir = lake.work_folder()
    validated = split_responses(ensure_parallelism(responses, "run_at", "response_id"))
    validated = validated.withColumn(
        "pull", concat(lit("data_"), format_path_timestamp("run_at"))
    ).observe(
        metrics,
        expr(
            f"coalesce(sum(IF(reason IS NULL, size(documents), 0)), 0) AS {DOCUMENTS}"
        ),
        count("reason").alias(REJECTED),
        collect_set("pull").alias("pulls"),
    )
    lines = validated.select(
        when(is_accepted, DOCUMENTS).otherwise(REJECTED).alias("tree"),
        "pull",
        explode(when(is_accepted, col("documents")).otherwise(rejection_lines)).alias(
            "line"
        ),
    )
    write_lines(lines, staging_dir, ["tree", "pull"])

    pulls = metrics.get["pulls"]
    for tree in (DOCUMENTS, REJECTED):
        lake.folder("landing", tree).replace_children(
            {pull: staging_dir / f"tree={tree}/pull={pull}" for pull in pulls}
        )
    log.info(
        "landed %d documents and rejected %d responses",
        metrics.get[DOCUMENTS],
        metrics.get[REJECTED],
    )
    return metrics.get[DOCUMENTS]


def read_landed(lake: Lakehouse) -> DataFrame:
    """Return one row per landed line, with its pull's folder name and the document's main fields."""
    partial_schema = build_schema(ID=BIGINT, UUID=STRING, Connections=ArrayType(STRING))
    lines = read_lines(document_tree(lake)).withColumn(
        "outline", from_json("line", partial_schema, STRICT_OPTIONS)
    )
    return lines.select(
        substring_index("file_path", "/", 1).alias("batch"),
        col("outline.ID").alias("id"),
        col("outline.UUID").alias("uuid"),
        array_size_or_zero("outline.Connections").alias("connection_count"),
        col("line").alias("document"),
    )


def read_rejected(lake: Lakehouse) -> DataFrame:
    """Return the quarantined responses in full, each with its reason: 'bad_status' or 'bad_body'."""
    response = from_json(
        "line",
        extend_schema(API_RESPONSE_SCHEMA, reason=STRING),
        MICROSECOND_TIMESTAMP_OPTIONS,
    )
    return read_lines(lake.folder("landing", REJECTED)).select(inline(array(response)))


def audit_responses(responses: DataFrame) -> DataFrame:
    """Count responses by outcome, plus their documents and distinct sites, for each pull and country."""
    parsed = with_parsed_json(
        responses,
        "objects",
        expr(f"IF({_SUCCEEDED}, body, NULL)"),
        ArrayType(ANY_OBJECT_SCHEMA),
    )
    body_columns = {
        "site_ids": transform("objects", integer_id),
        "digest": sha2("body", 256),
    }
    accepted_columns = {
        name: when(isnull("reason"), column) for name, column in body_columns.items()
    }
    validated = parsed.withColumn(
        "reason", _rejection_reason(_ALL_OBJECTS)
    ).withColumns(accepted_columns)
    # Prepend a sentinel row to carry each response's counts, so that bodies are parsed only once.
    exploded = validated.selectExpr(
        "run_at",
        "country_code",
        "reason",
        "digest",
        "coalesce(array_size(site_ids), 0) AS documents",
        "posexplode_outer(array_prepend(array_distinct(site_ids), NULL)) AS (place, site_id)",
    ).withColumn("leads", expr("coalesce(place, 0) = 0"))
    return exploded.groupBy("run_at", "country_code").agg(
        expr("count_if(leads) AS responses"),
        expr("count_if(reason = 'bad_status') AS bad_status"),
        expr("count_if(reason = 'bad_body') AS bad_body"),
        expr("count_if(leads AND reason IS NULL) AS accepted"),
        expr(
            "count_if(leads AND reason IS NULL) - count(DISTINCT digest) AS repeated_bodies"
        ),
        expr("sum(IF(leads, documents, 0)) AS documents"),
        expr("count(DISTINCT site_id) AS sites"),
    )


def land_api_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the captured responses and return the lines as read back from the pull folders.

    Documents are landed in full, including undeclared fields and duplicates, so downstream jobs can reprocess them.
    """
    lake = Lakehouse.temporary(spark)
    land(lake, Dataset(spark, data_dir).responses)
    return read_landed(lake)


def landing_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the responses that landing quarantines, with the rejection reason, so they can be fetched again."""
    rejected = split_responses(Dataset(spark, data_dir).responses).filter(
        "reason IS NOT NULL"
    )
    return rejected.withColumn("body_length", length("body")).drop("body", "documents")


def response_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return response and document counts per pull and country, for checking that each pull is complete.

    Every response counts as `bad_status`, `bad_body` or `accepted`. `repeated_bodies` counts retries that
    returned an identical body, and `sites` counts the distinct ids among the documents.
    """
    return audit_responses(Dataset(spark, data_dir).responses)
