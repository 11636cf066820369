"""Schema definitions for the site document, the input datasets and the silver tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
KILOWATTS = DecimalType(7, 2)


def build_schema(**fields: DataType) -> StructType:
    """Build a StructType of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def extend_schema(schema: StructType, **fields: DataType) -> StructType:
    """Return a copy of the schema with the given fields appended."""
    return StructType([*schema, *build_schema(**fields)])


def lowercase_field_names(data_type: DataType) -> DataType:
    """Return the data type with all field names lowercased recursively."""
    if isinstance(data_type, StructType):
        return build_schema(
            **{
                field.name.lower(): lowercase_field_names(field.dataType)
                for field in data_type
            }
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(lowercase_field_names(data_type.elementType))
    return data_type


SITE_DOCUMENT_SCHEMA = build_schema(
    ID=BIGINT,
    UUID=STRING,
    NumberOfPoints=BIGINT,
    DatePlanned=STRING,
    GeneralComments=STRING,
    StatusType=build_schema(Title=STRING),
    OperatorInfo=build_schema(Title=STRING),
    AddressInfo=build_schema(
        ID=BIGINT,
        AddressLine1=STRING,
        AddressLine2=STRING,
        Town=STRING,
        StateOrProvince=STRING,
        Postcode=STRING,
        Latitude=DOUBLE,
        Longitude=DOUBLE,
        Country=build_schema(ISOCode=STRING),
    ),
    Connections=ArrayType(
        build_schema(
            ID=BIGINT,
            Voltage=BIGINT,
            Amps=BIGINT,
            PowerKW=DOUBLE,
            ConnectionType=build_schema(Title=STRING),
            CurrentType=build_schema(Title=STRING),
        )
    ),
    UserComments=ArrayType(
        build_schema(
            ID=BIGINT, Rating=BIGINT, DateCreated=STRING, Tags=ArrayType(STRING)
        )
    ),
)

API_RESPONSE_SCHEMA = build_schema(
    response_id=BIGINT,
    run_at=TIMESTAMP,
    country_code=STRING,
    status_code=INT,
    body=STRING,
)

LANDED_LINE_SCHEMA = build_schema(
    file_path=STRING, line_no=BIGINT, landed_at=TIMESTAMP, line_text=STRING
)

DELIVERY_SCHEMA = StructType(
    [
        *build_schema(delivery_id=BIGINT, fetched_at=TIMESTAMP, received_at=TIMESTAMP),
        *lowercase_field_names(SITE_DOCUMENT_SCHEMA),
    ]
)

# Sort key for a site's versions in the feed.
VERSION_ORDER = ("fetched_at", "delivery_id")

ZONE_POLYGON_SCHEMA = build_schema(
    polygon_id=BIGINT,
    zone_name=STRING,
    utc_offset_minutes=INT,
    rings=ArrayType(ArrayType(build_schema(lon=DOUBLE, lat=DOUBLE))),
)

# Schemas of the three silver tables. Surrogate keys are 64-bit because they are row numbers.
LOCATION = build_schema(
    location_id=BIGINT,
    operator_location_id=STRING,
    source_location_id=STRING,
    location_type=STRING,
    location_sub_type=STRING,
    name=STRING,
    country_code=STRING,
    address=STRING,
    city=STRING,
    county=STRING,
    postal_code=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
    timezone=STRING,
    status=STRING,
    operator=STRING,
    owning_company=STRING,
    source=STRING,
    created=TIMESTAMP,
    modified=TIMESTAMP,
    processed=TIMESTAMP,
    commissioned=DATE,
    decommissioned=DATE,
)

EVSE = build_schema(
    evse_id=BIGINT,
    location_id=BIGINT,
    source=STRING,
    source_evse_id=STRING,
    operator_evse_id=STRING,
    ocpi_evse_id=STRING,
    chargepoint_id=STRING,
    manufacturer=STRING,
    model=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
    created=TIMESTAMP,
    modified=TIMESTAMP,
    processed=TIMESTAMP,
    commissioned=DATE,
    decommissioned=DATE,
)

CONNECTOR = build_schema(
    connector_id=BIGINT,
    evse_id=BIGINT,
    source=STRING,
    source_connector_id=STRING,
    operator_connector_id=STRING,
    ocpi_connector_id=STRING,
    connector_type=STRING,
    power_type=STRING,
    phase=INT,
    voltage=INT,
    amperage=INT,
    power_kw=KILOWATTS,
    created=TIMESTAMP,
    modified=TIMESTAMP,
    processed=TIMESTAMP,
)
