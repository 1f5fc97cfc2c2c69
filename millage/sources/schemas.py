"""Explicit schemas for the source tables. Keys are strings so they are never coerced to doubles."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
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
LONG = LongType()
DOUBLE = DoubleType()
MONEY = DecimalType(18, 2)
TIMESTAMP = TimestampType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "assessments": build_schema(
        parid=STRING,
        condo_number=STRING,
        curtaxclass=STRING,
        curmkttot=LONG,
        curtxbtot=LONG,
        curtxbextot=LONG,
        bldg_class=STRING,
        owner=STRING,
        year=STRING,
        period=STRING,
        gross_sqft=LONG,
        extracted_at=TIMESTAMP,
    ),
    "lots": build_schema(
        bbl=STRING,
        latitude=DOUBLE,
        longitude=DOUBLE,
        borough=STRING,
        council=LONG,
        cd=LONG,
        zipcode=STRING,
        address=STRING,
        ownername=STRING,
        yearbuilt=LONG,
        unitsres=LONG,
        assesstot=LONG,
        exempttot=LONG,
        condono=LONG,
        lotarea=LONG,
        bldgarea=LONG,
        numfloors=DOUBLE,
    ),
    "abatements": build_schema(
        parid=STRING,
        taxyr=STRING,
        period=STRING,
        appliedabt=MONEY,
        abatement_code=STRING,
        case_id=LONG,
        posted_at=TIMESTAMP,
    ),
    "districts": build_schema(assembly_district=LONG, the_geom=STRING),
    "extract_lines": build_schema(
        file_name=STRING, line_no=LONG, dataset=STRING, landed_at=TIMESTAMP, line=STRING
    ),
    "stored_cut_points": build_schema(tax_class=STRING, cut_points=ArrayType(STRING)),
    "rate_schedules": build_schema(
        schedule_name=STRING, tax_class=LONG, tax_rate=DecimalType(6, 4)
    ),
    "address_queries": build_schema(
        query_id=LONG,
        text=STRING,
        focus_lat=DOUBLE,
        focus_lon=DOUBLE,
        visitor_id=LONG,
        typed_at=TIMESTAMP,
    ),
    "geocoder_responses": build_schema(
        response_id=LONG,
        query_id=LONG,
        text=STRING,
        body=STRING,
        http_status=IntegerType(),
        received_at=TIMESTAMP,
    ),
    "permalinks": build_schema(
        link_id=LONG, fragment=STRING, visitor_id=LONG, opened_at=TIMESTAMP
    ),
    "boroughs": build_schema(borough=STRING, borough_name=STRING),
}

# Sources that arrive as CSV extracts, in load order.
DATASETS = ("lots", "abatements", "assessments", "districts")

# Columns that hold a parcel key or condominium number, across all sources.
KEY_COLUMNS = ("bbl", "parid", "condo_number")
