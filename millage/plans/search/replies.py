"""Parse stored geocoder responses into the hits that the search box would have shown."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millage.config import DEFAULT_RUN, RunConfig
from millage.functions import prevent_pushdown
from millage.functions.permalinks import PROPERTY_ZOOM, encode_fragment
from millage.functions.text import strip_whitespace
from millage.plans.billing.bills import read_bills
from millage.plans.billing.lookups import with_bill
from millage.sources.tables import read_table

FEATURE_SCHEMA = """struct<
    geometry: struct<coordinates: array<double>>,
    properties: struct<name: string, neighbourhood: string, borough: string, addendum: struct<pad: struct<bbl: string>>>
>"""
RESPONSE_SCHEMA = (
    "geocoding struct<query: struct<text: string>>, features array<{}>, _damaged string"
)

_JSON_OPTIONS = {
    "allowSingleQuotes": False,
    "allowNonNumericNumbers": False,
    "columnNameOfCorruptRecord": "_damaged",
}
_END_SENTINEL = uuid.uuid4().hex


def with_parsed_features(responses: DataFrame) -> DataFrame:
    """Add each response's ``features``, or null if the search box would have discarded the response.

    It discards failed requests, bodies that are not a single complete JSON object, and stale responses
    to a query that the user has since changed.
    """
    # ``from_json`` returns partial results for malformed JSON, so validate separately: wrap the body in an object
    # and check that the only key after it is a random sentinel that no body can contain.
    wrapper_keys = (
        f"""json_object_keys('{{"body":' || body || ',"{_END_SENTINEL}":0}}')"""
    )
    is_valid = F.expr(
        f"http_status BETWEEN 200 AND 299 AND {wrapper_keys} = array('body', '{_END_SENTINEL}')"
    )
    parsed = F.from_json("body", RESPONSE_SCHEMA.format(FEATURE_SCHEMA), _JSON_OPTIONS)
    # One malformed feature would invalidate the whole array, so fall back to parsing each feature individually.
    shallow_parsed = F.from_json(
        "body", RESPONSE_SCHEMA.format("string"), _JSON_OPTIONS
    )
    features = F.transform(
        shallow_parsed.features,
        lambda feature_json: F.from_json(feature_json, FEATURE_SCHEMA, _JSON_OPTIONS),
    )
    recovered = F.when(F.isnull("reply._damaged"), F.col("reply")).otherwise(
        shallow_parsed.withField("features", features)
    )
    is_current = strip_whitespace("reply.geocoding.query.text") == strip_whitespace(
        "text"
    )
    return (
        responses.withColumn("reply", prevent_pushdown(F.when(is_valid, parsed)))
        .withColumn("reply", prevent_pushdown(recovered))
        .withColumn(
            "features", prevent_pushdown(F.when(is_current, F.col("reply.features")))
        )
        .drop("reply")
    )


def flatten_responses(responses: DataFrame) -> DataFrame:
    """Return one row per displayed hit, with its label, parcel key and coordinates."""
    label = "array_join(array(hit.properties.name, hit.properties.neighbourhood, hit.properties.borough), ', ', '')"
    return (
        with_parsed_features(responses)
        .selectExpr("response_id", "query_id", "posexplode(features) AS (place, hit)")
        .selectExpr(
            "response_id",
            "place + 1 AS hit_no",
            "query_id",
            f"{label} AS label",
            "hit.properties.addendum.pad.bbl",
            "get(hit.geometry.coordinates, 0) AS longitude",
            "get(hit.geometry.coordinates, 1) AS latitude",
        )
    )


def resolve_hits(hits: DataFrame, bills: DataFrame) -> DataFrame:
    """Join each hit to its bill, if any, and add its permalink fragment."""
    with_fragment = hits.withColumn(
        "fragment", encode_fragment("latitude", "longitude", PROPERTY_ZOOM, "bbl")
    )
    return with_bill(with_fragment, bills, "TaxBill", "EffectiveTaxRate").selectExpr(
        "response_id",
        "hit_no",
        "label",
        "bbl",
        "found",
        "TaxBill",
        "EffectiveTaxRate",
        "fragment",
    )


def geocoder_responses_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten stored geocoder responses into hits, excluding failed and stale responses."""
    return flatten_responses(read_table(spark, data_dir, "geocoder_responses"))


def geocoder_hit_to_bill(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Resolve every geocoder hit to its bill."""
    return resolve_hits(
        geocoder_responses_flatten(spark, data_dir), read_bills(spark, data_dir, config)
    )
