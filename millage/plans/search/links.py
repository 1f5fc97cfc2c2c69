"""Encode and decode map permalinks, and resolve them to bills."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millage.config import DEFAULT_RUN, RunConfig
from millage.functions import prevent_pushdown, permalinks, styles
from millage.plans.billing.bills import read_bills
from millage.plans.billing.lookups import with_bill
from millage.sources.tables import read_table

_LINK_PARAMS = (*permalinks.DEFAULT_VIEW, "bbl")


def decode_fragments(link_events: DataFrame) -> DataFrame:
    """Replace each row's ``fragment`` with ``lat``, ``lng``, ``zoom`` and ``bbl``.

    Shared links can be truncated or corrupted, so parsing is lenient: a parameter that is missing,
    zero or not a finite number falls back to its default, and ranges are not validated.
    """
    passthrough_cols = [
        column for column in link_events.columns if column != "fragment"
    ]
    params = F.struct(
        *(
            permalinks.get_numeric_param("names", "values", name).alias(name)
            for name in _LINK_PARAMS
        )
    )
    parsed = (
        link_events.withColumn("names", permalinks.extract_param_names("fragment"))
        .withColumn("values", permalinks.extract_param_values("fragment"))
        .withColumn("settings", prevent_pushdown(params))
        .selectExpr(*passthrough_cols, "settings.*")
    )
    return parsed.selectExpr(
        *passthrough_cols,
        *(
            f"if({name} <> 0 AND abs({name}) < double('inf'), {name}, {default}D) AS {name}"
            for name, default in permalinks.DEFAULT_VIEW.items()
        ),
        "if(bbl > 0 AND bbl < 1e15 AND bbl = rint(bbl), string(try_cast(bbl AS bigint)), NULL) AS bbl",
    )


def decode_links(link_events: DataFrame) -> DataFrame:
    """Deduplicate the link log and return one decoded row per ``link_id``."""
    return decode_fragments(link_events.select("link_id", "fragment").distinct())


def resolve_links(links: DataFrame, bills: DataFrame) -> DataFrame:
    """Join each decoded link to its bill and add the property's marker colour and radius."""
    found = F.col("found")
    resolved = with_bill(
        links.select("link_id", "bbl", "zoom"),
        bills,
        "Address",
        "TaxBill",
        "EffectiveTaxRate",
    )
    return resolved.withColumns(
        {
            "colour": F.when(found, styles.rate_colour("EffectiveTaxRate")),
            "radius": F.when(found, styles.marker_radius("zoom", selected=found)),
        }
    )


def permalinks_encode(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN,
    zoom: float = permalinks.PROPERTY_ZOOM,
) -> DataFrame:
    """Build a permalink for each property that opens the map at its location."""
    fragment = permalinks.encode_fragment(
        "Latitude", "Longitude", zoom, "BoroughBlockLot"
    )
    return read_bills(spark, data_dir, config).select(
        "property_key", fragment.alias("fragment")
    )


def permalinks_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the map position and selected parcel of every opened link."""
    return decode_links(read_table(spark, data_dir, "permalinks"))


def permalink_to_bill(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Resolve every opened link to the property that it selects."""
    return resolve_links(
        permalinks_decode(spark, data_dir), read_bills(spark, data_dir, config)
    )
