"""Parsers for landed vendor responses. Failed or truncated responses yield no records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    lit,
    posexplode_outer,
    struct,
    transform,
    upper,
    when,
)

from finpanel.functions.dates import parse_iso_date
from finpanel.functions.parsing import (
    parse_double,
    json_array,
    parse_strict_json,
    json_number,
    json_text,
    with_pushdown_barrier,
)

HTTP_OK = 200


def _parse_json_body(responses: DataFrame) -> DataFrame:
    document = when(col("status") == HTTP_OK, parse_strict_json("body"))
    return responses.withColumn("document", document).drop("body")


def _parse_downloads(downloads: DataFrame, kind: str) -> DataFrame:
    filtered_df = downloads.filter(col("kind") == kind).withColumn(
        "ticker", upper("name")
    )
    return _parse_json_body(
        filtered_df.select("download_id", "ticker", "fetched_at", "status", "body")
    )


def parse_macro_responses(responses: DataFrame) -> DataFrame:
    """Replace each response body with ``records``, an array of ``(obs_date, value)`` structs."""

    def parse_observation(element: Column) -> Column:
        return struct(
            parse_iso_date(json_text(element, "$.date")).alias("obs_date"),
            parse_double(json_text(element, "$.value")).alias("value"),
        )

    records = transform(
        json_array(col("document"), "$.observations"), parse_observation
    )
    return _parse_json_body(responses).withColumn("records", records).drop("document")


def parse_cap_histories(downloads: DataFrame) -> DataFrame:
    """Parse each market-cap page into ``records``, an array of ``(date, market_cap)`` structs.

    A page is either a top-level JSON array or an object with the array under ``historical``.
    """

    def parse_record(element: Column) -> Column:
        return struct(
            parse_iso_date(json_text(element, "$.date")).alias("date"),
            json_number(element, "$.marketCap").alias("market_cap"),
        )

    document = col("document")
    elements = coalesce(json_array(document, "$.historical"), json_array(document, "$"))
    records = F.filter(
        transform(elements, parse_record), lambda record: record["date"].isNotNull()
    )
    return (
        _parse_downloads(downloads, "cap_history")
        .withColumn("records", records)
        .drop("document")
    )


def parse_share_info(downloads: DataFrame) -> DataFrame:
    """Extract market cap and shares outstanding from company responses, dropping those that have neither."""
    document = col("document")
    metrics = struct(
        json_number(document, "$.marketCap").alias("market_cap"),
        json_number(document, "$.sharesOutstanding").alias("shares"),
    )
    return (
        _parse_downloads(downloads, "share_info")
        .withColumn("figures", with_pushdown_barrier(metrics))
        .select("download_id", "ticker", "fetched_at", "figures.*")
        .dropna(how="all", subset=["market_cap", "shares"])
    )


def explode_records(parsed_df: DataFrame, *columns: str) -> DataFrame:
    """Return one row per record, with its zero-based ``position`` and the given response columns."""
    # With posexplode_outer, Spark does not infer a non-empty filter that would parse every body again.
    exploded_df = parsed_df.select(
        *columns, posexplode_outer("records").alias("position", "record")
    )
    return exploded_df.filter("position IS NOT NULL").select(
        *columns, "position", "record.*"
    )


def get_unusable_responses(parsed_df: DataFrame) -> DataFrame:
    """Return the responses that yielded no records, with a ``reason`` column."""
    reason = when(col("status") == HTTP_OK, "no_records").otherwise("failed")
    is_empty = coalesce(array_size("records"), lit(0)) == 0
    return parsed_df.filter(is_empty).drop("records").withColumn("reason", reason)
