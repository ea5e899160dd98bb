"""Queries that extract rows from the feed's JSON, XML and HTML payloads."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.functions.text import has_content
from meteolake.queries.workspace import Workspace
from meteolake.runtime import checkpoint
from meteolake.schemas import ARRIVAL
from meteolake.sources import bulletins, nested, payloads, selectors
from meteolake.sources.captures import (
    API_RESPONSES,
    FORECAST_DOCS,
    SELECTOR_PAGES,
    Captures,
)

log = logging.getLogger(__name__)


def explode_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode history responses into records with their outcome, date and non-empty field count."""
    parsed = payloads.parse_responses(Captures(spark, data_dir).read(API_RESPONSES))
    n_fields = F.array_size(F.filter(F.map_values("fields"), has_content))
    return payloads.explode_payloads(parsed).select(
        "response_id",
        "record_no",
        "dataset",
        "base",
        "outcome",
        F.col("fields")["fecha"].alias("fecha"),
        F.coalesce(n_fields, F.lit(0)).alias("n_fields"),
    )


def flatten_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each JSON response into one path-value row per leaf."""
    responses = Captures(spark, data_dir).read(API_RESPONSES)
    return nested.flatten_nested(responses, API_RESPONSES.id, "body")


def extract_forecast_days(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Extract one row per forecast document and day, quarantining documents with no days."""
    docs = Captures(spark, data_dir).read(FORECAST_DOCS)
    parsed = checkpoint(
        bulletins.parse_documents(docs).drop("body").dropDuplicates(["doc_id"])
    )
    control = Workspace(spark, work_dir).lake.control
    n_quarantined = control.quarantine(
        FORECAST_DOCS.name, bulletins.document_rejects(parsed)
    )
    log.info("%d documents give no forecast day", n_quarantined)
    return bulletins.extract_forecast_days(bulletins.usable_documents(parsed)).drop(
        ARRIVAL
    )


def salvage_broken_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the readable forecast days from truncated or malformed documents."""
    docs = Captures(spark, data_dir).read(FORECAST_DOCS)
    return bulletins.salvage_forecast_days(bulletins.parse_documents(docs)).drop(
        ARRIVAL
    )


def extract_province_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the province codes listed on the index pages, per format."""
    pages = Captures(spark, data_dir).read(SELECTOR_PAGES)
    return selectors.extract_province_codes(selectors.province_listings(pages))


def extract_municipality_codes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Extract municipality codes per province and format, quarantining pages that list none."""
    pages = Captures(spark, data_dir).read(SELECTOR_PAGES)
    listings = checkpoint(selectors.municipality_listings(pages))
    control = Workspace(spark, work_dir).lake.control
    n_quarantined = control.quarantine(
        SELECTOR_PAGES.name, selectors.filter_empty_listings(listings)
    )
    log.info("%d pages list no municipality", n_quarantined)
    return selectors.extract_municipality_codes(listings)
