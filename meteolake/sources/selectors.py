"""Parse the index pages used to discover province and municipality codes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.functions.markup import element_texts, option_values, without_comments
from meteolake.functions.text import has_content, trimmed
from meteolake.runtime import repartition_for_parsing
from meteolake.schemas import MUNICIPALITY_CODE_LENGTH
from meteolake.sources.captures import SELECTOR_PAGES


def _with_codes(pages_df: DataFrame, html: Column, xml: Column) -> DataFrame:
    """Replace each page's body with an array of its distinct `codes` and deduplicate by page ID."""
    codes = F.when(F.col("fmt") == "html", html).when(F.col("fmt") == "xml", xml)
    listings_df = repartition_for_parsing(pages_df).withColumn(
        "codes", F.coalesce(F.array_distinct(codes), F.array())
    )
    return listings_df.drop("body").dropDuplicates([SELECTOR_PAGES.id])


def province_listings(pages_df: DataFrame) -> DataFrame:
    """Return the province index pages with their parsed `codes`."""
    body = F.col("body")
    provinces = element_texts(without_comments(body), "provincia")
    ids = F.flatten(
        F.transform(provinces, lambda province: element_texts(province, "id"))
    )
    return _with_codes(
        pages_df.filter(F.col("kind") == "provincias"),
        html=F.filter(option_values(body, "provincia_selector"), has_content),
        xml=F.transform(F.filter(ids, has_content), trimmed),
    )


def municipality_listings(pages_df: DataFrame) -> DataFrame:
    """Return each province's municipality index pages with their parsed `codes`."""
    body = F.col("body")
    links = F.filter(
        option_values(body, "localidades_selector"), lambda v: v.contains("-id")
    )
    ids = F.transform(
        F.regexp_extract_all(body, F.lit(r"(?is)<ID>(.*?)</ID>"), 1), trimmed
    )
    prefixed_ids = F.filter(ids, lambda text: text.rlike(r"(?is)\Aid."))
    return _with_codes(
        pages_df.filter(
            (F.col("kind") == "municipios") & F.col("provincia").isNotNull()
        ),
        html=F.transform(
            links, lambda link: F.right(link, F.lit(MUNICIPALITY_CODE_LENGTH))
        ),
        xml=F.transform(prefixed_ids, lambda text: F.substr(text, F.lit(3))),
    )


def extract_province_codes(listings_df: DataFrame) -> DataFrame:
    """Return distinct province codes per format, with the number of pages listing each."""
    codes_df = listings_df.select("fmt", F.explode("codes").alias("provincia"))
    return codes_df.groupBy("fmt", "provincia").agg(F.count("*").alias("n_pages"))


def extract_municipality_codes(listings_df: DataFrame) -> DataFrame:
    """Return distinct municipality codes per format and province, with their page counts."""
    codes_df = listings_df.select(
        "fmt", "provincia", F.explode("codes").alias("municipio")
    )
    return codes_df.groupBy("fmt", "provincia", "municipio").agg(
        F.count("*").alias("n_pages")
    )


def filter_empty_listings(listings_df: DataFrame) -> DataFrame:
    """Return pages with no codes, which indicate an error page or a layout change."""
    no_codes_df = listings_df.filter(F.size("codes") == 0).drop("codes")
    return no_codes_df.select(
        "*", SELECTOR_PAGES.arrival(), F.lit("no_codes").alias("reason")
    )
