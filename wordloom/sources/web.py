"""Web corpora from stored page fetches.

``page_fetches`` holds HTTP fetches of blog pages (article pages under
``/p/``, listing pages under ``/archive/``); ``sites`` names each blog's root
URL and the class tokens of its listing entries and date containers. Pages
are parsed once each, inside ``mapInPandas`` tasks, by the small tree builder
of ``wordloom.functions.html``; everything else (choosing fetches, joining to
sites and links, parsing dates, merging batches) is DataFrame work.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordloom.functions import html as H
from wordloom.functions.dates import parse_day_first
from wordloom.session import bounded_broadcast, fresh_path, ship_package, write_table, written_broadcast

PAGE_FETCHES_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("html", T.StringType()),
    ]
)
SITES_SCHEMA = T.StructType(
    [
        T.StructField("site_id", T.LongType()),
        T.StructField("host", T.StringType()),
        T.StructField("root_url", T.StringType()),
        T.StructField("listing_class", T.StringType()),
        T.StructField("date_class", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("added_at", T.TimestampType()),
    ]
)

PARSED_SCHEMA = "fetch_id long, url string, paragraphs array<string>, links array<string>, spans array<string>"

# Scheme, '://' and host of an absolute URL.
ROOT_PATTERN = r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)"


def read_page_fetches(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PAGE_FETCHES_SCHEMA).parquet(path)


def read_sites(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SITES_SCHEMA).parquet(path)


def url_root(url: F.Column) -> F.Column:
    return F.regexp_extract(url, ROOT_PATTERN, 1)


def successful(fetches: DataFrame) -> DataFrame:
    """Distinct fetches with status 200 and a body (copies share a fetch_id)."""
    return fetches.where((F.col("status") == 200) & F.col("html").isNotNull()).dropDuplicates(["fetch_id"])


def articles(fetches: DataFrame) -> DataFrame:
    return successful(fetches).where(F.col("url").contains("/p/"))


def archives(fetches: DataFrame) -> DataFrame:
    return successful(fetches).where(F.col("url").contains("/archive/"))


def with_site(pages: DataFrame, sites: DataFrame) -> DataFrame:
    """Attach the site whose root URL (without a trailing '/') starts the page
    URL, with the first class token of its listing and date classes. The
    fixed, size-checked sites table is broadcast and joined on the URL root."""
    site_keys = sites.select(
        F.regexp_replace("root_url", "/+$", "").alias("_root"),
        F.get(F.split(F.trim("listing_class"), r"\s+"), 0).alias("listing_token"),
        F.get(F.split(F.trim("date_class"), r"\s+"), 0).alias("date_token"),
    )
    return pages.withColumn("_root", url_root(F.col("url"))).join(bounded_broadcast(site_keys), "_root", "left").drop(
        "_root"
    )


def _parse_pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        paragraphs, links, spans = [], [], []
        for html, listing, date in zip(batch["html"], batch["listing_token"], batch["date_token"]):
            root = H.parse(html or "")
            paragraphs.append(H.paragraphs(root))
            links.append(H.links_below(root, listing, 3) if isinstance(listing, str) and listing else [])
            spans.append(H.spans_in(root, date) if isinstance(date, str) and date else [])
        yield pd.DataFrame(
            {
                "fetch_id": batch["fetch_id"],
                "url": batch["url"],
                "paragraphs": paragraphs,
                "links": links,
                "spans": spans,
            }
        )


def parse_pages(pages: DataFrame, sites: DataFrame) -> DataFrame:
    """Parse each page once: ``fetch_id, url, paragraphs, links, spans``.

    ``paragraphs`` holds the text of every ``p`` element, ``links`` the hrefs
    three levels below the site's listing entries, ``spans`` the text of the
    spans inside the site's date containers, all in document order.
    """
    ship_package(pages.sparkSession)
    keyed = with_site(pages.select("fetch_id", "url", "html"), sites)
    return keyed.select("fetch_id", "url", "html", "listing_token", "date_token").mapInPandas(
        _parse_pages, PARSED_SCHEMA
    )


def extract_links(fetches: DataFrame, sites: DataFrame) -> DataFrame:
    """Post links of stored archive pages: ``fetch_id, url, pos, href``."""
    parsed = parse_pages(archives(fetches), sites)
    return parsed.select("fetch_id", "url", F.posexplode("links").alias("pos", "href")).select(
        "fetch_id", "url", (F.col("pos") + 1).cast("int").alias("pos"), "href"
    )


def resolve_links(links: DataFrame) -> DataFrame:
    """``link`` = root of the page URL concatenated with ``href`` as given."""
    return links.select("fetch_id", "pos", "href", F.concat(url_root(F.col("url")), F.col("href")).alias("link"))


def follow_links(resolved: DataFrame, fetches: DataFrame) -> DataFrame:
    """Each resolved link with every stored successful fetch of exactly that URL."""
    targets = successful(fetches).select(F.col("url").alias("link"), F.col("fetch_id").alias("target_fetch_id"))
    return resolved.join(targets, "link").select("fetch_id", "pos", "link", "target_fetch_id")


def latest_successful(fetches: DataFrame) -> DataFrame:
    """Per URL, the successful fetch with the latest fetched_at (ties: larger fetch_id)."""
    ok = successful(fetches)
    return ok.groupBy("url").agg(
        F.max_by("fetch_id", F.struct("fetched_at", "fetch_id")).alias("target_fetch_id")
    )


def archive_link_crawl(fetches: DataFrame, sites: DataFrame) -> DataFrame:
    """Distinct (source_url, href) of archive pages with the resolved link,
    whether a stored successful fetch exists and the latest such fetch."""
    links = extract_links(fetches, sites)
    distinct = links.select(
        F.col("url").alias("source_url"), "href", F.concat(url_root(F.col("url")), F.col("href")).alias("link")
    ).distinct()
    latest = latest_successful(fetches).withColumnRenamed("url", "link")
    return distinct.join(latest, "link", "left").select(
        "source_url", "href", "link", F.col("target_fetch_id").isNotNull().alias("found"), "target_fetch_id"
    )


def _list_entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [
            (url, pos, *entry)
            for url, html, listing in zip(batch["url"], batch["html"], batch["listing_token"])
            for pos, entry in enumerate(H.entries(H.parse(html), listing), 1)
        ]
        yield pd.DataFrame(rows, columns=["url", "pos", "title", "href", "teaser"], dtype=object)


def archive_listing(fetches: DataFrame, sites: DataFrame) -> DataFrame:
    """Table of contents of the stored archive pages: ``url, pos, title, href, teaser``.

    One row per listing entry of each page's latest successful fetch, also
    for entries without a link or teaser, which have nulls instead. Fetches
    are chosen by their narrow columns, so superseded pages aren't shuffled.
    """
    ship_package(fetches.sparkSession)
    latest = latest_successful(fetches.where(F.col("url").contains("/archive/"))).withColumnRenamed("target_fetch_id", "fetch_id")
    pages = archives(fetches.join(written_broadcast(latest, "latest-archives"), ["url", "fetch_id"], "left_semi"))
    listed = with_site(pages, sites).where("listing_token != ''").select("url", "html", "listing_token")
    return listed.mapInPandas(_list_entries, "url string, pos int, title string, href string, teaser string")


def extract_paragraph_text(fetches: DataFrame, sites: DataFrame) -> DataFrame:
    """``fetch_id, url, text``: the text of every ``p`` joined by one space."""
    parsed = parse_pages(successful(fetches), sites)
    return parsed.select("fetch_id", "url", F.array_join("paragraphs", " ").alias("text"))


def extract_date_spans(fetches: DataFrame, sites: DataFrame) -> DataFrame:
    """``fetch_id, pos, value``: spans inside the date containers of article pages."""
    parsed = parse_pages(articles(fetches), sites)
    return parsed.select("fetch_id", F.posexplode("spans").alias("pos", "value")).select(
        "fetch_id", (F.col("pos") + 1).cast("int").alias("pos"), "value"
    )


def parse_dates(values: DataFrame, col: str = "value") -> DataFrame:
    """Distinct values with their day-first date (NULL when unreadable)."""
    return values.select(col).distinct().withColumn("date", parse_day_first(F.col(col)))


def _latest_articles(fetches: DataFrame) -> DataFrame:
    ok = articles(fetches)
    best = ok.groupBy("url").agg(
        F.max_by(F.struct("fetch_id", "fetched_at", "html"), F.struct("fetched_at", "fetch_id")).alias("b")
    )
    return best.select("url", "b.fetch_id", "b.fetched_at", "b.html")


def web_corpus_rows(fetches: DataFrame, sites: DataFrame) -> DataFrame:
    """One row per article URL from its latest successful fetch, with the
    fetch's id and time kept for later merges: ``url, date, text, fetch_id,
    fetched_at``. Only the chosen fetch of each URL is parsed."""
    latest = _latest_articles(fetches)
    parsed = parse_pages(latest, sites)
    body = parsed.select(
        "fetch_id",
        F.array_join("paragraphs", " ").alias("text"),
        parse_day_first(F.get(F.col("spans"), 0)).alias("date"),
    )
    return latest.select("url", "fetch_id", "fetched_at").join(body, "fetch_id").select(
        "url", "date", "text", "fetch_id", "fetched_at"
    )


def write_web_corpus(fetches: DataFrame, sites: DataFrame, path: str | None = None) -> DataFrame:
    """Write the web corpus table keyed by url and return it read back."""
    target = path or fresh_path(fetches.sparkSession, "web-corpus")
    return write_table(web_corpus_rows(fetches, sites).repartitionByRange("url").sortWithinPartitions("url"), target)


def web_corpus_upsert(stored: DataFrame, batch: DataFrame, sites: DataFrame, path: str | None = None) -> DataFrame:
    """Merge a batch of fetches into a stored web corpus table.

    The batch's latest successful article fetch per URL competes with the
    stored row by (fetched_at, fetch_id); the newer one wins, so failed
    fetches never remove an article, an older fetch changes nothing and the
    same batch applied twice gives the same table. Only the batch's winning
    fetches are parsed. The merged table is written to a new folder.
    """
    incoming = web_corpus_rows(batch, sites)
    both = stored.select("url", "date", "text", "fetch_id", "fetched_at").unionByName(incoming)
    merged = both.groupBy("url").agg(
        F.max_by(F.struct("date", "text", "fetch_id", "fetched_at"), F.struct("fetched_at", "fetch_id")).alias("b")
    )
    rows = merged.select("url", "b.date", "b.text", "b.fetch_id", "b.fetched_at")
    target = path or fresh_path(stored.sparkSession, "web-corpus")
    return write_table(rows.repartitionByRange("url").sortWithinPartitions("url"), target)


def fetch_rejects(fetches: DataFrame) -> DataFrame:
    """Fetches the web corpus does not use: ``fetch_id, reason, copies``.

    Extra copies of a row are ``repeat_row``; of the kept copy, the first
    reason that applies: ``failed`` (status not 200 or no body),
    ``not_article`` (no '/p/' in the URL), ``superseded`` (a later successful
    fetch of the same URL exists).
    """
    per_id = fetches.groupBy("fetch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max("url").alias("url"),
        F.max("status").alias("status"),
        F.max(F.col("html").isNotNull()).alias("has_html"),
        F.max("fetched_at").alias("fetched_at"),
    )
    repeats = per_id.where(F.col("rows") > 1).select(
        "fetch_id", F.lit("repeat_row").alias("reason"), (F.col("rows") - 1).alias("copies")
    )
    ok = (F.col("status") == 200) & F.col("has_html")
    latest = (
        per_id.where(ok & F.col("url").contains("/p/"))
        .groupBy("url")
        .agg(F.max_by("fetch_id", F.struct("fetched_at", "fetch_id")).alias("_latest"))
    )
    reason = (
        F.when(~ok, F.lit("failed"))
        .when(~F.col("url").contains("/p/"), F.lit("not_article"))
        .when(F.col("fetch_id") != F.col("_latest"), F.lit("superseded"))
    )
    kept = per_id.join(latest, "url", "left").select(
        "fetch_id", reason.alias("reason"), F.lit(1).cast("long").alias("copies")
    )
    return repeats.unionByName(kept.where(F.col("reason").isNotNull()))
