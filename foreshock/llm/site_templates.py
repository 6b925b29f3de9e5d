"""Extract the main text of web pages by removing boilerplate shared across a site.

Each block element's subtree is hashed, and Spark counts how many of a host's pages contain each hash. A recurring
subtree is part of the template if it appears on nearly all pages, or if it occupies a *slot* (a layout position) that
mostly holds recurring subtrees, such as rotating ads. A stock sentence within an article's body meets neither
condition and is retained.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count_distinct,
    expr,
    inline,
    octet_length,
    when,
)
from xxhash import xxh3_64_intdigest

from foreshock.llm.frames import pack_rows, unpack_rows, expand_struct
from foreshock.llm.page_tree import Page
from foreshock.llm.tasks import apply_per_row
from foreshock.llm.urls import url_host
from foreshock.operators.joins import LookupTable
from foreshock.sources.workspace import materialize

MIN_PAGES = 4
MIN_SHARE = 0.01
SITE_WIDE_SHARE = 0.8
RECURRING_SLOT_SHARE = 0.5

# Sentinel subtree for the page itself, so that the same aggregation also counts pages per host.
WHOLE_PAGE = -1


def find_templates(
    pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE
) -> DataFrame:
    """Find template subtrees in ``pages`` (``url``, ``html``), returning ``host``, ``digest``, ``pages``, ``site_wide``.

    A subtree is recurring if it appears on at least ``min_pages`` pages and ``min_share`` of the host's pages. This
    caps a host's recurring subtrees at 1 / ``min_share`` times its average blocks per page. Pages with the same article
    count once, so duplicated articles are not mistaken for templates. No step collects a whole host in one task.
    """
    hashed = apply_per_row(
        _hash_page,
        "article bigint, subtrees array<struct<slot: bigint, digest: bigint>>",
        "html",
    )
    parsed = expand_struct(pages.select(url_host("url").alias("host"), "html"), hashed)
    subtrees = parsed.filter("host != ''").select("host", "article", inline("subtrees"))
    subtree_counts = subtrees.groupBy("host", "slot", "digest").agg(
        count_distinct("article").alias("pages")
    )
    # Rare subtrees are only needed as a total per slot.
    frequent = when(
        (col("pages") >= min_pages) & (col("slot") != WHOLE_PAGE), col("digest")
    ).alias("digest")
    counts = materialize(
        subtree_counts.groupBy("host", "slot", frequent).agg(
            F.sum("pages").alias("pages")
        )
    )

    hosts = counts.filter(f"slot = {WHOLE_PAGE} AND pages >= {min_pages}").selectExpr(
        "host", "pages AS host_pages"
    )
    row_bytes = 64 + octet_length("host")
    flagged = (
        LookupTable(hosts, row_bytes)
        .join_to(counts, ["host"], ["slot", "digest"], "inner")
        .selectExpr(
            "*",
            f"digest IS NOT NULL AND pages >= {SITE_WIDE_SHARE} * host_pages AS site_wide",
        )
    )
    slot_share = expr("sum(if(digest IS NULL, 0, pages)) / sum(pages) AS slot_share")
    slot_lookup = LookupTable(
        flagged.filter("NOT site_wide")
        .groupBy("host", "slot")
        .agg(slot_share)
        .filter("slot_share > 0"),
        row_bytes,
    )
    recurring = flagged.filter(
        f"digest IS NOT NULL AND pages >= {min_share} * host_pages"
    )
    templates = slot_lookup.join_to(recurring, ["host", "slot"], ["digest"]).filter(
        f"site_wide OR slot_share >= {RECURRING_SLOT_SHARE}"
    )
    return templates.select("host", "digest", "pages", "site_wide")


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Add each page's article ``text`` and its removed character counts, ``template_chars`` and ``furniture_chars``.

    Subtrees in ``templates`` (detected from ``pages`` by default) are removed first. Non-recurring boilerplate, such as
    reader comments or the menus of a host with few pages, is then removed where the markup identifies it. Character
    references are decoded, whitespace is collapsed, and blocks are joined by a space. Pages are parsed twice, which is
    cheaper than storing the parsed trees, and are not shuffled as long as the templates are small enough to broadcast.

    Null or empty HTML yields empty text. There is no limit on page length or depth, and malformed markup is tolerated.
    Ties in article length go to the first article, and all sections with identical headings are included. Pages without
    a host belong to no site. Duplicate rows get identical results and count once. Other columns pass through, including
    nulls. Empty input returns no rows.
    """
    templates = find_templates(pages) if templates is None else templates
    host_templates = templates.groupBy("host").agg(
        _concat_digests(collect_set("digest")).alias("recurring"),
        _concat_digests(collect_set(when(col("site_wide"), col("digest")))).alias(
            "site_wide"
        ),
    )
    lookup = LookupTable(
        host_templates, 64 + octet_length("host") + 2 * octet_length("recurring")
    )
    joined = lookup.join_to(
        pack_rows(pages, host=url_host("url"), html=col("html")),
        ["host"],
        ["row.url", "html"],
    )
    extracted = apply_per_row(
        _extract_page_text,
        "text string, template_chars bigint, furniture_chars bigint",
        "html",
        "recurring",
        "site_wide",
    )
    return unpack_rows(
        expand_struct(joined, extracted).drop("host", "html", "recurring", "site_wide")
    )


def _concat_digests(digests: Column) -> Column:
    """Join digests into one string, which is much cheaper to pass to Python than an array."""
    return array_join(digests.cast("array<string>"), " ")


def _hash_page(html: str | None) -> tuple[int, list[tuple[int, int]]]:
    page = Page(html or "")
    return xxh3_64_intdigest(page.main_text()[0].encode()) >> 1, [
        (WHOLE_PAGE, WHOLE_PAGE),
        *page.subtrees(),
    ]


def _extract_page_text(
    html: str | None, recurring: str | None, site_wide: str | None
) -> tuple[str, int, int]:
    return Page(html or "").main_text(
        *[set(map(int, (digests or "").split())) for digests in (recurring, site_wide)]
    )
