"""Extract links and values from the HTML replies in the request log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    least,
    lit,
    nullifzero,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from foreshock.functions import replies
from foreshock.functions.replies import (
    as_amount,
    as_integer,
    contains,
    extract_first_value,
    extract_nth_value,
    count_occurrences,
)
from foreshock.functions.text import parse_as
from foreshock.operators.ordering import latest, running_sorted
from foreshock.operators.requests import (
    REQUEST_KEYS,
    THREAD_ORDER,
    deduplicate_requests,
)

MISSING_VALUE = -1
FIRST_PAGE = 0

# A list page links to the previous and the next page; any other pagination link is a duplicate.
PAGING_CHOICES = 2


def image_links(log_df: DataFrame) -> DataFrame:
    """Return one row per image that a client has to fetch for a reply."""
    images = deduplicate_requests(
        log_df, posexplode(replies.extract_image_sources()).alias("index", "src")
    )
    return images.select(*REQUEST_KEYS, (col("index") + 1).alias("position"), "src")


def parse_reply_values(log_df: DataFrame) -> DataFrame:
    """Parse the user ids, maximum quantity and minimum bid from each reply: -1 if missing, null if not numeric."""
    field_specs = {
        "user_id": (replies.USER_KEY, as_integer),
        "to_user": (replies.TO_USER_KEY, as_integer),
        "form_to_user": (replies.FORM_TO_USER_KEY, as_integer),
        "max_qty": (replies.MAX_QUANTITY_KEY, as_integer),
        "min_bid": (replies.MIN_BID_KEY, as_amount),
    }
    parsed_cols = [
        when(contains(key), parser(extract_first_value(key)))
        .otherwise(MISSING_VALUE)
        .alias(name)
        for name, (key, parser) in field_specs.items()
    ]
    return deduplicate_requests(log_df, *parsed_cols)


def sample_links(log_df: DataFrame, seed: int = 0) -> DataFrame:
    """Sample one item link and one pagination link per reply.

    Sampling hashes the request key, so it is deterministic across task retries and reruns.
    """

    def sample_index(key: str, num_choices: Column) -> Column:
        return (
            pmod(xxhash64(*REQUEST_KEYS, lit(key), lit(seed)), nullifzero(num_choices))
            + 1
        ).cast("int")

    def extract_sampled_value(index_col: str, key: str, default: int) -> Column:
        return when(col(index_col).isNull(), default).otherwise(
            as_integer(extract_nth_value(key, index_col))
        )

    link_counts = {
        "item_links": count_occurrences(replies.ITEM_KEY),
        "page_links": count_occurrences(replies.PAGE_KEY),
    }
    sampled_df = log_df.withColumns(link_counts).withColumns(
        {
            "item_pick": sample_index(replies.ITEM_KEY, col("item_links")),
            "page_pick": sample_index(
                replies.PAGE_KEY, least("page_links", lit(PAGING_CHOICES))
            ),
        }
    )
    item_id = extract_sampled_value("item_pick", replies.ITEM_KEY, MISSING_VALUE).alias(
        "item_id"
    )
    page = extract_sampled_value("page_pick", replies.PAGE_KEY, FIRST_PAGE).alias(
        "page"
    )
    return deduplicate_requests(
        sampled_df, "item_links", "page_links", "item_pick", item_id, "page_pick", page
    )


def forward_fill_ids(log_df: DataFrame) -> DataFrame:
    """Forward-fill item and user ids within each thread, flagging values filled from an earlier reply."""
    keys = {"item": replies.ITEM_KEY, "user": replies.USER_KEY}
    parsed_ids = [
        parse_as(extract_first_value(key), r"\d+", "int").alias(f"own_{name}")
        for name, key in keys.items()
    ]
    requests = deduplicate_requests(log_df, "thread_id", "ts", *parsed_ids)
    filled_df = running_sorted(
        requests,
        ["thread_id"],
        THREAD_ORDER,
        **{name: latest(f"own_{name}") for name in keys},
    )
    output_cols = []
    for name in keys:
        output_cols.append(coalesce(name, lit(MISSING_VALUE)).alias(f"{name}_id"))
        output_cols.append(
            (col(name).isNotNull() & col(f"own_{name}").isNull()).alias(
                f"{name}_carried"
            )
        )
    return filled_df.select(*REQUEST_KEYS, *output_cols)
