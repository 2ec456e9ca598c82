"""Extraction jobs over captured portal pages.

Pages are parsed once, in Python workers, by :func:`parse_captures`, which drops
the HTML and keeps compact fields. Everything after that is Spark: cards and
links, the pager, the listing walk, page quality flags, the choice of capture
per bid with its fallback URL, vendor tables, results and the assembly of
nested records.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenderlens.functions import html_pages
from tenderlens.functions.text import strip_unicode
from tenderlens.operators.ordered import running_sum
from tenderlens.operators.skew import join_group_stats, spread_for_cpu

# The page parser is plain Python; ship it with each task so executors need not
# have this package installed.
cloudpickle.register_pickle_by_value(html_pages)



@dataclass(frozen=True)
class Portal:
    """The address of the portal whose pages were captured."""

    base: str = "https://bids.tenderportal.example"

    @property
    def host(self) -> str:
        return self.base.split("://", 1)[-1]

    @property
    def domain(self) -> str:
        """The host without its first label; the portal's login and home pages lie there too."""
        return self.host.split(".", 1)[-1]


PORTAL = Portal()
RESULT_VIEW = "getBidResultView"
ALTERNATE_VIEW = "getSinglePacketResultView"
RESULT_PATH = "/bidding/bid/" + RESULT_VIEW + "/"
DEFAULT_TARGET_COUNT = 30

# Lowercased page text that shows a bid result or evaluation page.
BID_CONTENT_MARKERS = [
    "collapseone", "collapsetwo", "collapsethree", "seller", "vendor", "bidder",
    "financial evaluation", "technical evaluation", "bid_price", "bid-result",
]
# URL parts of a detail page the crawler accepts.
DETAIL_URL_KEYWORDS = [
    "getBidResultView", "getSinglePacketResultView", "showbidDocument", "evaluation",
    "bidding/bid", "buyer-bid",
]
# What a page path may not be for a valid detail page.
NON_DETAIL_PATHS = ["", "dashboard", "home"]

_CARD = T.StructType(
    [T.StructField("card_pos", T.IntegerType())]
    + [T.StructField(f, T.StringType()) for f in
       ("bid_id", "href", "title", "quantity", "buyer", "start_date", "end_date")]
)
_CELL = T.StructType([T.StructField(f, T.StringType()) for f in ("text", "cid", "span_first", "bid_price")])
CAPTURE_COLUMNS = ["seq", "crawl_id", "kind", "url", "final_url", "fetched_at"]
#: What is kept of a page.
PAGE_FIELDS = T.StructType(
    [
        T.StructField("failed", T.BooleanType()),
        T.StructField("has_bid_content", T.BooleanType()),
        T.StructField("challenge", T.BooleanType()),
        T.StructField("n_cards", T.IntegerType()),
        T.StructField("cards", T.ArrayType(_CARD)),
        T.StructField("mentions_awarded", T.BooleanType()),
        T.StructField("has_pager", T.BooleanType()),
        T.StructField("current_text", T.StringType()),
        T.StructField("page_links", T.ArrayType(T.StringType())),
        T.StructField("has_span_next", T.BooleanType()),
        T.StructField("has_a_next", T.BooleanType()),
        T.StructField("result_date", T.StringType()),
        T.StructField("panel", T.StringType()),
        T.StructField("headers", T.ArrayType(T.StringType())),
        T.StructField("rows", T.ArrayType(T.ArrayType(_CELL))),
        T.StructField("error", T.StringType()),
    ]
)


def fetched(col: Column) -> Column:
    return col.isNotNull() & (col != "")


def parse_captures(captures: DataFrame) -> DataFrame:
    """Every capture with the fields of its page instead of the HTML, which is read once.

    A failed fetch (null or empty HTML) has ``failed`` set and no fields. A page that cannot
    be parsed gives a row with ``error`` set instead of failing the task.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    rows = spread_for_cpu(captures.select(*CAPTURE_COLUMNS, "html"))
    schema = T.StructType([*rows.drop("html").schema.fields, *PAGE_FIELDS.fields])
    parse = functools.partial(
        html_pages.parse_arrow_batches, schema=to_arrow_schema(PAGE_FIELDS), markers=BID_CONTENT_MARKERS
    )
    return rows.mapInArrow(parse, schema)


def capture_store(captures: DataFrame, portal: Portal = PORTAL) -> DataFrame:
    """Every capture without its HTML: the crawler's checks plus the parsed fields.

    This compact table is what all later extraction steps read.
    """
    url = F.col("final_url")
    path = F.regexp_replace(F.substring_index(url, portal.host, -1), "^/+|/+$", "")
    at_home = url.contains(portal.domain) & ~url.contains(portal.host)
    checks = {
        "valid_detail_url": url.contains(portal.host) & ~path.isin(NON_DETAIL_PATHS) & _contains_any(url, DETAIL_URL_KEYWORDS),
        "login_redirect": url.contains("sso." + portal.domain) | at_home,
        "home_redirect": url.contains("auth/logout") | (at_home & ~url.contains("fulfilment") & ~url.contains("sso")),
    }
    return parse_captures(captures).withColumns({name: F.coalesce(check, F.lit(False)) for name, check in checks.items()})


# Listing pages ------------------------------------------------------------------

def extract_listing_cards(parsed: DataFrame) -> DataFrame:
    """One row per card with a non-blank id, in page order."""
    listing = parsed.where(F.col("kind") == "listing")
    cards = listing.select("seq", "crawl_id", F.explode("cards").alias("c"))
    return cards.where(F.col("c.bid_id") != "").select(
        "seq", "crawl_id", "c.card_pos", "c.bid_id", "c.href", "c.title", "c.quantity", "c.buyer",
        "c.start_date", "c.end_date",
    )


def _all_digits(col: Column) -> Column:
    return col.rlike("^[0-9]+$")


def resolve_bid_urls(cards: DataFrame, portal: Portal = PORTAL) -> DataFrame:
    """Absolute bid links, numeric id, result page, its alternate and the fetch target."""
    href, base = F.col("href"), portal.base
    bid_url = (
        F.when(href.isNull() | (href == ""), F.lit(""))
        .when(href.startswith("/"), F.concat(F.lit(base), href))
        .when(href.startswith("http"), href)
        .otherwise(F.concat(F.lit(base + "/"), href))
    )
    last = F.substring_index(F.regexp_replace(F.col("bid_url"), "/+$", ""), "/", -1)
    numeric_id = F.when(_all_digits(last), last).otherwise(F.lit(""))
    result_url = F.when(F.col("numeric_id") != "", F.concat(F.lit(base + RESULT_PATH), F.col("numeric_id"))).otherwise(
        F.lit("")
    )
    return (
        cards.withColumn("bid_url", bid_url)
        .withColumn("numeric_id", numeric_id)
        .withColumn("result_url", result_url)
        .withColumn("alt_url", F.replace(F.col("result_url"), F.lit(RESULT_VIEW), F.lit(ALTERNATE_VIEW)))
        .withColumn("target_url", F.when(F.col("result_url") != "", F.col("result_url")).otherwise(F.col("bid_url")))
    )


def _pager_columns() -> dict[str, Column]:
    cur, pager = F.col("current_text"), F.col("has_pager")
    current = F.when(cur.isNotNull() & _all_digits(cur), cur.try_cast("long"))
    numbers = F.transform(F.filter("page_links", lambda t: _all_digits(t)), lambda t: t.try_cast("long"))
    columns = {
        "current_page": F.when(pager, F.coalesce(current, F.lit(1))).otherwise(F.lit(1)).cast("long"),
        "total_pages": F.when(pager, F.greatest(F.coalesce(F.array_max(numbers), F.lit(1)), F.lit(1))).otherwise(F.lit(1)).cast("long"),
        "has_next": pager & ~F.col("has_span_next"),
        "has_next_link": pager & F.col("has_a_next"),
    }
    return {name: column.alias(name) for name, column in columns.items()}


def extract_pagination(parsed: DataFrame) -> DataFrame:
    """Per listing page with HTML: current page, claimed total, next-page markers."""
    listing = parsed.where((F.col("kind") == "listing") & ~F.col("failed"))
    return listing.select("seq", "crawl_id", *_pager_columns().values())


def listing_pages(parsed: DataFrame) -> DataFrame:
    """Per listing capture: valid cards in page order, and whether the walk may go on.

    A failed fetch is a page with no card.
    """
    listing = parsed.where(F.col("kind") == "listing")
    cards = F.coalesce(F.col("cards"), F.array().cast(T.ArrayType(_CARD)))
    valid = F.filter(cards, lambda c: c["bid_id"] != "")
    pager = _pager_columns()
    return (
        listing.select(
            "seq", "crawl_id", valid.alias("valid_cards"), F.col("error").isNotNull().alias("unread"),
            pager["has_next"], pager["has_next_link"],
        )
        .withColumn("page_cards", F.size("valid_cards").cast("long"))
        .fillna(False, ["has_next", "has_next_link"])
    )


def walk_listings(parsed: DataFrame, target_count: int | None = DEFAULT_TARGET_COUNT) -> DataFrame:
    """The crawler's walk of each crawl's listing pages in seq order.

    A page that could not be parsed is passed over (see ``unreadable_pages``). A page with no
    card ends the walk and adds nothing; a page whose pager offers
    no next page ends it after its cards; so does reaching ``target_count``
    cards (``None`` for no limit). Returns the visited pages with the running
    card count and ``ends``, true on the page that ended the walk.
    """
    pages = listing_pages(parsed)
    with_cum = running_sum(
        pages, ["crawl_id"], ["seq"], F.col("seq"), "page_cards", "cards_through"
    )
    ends = (F.col("page_cards") == 0) | ~F.col("has_next") | ~F.col("has_next_link")
    if target_count is not None:
        ends = ends | (F.col("cards_through") >= target_count)
    marked = with_cum.withColumn("ends", ends & ~F.col("unread")).drop("unread")
    stop = marked.groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("_pages"), F.min(F.when(F.col("ends"), F.col("seq"))).alias("_stop_seq")
    )
    visited = join_group_stats(marked, stop, ["crawl_id"], "_pages", ["seq"]).where(
        F.col("_stop_seq").isNull() | (F.col("seq") <= F.col("_stop_seq"))
    )
    return visited.drop("_pages", "_stop_seq")


def unreadable_pages(parsed: DataFrame) -> DataFrame:
    """Captures that could not be parsed, with the error, so that none is lost unnoticed."""
    return parsed.where(F.col("error").isNotNull()).select("seq", "crawl_id", "kind", "url", "error")


def take_listings(parsed: DataFrame, target_count: int | None = DEFAULT_TARGET_COUNT) -> DataFrame:
    """The first ``target_count`` cards of each crawl's walk, ranked from 1."""
    pages = walk_listings(parsed, target_count)
    cards = pages.select(
        "crawl_id", "seq", (F.col("cards_through") - F.col("page_cards")).alias("_before"),
        F.posexplode("valid_cards").alias("_i", "c"),
    )
    ranked = cards.select(
        "crawl_id", (F.col("_before") + F.col("_i") + 1).cast("long").alias("rank"), "seq",
        F.col("c.card_pos").alias("card_pos"), F.col("c.bid_id").alias("bid_id"), "c",
    )
    if target_count is not None:
        ranked = ranked.where(F.col("rank") <= target_count)
    return ranked


def crawl_walk_summary(parsed: DataFrame) -> DataFrame:
    """Per crawl: listing pages captured, pages walked, cards kept and why the walk stopped."""
    listing = parsed.where(F.col("kind") == "listing").groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("listing_pages")
    )
    walk = walk_listings(parsed, None).groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("pages_walked"),
        F.sum("page_cards").alias("cards_walked"),
        F.max_by(F.struct("page_cards", "has_next", "has_next_link", "ends"), "seq").alias("_last"),
    )
    last = F.col("_last")
    reason = (
        F.when(last["ends"] & (last["page_cards"] == 0), "empty_page")
        .when(last["ends"], "no_next")
        .otherwise("end_of_captures")
    )
    joined = listing.join(walk, "crawl_id", "left")
    return joined.select(
        "crawl_id", "listing_pages",
        F.coalesce("pages_walked", F.lit(0)).cast("long").alias("pages_walked"),
        F.coalesce("cards_walked", F.lit(0)).cast("long").alias("cards_walked"),
        F.coalesce(reason, F.lit("empty_page")).alias("stop_reason"),
    )


def filter_awarded_pages(parsed: DataFrame) -> DataFrame:
    """Listing pages with at least one card and 'awarded' in their text."""
    return parsed.where(
        (F.col("kind") == "listing") & ~F.col("failed") & (F.col("n_cards") > 0) & F.col("mentions_awarded")
    ).select("seq", "crawl_id", "url", F.col("n_cards").cast("long").alias("n_cards"))


# Page quality flags ---------------------------------------------------------------

def _contains_any(col: Column, parts) -> Column:
    out = F.lit(False)
    for p in parts:
        out = out | col.contains(p)
    return out


def classify_captures(store: DataFrame) -> DataFrame:
    """The crawler's five checks on every capture."""
    return store.select(
        "seq", "has_bid_content", "valid_detail_url", "login_redirect", "home_redirect", "challenge"
    )


def latest_detail_captures(store: DataFrame) -> DataFrame:
    """Per detail URL, its capture with the greatest seq, with its flags."""
    detail = store.where(F.col("kind") == "detail")
    cap = F.struct("seq", "failed", "has_bid_content", "challenge", "valid_detail_url")
    return detail.groupBy("url").agg(F.max_by(cap, "seq").alias("cap"))


def choose_captures(resolved: DataFrame, latest: DataFrame) -> DataFrame:
    """Per card: the capture that gives its result and the one that gives its evaluations.

    A card's page is its target URL. If that failed or shows no bid, the alternate of its
    result page takes its place; so it does for the evaluations if the page was redirected
    off the bid. Both URLs are looked up in one join that splits URLs many cards point at.
    """
    roles = F.array(*[F.struct(F.lit(r).alias("role"), F.col(f"{r}_url").alias("url")) for r in ("target", "alt")])
    lookups = resolved.select("seq", "card_pos", F.inline(roles)).where(F.col("url") != "")
    refs = lookups.groupBy("url").agg(F.count(F.lit(1)).alias("_refs"))
    stats = refs.join(latest, "url", "left")
    found = join_group_stats(lookups, stats, ["url"], "_refs", ["seq", "card_pos", "role"])
    per_card = found.groupBy("seq", "card_pos").agg(
        *[F.max(F.when(F.col("role") == r, F.col("cap"))).alias(r) for r in ("target", "alt")]
    )

    def failed(cap: Column) -> Column:
        return cap.isNull() | cap["failed"]

    def kept(cap: Column) -> Column:
        return ~failed(cap) & ~cap["challenge"] & cap["valid_detail_url"]

    target, alt = F.col("target"), F.col("alt")
    has_alternate = F.col("result_url").contains(RESULT_VIEW)
    switch = (failed(target) | ~target["has_bid_content"]) & has_alternate
    c = resolved.join(per_card, ["seq", "card_pos"], "left").withColumn("_switch", switch)
    c = c.withColumn("_used", F.when(F.col("_switch"), alt).otherwise(target))
    used = F.col("_used")
    retry = ~F.col("_switch") & has_alternate & ~failed(used) & ~used["challenge"] & ~used["valid_detail_url"]
    return c.select(
        "seq", "card_pos", "bid_id",
        F.when(F.col("_switch") | retry, F.col("alt_url")).otherwise(F.col("result_url")).alias("result_url"),
        F.when(~failed(used), used["seq"]).cast("long").alias("result_seq"),
        F.when(kept(used), used["seq"]).when(retry & kept(alt), alt["seq"]).cast("long").alias("eval_seq"),
    )


# Detail pages -----------------------------------------------------------------------

_ROLE_WORDS = [
    ("name", ["seller", "vendor", "bidder"]),
    ("price", ["price", "value", "quote"]),
    ("rank", ["rank"]),
    ("status", ["status"]),
]


def _role(header: Column) -> Column:
    h = F.lower(header)
    expr = None
    for role, words in _ROLE_WORDS:
        cond = _contains_any(h, words)
        expr = F.when(cond, F.lit(role)) if expr is None else expr.when(cond, F.lit(role))
    return expr


def _last_index(roles: Column, role: str) -> Column:
    return F.array_max(F.transform(roles, lambda r, i: F.when(r == role, i)))


def _column_roles() -> list[Column]:
    roles = F.transform("headers", _role)
    return [_last_index(roles, r).cast("int").alias(f"{r}_col") for r, _ in _ROLE_WORDS]


def _vendor_tables(parsed: DataFrame) -> DataFrame:
    return parsed.where((F.col("kind") == "detail") & F.col("panel").isNotNull())


def locate_vendor_tables(parsed: DataFrame) -> DataFrame:
    """Per detail page with a vendor table: its panel, headers and column roles."""
    return _vendor_tables(parsed).select("seq", "panel", "headers", *_column_roles())


def _cell(cells: Column, idx: Column) -> Column:
    return F.when(idx.isNotNull(), F.get(cells, idx))


def extract_evaluations(parsed: DataFrame) -> DataFrame:
    """Every named vendor row of each detail page's vendor table, in table order."""
    tables = _vendor_tables(parsed).select("seq", "rows", *_column_roles())
    rows = tables.select(
        "seq", "name_col", "price_col", "rank_col", "status_col",
        F.posexplode("rows").alias("row_pos", "cells"),
    ).where(F.size("cells") >= 2)
    name_cell = _cell(F.col("cells"), F.col("name_col"))
    raw = F.coalesce(name_cell["cid"], name_cell["span_first"], name_cell["text"])
    cut = F.substring_index(F.substring_index(F.substring_index(raw, "(", 1), "\n", 1), "\r", 1)
    name = strip_unicode(cut)
    price_cell = _cell(F.col("cells"), F.col("price_col"))
    out = rows.select(
        "seq", F.col("row_pos").cast("int").alias("row_pos"),
        name.alias("vendor_name"),
        F.coalesce(price_cell["bid_price"], price_cell["text"], F.lit("")).alias("vendor_price"),
        F.coalesce(_cell(F.col("cells"), F.col("rank_col"))["text"], F.lit("")).alias("vendor_rank"),
        F.coalesce(_cell(F.col("cells"), F.col("status_col"))["text"], F.lit("")).alias("status_flag"),
    )
    return out.where(F.col("vendor_name").isNotNull() & (F.col("vendor_name") != ""))


def extract_results(parsed: DataFrame, evaluations: DataFrame) -> DataFrame:
    """Per detail page: result date, the last L1 row as winner, and the bidder count."""
    is_l1 = F.upper(F.col("vendor_rank")) == "L1"
    per_page = evaluations.groupBy("seq").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max(F.when(is_l1, F.struct("row_pos", "vendor_name", "vendor_price"))).alias("_w"),
    )
    pages = parsed.where((F.col("kind") == "detail") & ~F.col("failed")).select("seq", "result_date")
    joined = pages.join(per_page, "seq", "left")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    return joined.select(
        "seq", F.coalesce("result_date", F.lit("")).alias("result_date"),
        F.coalesce(F.col("_w.vendor_name"), F.lit("")).alias("winner_name"),
        F.coalesce(F.col("_w.vendor_price"), F.lit("")).alias("winner_price"),
        n.alias("num_bidders"), n.alias("total_participants"),
    )


# Assembly --------------------------------------------------------------------------

def walked_cards(parsed: DataFrame, portal: Portal = PORTAL) -> DataFrame:
    """All cards of each crawl's walk, with no count limit, and their links."""
    walk = take_listings(parsed, None)
    cards = walk.select(
        "crawl_id", "rank", "seq", "card_pos", "bid_id",
        *[F.col("c")[f].alias(f) for f in ("href", "title", "quantity", "buyer", "start_date", "end_date")],
    )
    return resolve_bid_urls(cards, portal)


def bid_entries(walk_choices: DataFrame) -> DataFrame:
    """Per (crawl, bid id): the result and evaluation capture of its last card that has one."""
    return walk_choices.groupBy("crawl_id", "bid_id").agg(
        F.max_by("result_seq", F.when(F.col("result_seq").isNotNull(), F.col("rank"))).alias("entry_result_seq"),
        F.max_by("eval_seq", F.when(F.col("eval_seq").isNotNull(), F.col("rank"))).alias("entry_eval_seq"),
    )


def evaluation_lists(evaluations: DataFrame) -> DataFrame:
    """Per page: its evaluation rows in table order, as record structs without bid id."""
    return evaluations.groupBy("seq").agg(
        F.array_sort(F.collect_list(F.struct("row_pos", "vendor_name", "vendor_rank", "vendor_price", "status_flag")))
        .alias("_evals")
    )


def assemble_bids(walk_choices: DataFrame, results: DataFrame, evaluations: DataFrame) -> DataFrame:
    """Every walked card with its bid id's result and evaluations, last entry winning."""
    entries = bid_entries(walk_choices)
    res = results.select(
        F.col("seq").alias("entry_result_seq"),
        F.struct("winner_name", "winner_price", "num_bidders", "total_participants", "result_date").alias("_res"),
    )
    lists = evaluation_lists(evaluations).withColumnRenamed("seq", "entry_eval_seq")
    refs = entries.groupBy("entry_eval_seq").agg(F.count(F.lit(1)).alias("_refs"))
    with_lists = join_group_stats(
        entries, refs.join(lists, "entry_eval_seq", "left"), ["entry_eval_seq"], "_refs", ["crawl_id", "bid_id"]
    ).drop("_refs")
    res_refs = entries.groupBy("entry_result_seq").agg(F.count(F.lit(1)).alias("_refs"))
    full = join_group_stats(
        with_lists, res_refs.join(res, "entry_result_seq", "left"), ["entry_result_seq"], "_refs",
        ["crawl_id", "bid_id"],
    ).drop("_refs")
    cards = walk_choices.join(full, ["crawl_id", "bid_id"], "left")
    bid = F.col("bid_id")
    result = F.when(
        F.col("entry_result_seq").isNotNull(),
        F.struct(
            bid.alias("bid_id"), F.col("_res.winner_name").alias("winner_name"),
            F.col("_res.winner_price").alias("winner_price"), F.col("_res.num_bidders").alias("num_bidders"),
            F.col("_res.total_participants").alias("total_participants"),
            F.col("_res.result_date").alias("result_date"),
        ),
    )
    evaluations_col = F.when(
        F.col("entry_eval_seq").isNotNull(),
        F.transform(
            F.coalesce("_evals", F.array().cast(
                "array<struct<row_pos:int,vendor_name:string,vendor_rank:string,vendor_price:string,status_flag:string>>"
            )),
            lambda e: F.struct(
                bid.alias("bid_id"), e["vendor_name"].alias("vendor_name"), e["vendor_rank"].alias("vendor_rank"),
                e["vendor_price"].alias("vendor_price"), e["status_flag"].alias("status_flag"),
                F.lit("").alias("remarks"),
            ),
        ),
    )
    empty = F.array().cast(
        "array<struct<bid_id:string,vendor_name:string,vendor_rank:string,vendor_price:string,"
        "status_flag:string,remarks:string>>"
    )
    return cards.withColumn("result", result).withColumn(
        "evaluations", F.coalesce(evaluations_col, empty)
    )


def extraction_coverage(walk_choices: DataFrame, evaluations: DataFrame) -> DataFrame:
    """Per crawl: listed cards, bids with and without a result, filled, empty and failed evaluations."""
    listed = walk_choices.groupBy("crawl_id").agg(F.count(F.lit(1)).alias("listed"))
    entries = bid_entries(walk_choices)
    rows_per_page = evaluations.groupBy("seq").agg(F.count(F.lit(1)).alias("_rows")).withColumnRenamed(
        "seq", "entry_eval_seq"
    )
    e = entries.join(rows_per_page, "entry_eval_seq", "left")
    per_crawl = e.groupBy("crawl_id").agg(
        F.count_if(F.col("entry_result_seq").isNotNull()).alias("with_result"),
        F.count_if(F.col("entry_eval_seq").isNotNull() & (F.coalesce("_rows", F.lit(0)) > 0)).alias("eval_filled"),
        F.count_if(F.col("entry_eval_seq").isNotNull() & (F.coalesce("_rows", F.lit(0)) == 0)).alias("eval_empty"),
    )
    j = listed.join(per_crawl, "crawl_id", "left").fillna(0, ["with_result", "eval_filled", "eval_empty"])
    return j.select(
        "crawl_id", "listed", "with_result", (F.col("listed") - F.col("with_result")).alias("without_result"),
        "eval_filled", "eval_empty",
        (F.col("listed") - F.col("eval_filled") - F.col("eval_empty")).alias("eval_failed"),
    )


# Capture reports ---------------------------------------------------------------------

def crawl_capture_health(store: DataFrame) -> DataFrame:
    """Per crawl: pages by kind, failed fetches, bid content, redirects, challenges, fetch span."""
    return store.groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("captures"),
        F.count_if(F.col("kind") == "listing").alias("listing_pages"),
        F.count_if(F.col("kind") == "detail").alias("detail_pages"),
        F.count_if("failed").alias("failed"),
        F.count_if("has_bid_content").alias("with_bid_content"),
        F.count_if("login_redirect").alias("login_redirects"),
        F.count_if("home_redirect").alias("home_redirects"),
        F.count_if("challenge").alias("challenges"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
    )


def listing_repeats(cards: DataFrame) -> DataFrame:
    """Bid ids shown on two or more listing cards."""
    per_id = cards.groupBy("bid_id").agg(
        F.count(F.lit(1)).alias("cards"),
        F.count_distinct("crawl_id").alias("crawls"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )
    return per_id.where(F.col("cards") >= 2)


def url_retry_stats(store: DataFrame) -> DataFrame:
    """Detail URLs fetched twice or more: outcomes and whether the latest fetch is usable."""
    d = store.where(F.col("kind") == "detail")
    per_url = d.groupBy("url").agg(
        F.count(F.lit(1)).alias("captures"),
        F.count_if("failed").alias("failed"),
        F.count_if("challenge").alias("challenges"),
        F.count_if("login_redirect").alias("login_redirects"),
        F.count_if("has_bid_content").alias("with_bid_content"),
        F.max("seq").alias("latest_seq"),
        F.max_by(F.struct("failed", "has_bid_content"), "seq").alias("_latest"),
    )
    return per_url.where(F.col("captures") >= 2).select(
        "url", "captures", "failed", "challenges", "login_redirects", "with_bid_content", "latest_seq",
        (~F.col("_latest.failed") & F.col("_latest.has_bid_content")).alias("latest_usable"),
    )


def refetch_worklist(resolved: DataFrame, store: DataFrame) -> DataFrame:
    """Target pages of cards without readable evaluations: one row per page, with the bids
    that need it, how often it was fetched, the latest fetch and why that was of no use.

    A page and its alternate count as one. A page that was read but has no vendor table
    is done, and not listed.
    """
    chosen = choose_captures(resolved, latest_detail_captures(store)).select("seq", "card_pos", "eval_seq")
    open_cards = resolved.join(chosen, ["seq", "card_pos"]).where(
        F.col("eval_seq").isNull() & (strip_unicode(F.col("target_url")) != "")
    )
    wanted = open_cards.groupBy("target_url").agg(
        F.array_sort(F.collect_set("bid_id")).alias("bid_ids")
    )
    reason = (
        F.when(F.col("failed"), "failed").when(F.col("challenge"), "challenge").when(F.col("login_redirect"), "login")
        .when(F.col("home_redirect"), "home").otherwise("other")
    )
    fetches = store.where(F.col("kind") == "detail").groupBy("url").agg(
        F.count(F.lit(1)).alias("attempts"), F.max(F.struct("seq", reason.alias("reason"))).alias("last")
    )
    urls = F.array_distinct(F.array("target_url", F.replace("target_url", F.lit(RESULT_VIEW), F.lit(ALTERNATE_VIEW))))
    met = wanted.select("target_url", F.explode(urls).alias("url")).join(fetches, "url").groupBy("target_url").agg(
        F.sum("attempts").alias("attempts"), F.max("last").alias("last")
    )
    return wanted.join(met, "target_url", "left").select(
        "target_url", "bid_ids", F.coalesce("attempts", F.lit(0)).alias("attempts"), F.col("last.seq").alias("last_seq"),
        F.coalesce("last.reason", F.lit("never_fetched")).alias("reason"),
    )
