"""Jobs over the captures table: page extraction up to nested records and the report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenderlens.operators import drift, pages
from tenderlens.operators.pages import Portal
from tenderlens.operators.skew import materialize
from tenderlens.plans.processing import CARD_KEY, processed_rows, write_and_read_back
from tenderlens.schemas import BID_FIELDS
from tenderlens.sources import raw_json
from tenderlens.sources.tables import read_table
from tenderlens.workspace import run_folder


def captures(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "captures")


class Extraction:
    """The stages of extraction over one capture store (see ``pages.capture_store``).

    ``cards``: the walked cards, if they are known already; else the store's listing pages
    are walked.
    """

    def __init__(self, store: DataFrame, portal: Portal = pages.PORTAL, cards: DataFrame | None = None):
        self.parsed, self.portal, self.cards = store, portal, cards
        self._walk_choices = None

    @classmethod
    def from_captures(cls, caps: DataFrame, portal: Portal = pages.PORTAL) -> "Extraction":
        """Parse and check every capture once, keeping the compact store."""
        return cls(materialize(pages.capture_store(caps, portal)), portal)

    def classified(self) -> DataFrame:
        return pages.classify_captures(self.parsed)

    def evaluations(self) -> DataFrame:
        return pages.extract_evaluations(self.parsed)

    def results(self) -> DataFrame:
        return pages.extract_results(self.parsed, self.evaluations())

    def walk_choices(self) -> DataFrame:
        """Walked cards with their chosen captures; computed once (several later
        steps read it) and kept as an intermediate table."""
        if self._walk_choices is None:
            self._walk_choices = materialize(self._choose())
        return self._walk_choices

    def _choose(self) -> DataFrame:
        cards = pages.walked_cards(self.parsed, self.portal) if self.cards is None else self.cards
        latest = pages.latest_detail_captures(self.parsed)
        choices = pages.choose_captures(cards, latest).select(
            "seq", "card_pos", F.col("result_url").alias("chosen_result_url"), "result_seq", "eval_seq"
        )
        return cards.join(choices, ["seq", "card_pos"], "left")

    def records(self) -> DataFrame:
        """One nested record per walked card, keyed by (crawl_id, pos)."""
        assembled = pages.assemble_bids(self.walk_choices(), self.results(), self.evaluations())
        fields = {
            "bid_id": F.col("bid_id"), "title": F.col("title"), "quantity": F.col("quantity"),
            "buyer": F.col("buyer"), "start_date": F.col("start_date"), "end_date": F.col("end_date"),
            "bid_url": F.col("bid_url"), "numeric_id": F.col("numeric_id"),
            "result_url": F.col("chosen_result_url"),
        }
        bid = F.struct(*[fields.get(f, F.lit("")).alias(f) for f in BID_FIELDS])
        return assembled.select(
            "crawl_id", F.col("rank").alias("pos"), bid.alias("bid"), "result", "evaluations"
        )


def _extraction(spark: SparkSession, folder: str) -> Extraction:
    return Extraction.from_captures(captures(spark, folder))


def _pages(spark: SparkSession, folder: str, kind: str | None = None) -> DataFrame:
    """The capture store for a job that reads it once; only pages of ``kind`` are read, if given."""
    caps = captures(spark, folder)
    return pages.capture_store(caps if kind is None else caps.where(F.col("kind") == kind))


def extract_listing_cards(spark: SparkSession, folder: str) -> DataFrame:
    return pages.extract_listing_cards(_pages(spark, folder, "listing"))


def resolve_bid_urls(spark: SparkSession, folder: str) -> DataFrame:
    cards = pages.extract_listing_cards(_pages(spark, folder, "listing"))
    return pages.resolve_bid_urls(cards).select(
        "seq", "card_pos", "bid_id", "bid_url", "numeric_id", "result_url", "alt_url", "target_url"
    )


def extract_pagination(spark: SparkSession, folder: str) -> DataFrame:
    return pages.extract_pagination(_pages(spark, folder, "listing"))


def take_listings(spark: SparkSession, folder: str, target_count: int = pages.DEFAULT_TARGET_COUNT) -> DataFrame:
    return pages.take_listings(materialize(_pages(spark, folder, "listing")), target_count).select(
        "crawl_id", "rank", "seq", "card_pos", "bid_id"
    )


def filter_awarded_pages(spark: SparkSession, folder: str) -> DataFrame:
    return pages.filter_awarded_pages(_pages(spark, folder, "listing"))


def classify_captures(spark: SparkSession, folder: str) -> DataFrame:
    return pages.classify_captures(_pages(spark, folder))


def choose_captures(spark: SparkSession, folder: str) -> DataFrame:
    ex = _extraction(spark, folder)
    cards = pages.resolve_bid_urls(pages.extract_listing_cards(ex.parsed))
    latest = pages.latest_detail_captures(ex.parsed)
    return pages.choose_captures(cards, latest)


def refetch_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """The detail pages that a next crawl must fetch again, with the reason."""
    ex = _extraction(spark, folder)
    cards = pages.resolve_bid_urls(pages.extract_listing_cards(ex.parsed))
    return pages.refetch_worklist(materialize(cards), ex.parsed)


def locate_vendor_tables(spark: SparkSession, folder: str) -> DataFrame:
    return pages.locate_vendor_tables(_pages(spark, folder, "detail"))


def extract_evaluations(spark: SparkSession, folder: str) -> DataFrame:
    return pages.extract_evaluations(_pages(spark, folder, "detail"))


def extract_results(spark: SparkSession, folder: str) -> DataFrame:
    return Extraction(materialize(_pages(spark, folder, "detail"))).results()


def extraction_coverage(spark: SparkSession, folder: str) -> DataFrame:
    ex = _extraction(spark, folder)
    return pages.extraction_coverage(ex.walk_choices(), ex.evaluations())


def assemble_bids(spark: SparkSession, folder: str) -> DataFrame:
    ex = _extraction(spark, folder)
    out = pages.assemble_bids(ex.walk_choices(), ex.results(), ex.evaluations())
    return out.select("crawl_id", F.col("rank").alias("pos"), "bid_id", "result", "evaluations")


def _records_as_columns(records: DataFrame) -> DataFrame:
    return records.select(
        "crawl_id", "pos", *[F.col("bid")[f].alias(f) for f in BID_FIELDS], "result", "evaluations"
    )


def raw_records(spark: SparkSession, caps: DataFrame, path: str, portal: Portal = pages.PORTAL) -> DataFrame:
    """Nested records per crawl from captured pages of a portal, written as raw JSON,
    overwriting ``path``, and read back."""
    raw_json.write_records(Extraction.from_captures(caps, portal).records(), path)
    back = raw_json.read_records(spark, path, [("crawl_id", T.StringType()), ("pos", T.LongType())])
    return _records_as_columns(back)


def crawl_to_raw_records(spark: SparkSession, folder: str) -> DataFrame:
    """Nested records per crawl from the captures table."""
    return raw_records(spark, captures(spark, folder), run_folder(spark, "crawl_to_raw_records") + "/raw")


def extraction_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How often each field was filled per crawl, against the crawl before."""
    caps = captures(spark, folder)
    found = raw_records(spark, caps, run_folder(spark, "extraction_drift") + "/raw")
    return drift.extraction_drift(found, caps.groupBy("crawl_id").agg(F.min("seq").alias("started")))


def crawl_to_report(spark: SparkSession, folder: str) -> DataFrame:
    """Captured pages to nested records, processed rows and the summary report."""
    from tenderlens.plans.record_jobs import report_from_rows

    out = run_folder(spark, "crawl_to_report")
    raw_json.write_records(_extraction(spark, folder).records().withColumnRenamed("pos", "card_rank"), out + "/raw")
    recs = raw_json.read_records(spark, out + "/raw", [("crawl_id", T.StringType()), ("card_rank", T.LongType())])
    rows = processed_rows(recs, ["crawl_id", "card_rank"])
    key = (CARD_KEY[0], ("card_rank", T.LongType()), ("pos", T.IntegerType()))
    back = write_and_read_back(spark, rows, out + "/processed", key=key)
    return report_from_rows(spark, back, out)


def crawl_capture_health(spark: SparkSession, folder: str) -> DataFrame:
    return pages.crawl_capture_health(_pages(spark, folder))


def listing_repeats(spark: SparkSession, folder: str) -> DataFrame:
    return pages.listing_repeats(pages.extract_listing_cards(_pages(spark, folder, "listing")))


def url_retry_stats(spark: SparkSession, folder: str) -> DataFrame:
    return pages.url_retry_stats(_pages(spark, folder, "detail"))


def crawl_walk_summary(spark: SparkSession, folder: str) -> DataFrame:
    return pages.crawl_walk_summary(materialize(_pages(spark, folder, "listing")))


def unreadable_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Captures whose HTML could not be parsed, with the error."""
    return pages.unreadable_pages(_pages(spark, folder))
