"""The end-to-end load: landing, bronze, silver and gold in one Spark job.

One run, over a table store:

1. land the three feeds (each source file copied once into the landing zone);
2. bronze: load landing files newer than each feed's bookmark - customers
   upserted on the raw id text, credit-risk and loan lines appended - and
   advance each bookmark to the newest file time read;
3. silver: upsert customers (a row changes only from another, newer file),
   upsert credit-risk rows on (customer, date) re-imputing salaries from the
   bronze minimum, rebuild loans from all of bronze;
4. gold: rebuild the loan detail (loans x risk rows of the customer) and the
   loan features from silver.

Every step is idempotent: a rerun with no new file reads no file, leaves the
bookmarks where they are and rewrites identical silver and gold tables, and
delivering the files over several runs gives the same final tables as one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..schemas import (
    BRONZE_CUSTOMER,
    BRONZE_DRIVER,
    BRONZE_LOAN,
    FEED_COLUMNS,
    FEED_PROCESS,
    FEATURES,
    FILE_MODIFIED,
    INPUT_FILE,
    LOAN_DETAIL,
    SILVER_CUSTOMER,
    SILVER_DRIVER,
    SILVER_LOAN,
    text_schema,
)
from ..sources.feeds import new_lines
from ..sources.lake import Lake
from ..sources.landing import land_new_files, read_landing
from .bookmarks import EPOCH, PROCESSES, Bookmarks
from ..operators.features import feature_state, features_from_state
from ..operators.joins import broadcast_if_small
from .bronze import (
    LoadResult,
    customer_load,
    driver_load,
    loan_load,
    type_customer_lines,
    type_driver_lines,
    type_loan_lines,
)
from .gold import loan_detail, loan_feature_state, risk_sums
from .silver import (
    half_written,
    silver_customers,
    silver_drivers,
    silver_loans,
    upsert_customers,
    upsert_drivers_by_month,
)

# Published columns of every table the load writes.
TABLE_COLUMNS = {
    "customer_bz": BRONZE_CUSTOMER,
    "driver_bz": BRONZE_DRIVER,
    "transactions_bz": BRONZE_LOAN,
    "customer_sl": SILVER_CUSTOMER,
    "driver_sl": SILVER_DRIVER,
    "transactions_sl": SILVER_LOAN,
    "aggLoanTrx": LOAN_DETAIL,
    "feature_loan_trx": FEATURES,
    "load_watermarks": ["process_name", "watermark_time"],
}
BRONZE_TABLES = {"customer_feed": "customer_bz", "driver_feed": "driver_bz", "loan_feed": "transactions_bz"}

# Loan files taken back after their load; the loan tables leave out their lines.
WITHDRAWN_FILES = "withdrawn_files"

# A feed: landed lines, or a reader of the lines of files modified after a bookmark (None: all).
Feed = DataFrame | Callable[[dt.datetime | None], DataFrame]


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """A table that nothing was loaded into yet: its columns and types, no rows."""
    def lines(feed: str) -> DataFrame:
        lineage = StructType().add(INPUT_FILE, "string").add(FILE_MODIFIED, "timestamp")
        return spark.createDataFrame([], StructType(text_schema(FEED_COLUMNS[feed]).fields + lineage.fields))

    customers, drivers = type_customer_lines(lines("customer_feed")), type_driver_lines(lines("driver_feed"))
    loans = type_loan_lines(lines("loan_feed"))
    made = {
        "customer_bz": lambda: customers,
        "driver_bz": lambda: drivers,
        "transactions_bz": lambda: loans,
        "customer_sl": lambda: silver_customers(customers),
        "driver_sl": lambda: silver_drivers(drivers),
        "transactions_sl": lambda: silver_loans(loans),
        "aggLoanTrx": lambda: loan_detail(silver_loans(loans), silver_drivers(drivers)),
        "feature_loan_trx": lambda: features_from_state(loan_feature_state(silver_loans(loans), risk_sums(silver_drivers(drivers)))),
    }[name]()
    return spark.createDataFrame([], made.select(*TABLE_COLUMNS[name]).schema)


class Medallion:
    """The lending load over one table store."""

    def __init__(self, lake: Lake, start: dt.datetime = EPOCH):
        self.lake = lake
        self.bookmarks = Bookmarks(lake)
        self.start = start

    def landing_folder(self, feed: str) -> str:
        return f"{self.lake.root}/landing/{feed}"

    def land(self, feeds: Mapping[str, Feed]) -> None:
        for feed, source in feeds.items():
            lines = source(None) if callable(source) else source
            land_new_files(self.lake.spark, lines, self.landing_folder(feed), FEED_COLUMNS[feed])

    def landed(self, feed: str, sources: Mapping[str, Feed] | None = None) -> DataFrame | None:
        """Lines of files newer than the feed's bookmark.

        From the landing zone (recent landing months only), or, when the feeds
        already sit where they land, straight from ``sources``: a reader
        called with the bookmark (so a file folder is pruned while listing,
        e.g. ``read_landed_csv(..., modified_after=bookmark)``) or a DataFrame
        of landed lines.
        """
        after = self.bookmarks.get(FEED_PROCESS[feed])
        if sources is None:
            return read_landing(self.lake.spark, self.landing_folder(feed), FEED_COLUMNS[feed],
                                modified_after=after)
        if feed not in sources:
            return None
        source = sources[feed]
        return source(after) if callable(source) else new_lines(source, after)

    def load_bronze(self, sources: Mapping[str, Feed] | None = None) -> dict[str, LoadResult]:
        results = {}
        makers = {"customer_feed": customer_load, "driver_feed": driver_load, "loan_feed": loan_load}
        for feed, make in makers.items():
            lines = self.landed(feed, sources)
            if lines is None:
                continue
            results[feed] = make(self.lake, self.bookmarks, lines, FEED_PROCESS[feed], BRONZE_TABLES[feed]).run()
        return results

    def load_silver(self, results: Mapping[str, LoadResult] | None = None, drivers_current: bool = False) -> None:
        """Silver from bronze.  ``drivers_current``: driver_sl had every bronze batch before this run."""
        lake = self.lake
        results = results or {}
        if lake.exists("customer_bz"):
            lake.create_or_merge("customer_sl", silver_customers(lake.read("customer_bz"), keep_file_time=True),
                                 upsert_customers)
        if lake.exists("driver_bz"):
            loaded = results.get("driver_feed")
            if not drivers_current:
                upsert_drivers_by_month(lake, "driver_sl", lake.read("driver_bz"), None)
            elif loaded is not None and loaded.loaded:
                upsert_drivers_by_month(lake, "driver_sl", lake.read("driver_bz"),
                                        lake.read_batch("driver_bz", loaded.batch))
        if lake.exists("transactions_bz"):
            lake.overwrite("transactions_sl", silver_loans(self.without_withdrawn(lake.read("transactions_bz"))))

    def load_gold(self) -> None:
        lake = self.lake
        if not lake.exists("transactions_sl"):
            return
        lake.overwrite("aggLoanTrx", loan_detail(lake.read("transactions_sl"), self.table("driver_sl")))
        # From the stored detail: another join would shuffle all loans again.
        lake.overwrite("feature_loan_trx", features_from_state(feature_state(lake.read("aggLoanTrx"))))

    def without_withdrawn(self, loans: DataFrame) -> DataFrame:
        """Loan rows (with InputFile) without those of withdrawn files."""
        if not self.lake.exists(WITHDRAWN_FILES):
            return loans
        return loans.join(broadcast_if_small(self.lake.read(WITHDRAWN_FILES)), "InputFile", "left_anti").select(*loans.columns)

    def up_to_date(self) -> bool:
        """True when gold was built after the last change to any bronze table, withdrawn files included."""
        gold = self.lake.updated_at("feature_loan_trx")
        if gold is None:
            return False
        bronze = [self.lake.updated_at(t) for t in [*BRONZE_TABLES.values(), WITHDRAWN_FILES]]
        return all(b is None or b <= gold for b in bronze)

    def run(self, feeds: Mapping[str, Feed], land: bool = True) -> dict[str, LoadResult]:
        """One full run over newly landed files.

        ``land`` copies the feeds' new files into the landing zone first;
        without it the feeds are read where they are.  Silver and gold are
        rebuilt whenever a bronze table changed since gold was last written
        (including after a run that stopped half-way); a run that finds no
        new file and finds gold current leaves them as they are.
        """
        self.bookmarks.setup(PROCESSES, self.start)
        if land:
            self.land(feeds)
        drivers_current = self.silver_drivers_current()
        results = self.load_bronze(None if land else feeds)
        if any(r.loaded for r in results.values()) or not self.up_to_date():
            self.load_silver(results, drivers_current)
            self.load_gold()
        return results

    def silver_drivers_current(self) -> bool:
        """True when driver_sl was written, with all its months, after the last change to driver_bz."""
        silver = self.lake.updated_at("driver_sl")
        bronze = self.lake.updated_at("driver_bz")
        return silver is not None and (bronze is None or bronze <= silver) and not half_written(self.lake, "driver_sl")

    def table(self, name: str, pinned: bool = False) -> DataFrame:
        """A table with its published columns (``pinned``: as it stands now, see ``Lake.pinned``).

        A table that nothing was loaded into is empty.
        """
        if not self.lake.exists(name):
            return empty_table(self.lake.spark, name)
        df = self.lake.pinned(name) if pinned else self.lake.read(name)
        if name == "transactions_bz":
            df = self.without_withdrawn(df)
        if name == "load_watermarks":
            return df.select("process_name", df["watermark_time"].cast("timestamp").alias("watermark_time"))
        return df.select(*TABLE_COLUMNS[name])


def landing_days(feeds: Mapping[str, DataFrame]) -> list[dt.date]:
    """Distinct landing days (dates of file times) over the feeds, in order.

    One value per calendar day of history, so the list stays small whatever
    the data volume.
    """
    days = None
    for lines in feeds.values():
        d = lines.select(F.to_date(FILE_MODIFIED).alias("day")).distinct()
        days = d if days is None else days.union(d)
    return [r.day for r in days.distinct().orderBy("day").collect()]


def replay_by_landing_day(flow: Medallion, feeds: Mapping[str, DataFrame],
                          days: list[dt.date] | None = None) -> list[dt.date]:
    """Deliver the feeds one landing day at a time, running the full load after each day.

    Stops once a run finds no new file; returns the days replayed.
    """
    days = landing_days(feeds) if days is None else days
    for day in days:
        flow.run({f: lines.where(F.to_date(FILE_MODIFIED) <= F.lit(day)) for f, lines in feeds.items()})
    if any(r.loaded for r in flow.run(feeds).values()):
        raise RuntimeError("files were left after the last landing day")
    return days
