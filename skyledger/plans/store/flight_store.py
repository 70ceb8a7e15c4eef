"""The flight store: the pipeline from the landing directories to the audit views."""

from __future__ import annotations

import json
import threading
from contextlib import ExitStack
from datetime import date, datetime, time
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.documents import as_variant
from skyledger.functions.times import timestamp_literal
from skyledger.operators.columns import union_with_label
from skyledger.operators.joins import broadcast_if_small
from skyledger.operators.merge import replace_groups
from skyledger.plans.feeds import raw
from skyledger.plans.feeds.external import ExternalTable
from skyledger.plans.feeds.layout import FEEDS, FLAT, Feed
from skyledger.plans.ownership.enrich import FLIGHT_VIEW, aircraft_details, with_details
from skyledger.plans.registry import tables as registry
from skyledger.plans.registry.audit import require_trimmed_hex_codes
from skyledger.plans.store.directory import CREATED, list_stages
from skyledger.plans.store.positions import positions_table, purge_withdrawn
from skyledger.session import run_concurrently
from skyledger.sources.changes import ChangeFeed
from skyledger.sources.filesystem import Location
from skyledger.sources.loads import LoadTarget
from skyledger.sources.outcomes import (
    LOADED,
    OUTCOME,
    RELOADED,
    outcome_counts,
    filter_rejected,
)
from skyledger.sources.stage import CHECKSUM_FILE_PATTERN, Stage
from skyledger.sources.table import Progress

# Start and end dates, both inclusive.
DateRange = tuple[date, date]

AUDIT_VIEWS = (
    "flat_external_vw",
    "nested_external_vw",
    "flat_raw_vw",
    "nested_raw_vw",
    FLIGHT_VIEW,
)

# Config key identifying the store whose views are published in the session.
_PUBLISHED_STORE_SETTING = "spark.skyledger.publishedStore"
_PUBLISH_LOCK = threading.Lock()
_SETTINGS_FILE = "store.json"


class FlightStore:
    """Six tables under ``path``, built from the files under ``landing``.

    ``landing`` has the directories ``flat``, ``nested``, ``master``, ``model`` and ``engine``. With
    ``strict``, a bad line fails its load instead of being quarantined; for ``pass_over`` see
    ``Stage``. Once published, the views are refreshed after every change made in the same session.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        path: str,
        strict: bool = False,
        pass_over: str = CHECKSUM_FILE_PATTERN,
    ) -> None:
        self.spark = spark
        self.landing = landing
        self.path = path
        self.strict = strict
        self.pass_over = pass_over
        self._folder = Location(spark, path)
        self.raw = {
            feed: LoadTarget(
                spark, f"{path}/{feed.name}_raw", strict, partial(self._follow, feed)
            )
            for feed in FEEDS
        }
        self.registry_tables = {
            part: registry.registry_table(spark, f"{path}/registry_{part}")
            for part in registry.SCHEMAS
        }
        self.positions = positions_table(spark, f"{path}/positions")

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> FlightStore:
        """Open the existing store at ``path`` and publish its views in this session."""
        settings = json.loads(Location(spark, path).child(_SETTINGS_FILE).read_text())
        store = cls(spark, path=path, **settings)
        store.publish_views()
        return store

    def stage(self, folder: str) -> Stage:
        return Stage(self.spark, f"{self.landing}/{folder}", pass_over=self.pass_over)

    def build(self) -> DataFrame:
        """Bring all tables up to date, publish the views and return ``table_counts``.

        Every step is idempotent, so the same call builds a new store, incrementally loads new
        files into an existing one or resumes an interrupted run.
        """
        self.load_all()
        require_trimmed_hex_codes(self.read_registry().master)
        self.insert_new_positions()
        if not self._folder.child(_SETTINGS_FILE).exists():
            landing = Location(self.spark, self.landing).qualified()
            settings = {"landing": landing, "pass_over": self.pass_over}
            self._folder.publish(_SETTINGS_FILE, json.dumps(settings))
        self.publish_views()
        return self.table_counts()

    def load_all(self) -> None:
        """Run the five loads concurrently, since a gzip file is unsplittable and uses one task."""
        run_concurrently(
            self.spark,
            *(partial(self.load_feed, feed) for feed in FEEDS),
            *(partial(self.load_registry, part) for part in self.registry_tables),
        )

    def load_feed(self, feed: Feed) -> None:
        raw.bulk_load(feed, self.stage(feed.name), self.raw[feed])

    def load_registry(self, part: str) -> None:
        registry.load(part, self.stage(part), self.registry_tables[part], self.strict)
        self._follow()

    def insert_new_positions(self) -> None:
        """Conform unprocessed raw rows and write them to the positions table in one append."""
        positions, combined_progress = [], {}

        def add_batch(feed: Feed, records: DataFrame, progress: Progress) -> None:
            positions.append(raw.conform_records(feed, records))
            combined_progress.update(progress)

        for feed, target in self.raw.items():
            changes = ChangeFeed(f"{feed.name}_raw", target.records, self.positions)
            changes.consume(partial(add_batch, feed))
        if positions:
            self.positions.append(reduce(DataFrame.union, positions), combined_progress)
            self._follow()

    def reload_rewritten(self, storage_events: DataFrame) -> None:
        """Replace the raw rows, quarantined rows and positions of overwritten feed files.

        Only those files are read, and each table replaces a file's rows in one atomic commit.
        Both feeds share the positions table's data files, so those are rewritten only once.
        See ``LoadTarget.reloading``.
        """
        self.insert_new_positions()
        created_events = storage_events.filter(F.col("event_type") == CREATED)
        latest_events = created_events.groupBy("filename").agg(
            F.max("event_time").alias("event_time")
        )
        with ExitStack() as stack:
            reloaded_files = {}
            for feed, target in self.raw.items():
                stage = self.stage(feed.name)
                reader = raw.file_reader(stage, feed.folder_date(), "reload")
                files = stack.enter_context(
                    target.reloading(stage, latest_events, reader)
                )
                if files is not None:
                    reloaded_files[feed] = files
            if reloaded_files:
                self._conform_again(reloaded_files)

    def purge_withdrawn(self, storage_events: DataFrame) -> None:
        """Remove positions whose source files have been deleted from the landing directory."""
        purge_withdrawn(self.positions, storage_events)
        self._follow()

    def positions_with_reloads(self) -> DataFrame:
        """Return all positions, flagging those whose source file was ``reloaded``."""
        ledgers = reduce(
            DataFrame.union, (target.ledger() for target in self.raw.values())
        )
        reloaded_files = ledgers.filter(F.col("file_state") == RELOADED).select(
            "filename", "file_state"
        )
        positions = self.positions.read()
        joined = positions.join(broadcast_if_small(reloaded_files), "filename", "left")
        return joined.select(
            *positions.columns, F.col("file_state").isNotNull().alias("reloaded")
        )

    def read_registry(self) -> registry.Registry:
        return registry.Registry.from_records(
            {part: table.read() for part, table in self.registry_tables.items()}
        )

    def read_positions(self, date_range: DateRange | None = None) -> DataFrame:
        """Read all positions, or only those in ``date_range``, skipping files outside it."""
        if date_range is None:
            return self.positions.read()
        start, end = date_range
        return self.positions.read_between(
            timestamp_literal(start), timestamp_literal(datetime.combine(end, time.max))
        )

    def publish_tables(self, date_range: DateRange | None = None) -> None:
        """Register the base tables, the quarantine and the feed file listings as temp views."""
        tables = {
            "positions": self.read_positions(date_range),
            "quarantine": self.quarantine(),
        }
        tables |= {
            f"registry_{part}": df for part, df in vars(self.read_registry()).items()
        }
        tables["directory"] = list_stages(
            {feed.name: self.stage(feed.name) for feed in FEEDS}
        )
        for name, df in tables.items():
            df.createOrReplaceTempView(name)

    def publish_views(self, date_range: DateRange | None = None) -> None:
        """Create or replace ``AUDIT_VIEWS`` in the session.

        ``date_range`` filters the flight view until a change refreshes that view.
        """
        for feed in FEEDS:
            self._publish_feed_views(feed)
        self._publish_flight_view(date_range)
        self.spark.conf.set(_PUBLISHED_STORE_SETTING, self._folder.qualified())

    def table_counts(self) -> DataFrame:
        """Count each table's rows and the lines that its load rejected or skipped."""
        outcomes = {
            name: records.select(OUTCOME) for name, records in self._records().items()
        }
        outcomes["positions"] = self.positions.read().select(
            F.lit(LOADED).alias(OUTCOME)
        )
        counts = {name: df.agg(*outcome_counts()) for name, df in outcomes.items()}
        return union_with_label("table_name", counts).select(
            "table_name",
            F.col("loaded_rows").alias("row_count"),
            F.col("rejected_rows").alias("rejected_lines"),
            F.col("skipped_rows").alias("skipped_lines"),
        )

    def view_counts(self) -> DataFrame:
        """Query each published view by name and count its columns, rows and source files."""

        def compute_counts(view: DataFrame) -> DataFrame:
            return view.agg(
                F.lit(len(view.columns)).cast("long").alias("column_count"),
                F.count("*").alias("row_count"),
                F.count_distinct("filename").alias("file_count"),
            )

        return union_with_label(
            "view_name",
            {name: compute_counts(self.spark.table(name)) for name in AUDIT_VIEWS},
        )

    def live_counts(self) -> DataFrame:
        """Return row and file counts for each view and from each feed's load ledger."""
        row_count = F.coalesce(F.sum("loaded_rows"), F.lit(0)).alias("row_count")
        load_counts = {
            f"{feed.name}_load": target.ledger().agg(
                row_count, F.count("*").alias("file_count")
            )
            for feed, target in self.raw.items()
        }
        return union_with_label("object_name", load_counts).union(
            self.view_counts().drop("column_count")
        )

    def quarantine(self) -> DataFrame:
        """Return all rejected lines with their lineage, for reporting to the data provider."""
        column_mapping = {"file_row_number": "line_number", "v": "line_text"}
        rejected_lines = {
            name: filter_rejected(records)
            .withColumnsRenamed(column_mapping)
            .select("filename", "line_number", "line_text")
            for name, records in self._records().items()
        }
        return union_with_label("table_name", rejected_lines)

    def _follow(self, feed: Feed | None = None) -> None:
        """Refresh the views for ``feed``, or the flight view if no feed is given.

        Does nothing unless this store's views are published in the session.
        """
        if (
            self.spark.conf.get(_PUBLISHED_STORE_SETTING, None)
            != self._folder.qualified()
        ):
            return
        # Read and publish under one lock so a concurrent job cannot publish a stale snapshot.
        with _PUBLISH_LOCK:
            if feed is None:
                self._publish_flight_view()
            else:
                self._publish_feed_views(feed)

    def _publish_feed_views(self, feed: Feed) -> None:
        ExternalTable(feed, self.stage(feed.name)).define()
        df = self.raw[feed].rows()
        df = raw.with_recorded_ts(df) if feed is FLAT else df.select(*raw.RAW_COLUMNS)
        df.withColumn("v", as_variant(F.col("v"))).createOrReplaceTempView(
            f"{feed.name}_raw_vw"
        )

    def _publish_flight_view(self, date_range: DateRange | None = None) -> None:
        details = broadcast_if_small(aircraft_details(self.read_registry()))
        with_details(self.read_positions(date_range), details).createOrReplaceTempView(
            FLIGHT_VIEW
        )

    def _conform_again(self, reloaded_files: dict[Feed, DataFrame]) -> None:
        positions = (
            raw.conform_records(feed, self.raw[feed].records_of(files))
            for feed, files in reloaded_files.items()
        )
        progress = {
            f"{feed.name}_reloads": self.raw[feed].records.version
            for feed in reloaded_files
        }
        filenames = reduce(DataFrame.union, reloaded_files.values())
        replace_groups(
            self.positions, filenames, reduce(DataFrame.union, positions), progress
        )

    def _records(self) -> dict[str, DataFrame]:
        feed_tables = {
            f"{feed.name}_raw": target.records for feed, target in self.raw.items()
        }
        registry_tables = {
            f"registry_{part}": table for part, table in self.registry_tables.items()
        }
        return {
            name: table.read()
            for name, table in (feed_tables | registry_tables).items()
        }
