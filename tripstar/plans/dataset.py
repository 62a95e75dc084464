"""Access to one folder of trip data: raw files, the lookup, and the tables derived from them.

`TripTables` names the files of a data folder and builds staging, valid trips, the fact
and the dimensions from them as lazy plans. Nothing is cached: each query plans from the
files, so Catalyst prunes every scan to the columns and rows that query needs.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tripstar.plans import star
from tripstar.plans.staging import stage_files, stage_trip_file
from tripstar.schema import DEFAULT_WINDOW
from tripstar.session import run_timestamp
from tripstar.sources.lookup import read_optional_zone_lookup, read_zone_lookup

RAW_TRIPS = "taxi_trips_raw.parquet"
TEXT_TRIPS = "taxi_trips_text.parquet"
ZONE_LOOKUP = "zone_lookup.parquet"
PRIOR_ZONE_DIM = "zone_dim_prior.parquet"
PRIOR_REPORT = "report_prior.parquet"


class TripTables:
    """The trip tables of one data folder, under one load window and one run timestamp."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        window: tuple[dt.datetime, dt.datetime] = DEFAULT_WINDOW,
        load_ts: dt.datetime | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self.window = window
        self.load_ts = load_ts or run_timestamp()

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}"

    @property
    def raw_path(self) -> str:
        return self.path(RAW_TRIPS)

    @property
    def text_path(self) -> str:
        return self.path(TEXT_TRIPS)

    @property
    def lookup_path(self) -> str:
        return self.path(ZONE_LOOKUP)

    @property
    def prior_zone_dim_path(self) -> str:
        return self.path(PRIOR_ZONE_DIM)

    def staging(self, cap: int | None = None) -> DataFrame:
        """The raw trip file conformed to staging."""
        return stage_trip_file(self.spark, self.raw_path, self.load_ts, cap)

    def text_staging(self) -> DataFrame:
        """The all-text trip export conformed to staging."""
        return stage_trip_file(self.spark, self.text_path, self.load_ts)

    def staging_files(self) -> DataFrame:
        """Both trip files staged together as one load."""
        return stage_files(self.spark, [self.raw_path, self.text_path], self.load_ts)

    def valid(self) -> DataFrame:
        return star.valid_trips(self.staging(), self.window)

    def fact(self) -> DataFrame:
        """Fact rows without the surrogate key; what every trip analysis reads."""
        return star.fact_rows(self.valid(), self.load_ts)

    def fact_trips(self) -> DataFrame:
        """The fact with trip_id numbered 1 to N."""
        return star.fact_trips(self.valid(), self.load_ts)

    def lookup(self) -> DataFrame:
        return read_zone_lookup(self.spark, self.lookup_path)

    def optional_lookup(self, path: str | None = None) -> DataFrame:
        return read_optional_zone_lookup(self.spark, path)

    def zones(self) -> DataFrame:
        """Lookup attributes, one row per id, Unknown for NULLs."""
        return star.zone_attributes(self.lookup())

    def dim_date(self) -> DataFrame:
        return star.dim_date(self.valid())

    def dim_location(self) -> DataFrame:
        return star.dim_location(self.staging(), self.lookup())

    def report(self) -> DataFrame:
        fact = self.fact()
        return star.daily_report(fact, star.dim_date_from_fact(fact))

    @cached_property
    def prior_zone_dim(self) -> DataFrame:
        return self.spark.read.parquet(self.prior_zone_dim_path)

    @cached_property
    def prior_report(self) -> DataFrame:
        return self.spark.read.parquet(self.path(PRIOR_REPORT))
