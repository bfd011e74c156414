"""Batch and streaming readers for the input tables, with explicit schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from floorwright import schemas


@dataclass(frozen=True)
class InputTables:
    """The input tables in a data directory. Each is a Parquet file or directory named ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    @property
    def tenants(self) -> DataFrame:
        """The parameters for each run of the floor job. Runs are ordered by ``tenant_id``."""
        return self._read("tenants", schemas.TENANTS_SCHEMA)

    @property
    def objects(self) -> DataFrame:
        """The object store's listing, with the content of each object."""
        return self._read("store_objects", schemas.STORE_OBJECTS_SCHEMA)

    @property
    def units(self) -> DataFrame:
        """An export of every customer's ad units. May contain duplicate IDs."""
        return self._read("ad_units", schemas.AD_UNITS_SCHEMA)

    @property
    def experiments(self) -> DataFrame:
        """The settings applied to an ad unit's test group."""
        return self._read("unit_experiments", schemas.UNIT_EXPERIMENTS_SCHEMA)

    @property
    def updates(self) -> DataFrame:
        """Queued partial updates to ad units, delivered at least once."""
        return self._read("unit_updates", schemas.UNIT_UPDATES_SCHEMA)

    @property
    def lookups(self) -> DataFrame:
        """Lookup requests for individual ad unit and experiment documents."""
        return self._read("unit_lookups", schemas.UNIT_LOOKUPS_SCHEMA)

    @property
    def requests(self) -> DataFrame:
        """The ad request log, delivered at least once."""
        return self._read("ad_requests", schemas.AD_REQUESTS_SCHEMA)

    @property
    def countries(self) -> DataFrame:
        """The two-letter country codes that the ad service accepts, with their sales regions."""
        return self._read("country_codes", schemas.COUNTRY_CODES_SCHEMA)

    @property
    def listings(self) -> DataFrame:
        """Recorded API response pages listing each account's ad units, from before and after a run."""
        return self._read("service_listings", schemas.SERVICE_LISTINGS_SCHEMA)

    @property
    def replies(self) -> DataFrame:
        """Recorded API responses to each ad unit's update requests."""
        return self._read("service_replies", schemas.SERVICE_REPLIES_SCHEMA)

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{table}.parquet")


class InputStreams(InputTables):
    """The input tables as streaming sources over the Parquet files that land in their directories."""

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.readStream.schema(schema).parquet(
            f"{self.folder}/{table}.parquet"
        )
