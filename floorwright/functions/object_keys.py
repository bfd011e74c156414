"""Column expressions for the object store's key layout.

    percentile/<customer_id>/<app_id>/<yyyy-mm-dd>/<platform>_<ad_type>.json                       snapshot
    percentile/<customer_id>/<app_id>/uploads/ad_unit_configurations_<platform>_<ad_type>.json     audit copy

The expressions reference the ``obj_key`` and ``last_modified`` columns, or the four feed columns, by name.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from floorwright.functions.times import EPOCH, moment

ROOT_FOLDER = "percentile"
UPLOAD_FOLDER = "uploads"
AUDIT_FILE_PREFIX = "ad_unit_configurations_"


def is_upload() -> Column:
    """Check whether the object is an audit copy from a previous run."""
    return F.col("obj_key").contains(f"/{UPLOAD_FOLDER}/")


def is_snapshot() -> Column:
    """Check whether the object is a percentile file. Audit copies share the suffix but must never be read as prices."""
    return F.col("obj_key").endswith(".json") & ~is_upload()


def newest_first() -> list[Column]:
    """Return ascending sort keys that put the most recently modified object first, breaking ties by smallest key."""
    return [moment(EPOCH) - F.col("last_modified"), F.col("obj_key")]


def app_prefix() -> Column:
    """Build the app's key prefix, with a trailing slash so that app 2 never matches app 22."""
    return F.concat_ws("/", F.lit(ROOT_FOLDER), "customer_id", "app_id", F.lit(""))


def feed_file_name() -> Column:
    """Build the file name used as the suffix of the feed's snapshot keys."""
    return F.concat("platform", F.lit("_"), "ad_type", F.lit(".json"))


def audit_file_name() -> Column:
    """Build the path of the feed's audit copy, relative to the app prefix."""
    return F.concat(F.lit(f"{UPLOAD_FOLDER}/{AUDIT_FILE_PREFIX}"), feed_file_name())


def audit_key() -> Column:
    """Build the object key of the feed's audit copy."""
    return F.concat(app_prefix(), audit_file_name())


def snapshot_key(day: Column) -> Column:
    """Build the object key of the feed's snapshot for ``day``."""
    return F.concat(app_prefix(), day.cast("string"), F.lit("/"), feed_file_name())


def folder_date() -> Column:
    """Parse the date segment of a snapshot key, returning null unless it is exactly a valid ``yyyy-mm-dd``."""
    segment = F.split_part("obj_key", F.lit("/"), F.lit(4))
    return F.when(
        segment.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
        segment.try_cast("date"),
    )
