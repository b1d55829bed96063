"""Read and write the player profile CSV export and the JSON Lines archive of raw replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.files import Location
from hoopline.functions.dates import utc_date
from hoopline.schemas import LANDING_SCHEMAS
from hoopline.session import create_small_dataframe
from hoopline.sources.box_replies import ROOT_PATHS
from hoopline.sources.tables import isolated_append_writer, repartition_for_write

PROFILE_FOLDER = "player_profiles"
# Column name -> CSV header, in export order.
PROFILE_HEADERS = {
    "player_id": "PLAYER_ID",
    "player_name": "PLAYER_NAME",
    "team_name": "TEAM_NAME",
    "player_position": "POSITION",
    "height": "HEIGHT",
    "weight": "WEIGHT",
    "country": "COUNTRY",
    "dob": "D.O.B",
    "draft_class": "DRAFT_CLASS",
    "years_in_league": "YEARS_IN_LEAGUE",
}
_PROFILE_NUMERIC_TYPES = {"player_id": "bigint", "years_in_league": "int"}
# Use RFC 4180 quoting and disable trimming so that strings round-trip unchanged.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

ARCHIVE_FOLDER = "reply_archive"
_ARCHIVE_PARTITION_COLUMNS = ("feed", "fetch_date")
_ARCHIVE_SCHEMA = f"{LANDING_SCHEMAS['box_replies']}, feed string, fetch_date date"
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def write_profiles(profiles: DataFrame, folder: str) -> None:
    """Write profiles as CSV files to ``<folder>/player_profiles``, overwriting any earlier export."""
    export_rows = profiles.select(*PROFILE_HEADERS).toDF(*PROFILE_HEADERS.values())
    writer = export_rows.write.options(**_CSV_OPTIONS, quoteAll=True).mode("overwrite")
    writer.csv(f"{folder}/{PROFILE_FOLDER}")


def read_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Read the profile export. Empty strings become null because CSV cannot distinguish the two."""
    schema = ", ".join(
        f"`{header}` {_PROFILE_NUMERIC_TYPES.get(name, 'string')}"
        for name, header in PROFILE_HEADERS.items()
    )
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST"
    )
    return reader.csv(f"{folder}/{PROFILE_FOLDER}").toDF(*PROFILE_HEADERS)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archived replies. Filters on ``feed`` and ``fetch_date`` use partition pruning."""
    archive = Location(spark, f"{folder}/{ARCHIVE_FOLDER}")
    if not archive.exists():
        return create_small_dataframe(spark, [], _ARCHIVE_SCHEMA)
    return (
        spark.read.schema(_ARCHIVE_SCHEMA)
        .options(**_JSON_OPTIONS, mode="FAILFAST")
        .json(archive.path)
    )


def append_to_archive(replies: DataFrame, folder: str) -> None:
    """Append replies not yet archived, partitioned as ``feed=<endpoint>/fetch_date=<UTC date>``.

    Unknown endpoints go to ``feed=other``, since their values may not be valid folder names.
    """
    feed = F.when(F.col("endpoint").isin(*ROOT_PATHS), F.col("endpoint")).otherwise(
        "other"
    )
    incoming = replies.withColumns(
        {"feed": feed, "fetch_date": utc_date(F.col("fetched_at"))}
    )
    min_date, max_date = incoming.agg(F.min("fetch_date"), F.max("fetch_date")).first()
    archived = read_archive(replies.sparkSession, folder)
    archived_in_range = archived.filter(F.col("fetch_date").between(min_date, max_date))
    new_replies = incoming.dropDuplicates(["reply_id"]).join(
        archived_in_range, "reply_id", "left_anti"
    )
    writer = repartition_for_write(
        new_replies, *_ARCHIVE_PARTITION_COLUMNS
    ).write.partitionBy(*_ARCHIVE_PARTITION_COLUMNS)
    isolated_append_writer(writer).options(**_JSON_OPTIONS).json(
        f"{folder}/{ARCHIVE_FOLDER}"
    )
