"""Read landing zone tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoopline.files import Location
from hoopline.schemas import LANDING_SCHEMAS


def filter_by_league(df: DataFrame, league_id: str | None) -> DataFrame:
    """Filter rows by ``league_id``, or return all rows if it is None."""
    return df if league_id is None else df.filter(df["league_id"] == league_id)


def _table(name: str) -> property:
    return property(lambda landing: landing.read(name), doc=f"The table ``{name}``.")


class LandingZone:
    """An input folder that stores each table as a ``<name>.parquet`` file or folder of files."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    game_log = _table("game_log")
    scoreboard_polls = _table("scoreboard_polls")
    roster = _table("roster")
    career_lines = _table("career_lines")
    player_bios = _table("player_bios")
    stored_team_stats = _table("stored_team_stats")
    stored_team_games = _table("stored_team_games")
    stored_team_box = _table("stored_team_box")
    stored_player_box = _table("stored_player_box")

    @property
    def box_replies(self) -> DataFrame:
        return self._replies("box_replies")

    @property
    def feed_replies(self) -> DataFrame:
        return self._replies("feed_replies")

    def _replies(self, name: str) -> DataFrame:
        """Read raw replies, repartitioning if needed so that parsing uses all cores.

        JSON compresses about tenfold, so a table with few file splits can still be costly to parse.
        Only such tables are shuffled; larger ones are parsed in their input partitions.
        """
        replies = self.read(name)
        parallelism = self.spark.sparkContext.defaultParallelism
        if 2 * replies.rdd.getNumPartitions() <= parallelism:
            return replies.repartition(parallelism)
        return replies

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(LANDING_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def summary(self) -> dict[str, tuple[int, ...]]:
        """Return per-table file metadata for detecting new files, without opening any."""
        return {
            n: Location(self.spark, f"{self.folder}/{n}.parquet").summary()
            for n in LANDING_SCHEMAS
        }

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a stream that picks up files as they are added."""
        reader = self.spark.readStream.schema(LANDING_SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        path = f"{self.folder}/{name}.parquet"
        if Location(self.spark, path).is_file():
            # A file stream source requires a folder or a glob, so match a single file with a glob.
            path = f"{self.folder}/{{{name}.parquet}}"
        return reader.parquet(path)
