"""Storage layout of the warehouse layers under a single root directory."""

from __future__ import annotations

from pyspark.sql import SparkSession

from moodlake import schemas
from moodlake.sources.files import Location
from moodlake.sources.scratch import new_folder
from moodlake.sources.stored import StoredTable


class StoredStar:
    """The stored fact table and the three dimension tables it references by surrogate key."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.times = StoredTable(spark, folder, schemas.DIM_TIME)
        self.videos = StoredTable(spark, folder, schemas.DIM_VIDEO)
        self.authors = StoredTable(spark, folder, schemas.DIM_AUTHOR)
        self.facts = StoredTable(spark, folder, schemas.FACT_SENTIMENT)

    def tables(self) -> list[StoredTable]:
        return [self.times, self.videos, self.authors, self.facts]


class Warehouse:
    """The tables under `root`, on any file system that all executors can reach. Opening one writes nothing."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.bronze = StoredTable(spark, root, schemas.BRONZE)
        self.archive = StoredTable(spark, root, schemas.BRONZE_ARCHIVE)
        self.quarantine = StoredTable(spark, root, schemas.QUARANTINE)
        self.silver = StoredTable(spark, root, schemas.SILVER)
        self.daily = StoredTable(spark, root, schemas.DAILY_VIDEO_STATS)
        self.daily_sentiment = StoredTable(spark, root, schemas.DAILY_SENTIMENT_STATS)

    @classmethod
    def in_shared_folder(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse for a one-off run."""
        return cls(spark, new_folder(spark, "warehouse"))

    def star(self) -> StoredStar:
        """Return the latest fully written version of the star schema.

        A rebuild reassigns surrogate keys, so it uses a new directory and writes the fact table last.
        This ensures that readers never see old facts with new dimensions.
        """
        stars = (self._star(version) for version in reversed(self._star_numbers()))
        return next((star for star in stars if star.facts.exists()), self._star(0))

    def next_star(self) -> StoredStar:
        """Return a new, empty star schema version, which becomes current once its fact table is written."""
        return self._star(max(self._star_numbers(), default=0) + 1)

    def tables(self) -> list[StoredTable]:
        """Return the tables written by a full run, from Bronze to the daily table."""
        return [self.bronze, self.silver, *self.star().tables(), self.daily]

    def superseded(self) -> list[str]:
        """Return the paths of old star schema and table versions, which can be deleted once no job is reading them."""
        current_path = self.star().folder
        old_star_paths = [
            star.folder
            for star in map(self._star, self._star_numbers())
            if star.folder < current_path
        ]
        tables = [*self.tables(), self.archive, self.quarantine, self.daily_sentiment]
        return [
            *old_star_paths,
            *(path for table in tables for path in table.superseded()),
        ]

    def _star(self, version: int) -> StoredStar:
        return StoredStar(self.spark, f"{self.root}/star/{version:08d}")

    def _star_numbers(self) -> list[int]:
        return [
            int(name)
            for name in Location(self.spark, f"{self.root}/star").names()
            if name.isdigit()
        ]
