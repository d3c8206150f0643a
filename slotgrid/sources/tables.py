"""Access to the source tables by name, independent of the storage backend."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession

from slotgrid.sources.schemas import SCHEMAS, SIGNUPS
from slotgrid.storage.table import Table


class Sources(ABC):
    """Base class for source table readers. Each table has the columns declared in ``SCHEMAS``."""

    @abstractmethod
    def read(self, name: str) -> DataFrame:
        """Read a source table by name."""

    @property
    def seminars(self) -> DataFrame:
        """The seminar catalogue, one row per seminar id."""
        return self.read("seminars")

    @property
    def slots(self) -> DataFrame:
        """The numbered time slots in which seminars run."""
        return self.read("seminar_numbers")

    @property
    def signups(self) -> DataFrame:
        """One row per sign-up for a seminar in a time slot."""
        return self.read(SIGNUPS)

    @property
    def signup_changes(self) -> DataFrame:
        """The change log of subsequent sign-ups and cancellations."""
        return self.read("enrollment_changes")

    @property
    def users(self) -> DataFrame:
        """The bot's users, each with the title of their seminar or null."""
        return self.read("bot_users")

    @property
    def send_log(self) -> DataFrame:
        """One row per message delivery attempt; may contain duplicates."""
        return self.read("send_log")

    @property
    def counselors(self) -> DataFrame:
        """One row per counselor id."""
        return self.read("counselors")

    @property
    def counseling(self) -> DataFrame:
        """One row per offered counseling slot; a null ``user_id`` means the slot is available."""
        return self.read("counseling")

    @property
    def counseling_changes(self) -> DataFrame:
        """The change log of subsequent counseling slot bookings, releases and withdrawals."""
        return self.read("counseling_changes")

    @property
    def sheet_cells(self) -> DataFrame:
        """The cells of the published report worksheet."""
        return self.read("sheet_cells")

    @property
    def schedule_sheets(self) -> DataFrame:
        """The rows of the schedule worksheets; row 1 of each is its header."""
        return self.read("schedule_sheets")

    @property
    def schedule(self) -> DataFrame:
        """The schedule table as of the latest load."""
        return self.read("schedule_live")

    @property
    def benches(self) -> DataFrame:
        """One row per bench, with its room and seat count."""
        return self.read("room_seats")

    @property
    def seminar_durations(self) -> DataFrame:
        """The duration of each seminar, in minutes."""
        return self.read("seminar_durations")

    @property
    def counseling_durations(self) -> DataFrame:
        """The slot duration for each counselor, in minutes."""
        return self.read("counseling_durations")


class StoredSources(Sources):
    """Tables that may be modified while a job runs. Each read returns the latest commit."""

    def __init__(self, **tables: Table):
        self._tables = tables

    def read(self, name: str) -> DataFrame:
        return self._tables[name].read()


class ParquetSources(Sources):
    """Tables stored at ``<folder>/<name>.parquet``, each a single file or a directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def working_copy(self, name: str) -> Table:
        """Return a scratch table seeded from the named table. Writes don't affect the source."""
        return Table.scratch(self.spark, name).start_from(
            self.path(name), SCHEMAS[name]
        )
