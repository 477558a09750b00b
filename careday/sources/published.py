"""Outputs that each run replaces as a whole, whatever process made the last one.

Every publication writes a version in a folder of its own.  A small text file then names
it as the current one.  Until that file is there, readers keep getting the version
before, so a run that stops halfway changes nothing.  Earlier versions stay, since
someone may still read them; a site removes them by its own rules of retention.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from careday.sources.tables import NOTHING_STORED


class Published:
    """The versions of one output under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _last_mark(self) -> str | None:
        """``<number> <version>`` of the latest publication; of two runs at the same time, one wins for all readers."""
        try:
            marks = self.spark.read.schema("value string").option("recursiveFileLookup", True).text(f"{self.folder}/published")
            return marks.agg(F.max("value")).first()[0]
        except AnalysisException as error:
            if error.getCondition() in NOTHING_STORED:
                return None
            raise

    def current(self) -> str | None:
        """The folder of the current version, None before the first publication."""
        mark = self._last_mark()
        return mark and f"{self.folder}/versions/{mark.split()[1]}"

    def publish(self, write: Callable[[str], None]) -> str:
        """Let ``write`` fill a new folder, then make it the current version; returns the folder."""
        version = uuid.uuid4().hex
        path = f"{self.folder}/versions/{version}"
        write(path)
        mark = self._last_mark()
        number = int(mark.split()[0]) + 1 if mark else 1
        (self.spark.createDataFrame([(f"{number:012d} {version}",)], "value string").coalesce(1)
         .write.text(f"{self.folder}/published/{version}"))
        return path
