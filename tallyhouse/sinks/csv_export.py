"""CSV exports for consumers outside Spark.

An export is always at ``<target>/<name>``, and a completed run leaves nothing else in the target.
Each run writes to a hidden staging folder and then swaps it in, so readers never see a partial
export or files from two runs. The previous version is archived in ``<target>.earlier``.
"""

import uuid
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.folders import Folder
from tallyhouse.sinks.store import Table

# Escape quotes by doubling them and preserve whitespace so that strings round-trip unchanged.
_CSV_WRITE_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True, eq=False, kw_only=True)
class CsvExport(Table):
    """A CSV export partitioned by the ``folder_by`` column."""

    folder_by: str

    def publish(self, df: DataFrame, target: str) -> str:
        """Replace the current export with ``df``, preserving row order, and return its path."""
        spark = df.sparkSession
        target = target.rstrip("/")
        run_id = f"{self.name}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        staging_path = f"{target}/_{run_id}"
        export_path = f"{target}/{self.name}"
        df.select(*self.columns).write.partitionBy(self.folder_by).options(
            **_CSV_WRITE_OPTIONS
        ).csv(staging_path)
        if self.name in Folder(spark, target).names():
            Folder(spark, export_path).move_to(f"{target}.earlier/before-{run_id}")
        Folder(spark, staging_path).move_to(export_path)
        return export_path

    def read(self, spark: SparkSession, target: str) -> DataFrame:
        """Read the current export with its declared schema. Quoted values may contain newlines."""
        reader = spark.read.schema(self.schema).options(
            **_CSV_WRITE_OPTIONS, multiLine=True, lineSep="\n"
        )
        return reader.csv(f"{target}/{self.name}").select(*self.columns)
