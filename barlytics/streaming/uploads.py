"""Streaming ingestion job for uploaded CSV files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics import schemas
from barlytics.operators.scaling import broadcast_if_small
from barlytics.schemas import BOOLEAN, COUNT, TIMESTAMP, TEXT
from barlytics.session import cached
from barlytics.sources import bar_files
from barlytics.streaming.landing import LandingJob


@dataclass(eq=False)
class LatestValidFilesJob(LandingJob):
    """Maintains bars from the latest valid file per name, so invalid uploads never overwrite data.

    `verdicts` stores every file's validation result; `bars` stores the current files' parsed rows.
    """

    input_schema = schemas.BAR_FILES
    _VERDICTS = schemas.schema(
        file_id=COUNT,
        file_name=TEXT,
        landed_at=TIMESTAMP,
        bad_lines=COUNT,
        accepted=BOOLEAN,
        reason=TEXT,
    )
    _BARS = schemas.schema(
        schemas.BARS, file_id=COUNT, file_name=TEXT, landed_at=TIMESTAMP, line_no=COUNT
    )

    def __post_init__(self) -> None:
        self.verdicts = self._table(
            "verdicts", self._VERDICTS, lambda df: df.distinct()
        )
        self.bars = self._table("bars", self._BARS, self._of_newest_files)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(bar_files.parse_lines(batch)) as lines:
            self.verdicts.merge(bar_files.validate_files(lines), batch_id)
            self.bars.merge(bar_files.select_accepted_bars(lines), batch_id)

    def rejected(self) -> DataFrame:
        """Return the files that failed validation, with their rejection reasons."""
        return self.verdicts.read().filter(~F.col("accepted")).drop("accepted")

    def read(self) -> DataFrame:
        """Return upload and rejection counts, the current file ID and bar stats per file name."""
        accepted_version = F.when(F.col("accepted"), F.struct(*bar_files.FILE_VERSION))
        upload_stats = (
            self.verdicts.read()
            .groupBy("file_name")
            .agg(
                F.count("*").alias("files_seen"),
                F.count_if(~F.col("accepted")).alias("files_rejected"),
                F.max(accepted_version)["file_id"].alias("file_id"),
            )
        )
        bar_stats = (
            self.bars.read()
            .groupBy("file_name")
            .agg(
                F.count("*").alias("n_rows"),
                F.count_distinct("ticker").alias("n_tickers"),
                F.min("date").alias("first_date"),
                F.max("date").alias("last_date"),
            )
        )
        return upload_stats.join(bar_stats, "file_name", "left").fillna(
            {"n_rows": 0, "n_tickers": 0}
        )

    @staticmethod
    def _of_newest_files(bars: DataFrame) -> DataFrame:
        """Return the distinct bars from the latest valid file per name.

        Every valid file has at least one bar, so the current files can be derived from `bars` alone.
        """
        latest_file_ids = broadcast_if_small(bar_files.get_latest_file_ids(bars))
        return bars.join(latest_file_ids, "file_id", "left_semi").distinct()
