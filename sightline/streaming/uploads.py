"""Incremental ingestion of uploaded workbooks into a raw transactions table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from sightline.sources import workbooks
from sightline.sources.store import StoredTable
from sightline.streaming.maintained import MaintainedResult
from sightline.workspace import stage

TRANSACTIONS = StoredTable("transactions")
FILES = StoredTable("files", indexed="file_name")


class WorkbookIngest(MaintainedResult):
    """Ingests batches of uploads, appending each file's rows atomically and only once per file name."""

    tables = (TRANSACTIONS, FILES)

    def changes(self, batch: DataFrame) -> Mapping[StoredTable, DataFrame]:
        new_files = self.store.unseen(FILES, batch.select("file_name", "content"))
        decoded_df = stage(workbooks.decode(new_files), "decoded")
        return {
            TRANSACTIONS: workbooks.parse_sheet_rows(decoded_df),
            FILES: workbooks.get_file_statuses(decoded_df),
        }

    def read(self) -> DataFrame:
        return self.store.read(TRANSACTIONS)

    def quarantine(self) -> DataFrame:
        """Return the files that failed to load, with the reason for each."""
        return workbooks.get_skipped_files(self.store.read(FILES))


class UploadFolderIngest(WorkbookIngest):
    """Ingests workbooks added to ``upload_folder``. Files must be fully written, then moved in atomically."""

    def __init__(self, spark: SparkSession, folder: str, upload_folder: str):
        super().__init__(spark, folder)
        self._upload_folder = upload_folder

    def quarantine(self) -> DataFrame:
        """Return the failed files, including zero-byte files, which never reach a batch and are listed on demand."""
        empty_uploads = workbooks.list_empty_uploads(
            self.store.spark, self._upload_folder
        ).drop("uploaded_at")
        return (
            super()
            .quarantine()
            .union(
                workbooks.get_skipped_files(
                    workbooks.decode(self.store.unseen(FILES, empty_uploads))
                )
            )
        )
