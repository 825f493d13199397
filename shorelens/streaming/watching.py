"""Base class for streaming jobs that process new files in a watched folder."""

from abc import abstractmethod
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shorelens.operators.ordering import KeyedOrdering, sum_before
from shorelens.session import checkpoint_to_parquet, get_task_count
from shorelens.sources.listing import FILE_SCHEMA, listed
from shorelens.storage.files import read_file_content
from shorelens.storage.folders import Folder
from shorelens.storage.tables import BatchTable
from shorelens.streaming.job import StreamJob

_OLDEST_FIRST = KeyedOrdering(["queue"], ["modified_ns", "file_name"])


class _Backlog(NamedTuple):
    """Metadata of a persisted file listing. Each micro-batch from `first_batch` onward processes one of its pages."""

    first_batch: int = 0
    first_page: int = 0
    n_pages: int = 0
    page_bytes: int = 0


class FolderWatchJob(StreamJob):
    """Passes the files in `watched_dir` to `handle`, oldest first, in pages limited by file count and total size.

    A folder has no offsets, so the streaming source only supplies batch IDs. When there is no backlog, a batch lists
    the folder, and Spark sorts the listing and persists it in pages. That batch and the following ones each process one
    page. As a result, no single process holds the full listing, and a replayed batch reads the same files even if new
    ones have arrived.
    """

    recursive = False
    bytes_per_task = 32 << 20
    default_batch_bytes = 64 << 30

    def __init__(
        self,
        spark: SparkSession,
        watched_dir: str,
        folder: str,
        max_batch_files: int = 100_000,
        max_batch_bytes: int | None = None,
    ):
        super().__init__(
            spark.readStream.load(format="rate-micro-batch", rowsPerBatch=1), folder
        )
        self._watched = Folder(spark, watched_dir).create().uri
        self._max_batch_files = max_batch_files
        self._max_batch_bytes = max_batch_bytes or self.default_batch_bytes
        self._listings = BatchTable(
            spark, f"{folder}/listings", f"{FILE_SCHEMA}, page bigint"
        )
        self._last_due = None
        self._is_caught_up = False

    @abstractmethod
    def waiting(self, files_df: DataFrame) -> DataFrame:
        """Filter the listing to files that have not been processed yet."""

    @abstractmethod
    def handle(self, files_df: DataFrame, page_no: int) -> None:
        """Process a page of files with their `content`. Page numbers run consecutively from 0; interrupted pages are replayed."""

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        backlog = _Backlog(**self._listings.last_note())
        if batch_id >= backlog.first_batch + backlog.n_pages:
            backlog = self._list(
                _Backlog(batch_id, backlog.first_page + backlog.n_pages)
            )
            self._last_due = batch_id + backlog.n_pages - 1
        page = batch_id - backlog.first_batch
        if page < backlog.n_pages:
            listing_id = self._listings.last_batch()
            # Listing rows are tiny compared with the files, so base the task count on file size, not listing size.
            n_tasks = max(
                get_task_count(self.spark), backlog.page_bytes // self.bytes_per_task
            )
            page_df = self._listings.read_parts(
                [f"batch_id={listing_id}/page={page}"]
            ).repartition(n_tasks, "file_name")
            files_df = page_df.drop("page").withColumn(
                "content", read_file_content(self._watched, "file_name")
            )
            self.handle(files_df.dropna(subset="content"), backlog.first_page + page)
            # Retain the latest listing even when fully processed: its metadata determines the next page number.
            self._listings.give_up(listing_id - 1)
        self._is_caught_up = self._last_due is not None and batch_id >= self._last_due

    def run(self) -> Self:
        """Drain any existing backlog, process the currently available files, then stop."""
        self._last_due, self._is_caught_up = None, False
        while not self._is_caught_up:
            super().run()
        return self

    def _list(self, backlog: _Backlog) -> _Backlog:
        with listed(self.spark, self._watched, self.recursive) as listing_df:
            pending_df = self.waiting(listing_df)
            n_files, total_bytes = pending_df.selectExpr(
                "count(*)", "sum(size_bytes)"
            ).first()
            if not n_files:
                return backlog
            if (
                n_files <= self._max_batch_files
                and total_bytes <= self._max_batch_bytes
            ):
                paged_df, n_pages = pending_df.withColumn("page", F.lit(0)), 1
            else:
                paged_df = self._paged(checkpoint_to_parquet(pending_df))
                (n_pages,) = paged_df.selectExpr("max(page) + 1").first()
            backlog = backlog._replace(
                n_pages=n_pages, page_bytes=min(total_bytes, self._max_batch_bytes)
            )
            # Rebalance by page so that each listing task does not write its own small file to the partition.
            rebalanced_df = paged_df.hint("rebalance", "page")
            self._listings.append(
                rebalanced_df, self._listings.next_batch(), ["page"], backlog._asdict()
            )
        return backlog

    def _paged(self, files_df: DataFrame) -> DataFrame:
        """Assign files to pages by the count and size limits. A page's last file may push it over the size limit."""
        min_file_cost = max(self._max_batch_bytes // self._max_batch_files, 1)
        page_budget = min(min_file_cost * self._max_batch_files, self._max_batch_bytes)
        running_cost = sum_before(
            f"least(greatest(size_bytes, {min_file_cost}), {page_budget})"
        )
        cumulative_df = _OLDEST_FIRST.accumulate(
            _OLDEST_FIRST.slice(files_df.withColumn("queue", F.lit(0))),
            spent=running_cost,
        )
        return cumulative_df.withColumn("page", F.expr(f"spent DIV {page_budget}"))
