"""Detection logic shared by the batch and streaming jobs: routes events to alerts, tracking records and rejects."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shorelens.models.base import Model
from shorelens.operators.inference import classify, build_log_entries
from shorelens.operators.joins import lookup_join, bloom_semi_join
from shorelens.operators.messages import with_alert, with_tracking_record
from shorelens.operators.routing import DEFAULT_WATCH_LIST, is_on_watch_list
from shorelens.session import cached
from shorelens.sources.images import ImageStore

CLASSIFICATION_SCHEMA = "source_file string, outcome string, label string, probability float, image_bytes binary"


class UndecodableImageError(ValueError):
    """Raised when an event references a file that is not a complete JPEG and `fail_on_undecodable` is set."""


@dataclass(frozen=True)
class Detections:
    """Detection results for a batch of events.

    `outcomes` has one row per event, with its `label`, `probability` and `outcome`: `missing`, `undecodable`,
    `no_prediction`, `alert` or `tracked`. `photos` holds the bytes of each file that raised an alert.
    `new_verdicts` has one `CLASSIFICATION_SCHEMA` row per file classified in this batch.
    """

    outcomes: DataFrame
    photos: DataFrame
    new_verdicts: DataFrame

    def alerts(self) -> DataFrame:
        return with_alert(
            lookup_join(
                self.outcomes.filter("outcome = 'alert'"), self.photos, "source_file"
            )
        )

    def tracking(self) -> DataFrame:
        return with_tracking_record(self.outcomes.filter("outcome = 'tracked'"))

    def rejects(self) -> DataFrame:
        return self.outcomes.filter(
            "outcome IN ('undecodable', 'no_prediction')"
        ).withColumnRenamed("outcome", "reason")

    def dropped(self) -> DataFrame:
        return self.outcomes.filter("outcome = 'missing'")

    def log(self) -> DataFrame:
        entries = build_log_entries(self.outcomes.filter("outcome <> 'missing'"))
        return entries.selectExpr(
            "* EXCEPT (outcome)", "if(stage = 'matched', outcome, NULL) AS outcome"
        )


@dataclass(frozen=True)
class Detector:
    """Classifies the images referenced by events.

    With `fail_on_undecodable`, an undecodable image fails the job before any output is written.
    """

    images: ImageStore
    model: Model
    watch_list: Sequence[str] = DEFAULT_WATCH_LIST
    fail_on_undecodable: bool = False

    @contextmanager
    def detect(
        self, events: DataFrame, known_results: DataFrame | None = None
    ) -> Iterator[Detections]:
        """Classify a batch of events and cache the results until the context exits.

        Each file is read and scored once, however many events reference it. Decoded pixels are never shuffled, and the
        original bytes are kept only for files that raise an alert. Files in `known_results` are not read at all.
        """
        source_files = events.select("source_file").distinct()
        if known_results is not None:
            known_results = bloom_semi_join(known_results, "source_file", source_files)
            source_files = source_files.join(known_results, "source_file", "left_anti")
        with cached(source_files.toDF("path")) as paths, cached(
            self._judge(self.images.fetch(paths))
        ) as new_results:
            results = (
                new_results
                if known_results is None
                else new_results.unionByName(known_results)
            )
            joined = lookup_join(
                events, results.drop("image_bytes"), "source_file", how="left"
            )
            with cached(joined.fillna({"outcome": "missing"})) as outcomes:
                if self.fail_on_undecodable and (
                    undecodable_row := outcomes.filter(
                        "outcome = 'undecodable'"
                    ).first()
                ):
                    raise UndecodableImageError(
                        f"{undecodable_row.source_file} is not a whole JPEG"
                    )
                alert_images = results.filter("outcome = 'alert'").select(
                    "source_file", "image_bytes"
                )
                yield Detections(outcomes, alert_images, new_results)

    def _judge(self, files: DataFrame) -> DataFrame:
        return (
            classify(files, self.model)
            .withColumn("suspicious", is_on_watch_list("label", self.watch_list))
            .selectExpr(
                "path AS source_file",
                """CASE WHEN status = 'undecodable' THEN 'undecodable'
                        WHEN status <> 'ok' THEN 'no_prediction'
                        WHEN suspicious THEN 'alert'
                        ELSE 'tracked' END AS outcome""",
                "label",
                "if(status = 'ok', probability, NULL) AS probability",
                "if(suspicious, content, NULL) AS image_bytes",
            )
        )
