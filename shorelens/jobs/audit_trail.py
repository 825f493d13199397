"""Classifier audit trail: records the file submitted for scoring for each event, and its top prediction."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from shorelens.operators.inference import label_events, build_log_entries
from shorelens.storage.tables import SnapshotTable

log = logging.getLogger(__name__)


class AuditTrail(NamedTuple):
    entries: DataFrame
    n_started: int
    n_matched: int


def write_audit_trail(
    events_df: DataFrame, files_df: DataFrame, predictions_df: DataFrame, path: str
) -> AuditTrail:
    """Write a `started` entry for each event whose file exists, plus a `matched` entry if it has a prediction."""
    labelled_df = label_events(
        events_df, files_df.select("path").join(predictions_df, "path", "left")
    )
    entries_df = build_log_entries(labelled_df).select(
        "event_id", "stage", "source_file", "label", "probability"
    )
    observation = Observation()
    stage_counts = [
        F.expr(f"count_if(stage = '{stage}') AS n_{stage}")
        for stage in ("started", "matched")
    ]
    stored_df = SnapshotTable(events_df.sparkSession, path).replace(
        entries_df.observe(observation, *stage_counts)
    )
    trail = AuditTrail(stored_df, **observation.get)
    log.info("%d events were started and %d matched", trail.n_started, trail.n_matched)
    return trail
