"""Inputs and settings shared by multiple queries."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame

from shorelens.operators.inference import label_events, get_valid_predictions
from shorelens.operators.routing import split_by_route
from shorelens.sources.catalog import Catalog

# Data before the cutoff is historical, used for training and as a baseline; later data is treated as new.
CUTOFF = datetime(2024, 2, 26, tzinfo=UTC)

# Number of classes scored by the external network.
NUM_RECORDED_CLASSES = 32

# Process a backlog in batches of this size, so that a failure loses one batch rather than the whole run.
MAX_BATCH_BYTES = 256 << 30
# Events are tiny compared with the photos they reference, so the detector uses a much lower batch limit.
DETECTION_BATCH_BYTES = 4 << 30


def recorded_predictions(catalog: Catalog) -> DataFrame:
    """Return `scores`, `label` and `probability` for each path with a valid prediction from the external network."""
    return get_valid_predictions(
        catalog.table("recorded_scores"), catalog.model().labels
    )


def classified_events(catalog: Catalog) -> DataFrame:
    """Return the events that have a recorded prediction, whether or not their file still exists."""
    return label_events(catalog.table("camera_events"), recorded_predictions(catalog))


def alert_events(catalog: Catalog) -> DataFrame:
    """Return the events whose recorded prediction is a speedboat."""
    return split_by_route(classified_events(catalog)).alerts
