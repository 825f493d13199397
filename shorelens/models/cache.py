"""Model caching: load a model once per Python worker and reuse it across tasks and batches."""

import hashlib
import pickle
from collections.abc import Callable
from functools import lru_cache
from uuid import UUID

from pyspark import Broadcast, SparkContext, cloudpickle
from pyspark.ml.model_cache import ModelCache
from pyspark.sql import SparkSession

from shorelens.models.base import Model, Scorer


def make_cached_loader(spark: SparkSession, model: Model) -> Callable[[], Scorer]:
    """Return a lightweight, caching replacement for `model.load` to call inside tasks.

    The model is broadcast once to each executor. Its scorer is stored in Spark's `ModelCache`, keyed by a hash of the
    pickled model, because a worker evicts a broadcast as soon as it runs a task that does not use it.
    """
    cache_key, model_broadcast = _broadcast_model(
        spark.sparkContext, cloudpickle.dumps(model)
    )

    def load() -> Scorer:
        if (scorer := ModelCache.get(cache_key)) is None:
            scorer = pickle.loads(model_broadcast.value).load()
            ModelCache.add(cache_key, scorer)
        return scorer

    return load


@lru_cache(maxsize=3)
def _broadcast_model(context: SparkContext, pickled: bytes) -> tuple[UUID, Broadcast]:
    return UUID(
        bytes=hashlib.blake2b(pickled, digest_size=16).digest()
    ), context.broadcast(pickled)
