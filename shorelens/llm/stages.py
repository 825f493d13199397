"""Run corpus stages sequentially with checkpoints, so an interrupted run loses only the stage in progress."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shorelens.llm.queries import read_table
from shorelens.storage.folders import Folder

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_ORIGIN_FILE = "_origin.json"


def run_stages(
    spark: SparkSession, stages: Sequence[tuple[str, Stage]], data_dir: str, output: str
) -> dict[str, DataFrame]:
    """Run the `documents` table in `data_dir` through `stages`, and return each stage's Parquet table by name.

    Tables are written atomically under `output`, and a stage is skipped if its table already exists. An existing table
    built from a different input folder or stage sequence raises an error. Changes to input files or settings are not
    detected, so they require a new `output`.
    """
    output_folder, tables = Folder(spark, output), {}
    docs = read_table(spark, data_dir, "documents")
    for name, stage in stages:
        lineage = {"data": Folder(spark, data_dir).uri, "stages": [*tables, name]}
        if not output_folder.has(name):
            with output_folder.staged(name) as staging:
                stage(spark, docs, data_dir).write.parquet(staging.uri)
                staging.write(_ORIGIN_FILE, json.dumps(lineage).encode())
        elif (
            stored_lineage := json.loads(output_folder.read(f"{name}/{_ORIGIN_FILE}"))
        ) != lineage:
            raise ValueError(
                f"{output_folder.uri}/{name} was made from {stored_lineage}, not from {lineage}; choose a new output folder"
            )
        docs = tables[name] = spark.read.parquet(f"{output_folder.uri}/{name}")
    return tables
