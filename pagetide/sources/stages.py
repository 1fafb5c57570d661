"""Resumable job stages that each write their output once."""

import json
import logging
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import SparkSession

from pagetide import storage
from pagetide.functions.columns import create_values_df

log = logging.getLogger(__name__)


class StageRunner:
    """Runs each named stage once and commits its output to `folder/<name>`.

    A stage writes under `folder/_attempts` and is committed with a rename, so the file system must
    support atomic folder renames. Partial output from interrupted attempts is never read.
    `settings` is the configuration that affects the output. Resuming in a folder initialized with
    different settings raises ValueError.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: Mapping[str, object]
    ):
        self._spark = spark
        self._folder = folder
        settings_json = json.dumps(settings, sort_keys=True, default=str)
        settings_path = self.run(
            "settings", create_values_df(spark, "value", [settings_json]).write.text
        )
        if (
            stored_settings := spark.read.text(settings_path).first().value
        ) != settings_json:
            raise ValueError(
                f"{folder} was begun with the settings {stored_settings}, not {settings_json}"
            )

    def run(self, name: str, write_fn: Callable[[str], object]) -> str:
        """Run `write_fn` unless the stage is already complete, and return its output path."""
        output_path = f"{self._folder}/{name}"
        if not storage.is_folder(self._spark, output_path):
            attempt_path = f"{self._folder}/_attempts/{name}-{uuid.uuid4().hex}"
            write_fn(attempt_path)
            storage.move(self._spark, attempt_path, output_path)
            log.info("finished %s, which is now %s", attempt_path, output_path)
        return output_path
