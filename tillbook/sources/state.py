"""Persist job state between runs when it is too small to warrant a table."""

import json
from contextlib import suppress

from pyspark.sql import SparkSession

from tillbook.storage import list_entry_names, read_text, write_text

_ALTERNATING_FILE_NAMES = ("even.json", "odd.json")


class StateFile:
    """A small JSON object on shared storage. An interrupted ``save`` leaves either the old or the new state intact.

    Writes alternate between two files, so the latest complete version is never overwritten. This avoids the need for
    an atomic rename, which object stores lack. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def load(self) -> dict:
        """Return the latest fully written state, or an empty dict if there is none."""
        return self._latest()["state"]

    def save(self, state: dict) -> None:
        """Save ``state`` as the latest version. Dates and decimals are serialized as strings."""
        version = self._latest()["version"] + 1
        payload = json.dumps({"version": version, "state": state}, default=str)
        write_text(
            self._spark,
            f"{self._folder}/{_ALTERNATING_FILE_NAMES[version % 2]}",
            payload,
        )

    def _latest(self) -> dict:
        snapshots = [{"version": -1, "state": {}}]
        for name in list_entry_names(self._spark, self._folder).intersection(
            _ALTERNATING_FILE_NAMES
        ):
            with suppress(json.JSONDecodeError):
                snapshots.append(
                    json.loads(read_text(self._spark, f"{self._folder}/{name}"))
                )
        return max(snapshots, key=lambda snapshot: snapshot["version"])
