"""A search cluster and a broker for rehearsals: they keep what they get in a
folder, open no socket, and break down once.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from docferry.operators.bulk_index import WRITTEN, StandInCluster


@dataclass
class KeepingCluster:
    """A cluster that keeps its documents under ``root``, a full URI.

    Until it is repaired, it takes only the first half of each bulk request and is
    out of reach for the rest.
    """

    root: str
    answer: StandInCluster = field(default_factory=StandInCluster)

    def __call__(self, lines: list[str]) -> list[int]:
        store, base = fs.FileSystem.from_uri(self.root)
        broken = store.get_file_info(f"{base}/repaired").type == fs.FileType.NotFound
        reached = lines[:len(lines) // 4 * 2] if broken else lines
        answers = self.answer(reached)
        held = [json.dumps(json.loads(action)["index"] | {"_source": source})
                for action, source, status in zip(reached[::2], reached[1::2], answers) if status in WRITTEN]
        if held:
            store.create_dir(f"{base}/documents", recursive=True)
            with store.open_output_stream(f"{base}/documents/{uuid.uuid4().hex}.json") as out:
                out.write("\n".join(held).encode("utf-8"))
        return answers + [503] * ((len(lines) - len(reached)) // 2)

    def repair(self) -> None:
        store, base = fs.FileSystem.from_uri(self.root)
        store.create_dir(base, recursive=True)
        store.open_output_stream(f"{base}/repaired").close()

    def documents(self, spark: SparkSession) -> DataFrame:
        """One row per (_index, _id); a document that was sent again is the same."""
        held = spark.read.schema("_index string, _id string, _source string").json(f"{self.root}/documents")
        return held.dropDuplicates(["_index", "_id"])


class BrokerUnavailable(RuntimeError):
    """The broker went away while it was sent messages."""


@dataclass
class KeepingBroker:
    """A broker that keeps its messages under ``root``; it breaks down in the middle of the first batch."""

    root: str
    broken: bool = True

    def __call__(self, messages: DataFrame) -> None:
        taken = messages.where("xxhash64(value) % 2 = 0") if self.broken else messages
        taken.write.mode("append").parquet(self.root)
        if self.broken:
            self.broken = False
            raise BrokerUnavailable("half of the messages were sent")
