"""Bulk requests to a search cluster, settled document by document.

A *cluster* is a picklable callable: it gets the lines of one bulk request (an
action line and a source line for each document) and returns each document's
status.  Busy documents are sent again, all others are settled.  A cluster that stays
busy fails the job: nothing is given up, and a new run sends the same ids again.
"""

from __future__ import annotations

import json
import re
import time
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame

from docferry.operators.http import ask

BUSY = (429, 502, 503, 504)
WRITTEN = (200, 201)


@dataclass(frozen=True)
class HttpCluster:
    """A cluster behind the web address ``url``.

    Where a request as a whole fails, its status counts for each document.
    """

    url: str
    timeout_s: float = 60.0

    def __call__(self, lines: list[str]) -> list[int]:
        answer = ask(self.url.rstrip("/") + "/_bulk", "POST", ("\n".join(lines) + "\n").encode("utf-8"),
                     "application/x-ndjson", self.timeout_s)
        if not answer.ok:
            return [answer.status or 503] * (len(lines) // 2)
        try:
            return statuses(answer.body)
        except (ValueError, KeyError):
            return [503] * (len(lines) // 2)


def statuses(answer: bytes) -> list[int]:
    """The status of each item in a cluster's answer to a bulk request."""
    return [next(iter(item.values()))["status"] for item in json.loads(answer)["items"]]


@dataclass
class StandInCluster:
    """A cluster for offline runs, which opens no socket.

    It refuses index names that a search cluster would refuse, and is busy the
    first time it gets an id that begins with 0.
    """

    refused: str = r'[A-Z ,\\/*?"<>|#]|^[-_+]'
    put_off: set[str] = field(default_factory=set)

    def __call__(self, lines: list[str]) -> list[int]:
        return [self._answer(json.loads(line)["index"]) for line in lines[::2]]

    def _answer(self, item: dict) -> int:
        if re.search(self.refused, item["_index"]):
            return 400
        if item["_id"].startswith("0") and item["_id"] not in self.put_off:
            self.put_off.add(item["_id"])
            return 429
        self.put_off.discard(item["_id"])
        return 201


def _lines(row) -> tuple[str, str]:
    action = {"index": {"_index": row["_index"], "_type": row["_type"], "_id": row["_id"]}}
    return json.dumps(action, ensure_ascii=False), row["_source"]


class ClusterUnavailable(RuntimeError):
    """Documents are still busy after all tries."""


def send_all(rows: list[dict], cluster, wait_s: float, most_tries: int) -> None:
    """Send rows in one request, then the busy ones again; sets status and attempts."""
    tries = 0
    while rows and tries < most_tries:
        if tries:
            time.sleep(wait_s * 2 ** (tries - 1))
        tries += 1
        answers = cluster([line for row in rows for line in _lines(row)])
        if len(answers) != len(rows):
            raise RuntimeError(f"{len(answers)} answers for {len(rows)} documents")
        for row, status in zip(rows, answers):
            row["status"], row["attempts"] = status, tries
        rows = [row for row in rows if row["status"] in BUSY]
    if rows:
        raise ClusterUnavailable(f"{len(rows)} documents still get status {rows[0]['status']} after {tries} tries")


def deliver(requests: DataFrame, cluster, size: int = 500, most_chars: int = 8 << 20, wait_s: float = 0.0,
            most_tries: int = 8) -> DataFrame:
    """Index requests with each one's last ``status`` and how often it was sent.

    An ``errors`` column, when present, is kept.
    A bulk request has at most ``size`` documents and, unless one alone is
    longer, ``most_chars`` of source.  Every action on the result sends again,
    so write it down first.  Ids are fixed: a repeated task changes nothing.
    """
    columns = ["topic", "partition", "offset", "branch", "_index", "_type", "_id", "_source"]
    noted = ["errors"] if "errors" in requests.columns else []

    def run(batches):
        for batch in batches:
            rows, group, chars = batch.to_dict("records"), [], 0
            for row in rows:
                if group and (len(group) == size or chars + len(row["_source"]) > most_chars):
                    send_all(group, cluster, wait_s, most_tries)
                    group, chars = [], 0
                group.append(row)
                chars += len(row["_source"])
            send_all(group, cluster, wait_s, most_tries)
            yield pd.DataFrame(rows, columns=[*columns, "status", "attempts", *noted])

    return requests.select(*columns, *noted).mapInPandas(run, """topic string, partition int, offset long, branch string,
        _index string, _type string, _id string, _source string, status int, attempts int""" + ", errors array<string>" * len(noted))
