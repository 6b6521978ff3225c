"""Clients for the outside services that enrich documents.

A service takes a one-key JSON request body and answers with text that is
kept unparsed.  A *transport* is a picklable callable ``body -> Reply``; it
is shipped to the executors and called once per eligible row.

``HttpService`` posts to a real endpoint.  ``DigestService`` is a
deterministic stand-in that opens no socket: it answers with a prefix plus the
SHA-256 of the body's single value and fails on a chosen hash prefix, so a
test can predict every reply and failure.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable
from dataclasses import dataclass

from docferry.operators.http import ask, connect


@dataclass(frozen=True)
class Reply:
    ok: bool
    text: str
    error: str | None = None


@dataclass(frozen=True)
class DigestService:
    """Stand-in service: ``prefix`` + hex SHA-256 of the body's value.

    The call fails (``failure`` names how) when the hash starts with
    ``fail_on``.
    """

    name: str
    prefix: str
    field: str
    fail_on: str
    failure: str

    def __call__(self, body: str) -> Reply:
        value = json.loads(body)[self.field]
        digest = hashlib.sha256(value.encode("utf-8")).hexdigest()
        if self.fail_on and digest.startswith(self.fail_on):
            return Reply(False, "", f"{self.name}: {self.failure}")
        return Reply(True, self.prefix + digest)


@dataclass(frozen=True)
class HttpService:
    """POST the JSON body to ``url``; the reply body is the answer.

    A non-2xx status or an I/O error is a failed call.  Each thread keeps its
    connection open from call to call.
    """

    name: str
    url: str
    timeout_s: float = 2.0
    connector: Callable = connect

    def __call__(self, body: str) -> Reply:
        answer = ask(self.url, "POST", body.encode("utf-8"), "application/json; charset=utf-8", self.timeout_s, self.connector)
        if answer.ok:
            return Reply(True, answer.body.decode("utf-8", "replace"))
        return Reply(False, "", f"{self.name}: {answer.error or f'status {answer.status}'}")


@dataclass(frozen=True)
class Services:
    text: object
    face: object
    ocr: object
    concurrency: int = 1


def stand_in_services() -> Services:
    """The deterministic stand-ins used for tests and offline runs."""
    return Services(
        text=DigestService("text", "text:", "content", "0", "status 500"),
        face=DigestService("face", "face:", "path", "1", "timeout"),
        ocr=DigestService("ocr", "ocr:", "path", "2", "status 500"),
    )


def http_services(text_url: str, face_url: str, ocr_url: str,
                  timeout_s: float = 2.0, concurrency: int = 8) -> Services:
    return Services(HttpService("text", text_url, timeout_s),
                    HttpService("face", face_url, timeout_s),
                    HttpService("ocr", ocr_url, timeout_s),
                    concurrency=concurrency)
