"""Copying media files over web interfaces: download, then upload as a form.

A *web* object has ``get(url, held)``, which returns a status and the bytes, and
``post(path, content_type, body)``, which returns a status and the answer.
``held`` is the file's content where the caller has it at hand; only the
stand-in looks at it.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docferry.functions import paths as P
from docferry.operators.http import ask
from docferry.operators.media import only_needed

FILES_URL = "http://namenode:9870/webhdfs/v1"


@dataclass(frozen=True)
class HttpWeb:
    """Real web interfaces.  No status means that no answer came."""

    store_url: str
    timeout_s: float = 60.0

    def get(self, url: str, held: bytes | None) -> tuple[int | None, bytes | None]:
        answer = ask(url, timeout_s=self.timeout_s)
        return answer.status, answer.body if answer.ok else None

    def post(self, path: str, content_type: str, body: bytes) -> tuple[int | None, str | None]:
        answer = ask(self.store_url, "POST", body, content_type, self.timeout_s)
        return answer.status, answer.body.decode("utf-8", "replace") if answer.ok else None


@dataclass(frozen=True)
class StandInWeb:
    """Interfaces for offline runs: a file is there if its content is held.

    Uploads fail where the path's hash begins with ``fail_on``.
    """

    fail_on: str = "f"

    def get(self, url: str, held: bytes | None) -> tuple[int, bytes | None]:
        return (404, None) if held is None else (200, held)

    def post(self, path: str, content_type: str, body: bytes) -> tuple[int, str | None]:
        digest = hashlib.sha256(path.encode("utf-8")).hexdigest()
        return (500, None) if digest.startswith(self.fail_on) else (200, f"{digest}/{path.rstrip('/').rsplit('/', 1)[-1]}")


def file_form(name: str, data: bytes) -> tuple[str, bytes]:
    """Content type and body of a form whose part ``file`` holds the data."""
    border = uuid.uuid4().hex
    shown = name.replace('"', "%22").replace("\r", "%0D").replace("\n", "%0A")
    head = (f'--{border}\r\nContent-Disposition: form-data; name="file"; filename="{shown}"\r\n'
            "Content-Type: application/octet-stream\r\n\r\n")
    return f"multipart/form-data; boundary={border}", head.encode("utf-8") + data + f"\r\n--{border}--\r\n".encode()


def copy_one(path: str, name: str, held: bytes | None, web, files_url: str) -> tuple:
    url = f"{files_url}{quote(path)}?op=OPEN"
    status, data = web.get(url, held)
    if status != 200 or data is None:
        return path, url, status, None, None, None
    posted, location = web.post(path, *file_form(name, data))
    return path, url, status, posted, location if posted == 200 else None, hashlib.sha256(data).hexdigest()


def copy_media(paths: DataFrame, blobs: DataFrame | None, web, files_url: str = FILES_URL) -> DataFrame:
    """Copy the file behind each distinct path once and tell how it went.

    ``blobs`` gives the stand-in its files; real interfaces need none.  Every
    action on the result copies again, so write it down first.
    """
    files = paths.select("path", "url").where(F.col("path").isNotNull()).dropDuplicates(["path"])
    if blobs is None:
        files = files.withColumn("held", F.lit(None).cast("binary"))
    else:
        held = only_needed(blobs, "path", files, "url").select(F.col("path").alias("url"), F.col("content").alias("held"))
        files = files.join(held, "url", "left")

    def run(batches):
        for batch in batches:
            yield pd.DataFrame(
                [copy_one(p, n, None if h is None else bytes(h), web, files_url)
                 for p, n, h in zip(batch["path"], batch["name"], batch["held"])],
                columns=["path", "get_url", "get_status", "post_status", "location", "sha256"]).astype(
                {"get_status": "Int32", "post_status": "Int32"})

    return files.select("path", P.file_name("path").alias("name"), "held").mapInPandas(
        run, "path string, get_url string, get_status int, post_status int, location string, sha256 string")
