"""Requests over connections that stay open between calls."""

from __future__ import annotations

import threading
from dataclasses import dataclass
from http.client import HTTPConnection, HTTPException, HTTPSConnection
from urllib.parse import urlsplit

#: Open connections of this process, by thread and server.  A thread has one to each.
_OPEN: dict[tuple, object] = {}


@dataclass(frozen=True)
class Answer:
    """``status`` is None where no answer came; ``error`` then says why."""

    status: int | None
    body: bytes = b""
    error: str | None = None

    @property
    def ok(self) -> bool:
        return self.status is not None and 200 <= self.status < 300


def connect(scheme: str, server: str, timeout_s: float):
    return (HTTPSConnection if scheme == "https" else HTTPConnection)(server, timeout=timeout_s)


def ask(url: str, method: str = "GET", data: bytes | None = None, content_type: str | None = None, timeout_s: float = 60.0,
        connector=connect, redirects: int = 3) -> Answer:
    """Send one request and read the whole answer.

    A server may close a connection while it is not in use, so a request that fails
    on an old connection is sent again on a new one.  GET follows redirects, as
    web file systems answer with the address of the machine that has the file.
    """
    parts = urlsplit(url)
    key = threading.get_ident(), parts.scheme, parts.netloc, timeout_s
    target = (parts.path or "/") + ("?" + parts.query if parts.query else "")
    while True:
        connection, old = _OPEN.get(key), key in _OPEN
        try:
            if connection is None:
                connection = _OPEN[key] = connector(parts.scheme, parts.netloc, timeout_s)
            connection.request(method, target, body=data, headers={"Content-Type": content_type} if content_type else {})
            response = connection.getresponse()
            body, status, place = response.read(), response.status, response.headers.get("Location")
        except (OSError, ValueError, HTTPException) as err:
            if _OPEN.pop(key, None) is not None:
                connection.close()
            if old and not isinstance(err, TimeoutError):
                continue
            return Answer(None, error=type(err).__name__)
        if method == "GET" and status in (301, 302, 303, 307, 308) and place and redirects:
            return ask(place, timeout_s=timeout_s, connector=connector, redirects=redirects - 1)
        return Answer(status, body)
