"""Request transports for record delivery.

A transport is a picklable callable ``(url, body, headers, timeout) ->
(status, reply_text)`` run inside executor tasks. ``HttpTransport`` posts
over HTTP(S); ``OutboxTransport`` writes each request to a shared folder,
for dry runs and for systems that collect files instead of calls.
"""

from __future__ import annotations

import hashlib
import urllib.error
import urllib.request
import uuid

from pyarrow import fs


class HttpTransport:
    """POST with the given headers; network errors become status 0."""

    def __call__(self, url: str, body: bytes, headers: dict, timeout: float) -> tuple[int, str]:
        req = urllib.request.Request(url, data=body, headers=headers, method="POST")
        try:
            with urllib.request.urlopen(req, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")
        except (urllib.error.URLError, OSError) as err:
            return 0, str(err)


class OutboxTransport:
    """Write each request body to ``folder/<start of the key>/<idempotency key>.json``.

    A folder takes one new file at a time, so that many senders would wait for
    each other in a single one.

    Answers 201 when the key is new and 200 when it was already delivered, as
    an upsert API would. With ``closed=True`` every request is refused with
    503, as a system in maintenance would.
    """

    def __init__(self, folder: str, closed: bool = False):
        self.folder = folder
        self.closed = closed

    def __call__(self, url: str, body: bytes, headers: dict, timeout: float) -> tuple[int, str]:
        if self.closed:
            return 503, "outbox closed"
        key = headers.get("Idempotency-Key") or hashlib.sha256(body).hexdigest()
        store, root = fs.FileSystem.from_uri(self.folder)
        folder = f"{root}/{key[:2]}"
        store.create_dir(folder, recursive=True)
        target = f"{folder}/{key}.json"
        existed = store.get_file_info(target).type != fs.FileType.NotFound
        tmp = f"{target}.{uuid.uuid4().hex}.tmp"
        with store.open_output_stream(tmp) as out:
            out.write(body)
        store.move(tmp, target)
        return (200, "updated") if existed else (201, "created")
