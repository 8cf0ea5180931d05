"""Calls to hosted models, made from inside tasks."""

import json
import time
from collections.abc import Mapping
from urllib import request
from urllib.error import HTTPError

_RETRY_DELAYS_SECONDS = (1, 4, 16)


def post_json(
    url: str,
    payload: dict,
    headers: Mapping[str, str] | None = None,
    timeout: float = 120,
) -> dict:
    """Post JSON and return the answer, retrying while the service is unreachable or overloaded."""
    all_headers = {"Content-Type": "application/json", **(headers or {})}
    call = request.Request(url, json.dumps(payload).encode(), all_headers)

    def send() -> dict:
        with request.urlopen(call, timeout=timeout) as response:
            return json.load(response)

    for pause in _RETRY_DELAYS_SECONDS:
        try:
            return send()
        except OSError as error:
            if isinstance(error, HTTPError) and error.code < 500 and error.code != 429:
                raise
            time.sleep(pause)
    return send()
