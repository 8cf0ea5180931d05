"""Tests for hosted model clients with mocked HTTP calls. The API key and all responses are fake."""

import io
import json
from unittest.mock import patch
from urllib.error import HTTPError

import pytest

from meterhouse.retrieval.answers import hosted_chat_model
from meterhouse.sources.web import post_json
from meterhouse.tips.served import build_http_connector

URL = "https://models.example.invalid/call"


def answer(payload: dict) -> io.BytesIO:
    return io.BytesIO(json.dumps(payload).encode())


def make_http_error(status: int) -> HTTPError:
    return HTTPError(URL, status, "refused", {}, None)


@pytest.fixture
def urlopen():
    with patch("urllib.request.urlopen") as mock_urlopen, patch("time.sleep"):
        yield mock_urlopen


def test_post_json_retries_transient_errors(urlopen):
    urlopen.side_effect = [
        make_http_error(429),
        TimeoutError(),
        make_http_error(503),
        answer({"ok": True}),
    ]
    assert post_json(URL, {}) == {"ok": True}


@pytest.mark.parametrize("status, calls", [(400, 1), (500, 4)])
def test_post_json_raises_on_bad_request_or_exhausted_retries(urlopen, status, calls):
    urlopen.side_effect = make_http_error(status)
    with pytest.raises(HTTPError):
        post_json(URL, {})
    assert urlopen.call_count == calls


def test_http_connector_posts_instances_and_returns_predictions(urlopen):
    urlopen.return_value = answer({"predictions": [[1.5]]})
    assert build_http_connector(URL)()([{"fare_amount": None}]) == [[1.5]]
    assert json.loads(urlopen.call_args.args[0].data) == {
        "instances": [{"fare_amount": None}]
    }


def test_chat_client_sends_prompt_and_api_key(urlopen, monkeypatch):
    monkeypatch.setenv("CHAT_KEY", "made-up")
    urlopen.return_value = answer({"choices": [{"message": {"content": "Yes."}}]})
    ask = hosted_chat_model(URL, "small", key_variable="CHAT_KEY").connect()
    assert ask("Notes\n\nWell?", ["Notes"], "Well?") == "Yes."
    request = urlopen.call_args.args[0]
    assert request.get_header("Authorization") == "Bearer made-up"
    assert json.loads(request.data)["messages"] == [
        {"role": "user", "content": "Notes\n\nWell?"}
    ]
