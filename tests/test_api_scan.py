"""The API scan against scripted answers (all invented; no request leaves the test), and landed files byte by byte."""

import datetime as dt
import io
import urllib.error

import pytest
from pyspark.sql import functions as F

from shelfwise.sources import api_scan

DAY = dt.date(2024, 3, 1)
BUSY, GONE, NO_REPLY = (503, "busy"), (404, "gone"), (None, None)


def scripted(answers):
    """A transport that gives each request's answers in turn: (endpoint, offset) to [(status, body), ...]."""

    class Scripted:
        endpoints = ("primary", "fallback")

        def get(self, endpoint, limit, offset, tries):
            given = answers.get((endpoint, offset), [(500, "nothing here")])
            status, body = given[tries]
            return api_scan.Answer(status, body, None if status == 200 else f"status {status}", 0 if tries + 1 < len(given) else None)

    return Scripted()


CATALOG = {("primary", 2): [GONE],
           ("primary", 4): [(200, "<html>")], ("fallback", 4): [(400, "too far")]}


def test_http_requests_without_a_network():
    asked = []

    def open_url(request, timeout):
        asked.append((request.full_url, timeout))
        status = {0: 429, 1: 503, 2: 200, 3: 404}[len(asked) - 1]
        if status != 200:
            raise urllib.error.HTTPError(request.full_url, status, "no", {"Retry-After": "7"} if status == 429 else {}, None)
        reply = io.BytesIO('{"data": ["é"]}'.encode())
        reply.status = status
        return reply

    http = api_scan.HttpTransport({"primary": "http://catalog.test/list?sort=id", "fallback": ""}, open_url=open_url)
    answers = [http.get("primary", 100, 300, tries) for tries in range(3)] + [http.get("primary", 100, 0, 0)]
    assert http.endpoints == ["primary"]
    assert asked[0] == ("http://catalog.test/list?sort=id&limit=100&offset=300", 30)
    assert [(a.status, a.wait) for a in answers] == [(429, 7.0), (503, 1.6), (200, None), (404, None)]
    assert answers[2].body == '{"data": ["é"]}'

    def no_host(request, timeout):
        raise urllib.error.URLError("no such host")

    down = api_scan.HttpTransport({"primary": "http://catalog.test"}, open_url=no_host)
    assert [down.get("primary", 1, 0, tries).wait for tries in range(3)] == [0.8, 1.6, None]
