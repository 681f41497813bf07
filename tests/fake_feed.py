"""A stand-in for the recent-changes API: made-up responses, no network."""

from __future__ import annotations

import json
import os
import tempfile


def fetch(url, params, timeout):
    n = int(params.get("page", "0"))
    if n % 7 == 3:
        return 503, "<html>busy</html>"
    if n % 7 == 5:
        return 200, json.dumps({"error": {"code": "ratelimited"}})
    recs = [{"type": "edit", "title": f"Page {n}-{i}", "pageid": n, "revid": 1000 * n + i, "old_revid": 1000 * n + i - 1,
             "user": f"Editor{i}", "oldlen": 10, "newlen": 10 + i, "timestamp": "2026-03-05T12:00:00Z"}
            for i in range(int(params.get("rclimit", "1")))]
    if n % 7 == 6:
        del recs[0]["user"]
    return 200, json.dumps({"batchcomplete": "", "query": {"recentchanges": recs}})


def fetch_range(url, params, timeout):
    """One change a second, newest first, cut into pages; the token names the next older record."""
    first, last = int(params["rcend"][17:19]), int(params["rcstart"][17:19])
    last = int(params.get("rccontinue", last))
    ids = list(range(last, first - 1, -1))
    size = int(params["rclimit"])
    body = {"query": {"recentchanges": [{"rcid": n, "title": f"Page {n}"} for n in ids[:size]]}}
    if len(ids) > size:
        body["continue"] = {"rccontinue": str(ids[size]), "continue": "-||"}
    return 200, json.dumps(body)


def _attempts(folder, request):
    """Counts the attempts at a request in a folder, which every worker process sees."""
    name = "".join(c if c.isalnum() else "_" for c in request)
    handle, _ = tempfile.mkstemp(prefix=name + "-", dir=folder)
    os.close(handle)
    return sum(f.startswith(name + "-") for f in os.listdir(folder))


def fetch_after_outage(url, params, timeout):
    """``fetch_range``, but one page in the middle of a range gets no answer until its fifth attempt."""
    if params.get("rccontinue") == "26" and _attempts(url, "outage") < 5:
        return None, None
    return fetch_range(url, params, timeout)


def fetch_when_busy(url, params, timeout):
    """``fetch_range``, but the server is busy twice for each request and says how long to wait."""
    if _attempts(url, params["rcend"] + params.get("rccontinue", "")) <= 2:
        return 429, "slow down", "0.01"
    return fetch_range(url, params, timeout)
