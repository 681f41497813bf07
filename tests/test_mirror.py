"""A change table kept complete from time ranges: outages, busy servers, batches, restarts and later answers."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

import pytest
from feedlane.plans import loads
from feedlane.sources.api import wait_seconds
from feedlane.streaming import mirror as M

RANGES = [{"rcstart": f"2026-03-05T12:00:{s + 9}Z", "rcend": f"2026-03-05T12:00:{s}Z"} for s in (10, 20, 30)]


def test_waiting_follows_the_server():
    soon = (datetime.now().astimezone() + timedelta(seconds=90)).strftime("%a, %d %b %Y %H:%M:%S %z")
    assert wait_seconds("7", 0) == 7 and 80 < wait_seconds(soon, 0) <= 90
    assert wait_seconds(None, 3) == 8 and wait_seconds("soon", 9) == 30
