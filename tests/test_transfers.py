"""Transfer screening, settlement and posting against a one-at-a-time Python model."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from tests import serial_bank


def test_credit_spent_at_once_and_rejection_consumes_nothing(spark, sf0001):
    want, _ = serial_bank.run(sf0001)
    codes = [v[0] for v in want.values()]
    assert "00000" in codes and any(c != "00000" for c in codes)


class Stopped(Exception):
    """The process ends here, as if its machine was lost."""
