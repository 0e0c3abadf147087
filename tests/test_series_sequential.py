"""Series jobs without SQL, checked against plain sequential versions over the accepted readings."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest
from releaselab.plans import queries


def _bumped(values, bump=Decimal("0.3")):
    out = []
    for v in values:
        if not out or v >= out[-1]:
            out.append(v)
        else:
            lifted = (Decimal(repr(out[-1])) + bump).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
            out.append(min(float(lifted), 100.0))
    return out


def test_bump_example():
    assert _bumped([5.0, 4.0, 5.1, 9.0]) == [5.0, 5.3, 5.6, 9.0]
