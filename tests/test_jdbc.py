"""JDBC settings and range splitting, checked without a database."""

from __future__ import annotations

import pytest

from aerolith.sources.jdbc import range_predicates, settings_from_env


def test_settings_need_a_password():
    with pytest.raises(KeyError):
        settings_from_env({"DB_HOST": "h"})
    # Made-up credentials for the test.
    s = settings_from_env({"DB_HOST": "db", "DB_PORT": "6543", "DB_NAME": "otp", "DB_USER": "u", "DB_PASSWORD": "p"})
    assert s.url == "jdbc:postgresql://db:6543/otp"
    assert s.properties()["password"] == "p"


def test_ranges_cover_every_value_once():
    preds = range_predicates("Year", 2021, 2022, 4)

    def holds(pred: str, v):
        env = {"Year": v}
        parts = [p.strip() for p in pred.split(" OR ")]
        ok = False
        for part in parts:
            conds = [c.strip() for c in part.split(" AND ")]
            good = True
            for c in conds:
                col, op, *rest = c.split()
                x = env[col]
                if op == "IS":
                    good &= (x is None) if rest == ["NULL"] else (x is not None)
                elif x is None:
                    good = False
                elif op == "<":
                    good &= x < int(rest[0])
                elif op == ">=":
                    good &= x >= int(rest[0])
            ok |= good
        return ok

    for v in [None, 1990, 2021, 2022, 2023]:
        assert sum(holds(p, v) for p in preds) == 1, v
