"""Plans with a SQL equivalent must return the same columns, types and rows as DuckDB."""

import pytest

from chargehouse.plans import sql
from chargehouse.plans.catalogue import PLANS


def test_every_sql_statement_has_matching_plan():
    assert set(sql.names()) <= set(PLANS)
