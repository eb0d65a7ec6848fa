"""Every job that has a SQL statement of its result agrees with DuckDB, on
the smallest tables and on the copy with nulls, repeats and repeated keys."""

import os

import pytest

from tests.conftest import data_root
from tests.oracle import assert_same, duck
from tideline.plans import basic, io, joins, lateness, running, state, windows

MODULES = [windows, running, basic, joins, lateness, state, io]


def _cases():
    for mod in MODULES:
        for attr in dir(mod):
            if not attr.endswith("_SQL") or attr.startswith("_"):
                continue
            name = attr[: -len("_SQL")].lower()
            fn = getattr(mod, name, None)
            if callable(fn):
                yield pytest.param(fn, getattr(mod, attr), id=name)


CASES = list(_cases())
_CONNECTIONS = {}


def _con(folder):
    if folder not in _CONNECTIONS:
        _CONNECTIONS[folder] = duck(os.path.join(data_root(), folder))
    return _CONNECTIONS[folder]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("fn,sql", CASES)
def test_matches_sql(spark, fn, sql, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_same(fn(spark, data_dir), _con(folder), sql)
