"""Every query with reference SQL returns exactly what the SQL returns, on the sf0.01 tables and the odd tables.

The pairs are found by name: a constant ``NAME`` in a ``*_sql`` module of
``riverbed.plans`` states the result of the plan function ``name``.
"""

from __future__ import annotations

import importlib
import inspect
import os
import pkgutil

import pytest

import riverbed.plans as plans
from tests.conftest import assert_matches_sql, data_root


def _is_query(fn) -> bool:
    """A query takes (spark, data_dir) and nothing else without a default."""
    if not inspect.isfunction(fn):
        return False
    params = list(inspect.signature(fn).parameters.values())
    required = [p for p in params if p.default is inspect.Parameter.empty]
    return [p.name for p in params[:2]] == ["spark", "data_dir"] and len(required) == 2


def _pairs():
    modules = {m.name: importlib.import_module(f"riverbed.plans.{m.name}") for m in pkgutil.iter_modules(plans.__path__)}
    functions = {}
    for name, mod in modules.items():
        if not name.endswith("_sql"):
            for attr in dir(mod):
                fn = getattr(mod, attr)
                if callable(fn) and getattr(fn, "__module__", "") == mod.__name__ and _is_query(fn):
                    functions[attr] = fn
    pairs = []
    for name, mod in sorted(modules.items()):
        if name.endswith("_sql"):
            for const in dir(mod):
                if const.isupper() and not const.startswith("_") and const.lower() in functions:
                    pairs.append(pytest.param(functions[const.lower()], getattr(mod, const), id=const.lower()))
    return pairs


PAIRS = _pairs()


def test_pairs_found():
    assert len(PAIRS) > 80


@pytest.mark.parametrize("query,sql", PAIRS)
def test_matches_reference_sql(spark, sf_dir, query, sql):
    assert_matches_sql(query(spark, sf_dir), sql, sf_dir)


@pytest.mark.parametrize("query,sql", PAIRS)
def test_matches_reference_sql_on_odd_tables(spark, query, sql):
    """The same on the small tables with nulls, repeated rows and repeated keys."""
    odd = os.path.join(data_root(), "odd")
    assert_matches_sql(query(spark, odd), sql, odd)
