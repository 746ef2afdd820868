"""Every job that has reference SQL returns exactly the rows of that SQL run in DuckDB over the
same tables: on a scaled table set and on a small set with nulls, repeats and repeated keys."""

import importlib
import os

import pytest

from tests.compare import assert_same_rows, duck

MODULES = ["shop", "chat", "apps", "alerts", "fx", "tags", "risk", "members", "warehouse", "keyed", "reviews"]


def _cases():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"eventide.plans.{m}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[: -len("_SQL")].lower()
                if hasattr(mod, name):
                    out.append((m, name))
    return out


CASES = _cases()


def test_cases_found():
    assert len(CASES) >= 50


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", CASES)
def test_matches_sql(spark, module, name, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    mod = importlib.import_module(f"eventide.plans.{module}")
    df = getattr(mod, name)(spark, base)
    n = assert_same_rows(df, duck(base, getattr(mod, name.upper() + "_SQL")), label=name)
    assert n > 0
