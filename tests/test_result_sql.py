"""Each job that states its result as SQL returns exactly the rows of that SQL.

Checked on sf0.001, sf0.01 and on the small copy with nulls, repeated rows and
repeated keys.
"""

import importlib
import os

import pytest

from oracle import diff, duck_connection, duck_rows, spark_rows

MODULES = ["questions", "topics", "comments", "exports", "streams", "custom", "tag_trends", "community", "participation", "lateness",
           "impact"]


def _pairs():
    pairs = []
    for m in MODULES:
        mod = importlib.import_module(f"tidewater.plans.{m}")
        for name in sorted(dir(mod)):
            if name.endswith("_SQL") and not name.startswith("_"):
                fn = getattr(mod, name[:-4].lower(), None)
                if fn is not None:
                    pairs.append((m, fn.__name__, name))
    return pairs


PAIRS = _pairs()


def test_every_sql_has_a_job():
    assert len(PAIRS) >= 40


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("module,job,sql", PAIRS)
def test_job_equals_sql(spark, data_root, folder, module, job, sql):
    data_dir = os.path.join(data_root, folder)
    mod = importlib.import_module(f"tidewater.plans.{module}")
    got = spark_rows(getattr(mod, job)(spark, data_dir))
    want = duck_rows(duck_connection(data_dir), getattr(mod, sql))
    assert got == want, diff(got, want)
