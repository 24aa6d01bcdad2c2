"""Batch jobs stay in the JVM, and ranges reach the Parquet scan."""

import inspect
import os

import pytest

from tidewater.plans import comments, exports, questions, topics

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")


def plan_text(df) -> str:
    """The formatted physical plan, with scan metadata in full."""
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def _jobs():
    out = []
    for mod in (questions, topics, comments, exports):
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == mod.__name__ and params == ["spark", "data_dir"] \
                    and not name.startswith("_"):
                out.append((mod.__name__.rsplit(".", 1)[1], name))
    return out


@pytest.mark.parametrize("module,job", _jobs())
def test_no_python_in_batch_jobs(spark, data_root, module, job):
    mod = {"questions": questions, "topics": topics, "comments": comments,
           "exports": exports}[module]
    df = getattr(mod, job)(spark, os.path.join(data_root, "sf0.001"))
    plan = plan_text(df)
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_extract_pushes_range_and_takes_top_k(spark, data_root):
    from tidewater.plans.common import load
    from tidewater.sources.tables import read_query
    data_dir = os.path.join(data_root, "sf0.001")
    q = load(spark, data_dir, "questions", ["id", "title", "view_count", "creation_date"])
    df = read_query(spark, questions.EXTRACT_QUERY, {"questions": q},
                    args={"lo": questions.EXTRACT_LO, "hi": questions.EXTRACT_HI, "n": 1000})
    plan = plan_text(df)
    assert "TakeOrderedAndProject" in plan
    assert "LessThanOrEqual(creation_date" in plan and "GreaterThanOrEqual(creation_date" in plan
