"""Test every catalogue query against its SQL definition, on empty input and for slow operators."""

import threading
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from searoom.plans.catalogue import QUERIES
from tests.comparison import assert_same_rows, run_sql

# SQL constants are named after their query, unless listed here.
SQL_NAMES = {
    "approx_busy_cells": "BUSY_CELLS",
    "learn_usual_courses": "USUAL_COURSES",
    "refresh_encounter_table": "ENCOUNTER_CHANGES",
    "vessel_register_upsert": "VESSEL_REGISTER",
}


def _get_sql_definition(name: str) -> str | None:
    sql_module = import_module(f"{QUERIES[name].__module__}_sql")
    return getattr(sql_module, SQL_NAMES.get(name, name.upper()), None)


SQL_DEFINITIONS = {name: sql for name in QUERIES if (sql := _get_sql_definition(name))}


def _physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Run the selected cases concurrently, since query planning dominates at this data size."""

    thread_state = threading.local()
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer: DataFrameWriter, *args) -> None:
        thread_state.plans.append(_physical_plan(writer._df))
        original_write(writer, *args)

    def run_query(name: str, data_dir: str):
        """Return the query's rows and the physical plans of its result and every table it wrote."""
        thread_state.plans = []
        result_df = QUERIES[name](spark, data_dir)
        return result_df.toArrow(), "".join(
            [*thread_state.plans, _physical_plan(result_df)]
        )

    items = [item for item in request.session.items if item.module is request.module]
    cases = [
        (item.callspec.params["name"], item.callspec.params["folder"]) for item in items
    ]
    pool = ThreadPoolExecutor(6)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
        yield {
            (name, folder): pool.submit(
                run_query, name, request.getfixturevalue(folder)
            )
            for name, folder in dict.fromkeys(cases)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_DEFINITIONS)
@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_query_matches_reference_sql(request, outcomes, name, folder):
    actual, _ = outcomes[name, folder].result()
    assert actual.num_rows > 0
    assert_same_rows(
        actual, run_sql(SQL_DEFINITIONS[name], request.getfixturevalue(folder))
    )


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("folder", ["empty_dir"])
def test_query_accepts_empty_tables(outcomes, empty_dir, name, folder):
    actual, _ = outcomes[name, folder].result()
    if name in SQL_DEFINITIONS:
        assert_same_rows(actual, run_sql(SQL_DEFINITIONS[name], empty_dir))
    else:
        assert actual.num_rows == 0


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("folder", ["sample_dir"])
def test_plan_avoids_cartesian_products_nested_loops_and_row_udfs(
    outcomes, name, folder
):
    _, plan = outcomes[name, folder].result()
    assert "Scan" in plan
    for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan
