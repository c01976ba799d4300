"""Compare every plan that has an equivalent SQL query against the DuckDB result."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from foregauge.cli import discover_commands
from tests.building import write_tables
from tests.comparing import assert_same_table, run_duckdb_sql


def get_sql_statement(plan) -> str | None:
    module = importlib.import_module(f"{plan.__module__}_sql")
    return getattr(module, plan.__name__.upper(), None)


PLANS_WITH_SQL = [
    pytest.param(plan, id=name)
    for name, plan in discover_commands().items()
    if get_sql_statement(plan)
]


@pytest.fixture(scope="module")
def folders(sample_dir, awkward_dir, tmp_path_factory) -> dict[str, str]:
    empty_dir = write_tables(tmp_path_factory.mktemp("empty"))
    return {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected cases concurrently, since a single small job leaves most cores idle."""

    def run_plan(plan, tables):
        return plan(spark.newSession(), folders[tables]).toArrow()

    selected_items = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params for item in selected_items]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["plan"], case["tables"]): pool.submit(run_plan, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("plan", PLANS_WITH_SQL)
def test_result_matches_sql(results, folders, plan, tables):
    expected = run_duckdb_sql(folders[tables], get_sql_statement(plan))
    assert_same_table(results[plan, tables].result(), expected)
