"""Test that every query expressible in SQL matches its reference SQL and has a scalable physical plan."""

from __future__ import annotations

import importlib
import re
from functools import partial
from pathlib import Path

import pytest

from tallyline.plans.applications import sql as applications_sql
from tallyline.plans.catalog import QUERIES
from tallyline.plans.users import sql as users_sql
from tallyline.session import run_concurrently
from tests.helpers import assert_matches_sql, get_physical_plan

# The reference SQL for these queries omits columns whose exact values are unspecified.
PARTIAL_REFERENCE_SQL = {
    "raw_append": (users_sql.APPENDED_RECORDS, ["raw_id", "json_data"]),
    "compare_raw_with_trusted": (users_sql.RAW_WITH_TRUSTED_PARITY, ["execution_time"]),
    "compare_tables": (applications_sql.COPIES_PARITY, ["execution_time"]),
}


def get_reference_sql(name: str) -> tuple[str | None, list[str]]:
    """Return a query's reference SQL (by default `name.upper()` in its sibling `sql` module) and omitted columns."""
    sql_module = importlib.import_module("..sql", QUERIES[name].__module__)
    return PARTIAL_REFERENCE_SQL.get(
        name, (getattr(sql_module, name.upper(), None), [])
    )


QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)[0]]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, sample_dir, awkward_dir, empty_dir, name):
    sql, omitted_columns = get_reference_sql(name)

    def check_query(data_dir: Path) -> None:
        try:
            result_df = QUERIES[name](spark, str(data_dir)).drop(*omitted_columns)
            assert_matches_sql(result_df, data_dir, sql)
            assert not re.search(
                "CartesianProduct|NestedLoopJoin|EvalPython|InPandas",
                get_physical_plan(result_df),
            )
        except Exception as error:
            error.add_note(f"On the tables in {data_dir}.")
            raise

    run_concurrently(
        spark,
        {
            data_dir: partial(check_query, data_dir)
            for data_dir in (sample_dir, awkward_dir, empty_dir)
        },
    )


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("rows_vs_distinct_keys", {"id"}),
        ("drilldown_occupation", {"id", "occupation_type"}),
        ("missing_ids_by_day", {"id", "updated_at", "loaded_at"}),
        ("trusted_quality_suite", {"id", "user_id", "age", "gender", "department"}),
        ("kpis_by_state", {"id", "user_id", "age", "department", "state"}),
    ],
)
def test_query_prunes_unused_columns(spark, sample_dir, name, columns):
    scans = re.findall(
        r"FileScan parquet \[(.*?)\]",
        get_physical_plan(QUERIES[name](spark, str(sample_dir))),
    )
    assert set(re.findall(r"(\w+)#", ",".join(scans))) == columns


def test_docs_list_every_query_with_its_docstring():
    markdown = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert dict(re.findall(r"\| `(\w+)` \| (.+) \|", markdown)) == {
        name: query.__doc__ for name, query in QUERIES.items()
    }
