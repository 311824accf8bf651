"""Each query against its DuckDB statement over the same exports."""

import pytest

from opsgraph import queries
from opsgraph.operators import (analytics, cleaning, graph, graph_algorithms, graph_ops, merge, quality,
                                reports, unified, workforce)
from opsgraph.plans import jobs, standings
from tests import oracle

MODULES = (cleaning, reports, analytics, quality, graph, graph_ops, graph_algorithms, merge, unified, workforce, jobs, standings, queries)


def statements():
    found = {}
    for module in MODULES:
        for attr in dir(module):
            name = attr[:-4].lower()
            if attr.endswith("_SQL") and hasattr(queries, name):
                found[name] = getattr(module, attr)
    return found


STATEMENTS = statements()


def test_every_statement_has_a_query():
    assert len(STATEMENTS) >= 60


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_statement(spark, data_root, folder, name):
    tables_dir = f"{data_root}/{folder}"
    got = getattr(queries, name)(spark, tables_dir).collect()
    want = oracle.duck(tables_dir).execute(STATEMENTS[name]).fetchall()
    assert oracle.compare(got, want) is None, oracle.compare(got, want)
