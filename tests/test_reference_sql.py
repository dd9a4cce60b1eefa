"""Every query that has reference SQL returns the same rows as DuckDB does."""

import os

import pytest

from channel_analytics import jobs
from channel_analytics.operators import history, movers, quality, quota, reports, titles, trends
from tests.compare import compare, duck

PAIRS = sorted(
    (name[:-4].lower(), getattr(module, name))
    for module in (reports, trends, history, movers, titles, quota, quality)
    for name in dir(module)
    if name.endswith("_SQL") and not name.startswith("_")
)


def _folders(data_dir):
    out = [os.path.join(data_dir, "sf0.01")]
    odd = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")
    if os.path.isdir(os.path.join(data_dir, "odd")):
        out.append(os.path.join(data_dir, "odd"))
    elif os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.fixture(scope="module")
def connections(data_dir):
    return {folder: duck(folder) for folder in _folders(data_dir)}


@pytest.mark.parametrize("name,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_matches_reference(spark, connections, name, sql):
    for folder, con in connections.items():
        ok, message = compare(getattr(jobs, name)(spark, folder), con, sql)
        assert ok, f"{name} at {folder}: {message}"
