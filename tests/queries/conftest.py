import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest


def get_referenced_queries(test):
    """Return the queries that a test references in its body or receives as parameters."""
    modules = filter(inspect.ismodule, vars(test.module).values())
    names = test.function.__code__.co_names
    candidates = [getattr(module, name, None) for module in modules for name in names]
    candidates += test.callspec.params.values() if hasattr(test, "callspec") else ()
    functions = filter(inspect.isfunction, candidates)
    return [
        query
        for query in functions
        if query.__module__.startswith("cartomill.queries.")
    ]


@pytest.fixture(scope="session", autouse=True)
def run_queries_ahead(request, data):
    """Run queries concurrently and cache their results, since small queries leave most cores idle.

    A failed query is not cached; its test reruns it and reports the error.
    """
    queries = dict.fromkeys(
        query
        for test in request.session.items
        for query in get_referenced_queries(test)
    )
    with ThreadPoolExecutor(4) as pool:
        pool.map(data.run, queries)
