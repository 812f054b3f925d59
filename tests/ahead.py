"""Run the Spark work for many small test cases concurrently, since each one spends most of its time waiting."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

MAX_WORKERS = 6


def precompute_results(
    request: pytest.FixtureRequest, func: Callable, *param_names: str
) -> Iterator[dict[tuple, Future]]:
    """Submit `func` for each selected test that uses the requesting fixture, and yield a dict of futures.

    Use with `yield from` in a fixture. Each test's values for `param_names` are passed to `func` and form the dict key.
    """
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    cases = [
        tuple(test.callspec.params[name] for name in param_names) for test in tests
    ]
    pool = ThreadPoolExecutor(MAX_WORKERS)
    yield {case: pool.submit(func, *case) for case in cases}
    pool.shutdown(cancel_futures=True)
