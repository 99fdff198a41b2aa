"""Run long lists of test cases concurrently, since jobs on small tables mostly sit idle."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager


@contextmanager
def started_ahead(request, work):
    """Submit ``work(case)`` for the module's selected test cases and yield the futures by case."""
    cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module and "case" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    try:
        yield {case: pool.submit(work, case) for case in cases}
    finally:
        pool.shutdown(cancel_futures=True)
