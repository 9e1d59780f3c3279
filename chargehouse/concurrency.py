"""Submit independent Spark jobs concurrently so that large jobs do not block small ones."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Sequence[Item],
    after: Callable[[Item], Iterable[Item]] = lambda _: (),
    at_once: int | None = None,
) -> list[Result]:
    """Run `job` on each item in a thread pool, wait for all, then raise the first error, if any.

    `after` returns an item's dependencies. Those that precede it in `items` must succeed before
    it starts. `at_once` limits concurrency, which is unlimited by default.
    """

    def run_job(item: Item, dependencies: list[Future]) -> Result:
        for dependency in dependencies:
            dependency.result()
        return job(item)

    futures: dict[Item, Future] = {}
    with ThreadPoolExecutor(max_workers=at_once or max(len(items), 1)) as pool:
        for item in items:
            dependencies = [
                futures[upstream] for upstream in after(item) if upstream in futures
            ]
            futures[item] = pool.submit(
                inheritable_thread_target(spark)(run_job), item, dependencies
            )
    return [future.result() for future in futures.values()]
