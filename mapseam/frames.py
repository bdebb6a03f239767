"""DataFrame helpers shared across the package."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import cache, reduce
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

T = TypeVar("T")


def identifier(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def star_except(*columns: str) -> str:
    """Build a select expression for all columns except the given ones."""
    return f"* EXCEPT ({', '.join(map(identifier, columns))})"


def aggregate_by(df: DataFrame, keys: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Group by ``keys`` and apply the given SQL aggregate expressions."""
    return df.groupBy(*keys).agg(*map(expr, agg_exprs))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def with_prefix(df: DataFrame, prefix: str, keep: Sequence[str] = ()) -> DataFrame:
    """Prefix every column name except those in ``keep``."""
    return df.toDF(*(name if name in keep else prefix + name for name in df.columns))


def run_once(action: Callable[[], T]) -> Callable[[], T]:
    """Memoize an action so it runs once. Concurrent callers block until the result is ready."""
    lock, cached_action = Lock(), cache(action)

    def wrapper() -> T:
        with lock:
            return cached_action()

    return wrapper


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    actions = list(actions)
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
