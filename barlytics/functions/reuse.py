"""Memoization of static column expressions, as building a large one takes hundreds of JVM calls."""

from collections.abc import Callable, Hashable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext

Built = TypeVar("Built")


def built_once(build: Callable[..., Built]) -> Callable[..., Built]:
    """Cache a function's result per SparkContext, since an expression is only valid in its JVM."""

    @lru_cache(maxsize=256)
    def build_cached(context: SparkContext, *args: Hashable) -> Built:
        return build(*args)

    return wraps(build)(lambda *args: build_cached(SparkContext.getOrCreate(), *args))
