"""Registry of all plans, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from chargehouse.plans import (
    charging,
    checking,
    geography,
    learning,
    loading,
    replaying,
    warehousing,
)

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in (
        loading,
        warehousing,
        charging,
        geography,
        checking,
        replaying,
        learning,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
