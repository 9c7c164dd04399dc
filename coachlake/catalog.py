"""Job discovery. A job is a public function whose first parameters are `spark` and `source`."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

_PACKAGES = (
    "reports",
    "plans",
    "quality",
    "maintenance",
    "population",
    "analytics",
    "learning",
    "streaming",
)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    registry = {}
    for package_name in _PACKAGES:
        package = importlib.import_module(f"coachlake.{package_name}")
        for _, module, _ in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            members = vars(importlib.import_module(module))
            registry |= {
                name: member
                for name, member in members.items()
                if _is_job(member, module)
            }
    return registry


def _is_job(member: object, module: str) -> bool:
    return (
        inspect.isfunction(member)
        and member.__module__ == module
        and not member.__name__.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "source"]
    )
