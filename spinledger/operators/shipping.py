"""Serialization support that lets Python task code run without this package installed on the executors."""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Serialize the module's functions and classes with each task instead of importing them on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
