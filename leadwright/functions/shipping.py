"""Ship the code of Python functions run on executors with the task.

Functions handed to ``mapInPandas`` and friends are pickled by reference to
their module, which fails on executors where this package is not installed.
Registering the defining modules "by value" sends their code along instead.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

_SKIP = ("builtins", "pyspark", "pandas", "numpy", "pyarrow", "__main__")


def ship_by_value(*objects) -> None:
    """Pickle the modules defining ``objects`` (and their classes) by value."""
    for obj in objects:
        module_name = getattr(obj, "__module__", None) or type(obj).__module__
        if not module_name or module_name.split(".")[0] in _SKIP:
            continue
        module = sys.modules.get(module_name)
        if module is not None:
            cloudpickle.register_pickle_by_value(module)
