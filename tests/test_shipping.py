"""Check that package code is pickled by value, so executors do not need the package installed."""

import importlib
import pkgutil
import subprocess
import sys

from pyspark import cloudpickle

import moodtide


def test_all_functions_and_classes_unpickle_without_package_installed(tmp_path):
    names = [
        module.name
        for module in pkgutil.walk_packages(moodtide.__path__, "moodtide.")
        if "__" not in module.name
    ]
    members = [
        member
        for name in names
        for member in vars(importlib.import_module(name)).values()
    ]
    callables = [
        member
        for member in members
        if callable(member) and member.__module__.startswith("moodtide")
    ]
    script = "import pickle, sys; sys.modules['moodtide'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(callables),
        cwd=tmp_path,
        check=True,
    )
