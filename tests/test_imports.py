import subprocess
import sys

IMPORT_ALL = """
import importlib, pkgutil, sys
import opsgraph
for module in pkgutil.walk_packages(opsgraph.__path__, "opsgraph."):
    if not module.name.endswith("__main__"):
        importlib.import_module(module.name)
print([name for name in sys.modules if name.partition(".")[0] in ("_checks", "__spark_entry__")])
"""


def test_library_imports_stand_alone():
    done = subprocess.run([sys.executable, "-c", IMPORT_ALL], capture_output=True, text=True, check=True)
    assert done.stdout.strip() == "[]"
