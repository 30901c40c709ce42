"""Every module of the library imports without a running Spark session."""

from __future__ import annotations

import pkgutil
import subprocess
import sys
from pathlib import Path

import postlake


def test_modules_import_without_a_session():
    names = [m.name for m in pkgutil.walk_packages(postlake.__path__, "postlake.") if not m.name.endswith("__main__")]
    code = "import importlib\nfor n in %r:\n    importlib.import_module(n)\n" % names
    root = Path(postlake.__file__).resolve().parents[1]
    done = subprocess.run([sys.executable, "-c", code], cwd=root, capture_output=True, text=True, timeout=120)
    assert done.returncode == 0, done.stderr
    assert len(names) > 20
