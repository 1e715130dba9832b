from __future__ import annotations

import os
import sys

sys.path.insert(0, os.path.dirname(__file__))

# Python workers find the package by this path.
_ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [_ROOT, os.environ.get("PYTHONPATH")]))
