"""Spark batch and streaming jobs that process insurance claim PDFs into audited verdicts."""

import sys

from pyspark import cloudpickle

from claimledger.profiles import LENIENT, STRICT, Profile
from claimledger.session import build_session
from claimledger.workspace import Workspace

__all__ = ["LENIENT", "STRICT", "Profile", "Workspace", "build_session"]

# Pickle task functions and their helpers by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
