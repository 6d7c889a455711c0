"""Test suite for the library. Test doubles are pickled by value so executors can load them."""

import sys

import pytest
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
pytest.register_assert_rewrite("tests.support")
