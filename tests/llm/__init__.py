"""Tests for the LLM training data operators."""

import pytest

pytest.register_assert_rewrite("tests.llm.corpora")
