"""Tests for the LLM training data preprocessing operators."""

import pytest

pytest.register_assert_rewrite("tests.llm.corpora")
