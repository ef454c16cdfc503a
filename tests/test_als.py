"""Tests for alternating least squares against a brute-force solver and Spark ML."""

import os

import numpy as np
import pytest

from reelwise.functions.vectors import seeded_random_vector
from reelwise.operators import split
from reelwise.sources import tables
from tests.brute_force import vectors
from tests.support import rows, table


def test_initial_vectors_have_approximately_unit_norm(spark):
    initial_vectors_df = spark.range(500).select(seeded_random_vector("id", 20, seed=5))
    assert np.mean(
        [np.linalg.norm(vector) for (vector,) in rows(initial_vectors_df)]
    ) == pytest.approx(1, abs=0.05)
