"""Whitening against numpy's eigenvectors, on vectors made up for the test."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from gatehouse.llm import whitening

SCHEMA = "vec_id long, vector array<double>, whitened string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], SCHEMA).repartition(3)


def test_components_match_a_direct_solution(spark):
    dice = np.random.default_rng(3)
    made = dice.standard_normal((500, 12)) @ dice.standard_normal((12, 12)) + 1_000
    made[100:300] = made[0]
    odd = [None, [], [1.0, 2.0], [None, *[1.0] * 11], [math.nan, *[1.0] * 11], [math.inf, *[1.0] * 11]]
    rows = whitening.whole_vectors(table(spark, [*made.tolist(), *odd]))
    assert rows.count() == 500
    fit = whitening.fit_whitening(rows, components=5)
    centred = made - made.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / 500)
    values, vectors = values[::-1][:5], vectors[:, ::-1][:, :5]
    assert np.allclose(fit.values, values, rtol=1e-12)
    found = rows.select("vec_id", whitening.whitened(F.col("vector"), fit).alias("whitened"))
    got = np.array([r.whitened for r in found.orderBy("vec_id").collect()])
    want = centred @ vectors / np.sqrt(values)
    assert np.allclose(np.abs(got), np.abs(want), atol=1e-9)
    assert whitening.identity_error(found, 5) < 1e-9


@pytest.mark.parametrize("size", [1, 3, 20, 150])
def test_eigenpairs_from_products_alone(size):
    half = np.random.default_rng(size).standard_normal((2 * size, size))
    matrix = half.T @ half
    values, vectors = whitening.largest_eigenpairs(lambda x: matrix @ x, size, 6)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:6], rtol=1e-12)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-11 * values[0]


def test_equal_vectors_have_no_components(spark):
    rows = table(spark, [[1.0, 2.0, 3.0]] * 10)
    fit = whitening.fit_whitening(rows)
    assert len(fit.values) == 0
    assert rows.select(whitening.whitened(F.col("vector"), fit)).first()[0] == []


def test_no_vectors_give_nothing_to_fit(spark):
    assert whitening.fit_whitening(whitening.whole_vectors(table(spark, [None]))) is None


def test_few_partitions_are_summed_without_a_shuffle(spark):
    context = spark.sparkContext
    numbers = context.parallelize([np.array([n, 1]) for n in range(100)], 12)
    context.setJobGroup("few-partitions", "sum of few partitions")
    try:
        assert whitening.total(numbers).tolist() == [4950, 100]
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    status = context.statusTracker()
    assert [len(status.getJobInfo(job).stageIds) for job in status.getJobIdsForGroup("few-partitions")] == [1]
