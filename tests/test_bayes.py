"""Posteriors against exact integration on a grid, and Bayesian reports on very small studies."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from sociolab.operators.posterior import sample_posteriors


def test_adapts_to_a_posterior_far_from_the_first_guess():
    # a narrow, strongly correlated normal density, 40 standard deviations away
    mean, cov = np.array([5.0, -3e3]), np.array([[0.01, 90.0], [90.0, 1e6]])
    inverse = np.linalg.inv(cov)

    def density(thetas):
        return -0.5 * np.einsum("ij,jk,ik->i", thetas - mean, inverse, thetas - mean)
    found = sample_posteriors(lambda t: {"a": density(t["a"])}, {"a": lambda t: np.zeros(len(t))}, {"a": (np.array([1.0, 1e4]), np.diag([1.0, 1e7]))}, 3, 4000)
    draws, ess = found["a"]
    assert ess > 1000
    assert np.abs((draws.mean(axis=0) - mean) / np.sqrt(np.diag(cov))).max() < 0.1
    assert np.cov(draws.T) == pytest.approx(cov, rel=0.15)


def _players(seed, players, rounds):
    """Made-up players whose tendencies to cooperate differ."""
    rng = np.random.default_rng(seed)
    rows = []
    for g in range(players):
        own = rng.normal(0, 1.2)
        for r in range(1, rounds + 1):
            p = 1 / (1 + math.exp(-(0.8 + own - 0.15 * r + (g % 2) * 0.1 * r)))
            rows.append((str(g), g % 2, r, int(rng.random() < p)))
    return rows


def _normal_quantiles(n):
    from statistics import NormalDist

    return [NormalDist().inv_cdf((i + 0.5) / n) for i in range(n)]
