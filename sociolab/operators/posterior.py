"""Draws from posterior distributions whose likelihood Spark evaluates.

Draws come from a multivariate t distribution and are weighted by the exact posterior.
Where the weights show that the distribution fits badly, it is fitted to the weighted
draws and drawn from again.  All posteriors share each pass over the data.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

PROPOSAL_DF = 5
# Effective share of the draws that is enough, and how often the distribution is refitted for it.
ENOUGH = 0.25
MAX_ROUNDS = 8


def safe_covariance(hess: np.ndarray, floor: float = 1e-6) -> np.ndarray:
    """Covariance from a log-density's Hessian, also where it is flat or curved upwards.

    Curvature is judged relative to that of each parameter, so their units do not matter.
    """
    curve = -(hess + hess.T) / 2
    scale = np.sqrt(np.where(np.abs(np.diag(curve)) > 0, np.abs(np.diag(curve)), 1.0))
    vals, vecs = np.linalg.eigh(curve / np.outer(scale, scale))
    return (vecs / np.maximum(np.abs(vals), floor)) @ vecs.T / np.outer(scale, scale)


def effective(log_weights: np.ndarray) -> tuple[np.ndarray, float]:
    """Normalised weights and the number of equal draws that they are worth."""
    weights = np.exp(log_weights - log_weights.max())
    weights /= weights.sum()
    return weights, float(1.0 / np.sum(weights ** 2))


def refit(draws: np.ndarray, log_weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean and covariance of weighted draws; weights that leave too few draws are flattened first."""
    wanted = min(len(draws), 20 * draws.shape[1])
    low, high = 0.0, 1.0
    if effective(log_weights)[1] < wanted:
        for _ in range(40):
            middle = (low + high) / 2
            low, high = (middle, high) if effective(middle * log_weights)[1] >= wanted else (low, middle)
    else:
        low = 1.0
    weights, _ = effective(low * log_weights)
    mean = weights @ draws
    spread = (draws - mean) * np.sqrt(weights)[:, None]
    cov = spread.T @ spread
    return mean, cov + 1e-9 * np.diag(np.diag(cov))


def sample_posteriors(loglik: Callable[[dict], dict], log_priors: dict, starts: dict, seed: int, draws: int) -> dict:
    """Equally weighted draws of several posteriors: ``{name: (draws, effective sample size)}``.

    ``loglik`` maps the parameter vectors of each name to their log-likelihoods, and
    ``log_priors`` holds a function of parameter vectors per name.  ``starts`` holds a first
    guess of each posterior's mean and covariance.
    """
    rng = np.random.default_rng(seed)
    best: dict = {}
    state = dict(starts)
    for _ in range(MAX_ROUNDS):
        proposals = {}
        for name, (mean, cov) in state.items():
            scale = np.sqrt(np.diag(cov))
            factor = np.linalg.cholesky(cov / np.outer(scale, scale) + 1e-10 * np.eye(len(mean)))
            z = rng.standard_normal((draws, len(mean)))
            stretch = rng.chisquare(PROPOSAL_DF, draws) / PROPOSAL_DF
            density = -(PROPOSAL_DF + len(mean)) / 2 * np.log1p((z * z).sum(axis=1) / stretch / PROPOSAL_DF)
            proposals[name] = mean + (z @ factor.T) / np.sqrt(stretch)[:, None] * scale, density
        values = loglik({name: thetas for name, (thetas, _) in proposals.items()})
        for name, (thetas, density) in proposals.items():
            log_weights = np.nan_to_num(values[name] + log_priors[name](thetas) - density, nan=-np.inf)
            weights, ess = effective(log_weights)
            if name not in best or ess > best[name][1]:
                best[name] = thetas[rng.choice(draws, size=draws, p=weights)], ess
            if ess >= ENOUGH * draws:
                del state[name]
            else:
                state[name] = refit(thetas, log_weights)
        if not state:
            break
    return best
