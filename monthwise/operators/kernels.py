"""Dense matrix kernels that run on executors, each on a block of bounded size.

They are pickled by value, so the package does not need to be installed on the executors. For that
reason this module imports nothing from the rest of the package.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Candidate values for the idiosyncratic share of a series' variance, and for the share of that which is noise.
_IDIOSYNCRATIC_SHARES = (0.03, 0.3, 0.9)
_NOISE_SHARES = (0.02, 0.3, 0.95)


def unit_rows(series: Iterable[np.ndarray]) -> np.ndarray:
    """Centre and L2-normalize series so that their dot products are correlations. No series may be constant."""
    matrix = np.stack(list(series))
    centred = matrix - matrix.mean(axis=1, keepdims=True)
    centred /= np.abs(centred).max(axis=1, keepdims=True)
    return centred / np.linalg.norm(centred, axis=1, keepdims=True)


def linked_pairs(
    left_ids: np.ndarray, right_ids: np.ndarray, links: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Convert the non-zero entries of the adjacency matrix ``links`` to arrays of left ids, right ids and weights."""
    rows, columns = np.nonzero(links)
    return left_ids[rows], right_ids[columns], links[rows, columns]


def lowest_linked(
    left_ids: np.ndarray, right_ids: np.ndarray, links: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Find the connected components of ``links``. Return the non-root ids and the root (minimum id) of each."""
    ids, node_indices = np.unique(
        np.concatenate([left_ids, right_ids]), return_inverse=True
    )
    left, right = np.split(node_indices, [len(left_ids)])
    adjacency = links != 0
    roots = np.arange(len(ids))
    while (adjacency & np.not_equal.outer(roots[left], roots[right])).any():
        for nodes, neighbours, matrix in (
            (left, right, adjacency),
            (right, left, adjacency.T),
        ):
            np.minimum.at(
                roots,
                roots[nodes],
                np.where(matrix, roots[neighbours], len(ids)).min(axis=1),
            )
            while (roots != roots[roots]).any():
                roots = roots[roots]
    is_non_root = roots != np.arange(len(ids))
    return ids[is_non_root], ids[roots[is_non_root]]


def to_square_matrix(flat: np.ndarray) -> np.ndarray:
    """Reshape a flat array into a square matrix."""
    return flat.reshape(int(np.sqrt(len(flat))), -1)


def leading_component(gram: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the leading eigenvector, with its largest-magnitude entry positive, and its explained variance ratio."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    scores = eigenvectors[:, -1]
    return scores * np.sign(scores[np.abs(scores).argmax()]), eigenvalues[
        -1
    ] / np.trace(gram)


def build_gap_models(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a stack of candidate date-by-date precision matrices and their log determinants.

    Each model blends the covariance of the related series with an idiosyncratic component: a random walk plus
    noise. A pure random walk gives linear interpolation. The constant term leaves a series' level unconstrained.
    """
    num_dates = len(gram)
    steps = np.arange(num_dates)
    centring = np.eye(num_dates) - 1 / num_dates
    walk_cov = centring @ np.minimum.outer(steps, steps) @ centring
    shared_cov, walk_cov, noise_cov = (
        cov / max(np.trace(cov), 1) for cov in (gram, walk_cov, np.eye(num_dates))
    )
    covariances = [
        (1 - idiosyncratic_share) * shared_cov
        + idiosyncratic_share * ((1 - noise_share) * walk_cov + noise_share * noise_cov)
        for idiosyncratic_share in _IDIOSYNCRATIC_SHARES
        for noise_share in _NOISE_SHARES
    ]
    precisions = np.linalg.inv(np.stack(covariances) + 100.0)
    return precisions, np.linalg.slogdet(precisions)[1]


def impute_conditional_mean(
    amounts: np.ndarray, precisions: np.ndarray, log_dets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the conditional mean and standard error of each non-finite amount, with NaN elsewhere.

    The models from :func:`build_gap_models` are averaged, weighted by the likelihood of the finite amounts.
    """
    is_observed = np.isfinite(amounts)
    gap_indices = np.flatnonzero(~is_observed)
    estimates, std_errors = np.full((2, len(amounts)), np.nan)
    if not is_observed.any():
        return estimates, std_errors
    mean = amounts[is_observed].mean()
    scale = np.ptp(amounts[is_observed])
    dof = is_observed.sum() - 1
    if scale == 0:
        estimates[gap_indices], std_errors[gap_indices] = amounts[is_observed][0], (
            0.0 if dof else np.nan
        )
        return estimates, std_errors

    imputed = np.tile(
        np.where(is_observed, (amounts - mean) / scale, 0.0), (len(precisions), 1)
    )
    conditional_covs = np.linalg.inv(precisions[:, gap_indices[:, None], gap_indices])
    imputed[:, gap_indices] = -np.einsum(
        "mij,mj->mi", conditional_covs, precisions[:, gap_indices] @ imputed[0]
    )
    variances = (imputed * (precisions @ imputed[:, :, None])[:, :, 0]).sum(
        axis=1
    ) / dof
    log_likelihoods = (
        log_dets + np.linalg.slogdet(conditional_covs)[1] - dof * np.log(variances)
    ) / 2
    weights = np.exp(log_likelihoods - log_likelihoods.max())
    weights /= weights.sum()
    estimates[gap_indices] = mean + scale * (weights @ imputed[:, gap_indices])
    std_errors[gap_indices] = scale * np.sqrt(
        (weights * variances) @ np.diagonal(conditional_covs, axis1=1, axis2=2)
    )
    return estimates, std_errors
