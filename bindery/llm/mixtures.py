"""Estimate mixture weights for a batch of documents using expectation-maximisation (EM).

``likelihoods`` has one row per component and one column per span, with values in (0, 1].
Each document's spans are contiguous, and ``num_spans`` holds the span count per document.
"""

import numpy as np

from bindery.llm.arrays import lengths_to_offsets

_TOLERANCE = 1e-4


def select_components(
    likelihoods: np.ndarray, num_spans: np.ndarray, base_penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Select each document's components by penalised likelihood, and return their weights and a score.

    The candidates are the best single component and the top two, three and so on of the full mixture. Each
    additional component costs ``base_penalty`` plus the Bayesian information criterion (BIC) penalty. The
    score is the largest weight or, for a single component, its posterior probability.
    """
    single_loglik = np.add.reduceat(
        np.log(likelihoods), lengths_to_offsets(num_spans)[:-1], axis=1
    )
    best_loglik = single_loglik.max(axis=0)
    weights = (
        np.arange(len(likelihoods))[:, None] == single_loglik.argmax(axis=0)
    ).astype(float)
    scores = 1 / np.exp(single_loglik - best_loglik).sum(axis=0)

    penalty = base_penalty + np.log(num_spans) / 2
    # Prune with upper bounds: a log-likelihood is at most 0, and no subset fits better than the full mixture.
    can_improve = -penalty > best_loglik
    full_weights = np.ones_like(weights)
    upper_bound = best_loglik.copy()
    full_weights[:, can_improve], upper_bound[can_improve] = fit_mixtures(
        likelihoods, num_spans, can_improve, full_weights
    )
    ranks = np.argsort(np.argsort(-full_weights, axis=0, kind="stable"), axis=0)
    for num_extra in range(1, len(likelihoods)):
        can_improve = upper_bound - num_extra * penalty > best_loglik
        if not can_improve.any():
            break
        candidate_weights, loglik = fit_mixtures(
            likelihoods, num_spans, can_improve, ranks <= num_extra
        )
        loglik -= num_extra * penalty[can_improve]
        is_better = loglik > best_loglik[can_improve]
        improved_docs = np.flatnonzero(can_improve)[is_better]
        best_loglik[improved_docs], weights[:, improved_docs] = (
            loglik[is_better],
            candidate_weights[:, is_better],
        )
        scores[improved_docs] = candidate_weights[:, is_better].max(axis=0)
    return weights, scores


def fit_mixtures(
    likelihoods: np.ndarray,
    num_spans: np.ndarray,
    doc_mask: np.ndarray,
    component_mask: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the selected documents over their allowed components, returning weights and log-likelihoods.

    Convergence is checked per document, so a result does not depend on the other documents in the batch.
    """
    likelihoods = likelihoods[:, np.repeat(doc_mask, num_spans)]
    num_spans = num_spans[doc_mask]
    weights = component_mask[:, doc_mask] / component_mask[:, doc_mask].sum(axis=0)
    loglik = np.zeros(len(num_spans))
    active = np.arange(len(num_spans))
    while len(active):
        starts = lengths_to_offsets(num_spans)[:-1]
        joint = likelihoods * np.repeat(weights[:, active], num_spans, axis=1)
        marginals = joint.sum(axis=0)
        updated = np.add.reduceat(joint / marginals, starts, axis=1) / num_spans
        unconverged = np.abs(updated - weights[:, active]).max(axis=0) > _TOLERANCE
        weights[:, active], loglik[active] = updated, np.add.reduceat(
            np.log(marginals), starts
        )
        likelihoods = likelihoods[:, np.repeat(unconverged, num_spans)]
        active = active[unconverged]
        num_spans = num_spans[unconverged]
    return weights, loglik
