"""Logistic regression with counterfactual logit pairing (Garg et al., 2019).

Toxic text often names its target, so a standard classifier learns to treat identity terms as toxic.
Each labelled sentence with such a term is paired with counterfactuals that substitute other terms,
and the loss penalizes their squared logit difference. This forces the model to rely on context.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from bookwatch.llm.boosting import prior_logit, sigmoid

# Groups of interchangeable terms. The last term in each group is identity-neutral.
IDENTITY_TERMS = (
    (
        "christian",
        "muslim",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
        "local",
    ),
    (
        "christians",
        "muslims",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "atheists",
        "locals",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "arab",
        "latino",
        "mexican",
        "chinese",
        "nearby",
    ),
    ("gay", "lesbian", "bisexual", "transgender", "trans", "queer", "straight", "tall"),
    ("women", "men", "girls", "boys", "gays", "lesbians", "people"),
    ("woman", "man", "girl", "boy", "jew", "immigrant", "refugee", "person"),
    (
        "immigrants",
        "refugees",
        "foreigners",
        "africans",
        "asians",
        "arabs",
        "mexicans",
        "visitors",
    ),
    ("disabled", "blind", "deaf", "autistic", "elderly", "young", "busy"),
)

_DENSE_RIDGE = np.array([0.01, 1.0])
_SENTENCE = re.compile(r"[^.!?\n]+")


class IdentityTermSwapper:
    """Generates counterfactual sentences by substituting identity terms."""

    def __init__(self, groups: Sequence[Sequence[str]] = IDENTITY_TERMS):
        self._others = {term: group for group in groups for term in group}
        self.pattern = rf"(?i)\b(?:{'|'.join(map(re.escape, self._others))})\b"

    def pairs(self, text: str) -> Iterator[tuple[str, str]]:
        """Yield a `(sentence, counterfactual)` pair for each identity term substitution."""
        for sentence in _SENTENCE.findall(text.lower()):
            for term in sorted(
                set(re.findall(self.pattern, sentence)) & self._others.keys()
            ):
                for substitute in self._others[term]:
                    if substitute != term:
                        yield sentence, re.sub(
                            rf"\b{re.escape(term)}\b", substitute, sentence
                        )


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format with no duplicate `(row, column)` entries."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray

    def column_sums(self, row_weights: np.ndarray, n_columns: int) -> np.ndarray:
        """Return the sum of each column, weighted by `row_weights`."""
        return np.bincount(
            self.column, self.value * row_weights[self.row], n_columns
        ).astype(float)

    def by_column(self, n_columns: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the row indices and values of each column."""
        order = np.lexsort((self.row, self.column))
        boundaries = np.searchsorted(self.column[order], np.arange(1, n_columns + 1))
        return [
            (self.row[idx], self.value[idx]) for idx in np.split(order, boundaries)[:-1]
        ]


class Penalties(NamedTuple):
    """Loss weights for the logit pairing penalty and for L1 and L2 regularization."""

    pairing: float = 1.0
    l1: float = 0.02
    l2: float = 0.02


def fit_paired_logistic(
    features: SparseMatrix,
    labels: np.ndarray,
    pair_diffs: SparseMatrix,
    l1_factors: np.ndarray,
    lengths: np.ndarray,
    penalties: Penalties,
    tolerance: float = 3e-4,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit non-negative feature weights, plus an intercept and a coefficient for `lengths`.

    Each row of `pair_diffs` is a sentence's features minus a counterfactual's, so its weighted sum
    is their logit difference. `l1_factors` scales each feature's L1 penalty. Coordinate descent
    stops when the relative loss improvement over three iterations is at most `tolerance`.
    """
    pairing = 2 * penalties.pairing
    l1 = penalties.l1 * l1_factors
    l2 = penalties.l2
    columns = list(
        zip(features.by_column(len(l1_factors)), pair_diffs.by_column(len(l1_factors)))
    )
    dense = np.column_stack([np.ones(len(labels)), lengths])
    initial_coef = np.array([prior_logit(labels), 0.0])
    weights = np.zeros(len(l1_factors))
    coef_delta = np.zeros(2)
    losses = [np.inf] * 3
    logit = dense @ initial_coef
    logit_diff = np.zeros(pair_diffs.row.max(initial=-1) + 1)
    while True:
        step = _dense_step(dense, sigmoid(logit), labels, coef_delta)
        coef_delta = coef_delta + step
        logit = logit + dense @ step

        neg_gradient = features.column_sums(labels - sigmoid(logit), len(l1_factors))
        neg_gradient -= pairing * pair_diffs.column_sums(logit_diff, len(l1_factors))
        for column in np.flatnonzero((weights > 0) | (neg_gradient > l1)):
            (rows, values), (pairs, diffs) = columns[column]
            probs = sigmoid(logit[rows])
            gradient = (
                values @ (probs - labels[rows]) + pairing * diffs @ logit_diff[pairs]
            )
            hessian = values**2 @ (probs * (1 - probs)) + pairing * diffs @ diffs
            newton_step = -(gradient + l1[column] + l2 * weights[column]) / (
                hessian + l2
            )
            clipped_step = max(min(newton_step, 1.0), -min(weights[column], 0.5))
            weights[column] += clipped_step
            logit[rows] += clipped_step * values
            logit_diff[pairs] += clipped_step * diffs

        log_loss = (np.logaddexp(0, logit) - labels * logit).sum()
        quadratic_penalty = (
            pairing * logit_diff @ logit_diff
            + l2 * weights @ weights
            + _DENSE_RIDGE @ coef_delta**2
        )
        losses.append(log_loss + l1 @ weights + quadratic_penalty / 2)
        if losses[-4] - losses[-1] <= tolerance * losses[-1]:
            return weights, initial_coef + coef_delta


def _dense_step(
    dense: np.ndarray, probs: np.ndarray, labels: np.ndarray, coef_delta: np.ndarray
) -> np.ndarray:
    """Return a Newton step for the intercept and length coefficient, with max norm capped at 1."""
    hessian = dense.T @ (dense * (probs * (1 - probs))[:, None]) + np.diag(_DENSE_RIDGE)
    step = -np.linalg.solve(
        hessian, dense.T @ (probs - labels) + _DENSE_RIDGE * coef_delta
    )
    return step / max(1, np.abs(step).max())
