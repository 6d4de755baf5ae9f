"""Sigmoid and Platt scaling for converting classifier margins to probabilities."""

import numpy as np


def sigmoid(logits: np.ndarray | float) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_calibration(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit ``sigmoid(slope * margin + intercept)`` to held-out labels (Platt, 1999) and return the slope and intercept."""
    n_positives = labels.sum()
    targets = np.where(
        labels,
        (n_positives + 1) / (n_positives + 2),
        1 / (len(labels) - n_positives + 2),
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(50):
        probs = sigmoid(inputs @ coefficients)
        hessian = (inputs.T * (probs * (1 - probs))) @ inputs + 1e-6 * np.eye(2)
        coefficients -= np.linalg.solve(hessian, inputs.T @ (probs - targets))
    return float(coefficients[0]), float(coefficients[1])
