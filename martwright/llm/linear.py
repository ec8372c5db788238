"""A sparse matrix and an L-BFGS optimiser for fitting linear models on a bounded sample."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

ENTRIES_PER_STEP = 1 << 16


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix with ``height`` rows, stored in coordinate (COO) format."""

    height: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return self._product(weights, self.columns, self.rows, self.height)

    def transposed_times(self, residuals: np.ndarray, num_columns: int) -> np.ndarray:
        return self._product(residuals, self.rows, self.columns, num_columns)

    def _product(
        self,
        vector: np.ndarray,
        input_indices: np.ndarray,
        output_indices: np.ndarray,
        size: int,
    ) -> np.ndarray:
        """Compute a matrix-vector product in chunks to avoid temporary arrays as large as the matrix."""
        result = np.zeros(size)
        for start in range(0, len(self.values), ENTRIES_PER_STEP):
            chunk = slice(start, start + ENTRIES_PER_STEP)
            np.add.at(
                result,
                output_indices[chunk],
                self.values[chunk] * vector.take(input_indices[chunk]),
            )
        return result


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def minimise(
    objective: Objective,
    initial_params: np.ndarray,
    iterations: int,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Minimise a smooth objective that returns its loss and gradient, using L-BFGS (Liu and Nocedal, 1989)."""
    params, history = initial_params, deque(maxlen=10)
    loss, gradient = objective(params)
    for _ in range(iterations):
        step = -_newton_step(gradient, history)
        for _ in range(30):
            new_loss, new_gradient = objective(params + step)
            if new_loss <= loss + 1e-4 * _dot(gradient, step):
                break
            step = step / 2
        else:
            break
        if _dot(step, new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        converged = loss - new_loss <= tolerance * abs(loss)
        params = params + step
        loss = new_loss
        gradient = new_gradient
        if converged:
            break
    return params


def _newton_step(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian estimated from recent steps (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / max(np.sqrt(_dot(gradient, gradient)), 1.0)
    direction, alphas = gradient, []
    for step, grad_delta in reversed(history):
        alphas.append(_dot(step, direction) / _dot(step, grad_delta))
        direction = direction - alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction = direction * (_dot(step, grad_delta) / _dot(grad_delta, grad_delta))
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction = (
            direction
            + (alpha - _dot(grad_delta, direction) / _dot(step, grad_delta)) * step
        )
    return direction


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a dot product with a fixed summation order, unlike a multithreaded one, to keep fits reproducible."""
    return float((left * right).sum())
