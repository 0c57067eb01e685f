"""The arithmetic of one tower and of its optimiser, as a task applies them to a batch."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from shelfrank.functions.vectors import MIN_NORM

# Adam's published defaults (Kingma and Ba, 2015).
ADAM_BETA1 = 0.9
ADAM_BETA2 = 0.999
ADAM_EPSILON = 1e-8


class Tower:
    """Dense layers with ReLU between them, whose output is scaled to length 1.

    All weights are views of one flat array, which is what gets averaged, stored and optimised.
    """

    def __init__(self, sizes: Sequence[int], weights: np.ndarray):
        self.weights = weights.astype(np.float32)
        self.gradient = np.zeros_like(self.weights)
        self._layers, self._layer_gradients = _layers(sizes, self.weights), _layers(
            sizes, self.gradient
        )

    @classmethod
    def initial(cls, sizes: Sequence[int], random: np.random.Generator) -> "Tower":
        """Xavier-uniform matrices and zero biases."""
        tower = cls(
            sizes, np.zeros(sum((n_in + 1) * n_out for n_in, n_out in pairwise(sizes)))
        )
        for matrix, _ in tower._layers:
            matrix[:] = random.uniform(-1, 1, matrix.shape) * np.sqrt(
                6 / sum(matrix.shape)
            )
        return tower

    def forward(self, inputs: np.ndarray) -> np.ndarray:
        """A unit vector for each row. What ``backward`` needs is remembered."""
        self._inputs = []
        for matrix, bias in self._layers:
            self._inputs.append(np.maximum(inputs, 0) if self._inputs else inputs)
            inputs = self._inputs[-1] @ matrix + bias
        self._lengths = np.linalg.norm(inputs, axis=1, keepdims=True).clip(min=MIN_NORM)
        self._outputs = inputs / self._lengths
        return self._outputs

    def backward(self, slope: np.ndarray) -> np.ndarray:
        """From the loss gradient at the last outputs, fill ``gradient`` and return that at the inputs."""
        slope = (
            slope - self._outputs * np.vecdot(slope, self._outputs)[:, None]
        ) / self._lengths
        for depth in reversed(range(len(self._layers))):
            matrix_gradient, bias_gradient = self._layer_gradients[depth]
            np.matmul(self._inputs[depth].T, slope, out=matrix_gradient)
            np.sum(slope, axis=0, out=bias_gradient)
            slope = slope @ self._layers[depth][0].T
            if depth > 0:
                slope *= self._inputs[depth] > 0
        return slope


class Adam:
    """Adam for one array, which it changes in place. Rows without a gradient in a step are left alone.

    To go on from earlier steps, give their number and their ``moments``: both arrays, side by side.
    """

    def __init__(
        self,
        values: np.ndarray,
        rate: float,
        moments: np.ndarray | None = None,
        n_steps: int = 0,
    ):
        self._values = values
        self._rate = rate
        self._n_steps = n_steps
        self.moments = (
            np.tile(np.zeros_like(values), 2)
            if moments is None
            else moments.astype(values.dtype)
        )
        self._mean, self._square = np.split(self.moments, 2, axis=-1)

    def step(
        self, gradient: np.ndarray, rows: np.ndarray | slice = slice(None)
    ) -> None:
        """Move the given distinct rows against their gradient."""
        self._n_steps += 1
        mean = self._mean[rows] = (
            ADAM_BETA1 * self._mean[rows] + (1 - ADAM_BETA1) * gradient
        )
        square = self._square[rows] = (
            ADAM_BETA2 * self._square[rows] + (1 - ADAM_BETA2) * gradient**2
        )
        spread = np.sqrt(square / (1 - ADAM_BETA2**self._n_steps)) + ADAM_EPSILON
        self._values[rows] -= (
            self._rate / (1 - ADAM_BETA1**self._n_steps) * mean / spread
        )


def clip_norm(gradients: Sequence[np.ndarray], max_norm: float) -> None:
    """Shrink the gradients in place so that together they are no longer than ``max_norm``."""
    length = np.sqrt(sum(np.vdot(gradient, gradient) for gradient in gradients))
    if length > max_norm:
        for gradient in gradients:
            gradient *= max_norm / length


def _layers(
    sizes: Sequence[int], flat: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    layers = []
    for n_in, n_out in pairwise(sizes):
        block, flat = np.split(flat, [(n_in + 1) * n_out])
        block = block.reshape(n_in + 1, n_out)
        layers.append((block[:-1], block[-1]))
    return layers
