"""A classifier head with gradient computation and an Adam optimizer, operating on one batch of rows at a time.

Computation uses the dtype of the parameters, float64 by default. Parameters may have a leading axis that stacks
several heads with the same architecture, so that they all process the same rows at once.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Adam (Kingma and Ba, 2015): decay rates for the first and second moments, and epsilon to avoid division by zero.
BETA_1, BETA_2, EPSILON = 0.9, 0.999, 1e-8

_CACHED_VALUES = 1 << 14
_MOMENT_FLUSH_THRESHOLD = 1e-30
_MOMENT_FLUSH_INTERVAL = 128


@dataclass(frozen=True)
class Head:
    """Dense layers with a ReLU between them. ``parameters`` holds each layer's flattened weights, then its biases."""

    sizes: tuple[int, ...]
    parameters: np.ndarray

    @classmethod
    def from_layers(cls, layers: Sequence[tuple[np.ndarray, np.ndarray]]) -> Head:
        """Build a head from ``(weight, bias)`` pairs, where each weight has shape (outputs, inputs)."""
        if not layers:
            raise ValueError("a head needs at least one layer")
        sizes = (layers[0][0].shape[-1], *(bias.size for _, bias in layers))
        if [weight.shape for weight, _ in layers] != list(
            zip(sizes[1:], sizes, strict=False)
        ):
            raise ValueError("the layers of the head do not fit together")
        return cls(
            sizes,
            np.concatenate(list(itertools.chain(*layers)), axis=None, dtype=np.float64),
        )

    @classmethod
    def from_tensors(cls, tensors: Mapping[str, np.ndarray]) -> Head:
        """Build a head from tensors named ``layer1.weight``, ``layer1.bias`` and so on."""
        names = [
            (f"layer{i}.weight", f"layer{i}.bias")
            for i in range(1, len(tensors) // 2 + 1)
        ]
        if set(tensors) != set(itertools.chain(*names)):
            raise ValueError(f"not the tensors of a head: {sorted(tensors)}")
        return cls.from_layers(
            [(tensors[weight], tensors[bias]) for weight, bias in names]
        )

    @classmethod
    def random(cls, sizes: Sequence[int], seed: int) -> Head:
        """Initialize a head with each layer's parameters drawn uniformly within +/- 1 / sqrt(fan_in)."""
        uniform = np.random.default_rng(seed).uniform
        return cls.from_layers(
            [
                (
                    uniform(-1, 1, (fan_out, fan_in)) / fan_in**0.5,
                    uniform(-1, 1, fan_out) / fan_in**0.5,
                )
                for fan_in, fan_out in itertools.pairwise(sizes)
            ]
        )

    def with_parameters(self, parameters: np.ndarray) -> Head:
        """Return a head with the same layer sizes and different values, such as a gradient or stacked parameters."""
        return Head(self.sizes, parameters)

    def layers(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return views of each layer's weight and bias."""
        views = []
        start = 0
        stack_shape = self.parameters.shape[:-1]
        for fan_in, fan_out in itertools.pairwise(self.sizes):
            bias_start = start + fan_out * fan_in
            end = start + fan_out * (fan_in + 1)
            weight = self.parameters[..., start:bias_start].reshape(
                *stack_shape, fan_out, fan_in
            )
            views.append((weight, self.parameters[..., bias_start:end]))
            start = end
        return views

    def last_layer(self) -> Head:
        """Return the last layer as a standalone head."""
        return Head.from_layers(self.layers()[-1:])

    def tensors(self) -> dict[str, np.ndarray]:
        """Return the parameters as named tensors. This is the inverse of ``from_tensors``."""
        return {
            f"layer{i}.{name}": tensor
            for i, layer in enumerate(self.layers(), 1)
            for name, tensor in zip(("weight", "bias"), layer, strict=True)
        }

    def activations(self, features: np.ndarray) -> list[np.ndarray]:
        """Run the forward pass and return each layer's input followed by the logits, all with shape (units, rows).

        Rows are the last axis so that sum and max reductions over the few classes run on long, contiguous arrays.
        """
        activations = [np.asarray(features, self.parameters.dtype).T]
        for weight, bias in self.layers():
            if len(activations) > 1:
                np.maximum(activations[-1], 0, out=activations[-1])
            activations.append(weight @ activations[-1])
            activations[-1] += bias[..., None]
        return activations

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the outputs of the last layer, with shape (rows, classes)."""
        return self.activations(features)[-1].mT

    def gradient(
        self, batch: LabelledFeatures
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the gradient of ``sum(weight * loss)``, the sum itself, and the number of correct predictions."""
        *inputs, logits = self.activations(batch.features)
        probs, loss_sum, n_correct = _evaluate_logits(logits, batch)
        grad_output = np.subtract(
            probs, np.arange(self.sizes[-1])[:, None] == batch.labels, out=probs
        )
        grad_output *= batch.weights

        gradient = self.with_parameters(np.empty_like(self.parameters))
        for i, (grad_weight, grad_bias) in reversed(list(enumerate(gradient.layers()))):
            np.matmul(grad_output, inputs[i].mT, out=grad_weight)
            grad_output.sum(axis=-1, out=grad_bias)
            if i:
                grad_output = (self.layers()[i][0].mT @ grad_output) * (inputs[i] > 0)
        return gradient.parameters, loss_sum, n_correct

    def evaluate(self, dataset: LabelledFeatures, batch_size: int) -> RunningMetrics:
        """Compute loss and accuracy over consecutive batches, in float64 to match scoring."""
        head_fp64 = self.with_parameters(np.asarray(self.parameters, np.float64))
        metrics = RunningMetrics()
        for batch in dataset.batches(batch_size):
            _, mean_loss, n_correct = _evaluate_logits(
                head_fp64.activations(batch.features)[-1], batch.as_mean()
            )
            metrics = metrics.add(len(batch.labels), mean_loss, n_correct)
        return metrics


class LabelledFeatures(NamedTuple):
    """Feature vectors with a label and class weight for each row."""

    features: np.ndarray
    labels: np.ndarray
    weights: np.ndarray

    def pick(self, indices: np.ndarray | slice) -> LabelledFeatures:
        """Select or reorder rows."""
        return LabelledFeatures(
            self.features[indices], self.labels[indices], self.weights[indices]
        )

    def batches(self, size: int) -> list[LabelledFeatures]:
        """Split the rows into consecutive batches. The last batch may be smaller."""
        return [
            self.pick(slice(start, start + size))
            for start in range(0, len(self.labels), size)
        ]

    def as_mean(self) -> LabelledFeatures:
        """Return the rows with weights normalized to sum to 1, so that weighted sums are weighted means."""
        return self._replace(weights=self.weights / self.weights.sum())


class RunningMetrics(NamedTuple):
    """Metrics accumulated over batches. Each batch contributes its weighted mean loss times its row count."""

    n_rows: int = 0
    loss_sum: float = 0.0
    n_correct: int = 0

    def add(self, n_rows: int, mean_loss: float, n_correct: int) -> RunningMetrics:
        """Return the totals updated with one more batch."""
        return RunningMetrics(
            self.n_rows + n_rows,
            self.loss_sum + n_rows * mean_loss,
            self.n_correct + n_correct,
        )

    @property
    def loss(self) -> float:
        return self.loss_sum / self.n_rows

    @property
    def accuracy(self) -> float:
        return self.n_correct / self.n_rows


@dataclass
class HeadTrainer:
    """A head and its Adam optimizer state. Training updates both in place."""

    head: Head
    exp_avg: np.ndarray
    exp_avg_sq: np.ndarray
    step: int | np.ndarray = 0

    @classmethod
    def start(cls, head: Head) -> HeadTrainer:
        """Create a trainer with a copy of the head and zero-initialized optimizer state."""
        params = head.parameters
        return cls(
            head.with_parameters(params.copy()),
            np.zeros_like(params),
            np.zeros_like(params),
        )

    def copy(self, dtype: str | None = None) -> HeadTrainer:
        """Return an independent copy, optionally cast to ``dtype``."""
        arrays = self.head.parameters, self.exp_avg, self.exp_avg_sq
        parameters, exp_avg, exp_avg_sq = (np.array(array, dtype) for array in arrays)
        return HeadTrainer(
            self.head.with_parameters(parameters), exp_avg, exp_avg_sq, self.step
        )

    def update(self, gradient: np.ndarray, lr: float | np.ndarray) -> None:
        """Apply one Adam step. For stacked heads, ``lr`` and ``step`` have one row per head."""
        self.step = self.step + 1
        step_size = lr / (1 - BETA_1**self.step)
        bias_correction2_sqrt = (1 - BETA_2**self.step) ** 0.5
        # Process in chunks so that the data stays in the CPU cache across the dozen elementwise passes.
        for start in range(0, gradient.shape[-1], _CACHED_VALUES):
            chunk = np.s_[..., start : start + _CACHED_VALUES]
            grad = gradient[chunk]
            exp_avg = self.exp_avg[chunk]
            exp_avg_sq = self.exp_avg_sq[chunk]
            exp_avg *= BETA_1
            exp_avg += (1 - BETA_1) * grad
            exp_avg_sq *= BETA_2
            exp_avg_sq += (1 - BETA_2) * grad * grad
            direction = exp_avg / (
                np.sqrt(exp_avg_sq) + EPSILON * bias_correction2_sqrt
            )
            self.head.parameters[chunk] -= step_size * bias_correction2_sqrt * direction

    def train(
        self, dataset: LabelledFeatures, lr: float | np.ndarray, batch_size: int
    ) -> RunningMetrics:
        """Run one optimizer step per batch, in order. The returned metrics are measured before each step."""
        metrics = RunningMetrics()
        for batch_idx, batch in enumerate(dataset.batches(batch_size)):
            if batch_idx % _MOMENT_FLUSH_INTERVAL == 0:
                # Flush to zero: a dead unit's first moment would decay into subnormal floats, which are very slow.
                self.exp_avg *= np.abs(self.exp_avg) > _MOMENT_FLUSH_THRESHOLD
            gradient, mean_loss, n_correct = self.head.gradient(batch.as_mean())
            self.update(gradient, lr)
            metrics = metrics.add(len(batch.labels), mean_loss, n_correct)
        return metrics


def _evaluate_logits(
    logits: np.ndarray, batch: LabelledFeatures
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the softmax, weighted cross-entropy sum and correct prediction count for (classes, rows) logits."""
    shifted = logits - logits.max(axis=-2, keepdims=True)
    label_logits = shifted[..., batch.labels, np.arange(len(batch.labels))]
    tied_with_earlier_class = (shifted == 0) & (
        np.arange(logits.shape[-2])[:, None] < batch.labels
    )
    n_correct = ((label_logits == 0) & ~tied_with_earlier_class.any(axis=-2)).sum(
        axis=-1
    )
    probs = np.exp(shifted, out=shifted)
    sum_exp = probs.sum(axis=-2)
    probs /= sum_exp[..., None, :]
    return probs, (np.log(sum_exp) - label_logits) @ batch.weights, n_correct
