"""Naive reference implementations of the library's formulas, written for clarity rather than speed."""

import math
import os

import numpy as np

from tests.comparing import read_stored_rows

MEAN = np.array([0.485, 0.456, 0.406])
STD = np.array([0.229, 0.224, 0.225])


def resample_rows(image, n_rows):
    targets, sources = np.ogrid[:n_rows, : len(image)]
    distances = abs((2 * sources + 1) * n_rows - (2 * targets + 1) * len(image))
    weights = np.maximum(0, 2 * max(len(image), n_rows) - distances)
    resampled = [
        (2 * np.tensordot(row[row > 0], image[row > 0], 1) + row.sum())
        // (2 * row.sum())
        for row in weights
    ]
    return np.array(resampled, np.uint8)


def resize(image, size=256):
    height, width = (size * side // min(image.shape[:2]) for side in image.shape[:2])
    return resample_rows(
        resample_rows(image.swapaxes(0, 1), width).swapaxes(0, 1), height
    )


def window(image, top, left, size=224):
    return np.pad(image, ((size, size), (size, size), (0, 0)))[
        size + top :, size + left :
    ][:size, :size]


def centre(side, size=224):
    return round((side - size) / 2) if side >= size else -((size - side) // 2)


def normalize(image):
    return ((image / 255 - MEAN) / STD).transpose(2, 0, 1)


def inference_tensor(image):
    resized = resize(image)
    return normalize(window(resized, *map(centre, resized.shape[:2])))


def spatial_moment(values):
    rows, columns = np.indices(values.shape[-2:])
    return float(((1 + rows + 2 * columns) * abs(values)).sum())


def parse_id_and_label(path):
    dirname, name = os.path.split(path)
    return os.path.splitext(name)[0], (
        -1 if dirname.endswith("/test") else int(not name.lower().startswith("cat"))
    )


def model(data_dir, name, table="model_params"):
    rows = [row for row in read_stored_rows(data_dir, table) if row["model"] == name]
    return {row["tensor"]: np.reshape(row["weights"], row["shape"]) for row in rows}


def layers(data_dir, name):
    """Return a classifier head's parameters as a flat list of alternating weights and biases."""
    tensors = model(data_dir, name)
    return [
        tensors[f"layer{i}.{param_name}"]
        for i in (1, 2, 3)
        for param_name in ("weight", "bias")
    ]


def features(image, backbone):
    tensor = inference_tensor(image)
    patches = [
        tensor[:, top : top + 16, left : left + 16]
        for top in range(0, 224, 16)
        for left in range(0, 224, 16)
    ]
    conv_out = (
        np.tensordot(patches, backbone["conv.weight"], ([1, 2, 3], [1, 2, 3]))
        + backbone["conv.bias"]
    )
    return np.maximum(conv_out, 0).mean(axis=0)


def batch_statistics(tensors, params):
    """Return each batch norm layer's input as channels x values, normalizing with the batch's own statistics."""
    bn_inputs = {}

    def unfold(fmaps, size, stride):
        padded = np.pad(fmaps, [(0, 0)] * 2 + [(size // 2, size // 2)] * 2)
        side = fmaps.shape[-1]
        return {
            (y, x): padded[..., y : y + side : stride, x : x + side : stride]
            for y, x in np.ndindex(size, size)
        }

    def conv_bn(fmaps, conv, bn, stride=1):
        kernel = params[f"{conv}.weight"]
        out = sum(
            np.tensordot(kernel[:, :, *pos], x, 1)
            for pos, x in unfold(fmaps, kernel.shape[-1], stride).items()
        )
        values = bn_inputs[bn] = out.reshape(len(out), -1)
        normalized = (values.T - values.mean(axis=1)) / np.sqrt(
            values.var(axis=1) + 1e-5
        )
        return (normalized * params[f"{bn}.weight"] + params[f"{bn}.bias"]).T.reshape(
            out.shape
        )

    fmaps = conv_bn(np.array(tensors, float).swapaxes(0, 1), "conv1", "bn1", 2).clip(0)
    fmaps = np.max(list(unfold(fmaps, 3, 2).values()), axis=0)
    for stage, block_idx in np.ndindex(4, 2):
        block, stride = f"layer{stage + 1}.{block_idx}", (
            2 if stage and not block_idx else 1
        )
        hidden = conv_bn(fmaps, f"{block}.conv1", f"{block}.bn1", stride).clip(0)
        shortcut = (
            conv_bn(fmaps, f"{block}.downsample.0", f"{block}.downsample.1", 2)
            if stride == 2
            else fmaps
        )
        fmaps = (conv_bn(hidden, f"{block}.conv2", f"{block}.bn2") + shortcut).clip(0)
    return bn_inputs


def residual_features(tensor, params):
    def unfold(fmaps, size, stride):
        padded = np.pad(fmaps, [(0, 0)] + [(size // 2, size // 2)] * 2)
        side = fmaps.shape[1]
        return {
            (y, x): padded[:, y : y + side : stride, x : x + side : stride]
            for y, x in np.ndindex(size, size)
        }

    def conv_bn(fmaps, conv, bn, stride=1):
        kernel = params[f"{conv}.weight"]
        slices = unfold(fmaps, kernel.shape[-1], stride)
        out = sum(np.tensordot(kernel[:, :, y, x], slices[y, x], 1) for y, x in slices)
        param_names = "weight", "bias", "running_mean", "running_var"
        scale, bias, mean, variance = (
            params[f"{bn}.{name}"][:, None, None] for name in param_names
        )
        return (out - mean) / np.sqrt(variance + 1e-5) * scale + bias

    fmaps = np.max(
        list(unfold(conv_bn(tensor, "conv1", "bn1", 2).clip(0), 3, 2).values()), axis=0
    )
    for stage, block_idx in np.ndindex(4, 2):
        block, stride = f"layer{stage + 1}.{block_idx}", (
            2 if stage and not block_idx else 1
        )
        hidden = conv_bn(fmaps, f"{block}.conv1", f"{block}.bn1", stride).clip(0)
        shortcut = (
            conv_bn(fmaps, f"{block}.downsample.0", f"{block}.downsample.1", 2)
            if stride == 2
            else fmaps
        )
        fmaps = (conv_bn(hidden, f"{block}.conv2", f"{block}.bn2") + shortcut).clip(0)
    return fmaps.mean(axis=(1, 2))


def forward(head, inputs):
    activations = [inputs]
    for i in range(0, len(head), 2):
        output = activations[-1] @ head[i].T + head[i + 1]
        activations.append(output if i == len(head) - 2 else np.maximum(output, 0))
    return activations


def backward(head, inputs, labels, weights):
    """Return the weighted mean loss, the number of correct predictions and the gradient of each parameter."""
    activations = forward(head, inputs)
    logits = activations.pop()
    log_probs = logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
    grad_output = (np.exp(log_probs) - np.eye(logits.shape[1])[labels]) * (
        weights / weights.sum()
    )[:, None]
    gradients = []
    for weight, activation in zip(head[-2::-2], activations[::-1], strict=True):
        gradients = [grad_output.T @ activation, grad_output.sum(axis=0), *gradients]
        grad_output = grad_output @ weight * (activation > 0)
    loss = np.average(-log_probs[range(len(labels)), labels], weights=weights)
    return float(loss), int((logits.argmax(axis=1) == labels).sum()), gradients


class Adam:
    def __init__(self, head, first=None, second=None, step=0):
        self.start = head
        self.head = list(head)
        self.step = step
        self.first, self.second = (
            moments or [0] * len(head) for moments in (first, second)
        )

    def update(self, gradients, lr):
        self.step += 1
        for i, gradient in enumerate(gradients):
            self.first[i] = 0.9 * self.first[i] + 0.1 * gradient
            self.second[i] = 0.999 * self.second[i] + 0.001 * gradient**2
            rms = np.sqrt(self.second[i] / (1 - 0.999**self.step))
            self.head[i] = self.head[i] - lr * self.first[i] / (
                1 - 0.9**self.step
            ) / (rms + 1e-8)

    def epoch(self, inputs, labels, lr, batch_size=64):
        """Train for one epoch and return the loss, accuracy and L2 distance from the initial parameters."""
        weights = 1 / np.bincount(labels)[labels]
        loss_sum = 0
        total_correct = 0
        for start in range(0, len(labels), batch_size):
            batch = slice(start, start + batch_size)
            loss, n_correct, gradients = backward(
                self.head, inputs[batch], labels[batch], weights[batch]
            )
            self.update(gradients, lr)
            loss_sum = loss_sum + loss * len(labels[batch])
            total_correct = total_correct + n_correct
        distance = math.sqrt(
            sum(
                ((new - old) ** 2).sum()
                for new, old in zip(self.head, self.start, strict=True)
            )
        )
        return loss_sum / len(labels), total_correct / len(labels), distance


def rate(epoch, lr=0.003, t_max=100, eta_min=1e-6):
    return eta_min + (lr - eta_min) * (1 + math.cos(math.pi * epoch / t_max)) / 2


def is_finite_list(values, length):
    return (
        values is not None
        and len(values) == length
        and all(v is not None and math.isfinite(v) for v in values)
    )


def samples(data_dir):
    """Return arrays of dataset ids, features and labels for the valid labelled samples, sorted by sample id."""
    rows = sorted(
        read_stored_rows(data_dir, "sample_features"), key=lambda row: row["sample_id"]
    )
    rows = [
        row
        for row in rows
        if row["label"] in (0, 1) and is_finite_list(row["features"], 512)
    ]
    return [
        np.array([row[name] for row in rows])
        for name in ("dataset_id", "features", "label")
    ]


def load_images(data_dir):
    """Return the valid decoded images, keyed by image id."""
    return {
        image_id: np.frombuffer(pixels, np.uint8).reshape(height, width, 3)
        for image_id, height, width, pixels in map(
            dict.values, read_stored_rows(data_dir, "decoded_images")
        )
        if pixels and (height or 0) > 0 and len(pixels) == height * (width or 0) * 3
    }


def assert_follows_training_rules(history, best_acc=0.0, first_epoch=0):
    """Assert that one attempt's learning rates, checkpoints and early stopping follow the default settings."""
    baseline, wait = None, 0
    for epoch, row in enumerate(history, first_epoch):
        baseline, wait = (
            (row.valid_acc, 0)
            if baseline is None or row.valid_acc > baseline + 1e-4
            else (baseline, wait + 1)
        )
        assert (row.epoch, row.stopped, row.saved) == (
            epoch,
            wait == 7,
            wait < 7 and row.valid_acc > best_acc,
        ), row
        assert math.isclose(row.lr, rate(epoch)) and 0 <= row.train_loss < math.inf, row
        best_acc = row.valid_acc if row.saved else best_acc
    assert wait == 7 or history[-1].epoch == 99
