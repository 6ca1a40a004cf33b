"""Small synthetic versions of the standard tables, covering edge cases and invalid data."""

import itertools
import math
import random
from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pixloom.sources.tables import SCHEMAS
from tests import pictures

NAN, INF = math.nan, math.inf
EDGE_CASE_FILENAMES = [
    *(
        "cat.1.jpg",
        "Cat.2.jpeg",
        "cattle.png",
        "bird.3.png",
        "_cat.4.png",
        "dog.4.JPG",
        " cat.jpg",
        "x.jpg.tmp",
    ),
    *(
        ".jpg",
        "..png",
        ".a.jpg",
        "a..jpg",
        "007.png",
        "a\nb.jpg",
        "a.jpg\n",
        "dotless",
        "100%25 #?[1]{a,b}*:.png",
    ),
    *(
        "é.jpg",
        "é.jpg",
        "～.jpg",
        "\U0001f408.jpg",
        '1, "best".jpg',
        "back\\slash.jpg",
    ),
]
INTEGER_IDS = [
    "10",
    "2",
    "007",
    "+7",
    "-3",
    "-0",
    "7",
    str(2**63 - 1),
    str(-(2**63)),
    "0" * 30 + "5",
]
NON_INTEGER_IDS = [
    None,
    "",
    " 7",
    "7 ",
    "7\n",
    "1.5",
    "1e2",
    "1_0",
    "٣",
    "+",
    str(2**63),
    "#1",
    '"',
    'a,"b"',
    "\\",
    "null",
]


def write_tables(folder, tables):
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
            for row in rows
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), f"{folder}/{name}.parquet"
        )


def make_edge_case_tables():
    """Generate edge-case rows for every table except the model parameters."""
    rng = random.Random(7)
    tables = {
        "folder_entries": _make_folder_entries(),
        "index_requests": _make_index_requests(),
        "image_files": _make_image_files(),
        "decoded_images": _make_decoded_images(),
        "sample_features": _make_sample_features(rng),
        "training_runs": [_run(run_id, rng) for run_id in range(2, 82)],
        "label_batches": _with_duplicates(_make_label_batches(rng)),
        "batch_outputs": _with_duplicates(_make_batch_outputs(rng)),
        "epoch_history": _with_duplicates(_make_epoch_history(rng)),
        "checkpoints": _with_duplicates(
            _make_checkpoint(checkpoint_id, rng) for checkpoint_id in range(200)
        ),
        "predictions": _with_duplicates(_make_predictions(rng)),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _with_duplicates(rows):
    rows = list(rows)
    return rows + rows[::5] + rows[:1] * (len(rows) // 2)


def _maybe_edge_case(rng, typical_value, *edge_cases):
    return typical_value if rng.random() < 0.8 else rng.choice(edge_cases)


def _random_timestamp(rng):
    return datetime(2025, 3, 15) + timedelta(
        seconds=rng.choice([-509400, -1, 0, 0, 20, 59, 60])
    )


def _make_folder_entries():
    folders = ["/a/train", "/a/test", "/a/train/old", "/a/retrain", "/b é/train"]
    entries = [
        *itertools.product(folders, EDGE_CASE_FILENAMES),
        ("/none/test", "notes.txt"),
        ("/none/train", "notes.txt"),
    ]
    entries += [
        (f"/big/{split}", f"dog.{i}.jpg")
        for split in ("train", "test")
        for i in range(520)
    ]
    return [(f"{folder}/{name}", folder, None, None) for folder, name in entries]


def _make_index_requests():
    folders = ["/a/train", "/a/train/old", "/big/test", "/none/test", "/unknown", None]
    indices = [
        None,
        0,
        0,
        5,
        18,
        19,
        519,
        520,
        -1,
        -19,
        -20,
        -520,
        -521,
        2**63 - 1,
        -(2**63),
    ]
    return [
        (request_id, *request)
        for request_id, request in enumerate(itertools.product(folders, indices))
    ]


def _make_image_files():
    valid_png = pictures.encode_png(pictures.make_noise_image(9, 7))
    contents = [None, b"", b"not a picture", valid_png[:-1], valid_png, valid_png]
    contents += [
        pictures.encode_png(pictures.make_noise_image(1 + i, 12, seed=i))
        for i in range(len(EDGE_CASE_FILENAMES))
    ]
    timestamps = itertools.cycle([None, datetime(2025, 3, 1), datetime(2025, 3, 15)])
    return [
        (f"{folder}/{name}", folder, next(timestamps), content)
        for folder in ("/p/train", "/p/test", "/p/test/old", "/_q %20é/test")
        for name, content in zip(EDGE_CASE_FILENAMES, contents, strict=False)
    ]


def _make_decoded_images():
    sizes = [
        (1, 1),
        (2, 37),
        (41, 3),
        (223, 225),
        (224, 224),
        (256, 341),
        (343, 256),
        (500, 611),
    ]
    rows = [(*size, pictures.make_noise_image(*size).tobytes()) for size in sizes]
    rows += [
        (None, 1, b"abc"),
        (0, 0, b""),
        (-1, -1, b"abc"),
        (1, 1, None),
        (2, 1, b"abc"),
    ]
    rows += [(2**31 - 1, 2**31 - 1, b"")]
    return [(image_id, *row) for image_id, row in enumerate(rows)]


def _make_sample_features(rng):
    rows = []
    for sample_id, vector in enumerate(
        np.random.default_rng(1).random((330, 512)).tolist(), -30
    ):
        invalid_vectors = (
            None,
            [],
            vector[1:],
            [*vector, 0.0],
            *([value, *vector[1:]] for value in (None, NAN, INF, -INF)),
        )
        dataset_id = rng.choice([1, 1, 1, 1, 1, 2, 3])
        label = _maybe_edge_case(
            rng, 1 if dataset_id == 3 else rng.choice([0, 1, 1]), -1, -1, -1, None, 2
        )
        rows.append(
            (
                sample_id,
                dataset_id,
                label,
                _maybe_edge_case(rng, vector, [0.0] * 512, *invalid_vectors),
            )
        )
    return [*rows, (1000, 4, 0, [0.5] * 512), (1001, 5, -1, [0.5] * 512)]


def _run(run_id, rng):
    weights = [
        None,
        [],
        [1.0],
        [0.0, 0.0, 0.0],
        [0.5, 2.0, 1.0],
        [3.0, 0.0],
        [None, 1.0],
        [NAN, -1.0, 2.0],
        [INF, 1.0],
    ]
    return {
        "run_id": run_id,
        "dataset_id": _maybe_edge_case(rng, rng.choice([1, 1, 2, 3, 4]), None, 99),
        "started_at": _random_timestamp(rng),
        "num_classes": rng.choice([None, None, 0, 2, 3]),
        "weight_mode": rng.choice(
            [None, "balanced", "subsample", "subsample", "Balanced"]
        ),
        "max_samples": rng.choice([None, -1, 0, 1, 6, 20]),
        "loss_weights": weights[run_id % len(weights)],
        "num_epochs": _maybe_edge_case(rng, None, 0, -5, 3, 4),
        "lr": _maybe_edge_case(rng, rng.choice([None, 0.01]), 0.0, NAN, INF),
        "t_max": _maybe_edge_case(rng, None, 0, 2),
        "eta_min": _maybe_edge_case(rng, None, 0.0, NAN),
        "stop_mode": rng.choice([None, "max", "min", "min", "MAX"]),
        "patience": rng.choice([None, -1, 0, 2, 3, 5]),
        "min_delta": rng.choice([None, None, 0.0, 0.1, -0.1, NAN, INF]),
    }


def _make_label_batches(rng):
    for run_id in range(60):
        classes = rng.choice(
            [[0, 1], [0, 1, None], [0, 1, 2], [1, 2], [0, 2], [-1, 0], [0], [None]]
        )
        for batch_no in range(rng.randint(1, 5)):
            yield run_id, batch_no, _maybe_edge_case(
                rng, rng.choices(classes, k=8), None, []
            )


def _make_batch_outputs(rng):
    for key in itertools.product(range(14), range(2), ["train", "valid", "Valid"]):
        for example_id in range(rng.choice([0, 1, 20])):
            logits = [
                _maybe_edge_case(rng, rng.gauss(0, 2), 0.0, -0.0, 3.0, 3.0, 5e3, -5e3)
                for _ in range(3)
            ]
            edge_case_logits = (
                None,
                [],
                [1.0],
                [1.0, None],
                [1.0, NAN, NAN],
                [INF, NAN],
                [-INF, -INF],
                [-0.0, 0.0],
            )
            label = _maybe_edge_case(rng, rng.randrange(3), None, -1, 3, 2**31 - 1)
            batch_no = rng.choice([0, 1, 7, 2**40])
            yield *key, batch_no, example_id, label, _maybe_edge_case(
                rng, logits, *edge_case_logits
            ), _random_timestamp(rng)


def _make_epoch_history(rng):
    for run_id in range(60):
        for attempt in rng.sample(range(4), rng.randint(1, 3)):
            start_epoch = rng.randrange(8)
            for epoch in rng.sample(
                range(start_epoch, start_epoch + 22), rng.choice([1, 4, 20])
            ):
                metrics = [
                    rng.randrange(8) / 10 + rng.choice([0, 5e-5]) for _ in range(4)
                ]
                metrics = [
                    _maybe_edge_case(rng, metric, None, None, NAN, NAN, 0.0, INF, -INF)
                    for metric in metrics
                ]
                yield run_id, attempt, epoch, *metrics, _random_timestamp(rng)


def _make_checkpoint(checkpoint_id, rng):
    values = [rng.uniform(-1, 1) for _ in range(42)]
    squares = [value * value for value in values]
    weight = ("layer3.weight", [2, 20], values[:40])
    bias = ("layer3.bias", [2], values[40:])
    invalid_biases = [
        *(None, weight, (None, [2], [0, 0]), ("module.layer3.bias", [2], [0, 0])),
        *(("layer3.bias", shape, [0, 0]) for shape in (None, [None], [2, 1])),
        *(
            ("layer3.bias", [2], weights)
            for weights in (None, [0], [0, None], [NAN, 0], [0, -INF])
        ),
    ]
    invalid_model_states = [
        None,
        [],
        [weight],
        [weight, bias, bias],
        *([weight, invalid_bias] for invalid_bias in invalid_biases),
    ]
    invalid_optimizer_states = (
        None,
        (None, values, squares),
        (-1, values, squares),
        (3, None, squares),
        (3, values, values),
    )
    return (
        checkpoint_id,
        rng.randrange(76),
        _random_timestamp(rng),
        _maybe_edge_case(rng, rng.randrange(5), None, -1, -2, 99),
        rng.choice([None, NAN, 0.0, 0.5, 0.9]),
        rng.choice([[weight, bias], [bias, weight], rng.choice(invalid_model_states)]),
        _maybe_edge_case(
            rng, (rng.choice([0, 50]), values, squares), *invalid_optimizer_states
        ),
        rng.choice([None, (None, None), (4, 0.001)]),
    )


def _make_predictions(rng):
    id_lists = (
        [INTEGER_IDS] * 6
        + [["1", non_integer_id] for non_integer_id in NON_INTEGER_IDS]
        + [[None], EDGE_CASE_FILENAMES, ["a\rb", "c\r\nd"]]
    )
    for job_id, ids in enumerate(id_lists):
        folder = rng.choice(
            ["/a/test", "/a/test", "/A/test", "/../_é/" + "x" * 300, ""]
        )
        for seq, file_id in enumerate(rng.sample(ids, len(ids))):
            prediction = rng.choice([0, 1, None, 10, 2, -1] if job_id < 2 else [0, 1])
            yield job_id, folder, 3 * seq, file_id, prediction, _random_timestamp(rng)
    yield 2, "/second/folder/of/the/job", 1, "x", None, _random_timestamp(rng)
