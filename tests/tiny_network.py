"""A minimal ONNX model, encoded directly in protobuf wire format so that the tests need no exporter."""

FLOAT = 1


def make_mean_colour_network(weight, bias):
    """Return a serialized ONNX backbone that outputs RGB channel means and the given classifier parameters."""
    nodes = ("GlobalAveragePool", "images", "means"), ("Flatten", "means", "features")
    initializers = {"classifier_weight": weight, "classifier_bias": bias}
    graph = _encode_message(
        *(
            (1, _encode_message((1, input_name), (2, output_name), (4, op_type)))
            for op_type, input_name, output_name in nodes
        ),
        *((5, _encode_tensor(name, values)) for name, values in initializers.items()),
        (11, _encode_value_info("images")),
        *((12, _encode_value_info(name)) for name in ("features", *initializers)),
    )
    return _encode_message((1, 8), (7, graph), (8, _encode_message((2, 17))))


def _encode_tensor(name, values):
    return _encode_message(
        *((1, dim) for dim in values.shape),
        (2, FLOAT),
        (8, name),
        (9, values.astype("<f4").tobytes()),
    )


def _encode_value_info(name):
    return _encode_message(
        (1, name), (2, _encode_message((1, _encode_message((1, FLOAT)))))
    )


def _encode_message(*fields):
    return b"".join(_encode_field(*field) for field in fields)


def _encode_field(field_number, value):
    if isinstance(value, int):
        return _encode_varint(field_number << 3) + _encode_varint(value)
    payload = value.encode() if isinstance(value, str) else value
    return (
        _encode_varint(field_number << 3 | 2) + _encode_varint(len(payload)) + payload
    )


def _encode_varint(value):
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
