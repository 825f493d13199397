"""Small untrained ONNX models with random weights, serialised to protobuf by hand."""

import numpy as np

# Enum values from the ONNX specification: one tensor element type and two attribute types.
_FLOAT, _INT, _INTS = 1, 2, 7


def make_cnn_weights(n_classes: int, seed: int = 0) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    shapes = {
        "patches": (16, 3, 8, 8),
        "mixer": (32, 16, 4, 4),
        "classes": (32, n_classes),
    }
    gains = {"patches": 0.02, "mixer": 2.0, "classes": 6.0}
    return {
        name: (
            gains[name]
            * rng.normal(size=shape)
            / np.sqrt(np.prod(shape[1:]) if len(shape) > 2 else shape[0])
        )
        for name, shape in shapes.items()
    }


def build_cnn_model(
    weights: dict, batch: int | str = "n", channels_first: bool = False
) -> bytes:
    """Build an ONNX classifier for 224 x 224 images: two strided convolutions, global pooling and a softmax."""
    nodes = [
        _encode_node(
            "Transpose",
            ["input"],
            "planes",
            perm=[0, 1, 2, 3] if channels_first else [0, 3, 1, 2],
        ),
        _encode_node("Conv", ["planes", "patches"], "first", strides=[8, 8]),
        _encode_node("Relu", ["first"], "first_active"),
        _encode_node("Conv", ["first_active", "mixer"], "second", strides=[4, 4]),
        _encode_node("Relu", ["second"], "second_active"),
        _encode_node("GlobalAveragePool", ["second_active"], "pooled"),
        _encode_node("Flatten", ["pooled"], "features"),
        _encode_node("MatMul", ["features", "classes"], "logits"),
        _encode_node("Softmax", ["logits"], "output", axis=1),
    ]
    image_shape = [batch, 3, 224, 224] if channels_first else [batch, 224, 224, 3]
    score_shape = [batch, weights["classes"].shape[1]]
    graph = _encode_message(
        *((1, node) for node in nodes),
        (2, "stand-in"),
        *((5, _encode_tensor(name, values)) for name, values in weights.items()),
        (11, _encode_value_info("input", image_shape)),
        (12, _encode_value_info("output", score_shape)),
        (12, _encode_value_info("logits", score_shape)),
    )
    return _encode_message((1, 8), (7, graph), (8, _encode_message((2, 13))))


def compute_cnn_scores(
    weights: dict[str, np.ndarray], tensor: np.ndarray
) -> np.ndarray:
    """Compute the expected output of the `build_cnn_model` model for one input tensor, using NumPy."""
    conv1 = np.einsum(
        "yixjc,kcij->yxk", tensor.reshape(28, 8, 28, 8, 3), weights["patches"]
    ).clip(0)
    conv2 = np.einsum(
        "yixjc,kcij->yxk", conv1.reshape(7, 4, 7, 4, 16), weights["mixer"]
    ).clip(0)
    exp_logits = np.exp(conv2.mean(axis=(0, 1)) @ weights["classes"])
    return exp_logits / exp_logits.sum()


def _encode_node(
    op_type: str, inputs: list[str], output: str, **attributes: int | list[int]
) -> bytes:
    encoded_attrs = [
        (
            _encode_message((1, name), (3, value), (20, _INT))
            if isinstance(value, int)
            else _encode_message((1, name), *((8, item) for item in value), (20, _INTS))
        )
        for name, value in attributes.items()
    ]
    return _encode_message(
        *((1, name) for name in inputs),
        (2, output),
        (4, op_type),
        *((5, attr) for attr in encoded_attrs),
    )


def _encode_tensor(name: str, values: np.ndarray) -> bytes:
    return _encode_message(
        *((1, size) for size in values.shape),
        (2, _FLOAT),
        (8, name),
        (9, values.astype("<f4").tobytes()),
    )


def _encode_value_info(name: str, shape: list[int | str]) -> bytes:
    dimensions = _encode_message(
        *(
            (1, _encode_message((1 if isinstance(size, int) else 2, size)))
            for size in shape
        )
    )
    return _encode_message(
        (1, name),
        (2, _encode_message((1, _encode_message((1, _FLOAT), (2, dimensions))))),
    )


def _encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    parts = []
    for field_number, value in fields:
        if isinstance(value, int):
            parts += [_encode_varint(field_number << 3), _encode_varint(value)]
        else:
            content = value.encode() if isinstance(value, str) else value
            parts += [
                _encode_varint(field_number << 3 | 2),
                _encode_varint(len(content)),
                content,
            ]
    return b"".join(parts)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
