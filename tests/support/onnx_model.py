"""A minimal synthetic ONNX model that sums token embeddings, ignoring padding."""

import json
from pathlib import Path

import numpy as np

_FLOAT, _INT64 = 1, 7


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value % 128 + 128]) + _encode_varint(value // 128)
    )


def _encode_field(field_number: int, *parts: int | str | bytes) -> bytes:
    """Encode a protobuf field as a varint, or as a length-delimited concatenation of strings and bytes."""
    if isinstance(parts[0], int):
        return _encode_varint(field_number << 3) + _encode_varint(parts[0])
    payload = b"".join(
        part.encode() if isinstance(part, str) else part for part in parts
    )
    return (
        _encode_varint(field_number << 3 | 2) + _encode_varint(len(payload)) + payload
    )


def _encode_node(
    op_type: str, first_input: str, second_input: str, output: str, *attributes: bytes
) -> bytes:
    return _encode_field(
        1,
        _encode_field(1, first_input),
        _encode_field(1, second_input),
        _encode_field(2, output),
        _encode_field(4, op_type),
        *attributes
    )


def _encode_initializer(name: str, data_type: int, values: np.ndarray) -> bytes:
    shape = (_encode_field(1, size) for size in values.shape)
    return _encode_field(
        5,
        *shape,
        _encode_field(2, data_type),
        _encode_field(8, name),
        _encode_field(9, values.tobytes())
    )


def _encode_value_info(field_number: int, name: str, data_type: int) -> bytes:
    return _encode_field(
        field_number,
        _encode_field(1, name),
        _encode_field(2, _encode_field(1, _encode_field(1, data_type))),
    )


def write_model(
    model_dir: Path, labels: list[str], embeddings: dict[str, list[float]]
) -> None:
    # The padding token has a large embedding, so an incorrect attention mask would change the predictions.
    embedding_table = {
        "[UNK]": [0] * len(labels),
        "[PAD]": [99] + [0] * (len(labels) - 1),
    } | embeddings
    graph = _encode_field(
        7,
        _encode_node("Mul", "input_ids", "attention_mask", "masked"),
        _encode_node("Gather", "table", "masked", "embedded"),
        _encode_node(
            "ReduceSum",
            "embedded",
            "axes",
            "logits",
            _encode_field(5, _encode_field(1, "keepdims"), _encode_field(20, 2)),
        ),
        _encode_initializer(
            "table", _FLOAT, np.array(list(embedding_table.values()), "<f4")
        ),
        _encode_initializer("axes", _INT64, np.array([1], "<i8")),
        _encode_value_info(11, "input_ids", _INT64),
        _encode_value_info(11, "attention_mask", _INT64),
        _encode_value_info(12, "logits", _FLOAT),
    )
    tokenizer_model = {
        "type": "WordLevel",
        "vocab": {token: id for id, token in enumerate(embedding_table)},
        "unk_token": "[UNK]",
    }
    model_dir.mkdir()
    (model_dir / "model.onnx").write_bytes(
        _encode_field(1, 8) + graph + _encode_field(8, _encode_field(2, 17))
    )
    (model_dir / "tokenizer.json").write_text(
        json.dumps({"pre_tokenizer": {"type": "Whitespace"}, "model": tokenizer_model})
    )
    (model_dir / "config.json").write_text(
        json.dumps({"id2label": dict(enumerate(labels)), "pad_token_id": 1})
    )
