"""Stub sentiment model for tests that sums a pair of logits per token, serialized in the ONNX wire format."""

from __future__ import annotations

from pathlib import Path

import numpy as np
from tokenizers import Tokenizer, models, pre_tokenizers

_FLOAT, _INT64 = 1, 7


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )


def _encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Encode ``(field_number, value)`` pairs as a protobuf message."""
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(payload))
                + payload
            )
    return encoded


def _encode_value_info(name: str, element_type: int) -> bytes:
    return _encode_message(
        (1, name), (2, _encode_message((1, _encode_message((1, element_type)))))
    )


def write_model(
    model_dir: Path, logits_by_token: dict[str, tuple[float, float]]
) -> str:
    """Write ``model.onnx`` and ``tokenizer.json``; words that are not given count for nothing."""
    vocab_logits = {"[UNK]": (0.0, 0.0), **logits_by_token}
    tokenizer = Tokenizer(
        models.WordLevel(
            {token: i for i, token in enumerate(vocab_logits)}, unk_token="[UNK]"
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.save(str(model_dir / "tokenizer.json"))

    weight_bytes = np.array(list(vocab_logits.values()), "<f4").tobytes()
    weights = _encode_message(
        (1, len(vocab_logits)), (1, 2), (2, _FLOAT), (8, "weights"), (9, weight_bytes)
    )
    axes = _encode_message(
        (1, 1), (2, _INT64), (8, "axes"), (9, np.array([1], "<i8").tobytes())
    )
    gather_node = _encode_message(
        (1, "weights"), (1, "input_ids"), (2, "per_word"), (4, "Gather")
    )
    keepdims_attr = _encode_message((1, "keepdims"), (3, 0), (20, 2))
    sum_node = _encode_message(
        (1, "per_word"),
        (1, "axes"),
        (2, "logits"),
        (4, "ReduceSum"),
        (5, keepdims_attr),
    )
    inputs = [
        (11, _encode_value_info(name, _INT64))
        for name in ("input_ids", "attention_mask")
    ]
    graph = _encode_message(
        (1, gather_node),
        (1, sum_node),
        (2, "tiny"),
        (5, weights),
        (5, axes),
        *inputs,
        (12, _encode_value_info("logits", _FLOAT)),
    )
    (model_dir / "model.onnx").write_bytes(
        _encode_message((1, 8), (7, graph), (8, _encode_message((2, 13))))
    )
    return str(model_dir)
