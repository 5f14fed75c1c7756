"""Pretrained binary sentiment models as classifiers for the scoring jobs. No weights are included."""

from __future__ import annotations

import os

import numpy as np
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from cityvane.operators.sentiment import (
    NEGATIVE_LABEL,
    POSITIVE_LABEL,
    Classifier,
    Predictor,
    make_python_classifier,
)
from cityvane.sources.files import base_name


def _aggregate_window_predictions(
    logits: np.ndarray, windows_per_text: np.ndarray
) -> list[tuple[str, float]]:
    """Average the logits across each text's windows and return a label and probability per text."""
    offsets = np.cumsum(windows_per_text) - windows_per_text
    margins = (
        np.add.reduceat(np.diff(logits.astype(float))[:, 0], offsets) / windows_per_text
    )
    scores = 1 / (1 + np.exp(-np.abs(margins)))
    return [
        (NEGATIVE_LABEL if margin < 0 else POSITIVE_LABEL, score)
        for margin, score in zip(margins, scores)
    ]


def onnx_predictor(model_dir: str, window: int = 512) -> Predictor:
    """A sequence classifier from a local folder with ``model.onnx`` and ``tokenizer.json``.

    The model's first output holds the logits of negative and positive. A text longer than ``window``
    tokens is read window by window and the logits are averaged, so none of it is ignored.
    """
    import onnxruntime
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(model_dir, "tokenizer.json"))
    tokenizer.enable_truncation(window)
    tokenizer.no_padding()
    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    model = onnxruntime.InferenceSession(os.path.join(model_dir, "model.onnx"), options)
    encoding_attrs = {
        "input_ids": "ids",
        "attention_mask": "attention_mask",
        "token_type_ids": "type_ids",
    }

    def predict(texts: list[str]) -> list[tuple[str, float]]:
        encodings_by_text = [
            [enc, *enc.overflowing] for enc in tokenizer.encode_batch(texts)
        ]
        windows = [enc for encodings in encodings_by_text for enc in encodings]
        max_len = max(1, *map(len, windows))
        inputs = {
            spec.name: np.array(
                [
                    getattr(enc, encoding_attrs[spec.name]) + [0] * (max_len - len(enc))
                    for enc in windows
                ]
            )
            for spec in model.get_inputs()
        }
        return _aggregate_window_predictions(
            model.run(None, inputs)[0],
            np.array([len(encodings) for encodings in encodings_by_text]),
        )

    return predict


def onnx_classifier(
    spark: SparkSession, model_dir: str, window: int = 512
) -> Classifier:
    """Wrap `onnx_predictor` as a classifier. Each executor downloads ``model_dir`` from shared storage once."""
    spark.sparkContext.addFile(model_dir, recursive=True)
    dir_name = base_name(model_dir)
    return make_python_classifier(
        lambda: onnx_predictor(SparkFiles.get(dir_name), window)
    )


def transformers_predictor(checkpoint: str, window: int = 512) -> Predictor:
    """Load a checkpoint with the optional ``transformers`` package. Long texts are split as in `onnx_predictor`."""
    try:
        from transformers import AutoModelForSequenceClassification, AutoTokenizer
    except ImportError as error:
        raise ImportError(
            "Install cityvane[transformers] on the executors, or export the model to ONNX"
        ) from error
    tokenizer = AutoTokenizer.from_pretrained(checkpoint)
    model = AutoModelForSequenceClassification.from_pretrained(
        checkpoint
    ).requires_grad_(False)

    def predict(texts: list[str]) -> list[tuple[str, float]]:
        windows = tokenizer(
            texts,
            max_length=window,
            truncation=True,
            return_overflowing_tokens=True,
            padding=True,
            return_tensors="pt",
        )
        text_indices = np.asarray(windows.pop("overflow_to_sample_mapping"))
        return _aggregate_window_predictions(
            np.asarray(model(**windows).logits), np.bincount(text_indices)
        )

    return predict


def transformers_classifier(checkpoint: str, window: int = 512) -> Classifier:
    """Wrap `transformers_predictor` as a classifier. Requires ``transformers`` on the executors."""
    return make_python_classifier(lambda: transformers_predictor(checkpoint, window))
