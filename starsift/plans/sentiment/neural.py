"""Pretrained neural models in ONNX format. Executors need `onnxruntime` and `tokenizers`."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, SparkFiles
from pyspark.sql import DataFrame, SparkSession

from starsift.functions.arrow import DOUBLES, map_batches, matrix_to_list_array
from starsift.plans.sentiment.scorer import MAX_TOKENS, ClassificationHead
from starsift.sources.files import Location
from starsift.sources.scratch import app_scratch_path, scratch_path

BATCH_SIZE = 16


class _OnnxModel:
    """An ONNX model and its tokenizer, loaded on an executor."""

    def __init__(self, model_dir: Path, pad_id: int):
        import onnxruntime
        import tokenizers

        self._pad_id = pad_id
        self._tokenizer = tokenizers.Tokenizer.from_file(
            str(model_dir / "tokenizer.json")
        )
        self._tokenizer.enable_truncation(MAX_TOKENS)
        self._tokenizer.no_padding()
        options = onnxruntime.SessionOptions()
        # Use a single thread because Spark already runs one task per core.
        options.intra_op_num_threads = 1
        available = onnxruntime.get_available_providers()
        providers = [
            name
            for name in ("CUDAExecutionProvider", "CPUExecutionProvider")
            if name in available
        ]
        self._session = onnxruntime.InferenceSession(
            str(model_dir / "model.onnx"), options, providers
        )

    def logits(self, texts: list[str], num_classes: int, batch_size: int) -> np.ndarray:
        """Compute logits, batching texts of similar length to minimize padding."""
        token_ids = [self._tokenizer.encode(text).ids for text in texts]
        sorted_indices = np.argsort([len(ids) for ids in token_ids], kind="stable")
        logits = np.empty((len(texts), num_classes))
        for start in range(0, len(texts), batch_size):
            batch_indices = sorted_indices[start : start + batch_size]
            logits[batch_indices] = self._run(
                [token_ids[index] for index in batch_indices]
            )
        return logits

    def _run(self, token_ids: list[list[int]]) -> np.ndarray:
        lengths = np.array([len(ids) for ids in token_ids])
        mask = np.arange(max(1, lengths.max())) < lengths[:, None]
        padded = np.full(mask.shape, self._pad_id, dtype=np.int64)
        padded[mask] = [token for ids in token_ids for token in ids]
        inputs = {
            "input_ids": padded,
            "attention_mask": mask.astype(np.int64),
            "token_type_ids": np.zeros_like(padded),
        }
        return self._session.run(
            None, {arg.name: inputs[arg.name] for arg in self._session.get_inputs()}
        )[0]


@dataclass(frozen=True)
class NeuralScorer:
    """Scores texts without a shuffle, deduplicating them within each batch.

    `loaded` is an initially empty broadcast dictionary used as a model cache. Each Python worker reuses its
    copy across tasks, so the model is loaded once per worker.
    """

    heads: Sequence[ClassificationHead]
    shipped_as: str
    loaded: Broadcast
    pad_id: int
    batch_size: int

    def with_logits(self, df: DataFrame) -> DataFrame:
        """Add a `logits` column computed from `text`."""
        (head,) = self.heads
        archive_name = self.shipped_as
        model_cache = self.loaded
        pad_id = self.pad_id
        batch_size = self.batch_size

        def neural_logits(texts: pa.Array) -> pa.Array:
            if archive_name not in model_cache.value:
                model_cache.value[archive_name] = _OnnxModel(
                    Path(SparkFiles.get(archive_name)), pad_id
                )
            encoded = texts.fill_null("").dictionary_encode()
            logits = model_cache.value[archive_name].logits(
                encoded.dictionary.to_pylist(), len(head.labels), batch_size
            )
            return matrix_to_list_array(logits[encoded.indices.to_numpy()])

        return df.withColumn("logits", map_batches("text", neural_logits, DOUBLES))


def build_neural_scorer(
    spark: SparkSession, model_dir: str, batch_size: int = BATCH_SIZE
) -> NeuralScorer:
    """Send a folder with `model.onnx`, `tokenizer.json` and `config.json` to the executors.

    The model is named by the folder's whole path, and its classes by `id2label` in the configuration.
    """
    model_dir = model_dir.rstrip("/")
    # Hash the full path because Spark identifies archives by basename, which different models often share.
    archive_name = f"model-{sha256(model_dir.encode()).hexdigest()}.zip"
    archive = Location(spark, app_scratch_path(spark, archive_name))
    if not archive.exists():
        # On a cluster, Spark cannot distribute a directory from a mounted disk, but it ships and unpacks archives.
        Location(spark, model_dir).zip_to(scratch_path(spark)).move_to(archive.path)
        spark.sparkContext.addArchive(archive.qualified())
    config = json.loads(
        Path(SparkFiles.get(archive_name), "config.json").read_text(encoding="utf-8")
    )
    labels = tuple(
        config["id2label"][str(index)] for index in range(len(config["id2label"]))
    )
    model_cache = spark.sparkContext.broadcast({})
    return NeuralScorer(
        [ClassificationHead(model_dir, labels)],
        archive_name,
        model_cache,
        config.get("pad_token_id") or 0,
        batch_size,
    )
