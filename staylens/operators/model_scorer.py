"""Scoring sentences with an external binary sentiment model.

The model runs in Python workers through an iterator pandas UDF: it is loaded once
per worker process (not per batch or row) and receives the distinct sentences in
Arrow batches of ``batch_size`` rows. Spark partitions the distinct sentences, so
the inference work spreads over the cluster; each sentence is scored once.

A model is described by a ``loader``: a picklable callable returning a function
``list[str] -> list[tuple[label, probability]]``. ``onnx_sentiment_loader`` builds
one for an exported sequence-classification model (ONNX graph + tokenizer file);
the weights of the model are not part of this repository.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MODELS: dict = {}

RESULT = T.StructType([T.StructField("label", T.StringType()), T.StructField("confidence", T.DoubleType())])


def _model(loader):
    key = getattr(loader, "cache_key", None) or id(loader)
    if key not in _MODELS:
        _MODELS[key] = loader()
    return _MODELS[key]


def batched_scorer(loader: Callable[[], Callable[[list[str]], list[tuple[str, float]]]], batch_size: int = 128):
    """Scorer ``DataFrame[sentence] -> DataFrame[sentence, label, confidence]``
    backed by the model that ``loader`` returns."""
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = _model(loader)
        for texts in batches:
            out = []
            values = texts.tolist()
            for start in range(0, len(values), batch_size):
                chunk = values[start:start + batch_size]
                out.extend(model(chunk))
            yield pd.DataFrame({"label": [str(lbl).upper() for lbl, _ in out],
                                "confidence": [float(p) for _, p in out]})

    udf = F.pandas_udf(predict, RESULT)

    def score(sentences: DataFrame) -> DataFrame:
        return (sentences.select("sentence", udf(F.col("sentence")).alias("r"))
                .select("sentence", "r.label", "r.confidence"))
    return score


class onnx_sentiment_loader:
    """Loader of an exported binary sentiment classifier: ``model.onnx`` and
    ``tokenizer.json`` in ``model_dir``, label order (NEGATIVE, POSITIVE)."""

    def __init__(self, model_dir: str, max_length: int = 512):
        self.model_dir, self.max_length = model_dir, max_length
        self.cache_key = ("onnx", model_dir, max_length)

    def __call__(self):
        import numpy as np
        import onnxruntime
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(f"{self.model_dir}/tokenizer.json")
        tokenizer.enable_truncation(self.max_length)
        tokenizer.enable_padding()
        session = onnxruntime.InferenceSession(f"{self.model_dir}/model.onnx")
        inputs = {i.name for i in session.get_inputs()}

        def run(texts: list[str]) -> list[tuple[str, float]]:
            enc = tokenizer.encode_batch(texts)
            feed = {"input_ids": np.array([e.ids for e in enc], dtype=np.int64),
                    "attention_mask": np.array([e.attention_mask for e in enc], dtype=np.int64)}
            logits = session.run(None, {k: v for k, v in feed.items() if k in inputs})[0]
            z = logits - logits.max(axis=1, keepdims=True)
            p = np.exp(z) / np.exp(z).sum(axis=1, keepdims=True)
            return [("POSITIVE", float(r[1])) if r[1] >= r[0] else ("NEGATIVE", float(r[0])) for r in p]
        return run
