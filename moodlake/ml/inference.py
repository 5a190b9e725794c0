"""Batch inference of a five-class sentiment model over a text column.

``predict_batch_udf`` sends Arrow batches of a bounded size to Python workers
and caches the loaded model in each worker, so the model loads once per
worker, not per batch or row.  Two backends exist:

* the stand-in scorer, which needs no weights: logit i is byte i of the MD5
  of the UTF-8 text divided by 64 (equal to ``functions.scoring.standin_logits``);
* an ONNX sequence classifier with its ``vocab.txt``, run with onnxruntime.
"""

from __future__ import annotations

import hashlib
import sys

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.types import ArrayType, DoubleType

cloudpickle.register_pickle_by_value(sys.modules[__name__])

N_CLASSES = 5


def standin_predict(texts: np.ndarray) -> np.ndarray:
    """Five stand-in logits per text; NULL or empty text gives NaN logits."""
    out = np.full((len(texts), N_CLASSES), np.nan)
    for i, t in enumerate(texts):
        if t:
            out[i] = np.frombuffer(hashlib.md5(t.encode("utf-8")).digest()[:N_CLASSES],
                                   dtype=np.uint8) / 64.0
    return out


def make_standin():
    return standin_predict


def make_onnx(model_path: str, vocab: list[str], max_length: int = 512):
    """Loader of an ONNX classifier taking input_ids and attention_mask."""
    def load():
        import onnxruntime as ort
        from moodlake.ml.tokenize import _tokenizer
        session = ort.InferenceSession(model_path)
        tok = _tokenizer(vocab, max_length)
        names = {i.name for i in session.get_inputs()}

        def predict(texts: np.ndarray) -> np.ndarray:
            enc = tok.encode_batch([t or "" for t in texts])
            width = max(len(e.ids) for e in enc)
            ids = np.zeros((len(enc), width), dtype=np.int64)
            mask = np.zeros_like(ids)
            for i, e in enumerate(enc):
                ids[i, :len(e.ids)] = e.ids
                mask[i, :len(e.ids)] = 1
            feed = {"input_ids": ids}
            if "attention_mask" in names:
                feed["attention_mask"] = mask
            if "token_type_ids" in names:
                feed["token_type_ids"] = np.zeros_like(ids)
            logits = session.run(None, feed)[0].astype(np.float64)
            empty = np.array([not t for t in texts])
            logits[empty] = np.nan
            return logits

        return predict

    return load


def logits_udf(batch_size: int = 256, model_path: str | None = None,
               vocab: list[str] | None = None):
    """UDF text -> array of five logits, NaN logits standing for no prediction."""
    from pyspark.ml.functions import predict_batch_udf
    loader = make_standin if model_path is None else make_onnx(model_path, vocab or [])
    return predict_batch_udf(loader, return_type=ArrayType(DoubleType()), batch_size=batch_size)


def predict_logits(text: Column, batch_size: int = 256, model_path: str | None = None,
                   vocab: list[str] | None = None) -> Column:
    """Column of model logits for a text column; NULL for NULL or empty text."""
    from pyspark.sql import functions as F
    raw = logits_udf(batch_size, model_path, vocab)(text)
    return F.when(text.isNotNull() & (text != ""), raw)
