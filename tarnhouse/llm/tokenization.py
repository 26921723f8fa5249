"""SentencePiece tokenization and detokenization. The model is broadcast, so no shuffle is needed."""

from __future__ import annotations

import os
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, zeroifnull

from tarnhouse.folders import Folder
from tarnhouse.llm.columns import unique_column_name
from tarnhouse.llm.piece_vocabulary import Vocabulary
from tarnhouse.llm.pieces import PieceModel
from tarnhouse.llm.tasks import make_udf

DEFAULT_MODEL = "piece_bpe_32k.model"
MAX_MODEL_BYTES = 64 * 1024**2


def read_model(spark: SparkSession, path: str | None = None) -> bytes:
    """Read and validate a model file from any filesystem the driver can access through Spark.

    Defaults to ``DEFAULT_MODEL`` in the local directory set by the ``TOKENIZER_DIR`` environment variable.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "Give the path of a SentencePiece model, or set TOKENIZER_DIR."
        )
    file = Folder(
        spark,
        path
        or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_MODEL}",
    )
    if not file.exists() or file.size() > MAX_MODEL_BYTES:
        raise ValueError(
            f"{file.path} is missing, or too large to be a SentencePiece model."
        )
    model = file.read_bytes()
    Vocabulary(model)
    return model


class _Codec:
    """Codec backed by a broadcast model. Each Python worker builds the lookup tables once and reuses them across tasks."""

    def __init__(self, spark: SparkSession, model: bytes, verify: bool = False):
        self._shared = spark.sparkContext.broadcast({"file": model})
        self._verify = verify

    @property
    def _model(self) -> PieceModel:
        worker_cache = self._shared.value
        if "tables" not in worker_cache:
            worker_cache["tables"] = PieceModel(worker_cache["file"])
        return worker_cache["tables"]

    def encode(
        self, texts: Sequence[bytes | None]
    ) -> list[tuple[np.ndarray | None, bool | None]]:
        encoded = self._model.encode_all(
            text.decode(errors="replace") for text in texts if text is not None
        )
        return [
            (None, True) if text is None else self._checked(next(encoded), text)
            for text in texts
        ]

    def _checked(self, ids: np.ndarray, text: bytes) -> tuple[np.ndarray, bool | None]:
        return ids, self._model.decode(ids).encode() == text if self._verify else None

    def decode(self, ids: list[int | None] | None) -> str | None:
        return None if ids is None else self._model.decode(ids)


def tokenize(df: DataFrame, model: bytes, verify: bool = False) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and, if ``verify`` is set, ``round_trip`` (whether the ids decode to the text).

    Null text yields null ids and empty text an empty array; both have 0 tokens. Texts are never truncated, and
    invalid UTF-8 is encoded as U+FFFD. Ties between segmentations are broken in favour of the longer final piece.
    """
    temp_column = unique_column_name(df, "encoded")
    encoded = col(temp_column)
    codec = _Codec(df.sparkSession, model, verify)
    encode_udf = make_udf(
        codec.encode, "ids array<int>, round_trip boolean", together=True
    )
    token_columns = {
        "token_ids": encoded["ids"],
        "n_tokens": zeroifnull(array_size(encoded["ids"])).cast("long"),
    }
    check_columns = {"round_trip": encoded["round_trip"]} if verify else {}
    return (
        df.withColumn(temp_column, encode_udf(col("text").cast("binary")))
        .withColumns(token_columns | check_columns)
        .drop(temp_column)
    )


def detokenize(df: DataFrame, model: bytes) -> DataFrame:
    """Decode ``token_ids`` into ``text``. A null array yields null; null or out-of-vocabulary ids become U+FFFD."""
    return df.withColumn(
        "text", make_udf(_Codec(df.sparkSession, model).decode, "string")("token_ids")
    )
