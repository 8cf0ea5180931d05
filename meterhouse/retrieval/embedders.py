"""Embedders: functions that add an `embedding` (array of floats) for a text column."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf

from meterhouse.functions.text import words
from meterhouse.operators.columns import with_columns

Embedder = Callable[[DataFrame, str], DataFrame]
EncodeFn = Callable[[list[str]], Sequence[Sequence[float]]]


def make_hashing_embedder(dimensions: int = 512) -> Embedder:
    """Create a stateless embedder using L2-normalized hashed term frequencies; needs no model."""

    def embed(df: DataFrame, text_col: str) -> DataFrame:
        hashing_tf = HashingTF(
            inputCol="_words", outputCol="_counts", numFeatures=dimensions
        )
        counts_df = hashing_tf.transform(with_columns(df, _words=words(text_col)))
        normalized_df = Normalizer(inputCol="_counts", outputCol="_unit").transform(
            counts_df
        )
        return normalized_df.select(
            *df.columns, vector_to_array("_unit", "float32").alias("embedding")
        )

    return embed


def make_model_embedder(
    connect: Callable[[], EncodeFn], request_rows: int = 64
) -> Embedder:
    """Create an embedder that returns L2-normalized vectors from a local or hosted model.

    `connect` runs once per task and returns a function that encodes up to `request_rows` texts.
    """

    @pandas_udf("array<float>")
    def embed_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = connect()
        for texts in batches:
            vectors = []
            for start in range(0, len(texts), request_rows):
                embeddings = np.asarray(
                    encode(texts[start : start + request_rows].tolist()), "float64"
                )
                vectors += list(
                    embeddings / np.linalg.norm(embeddings, axis=1, keepdims=True)
                )
            yield pd.Series(
                [vector.astype("float32") for vector in vectors], dtype=object
            )

    return lambda df, text_col: df.withColumn("embedding", embed_batches(text_col))


DEFAULT_EMBEDDER = make_hashing_embedder()
