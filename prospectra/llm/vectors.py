"""Integer quantization of embeddings, which makes sums exact and independent of partitioning."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def quantize_embeddings(
    embeddings_df: DataFrame, scale: int, max_magnitude: int, offset: int = 0
) -> DataFrame:
    """Return the ``vec_id`` and quantized ``vector``, ``floor(scale * x) + offset``, of each valid ``embedding``.

    An embedding is dropped if it is null or empty, or has a component that is null, non-finite, or greater than
    ``max_magnitude`` in absolute value after scaling.
    """
    scaled_expr = f"double(x) * {scale}"
    valid_df = embeddings_df.filter(
        f"size(embedding) > 0 AND forall(embedding, x -> abs({scaled_expr}) <= {max_magnitude})"
    )
    return valid_df.select(
        "vec_id",
        F.expr(f"transform(embedding, x -> floor({scaled_expr}) + {offset}) AS vector"),
    )


def vectors_to_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    """Convert an Arrow list array of ``dim``-dimensional vectors to a matrix with one row per vector."""
    return pc.list_flatten(vectors).to_numpy().reshape(-1, dim)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one vector per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )
