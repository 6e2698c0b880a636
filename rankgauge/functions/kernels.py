"""Python UDF kernels, each applied to one bounded-size group or file prepared by Spark.

This module is pickled by value with the tasks that use it, so executors need NumPy, pandas and
PyArrow but not this package.
"""

import io
import sys
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Differences are rounded to 12 decimals, so sums within this tolerance are equal.
SUM_TOLERANCE = 0.5e-12

_PAIR_COLUMNS = ["metric", "run_a", "run_b"]
_REPLICATES_PER_BATCH = 32
_TEXT_BYTES_PER_BATCH = 4_000_000

Derivatives = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def minimize(
    derivatives: Derivatives, n_params: int, tolerance: float = 1e-12
) -> np.ndarray:
    """Minimize a strictly convex function, given a callable returning its gradient and Hessian.

    Uses Newton's method starting from 0, halving each step until the gradient norm decreases.
    """
    point = np.zeros(n_params)
    gradient, hessian = derivatives(point)
    step = np.linalg.solve(hessian, -gradient)
    while np.abs(step).max(initial=0) > tolerance:
        new_gradient, hessian = derivatives(point + step)
        if np.linalg.norm(new_gradient) < np.linalg.norm(gradient):
            point, gradient = point + step, new_gradient
            step = np.linalg.solve(hessian, -gradient)
        else:
            step = step / 2
    return point


def fit_position_curve(positions: pd.DataFrame) -> pd.DataFrame:
    """Fit a ridge logistic regression of hits on log position to one run's per-position counts."""
    positions = positions.sort_values("pos")
    features = np.column_stack(
        [np.ones(len(positions)), np.log(positions["pos"].to_numpy())]
    )
    n_examples = positions["n_examples"].to_numpy()
    n_hits = positions["n_hits"].to_numpy()

    def compute_derivatives(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        p = sigmoid(features @ weights)
        gradient = features.T @ (n_examples * p - n_hits) + weights
        return gradient, (features.T * (n_examples * p * (1 - p))) @ features + np.eye(
            2
        )

    intercept, slope = minimize(compute_derivatives, 2)
    result = positions[["run_id"]].head(1)
    return result.assign(n_examples=n_examples.sum(), intercept=intercept, slope=slope)


def _make_group_rng(seed: int, key: tuple) -> np.random.Generator:
    """Create an RNG determined only by the seed and group key, independent of task scheduling."""
    parts = (str(part).encode() for part in (seed, *key))
    return np.random.default_rng([zlib.crc32(part) for part in parts])


def _batch_sizes(replicates: int) -> list[int]:
    starts = range(0, replicates, _REPLICATES_PER_BATCH)
    return [min(_REPLICATES_PER_BATCH, replicates - start) for start in starts]


def compute_bootstrap_sums(
    key: tuple, block: pd.DataFrame, block_size: int, replicates: int, seed: int
) -> pd.DataFrame:
    """Sum the scores that each bootstrap replicate samples from one block of a run's topics.

    All blocks but the last hold ``block_size`` topics. Each block independently computes the same
    multinomial allocation of samples across blocks.
    """
    *run_key, block_index = key
    values = block.sort_values("pos")["value"].to_numpy()
    n_topics = block["n_topics"].iloc[0]
    block_probs = (
        np.diff(np.arange(0, n_topics, block_size), append=n_topics) / n_topics
    )
    run_rng = _make_group_rng(seed, tuple(run_key))
    block_rng = _make_group_rng(seed, key)
    sums = []
    for size in _batch_sizes(replicates):
        counts = run_rng.multinomial(n_topics, block_probs, size)[:, block_index]
        samples = values.take(block_rng.integers(len(values), size=counts.sum()))
        sums.append(
            np.bincount(np.repeat(np.arange(size), counts), samples, minlength=size)
        )
    return block[["metric", "run_id"]].head(1).assign(sums=[np.concatenate(sums)])


def compute_sign_flip_sums(
    key: tuple, tile: pd.DataFrame, replicates: int, seed: int
) -> pd.DataFrame:
    """Sum each run pair's differences over one block of topics, for each random sign flip."""
    differences = tile.pivot(
        index=_PAIR_COLUMNS, columns="topic_id", values="difference"
    )
    matrix = differences.sort_index(axis="columns").fillna(0.0).to_numpy()
    rng = _make_group_rng(seed, key)
    sums = [
        matrix @ (rng.integers(2, size=(matrix.shape[1], size), dtype=bool) * 2.0 - 1.0)
        for size in _batch_sizes(replicates)
    ]
    return differences.index.to_frame(index=False).assign(sums=list(np.hstack(sums)))


def count_extreme_flips(
    key: tuple, tile: pd.DataFrame, replicates: int, seed: int
) -> pd.DataFrame:
    """Count, per run pair, the sign flips whose sum is at least as extreme as the observed sum.

    ``tile`` must contain all topics for each of its pairs.
    """
    flipped = compute_sign_flip_sums(key, tile, replicates, seed)
    observed = flipped.join(
        tile.groupby(_PAIR_COLUMNS)["difference"].sum(), on=_PAIR_COLUMNS
    )[["difference"]]
    is_extreme = (
        np.abs(np.stack(flipped["sums"])) >= observed.abs().to_numpy() - SUM_TOLERANCE
    )
    return flipped[_PAIR_COLUMNS].assign(n_extreme=is_extreme.sum(axis=1))


def stream_lines(files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield batches of numbered lines for each file name and URI.

    A read failure yields a row with a null line number and text.
    """
    schema = pa.schema(
        {"file_name": pa.string(), "line_no": pa.int64(), "line_text": pa.string()}
    )
    for file in (file for batch in files for file in batch.to_pylist()):
        fs, path = FileSystem.from_uri(file["uri"])
        name, lines_read = file["file_name"], 0
        try:
            with io.BufferedReader(fs.open_input_stream(path)) as stream:
                while lines := stream.readlines(_TEXT_BYTES_PER_BATCH):
                    texts = [
                        line.removesuffix(b"\n").decode(errors="replace")
                        for line in lines
                    ]
                    texts[0] = (
                        texts[0] if lines_read else texts[0].removeprefix("\ufeff")
                    )
                    line_numbers = np.arange(len(texts)) + lines_read + 1
                    lines_read += len(texts)
                    yield pa.record_batch(
                        [[name] * len(texts), line_numbers, texts], schema=schema
                    )
        except OSError:
            yield pa.record_batch([[name], [None], [None]], schema=schema)
