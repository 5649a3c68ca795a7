"""Language identification with a byte-level convolutional network, trained on the corpus's own labels."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.llm.arrays import (
    flatten_bytes,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    lengths_to_row_indices,
)
from lotledger.llm.byte_cnn import PADDING, ByteCnn
from lotledger.llm.examples import sample_labelled_examples
from lotledger.llm.tasks import (
    Columns,
    with_computed_columns,
    broadcast_model,
    as_utf8_text,
)

UNDETERMINED = "und"
WINDOW_BYTES = 64


class LanguageModel(NamedTuple):
    """A trained network and its languages in class order. ``network`` is None if there were no training examples."""

    languages: list[str]
    network: ByteCnn | None

    def predict(self, texts: pa.Array) -> Columns:
        """Return each text's predicted language and its probability, as a length-weighted mean over windows."""
        if self.network is None:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        windows, counts = _byte_windows(texts)
        weighted_probs = self.network.probabilities(windows) * (windows != PADDING).sum(
            axis=1, keepdims=True
        )
        row_indices = lengths_to_row_indices(counts)
        scores = np.column_stack(
            [
                np.bincount(row_indices, column, len(texts))
                for column in weighted_probs.T
            ]
        )
        predictions = np.array([*self.languages, UNDETERMINED], object)[
            np.where(counts > 0, scores.argmax(axis=1), -1)
        ]
        return predictions, (
            scores.max(axis=1) / np.where(counts > 0, scores.sum(axis=1), 1)
        ).round(6)


def fit_languages(
    docs: DataFrame,
    max_examples: int = 8_000,
    windows_per_example: int = 8,
    steps: int = 1_200,
) -> LanguageModel:
    """Train on evenly spaced windows from at most ``max_examples`` documents that have a ``lang`` label."""

    def sample_windows(texts: pa.Array) -> Columns:
        windows, counts = _byte_windows(texts)
        window_indices = (
            np.arange(windows_per_example) * counts[:, None] // windows_per_example
        )
        sampled = windows[lengths_to_offsets(counts)[:-1, None] + window_indices]
        return [
            list_array(
                np.arange(len(texts) + 1) * windows_per_example * WINDOW_BYTES,
                sampled.ravel(),
            )
        ]

    examples, _ = sample_labelled_examples(
        docs, docs.select("doc_id", F.col("lang").alias("label")), max_examples
    )
    examples = examples.filter(F.col("text").rlike(r"\p{L}"))
    examples = (
        with_computed_columns(
            examples, F.col("text"), sample_windows, "symbols array<short>"
        )
        .drop("text")
        .toArrow()
    )
    if not len(examples):
        return LanguageModel([], None)
    examples = examples.sort_by([("doc_id", "ascending"), ("label", "ascending")])
    languages, labels = np.unique(examples["label"].to_numpy(), return_inverse=True)
    windows = (
        examples["symbols"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, WINDOW_BYTES)
    )
    network = ByteCnn.train(
        windows, labels.repeat(windows_per_example), len(languages), steps
    )
    return LanguageModel(languages.tolist(), network)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, computed over all fixed-length windows of each text.

    Texts that are null or have no letters get ``und`` with a score of 0, as do all texts if the model had no
    training examples. Ties go to the language that sorts first. Duplicate rows get the same result. Existing
    columns are preserved unless named like an output column. Empty input gives empty output.
    """
    get_model = broadcast_model(docs.sparkSession, model)
    text_with_letters = F.when(as_utf8_text().rlike(r"\p{L}"), as_utf8_text())
    return with_computed_columns(
        docs,
        text_with_letters,
        lambda texts: get_model().predict(texts),
        "lang_pred string, score double",
    )


def _byte_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased texts as padded windows of ``WINDOW_BYTES`` bytes, and the window count per text."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    counts = -(-np.diff(offsets) // WINDOW_BYTES)
    remaining_bytes = (
        np.repeat(np.diff(offsets), counts) - concat_ranges(0, counts) * WINDOW_BYTES
    )
    windows = np.full((len(remaining_bytes), WINDOW_BYTES), PADDING, np.int16)
    windows[np.arange(WINDOW_BYTES) < remaining_bytes[:, None]] = data
    return windows, counts
