"""Language identification with a convolutional network over bytes.

Filters of several widths slide over fixed-length windows of a text's UTF-8 bytes;
each window keeps every filter's largest response, and softmax turns those into
language probabilities. A text's probabilities are the mean over all its windows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from billflow.llm.convnet import ConvNet, Sequences, softmax
from billflow.llm.sampling import spread_sample, to_pandas
from billflow.llm.textbatch import map_texts

WINDOW = 256
WIDTHS = (2, 3, 4)
PAD = max(WIDTHS) - 1
#: Language of texts that hold no letter.
UNDETERMINED = "und"
#: Characters of the stretch that a training row gives, from anywhere in its text.
STRETCH = 2 * WINDOW


def windows(texts: list[bytes], length: int = WINDOW) -> tuple[Sequences, np.ndarray]:
    """All windows of all texts, each padded to the same length, and each text's number of windows (1 at least)."""
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    counts = np.maximum(1, -(-sizes // length))
    grid = np.full((counts.sum(), length + PAD), 256, dtype=np.int32)
    row = np.repeat(np.cumsum(counts) - counts, sizes)
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    grid[row + place // length, place % length] = np.frombuffer(b"".join(texts), dtype=np.uint8)
    return Sequences(grid.ravel(), np.arange(len(grid)) * (length + PAD)), counts


class LanguageModel:
    """A trained network and the languages it tells apart."""

    def __init__(self, languages: list[str], net: ConvNet | None):
        self.languages, self.net = languages, net

    @classmethod
    def fit(cls, rows: pd.DataFrame, steps: int = 800) -> "LanguageModel":
        """rows: ``text`` and ``lang``, neither null. Windows of 8 to 256 bytes are learned, so that short texts work too."""
        languages = sorted(rows["lang"].unique())
        if not languages:
            return cls([], None)
        random = np.random.default_rng(3)
        pieces, targets = [], []
        for text, lang in zip(rows["text"], rows["lang"]):
            data = text.encode()
            for length in (WINDOW, int(random.integers(8, 64))):
                start = int(random.integers(0, max(1, len(data) - length + 1)))
                pieces.append(data[start : start + length])
                targets.append(languages.index(lang))
        found, _ = windows(pieces)
        target = np.array(targets)
        weights = (1 / np.maximum(1, np.bincount(target)))[target].astype(np.float32)
        net = ConvNet(256, 12, WIDTHS, 6, len(languages)).train(found, target, weights, steps)
        return cls(languages, net)

    def predict(self, texts: list[str]) -> tuple[list[str], list[float]]:
        """The likeliest language of each whole text and its probability."""
        if self.net is None:
            return [UNDETERMINED] * len(texts), [0.0] * len(texts)
        found, counts = windows([t.encode() for t in texts])
        likely = softmax(self.net.logits(found)).astype(np.float64)
        mean = np.add.reduceat(likely, np.cumsum(counts) - counts, axis=0) / counts[:, None]
        best = mean.argmax(axis=1)
        return [self.languages[i] for i in best], np.clip(mean[np.arange(len(best)), best], 0, 1).tolist()


def train_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", per_language: int = 1_500) -> LanguageModel:
    """Fit the network on a stretch of about ``per_language`` rows of each language that occurs.

    The stretch is cut out where the text is read, so long texts cost the driver no more than short ones.
    """
    start = 1 + F.floor(F.rand(13) * F.greatest(F.lit(1), F.length(text_col) - STRETCH + 1))
    rows = labelled.select(F.substr(F.col(text_col), start.cast("int"), F.lit(STRETCH)).alias("text"), F.col(lang_col).alias("lang"))
    rows = rows.where(F.col("text").rlike(r"\p{L}") & F.col("lang").isNotNull())
    return LanguageModel.fit(to_pandas(spread_sample(rows, "lang", per_language)))


def identify_languages(df: DataFrame, model: LanguageModel, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Language of every whole text: columns ``keep``, then ``lang_pred`` and ``score`` (0 to 1).

    A null text or one without any letter is ``und`` with score 0, as is every text
    when nothing could be learned. One row per input row, repeated rows included.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def make() -> Callable[[list], list]:
        return lambda texts: list(shared.value.predict([t or "" for t in texts]))

    schema = StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    lettered = df.withColumn("__letter", F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)))
    found = map_texts(lettered, text_col, [*keep, "__letter"], schema, make)
    return found.select(
        *keep,
        F.when(F.col("__letter"), F.col("lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(F.col("__letter"), F.col("score")).otherwise(0.0).alias("score"),
    )
