"""Text quality from how well labelled text helps to compress a text."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundops.llm.sampling import labelled_sample

#: Size of each dictionary, and of the passage that each labelled text gives to it: 175 long texts fit, or more short ones.
_DICTIONARY_BYTES, _PASSAGE_BYTES = 262_144, 1_500
_LEVEL = 3


def _dictionary(texts: list[bytes]) -> bytes:
    """Passages from places that differ from text to text, as many as fit.

    Texts come in the order of a hash, so that those that fit are spread over all of them.
    """
    texts = sorted(texts, key=zlib.crc32)
    begins = [zlib.crc32(t) % max(1, len(t) - _PASSAGE_BYTES) for t in texts]
    return b"\n".join(t[i : i + _PASSAGE_BYTES] for t, i in zip(texts, begins))[-_DICTIONARY_BYTES:]


class _Scales:
    """Compresses a text with either dictionary."""

    def __init__(self, good: bytes, bad: bytes) -> None:
        self._both = []
        for content in (good, bad):
            shared = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            shared.precompute_compress(level=_LEVEL)
            self._both.append(zstandard.ZstdCompressor(dict_data=shared, write_content_size=False, write_dict_id=False))

    def lean(self, text: str | None) -> float:
        """Above 0 if the good dictionary helps more: the difference of the two sizes.

        Divided by the root of the text's length, by which the noise of that difference grows.
        """
        raw = (text or "").encode("utf-8", "surrogatepass")
        good, bad = (len(x.compress(raw)) for x in self._both)
        return (bad - good) / (len(raw) + 1) ** 0.5


def _calibrate(leans: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve from lean to the chance of label 1, by Newton's method."""
    x = np.stack([leans, np.ones_like(leans)], axis=1)
    weights = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (labels - p) - 1e-3 * weights
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), slope)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return float(weights[0]), float(weights[1])


class QualityModel:
    """Scores texts between 0 and 1; higher means more like the texts labelled 1."""

    def __init__(self, spark: SparkSession, sample: list[tuple[int, str]], prior: float) -> None:
        """Even rows of the sample make the dictionaries, odd rows calibrate the score to ``prior``, the share of label 1."""
        made, held = sample[::2], sample[1::2]
        parts = [[t.encode("utf-8", "surrogatepass") for label, t in made if label == k and t] for k in (1, 0)]
        self._state = None
        if all(parts) and len({label for label, _ in held}) == 2:
            good, bad = map(_dictionary, parts)
            scales = _Scales(good, bad)
            labels = np.array([float(label) for label, _ in held])
            slope, offset = _calibrate(np.array([scales.lean(t) for _, t in held]), labels)
            share = labels.mean()
            offset += np.log(prior / (1 - prior)) - np.log(share / (1 - share))
            self._state = (good, bad, slope, float(offset))
        self._prior = prior
        self._sent = spark.sparkContext.broadcast(self._state)

    @classmethod
    def fit(cls, docs: DataFrame, labels: DataFrame, sample_rows: int = 3000) -> QualityModel:
        """Learn from about ``sample_rows`` documents of each label: half calibrate the score, and the dictionaries take what fits of the others.

        ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``quality`` (1 or 0).
        """
        known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality")
        counts = {r[0]: r[1] for r in known.groupBy("quality").count().collect()}
        prior = (counts.get(1, 0) + 1) / (sum(counts.values()) + 2)
        # labels are chosen before texts are read, so the joined side is bounded by the sample
        share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, 2 * sample_rows / n))]) if counts else F.lit(None)
        chance = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / F.lit(float(1 << 53))
        chosen = known.where(chance < share[F.col("quality")]).limit(5 * sample_rows) if counts else known.limit(0)
        rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
        return cls(docs.sparkSession, labelled_sample(rows, "quality", "text", sample_rows, ["doc_id", "text"]), prior)

    def score(self, text: Column | str) -> Column:
        """The score of each whole text. A missing text counts as empty.

        An empty text leans nowhere and gets the offset's score. If a label is missing
        from the sample, every text gets the share of label 1.
        """
        sent, prior = self._sent, self._prior

        @F.pandas_udf("double")
        def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            if sent.value is None:
                for texts in batches:
                    yield pd.Series(prior, index=texts.index)
                return
            good, bad, slope, offset = sent.value
            scales = _Scales(good, bad)
            for texts in batches:
                leans = np.array([scales.lean(t) for t in texts], dtype=np.float64)
                yield pd.Series(1 / (1 + np.exp(-np.clip(slope * leans + offset, -30, 30))))

        return run(text)
