"""Language identification: words first, then ever shorter letter groups."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundops.llm.rows import small_batches
from fundops.llm.sampling import labelled_sample

UNKNOWN = "und"
_WORDS = regex.compile(r"\p{L}[\p{L}\p{M}]*").findall
#: The longest letter group for unseen words.
_LONGEST = 5
#: Words that a task remembers.
_REMEMBERED = 100_000


def _groups(word: str, n: int) -> list[str]:
    padded = f" {word} "
    return [padded[i : i + n] for i in range(len(padded) - n + 1)]


class LanguageModel:
    """Log frequencies of words and letter groups in each language."""

    def __init__(self, sample: list[tuple[str, str]]) -> None:
        """Learn from (language, text) pairs; words and groups seen once are left to shorter groups."""
        words: dict[str, Counter] = defaultdict(Counter)
        for language, text in sample:
            words[language].update(_WORDS(text.lower()))
        self.languages = sorted(words)
        levels = [words] + [defaultdict(Counter) for _ in range(_LONGEST)]
        for language, counts in words.items():
            for word, times in counts.items():
                for n in range(1, _LONGEST + 1):
                    for group in _groups(word, n):
                        levels[n][language][group] += times
        # all rows of numbers lie in one array, which takes a third of the memory of separate ones
        self._rows = np.zeros((0, len(self.languages)), dtype=np.float32)
        self.words, *self.groups = [self._logs(level) for level in levels]

    def _logs(self, level: dict[str, Counter]) -> dict[str, int]:
        every = sum(level.values(), Counter())
        sizes = np.array([level[x].total() for x in self.languages]) + 0.5 * len(every)
        keys = [key for key, times in every.items() if times > 1]
        counts = np.array([[level[x][key] for x in self.languages] for key in keys]).reshape(len(keys), len(self.languages))
        found = np.log((counts + 0.5) / sizes)
        first = len(self._rows)
        self._rows = np.concatenate([self._rows, (found - found.max(axis=1, initial=-np.inf, keepdims=True)).astype(np.float32)])
        return {key: first + i for i, key in enumerate(keys)}

    def word(self, word: str) -> np.ndarray:
        """Log likelihoods of a word; an unseen one gets the mean of its longest known letter groups."""
        if word in self.words:
            return self._rows[self.words[word]]
        for n in range(_LONGEST, 0, -1):
            found = [x for x in map(self.groups[n - 1].get, _groups(word, n)) if x is not None]
            if found:
                return self._rows[found].mean(axis=0)
        return np.zeros(len(self.languages), dtype=np.float32)


class _Remembered(dict):
    """Word to row of ``rows``; unseen words are looked up in the model once."""

    def __init__(self, model: LanguageModel) -> None:
        self.model, self.rows = model, np.zeros((1024, len(model.languages)), dtype=np.float32)

    def __missing__(self, word: str) -> int:
        at = self[word] = len(self)
        if at >= len(self.rows):
            self.rows = np.concatenate([self.rows, np.zeros_like(self.rows)])
        self.rows[at] = self.model.word(word)
        return at


class LanguageDetector:
    """Predicts the language of texts on Spark."""

    def __init__(self, spark: SparkSession, model: LanguageModel) -> None:
        small_batches(spark)
        self._model = spark.sparkContext.broadcast(model)

    @classmethod
    def fit(cls, rows: DataFrame, text: str = "text", lang: str = "lang", keys: tuple[str, ...] = ("doc_id", "text"), sample_rows: int = 400) -> LanguageDetector:
        """Learn from about ``sample_rows`` rows of each language; the model's size follows from that bound."""
        return cls(rows.sparkSession, LanguageModel(labelled_sample(rows, lang, text, sample_rows, list(keys))))

    def predict(self, text: Column | str) -> Column:
        """A struct of ``lang`` and ``score`` (0 to 1, the share of this language's likelihood).

        A missing text, or one without letters, is ``und`` with score 0; so is every text
        if the model has learnt no language. Letters that the model has never seen tell
        nothing: such a text gets the first language with a score of one in the number of
        languages. Equal likelihoods go to the language that comes first by name.
        """
        model = self._model

        @F.pandas_udf("lang string, score double")
        def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            names = model.value.languages
            known = _Remembered(model.value)
            for texts in batches:
                out = []
                for text in texts:
                    words = _WORDS(text.lower()) if text and names else []
                    if not words:
                        out.append((UNKNOWN, 0.0))
                        continue
                    if len(known) > _REMEMBERED:
                        known = _Remembered(model.value)
                    at = np.fromiter(map(known.__getitem__, words), dtype=np.int64, count=len(words))
                    total = known.rows[at].sum(axis=0, dtype=np.float64)
                    best = int(total.argmax())
                    out.append((names[best], float(1 / np.exp(total - total[best]).sum())))
                yield pd.DataFrame(out, columns=["lang", "score"])

        return run(text)
