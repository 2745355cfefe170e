"""The language of a text, from its character n-grams.

A sparse multinomial logistic regression weighs n-grams by how often they
occur in the text and how few documents hold them (TF-IDF, hashed to a fixed
number of features).  Document frequencies cover all documents that may be
learned from.  The weights are learned from a bounded sample by following the
regularised leader with an elastic-net penalty, which leaves most of them at
zero.  A temperature fitted on texts set aside turns scores into
probabilities.  These only compare the learned languages with each other, so a
text in another language can be certain of one.  Its score before that, its
support, is low though: it has few of the n-grams that speak for the language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankweave.llm.batches import draw, map_batches, table, type_of

FEATURES = 1 << 15
#: Characters taken at a time, which bounds the memory for a very long text.
STRETCH = 1 << 20
#: A text fits its language with this share of the usual support.
LEAST_SUPPORT = 0.1
#: Texts without letters have no language.
UNDETERMINED = "und"


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Features of the text's pairs and triples of characters, and how often
    each occurs."""
    counts = np.zeros(FEATURES, np.int64)
    for at in range(0, len(text), STRETCH):
        part = text[max(0, at - 2) : at + STRETCH].lower()
        codes = np.frombuffer(part.encode("utf-32-le", "replace"), np.uint32)
        pairs = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:] * np.uint32(0x85EBCA77)
        triples = pairs[:-1] * np.uint32(0xC2B2AE3D) + codes[2:] * np.uint32(0x27D4EB2F)
        for grams in (pairs if at == 0 else pairs[1:], triples):
            counts += np.bincount(grams >> np.uint32(17), minlength=FEATURES)
    found = np.flatnonzero(counts)
    return found, counts[found]


@dataclass
class LanguageModel:
    languages: list[str]
    rarity: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0
    #: The support from which a text fits its language.
    least: float = -np.inf

    def features(self, found: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        values = np.log1p(counts) * self.rarity[found]
        values = np.append(values / max(np.sqrt(values @ values), 1e-9), 0.1)
        return np.append(found, FEATURES).astype(np.int32), values.astype(np.float32)

    def probabilities(self, found: np.ndarray, values: np.ndarray) -> np.ndarray:
        scores = values @ self.weights[found] / self.temperature
        scores = np.exp(scores - scores.max())
        return scores / scores.sum()


def document_frequencies(texts: DataFrame) -> tuple[int, np.ndarray]:
    """The number of documents in ``texts(text)``, and how many hold each
    feature."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        held, rows = np.zeros(FEATURES, np.int64), 0
        for batch in batches:
            for text in batch.column(0).to_pylist():
                held[ngram_counts(text)[0]] += 1
                rows += 1
        yield np.append(np.arange(FEATURES), -1), np.append(held, rows)

    counted = map_batches(texts, "feature bigint, documents bigint", count).groupBy("feature").agg(F.sum("documents"))
    found = dict(counted.collect())  # one row per feature, whatever the data size
    return found.get(-1, 0), np.array([found.get(i, 0) for i in range(FEATURES)])


def learn(
    docs: DataFrame, text_column: str = "text", language_column: str = "lang",
    sample: int = 2400, epochs: int = 3, seed: int = 1,
) -> LanguageModel:
    """Learn from the texts with a known language.

    About ``sample`` documents, spread evenly over the languages, are brought
    to the driver as feature counts; a fifth of them only sets the
    temperature and the least support."""
    known = docs.select(F.col(text_column).alias("text"), F.col(language_column).alias("lang")).dropna()
    sizes = dict(known.groupBy("lang").count().collect())
    languages = sorted(sizes)
    total, held = document_frequencies(docs.select(F.col(text_column)).dropna())
    model = LanguageModel(languages, np.log((1 + total) / (1 + held)) + 1, np.zeros((FEATURES + 1, max(1, len(languages)))))
    if not languages:
        return model

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            found = [ngram_counts(text) for text in batch.column(0).to_pylist()]
            yield batch.column(1), batch.column(2), [f for f, _ in found], [c for _, c in found]

    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, sample / len(languages) / sizes[lang])])
    chosen = known.withColumn("place", draw("text", seed)).where(F.col("place") < share[F.col("lang")])
    rows = map_batches(chosen, "lang string, place double, found array<int>, counts array<int>", counted).toPandas()
    rows = rows.sort_values(["place", "lang"])
    examples = [
        (languages.index(lang), *model.features(np.asarray(f, np.int64), np.asarray(c, np.int64)))
        for lang, f, c in zip(rows["lang"], rows["found"], rows["counts"])
    ]
    order = np.random.default_rng(seed).permutation(len(examples))
    aside = order[: len(order) // 5]
    follow_the_leader(model.weights, [examples[i] for i in order[len(aside) :]], epochs)
    model.temperature = fitted_temperature(model, [examples[i] for i in aside])
    model.least = least_support(model, [examples[i] for i in aside])
    return model


def follow_the_leader(
    weights: np.ndarray, examples: list[tuple], epochs: int,
    rate: float = 0.5, lasso: float = 0.02, ridge: float = 0.01,
) -> None:
    """Fit ``weights`` in place, one example after the other, each feature
    with a learning rate of its own (FTRL-proximal)."""
    leader, squares = np.zeros_like(weights), np.zeros_like(weights)

    def current(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= lasso, 0, (np.sign(z) * lasso - z) / ((1 + np.sqrt(n)) / rate + ridge))

    for _ in range(epochs):
        for label, found, values in examples:
            z, n = leader[found], squares[found]
            w = current(z, n)
            scores = values @ w
            scores = np.exp(scores - scores.max())
            error = scores / scores.sum()
            error[label] -= 1
            gradient = values[:, None] * error
            grown = n + gradient**2
            leader[found] = z + gradient - (np.sqrt(grown) - np.sqrt(n)) / rate * w
            squares[found] = grown
    weights[:] = current(leader, squares)


def fitted_temperature(model: LanguageModel, examples: list[tuple]) -> float:
    """The temperature under which the examples are likeliest."""
    if not examples:
        return 1.0
    scores = np.array([values @ model.weights[found] for _, found, values in examples])
    labels = np.array([label for label, _, _ in examples])

    def loss(temperature: float) -> float:
        scaled = scores / temperature
        top = scaled.max(axis=1)
        return float((top + np.log(np.exp(scaled - top[:, None]).sum(axis=1)) - scaled[np.arange(len(labels)), labels]).sum())

    return float(min(np.geomspace(0.02, 5, 80), key=loss))


def least_support(model: LanguageModel, examples: list[tuple]) -> float:
    """A share of the median support of the examples for their language.  With
    less than two languages there is nothing to learn support from."""
    usual = float(np.median([values @ model.weights[found, label] for label, found, values in examples])) if examples else 0.0
    return LEAST_SUPPORT * usual if usual > 0 else -np.inf


def detected(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score``, the probability of that
    language, and ``fits``, whether the text has enough support for it.  Null
    texts and those without a letter are undetermined, with score 0, and fit
    nothing.  Existing columns of these names are replaced."""
    others = [c for c in docs.columns if c not in ("lang_pred", "score", "fits")]

    def detect(texts: pa.Array) -> tuple[list, list, list]:
        names, scores, fits = [], [], []
        for text in texts.to_pylist():
            name, score, fit = UNDETERMINED, 0.0, False
            if text and model.languages and any(map(str.isalpha, text)):
                found, values = model.features(*ngram_counts(text))
                chances = model.probabilities(found, values)
                best = int(chances.argmax())
                name, score = model.languages[best], float(chances[best])
                fit = bool(values @ model.weights[found, best] >= model.least)
            names.append(name)
            scores.append(score)
            fits.append(fit)
        return names, scores, fits

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield *(batch.column(i) for i in range(len(others))), *detect(batch.column(len(others)))

    schema = ", ".join(f"`{c}` {type_of(docs, c)}" for c in others) + ", lang_pred string, score double, fits boolean"
    return map_batches(docs.select(*others, F.col(text_column).cast("string").alias("_text")), schema, run)


def fold(id_column: str, folds: int) -> Column:
    """A fixed fold of each document, from the checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")), F.lit(0)) % folds


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a quarter of them is held out."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang").withColumn("held_out", fold("doc_id", 4) == 2)
    model = learn(docs.where("NOT held_out"))
    return detected(docs.select("doc_id", "held_out", "text"), model).select("doc_id", "held_out", "lang_pred", "score")
