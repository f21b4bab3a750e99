"""Predict the language of texts in two steps: first its family, then the language in the family.

Both steps use linear support vector machines over hashed character n-grams
(up to `MAX_GRAM` bytes, letters in lower case). Families are told apart
against each other; closely related languages within one by one-versus-one
votes. The machines are trained in this process on a bounded sample of
labelled texts, and score every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from ossmill.llm.arrays import BLOCK, lower_ascii, mix, text_bytes, text_slices

#: Language families. A language that is not listed is a family of its own.
FAMILIES = {
    "en": "germanic", "de": "germanic", "nl": "germanic", "sv": "germanic", "da": "germanic", "no": "germanic",
    "fr": "romance", "es": "romance", "it": "romance", "pt": "romance", "ro": "romance", "ca": "romance",
    "ru": "slavic", "pl": "slavic", "cs": "slavic", "uk": "slavic", "bg": "slavic", "sr": "slavic",
}
UNKNOWN = "und"
MAX_GRAM = 3
FEATURES = 1 << 14
#: Labelled texts per language that training reads, each of them whole.
SAMPLE_PER_LANGUAGE = 400


def _features(data: np.ndarray) -> list[np.ndarray]:
    """For each gram length, the feature of the gram that ends at each byte."""
    folded = lower_ascii(data).astype(np.uint64)
    found, gram = [], np.zeros(len(folded), dtype=np.uint64)
    for size in range(1, MAX_GRAM + 1):
        gram = gram | (np.concatenate([np.zeros(min(size - 1, len(folded)), np.uint64), folded[:max(0, len(folded) - size + 1)]]) << np.uint64(8 * (size - 1)))
        found.append((mix(gram + np.uint64(size << 40)) % np.uint64(FEATURES)).astype(np.int64))
    return found


@dataclass
class Machines:
    """(class a, class b, weights): a positive sum speaks for a."""

    languages: list[str]
    pairs: list[tuple[str, str]]
    weights: np.ndarray

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Mean weight of the grams of every text, one column per machine."""
        sums = np.zeros((len(offsets) - 1, len(self.pairs)))
        for at in range(0, len(data), BLOCK):
            block = data[max(0, at - MAX_GRAM + 1):at + BLOCK]
            skip = at - max(0, at - MAX_GRAM + 1)
            grams = [g[skip:] for g in _features(block)]
            first = np.searchsorted(offsets, at, "right") - 1
            last = np.searchsorted(offsets, at + len(grams[0]), "left")
            cuts = np.clip(offsets[first:last + 1] - at, 0, len(grams[0]))
            for k in range(len(self.pairs)):
                value = np.zeros(len(grams[0]) + 1)
                np.cumsum(sum(self.weights[k][g] for g in grams), out=value[1:])
                sums[first:last, k] += np.diff(value[cuts])
        return sums / np.maximum(1, np.diff(offsets))[:, None]

    def predict(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the language of every row, and a score from 0 to 1."""
        column = {pair: k for k, pair in enumerate(self.pairs)}

        def choose(classes: list[str]) -> tuple[np.ndarray, np.ndarray]:
            votes = np.zeros((len(scores), len(classes)))
            for a, b in combinations(range(len(classes)), 2):
                margin = np.tanh(scores[:, column[classes[a], classes[b]]])
                # One vote each; margins decide between equal votes.
                votes[:, a] += (margin > 0) + margin / 1000
                votes[:, b] += (margin <= 0) - margin / 1000
            best = votes.argmax(axis=1)
            sure = np.ones(len(scores))
            for a, b in combinations(range(len(classes)), 2):
                margin = scores[:, column[classes[a], classes[b]]]
                chance = 1 / (1 + np.exp(-np.clip(margin * 4, -30, 30)))
                sure = np.where(best == a, np.minimum(sure, chance), np.where(best == b, np.minimum(sure, 1 - chance), sure))
            return best, sure

        families = sorted({family_of(lang) for lang in self.languages})
        family, score = choose(families)
        language, result = np.zeros(len(scores), dtype=np.int64), score.copy()
        for k, name in enumerate(families):
            members = [lang for lang in self.languages if family_of(lang) == name]
            best, sure = choose(members)
            own = family == k
            language[own] = np.array([self.languages.index(lang) for lang in members])[best[own]]
            result[own] *= sure[own]
        return language, np.clip(result, 0, 1)


def family_of(language: str) -> str:
    return FAMILIES.get(language, f"family of {language}")


def fit_machine(rows: np.ndarray, signs: np.ndarray, epochs: int = 60, strength: float = 1e-4) -> np.ndarray:
    """Weights of a linear support vector machine (squared hinge loss) by gradient steps with momentum."""
    balance = np.where(signs > 0, 0.5 / max(1, (signs > 0).sum()), 0.5 / max(1, (signs <= 0).sum()))
    signs, balance = signs.astype(rows.dtype), balance.astype(rows.dtype)
    weights = np.zeros(rows.shape[1], dtype=rows.dtype)
    step = np.zeros_like(weights)
    rate = 0.5 / max(1e-12, float(balance @ np.einsum("ij,ij->i", rows, rows)))
    for _ in range(epochs):
        miss = np.maximum(0, 1 - signs * (rows @ weights))
        slope = strength * weights - 2 * (balance * signs * miss) @ rows
        step = 0.9 * step - rate * slope
        weights = weights + step
    return weights


def _shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every text the features it has, and how often each occurs per byte."""
    for batch in text_slices(batches):
        data, offsets = text_bytes(batch.column("text"))
        grams, shares = [], []
        for start, end in zip(offsets[:-1], offsets[1:]):
            counts = np.zeros(FEATURES)
            for at in range(start, end, BLOCK):
                before = min(MAX_GRAM - 1, at - start)
                for found in _features(data[at - before:min(end, at + BLOCK)]):
                    counts += np.bincount(found[before:], minlength=FEATURES)
            grams.append(np.flatnonzero(counts).astype(np.int32))
            shares.append((counts[grams[-1]] / max(1, end - start)).astype(np.float32))
        yield pa.RecordBatch.from_arrays(
            [batch.column("lang"), pa.array(grams, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32()))], names=["lang", "grams", "shares"])


def train(languages: list[str], features: list[tuple[np.ndarray, np.ndarray]]) -> Machines:
    """Machines for every pair of families, and every pair of languages within
    one, from each text's language and its features with their shares."""
    known = sorted(set(languages))
    if not known:
        return Machines([], [], np.zeros((0, FEATURES), dtype=np.float32))
    used = np.unique(np.concatenate([grams for grams, _ in features]))
    rows = np.zeros((len(features), len(used)), dtype=np.float32)
    for k, (grams, shares) in enumerate(features):
        rows[k, np.searchsorted(used, grams)] = shares
    scale = np.sqrt(np.einsum("ij,ij->j", rows, rows) / len(rows)) + np.float32(1e-3)
    rows /= scale
    labels = np.array(languages)
    kin = np.array([family_of(lang) for lang in languages])
    tasks = [(kin, pair) for pair in combinations(sorted(set(kin)), 2)]
    for family in sorted(set(kin)):
        tasks += [(labels, pair) for pair in combinations([lang for lang in known if family_of(lang) == family], 2)]
    pairs, weights = [], np.zeros((len(tasks), FEATURES), dtype=np.float32)
    for k, (classes, pair) in enumerate(tasks):
        own = np.isin(classes, pair)
        weights[k, used] = fit_machine(rows[own], np.where(classes[own] == pair[0], 1.0, -1.0)) / scale
        pairs.append(pair)
    return Machines(known, pairs, weights)


def learn(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          per_language: int = SAMPLE_PER_LANGUAGE) -> Machines:
    """Train on up to `per_language` labelled texts of each language in `docs`."""
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    counts = {r[0]: r[1] for r in labelled.groupBy(lang_col).count().collect()}
    # A hash bound keeps about 1.5 times as many as needed, so that no more are gathered.
    spread = F.pmod(F.xxhash64(id_col, F.length(text_col)), F.lit(1 << 40))
    within = F.lit(False)
    for lang, count in counts.items():
        within = within | ((F.col(lang_col) == lang) & (spread < F.lit(min(1 << 40, int((1 << 40) * per_language * 1.5 / count) + 1))))
    first = Window.partitionBy("lang").orderBy("spread", "text")
    chosen = labelled.where(within).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), spread.alias("spread")).withColumn(
        "place", F.row_number().over(first)).where(F.col("place") <= per_language)
    found = chosen.select("lang", "text").mapInArrow(_shares, "lang string, grams array<int>, shares array<float>").toArrow().sort_by("lang")
    lists = zip(found.column("grams"), found.column("shares"))
    return train(found.column("lang").to_pylist(), [(g.values.to_numpy(), x.values.to_numpy()) for g, x in lists])


def identify(docs: DataFrame, machines: Machines, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` with lang_pred and lang_score as two more columns, which replace columns of these names.

    A null text, or one without a letter, gets `und` and a score of 0. If no language was learned, so does every text.
    """
    sent = docs.sparkSession.sparkContext.broadcast(machines)  # its size depends on the number of languages only

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = sent.value
        for batch in text_slices(batches, text=lambda b: b.column("row").field(text_col)):
            names = np.array([*own.languages, UNKNOWN], dtype=object)
            data, offsets = text_bytes(batch.column("row").field(text_col))
            if own.languages:
                language, value = own.predict(own.scores(data, offsets))
            else:
                language, value = np.zeros(len(batch), dtype=np.int64), np.zeros(len(batch))
            legible = np.asarray(batch.column("legible"))
            language = np.where(legible, language, len(own.languages))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(names[language], pa.string()), pa.array(np.where(legible, value, 0.0))],
                names=["row", "lang_pred", "lang_score"])

    kept = [c for c in docs.columns if c not in ("lang_pred", "lang_score")]
    legible = F.coalesce(F.col(f"`{text_col}`").rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), legible.alias("legible"))
    schema = StructType([rows.schema["row"], StructField("lang_pred", StringType()), StructField("lang_score", DoubleType())])
    return rows.mapInArrow(score, schema).select("row.*", "lang_pred", "lang_score")


def held_out_predictions(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Predict every text after training on four fifths of the labelled ones; `held_out` marks the other fifth.

    A text is held out by the checksum of its id, so the split stays the same from run to run.
    """
    marked = docs.withColumn("held_out", F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False)))
    machines = learn(marked.where("not held_out"), id_col, text_col, lang_col)
    return identify(marked.select(id_col, text_col, "held_out"), machines, id_col, text_col).select(
        id_col, "held_out", "lang_pred", F.col("lang_score").alias("score"))
