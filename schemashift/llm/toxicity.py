"""Toxicity scores that see through disguised spelling.

Abuse is often spelled so that word lists miss it: "1d10t", "i d i o t",
"idiooot". Such spellings are taken for a noisy copy of plain words. A lattice
holds the letters that each sign may stand for, a character model of the
corpus itself weighs them, and the Viterbi path restores the likeliest plain
spelling. The score then rests on the restored text.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schemashift.llm.shingles import LETTERS_DIGITS, SpanHasher, text_blocks, word_spans
from schemashift.llm.storage import written

# Letters that a sign may stand for; "" means that it may be mere decoration.
STANDS_FOR = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b",
    "@": "a", "$": "s", "!": ["i", "l", ""], "|": "il", "+": "t",
}
# Costs, in nats, of a substituted sign, a dropped repetition, an unseen space.
SIGN_COST, REPEAT_COST, SPACE_COST = 1.0, 0.5, 3.0
# Labelled rows that the classifier learns from; more do not change the model.
TRAINING_ROWS = 8_000
# A sign of toxicity stands in this many toxic texts and is this many times
# likelier in toxic texts than in others.
MIN_TOXIC_TEXTS, MIN_RATIO = 3, 8.0
PREFIX_BYTES = (4, 5, 6)

# Classes of the character model: 0 for all but letters, a-z, continuation
# bytes of non-ASCII letters and one class for their first bytes.
CLASSES = 92
_CLASS = np.zeros(256, dtype=np.int64)
_CLASS[97:123] = _CLASS[65:91] = np.arange(1, 27)
_CLASS[128:192] = np.arange(27, 91)
_CLASS[192:] = 91
_LETTER = _CLASS > 0
_SIGN = np.zeros(256, dtype=bool)
_SIGN[[ord(sign) for sign in STANDS_FOR]] = True

_SIGNS = re.escape("".join(STANDS_FOR))
_NOISY = re.compile(
    # single letters set apart, at least four
    rf"(?<!\S)[a-z{_SIGNS}](?:[ .*_-][a-z{_SIGNS}]){{3,}}(?![a-z0-9])"
    # letters mixed with signs
    rf"|(?<![\w{_SIGNS}])(?=[{_SIGNS}]*[a-z]+[{_SIGNS}]|[{_SIGNS}]+[a-z])[a-z{_SIGNS}]{{3,}}(?![\w{_SIGNS}=/])"
    # a letter three times or more
    r"|\b[a-z]*([a-z])\1\1[a-z]*\b"
)


class CharacterModel:
    """Chances of a character after the two before it, from corpus counts."""

    def __init__(self, trigrams: np.ndarray, counts: np.ndarray):
        table = np.zeros(CLASSES**3, dtype=np.float64)
        table[trigrams] = counts
        table = table.reshape(CLASSES, CLASSES, CLASSES)
        smooth = 0.01
        cost = -np.log((table + smooth) / (table.sum(axis=2, keepdims=True) + smooth * CLASSES))
        self.cost = cost.astype(np.float32)

    def restore(self, noisy: str) -> str:
        """The likeliest plain spelling of a lower-case ASCII run."""
        spaced = len(noisy) > 1 and noisy[1] in " .*_-" and len(noisy) % 2 == 1
        # Per last two letters: the cost and spelling so far, as a chain of its parts.
        paths = {(0, 0): (0.0, None)}
        for unit in re.finditer(r"(.)\1*", noisy[::2] if spaced else noisy):
            sign, times = unit[1], len(unit[0])
            letters = STANDS_FOR.get(sign, sign)
            choices = []
            for letter in letters:
                price = SIGN_COST * times * (sign in STANDS_FOR)
                choices.append((letter * min(times, 2), price + REPEAT_COST * (times > 2)))
                if times > 1:  # a plain double letter is rarely a slip
                    choices.append((letter, price + REPEAT_COST * (1 if times > 2 else 4)))
            if spaced:
                choices += [(" " + written_as, price + SPACE_COST) for written_as, price in choices]
            after: dict[tuple[int, int], tuple[float, tuple]] = {}
            for (a, b), (cost, spelling) in paths.items():
                for written_as, price in choices:
                    total, x, y = cost + price, a, b
                    for letter in written_as:
                        z = 0 if letter == " " else ord(letter) - 96
                        total += float(self.cost[x, y, z])
                        x, y = y, z
                    if (x, y) not in after or total < after[x, y][0]:
                        after[x, y] = (total, (spelling, written_as))
            paths = after
        last = min(paths, key=lambda state: (paths[state][0] + float(self.cost[*state, 0]), state))
        spelling, parts = paths[last][1], []
        while spelling:
            spelling, part = spelling
            parts.append(part)
        return "".join(reversed(parts))

    def restore_text(self, text: str) -> str:
        """A lower-case copy of `text` with every noisy run restored."""
        return _NOISY.sub(lambda noisy: self.restore(noisy[0]), text.lower())

    def restore_column(self, texts: pa.Array) -> pa.Array:
        """Restore the texts that have noisy runs; the others stay as they are."""
        noisy = np.concatenate([has_noise(data, starts) for _, data, starts in text_blocks(texts)] or [[]])
        if not noisy.any():
            return texts
        plain = texts.to_pylist()
        for row in np.flatnonzero(noisy).tolist():
            plain[row] = self.restore_text(plain[row])
        return pa.array(plain, pa.large_string())


def has_noise(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which texts may hold a noisy run: signs beside letters, letters apart or repeated."""
    letter, sign = _LETTER[data], _SIGN[data]
    noise = np.zeros(len(data) + 1, dtype=bool)
    noise[1:-1] = (letter[1:] & sign[:-1]) | (letter[:-1] & sign[1:])
    noise[2:-1] |= (data[2:] == data[1:-1]) & (data[1:-1] == data[:-2]) & letter[2:]
    single = letter | sign
    single[1:] &= ~letter[:-1]
    single[:-1] &= ~letter[1:]
    noise[6:-1] |= single[6:] & single[4:-2] & single[2:-4] & single[:-6]
    places = np.flatnonzero(noise)
    return np.diff(np.searchsorted(places, starts)) > 0


def character_model(docs: DataFrame, text_col: str = "text") -> CharacterModel:
    """Count the character trigrams of all texts, in the tasks that read them.

    Each task sends at most one row per trigram of the fixed alphabet.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES**3, dtype=np.int64)
        for batch in batches:
            for _, data, _ in text_blocks(batch.column(0)):
                c = np.concatenate([[0, 0], _CLASS[data], [0]])
                total += np.bincount((c[:-2] * CLASSES + c[1:-1]) * CLASSES + c[2:], minlength=CLASSES**3)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["trigram", "n"])

    counted = docs.select(F.col(text_col).cast("string")).mapInArrow(count, "trigram long, n long")
    table = counted.groupBy("trigram").agg(F.sum("n").alias("n")).toArrow()
    return CharacterModel(table["trigram"].to_numpy(), table["n"].to_numpy())


def word_signs(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and of their first letters, with the text of each."""
    first, after = word_spans(data, starts, LETTERS_DIGITS)
    hasher, texts = SpanHasher(data), np.searchsorted(starts, first, side="right") - 1
    signs, owners = [hasher(first, after)], [texts]
    for size in PREFIX_BYTES:
        longer = after - first > size
        # A prefix is not the same sign as a word that is spelled like it.
        signs.append(hasher(first[longer], first[longer] + size) ^ np.uint64(size))
        owners.append(texts[longer])
    return np.concatenate(signs), np.concatenate(owners)


@dataclass
class ToxicityModel:
    """Signs of toxic texts with their log-likelihood ratios, and how they add up."""

    characters: CharacterModel
    signs: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray

    def __post_init__(self):
        self._likely = np.zeros(1 << 20, dtype=bool)
        self._likely[self.signs >> np.uint64(44)] = True

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Per text: the summed (as a logarithm) and the highest ratio of its distinct signs."""
        rows = []
        for _, data, starts in text_blocks(self.characters.restore_column(texts)):
            signs, owners = word_signs(data, starts)
            likely = np.flatnonzero(self._likely[signs >> np.uint64(44)])
            signs, owners = signs[likely], owners[likely]
            at = np.minimum(np.searchsorted(self.signs, signs), max(0, len(self.signs) - 1))
            known = self.signs[at] == signs if len(self.signs) else np.zeros(len(at), bool)
            pairs = np.unique(np.stack([owners[known], at[known]]), axis=1)
            found = np.zeros((len(starts) - 1, 2))
            np.add.at(found[:, 0], pairs[0], self.ratios[pairs[1]])
            np.maximum.at(found[:, 1], pairs[0], self.ratios[pairs[1]])
            rows.append(np.stack([np.log1p(found[:, 0]), found[:, 1]], axis=1))
        return np.concatenate(rows) if rows else np.zeros((0, 2))

    def score(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.evidence(texts) @ self.weights[1:] + self.weights[0], -30, 30)))


def _fit_logistic(evidence: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights of a lightly regularised logistic regression, by Newton steps.

    Labels of one kind teach nothing; every text then counts as not toxic.
    """
    if len(np.unique(labels)) < 2:
        return np.array([-5.0, 0.0, 0.0])
    x = np.column_stack([np.ones(len(evidence)), evidence])
    weights = np.zeros(x.shape[1])
    penalty = np.diag([1e-6, 0.1, 0.1])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (chance - labels) + penalty @ weights
        step = np.linalg.solve((x * (chance * (1 - chance))[:, None]).T @ x + penalty, slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _sign_counts(sample: DataFrame, model: CharacterModel, wanted: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """In how many texts each sign stands, of all signs or of the wanted ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, starts in text_blocks(model.restore_column(batch.column(0))):
                signs, owners = word_signs(data, starts)
                if wanted is not None:
                    known = np.isin(signs, wanted)
                    signs, owners = signs[known], owners[known]
                pairs = np.unique(np.stack([owners.astype(np.uint64), signs]), axis=1)
                signs, counts = np.unique(pairs[1], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(signs.view(np.int64)), pa.array(counts)], ["sign", "n"])

    counts = sample.select("text").mapInArrow(count, "sign long, n long").groupBy("sign").agg(F.sum("n").alias("n"))
    table = counts.filter(F.col("n") >= (MIN_TOXIC_TEXTS if wanted is None else 1)).toArrow()
    signs, counts = table["sign"].to_numpy().view(np.uint64), table["n"].to_numpy()
    order = np.argsort(signs)
    return signs[order], counts[order]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    training_rows: int = TRAINING_ROWS,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Learn the character model from all texts, the signs from labelled ones.

    At most `training_rows` labelled texts, spread evenly by a hash of their
    id, are used; of equal texts one. Rows without a label are not used.
    """
    characters = character_model(docs, text_col)
    chosen = (
        labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic"))
        .filter("id is not null and toxic in (0, 1)")
        .orderBy(F.xxhash64("id"), "id", "toxic")
        .limit(training_rows)
    )
    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    # `chosen` has `training_rows` rows of two numbers at most.
    labelled = narrow.join(F.broadcast(chosen), "id").select("text", "toxic")
    sample = written(labelled.dropDuplicates(["text"]), "toxicity-sample")
    sizes = {row.toxic: row["count"] for row in sample.groupBy("toxic").count().collect()}
    toxic, others = sizes.get(1, 0), sizes.get(0, 0)
    signs, in_toxic = _sign_counts(sample.filter("toxic = 1"), characters, None)
    seen, counts = _sign_counts(sample.filter("toxic = 0"), characters, signs)
    in_others = np.zeros(len(signs))
    in_others[np.searchsorted(signs, seen)] = counts
    ratio = np.log((in_toxic + 0.5) / (toxic + 1)) - np.log((in_others + 0.5) / (others + 1))
    telling = ratio >= math.log(MIN_RATIO)
    model = ToxicityModel(characters, signs[telling], ratio[telling], np.zeros(3))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, highest = model.evidence(batch.column(0)).T
            yield pa.RecordBatch.from_arrays(
                [pa.array(total), pa.array(highest), batch.column(1)], ["total", "highest", "toxic"]
            )

    weighed = sample.mapInArrow(weigh, "total double, highest double, toxic int").toArrow()
    evidence = np.column_stack([weighed["total"].to_numpy(), weighed["highest"].to_numpy()])
    model.weights = _fit_logistic(evidence, weighed["toxic"].to_numpy().astype(float))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add to every row the chance that its whole text is toxic.

    NULL and empty texts show no sign of toxicity and get the lowest score.
    A column already called `score_col` is replaced; all others stay.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(pa.array(texts, pa.large_string(), from_pandas=True)))

    return docs.withColumn(score_col, score(F.col(text_col).cast("string")))

