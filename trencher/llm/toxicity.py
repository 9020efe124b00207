"""Toxicity: a support vector machine on a subsequence string kernel.

The kernel counts the subsequences that two strings share and discounts each by
the stretch it covers, so an insult with inserted characters, dots or spaces
stays close to the plain one.  Comparing every text with every training text
would be too much work; the Nyström method compares them with a few landmark
strings instead and gives a linear model in the landmarks' coordinates.

* A text is cut into units: what stands between white space, lower-cased, and
  runs of single characters ("i d i o t") joined to one unit.
* A sentence's value for a landmark is the highest kernel among its units.
* A text's score is the probability that follows from its three worst sentences.

Null and empty texts have no units and get the score of a text without
anything suspicious.  Rows are scored one by one: repeated rows, further
columns and ties need no care.  Without labels of both classes nothing can be
learnt, and every text gets the share of toxic labels (0 without labels).
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trencher.llm.labelled import held_out, training_sample

#: Length of the shared subsequences, discount per covered character, longest unit compared as one.
ORDER, DECAY, LONGEST = 3, 0.7, 24
#: A unit resembles a landmark only if it holds this share of its characters in order; else their kernel counts as 0.
SHARE = 0.75
#: Normalised kernels below this count as 0 too.
LEAST_KERNEL = 0.3
#: Most landmarks from the toxic and from the other sentences, and how alike those from the toxic ones may be.
LANDMARKS, APART = (30, 10), 0.6
#: A document is judged by so many of its worst sentences.
WORST = 3
#: Log-likelihood ratio from which a unit marks toxic sentences.
TELLING = 25.0
TOXIC_FROM = 0.7
#: Units a worker remembers.
REMEMBERED = 400_000

_SPELLED = re.compile(r"(?<!\S)[^\W_](?:[^\w\n]{1,3}[^\W_]){3,}(?![^\W_])")
_SENTENCE = re.compile(r"(?<=[.!?])\s+|\n+")


def units(text: str) -> list[str]:
    """The strings of a text that are compared with the landmarks."""
    text = text.lower()
    return text.split() + [run.replace(" ", "") for run in _SPELLED.findall(text)]


def windows(unit: str) -> list[str]:
    """Letters and digits of ``unit``, in overlapping pieces where it is long."""
    unit = "".join(filter(str.isalnum, unit))
    if len(unit) <= LONGEST:
        return [unit]
    return [unit[i : i + LONGEST] for i in range(0, len(unit) - LONGEST // 2, LONGEST // 2)]


def codes(strings: list[str]) -> np.ndarray:
    """One row of character codes per string, padded with zeros to a common length."""
    longest = max(map(len, strings), default=1) or 1
    packed = "".join(s.ljust(longest, "\0") for s in strings).encode("utf-32-le", "surrogatepass")
    return np.frombuffer(packed, "<u4").reshape(len(strings), longest)


def holds_share(rows: np.ndarray, landmarks: list[str]) -> np.ndarray:
    """Whether each row holds the needed share of each landmark's characters in order.

    The longest common subsequences are found bit by bit, for as many landmarks
    at once as fit into a word, each followed by a spare bit for its carry.
    """
    out = np.zeros((len(rows), len(landmarks)), bool)
    columns = np.minimum(rows.T, 0xFFFF)
    at = 0
    while at < len(landmarks):
        places, fields, used = np.zeros(0x10000, "u8"), [], 0
        while at < len(landmarks) and used + len(landmarks[at]) < 64:
            for i, char in enumerate(landmarks[at]):
                places[min(ord(char), 0xFFFF)] |= np.uint64(1 << (used + i))
            fields.append((at, np.uint64(((1 << len(landmarks[at])) - 1) << used)))
            used += len(landmarks[at]) + 1
            at += 1
        full = np.bitwise_or.reduce([mask for _, mask in fields])
        free = np.full(len(rows), full)
        for column in columns:
            hit = free & places[column]
            free = ((free + hit) | (free - hit)) & full
        for j, mask in fields:
            shared = len(landmarks[j]) - np.bitwise_count(free & mask).astype(int)
            out[:, j] = shared >= max(ORDER, SHARE * len(landmarks[j]))
    return out


def subsequence_kernel(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Discounted number of subsequences of ``ORDER`` characters shared by each row of ``left`` and ``right``."""
    same = [[((a == b) & (a > 0)) * np.float32(DECAY**2) for b in right.T] for a in left.T]
    shared = np.ones((left.shape[1] + 1, right.shape[1] + 1, len(left)), "f4")
    for _ in range(ORDER - 1):
        longer = np.zeros_like(shared)
        for i, matches in enumerate(same):
            run = np.zeros(len(left), "f4")
            for j, match in enumerate(matches):
                run = DECAY * run + match * shared[i, j]
                longer[i + 1, j + 1] = DECAY * longer[i, j + 1] + run
        shared = longer
    return sum(match * shared[i, j] for i, matches in enumerate(same) for j, match in enumerate(matches))


def resemblance(strings: list[str], landmarks: list[str]) -> np.ndarray:
    """Normalised kernel of strings (rows) with landmarks (columns)."""
    out = np.zeros((len(strings), len(landmarks)), "f4")
    by_length = sorted(range(len(strings)), key=lambda i: len(strings[i]))
    for at in range(0, len(strings), 2_000):
        some = np.array(by_length[at : at + 2_000])
        rows = codes([strings[i] for i in some])
        near = holds_share(rows, landmarks)
        for j in np.flatnonzero(near.any(axis=0)):
            hits, landmark = near[:, j], codes([landmarks[j]])
            out[some[hits], j] = subsequence_kernel(rows[hits], landmark) / np.sqrt(subsequence_kernel(landmark, landmark))
        # A string's kernel with itself is at least that of its runs of ORDER characters.
        runs = (np.count_nonzero(rows, axis=1) - ORDER + 1) * DECAY ** (2 * ORDER)
        out[some] *= out[some] >= LEAST_KERNEL * np.sqrt(runs.clip(1e-9))[:, None]
        left = out[some].any(axis=1)
        if left.any():
            out[some[left]] /= np.sqrt(subsequence_kernel(rows[left], rows[left]))[:, None]
            out[some[left]] *= out[some[left]] >= LEAST_KERNEL
    return out


def logistic(x: np.ndarray, slopes: np.ndarray, intercept: float) -> np.ndarray:
    return 1 / (1 + np.exp(-(x @ slopes + intercept)))


@dataclass(frozen=True)
class ToxicityModel:
    """Landmarks, their weights and offset in the machine's decision, and two maps to a probability.

    A document is as likely toxic as one with only its worst sentence, or as its
    worst sentences together make it, whichever is more.
    """

    landmarks: tuple[str, ...]
    weights: np.ndarray
    offset: float
    sentence: tuple[np.ndarray, float]
    document: tuple[np.ndarray, float]

    def values(self, found: list[str]) -> dict[str, np.ndarray]:
        """Kernel values of the units that resemble a landmark."""
        pieces = [(piece, unit) for unit in found for piece in windows(unit) if len(piece) >= ORDER]
        values = resemblance([piece for piece, _ in pieces], list(self.landmarks))
        out: dict[str, np.ndarray] = {}
        for i in np.flatnonzero(values.any(axis=1)):
            unit = pieces[i][1]
            out[unit] = np.maximum(out[unit], values[i]) if unit in out else values[i]
        return out

    def worst(self, text: str, known: dict[str, np.ndarray]) -> list[float]:
        """Decision values of the worst sentences, given the values of the text's units."""
        found = []
        for sentence in _SENTENCE.split(text):
            if near := [known[unit] for unit in units(sentence) if unit in known]:
                found.append(self.offset + float(np.max(near, axis=0) @ self.weights))
        return (sorted(found, reverse=True) + [self.offset] * WORST)[:WORST]

    def margins(self, texts: list[str], known: dict[str, np.ndarray], plain: set[str]) -> np.ndarray:
        """Decision values of texts' worst sentences; ``known`` and ``plain`` remember units with and without resemblance."""
        found = [set(units(text)) for text in texts]
        new = list(set().union(*found).difference(plain, known))
        known.update(self.values(new))
        plain.update(new)
        plain.difference_update(known)
        rows = [[self.offset] * WORST if known.keys().isdisjoint(own) else self.worst(text, known) for text, own in zip(texts, found)]
        return np.array(rows).reshape(-1, WORST)

    def probability(self, margins: np.ndarray) -> np.ndarray:
        alone = logistic(margins[:, :1], *self.sentence)
        return np.maximum(alone, logistic(margins, *self.document))


def telling_units(toxic: Counter, other: Counter, sizes: tuple[int, int]) -> list[str]:
    """Units that stand in toxic sentences far more often than chance allows, most telling first."""
    share = sizes[0] / max(1, sum(sizes))
    found = {}
    for unit, n in toxic.items():
        total = n + other[unit]
        if n / total > max(0.8, share):
            ratio = 2 * (n * np.log(n / total / share) + (total - n) * np.log(max(total - n, 1e-9) / total / (1 - share)))
            if ratio >= TELLING:
                found[unit] = ratio
    return sorted(found, key=lambda unit: (-found[unit], unit))


def fit_margin(features: np.ndarray, signs: np.ndarray, penalty: float = 1e-3) -> tuple[np.ndarray, float]:
    """Weights and offset of a linear machine with squared hinge loss, classes weighted alike (Newton's method)."""
    x = np.column_stack([features, np.ones(len(features))])
    share = np.where(signs > 0, 0.5 / max(1, (signs > 0).sum()), 0.5 / max(1, (signs < 0).sum()))
    ridge = penalty * np.diag([*np.ones(features.shape[1]), 1e-6])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        short = signs * (x @ w) < 1
        a = x[short] * share[short, None]
        new = np.linalg.solve(ridge + a.T @ x[short], a.T @ signs[short])
        if np.allclose(new, w, atol=1e-9):
            break
        w = new
    return w[:-1], float(w[-1])


def fit_probability(margins: np.ndarray, labels: np.ndarray, start: tuple[np.ndarray, float] | None = None) -> tuple[np.ndarray, float]:
    """Slopes and intercept of the logistic map from decision values to the share of toxic cases.

    With few cases they stay close to ``start``.
    """
    x = np.column_stack([margins, np.ones(len(margins))])
    prior = np.zeros(x.shape[1]) if start is None else np.append(*start)
    ridge = (0.1 if start is None else 0.3) * np.eye(x.shape[1])
    w = prior
    for _ in range(50):
        p = 1 / (1 + np.exp(-(x @ w)))
        w = w - np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + ridge, x.T @ (p - labels) + ridge @ (w - prior))
    return w[:-1], float(w[-1])


def spread_out(strings: list[str], most: int) -> list[str]:
    """The first strings that are not too much like one taken before."""
    alike, taken = resemblance(strings, strings), []
    for i in range(len(strings)):
        if len(taken) < most and (not taken or alike[i, taken].max() < APART):
            taken.append(i)
    return [strings[i] for i in taken]


def fit(texts: list[str], labels: list[int]) -> ToxicityModel:
    """Learn from whole documents: their distinct sentences take the document's label."""
    label_of: dict[str, int] = {}
    for text, label in zip(texts, labels):
        for sentence in _SENTENCE.split(text):
            label_of[sentence] = min(label, label_of.get(sentence, 1))
    # A unit counts once after each different predecessor, so near copies of a document don't add up.
    (other, toxic), places = (Counter(), Counter()), (set(), set())
    for sentence, label in label_of.items():
        found = ["".join(filter(str.isalnum, unit)) for unit in units(sentence)]
        for before, unit in zip(["", *found], found):
            if (place := hash((before, unit))) not in places[label]:
                places[label].add(place)
                (other, toxic)[label][unit] += 1
    sizes = len(places[1]), len(places[0])
    del places
    marked = [u for u in telling_units(toxic, other, sizes) if ORDER <= len(u) <= LONGEST]
    if not marked:
        share = (sum(labels) + 0.5) / (len(labels) + 1) if labels else 0.0
        level = float(np.log(max(share, 1e-6) / (1 - share)))
        return ToxicityModel((), np.zeros(0), 0.0, (np.zeros(1), level), (np.zeros(WORST), level))
    landmarks = spread_out(marked[:400], LANDMARKS[0])
    common = [unit for unit, n in other.most_common(50_000) if ORDER <= len(unit) <= LONGEST]
    alike = resemblance(common, landmarks).max(axis=1)
    landmarks += [common[i] for i in np.flatnonzero(alike >= 0.5)[: LANDMARKS[1]]]
    # Nyström: the kernel among the landmarks, to the power -1/2, gives coordinates in which a linear machine is one on the kernel.
    values, vectors = np.linalg.eigh(resemblance(landmarks, landmarks).astype("f8"))
    root = vectors @ np.diag(np.maximum(values, 1e-3) ** -0.5) @ vectors.T
    model = ToxicityModel(tuple(landmarks), np.zeros(len(landmarks)), 0.0, (np.zeros(1), 0.0), (np.zeros(WORST), 0.0))
    known = model.values(sorted({unit for sentence in label_of for unit in units(sentence)}))
    rows, signs, toxic_units = [np.zeros(len(landmarks))], [-1.0], set(marked)
    for sentence, label in label_of.items():
        own = [unit for unit in units(sentence) if unit in known]
        if own and (not label or any("".join(filter(str.isalnum, unit)) in toxic_units for unit in own)):
            rows.append(np.max([known[unit] for unit in own], axis=0))
            signs.append(1.0 if label else -1.0)
    weights, offset = fit_margin(np.array(rows) @ root, np.array(signs))
    sentence = fit_probability(np.array(rows) @ (root @ weights)[:, None] + offset, np.array(signs) > 0)
    model = replace(model, weights=root @ weights, offset=offset, sentence=sentence)
    margins, given = model.margins(texts, {}, set()), np.array(labels)
    single = (margins[:, 0] > offset) & (margins[:, 1] == offset)
    return replace(model, sentence=fit_probability(margins[single, :1], given[single], sentence), document=fit_probability(margins, given))


def fit_documents(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from a bounded sample of the labelled documents that are not held out."""
    sample = training_sample(docs.select("doc_id", "text"), labels, "toxic", ~held_out(F.col("doc_id"), 3, 1))
    rows = sample.select("text", "label").toPandas()
    return fit(rows["text"].tolist(), rows["label"].tolist())


def score(spark: SparkSession, text: Column, model: ToxicityModel) -> Column:
    """Probability (double) that a text is toxic."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own, known, plain = shared.value, {}, set()
        for batch in batches:
            texts = [text or "" for text in batch.to_pylist()]
            margins = np.concatenate([own.margins(texts[i : i + 500], known, plain) for i in range(0, max(1, len(texts)), 500)])
            yield pa.array(own.probability(margins), pa.float64())
            if len(plain) > REMEMBERED:
                plain.clear()

    return scored(text)


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with the columns held_out, score and predicted (1 for toxic)."""
    scored = docs.select("doc_id", score(docs.sparkSession, F.col("text"), model).alias("score"))
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id"), 3, 1).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def without_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` without the documents that the model takes for toxic."""
    return docs.where(score(docs.sparkSession, F.col("text"), model) < TOXIC_FROM)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every text in ``documents``, learnt from ``labels``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return toxicity_scores(docs, fit_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))
