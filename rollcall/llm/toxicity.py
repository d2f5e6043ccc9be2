"""Toxic documents by multiple-instance learning.

Labels are known for documents only, but what offends is a sentence. Each sentence has a probability from its words, and a
document is toxic unless all its sentences are harmless: P = 1 - (1 - p0)(1 - p1)(1 - p2)... (noisy-or). Trained on document
labels, the model learns which sentences explain them, and so can also point to them. The chance p0 that every document has
counts once, and sentences without telling words add nothing, so that length alone makes no document toxic.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.words import MEMO_WORDS, WordIds, portions
from rollcall.session import materialize, ship_package
from rollcall.sources.tables import read_table

FEATURES = 2**18
BEGINNINGS = (4, 6)  # characters
MOST_LABELLED = 10_000  # documents of each label that the model is trained on
LEAST_DEVIATION = 5  # standard errors by which a word's shares of toxic and other documents must differ for it to count
ROUNDS = 150
SHRINK = 1e-5  # pull of the weights towards zero
TOXIC_FROM = 0.7
LEAST_CHANCE = 0.1  # sentences less likely to offend say nothing, so that no number of them makes a long text toxic
PUNCTUATION = b".,;:!?()[]{}<>\"'|*%&$#"


class WordFeatures(WordIds):
    """Features of a lower-cased word without punctuation: one for the word and one for each of its beginnings.

    Beginnings let a model recognise inflected and compound forms that it has not seen. The features are packed into one number,
    of which the last bit tells whether the word ends a sentence. Feature 0 stands for none.
    """

    def __missing__(self, word: bytes) -> int:
        plain = word.strip(PUNCTUATION).decode(errors="replace")
        parts = [plain, *(plain[:n] + "-" if len(plain) >= n else "" for n in BEGINNINGS)]
        made = 0
        for part in parts:
            made = made * FEATURES + (1 + xxhash.xxh3_64_intdigest(part) % (FEATURES - 1) if part else 0)
        if len(self) >= MEMO_WORDS:
            self.clear()
        made = self[word] = 2 * made + (word[-1:] in (b".", b"!", b"?"))
        return made


def sentence_features(texts: list[str | None], features: WordFeatures) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[list[bytes]]]:
    """Features and sentence of each word, document of each sentence, and the words. Lines end sentences too."""
    words = [(t or "").encode().lower().replace(b"\n", b" . ").split() or [b"."] for t in texts]
    codes = np.concatenate([features.of(w) for w in words]).astype(np.int64)
    ends = codes % 2 == 1
    ends[np.cumsum([len(w) for w in words]) - 1] = True
    sentence = np.cumsum(ends) - ends
    document = np.repeat(np.arange(len(words)), [len(w) for w in words])
    packed = codes // 2
    return np.stack([packed // FEATURES**k % FEATURES for k in range(1 + len(BEGINNINGS))]), sentence, document[ends], words


def sentence_pairs(feature: np.ndarray, sentence: np.ndarray, used: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (sentence, feature) pairs of the features in ``used``: each counts once in a sentence."""
    pairs = np.unique(np.concatenate([sentence[used[f]] * FEATURES + f[used[f]] for f in feature]))
    return pairs // FEATURES, pairs % FEATURES


def log_harmless(scores: np.ndarray) -> np.ndarray:
    """log(1 - p) of sentences with the given log-odds."""
    return -np.logaddexp(0, scores)


def telling_features(counts: pd.DataFrame, n_clean: int, n_toxic: int) -> np.ndarray:
    """Marks the features whose share of documents differs between the labels beyond chance.

    Most words are rare, and some of them stand in toxic documents alone by chance. With weights they would explain the
    labels of the sample, and nothing else.
    """
    n_clean, n_toxic = max(1, n_clean), max(1, n_toxic)
    share = (counts["clean"] + counts["toxic"] + 1) / (n_toxic + n_clean + 2)
    error = np.sqrt(share * (1 - share) * (1 / n_toxic + 1 / n_clean))
    telling = np.abs(counts["toxic"] / n_toxic - counts["clean"] / n_clean) >= LEAST_DEVIATION * error
    out = np.zeros(FEATURES, bool)
    out[counts["feature"][telling]] = True
    out[0] = False
    return out


def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of one partition of texts: how many clean and how many toxic documents have each feature."""
    features, held = WordFeatures(), np.zeros((2, FEATURES), np.int64)
    for batch in portions(batches, "text"):
        feature, sentence, document, _ = sentence_features(batch.column("text").to_pylist(), features)
        once = np.unique(document[sentence] * FEATURES + feature)
        toxic = batch.column("toxic").to_numpy()[once // FEATURES] == 1
        for label, side in enumerate((~toxic, toxic)):
            held[label] += np.bincount(once[side] % FEATURES, minlength=FEATURES)
    some = np.flatnonzero(held.any(axis=0))
    yield pa.RecordBatch.from_pydict({"feature": some, "clean": held[0][some], "toxic": held[1][some]})


def train(rows: pd.DataFrame) -> np.ndarray:
    """Weights of the features, the last one being the bias, that make the document labels likely.

    Each row is a document: toxic, and the (sentence, feature) pairs of its telling features. Sentences without any add nothing;
    the bias counts once for the document.
    """
    toxic, n_pairs = rows["toxic"].to_numpy() == 1, rows["feature"].map(len).to_numpy()
    owner = np.repeat(np.arange(len(rows)), n_pairs)
    told, sentence = np.unique(owner * 2**32 + np.concatenate(rows["sentence"].to_list()), return_inverse=True)
    document = (told // 2**32).astype(np.int64)
    known, column = np.unique(np.concatenate(rows["feature"].to_list()).astype(np.int64), return_inverse=True)
    weights, mean, square = (np.zeros(len(known) + 1) for _ in range(3))
    weights[-1] = -5.0
    importance = np.where(toxic, 0.5 / max(1, toxic.sum()), 0.5 / max(1, (~toxic).sum()))
    for step in range(1, ROUNDS + 1):
        scores = np.bincount(sentence, weights[column], len(told)) + weights[-1]
        harmless = np.bincount(document, log_harmless(scores), len(rows)) + log_harmless(weights[-1])
        chance = np.maximum(-np.expm1(harmless), 1e-12)
        # Derivative of the log-likelihood by a sentence's score; a toxic document asks its likeliest sentences for more.
        pull = np.where(toxic, -(1 - chance) / chance, 1.0) * importance
        slope = pull[document] / (1 + np.exp(-scores))
        bias = slope.sum() + pull.sum() / (1 + np.exp(-weights[-1]))
        gradient = np.append(np.bincount(column, slope[sentence], len(known)), bias) + SHRINK * weights
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        weights -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-7)
    out = np.zeros(FEATURES + 1)
    out[known], out[-1] = weights[:-1], weights[-1]
    return out


def train_on_labels(docs: DataFrame, labels: DataFrame, most_labelled: int = MOST_LABELLED) -> np.ndarray:
    """Train on at most ``most_labelled`` documents of each label, chosen by a hash of their text.

    Tasks read the texts, first to find the telling features and then to list them by sentence. One task fits the weights to
    these lists, which are short whatever the length of the texts. Without labelled documents, no document is toxic.
    """
    ship_package(docs.sparkSession)
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    texts = docs.select("doc_id", F.col("text").cast("string"), F.xxhash64("text").alias("chosen_by"))
    rows = texts.drop("text").join(known, "doc_id")
    sample = [rows.where(F.col("toxic") == value).orderBy("chosen_by", "doc_id").limit(most_labelled) for value in (0, 1)]
    chosen = F.broadcast(sample[0].union(sample[1]).distinct())  # twice most_labelled rows without texts at most
    chosen_texts = materialize(texts.join(chosen, ["doc_id", "chosen_by"]), "labelled-texts")

    sizes = {r["toxic"]: r["count"] for r in chosen_texts.groupBy("toxic").count().collect()}  # one row per label
    if not sizes:
        return np.append(np.zeros(FEATURES), -10.0).astype(np.float32)
    counts = chosen_texts.select("toxic", "text").mapInArrow(count_features, "feature long, clean long, toxic long")
    counts = counts.groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    telling = telling_features(counts.toPandas(), sizes.get(0, 0), sizes.get(1, 0))  # FEATURES rows at most

    def list_telling(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = WordFeatures()
        for batch in portions(batches, "text"):
            feature, sentence, document, _ = sentence_features(batch.column("text").to_pylist(), features)
            told, by = sentence_pairs(feature, sentence, telling)
            first = np.searchsorted(document, np.arange(batch.num_rows + 1))
            ends = pa.array(np.searchsorted(told, first), pa.int32())
            within = told - first[document[told]]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "chosen_by": batch.column("chosen_by"), "toxic": batch.column("toxic"),
                "sentence": pa.ListArray.from_arrays(ends, pa.array(within, pa.int64())),
                "feature": pa.ListArray.from_arrays(ends, pa.array(by, pa.int64()))})

    def fit(listed: pd.DataFrame) -> pd.DataFrame:
        weights = train(listed.sort_values(["chosen_by", "doc_id"]))
        return pd.DataFrame({"weights": [weights.astype(np.float32).tobytes()]})

    listed = chosen_texts.select("doc_id", "chosen_by", F.col("toxic").cast("int"), "text").mapInArrow(
        list_telling, "doc_id long, chosen_by long, toxic int, sentence array<long>, feature array<long>")
    found = listed.withColumn("task", F.lit(1)).groupBy("task").applyInPandas(fit, "weights binary").first()
    return np.frombuffer(found["weights"], np.float32)


def score_toxicity(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add toxicity (0 to 1) and toxic_sentence to whole documents.

    toxic_sentence holds the lower-cased words of the likeliest sentence where toxicity is ``TOXIC_FROM`` or more, else null. A
    null or blank text is one empty sentence. Input columns of these names are replaced; all others are returned as they are.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(weights)
    docs = docs.drop("toxicity", "toxic_sentence")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, model = WordFeatures(), shared.value.astype(np.float64)
        for batch in portions(batches, "text"):
            feature, sentence, document, words = sentence_features(batch.column("text").to_pylist(), features)
            told, by = sentence_pairs(feature, sentence, model[:-1] != 0)
            scores = np.bincount(told, model[by], len(document)) + model[-1]
            quiet = log_harmless(model[-1])
            # A sentence counts by what its words add to the chance that every document has.
            added = np.where(scores >= np.log(LEAST_CHANCE / (1 - LEAST_CHANCE)), np.minimum(0, log_harmless(scores) - quiet), 0)
            chance = -np.expm1(quiet + np.bincount(document, added, batch.num_rows))
            worst: list[str | None] = [None] * batch.num_rows
            begins = np.searchsorted(document, np.arange(batch.num_rows + 1))
            first_word = np.concatenate([[0], np.cumsum([len(w) for w in words])])
            for row in np.flatnonzero(chance >= TOXIC_FROM):
                top = begins[row] + scores[begins[row] : begins[row + 1]].argmax()
                a, b = np.searchsorted(sentence, (top, top + 1)) - first_word[row]
                worst[row] = b" ".join(words[row][a:b]).decode()
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.clip(chance, 0, 1)), pa.array(worst, pa.string())],
                                             names=[*batch.schema.names, "toxicity", "toxic_sentence"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return docs.mapInArrow(score, f"{schema}, toxicity double, toxic_sentence string")


def is_held_out(doc_id: Column) -> Column:
    """A third of all documents, by a checksum of their id, whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all ``documents``, learned from the labels that are not held out."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    scored = score_toxicity(docs.select("doc_id", "text"), train_on_labels(docs, labels.where(~is_held_out(F.col("doc_id")))))
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"), "toxic_sentence")
