"""Score texts for toxicity with a small convolutional network.

Words find their embedding through a hash table; filters of several widths slide
over the text, each keeps its largest response, and a logistic layer weighs
them.  The network is fitted with numpy on a bounded sample of labelled
documents.  Documents are then scored in parallel: with the embeddings fixed,
each filter is a table lookup per word.

How far a response must rise differs between languages, so a cut-off is set
for each language on all labelled documents that the fitting did not use.  The
fewer of them a language has, the closer it stays to the cut-off of all.  The
language is told from the text's own function words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sightline.llm.words import ALPHANUMERIC, WordTable, hash_words, keyed, split_words, text_chunks, with_document

#: Scores from here on count as toxic.
CUT_OFF = 0.3
#: Labelled documents of each class that the fitting may use, and their longest text in words.
SAMPLE_PER_CLASS, SAMPLE_WORDS = 4000, 20_000
#: Words in fewer sample texts than this have no embedding.
WORD_TEXTS = 5
DIMENSIONS, WIDTHS, FILTERS = 8, (1, 2, 3), 4
EPOCHS, BATCH, RATE = 6, 64, 0.01
#: Steps in which logits are counted for the cut-offs, per unit, and the largest logit.
STEPS, LARGEST = 20, 50
#: Toxic texts of a language that weigh as much as those of all languages together.
DRAW = 5
#: Function words that tell languages apart.
FUNCTION_WORDS = {
    "en": "the and of to is that it was for with are this from by be",
    "fr": "le la les des et un une est que dans pour qui au avec sur",
    "de": "der die das und ist nicht ein eine mit von den auf zu im dem",
    "es": "el los las y en una por con para del se no lo como es",
}


class Texts(NamedTuple):
    """Words of several texts, as hashes or as rows of the embeddings; text
    ``t`` holds ``first[t]`` up to ``first[t + 1]``."""

    words: np.ndarray
    first: np.ndarray


class Model(NamedTuple):
    vocabulary: WordTable
    embeddings: np.ndarray
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: float
    cut_offs: np.ndarray


def _hashed(texts: list[str | None]) -> Texts:
    words = split_words(texts, ALPHANUMERIC)
    return Texts(hash_words(words), words.first)


def _vocabulary(texts: Texts) -> WordTable:
    text_of = np.repeat(np.arange(len(texts.first) - 1), np.diff(texts.first))
    order = np.lexsort([text_of, texts.words])
    word, text = texts.words[order], text_of[order]
    fresh = np.append(True, (word[1:] != word[:-1]) | (text[1:] != text[:-1]))[:len(word)]
    words, count = np.unique(word[fresh], return_counts=True)
    return WordTable.of(words[count >= WORD_TEXTS])


def _rows(texts: Texts, vocabulary: WordTable) -> Texts:
    return Texts(vocabulary.find(texts.words), texts.first)


def _pooled(texts: Texts, responses: list[np.ndarray]) -> np.ndarray:
    """Each text's largest response to every filter; -inf where it is too short."""
    out = []
    for width, response in zip(WIDTHS, responses, strict=True):
        top = np.full((len(texts.first) - 1, response.shape[1]), -np.inf, np.float32)
        ends = texts.first[1:] - width + 1
        held = np.flatnonzero(ends > texts.first[:-1])
        if len(held):  # every other slice that reduceat makes lies between two texts
            cuts = np.column_stack([texts.first[:-1][held], ends[held]]).ravel()
            padded = np.vstack([response, np.full((1, response.shape[1]), -np.inf, np.float32)])
            top[held] = np.maximum.reduceat(padded, cuts)[::2]
        out.append(top)
    return np.hstack(out)


def _responses(texts: Texts, embeddings: np.ndarray, filters: list[np.ndarray]) -> list[np.ndarray]:
    out = []
    for width, kernel in zip(WIDTHS, filters, strict=True):
        n = max(0, len(texts.words) - width + 1)
        response = np.zeros((n, FILTERS), np.float32)
        for place in range(width):
            response += (embeddings @ kernel[place])[texts.words[place:place + n]]
        out.append(response)
    return out


def _logits(texts: Texts, model: Model) -> np.ndarray:
    top = _pooled(texts, _responses(texts, model.embeddings, model.filters))
    return np.maximum(top, 0) @ model.weights + model.bias


def _language(texts: Texts, vocabulary: WordTable) -> np.ndarray:
    """The language with most function words in each text; the number of languages if it has none."""
    counts = []
    for listed in FUNCTION_WORDS.values():
        known = np.zeros(len(vocabulary.hashes), np.int64)
        known[vocabulary.find(_hashed([listed]).words)] = 1
        known[0] = 0
        total = np.append(0, np.cumsum(known[texts.words]))
        counts.append(total[texts.first[1:]] - total[texts.first[:-1]])
    best = np.array(counts)
    return np.where(best.max(axis=0) > 0, best.argmax(axis=0), len(counts))


def _take(texts: Texts, rows: np.ndarray) -> Texts:
    parts = [texts.words[texts.first[i]:texts.first[i + 1]] for i in rows]
    return Texts(np.concatenate(parts) if parts else texts.words[:0], np.cumsum([0, *map(len, parts)]))


def _word_signal(texts: Texts, toxic: np.ndarray, words: int) -> np.ndarray:
    """How much more often each word appears in toxic texts, drawn to 0 for rare words."""
    text_of = np.repeat(np.arange(len(toxic)), np.diff(texts.first))
    word, text = np.divmod(np.unique(texts.words * len(toxic) + text_of), len(toxic))
    with_, without = (np.bincount(word[toxic[text] == k], minlength=words) for k in (1, 0))
    odds = np.log((with_ + 0.5) / (toxic.sum() + 1)) - np.log((without + 0.5) / ((1 - toxic).sum() + 1))
    return odds * (with_ + without) / (with_ + without + 10) * (np.arange(words) > 0)


def fit(texts: Texts, toxic: np.ndarray, held: np.ndarray) -> Model:
    """Fit the network on the texts that are not ``held`` back; cut-offs are still 0."""
    vocabulary = _vocabulary(texts)
    texts, size = _rows(texts, vocabulary), len(vocabulary.hashes)
    random = np.random.default_rng(7)
    own = np.flatnonzero(~held)
    embeddings = random.normal(0, 0.05, (size, DIMENSIONS)).astype(np.float32)
    embeddings[0] = 0
    embeddings[:, 0] = _word_signal(_take(texts, own), toxic[own], size)
    filters = [random.normal(0, 0.1, (width, DIMENSIONS, FILTERS)).astype(np.float32) for width in WIDTHS]
    for kernel in filters:
        kernel[:, 0, :FILTERS // 2] += 1 / len(kernel)
    weights = np.full(len(WIDTHS) * FILTERS, 0.1, np.float32)
    bias = np.array([-1.0], np.float32)
    values = [embeddings, *filters, weights, bias]
    mean, square, step = [np.zeros_like(x) for x in values], [np.zeros_like(x) for x in values], 0
    for _ in range(EPOCHS):
        for rows in np.array_split(random.permutation(own), max(1, len(own) // BATCH)):
            batch, wanted = _take(texts, rows), toxic[rows]
            responses = _responses(batch, embeddings, filters)
            top = _pooled(batch, responses)
            active = np.maximum(top, 0)
            error = (1 / (1 + np.exp(-(active @ weights + bias[0]))) - wanted).astype(np.float32) / len(rows)
            slopes = [np.zeros_like(embeddings), *(np.zeros_like(x) for x in filters),
                      active.T @ error + 1e-3 * weights, error.sum(keepdims=True)]
            back = np.where(top > 0, np.outer(error, weights), 0)
            text_of = np.repeat(np.arange(len(rows)), np.diff(batch.first))
            for k, width in enumerate(WIDTHS):
                for f in range(FILTERS):
                    column = k * FILTERS + f
                    at = np.flatnonzero(responses[k][:, f] == top[text_of[:len(responses[k])], column])
                    text, one = np.unique(text_of[at], return_index=True)
                    for place in range(width):
                        word = batch.words[at[one] + place]
                        slopes[1 + k][place, :, f] += embeddings[word].T @ back[text, column]
                        np.add.at(slopes[0], word, np.outer(back[text, column], filters[k][place, :, f]))
            slopes[0][0] = 0
            step += 1
            for value, slope, m, s in zip(values, slopes, mean, square, strict=True):  # Adam
                m += 0.1 * (slope - m)
                s += 0.001 * (slope * slope - s)
                value -= RATE * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)
    return Model(vocabulary, embeddings, filters, weights, float(bias[0]), np.zeros(len(FUNCTION_WORDS) + 1))


def _best_cut(toxic: np.ndarray, clean: np.ndarray) -> float:
    """The logit with the best F1, in the middle of the empty steps around it."""
    if not toxic.sum():
        return 0.0
    steps = np.flatnonzero(toxic + clean)[::-1]
    hit = np.cumsum(toxic[steps])
    best = int((2 * hit / (np.cumsum((toxic + clean)[steps]) + toxic.sum())).argmax())
    below = steps[best + 1] + 1 if best + 1 < len(steps) else steps[best]
    return float((steps[best] + below) / 2 / STEPS - LARGEST)


def _stepped(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches, limit=4_000_000):
        texts = _rows(_hashed(chunk.column("text").to_pylist()), model.vocabulary)
        steps = np.clip(np.floor((_logits(texts, model) + LARGEST) * STEPS), 0, 2 * LARGEST * STEPS - 1)
        yield pa.RecordBatch.from_arrays(
            [chunk.column("doc_id"), pa.array(_language(texts, model.vocabulary).astype(np.int64)), pa.array(steps.astype(np.int64))],
            ["doc_id", "language", "step"])


def cut_offs(docs: DataFrame, labels: DataFrame, model: Model, share: float) -> np.ndarray:
    """The cut-off of each language over all documents that ``labels`` names;
    ``share`` is the share of toxic texts that the counts are brought to."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = (docs.select("doc_id", F.col("text").cast("string").alias("text"))
             .mapInArrow(lambda batches: _stepped(batches, model), f"doc_id {kind}, language long, step long")
             .join(labels, "doc_id").groupBy("label", "language", "step").count().toArrow())
    counts = np.zeros((2, len(model.cut_offs), 2 * LARGEST * STEPS))
    counts[tuple(found.column(name).to_numpy() for name in ("label", "language", "step"))] = found.column("count").to_numpy()
    toxic, clean = counts[1].sum(), counts[0].sum()
    counts[0] *= toxic * (1 - share) / share / max(clean, 1)
    counts += counts.sum(axis=1, keepdims=True) * DRAW / max(toxic, 1)
    return np.array([_best_cut(counts[1, k], counts[0, k]) for k in range(len(model.cut_offs))])


def score(texts: Texts, model: Model) -> np.ndarray:
    """Toxicity from 0 to 1; ``CUT_OFF`` is where each language's cut-off lies."""
    texts = _rows(texts, model.vocabulary)
    shifted = _logits(texts, model) - model.cut_offs[_language(texts, model.vocabulary)] + np.log(CUT_OFF / (1 - CUT_OFF))
    return 1 / (1 + np.exp(-np.clip(shifted, -50, 50)))


def _sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        texts = _hashed(chunk.column("text").to_pylist())
        words = [texts.words[a:b].astype("<u8").tobytes() if b - a <= SAMPLE_WORDS else None
                 for a, b in zip(texts.first, texts.first[1:], strict=False)]
        yield pa.RecordBatch.from_arrays([chunk.column("doc_id"), chunk.column("label"), chunk.column("held"), pa.array(words, pa.binary())],
                                         ["doc_id", "label", "held", "words"])


def fit_on(docs: DataFrame, labels: DataFrame) -> Model | float:
    """Fit on the documents that ``labels`` (doc_id, label 0 or 1) names; with
    one class only there is nothing to learn, and its share is returned."""
    known = labels.where("doc_id IS NOT NULL AND label IN (0, 1)").select("doc_id", F.col("label").cast("long").alias("label"))
    counts = {row["label"]: row["count"] for row in known.groupBy("label").count().collect()}
    share = counts.get(1, 0) / max(1, sum(counts.values()))
    chosen = None
    for label in (0, 1):
        part = known.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_PER_CLASS)
        chosen = part if chosen is None else chosen.unionByName(part)
    chosen = chosen.withColumn("held", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)) == 0)
    rows = (docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "label", "held", "text")
            .mapInArrow(_sampled, StructType([docs.schema["doc_id"], *StructType.fromDDL("label long, held boolean, words binary")]))
            .where("words IS NOT NULL").toArrow())
    toxic, held = rows.column("label").to_numpy(), rows.column("held").to_numpy()
    words = [np.frombuffer(x, "<u8") for x in rows.column("words").to_pylist()]
    if not 0 < toxic[~held].sum() < (~held).sum():
        return share
    order = sorted(range(len(words)), key=lambda i: (toxic[i], held[i], words[i].tobytes()))  # whatever order they came in
    texts = Texts(np.concatenate([words[i] for i in order]), np.cumsum([0, *(len(words[i]) for i in order)]))
    model = fit(texts, toxic[order], held[order])
    fitted = docs.sparkSession.createDataFrame(rows.filter(pc.invert(rows.column("held"))).select(["doc_id"]))
    others = known.join(F.broadcast(fitted), "doc_id", "left_anti")  # texts too long for the sample count here
    return model._replace(cut_offs=cut_offs(docs, others, model, share))


def _scored(batches: Iterator[pa.RecordBatch], model: Model | float) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches, limit=4_000_000):
        texts = chunk.column("text").to_pylist()
        scores = np.full(len(texts), model) if isinstance(model, float) else score(_hashed(texts), model)
        yield pa.RecordBatch.from_arrays([chunk.column("document"), chunk.column("text"), pa.array(scores, pa.float64())],
                                         ["document", "text", "score"])


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every row of ``docs``: ``document`` (a struct of the other input
    columns), ``text`` and ``score`` from 0 to 1, toxic from ``CUT_OFF`` on.

    ``labels`` holds ``doc_id`` and ``label`` (1 toxic, 0 not) of the documents
    to learn from; other labels are ignored.  Only the text enters a score.
    Null and empty texts get the score of a text without words.  Without
    labels of both classes every score is the share of toxic labels.
    """
    model = fit_on(docs, labels)
    rows = keyed(docs).select("document", "text")
    return rows.mapInArrow(lambda batches: _scored(batches, model), with_document(docs, "text string, score double"))
