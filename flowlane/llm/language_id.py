"""Language of a text by a bidirectional gated recurrent network over its bytes.

A text's lower-cased UTF-8 bytes are cut into windows. One recurrent layer reads
each window from its start and one from its end, and at every byte both states
together give the probabilities of the languages. A document's probabilities are
the means over all its letters, so long texts count with every window.

The network is trained in numpy by backpropagation through time, on a bounded
sample: of each language the ``documents_per_language`` documents with the
smallest hashed ids, and of each of these at most ``windows_per_document``
windows, evenly spread. Rows without a text or a language teach nothing.

Texts that are null or have no letter are UNDETERMINED, with score 0; so is every
text if nothing could be learnt. A row's other columns, null or repeated ids
included, are passed on and never change its prediction.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlane.llm.staging import small_batches

UNDETERMINED = "und"
#: Bytes in a window.
WINDOW = 64
#: Windows that go through the network together.
WINDOWS_AT_ONCE = 512
LETTERS = np.array([chr(b).isalpha() and chr(b).islower() if b < 128 else True for b in range(256)])


@dataclass(frozen=True)
class LanguageModel:
    """Weights of both directions, from the start (0) and from the end (1).

    ``inputs`` (2 x 256, 3 x units) holds what each byte adds to the update gate,
    the reset gate and the candidate state; ``recurrent`` (2, units, 3 x units) does
    the same for the previous state; ``outputs`` (2, units, languages) and ``bias``
    turn the states into log-odds.
    """

    languages: tuple[str, ...]
    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @property
    def parameters(self) -> tuple[np.ndarray, ...]:
        return self.inputs, self.recurrent, self.outputs, self.bias

    def label_positions(self, windows: np.ndarray) -> np.ndarray:
        """Probabilities of the languages at each byte: (WINDOW, windows, languages)."""
        return _softmax(self._log_odds(_read(self, windows)))

    def _log_odds(self, steps: list[dict[str, np.ndarray]]) -> np.ndarray:
        both = np.stack([step["state"] @ self.outputs for step in steps])  # step, direction, window, language
        return both[:, 0] + both[::-1, 1] + self.bias


def _softmax(log_odds: np.ndarray) -> np.ndarray:
    odds = np.exp(log_odds - log_odds.max(axis=-1, keepdims=True))
    return odds / odds.sum(axis=-1, keepdims=True)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _both_ways(windows: np.ndarray) -> np.ndarray:
    """Rows of ``inputs`` that each step reads: (step, 2 x windows)."""
    forth = windows.T.astype(np.intp)
    return np.concatenate([forth, forth[::-1] + 256], axis=1)


def _read(model: LanguageModel, windows: np.ndarray, keep_gates: bool = False) -> list[dict[str, np.ndarray]]:
    """Run both directions over the windows; each step's state, and its gates if they are needed for training."""
    units = model.recurrent.shape[1]
    state = np.zeros((2, len(windows), units), np.float32)
    steps = []
    for rows in _both_ways(windows):
        given = np.take(model.inputs, rows, axis=0).reshape(2, len(windows), -1)
        recalled = state @ model.recurrent
        gates = _sigmoid(given[..., : 2 * units] + recalled[..., : 2 * units])
        update, reset = gates[..., :units], gates[..., units:]
        candidate = np.tanh(given[..., 2 * units :] + reset * recalled[..., 2 * units :])
        before, state = state, candidate + update * (state - candidate)
        step = {"state": state}
        if keep_gates:
            step |= {"before": before, "update": update, "reset": reset, "candidate": candidate, "recalled": recalled[..., 2 * units :]}
        steps.append(step)
    return steps


def gradients(model: LanguageModel, windows: np.ndarray, labels: np.ndarray) -> tuple[float, tuple[np.ndarray, ...]]:
    """Mean loss over all letters, and its slope by each of the model's parameters."""
    steps = _read(model, windows, keep_gates=True)
    found = _softmax(model._log_odds(steps))
    letters = LETTERS[windows.T].astype(np.float32)
    letters /= max(letters.sum(), 1)
    truth = np.arange(len(model.languages)) == labels[:, None]
    loss = -float((np.log((found * truth).sum(-1) + 1e-12) * letters).sum())
    slope = (found - truth) * letters[..., None]
    slope = np.stack([slope, slope[::-1]], axis=1)  # step, direction, window, language

    inputs, recurrent, outputs = (np.zeros_like(p) for p in model.parameters[:3])
    back_out, back_in = model.outputs.transpose(0, 2, 1), model.recurrent.transpose(0, 2, 1)
    of_state = np.zeros_like(steps[0]["state"])
    for rows, step, of_output in zip(_both_ways(windows)[::-1], steps[::-1], slope[::-1]):
        update, reset, candidate, before = step["update"], step["reset"], step["candidate"], step["before"]
        outputs += step["state"].transpose(0, 2, 1) @ of_output
        of_state = of_state + of_output @ back_out
        of_candidate = of_state * (1 - update) * (1 - candidate**2)
        of_update = of_state * (before - candidate) * update * (1 - update)
        of_reset = of_candidate * step["recalled"] * reset * (1 - reset)
        of_given = np.concatenate([of_update, of_reset, of_candidate], axis=-1)
        of_recalled = np.concatenate([of_update, of_reset, of_candidate * reset], axis=-1)
        np.add.at(inputs, rows, of_given.reshape(len(rows), -1))
        recurrent += before.transpose(0, 2, 1) @ of_recalled
        of_state = of_state * update + of_recalled @ back_in
    return loss, (inputs, recurrent, outputs, slope[:, 0].sum(axis=(0, 1)))


def new_model(languages: tuple[str, ...], units: int, seed: int) -> LanguageModel:
    rng = np.random.default_rng(seed)
    draw = lambda *shape: (rng.normal(size=shape) * 0.3).astype(np.float32)
    return LanguageModel(languages, draw(512, 3 * units), draw(2, units, 3 * units), draw(2, units, len(languages)), np.zeros(len(languages), np.float32))


def fit(languages: tuple[str, ...], windows: np.ndarray, labels: np.ndarray, units: int = 8, steps: int = 300, batch: int = 192, seed: int = 7) -> LanguageModel:
    """Train on windows (count, WINDOW) with the numbers of their languages, each language drawn equally often."""
    model, rng = new_model(languages, units, seed), np.random.default_rng(seed)
    of_language = [np.flatnonzero(labels == i) for i in range(len(languages))]
    means, spreads = ([np.zeros_like(p) for p in model.parameters] for _ in range(2))
    for step in range(1, steps + 1):
        drawn = np.array([rng.choice(of_language[i]) for i in rng.integers(len(languages), size=batch)])
        _, slopes = gradients(model, windows[drawn], labels[drawn])
        rate = 0.02 * min(1, 2 - 2 * step / steps)
        for value, mean, spread, slope in zip(model.parameters, means, spreads, slopes):
            mean += 0.1 * (slope - mean)
            spread += 0.01 * (slope**2 - spread)
            value -= rate * mean / (1 - 0.9**step) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return model


def cut_windows(text: bytes) -> np.ndarray:
    """The whole text in rows of WINDOW bytes; zeros fill the last one."""
    return np.frombuffer(text + bytes(-len(text) % WINDOW), np.uint8).reshape(-1, WINDOW)


def _lower_bytes(text: str) -> F.Column:
    return F.lower(F.col(text).cast("string")).cast("binary")


def train(docs: DataFrame, documents_per_language: int = 400, windows_per_document: int = 12, key: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageModel | None:
    """Fit the network on a bounded sample of the documents; None if no document has both a text and a language."""
    order = Window.partitionBy("lang").orderBy("drawn")
    sample = (
        docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
        .select(F.col(lang).cast("string").alias("lang"), F.xxhash64(F.col(key), F.length(text)).alias("drawn"), _lower_bytes(text).alias("text"))
        .where(F.length("text") > 0)
        .withColumn("place", F.row_number().over(order)).where(F.col("place") <= documents_per_language)
        .select("lang", "drawn", "text")
    )

    def spread_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = []
            for value in batch.column(2):
                windows = cut_windows(value.as_py())
                chosen.append(windows[np.unique(np.linspace(0, len(windows) - 1, windows_per_document).astype(int))].tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(chosen, pa.binary())], ["lang", "drawn", "windows"])

    rows = sorted(map(tuple, sample.mapInArrow(spread_out, "lang string, drawn long, windows binary").collect()))
    if not rows:
        return None
    languages = tuple(sorted({lang for lang, _, _ in rows}))
    windows = [cut_windows(bytes(own)) for _, _, own in rows]
    labels = np.repeat([languages.index(lang) for lang, _, _ in rows], [len(own) for own in windows])
    return fit(languages, np.concatenate(windows), labels)


def document_probabilities(model: LanguageModel, texts: list[bytes]) -> np.ndarray:
    """Mean probabilities of the languages over the letters of each text; zeros without a letter."""
    windows = [cut_windows(t) for t in texts]
    owner = np.repeat(np.arange(len(texts)), [len(w) for w in windows])
    windows = np.concatenate([np.zeros((0, WINDOW), np.uint8), *windows])
    total, letters = np.zeros((len(texts), len(model.languages))), np.zeros(len(texts))
    for start in range(0, len(windows), WINDOWS_AT_ONCE):
        part = slice(start, start + WINDOWS_AT_ONCE)
        is_letter = LETTERS[windows[part].T]
        np.add.at(total, owner[part], (model.label_positions(windows[part]) * is_letter[..., None]).sum(axis=0))
        np.add.at(letters, owner[part], is_letter.sum(axis=0))
    return total / np.maximum(letters, 1)[:, None]


def predict(docs: DataFrame, model: LanguageModel | None, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The kept columns (all, by default) in a struct ``row``, the likeliest language ``lang_pred`` and its probability ``score``."""
    rows = docs.select(
        F.struct(*(docs.columns if keep is None else keep)).alias("row"),
        F.when(F.col(text).cast("string").rlike(r"\p{L}"), _lower_bytes(text)).alias("text"))
    if model is None:
        return rows.select("row", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array(shared.value.languages, object)
        for batch in small_batches(batches):
            texts = batch.column(1)
            found = document_probabilities(shared.value, [t.as_py() or b"" for t in texts])
            known = texts.is_valid().to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.where(known, names[found.argmax(axis=1)], UNDETERMINED), pa.string()), pa.array(found.max(axis=1), pa.float64())],
                ["row", "lang_pred", "score"])

    return rows.mapInArrow(judged, T.StructType([rows.schema["row"], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]))
