"""Language identification by averaged subword embeddings.

The subwords of a text are its runs of two to four bytes, letters lower-cased and everything
that isn't a letter as a space. Each is hashed to an embedding; the average over the whole text
goes through a linear softmax. Embeddings and softmax are trained together by stochastic
gradient descent in numpy, on a bounded sample of labelled texts. A part of the sample is held
back to calibrate the probabilities and the one below which a prediction is rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsgraph.llm.text import share_of_hash

BUCKETS = 1 << 13
WIDTHS = (2, 3, 4)
UNKNOWN = "und"
_LETTER = re.compile(r"[^\W\d_]")
_BLOCK = 1 << 20
_PLAIN = np.array([b | 32 if chr(b).isalpha() or b > 127 else 32 for b in range(128)] + list(range(128, 256)), np.uint32)


def subword_counts(text: str) -> np.ndarray:
    """How often each bucket's subwords occur in the text."""
    counts = np.zeros(BUCKETS)
    raw = b" " + text.encode("utf-8", "surrogatepass") + b" "
    for at in range(0, len(raw), _BLOCK):
        letters = _PLAIN[np.frombuffer(raw[at:at + _BLOCK + max(WIDTHS) - 1], np.uint8)]
        rolled = letters
        for width in range(2, max(WIDTHS) + 1):
            rolled = rolled[:-1] * np.uint32(0x01000193) ^ letters[width - 1:]
            if width in WIDTHS:
                spread = (rolled * np.uint32(0x9E3779B1)) >> np.uint32(32 - 13)
                counts += np.bincount(spread[:_BLOCK], minlength=BUCKETS)
    return counts


class SubwordShares:
    """The shares of each text's subwords, stored without zeros; an index array gives dense rows."""

    def __init__(self, buckets: pa.ChunkedArray, shares: pa.ChunkedArray, order: np.ndarray) -> None:
        self.buckets, self.shares, self.order = buckets, shares, order

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        rows = np.zeros((len(at), BUCKETS), np.float32)
        for row, i in zip(rows, self.order[at].tolist(), strict=True):
            row[np.frombuffer(self.buckets[i].as_buffer(), "<u2")] = np.frombuffer(self.shares[i].as_buffer(), "<f4")
        return rows


@dataclass
class LanguageModel:
    """A trained model; `weights` are the embeddings times the softmax's matrix."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    sharpness: float = 1.0
    least: float = 0.0

    def probabilities(self, shares: np.ndarray) -> np.ndarray:
        scores = self.sharpness * (shares @ self.weights + self.bias)
        odds = np.exp(scores - scores.max(-1, keepdims=True))
        return odds / odds.sum(-1, keepdims=True)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, probability and whether the prediction is rejected."""
        if not self.languages or not text or not _LETTER.search(text):
            return UNKNOWN, 0.0, True
        counts = subword_counts(text)
        p = self.probabilities(counts / max(counts.sum(), 1))
        best = int(p.argmax())
        return self.languages[best], float(p[best]), bool(p[best] < self.least)


def fit(shares: np.ndarray | SubwordShares, labels: np.ndarray, languages: list[str], size: int = 16, epochs: int = 12,
        rate: float = 40.0, precision: float = 0.99, lost: float = 0.05, seed: int = 0) -> LanguageModel:
    """Trains on four fifths of the rows and calibrates on the others.

    The accepted part of the held-back rows has at least `precision` right predictions, if a
    threshold gives that and rejects at most the share `lost` of the right predictions; the least
    such threshold is taken. Else it is the one at which the wrong predictions rejected most exceed
    the right ones. So wrong labels on clear texts, which no threshold finds, don't cost clear texts.
    """
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(labels))
    held, used = order[:len(order) // 5], order[len(order) // 5:]
    embeddings = rng.normal(0, 0.1, (BUCKETS, size)).astype(np.float32)
    matrix, bias = np.zeros((size, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    truth = np.eye(len(languages), dtype=np.float32)[labels]
    for epoch in range(epochs):
        for batch in np.array_split(rng.permutation(used), max(1, len(used) // 32)):
            x, step = shares[batch], rate * (1 - epoch / epochs) / max(len(batch), 1)
            hidden = x @ embeddings
            scores = hidden @ matrix + bias
            odds = np.exp(scores - scores.max(1, keepdims=True))
            wrong = odds / odds.sum(1, keepdims=True) - truth[batch]
            back = x.T @ (wrong @ matrix.T)
            matrix -= step * hidden.T @ wrong
            bias -= 0.01 * step * wrong.sum(0)
            embeddings -= step * back
    model = LanguageModel(languages, embeddings @ matrix, bias)
    if len(held):
        known = shares[held]

        def loss(sharpness: float) -> float:
            model.sharpness = sharpness
            return -np.log(model.probabilities(known)[np.arange(len(held)), labels[held]] + 1e-12).mean()
        model.sharpness = min(2.0 ** np.arange(-4, 4.5, 0.5), key=loss)
        p = model.probabilities(known)
        best, right = p.max(1), p.argmax(1) == labels[held]
        order = np.argsort(best)
        least, right = np.r_[0.0, best[order]], right[order]
        accepted = np.searchsorted(best[order], least)  # rows before it are rejected
        gain = np.r_[0, np.cumsum(np.where(right, -1, 1))][accepted]
        share = np.r_[np.cumsum(right[::-1])[::-1] / np.arange(len(right), 0, -1)][accepted]
        gone = np.r_[0, np.cumsum(right)][accepted]
        good = np.flatnonzero((share >= precision) & (gone <= lost * right.sum()))
        model.least = float(least[good[0] if len(good) else gain.argmax()])
    return model


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", sample: int = 4000) -> LanguageModel:
    """A model from about `sample` rows of `labelled`, as many for each language if there are.

    Rows whose language is NULL or whose text has no letter aren't used. The sample is drawn by
    a hash of the text, and its subwords are counted in the tasks. Without usable rows the model
    knows no language and rejects everything.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    each = rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(sample).collect()
    nothing = LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(0))
    if not each:
        return nothing
    chances = F.create_map(*(F.lit(v) for r in each for v in (r["lang"], sample / len(each) / r["count"])))

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame = frame[[bool(_LETTER.search(t)) for t in frame["text"]]]
            counts = [subword_counts(t) for t in frame["text"]]
            yield pd.DataFrame({"lang": frame["lang"], "buckets": [np.flatnonzero(c).astype("<u2").tobytes() for c in counts],
                                "shares": [(c[c > 0] / c.sum()).astype("<f4").tobytes() for c in counts]})

    found = rows.where(share_of_hash("text") < chances[F.col("lang")]).mapInPandas(
        counted, "lang string, buckets binary, shares binary").toArrow()
    order = pc.sort_indices(found, [(c, "ascending") for c in found.column_names]).to_numpy()
    languages = sorted(pc.unique(found["lang"]).to_pylist())
    if not languages:
        return nothing
    labels = pc.index_in(found["lang"], pa.array(languages, found["lang"].type)).to_numpy()[order]
    return fit(SubwordShares(found["buckets"], found["shares"], order), labels, languages)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """`docs` plus lang_pred, score and rejected, from the whole text of each row.

    A text that is NULL or has no letter is `und` with score 0, and rejected. Other texts get a
    language that the model knows and its calibrated probability.
    """
    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score", "rejected"])

    return docs.withColumn("_found", predicted(F.col(text))).select(*docs.columns, "_found.*")
