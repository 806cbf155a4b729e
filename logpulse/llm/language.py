"""Language identification with unigram piece models that sum over segmentations.

Each language has a probability for every short piece of a public vocabulary.
A run of letters can be cut into pieces in many ways; a forward pass adds the
probabilities of all of them, so no single segmentation is chosen.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.llm.common import WordMemo, chunks, hash_sample, in_fold, table, tokenizer_file

#: Longest piece used, so that its characters fit one 64-bit key.
PIECE_CHARACTERS = 3
#: Longer runs of letters are scored in stretches, which keeps products of probabilities in range.
RUN_LETTERS = 24
#: Documents a language's model is fitted on, at most (about): a bounded sample.
TRAINING_DOCUMENTS = 400
#: A text's surprise is measured as if so many letters of the usual kind came with it, for a few letters tell little.
USUAL_LETTERS = 20
UNKNOWN = "und"
LETTERS = re.compile(rf"[^\W\d_]{{1,{RUN_LETTERS}}}")


def letter_runs(text: str) -> list[str]:
    """Lower-case runs of letters. The pattern also takes fractions and raised digits for letters; runs with any are cut there."""
    runs = []
    for run in LETTERS.findall(text.lower()):
        runs += [run] if run.isalpha() else "".join(c if c.isalpha() else " " for c in run).split()
    return runs


def short_pieces(model_file: str) -> np.ndarray:
    """Sorted keys of the vocabulary's pieces of letters, space marks removed."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    texts = {model.id_to_piece(i).strip("▁").lower() for i in range(model.vocab_size())}
    texts = [t for t in texts if 0 < len(t) <= PIECE_CHARACTERS and t.isalpha()]
    return np.unique([sum(ord(c) << (21 * k) for k, c in enumerate(reversed(t))) for t in texts])


class Lattice:
    """All pieces at all places of a list of words, words of one length side by side."""

    def __init__(self, words: list[str], keys: np.ndarray):
        self.lengths = np.array([len(w) for w in words], np.int64)
        self.width = int(self.lengths.max(initial=0))
        points = np.zeros((len(words), self.width), np.int64)
        points[np.arange(self.width) < self.lengths[:, None]] = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        self.pieces = []
        key = np.zeros_like(points)
        for size in range(1, PIECE_CHARACTERS + 1):
            key = (key[:, : self.width - size + 1] if size == 1 else key[:, :-1] << 21) | points[:, size - 1 :]
            at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
            # The last place stands for letters that the vocabulary lacks, the one before it for no piece.
            self.pieces.append(np.where(keys[at] == key, at, len(keys) + (size == 1)))
            if size >= self.width:
                break

    def forward(self, chance: np.ndarray) -> np.ndarray:
        """Summed probability of each word's first i letters: (place, word, language)."""
        total = np.zeros((self.width + 1, len(self.lengths), chance.shape[1]))
        total[0] = 1
        for end in range(1, self.width + 1):
            for size, piece in enumerate(self.pieces[:end], 1):
                total[end] += total[end - size] * chance[piece[:, end - size]]
        return total

    def expected(self, chance: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """How often each piece is used over all segmentations, for one language."""
        words = np.arange(len(self.lengths))
        before = self.forward(chance)[:, :, 0]
        whole = before[self.lengths, words]
        after = np.zeros_like(before)
        after[self.lengths, words] = 1
        counts = np.zeros(len(chance))
        for start in range(self.width - 1, -1, -1):
            for size, piece in enumerate(self.pieces, 1):
                if start + size <= self.width:
                    p = piece[:, start]
                    onward = chance[p, 0] * after[start + size]
                    after[start] += onward
                    counts += np.bincount(p, weight * before[start] * onward / whole, len(chance))
        return counts


def _distribution(counts: np.ndarray) -> np.ndarray:
    """Smoothed piece probabilities; the entry for "no piece" stays 0."""
    chance = counts + 0.05
    chance[-2] = 0
    return chance / chance.sum()


def fit_pieces(words: pd.Series, weight: pd.Series, keys: np.ndarray, rounds: int = 3) -> np.ndarray:
    """Piece probabilities by expectation maximisation from word counts."""
    lattice, weight = Lattice(list(words), keys), weight.to_numpy(float)
    chance = _distribution(np.ones(len(keys) + 2))
    for _ in range(rounds):
        chance = _distribution(lattice.expected(chance[:, None], weight))
    return chance


class LanguageModel:
    """Languages, vocabulary keys and piece probabilities; small, whatever the corpus.

    ``usual`` is each language's mean negative log probability a letter in the texts it was fitted on.
    """

    def __init__(self, languages: list[str], keys: np.ndarray, chance: np.ndarray, usual: list[float]):
        self.languages, self.keys, self.chance, self.usual = languages, keys, chance, usual
        self.memo = None

    def _word_scores(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Log probability of each word in each language."""
        by_length = sorted(range(len(words)), key=lambda i: len(words[i]))
        scores = np.zeros((len(words), len(self.languages)))
        for part in range(0, len(words), 20_000):
            rows = by_length[part : part + 20_000]
            lattice = Lattice([words[i] for i in rows], self.keys)
            scores[rows] = np.log(lattice.forward(self.chance)[lattice.lengths, np.arange(len(rows))])
        return scores, np.ones(len(words), np.int64)

    def __getstate__(self):
        return {**self.__dict__, "memo": None}

    def predict(self, texts: list[str]) -> tuple[list[str], list[float], list[float]]:
        """Language, its posterior probability, and the text's surprise: 1 is usual for that language."""
        self.memo = self.memo or WordMemo(self._word_scores)
        labels, scores, surprises = [], [], []
        for part in chunks(texts):
            runs = [letter_runs(t) for t in part]
            words = np.array([len(r) for r in runs])
            flat, _ = self.memo.runs([w for r in runs for w in r])
            total = np.zeros((len(part), len(self.languages)))
            if len(flat) and self.languages:
                total[words > 0] = np.add.reduceat(flat, (np.cumsum(words) - words)[words > 0])
                chance = np.exp(total - total.max(1, keepdims=True))
                chance /= chance.sum(1, keepdims=True)
            for i, own in enumerate(runs):
                if not own or not self.languages:
                    labels.append(UNKNOWN)
                    scores.append(0.0)
                    surprises.append(1.0)
                    continue
                best = int(chance[i].argmax())
                expected = self.usual[best] * (USUAL_LETTERS + sum(map(len, own)))
                labels.append(self.languages[best])
                scores.append(float(chance[i, best]))
                surprises.append(float((self.usual[best] * USUAL_LETTERS - total[i, best]) / expected))
        return labels, scores, surprises


def fit_languages(docs: DataFrame, model_file: str, text: str = "text", lang: str = "lang", key: str = "doc_id") -> LanguageModel:
    """Fit one piece model per language on a bounded sample of its labelled rows.

    Rows without text or language teach nothing. With no labelled row at all
    the model knows no language and predicts ``und``.
    """
    keys = short_pieces(model_file)
    labelled = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], keys, np.zeros((len(keys) + 2, 0)), [])
    shares = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, TRAINING_DOCUMENTS / n))])
    words = (
        hash_sample(labelled, "key", shares[F.col("lang")])
        .select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(rf"(\p{{L}}{{1,{RUN_LETTERS}}})"))).alias("word"))
        .groupBy("lang", "word")
        .count()
    )

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        lang, chance = rows["lang"].iloc[0], fit_pieces(rows["word"], rows["count"], keys)
        scores, _ = LanguageModel([lang], keys, chance[:, None], [])._word_scores(list(rows["word"]))
        usual = -(scores[:, 0] @ rows["count"]) / (rows["word"].str.len() @ rows["count"])
        return pd.DataFrame({"lang": [lang], "chance": [chance], "usual": [usual]})

    fitted = sorted(words.groupBy("lang").applyInPandas(fit, "lang string, chance array<double>, usual double").collect())
    return LanguageModel([r["lang"] for r in fitted], keys, np.array([r["chance"] for r in fitted]).reshape(len(fitted), -1).T, [r["usual"] for r in fitted])


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, its posterior probability ``lang_score``, and ``lang_surprise``.

    The last is 1 for texts as probable, letter by letter, as those the language was learned from, and several
    times that for texts in a language the model does not know. A null text, or one without a letter, is
    ``und`` with score 0 and surprise 1.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double, surprise: double>")
    def predict(texts: pa.Array) -> pa.Array:
        labels, scores, surprises = shared.value.predict([t or "" for t in texts.to_pylist()])
        return pa.StructArray.from_arrays([pa.array(labels, pa.string()), pa.array(scores, pa.float64()), pa.array(surprises, pa.float64())], ["lang", "score", "surprise"])

    found = docs.withColumn("_language", predict(F.col(text)))
    return found.withColumns({"lang_pred": F.col("_language.lang"), "lang_score": F.col("_language.score"), "lang_surprise": F.col("_language.surprise")}).drop("_language")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document; one fold in three is never learned from.

    Output: doc_id, held_out, lang_pred, score.
    """
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang").withColumn("held_out", in_fold("doc_id", 3, 1))
    model = fit_languages(docs.where(~F.col("held_out")), tokenizer_file("piece_bpe_32k.model"))
    return identify_languages(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))
