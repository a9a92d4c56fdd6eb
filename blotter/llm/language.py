"""Language identification that follows the switches inside mixed texts.

Each word gets a score for each language from its character trigrams. Which
languages are tried depends on the word's script. The best path through all
words, where each change of language costs a penalty, labels the text in spans;
the language that covers most letters is the text's.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import tables

UNKNOWN = "und"
#: Labelled texts that the trigram statistics are learned from, at most about so many.
TRAINING_ROWS = 20_000
SWITCH_PENALTY = 12.0
TRIGRAM_BITS = 17
#: A language is tried for the scripts of at least this share of its training letters.
SCRIPT_SHARE = 0.001
#: Letters scored at once.
CHUNK_CHARS = 4_000_000

#: First and last code points of letters by script; all others count as one more script.
SCRIPTS = {
    "latin": [(0x0041, 0x024F), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)],
    "greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x0400, 0x052F)],
    "armenian": [(0x0530, 0x058F)],
    "hebrew": [(0x0590, 0x05FF)],
    "arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "devanagari": [(0x0900, 0x097F)],
    "thai": [(0x0E00, 0x0E7F)],
    "georgian": [(0x10A0, 0x10FF)],
    "hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "kana": [(0x3040, 0x30FF)],
    "han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0x20000, 0x2FFFF)],
}


@cache
def script_table() -> np.ndarray:
    """For each code point 0 if it is no letter, else the number of its script."""
    table = np.fromiter((chr(c).isalpha() for c in range(0x110000)), np.uint8, 0x110000) * (len(SCRIPTS) + 1)
    for k, ranges in enumerate(SCRIPTS.values(), 1):
        for first, last in ranges:
            block = table[first:last + 1]
            block[block > 0] = k
    return table


class Letters:
    """The letters of some texts: trigram number, script, and where words and texts begin."""

    def __init__(self, texts: list[str]):
        lower = [t.replace("İ", "i").lower() for t in texts]  # the one letter that gets longer in lower case
        chars = np.frombuffer(("\n" + "\n".join(lower) + "\n").encode("utf-32-le", "replace"), np.uint32)
        script = script_table()[chars]
        letter = script > 0
        code = np.where(letter, chars, 0).astype(np.uint64)
        mixed = code[:-2] * np.uint64(0x9E3779B97F4A7C15) + code[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F) \
            + code[2:] * np.uint64(0x165667B19E3779F9)
        at = np.flatnonzero(letter)
        self.trigram = (mixed[at - 1] >> np.uint64(64 - TRIGRAM_BITS)).astype(np.int64)
        self.script = script[at]
        self.words = np.flatnonzero(~letter[at - 1])  # as places among the letters
        lengths = np.array([len(t) for t in lower], np.int64)
        ends = np.cumsum(lengths + 1)
        self.word_text = np.searchsorted(ends, at[self.words] - 1, side="right")
        self.word_letters = np.diff(np.append(self.words, len(at)))
        self.word_start = at[self.words] - (ends - lengths)[self.word_text]  # as places in their text


def _chunks(texts: pd.Series):
    """Row numbers and texts, some millions of characters at a time."""
    texts = texts.fillna("")
    for _, part in texts.groupby(texts.str.len().cumsum().to_numpy() // CHUNK_CHARS):
        yield part.index.to_numpy(), part.tolist()


class Model:
    """Trigram scores and scripts of the learned languages, in order of their names."""

    def __init__(self, counts: list[tuple[str, int, int]]):
        self.languages = sorted({c[0] for c in counts})
        grams = np.zeros((1 << TRIGRAM_BITS, len(self.languages)))
        scripts = np.zeros((len(SCRIPTS) + 2, len(self.languages)))
        for language, cell, n in counts:
            (grams if cell >= 0 else scripts)[cell if cell >= 0 else -cell, self.languages.index(language)] = n
        smooth = 0.5
        self.scores = np.log((grams + smooth) / (grams.sum(axis=0) + smooth * (grams.any(axis=1).sum() + 1)))
        self.scores = self.scores.astype(np.float32)
        tried = scripts >= SCRIPT_SHARE * scripts.sum(axis=0)
        tried &= scripts > 0
        self.ruled_out = np.where(tried | ~tried.any(axis=1, keepdims=True), 0, -1e6).astype(np.float32)

    def word_scores(self, letters: Letters) -> np.ndarray:
        """Log-likelihood of each word in each language."""
        out = np.add.reduceat(self.scores[letters.trigram], letters.words, axis=0)
        return out + self.ruled_out[letters.script[letters.words]]

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        """lang_pred, score and spans of each text, the first two by the letters in its spans."""
        language = np.full(len(texts), UNKNOWN, object)
        score = np.zeros(len(texts))
        spans = [[] for _ in range(len(texts))]
        names = np.array(self.languages, object)
        texts = texts.reset_index(drop=True)
        for rows, part in _chunks(texts) if self.languages else ():
            letters = Letters(part)
            if len(letters.words):
                labels = best_path(self.word_scores(letters), letters.word_text, SWITCH_PENALTY)
                changes = np.diff(labels, prepend=-1) | np.diff(letters.word_text, prepend=-1)
                first = np.flatnonzero(changes)
                last = np.append(first[1:], len(labels)) - 1
                text, label = letters.word_text[first], labels[first]
                ends = letters.word_start[last] + letters.word_letters[last]
                for row, *span in zip(rows[text], letters.word_start[first].tolist(), ends.tolist(), names[label]):
                    spans[row].append(dict(zip(("start", "end", "language"), span)))
                covered = np.zeros((len(part), len(self.languages)))
                np.add.at(covered, (text, label), np.add.reduceat(letters.word_letters, first))
                total = covered.sum(axis=1)
                known = total > 0
                language[rows[known]] = names[covered[known].argmax(axis=1)]
                score[rows[known]] = covered[known].max(axis=1) / total[known]
        return pd.DataFrame({"lang_pred": language, "score": score, "spans": spans})


def best_path(scores: np.ndarray, text: np.ndarray, penalty: float) -> np.ndarray:
    """Label of each word on its text's best path, where a change of label costs ``penalty``.

    ``text`` numbers the text of each word, in order. All texts advance together,
    word by word, the longest first.
    """
    starts = np.flatnonzero(np.diff(text, prepend=-1))
    lengths = np.diff(np.append(starts, len(text)))
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    active = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")
    now = scores[starts].astype(np.float64)
    came_from = np.zeros(scores.shape, np.int16)
    last = np.zeros(len(starts), np.int64)
    own = np.arange(scores.shape[1])
    for t, n in enumerate(active):
        if t:
            before = now[:n]
            top = before.argmax(axis=1)
            switched = before[np.arange(n), top][:, None] - penalty
            came_from[starts[:n] + t] = np.where(before >= switched, own, top[:, None])
            now[:n] = np.maximum(before, switched) + scores[starts[:n] + t]
    last = now.argmax(axis=1)
    labels = np.zeros(len(scores), np.int64)
    for t in range(lengths[0] - 1, -1, -1):
        n = active[t]
        at = starts[:n] + t
        labels[at] = last[:n]
        last[:n] = came_from[at, last[:n]]
    return labels


def learn(labelled: DataFrame, rows: int = TRAINING_ROWS) -> Model:
    """Learn from about ``rows`` of the labelled texts (id, text, lang), chosen by id.

    Rows without text or lang are left out. Without any, the model knows no language.
    """
    labelled = labelled.where("text is not null and lang is not null")
    share = min(1.0, rows / max(1, labelled.count()))
    chosen = labelled.where(F.xxhash64("id") <= F.lit(int(share * 2**64) - 2**63 - 1))  # hashes start at -2**63

    def count(batches):
        for batch in batches:
            for language, same in batch.groupby("lang"):
                for _, part in _chunks(same["text"]):
                    letters = Letters(part)
                    cell, n = np.unique(letters.trigram, return_counts=True)
                    script, of_script = np.unique(letters.script, return_counts=True)
                    yield pd.DataFrame({"lang": language, "cell": np.append(cell, -script.astype(np.int64)),
                                        "n": np.append(n, of_script)})

    counts = chosen.select("text", "lang").mapInPandas(count, "lang string, cell long, n long")
    return Model([tuple(r) for r in counts.groupBy("lang", "cell").sum("n").collect()])


def predicted(model: Model) -> Column:
    """The language of column ``text`` as a struct of lang_pred, score and spans."""
    @F.pandas_udf("lang_pred string, score double, spans array<struct<start: int, end: int, language: string>>")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return model.predict(texts)

    return predict("text")


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with lang_pred, score, the share of letters in that language's spans, and all spans.

    Each span has its language, and start and end as for Python slices of ``text``.
    The language is 'und' and the score 0 if ``text`` is null or has no letter;
    ties go to the language whose name sorts first. Columns of those names in
    ``docs`` are replaced.
    """
    found = predicted(model)
    return docs.withColumns({name: found[name] for name in ("lang_pred", "score", "spans")})


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, to test on: a third of all by checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones that aren't held out."""
    docs = tables.documents(spark, data_dir).select("doc_id", "text", "lang", held_out(F.col("doc_id")).alias("held_out"))
    model = learn(docs.where(~F.col("held_out")).select(F.col("doc_id").alias("id"), "text", "lang"))
    return identify(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score")


def in_known_language(docs: DataFrame) -> DataFrame:
    """``docs`` with the language found in each text as ``lang``, without texts that have none: null, or no letter.

    Labels that are missing or wrong are thereby set right. Where no document is
    labelled no language is known, and ``lang`` stays as it is.
    """
    model = learn(docs.where(~held_out(F.col("doc_id"))).select(F.col("doc_id").alias("id"), "text", "lang"))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # A filter would run the model a second time.
    found = F.explode(F.array_remove(F.array(predicted(model)["lang_pred"]), UNKNOWN)).alias("lang")
    return docs.select(*(found if c == "lang" else F.col(f"`{c}`") for c in docs.columns))
