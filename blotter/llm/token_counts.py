"""Token counts of texts under a unigram model of subword pieces.

A word is cut into the pieces with the best sum of scores. The best score of a
prefix doesn't depend on what follows, so words are taken as a trie: it is
walked in order, and each shared prefix is scored once.
"""

from __future__ import annotations

import os
from math import log

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import tables

WORD_START = "▁"
MODEL_FILE = "piece_bpe_32k.model"


class Pieces:
    """A vocabulary's pieces and their scores as log-probabilities.

    Byte-pair vocabularies only rank their pieces; by Zipf's law the piece of
    rank r then has a probability proportional to 1 / r.
    """

    def __init__(self, scores: dict[str, float], byte_score: float):
        self.scores, self.byte_score = scores, byte_score
        self.longest = max(map(len, scores), default=1)

    @classmethod
    def load(cls, model_file: str) -> Pieces:
        """From a SentencePiece model."""
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = [i for i in range(model.get_piece_size())
               if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        # Pieces of spaces alone have no rank, and can't occur in a word.
        scores = {p: model.get_score(i) for i in ids if (p := model.id_to_piece(i)).strip(WORD_START) or p == WORD_START}
        if all(s.is_integer() for s in scores.values()):
            total = log(sum(1 / r for r in range(1, len(scores) + 1)))
            scores = {p: -log(1 - s) - total for p, s in scores.items()}
        return cls(scores, min(scores.values()) - 1)

    def count_tokens(self, words: set[str]) -> dict[str, int]:
        """Tokens of each word. Characters outside the vocabulary count one for each byte.

        In sorted order, words follow the trie's paths: ``best`` and ``tokens`` keep
        the current path, and a word starts where it leaves the one before.
        """
        scores, longest, out = self.scores, self.longest, {}
        best, tokens, before = [0.0], [0], ""
        for word in sorted(words):
            text = WORD_START + word
            shared = len(os.path.commonprefix((before, text)))
            del best[shared + 1:], tokens[shared + 1:]
            for end in range(shared + 1, len(text) + 1):
                size = len(text[end - 1].encode())
                top, n = best[end - 1] + size * self.byte_score, tokens[end - 1] + size
                for start in range(max(0, end - longest), end):
                    score = scores.get(text[start:end])
                    if score is not None and best[start] + score > top:
                        top, n = best[start] + score, tokens[start] + 1
                best.append(top)
                tokens.append(n)
            out[word], before = tokens[-1], text
        return out


def count_tokens(docs: DataFrame, pieces: Pieces) -> DataFrame:
    """``docs`` with n_tokens, the tokens of column ``text``; 0 if it is null or blank.

    White space only parts words. A column n_tokens in ``docs`` is replaced.
    """
    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        words = [(t or "").split() for t in texts]
        known = pieces.count_tokens({w for ws in words for w in ws})
        return pd.Series(np.fromiter((sum(map(known.__getitem__, ws)) for ws in words), np.int64, len(words)))

    return docs.withColumn("n_tokens", count("text"))


def document_tokens(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Tokens and words of every document; the vocabulary is in TOKENIZER_DIR unless given."""
    pieces = Pieces.load(model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    docs = tables.documents(spark, data_dir).select("doc_id", "text")
    return count_tokens(docs, pieces).select("doc_id", "n_tokens", tables.word_count(F.col("text")).alias("n_words"))
