"""Align the tokens of two tokenizers over the same texts.

Two tokens are linked where their bytes overlap. Each token's start is looked up
in the other side's tokens, for all documents of a batch in one ordered merge;
both directions together give every overlap. Bytes at which tokens of both sides
end cut a text into groups. How often two ids are linked in the whole corpus
then shows which token of one vocabulary stands for which of the other.
"""

from __future__ import annotations

import os
import re
from functools import cache
from hashlib import sha256
from itertools import chain, islice

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from blotter.llm import tables

BYTE_LEVEL_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Text that is aligned at once. The id pairs of one such part are counted together.
PART_CHARS = 2_000_000
#: Different words whose tokens are kept for the next part.
KEPT_WORDS = 400_000
#: Words encoded at once, since the library keeps much besides their ids.
ENCODED_WORDS = 10_000
SPACE = "▁"

#: A space after white space doesn't begin a word.
_GAP = re.compile(r"\s ")
_WORD_START = re.compile(r"(?<=\S) ")


def words_of(text: str) -> list[str]:
    """A text cut at single spaces, and so that white space before a word stays with it."""
    if not _GAP.search(" " + text):
        return text.split(" ")
    first, *others = _WORD_START.split(" " + text)
    return [first[1:], *others]


class ByteLevel:
    """A byte-level vocabulary of the tokenizers library; texts get a space in front."""

    def __init__(self, file: str):
        self.model = Tokenizer.from_file(file)
        self.model.encode_special_tokens = True
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in visible]
        byte = dict(zip(map(chr, visible), visible)) | {chr(256 + k): b for k, b in enumerate(others)}
        names = {i: token for token, i in self.model.get_vocab().items()}
        self.bytes = [bytes(byte[c] for c in names[i]) if i in names and all(c in byte for c in names[i]) else b""
                      for i in range(max(names) + 1)]

    def encode(self, words: list[str]) -> list[list[int]]:
        some = (words[at:at + ENCODED_WORDS] for at in range(0, len(words), ENCODED_WORDS))
        return [found.ids for part in some
                for found in self.model.encode_batch_fast([" " + w for w in part], add_special_tokens=False)]


class Pieces:
    """A SentencePiece vocabulary, which adds the space in front itself."""

    def __init__(self, file: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=file)
        ids = range(self.model.get_piece_size())
        self.bytes = [bytes([int(self.model.id_to_piece(i)[3:5], 16)]) if self.model.is_byte(i)
                      else b"" if self.model.is_control(i) or self.model.is_unknown(i)
                      else self.model.id_to_piece(i).replace(SPACE, " ").encode() for i in ids]

    def encode(self, words: list[str]) -> list[list[int]]:
        space = [self.model.piece_to_id(SPACE)]  # nothing is added to an empty word
        return [ids if w else space for w, ids in zip(words, self.model.encode(words, num_threads=1))]


def _gives_back(spelled: list[bytes], found: list[list[int]], words: list[str]) -> np.ndarray:
    """Whether the bytes of each word's tokens are a space and the word."""
    text = lambda ids: b"".join(map(spelled.__getitem__, ids))
    some = [slice(at, at + 1000) for at in range(0, len(words), 1000)]
    same = [text(chain.from_iterable(found[s])) == "".join([" " + w for w in words[s]]).encode() for s in some]
    return np.array([ok or text(ids) == b" " + w.encode() for s, ok in zip(some, same)
                     for ids, w in zip(found[s], words[s])], bool)


class Lexicon:
    """The tokens of words on both sides, each word encoded once.

    No token of either vocabulary reaches from a word into the next, so the tokens
    of a text are those of its words.
    """

    def __init__(self, sides: tuple):
        self.sides = sides
        self.sizes = [np.array([len(b) for b in side.bytes], np.int64) for side in sides]
        # Each id in decimal, followed by each sign that can come after it in a list of groups.
        self.spelled = [b"%d%s" % (i, sign) for i in range(max(map(len, self.sizes))) for sign in (b",", b"|", b";", b"")]
        self.clear()

    def clear(self) -> None:
        self.numbers = tables.numbering([])
        self.exact = np.zeros(0, bool)
        self.ids = [np.zeros(0, np.int32) for _ in self.sides]
        self.starts = [np.zeros(1, np.int64) for _ in self.sides]

    def number(self, words: list[str]) -> np.ndarray:
        """The number of each word; new ones are encoded."""
        if len(self.numbers) > KEPT_WORDS:
            self.clear()
        known = len(self.numbers)
        out = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        new = list(islice(self.numbers, known, None))
        exact = np.ones(len(new), bool)
        for k, side in enumerate(self.sides):
            found = side.encode(new) if new else []
            exact &= _gives_back(side.bytes, found, new)
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            self.ids[k] = np.append(self.ids[k], np.fromiter(chain.from_iterable(found), np.int32, lengths.sum()))
            self.starts[k] = np.append(self.starts[k], self.starts[k][-1] + np.cumsum(lengths))
        self.exact = np.append(self.exact, exact)
        return out

    def tokens(self, side: int, words: np.ndarray, doc: np.ndarray) -> pd.DataFrame:
        """Columns doc, id, start and end (bytes from the first text on) of the tokens of numbered words."""
        first = self.starts[side][words]
        count = self.starts[side][words + 1] - first
        before = np.cumsum(count) - count
        ids = self.ids[side][np.repeat(first - before, count) + np.arange(count.sum())]
        end = np.cumsum(self.sizes[side][ids])
        return pd.DataFrame({"doc": np.repeat(doc, count), "id": ids, "start": end - self.sizes[side][ids], "end": end})


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers in ``a`` and in ``b`` of all tokens that share bytes.

    Both sides cover the same bytes. Of two tokens that overlap, one starts inside
    the other or both start together. Places count on from one document to the
    next, so a start also says which document it is in.
    """
    starts_a = pd.DataFrame({"start": a["start"], "a": np.arange(len(a))})
    starts_b = pd.DataFrame({"start": b["start"], "b": np.arange(len(b))})
    covering_b = pd.merge_asof(starts_a, starts_b, on="start")
    covering_a = pd.merge_asof(starts_b, starts_a, on="start")
    inside = a["start"].to_numpy()[covering_a["a"]] < b["start"].to_numpy()
    return (np.append(covering_b["a"], covering_a["a"][inside]), np.append(covering_b["b"], covering_a["b"][inside]))


def group_texts(a: pd.DataFrame, b: pd.DataFrame, docs: int, spelled: list[bytes]) -> tuple[np.ndarray, list[bytes]]:
    """Number of groups of each document, and its groups as ``a1,a2|b1;a3|b2,b3``."""
    a_ends, b_ends = a["end"].to_numpy(), b["end"].to_numpy()
    cut_a, cut_b = np.isin(a_ends, b_ends, assume_unique=True), np.isin(b_ends, a_ends, assume_unique=True)
    group_a, group_b = np.cumsum(cut_a) - cut_a, np.cumsum(cut_b) - cut_b
    a_before = np.searchsorted(group_a, group_b, side="right")  # tokens of groups up to this one
    b_before = np.searchsorted(group_b, group_a, side="left")
    last = np.append(b["doc"].to_numpy()[1:] != b["doc"].to_numpy()[:-1], True)
    code = np.zeros(len(a) + len(b), np.int64)
    code[np.arange(len(a)) + b_before] = a["id"].to_numpy() * 4 + cut_a
    code[np.arange(len(b)) + a_before] = b["id"].to_numpy() * 4 + np.where(last, 3, 2 * cut_b)
    ends = np.cumsum(np.bincount(a["doc"], minlength=docs) + np.bincount(b["doc"], minlength=docs))
    texts = [b"".join(map(spelled.__getitem__, code[i:j].tolist())) for i, j in zip(np.append(0, ends[:-1]), ends)]
    return np.bincount(b["doc"].to_numpy()[cut_b], minlength=docs), texts


_COLUMNS = {
    "part": pa.int64(), "id": pa.int64(), "n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(),
    "n_links": pa.int64(), "groups_sha256": pa.string(), "pairs": pa.list_(pa.int32()), "times": pa.list_(pa.int32()),
    "a_ids": pa.list_(pa.int32()), "b_ids": pa.list_(pa.int32()), "links": pa.list_(pa.int64()),
}
_SCHEMA = ("part long, id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "pairs array<int>, times array<int>, a_ids array<int>, b_ids array<int>, links array<long>")


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(values))


def _rows(columns: dict, count: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[name], kind) if name in columns and not isinstance(columns[name], pa.Array)
         else columns[name].cast(kind) if name in columns else pa.nulls(count, kind) for name, kind in _COLUMNS.items()],
        list(_COLUMNS))


def align(texts: list[str | None], ids: pa.Array, lexicon: Lexicon, part: int):
    """A row for each text with its counts and id pairs, then one with the pairs of them all."""
    words = [words_of(t) if t else [] for t in texts]
    doc = np.repeat(np.arange(len(texts)), list(map(len, words)))
    numbers = lexicon.number(list(chain.from_iterable(words)))
    whole = np.bincount(doc, ~lexicon.exact[numbers], len(texts)) == 0
    numbers, doc = numbers[whole[doc]], doc[whole[doc]]
    a, b = lexicon.tokens(0, numbers, doc), lexicon.tokens(1, numbers, doc)
    in_a, in_b = overlaps(a, b)
    n_groups, groups = group_texts(a, b, len(texts), lexicon.spelled)
    n_b_ids = len(lexicon.sizes[1])
    pair, of_link = np.unique(a["id"].to_numpy()[in_a].astype(np.int64) * n_b_ids + b["id"].to_numpy()[in_b],
                              return_inverse=True)
    of_doc, times = np.unique(a["doc"].to_numpy()[in_a] * max(1, len(pair)) + of_link, return_counts=True)
    counted = lambda docs: np.bincount(docs, minlength=len(texts))
    per_doc = counted(of_doc // max(1, len(pair)))
    yield _rows({
        "part": np.full(len(texts), part), "id": ids, "n_a": counted(a["doc"]), "n_b": counted(b["doc"]),
        "n_groups": n_groups, "n_links": counted(a["doc"].to_numpy()[in_a]),
        "groups_sha256": [sha256(g).hexdigest() if g else "" for g in groups],
        "pairs": _lists((of_doc % max(1, len(pair))).astype(np.int32), per_doc),
        "times": _lists(times.astype(np.int32), per_doc)}, len(texts))
    one = np.array([len(pair)])
    yield _rows({"part": [part], "a_ids": _lists((pair // n_b_ids).astype(np.int32), one),
                 "b_ids": _lists((pair % n_b_ids).astype(np.int32), one),
                 "links": _lists(np.bincount(of_link, minlength=len(pair)), one)}, 1)


@cache
def _lexicon(byte_level_file: str, piece_file: str) -> Lexicon:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Lexicon((ByteLevel(byte_level_file), Pieces(piece_file)))


def _valued(docs: pa.Table, pairs: pa.Table) -> pa.Table:
    """The documents of a part with n_best and count_sum, from the corpus counts of the part's pairs."""
    k = pairs["k"].to_numpy()
    count, best = np.zeros(len(k), np.int64), np.zeros(len(k), np.int64)
    count[k], best[k] = pairs["count"].to_numpy(), pairs["best"].to_numpy()
    lists = docs["pairs"].combine_chunks()
    at, times = lists.flatten().to_numpy(), docs["times"].combine_chunks().flatten().to_numpy().astype(np.int64)
    ends = np.cumsum(lists.value_lengths().to_numpy())
    total = lambda value: np.diff(np.append(0, np.append(0, np.cumsum(value * times))[ends]))
    return (docs.drop_columns(["part", "pairs", "times"]).append_column("n_best", pa.array(total(best[at])))
            .append_column("count_sum", pa.array(total(count[at]))))


def align_tokens(docs: DataFrame, byte_level_file: str, piece_file: str) -> tuple[DataFrame, DataFrame]:
    """Align two tokenizers over ``docs`` (columns id, text).

    Returns the documents and the linked id pairs of the whole corpus. A document
    has n_a and n_b tokens in n_groups groups with n_links links; groups_sha256
    of its groups; n_best, the links whose id pair is the most frequent one of
    its second id, ties included; and count_sum, the corpus counts of its links
    added up. Texts that are null or empty, or that either vocabulary can't give
    back byte by byte, have zeros and an empty groups_sha256. A pair has a_id,
    b_id, count and best.
    """
    def search(batches):
        lexicon, number = _lexicon(byte_level_file, piece_file), TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = batch["text"].to_pylist()
            size = np.cumsum([len(t or "") for t in texts]) // PART_CHARS
            for cut in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(size)) + 1):
                if len(cut):
                    yield from align(texts[cut[0]:cut[-1] + 1], batch["id"].slice(cut[0], len(cut)), lexicon, number)
                    number += 1

    found = tables.stored(docs.select(F.col("id").cast("long"), "text").mapInArrow(search, _SCHEMA), "aligned_tokens")
    listed = (found.where("links is not null")
              .select("part", F.posexplode(F.arrays_zip("a_ids", "b_ids", "links")).alias("k", "pair"))
              .select("part", "k", F.col("pair.a_ids").alias("a_id"), F.col("pair.b_ids").alias("b_id"), "pair.links"))
    counts = listed.groupBy("a_id", "b_id").agg(F.sum("links").alias("count"))
    most = F.max("count").over(Window.partitionBy("b_id"))  # at most a vocabulary's worth of pairs for each id
    counts = tables.stored(counts.withColumn("best", F.col("count") == most), "token_pairs")
    values = listed.join(counts, ["a_id", "b_id"]).select("part", "k", "count", F.col("best").cast("long").alias("best"))
    values = values.withColumnRenamed("part", "of_part")
    aligned = (found.where("links is null").drop("a_ids", "b_ids", "links").groupBy("part")
               .cogroup(values.groupBy("of_part")).applyInArrow(
        _valued, "id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, "
                 "count_sum long"))
    return aligned, counts


def document_alignments(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token alignment of every document; the vocabularies are in TOKENIZER_DIR unless given."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = tables.documents(spark, data_dir).select(F.col("doc_id").alias("id"), "text")
    aligned, _ = align_tokens(docs, os.path.join(folder, BYTE_LEVEL_FILE), os.path.join(folder, PIECE_FILE))
    return aligned.select(F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                          "groups_sha256")
