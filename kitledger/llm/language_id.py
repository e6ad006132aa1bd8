"""Language identification with error-correcting output codes.

Every language has a codeword of bits.  One binary classifier per bit tells
from a text's hashed letter trigrams whether the bit is set; the language
whose codeword costs the least over all classifiers is chosen, so a few wrong
bits do no harm.  A text whose two best codewords cost nearly the same is
ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kitledger.llm.words import BLOCK_ROWS, text_blocks
from kitledger.sources.tables import read_table

BUCKETS = 4096
UNKNOWN = "und"
# Texts per language that the classifiers are fitted on, in expectation.
TRAINING_TEXTS = 5000
TRAINING_TASKS = 8
# Share of the best codeword below which a text is ambiguous.
LEAST_SCORE = 0.55

_SPACE = 32


def _letter_table() -> np.ndarray:
    """Bytes that are part of a letter keep their value; all others count as a space."""
    table = np.full(256, _SPACE, np.uint32)
    for byte in (*range(65, 91), *range(97, 123), *range(128, 256)):
        table[byte] = byte
    return table


LETTERS = _letter_table()


def trigram_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """(rows, BUCKETS) counts of hashed byte trigrams that have a letter in the middle and lie within one row."""
    rows = len(offsets) - 1
    if len(data) < 3:
        return np.zeros((rows, BUCKETS), np.float32)
    letters = LETTERS[data]
    grams = (letters[:-2] << np.uint32(16)) | (letters[1:-1] << np.uint32(8)) | letters[2:]
    cell = ((grams * np.uint32(2654435761)) >> np.uint32(20)).astype(np.int64)
    cell += np.repeat(np.arange(rows) * BUCKETS, np.diff(offsets))[:-2]
    use = letters[1:-1] != _SPACE
    ends = offsets[1:]
    for back in (1, 2):  # the last two bytes of a row begin no trigram
        last = ends[ends - back >= np.maximum(offsets[:-1], 0)] - back
        use[last[last < len(use)]] = False
    return np.bincount(cell[use], minlength=rows * BUCKETS).reshape(rows, BUCKETS).astype(np.float32)


def prepared(texts: pa.Array) -> pa.Array:
    """Lower-case texts with a space at both ends, so that edges of words count like others."""
    lowered = pc.utf8_lower(texts.cast(pa.large_string()).fill_null(""))
    return pc.binary_join_element_wise(pa.scalar("", pa.large_string()), lowered, pa.scalar("", pa.large_string()),
                                       pa.scalar(" ", pa.large_string()))


def prepared_blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``text_blocks`` of the prepared texts, which are never all copied at once."""
    for start in range(0, len(texts), BLOCK_ROWS):
        for first, data, offsets in text_blocks(prepared(texts.slice(start, BLOCK_ROWS))):
            yield start + first, data, offsets


def codewords(languages: int) -> np.ndarray:
    """A (languages, bits) matrix of -1 and 1 with codewords far apart.

    Up to five languages get every split into two sides; more get the best of
    many random codes.
    """
    if languages <= 5:
        splits = [[1 if k == 0 or (code >> (k - 1)) & 1 else -1 for k in range(languages)]
                  for code in range(2 ** max(languages - 1, 0) - 1)]
        return np.array(splits or [[1] * languages], np.float64).T
    rng = np.random.default_rng(7)
    bits = int(np.ceil(10 * np.log2(languages)))
    best, apart = None, -1
    for _ in range(200):
        code = rng.choice([-1.0, 1.0], (languages, bits))
        near = code @ code.T - 2 * bits * np.eye(languages)
        if (bits - near.max()) > apart and (np.abs(code.sum(axis=0)) < languages).all():
            best, apart = code, bits - near.max()
    return best


class LanguageModel:
    """Bit classifiers over trigram counts, made from each language's total counts."""

    def __init__(self, languages: list[str], totals: np.ndarray):
        self.languages = languages
        self.code = codewords(len(languages))
        share = (totals + 0.5) / (totals + 0.5).sum(axis=1, keepdims=True) if len(languages) else totals
        side = lambda sign: np.maximum((self.code == sign).T @ share, 1e-12) / np.maximum((self.code == sign).sum(axis=0), 1)[:, None]
        split = (self.code == 1).any(axis=0) & (self.code == -1).any(axis=0)
        self.weights = (np.where(split[:, None], np.log(side(1)) - np.log(side(-1)), 0).T.astype(np.float32)
                        if languages else np.zeros((BUCKETS, 1), np.float32))

    def scores(self, counts: np.ndarray) -> np.ndarray:
        """(rows, languages) shares that add up to 1; the loss of a bit grows with how clearly it is contradicted."""
        margin = counts @ self.weights / np.sqrt(np.maximum(counts.sum(axis=1, keepdims=True), 1))
        loss = np.stack([np.logaddexp(0, -margin * word).mean(axis=1) for word in self.code], axis=1)
        weight = np.exp(2 * (loss.min(axis=1, keepdims=True) - loss))
        return weight / weight.sum(axis=1, keepdims=True)

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Language and score of every text; ``UNKNOWN`` and 0 for null texts and texts without letters."""
        names, best = [], []
        worded = pc.match_substring_regex(texts.cast(pa.large_string()).fill_null(""), r"\p{L}").to_numpy(zero_copy_only=False)
        if self.languages:
            for _, data, offsets in prepared_blocks(texts):
                share = self.scores(trigram_counts(data, offsets))
                names.append(share.argmax(axis=1))
                best.append(share.max(axis=1))
        found = np.concatenate(names) if names else np.zeros(len(worded), np.int64)
        score = np.concatenate(best) if best else np.zeros(len(worded))
        worded = worded & bool(self.languages)
        languages = pa.array([*self.languages, UNKNOWN]).take(pa.array(np.where(worded, found, len(self.languages))))
        return languages, np.where(worded, score, 0.0)


def fit_languages(texts: DataFrame, training_texts: int = TRAINING_TEXTS) -> LanguageModel:
    """Fit a model on ``texts`` (key, text, lang), on about ``training_texts`` rows of each language.

    Rows are chosen by a hash of ``key``; those without a language teach nothing.
    """
    texts = texts.where("lang is not null")
    sizes = {r["lang"]: r["n"] for r in texts.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((0, BUCKETS)))
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, training_texts / sizes[lang]))])
    drawn = texts.where(F.pmod(F.xxhash64("key"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))
    number = {lang: k for k, lang in enumerate(languages)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            label = np.array([number[x] for x in batch.column(1).to_pylist()])
            for first, data, offsets in prepared_blocks(batch.column(0)):
                counts = trigram_counts(data, offsets)
                # A long text teaches no more than a short one.
                counts /= np.maximum(counts.sum(axis=1, keepdims=True), 1) / 100
                of = label[first:first + len(counts)]
                for k in np.unique(of).tolist():
                    totals[k] = totals.get(k, 0) + counts[of == k].sum(axis=0, dtype=np.float64)
        yield pa.RecordBatch.from_pydict({"language": pa.array(list(totals), pa.int32()),
                                          "counts": pa.array([v.tobytes() for v in totals.values()], pa.binary())})

    totals = np.zeros((len(languages), BUCKETS))
    for part in drawn.select("text", "lang").repartition(TRAINING_TASKS).mapInArrow(run, "language int, counts binary").toLocalIterator():
        totals[part["language"]] += np.frombuffer(part["counts"])
    return LanguageModel(languages, totals)


def with_languages(docs: DataFrame, model: LanguageModel, text_column: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with lang_pred, score and ambiguous; without its text column unless ``keep_text``."""
    kept = [f for f in docs.schema.fields if keep_text or f.name != text_column]
    added = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
             T.StructField("ambiguous", T.BooleanType())]
    at = docs.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, score = model.predict(batch.column(at))
            columns = [c for k, c in enumerate(batch.columns) if keep_text or k != at]
            yield pa.RecordBatch.from_arrays([*columns, languages, pa.array(score), pa.array(score < LEAST_SCORE)],
                                             names=[f.name for f in [*kept, *added]])

    return docs.mapInArrow(run, T.StructType([*kept, *added]))


def is_held_out(id_column: str, parts: int, part: int) -> Column:
    """Whether crc32 of the id as text leaves ``part`` when divided by ``parts``; true without an id."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % parts == part, F.lit(True))


def identify_languages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang",
                       training_texts: int = TRAINING_TEXTS) -> DataFrame:
    """One row per document: id, held_out, lang_pred, score and ambiguous.

    A fifth of the documents, chosen by id, is held out and teaches nothing.
    ``lang_pred`` is a language of the other rows, or "und" with score 0 where
    the text is null or has no letters or no row has a language.  Repeated
    rows each get a row.
    """
    rows = docs.select(F.col(id_column), is_held_out(id_column, 5, 0).alias("held_out"),
                       F.col(text_column).cast("string").alias("text"))
    labelled = docs.where(~is_held_out(id_column, 5, 0)).select(
        F.col(id_column).alias("key"), F.col(text_column).cast("string").alias("text"), F.col(lang_column).alias("lang"))
    return with_languages(rows, fit_languages(labelled, training_texts), keep_text=False)


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Languages of the ``documents`` table."""
    return identify_languages(read_table(spark, base, "documents"))
