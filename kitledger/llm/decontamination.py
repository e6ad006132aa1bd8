"""Find benchmark passages in documents, reworded ones included.

Documents are read in overlapping passages.  Words weigh by how few passages of
the whole corpus have them.  A randomised SVD of TF-IDF passages, its products
summed over tasks, gives a latent space in which document passages near a
benchmark item are candidates.  It is fitted on the benchmark's passages and
on every corpus passage that shares enough words with one of them, and has far fewer
dimensions than there are passages: words that occur together fall together, so a
passage is also near when other words say the same.  Each candidate is
compared word by word: the longest common subsequence has to cover most of the
item, or a good part of it together with the item's answer.

Every ``ITEMS`` benchmark passages have a latent space of their own.  One pass
over the documents searches up to ``BLOCKS`` of these spaces, and the results
of a pass are stored before the next one begins, so what tasks and driver hold
does not grow with the benchmark.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitledger.llm.count_tables import SLICE, table_sums
from kitledger.llm.tables import keep
from kitledger.llm.words import LETTER_VALUES, distinct, hash_words, mix, text_blocks
from kitledger.sources.tables import read_table

WORD_BITS = 20
SHIFT = np.uint64(64 - WORD_BITS)
PASSAGE = 32
STRIDE = 16
ITEM_WORDS = 64  # longer benchmark items are searched in pieces of this many words
ITEMS = 256  # that share a latent space, which has one dimension for each
GROUP = 16  # items whose nearness to a passage is first bounded together
BLOCKS = 4  # latent spaces searched in one pass, of about 25 MB each
FEATURES = 1 << 14  # words of a latent space: those of its items, then the ones that most related passages have
# So many related passages take one task, which sends sums of up to 16 MB, and four times as many take two: what a task
# reads and what all tasks send grow more slowly than the corpus.
FIT_PASSAGES = 1 << 14
FIT_SUMS = 4  # tasks that add these up
# All related passages of the corpus together count as this many, or as many as they are if fewer, so that items keep
# their weight in a corpus of any size.
CORPUS_WEIGHT = 4096
# How much an item's passage counts beside one of the corpus when fitting.  A larger weight keeps items apart better, a
# smaller one lets words that occur together replace each other more.
ITEM_WEIGHT = 3.0
LEAST_COSINE = 0.35
SURE_SHARE = 0.65  # of the item's words in common order
LEAST_SHARE = 0.5  # enough if the answer is there too
ANSWER_SHARE = 0.8


def passage_counts(batch: pa.RecordBatch, table: np.ndarray) -> None:
    """Count for every hashed word the passages (not overlapping) that have it; the last cell counts passages."""
    for _, data, offsets in text_blocks(batch.column(0)):
        hashes, _, bounds = hash_words(data, offsets, LETTER_VALUES)
        if len(hashes):
            words = np.diff(bounds)
            within = np.arange(len(hashes)) - np.repeat(bounds[:-1], words)
            first = np.cumsum(-(-words // PASSAGE)) - -(-words // PASSAGE)
            passage = (np.repeat(first, words) + within // PASSAGE).astype(np.uint64)
            kept = distinct((passage << np.uint64(WORD_BITS)) | (hashes >> SHIFT))
            table[:1 << WORD_BITS] += np.bincount((kept & np.uint64((1 << WORD_BITS) - 1)).astype(np.int64), minlength=1 << WORD_BITS)
            table[1 << WORD_BITS] += int(passage[-1]) + 1


def common_order(item: dict[int, int], length: int, words: list[int]) -> int:
    """Length of the longest common subsequence; ``item`` maps a word to the bits of its places."""
    full = (1 << length) - 1
    row = full
    for word in words:
        if places := item.get(word):
            hit = row & places
            row = ((row + hit) | (row - hit)) & full
    return length - row.bit_count()


def _places(words: list[int]) -> dict[int, int]:
    found: dict[int, int] = {}
    for at, word in enumerate(words):
        found[word] = found.get(word, 0) | 1 << at
    return found


def word_counts(batch: pa.RecordBatch, table: np.ndarray) -> None:
    """Count for every word the passages that have it, from their lists of words; the last cell counts passages."""
    cells, bounds = _listed(batch.column(0))
    passage = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))
    kept = distinct((passage << np.uint64(WORD_BITS)) | cells.astype(np.uint64))
    table[:1 << WORD_BITS] += np.bincount((kept & np.uint64((1 << WORD_BITS) - 1)).astype(np.int64), minlength=1 << WORD_BITS)
    table[1 << WORD_BITS] += len(bounds) - 1


def _listed(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """All words of a column of lists, and where each list begins and ends."""
    bounds = lists.offsets.to_numpy()
    return lists.flatten().to_numpy().astype(np.int64), (bounds - bounds[0]).astype(np.int64)


def add_products(row: np.ndarray, at: np.ndarray, part: np.ndarray, basis: np.ndarray, total: np.ndarray) -> None:
    """Add A'A times ``basis`` to ``total``, for a sparse A with ``part`` at (row, at), in order of rows."""
    few = 16  # rows that are multiplied together; more share fewer of their features
    for some in np.split(np.arange(len(row)), np.flatnonzero(np.diff(row // few)) + 1) if len(row) else []:
        found, place = np.unique(at[some], return_inverse=True)
        rows = np.zeros((few, len(found)), np.float32)
        rows[row[some] % few, place] = part[some]
        total[found] += rows.T @ (rows @ basis[found])


class Block:
    """What tasks need to search for some benchmark items."""

    def __init__(self, items: list[dict], weights: np.ndarray):
        self.items = items
        self.weights = weights
        self.own = [(np.array(i["words"], np.uint64) >> SHIFT).astype(np.int64) for i in items]
        self.places = [_places(i["words"]) for i in items]
        self.answers = [_places(i["answer"]) for i in items]
        self.most = np.zeros(1 << WORD_BITS, np.float32)  # the largest part that a word has in any item
        self.name_features(np.unique(np.concatenate(self.own)))
        _, at, part = self.sparse(*self.own_words())
        np.maximum.at(self.most, self.cells[at], part.astype(np.float32))

    def own_words(self) -> tuple[np.ndarray, np.ndarray]:
        return np.concatenate(self.own), np.cumsum([0, *map(len, self.own)])

    def name_features(self, cells: np.ndarray) -> None:
        self.cells = cells
        self.feature = np.full(1 << WORD_BITS, -1, np.int32)
        self.feature[cells] = np.arange(len(cells))

    def sparse(self, cells: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The TF-IDF rows of passages as (row, feature, part), of length 1 before words that are no feature are left out."""
        row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        words, times = np.unique((row << WORD_BITS) | cells, return_counts=True)
        row, cells = words >> WORD_BITS, words & ((1 << WORD_BITS) - 1)
        part, at = times * self.weights[cells], self.feature[cells]
        part /= np.maximum(np.sqrt(np.bincount(row, part ** 2)), 1e-12)[row]
        return row[at >= 0], at[at >= 0], part[at >= 0]

    def fit(self, related: DataFrame) -> None:
        """Make the latent space from the items and all related passages of the corpus (words array<int>)."""
        counts = table_sums(related, word_counts, (1 << WORD_BITS) + SLICE, tasks=FIT_SUMS)
        passages, held = int(counts[1 << WORD_BITS]), counts[:1 << WORD_BITS]
        own = np.unique(np.concatenate(self.own))
        held[own] = 0
        common = np.argsort(-held, kind="stable")[:max(FEATURES - len(own), 0)]
        self.name_features(np.concatenate((own, common[held[common] > 1])))
        row, at, part = self.sparse(*self.own_words())
        items = np.zeros((len(self.own), len(self.cells)), np.float32)
        items[row, at] = part
        directions = self.latent_basis(related.coalesce(isqrt(passages // FIT_PASSAGES) + 1), items, min(CORPUS_WEIGHT / max(passages, 1), 1.0))
        latent = items @ directions
        latent /= np.maximum(np.linalg.norm(latent, axis=1), 1e-6)[:, None]
        # What one use of a word adds to a passage's product with each item in the latent space; the last row is for other words.
        self.products = np.zeros((len(self.cells) + 1, len(items)), np.float32)
        for some in np.array_split(np.arange(len(self.cells)), 16):
            self.products[some] = directions[some] @ latent.T * self.weights[self.cells[some], None]
        firsts = np.arange(0, len(items), GROUP)
        self.group_most = np.maximum.reduceat(self.products, firsts, axis=1)
        self.most[:] = 0
        self.most[self.cells] = np.maximum(self.group_most[:-1].max(axis=1), 0) / self.weights[self.cells]

    def latent_basis(self, related: DataFrame, items: np.ndarray, weight: float) -> np.ndarray:
        """An orthonormal basis (features, dimensions) near the items and, counted ``weight`` times each, the related passages.

        Randomised: a random matrix is sent through all passages three times,
        with the products summed over tasks, and made orthonormal each time.
        """
        context = related.sparkSession.sparkContext
        basis = np.random.default_rng(29).normal(size=(items.shape[1], min(items.shape))).astype(np.float32)
        for _ in range(3):
            shared = context.broadcast((self, basis))

            def add(batch: pa.RecordBatch, table: np.ndarray, shared: Broadcast = shared) -> None:
                block, basis = shared.value
                add_products(*block.sparse(*_listed(batch.column(0))), basis, table[:basis.size].reshape(basis.shape))

            total = table_sums(related, add, -(-basis.size // SLICE) * SLICE, np.float32, FIT_SUMS)[:basis.size].reshape(basis.shape)
            shared.destroy()
            basis, _ = np.linalg.qr(weight * total + ITEM_WEIGHT ** 2 * (items.T @ (items @ basis)))
            basis = basis.astype(np.float32)
        return basis

    def passages(self, hashes: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Cut the words of some texts into passages: cells, rows, starts, ends, sums of squared weights, and which may be near an item."""
        if not len(hashes):
            return
        cells = (hashes >> SHIFT).astype(np.int64)
        weight = self.weights[cells]
        every = np.concatenate(([0.0], np.cumsum(weight ** 2)))
        most = np.concatenate(([0.0], np.cumsum(weight * self.most[cells])))
        words = np.diff(bounds)
        passages = np.maximum(-(-(words - PASSAGE) // STRIDE), 0) + (words > 0)
        row = np.repeat(np.arange(len(words)), passages)
        start = bounds[:-1][row] + (np.arange(len(row)) - np.repeat(np.cumsum(passages) - passages, passages)) * STRIDE
        end = np.minimum(start + PASSAGE, bounds[1:][row])
        norm = every[end] - every[start]
        # No item can be nearer than if it had the largest part of every word.
        yield cells, row, start, end, norm, np.flatnonzero((most[end] - most[start] >= LEAST_COSINE * np.sqrt(norm)) & (norm > 0))

    def search(self, hashes: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, float, float, bool]]:
        """(row, item, cosine, share in common order, answer found) for every leak in some texts."""
        for parts in self.passages(hashes, bounds):
            yield from self._leaks(hashes, bounds, *parts)

    def _near_items(self, cells: np.ndarray, start: np.ndarray, end: np.ndarray, norm: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """(passage, item, cosine) for all that are near each other among some passages."""
        at = start[:, None] + np.arange(PASSAGE)
        features = np.where(at < end[:, None], self.feature[cells[np.minimum(at, len(cells) - 1)]], -1)
        # A word used twice weighs more in a passage's length than in ``norm``, so these bounds lose nothing.
        least = LEAST_COSINE * np.sqrt(norm)
        some = np.flatnonzero((self.group_most[features].sum(axis=1) >= least[:, None]).any(axis=1))
        for p in some.tolist():
            inside = features[p][features[p] >= 0]
            product = self.products[inside].sum(axis=0)
            if product.max() >= least[p]:
                found, times = np.unique(cells[start[p]:end[p]], return_counts=True)
                cosine = product / max(np.sqrt(((times * self.weights[found]) ** 2).sum()), 1e-12)
                for item in np.flatnonzero(cosine >= LEAST_COSINE).tolist():
                    yield p, item, float(cosine[item])

    def _leaks(self, hashes: np.ndarray, bounds: np.ndarray, cells: np.ndarray, row: np.ndarray, start: np.ndarray, end: np.ndarray,
               norm: np.ndarray, near: np.ndarray) -> Iterator[tuple[int, int, float, float, bool]]:
        best: dict[tuple[int, int], tuple[float, float, bool]] = {}
        for some in np.array_split(near, -(-len(near) // 512)) if len(near) else []:
            for k, item, cosine in self._near_items(cells, start[some], end[some], norm[some]):
                p, key = some[k], (int(row[some[k]]), item)
                size = len(self.items[item]["words"])
                low, high = max(bounds[row[p]], start[p] - size), min(bounds[row[p] + 1], end[p] + size)
                around = hashes[low:high].tolist()
                share = common_order(self.places[item], size, around) / size
                answer = self.items[item]["answer"]
                told = share >= LEAST_SHARE and common_order(self.answers[item], len(answer), around) >= ANSWER_SHARE * len(answer)
                if share >= SURE_SHARE or told:
                    best[key] = max(best.get(key, (0.0, 0.0, False)), (share, cosine, told))
        for (text, item), (share, cosine, told) in best.items():
            yield text, item, min(cosine, 1.0), share, told


def _hashed(text: str | None) -> list[int]:
    data = np.frombuffer((text or "").encode(), np.uint8)
    return hash_words(data, np.array([0, len(data)]), LETTER_VALUES)[0].tolist()


def benchmark_items(rows: Iterator, answered: bool) -> Iterator[dict]:
    """Pieces of at most ``ITEM_WORDS`` words; without an answer column, an item's last sentence is its answer."""
    for row in rows:
        words = _hashed(row["text"])
        sentences = [s for s in (row["text"] or "").replace("?", ".").replace("!", ".").split(".") if s.strip()]
        answer = _hashed(row["answer"] if answered else sentences[-1] if sentences else "")
        pieces = max(1, -(-len(words) // ITEM_WORDS))
        for piece in np.array_split(np.array(words, np.uint64), pieces):
            if len(piece):
                yield {"item_id": row["item_id"], "words": piece.tolist(), "answer": answer or piece.tolist()}


def related_passages(texts: DataFrame, blocks: list[Block]) -> DataFrame:
    """Every different passage of the corpus that may be near an item: hash, the blocks of those items as bits, words."""
    shared = texts.sparkSession.sparkContext.broadcast(blocks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_blocks(batch.column(0)):
                hashes, _, bounds = hash_words(data, offsets, LETTER_VALUES)
                for found in zip(*(block.passages(hashes, bounds) for block in shared.value), strict=True):
                    cells, _, start, end, _, _ = found[0]
                    bits = np.zeros(len(start), np.int64)
                    for k, (*_, near) in enumerate(found):
                        bits[near] |= 1 << k
                    some = np.flatnonzero(bits)
                    first, last = start[some], end[some]
                    # The sum of every hash times 2 k + 1 at its place k of the passage, from running sums over all words.
                    odd = 2 * np.arange(len(hashes), dtype=np.uint64) + np.uint64(1)
                    words, places = (np.concatenate((np.zeros(1, np.uint64), np.cumsum(x))) for x in (hashes, hashes * odd))
                    total = places[last] - places[first] - np.uint64(2) * first.astype(np.uint64) * (words[last] - words[first])
                    ends = np.cumsum(last - first)
                    inside = np.arange(ends[-1] if len(ends) else 0) + np.repeat(last - ends, last - first)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(mix(total).view(np.int64)), pa.array(bits[some]),
                         pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends)), pa.int32()), pa.array(cells[inside], pa.int32()))],
                        names=["hash", "blocks", "words"])

    rows = texts.select("text").mapInArrow(run, "hash long, blocks long, words array<int>")
    return rows.groupBy("hash").agg(F.bit_or("blocks").alias("blocks"), F.first("words").alias("words"))


def _search(texts: DataFrame, items: list[dict], weights: np.ndarray, schema: str) -> DataFrame:
    """Leaks of a bounded number of items, in one pass over ``texts`` (text, id) after one that fits the latent spaces."""
    blocks = [Block(list(some), weights) for some in batched(items, ITEMS)]
    related = keep(related_passages(texts, blocks), "related")
    for k, block in enumerate(blocks):
        block.fit(related.filter(F.col("blocks").bitwiseAND(1 << k) != 0).select("words"))
    shared = texts.sparkSession.sparkContext.broadcast(blocks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [pa.array([item["item_id"] for item in block.items]) for block in shared.value]
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column(0)):
                hashes, _, bounds = hash_words(data, offsets, LETTER_VALUES)
                for block, ids in zip(shared.value, names, strict=True):
                    if leaks := list(block.search(hashes, bounds)):
                        row, item, *measures = zip(*leaks, strict=True)
                        yield pa.RecordBatch.from_arrays(
                            [batch.column(1).take(pa.array(np.array(row) + first)), ids.take(pa.array(item)),
                             *(pa.array(m) for m in measures)],
                            names=[batch.schema.names[1], "item_id", "cosine", "common_share", "answer_found"])

    return texts.mapInArrow(run, schema)


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document and benchmark item found in it: id, item_id, cosine, common_share, answer_found.

    Words are runs of letters and digits, A-Z counted as a-z.  ``benchmark``
    has item_id, text and perhaps answer; items and texts that are null or
    have no words match nothing.  Rows that share an id count as one document
    or item.  Empty tables give no rows.
    """
    texts = docs.select(F.col(text_column).cast("string").alias("text"), F.col(id_column))
    counts = table_sums(texts.select("text"), passage_counts, (1 << WORD_BITS) + SLICE)
    weights = np.log((counts[1 << WORD_BITS] + 1) / (counts[:1 << WORD_BITS] + 1) + 1)
    schema = (f"`{id_column}` {docs.schema[id_column].dataType.simpleString()}, "
              f"item_id {benchmark.schema['item_id'].dataType.simpleString()}, "
              "cosine double, common_share double, answer_found boolean")
    answered = "answer" in benchmark.columns
    rows = benchmark.select("item_id", "text", *(["answer"] if answered else [])).toLocalIterator()
    found = docs.sparkSession.createDataFrame([], schema)
    passes = batched(benchmark_items(rows, answered), ITEMS * BLOCKS)
    items = next(passes, None)
    while items:
        leaks, items = _search(texts, list(items), weights, schema), next(passes, None)
        found = found.unionByName(keep(leaks, "leaks") if items else leaks)
    return found.groupBy(id_column, "item_id").agg(
        F.max("cosine").alias("cosine"), F.max("common_share").alias("common_share"), F.max("answer_found").alias("answer_found"))


def leaked_documents(spark: SparkSession, base: str) -> DataFrame:
    """Passages of the ``benchmark`` table in the ``documents`` table."""
    return find_leaks(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
