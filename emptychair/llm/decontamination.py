"""Detect copied or paraphrased benchmark items in documents using latent semantic retrieval.

Benchmark items are the queries and are processed in blocks of bounded size. A randomised SVD fits a latent space for
each block. Every document passage is projected into it, and those with high cosine similarity to an item passage become
candidates. This can miss excerpts and frequently repeated paraphrases, so two inverted indexes supply all remaining
possible leaks: one on each item's n-grams and one on its rarest words. Candidates are then verified by word-level
alignment. Document text is never shuffled, and as many blocks as fit in a task share a single scan of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    expr,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from emptychair.functions.draws import DEFAULT_SEED, uniform
from emptychair.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    window_hashes,
)
from emptychair.llm.corpus import Corpus, text_or_empty
from emptychair.llm.item_lookup import ItemLookup
from emptychair.llm.latent_space import (
    PASSAGE_WORDS,
    STRIDE,
    Vocabulary,
    compute_idf,
    randomised_svd,
    extract_terms,
)
from emptychair.llm.texts import Spans, iter_slices
from emptychair.operators.frames import (
    measure_and_hint,
    create_local_table,
    require_columns,
    union_by_name,
)
from emptychair.workspace import keeps_only_result, store

_MATCH_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("item_id", pa.int64()),
        ("subsequence", pa.float64()),
        ("longest_run", pa.int64()),
        ("has_answer", pa.bool_()),
        ("cosine", pa.float64()),
    ]
)
_TRAILING_WORDS = 4
_WINDOWS_PER_STEP = 1024
_CANDIDATES_PER_STEP = 4096
_CLUSTERS_PER_STEP = 2048
MAX_ITEM_WORDS = 256
# A frequently quoted item has only low-IDF words, so surrounding rare words would dilute its similarity. Cap a window's
# norm at this multiple of the item passage's norm.
_MAX_DILUTION = 2
# Approximate total weight of the sampled documents relative to a block of items.
_CORPUS_WEIGHT = 0.1
# Fraction of a minimal leak that the indexed rare words must cover. Higher values give more hits but fewer candidates.
_RAREST_FRACTION = 1 / 3
_ROUNDING_TOLERANCE = 1e-6

# Batches of candidate pairs, as parallel arrays of document window indices and item passage indices.
_Candidates = Iterator[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class RetrievalConfig:
    """Settings for candidate retrieval.

    Each block's latent space is fitted to its items and a uniform document sample of about ``sample_bytes``. Sampling
    only affects the fit: frequency counts and the search cover all documents. The indexes of several blocks share one
    corpus scan as long as their total size does not exceed ``scan_bytes``.
    """

    rank: int = 128
    min_cosine: float = 0.3
    block_bytes: int = 1 << 17
    sample_bytes: int = 1 << 20
    seed: int = DEFAULT_SEED
    scan_bytes: int = 128 << 20


@dataclass(frozen=True)
class LeakThresholds:
    """Thresholds for classifying a document span as a leak. Fractions are of the item's words, weighted by IDF.

    A span is a leak if it contains ``min_subsequence`` of the item in order, or ``min_run`` consecutive item words, or
    the exact answer along with ``min_overlap`` of the item in any order. Items with fewer than ``min_words`` words are
    too short to be conclusive. IDF is computed over all benchmark items, so the result does not depend on how many
    documents repeat a text.
    """

    min_subsequence: float = 0.7
    min_run: int = 13
    min_overlap: float = 0.6
    min_words: int = 6

    @property
    def least_share(self) -> float:
        """The minimum fraction of an item's words in any leak that does not qualify through ``min_run``."""
        return min(self.min_overlap, self.min_subsequence)

    def is_possible(self, overlap: np.ndarray, max_run: np.ndarray) -> np.ndarray:
        """Return a mask of the candidates whose word overlap or run length upper bound could meet the thresholds."""
        return (overlap >= self.least_share) | (max_run >= self.min_run)

    def is_shown(
        self, overlap: float, subsequence: float, longest_run: int, has_answer: bool
    ) -> bool:
        """Return whether an alignment meets the leak thresholds."""
        is_ordered_match = (
            subsequence >= self.min_subsequence or longest_run >= self.min_run
        )
        return is_ordered_match or (has_answer and overlap >= self.min_overlap)


def align(
    item_terms: np.ndarray, weights: np.ndarray, answer: int, span_terms: np.ndarray
) -> tuple[float, int, bool]:
    """Align an item with a document span using the weighted longest common subsequence (LCS).

    Return the LCS as a fraction of the item's ``weights``, the length of the longest contiguous match, and whether the
    item's last ``answer`` words occur contiguously.
    """
    lcs_weights = np.zeros(len(span_terms) + 1)
    run_lengths = np.zeros(len(span_terms) + 1, int)
    longest_run = 0
    for matches, weight in zip(item_terms[:, None] == span_terms, weights):
        lcs_weights[1:] = np.maximum.accumulate(
            np.maximum(lcs_weights[1:], lcs_weights[:-1] + weight * matches)
        )
        run_lengths[1:] = (run_lengths[:-1] + 1) * matches
        longest_run = max(longest_run, run_lengths.max())
    return (
        min(lcs_weights[-1] / weights.sum(), 1.0),
        int(longest_run),
        bool(run_lengths.max() >= answer),
    )


@dataclass(frozen=True)
class _PassageWindows:
    """Sliding windows over a batch of documents, projected into a latent space."""

    text: np.ndarray
    first_term: np.ndarray
    latent: np.ndarray
    norms: np.ndarray

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the last window that starts at or before each term position."""
        return np.searchsorted(self.first_term, positions, "right") - 1


class _ItemIndex:
    """Search index and latent space for one block of items. Bounded by the block size, so it can be sent to every task."""

    def __init__(
        self,
        items: pa.Table,
        vocabulary: Vocabulary,
        basis: np.ndarray,
        item_idf: np.ndarray,
        evidence: LeakThresholds,
    ) -> None:
        self.ids = items["item_id"].to_pylist()
        self.terms = extract_terms(items["text"].combine_chunks())
        answer_lengths = extract_terms(items["answer"].combine_chunks()).counts
        self.answer_words = np.where(
            answer_lengths > 0, answer_lengths, _TRAILING_WORDS
        )
        self.vocabulary = vocabulary
        self.basis = basis
        self.evidence = evidence
        self.slack = PASSAGE_WORDS + self.terms.counts // 4
        self.weights = (
            Vocabulary(vocabulary.hashes, item_idf)
            .weights(self.terms.hashes)
            .astype(float)
        )
        # Maps (item, vocabulary column) to one position of that term in the item, or -1 if absent.
        self.place_of = np.full(
            (len(items), vocabulary.width), -1, np.min_scalar_type(-len(self.weights))
        )
        coords = offsets_to_segment_ids(self.terms.bounds), vocabulary.columns(
            self.terms.hashes
        )
        self.place_of[coords] = concat_ranges(0, self.terms.counts)
        self.usual_place = self.place_of[coords]
        passages = vocabulary.passages(self.terms, PASSAGE_WORDS)
        self.item, self.offset = (
            passages.text,
            passages.first_term - self.terms.bounds[passages.text],
        )
        self.norms = np.sqrt(passages.squared_norms())
        latent = passages.times(basis) / self.norms[:, None]
        # Divide by the squared norm of the projection so that an exact copy of a passage has a cosine of 1.
        self.queries = (
            latent / np.maximum(np.square(latent).sum(axis=1, keepdims=True), 1e-6)
        ).T.copy()
        extended_terms = extract_terms(items["onward"].combine_chunks())
        self.run_words = min(evidence.min_run, int(extended_terms.counts.max()) + 1)
        ngram_counts = np.maximum(extended_terms.counts - self.run_words + 1, 0)
        ngram_hashes = window_hashes(extended_terms.hashes, self.run_words)[
            concat_ranges(extended_terms.bounds[:-1], ngram_counts)
        ]
        self.runs = ItemLookup(
            offsets_to_segment_ids(lengths_to_offsets(ngram_counts)), ngram_hashes
        )
        self.passage_of_run = (
            np.searchsorted(
                passages.first_term,
                concat_ranges(self.terms.bounds[:-1], ngram_counts),
                "right",
            )
            - 1
        )
        self._index_rarest_words()

    def _index_rarest_words(self) -> None:
        """Index each item's words, rarest in the corpus first, until their weight exceeds what a leak can omit.

        This is prefix filtering: every leak must contain the excess weight, stored in ``required``. The choice of words
        only affects performance.
        """
        item_idx = offsets_to_segment_ids(self.terms.bounds)
        total_weights = np.bincount(item_idx, self.weights)
        term_shares = np.bincount(
            self.terms.bounds[item_idx] + self.usual_place,
            self.weights / total_weights[item_idx],
        )
        term_idx = np.flatnonzero(term_shares)
        term_idx = term_idx[
            np.lexsort(
                (
                    -self.vocabulary.weights(self.terms.hashes[term_idx]),
                    item_idx[term_idx],
                )
            )
        ]
        prefix_sums = np.cumsum(term_shares[term_idx]) - term_shares[term_idx]
        prefix_sums -= prefix_sums[
            np.searchsorted(item_idx[term_idx], item_idx[term_idx])
        ]
        term_idx = term_idx[
            prefix_sums < 1 - self.evidence.least_share * (1 - _RAREST_FRACTION)
        ]
        self.rarest = ItemLookup(item_idx[term_idx], self.terms.hashes[term_idx])
        self.rare_item, self.rare_share = item_idx[term_idx], term_shares[term_idx]
        self.required = (
            np.bincount(item_idx[term_idx], term_shares[term_idx])
            - (1 - self.evidence.least_share)
            - _ROUNDING_TOLERANCE
        )

    @property
    def nbytes(self) -> int:
        """The size in bytes of the matrices and lookups, which dominate the index's memory usage."""
        return sum(
            part.nbytes
            for part in (
                self.place_of,
                self.basis,
                self.queries,
                self.runs,
                self.rarest,
            )
        )

    def windows(self, terms: Spans) -> _PassageWindows:
        """Build sliding windows over the document ``terms`` and project them into the latent space."""
        half_windows = self.vocabulary.passages(terms, STRIDE)
        latent = half_windows.times(self.basis)
        has_next = np.diff(half_windows.text, append=-1) == 0
        latent[:-1] += latent[1:] * has_next[:-1, None]
        return _PassageWindows(
            half_windows.text,
            half_windows.first_term,
            latent,
            np.sqrt(half_windows.squared_norms(with_next=has_next)),
        )

    def cosines(
        self,
        windows: _PassageWindows,
        window_idx: slice | int,
        passage_idx: slice | int = slice(None),
    ) -> np.ndarray:
        """Return the pairwise cosine similarities between the selected windows and item passages."""
        similarities = windows.latent[window_idx] @ self.queries[:, passage_idx]
        similarities /= np.minimum(
            windows.norms[window_idx, None], _MAX_DILUTION * self.norms[passage_idx]
        )
        return similarities

    def near(self, windows: _PassageWindows, min_cosine: float) -> _Candidates:
        """Yield the (window, passage) pairs with a latent-space similarity of at least ``min_cosine``."""
        for start in range(0, len(windows.text), _WINDOWS_PER_STEP):
            flat_idx = np.flatnonzero(
                self.cosines(windows, slice(start, start + _WINDOWS_PER_STEP))
                >= min_cosine
            )
            yield np.divmod(start * len(self.item) + flat_idx, len(self.item))

    def quoting(self, windows: _PassageWindows, terms: Spans) -> _Candidates:
        """Yield the (window, passage) pairs at the start of each exact n-gram match long enough to be a leak."""
        for ngram_idx, positions in self.runs.hits(
            window_hashes(terms.hashes, self.run_words)
        ):
            window_idx = windows.at(positions)
            within_doc = (
                positions + self.run_words <= terms.bounds[windows.text[window_idx] + 1]
            )
            yield np.divmod(
                np.unique(
                    (window_idx * len(self.item) + self.passage_of_run[ngram_idx])[
                        within_doc
                    ]
                ),
                len(self.item),
            )

    def resembling(self, windows: _PassageWindows, terms: Spans) -> _Candidates:
        """Yield the windows around each rare-word cluster that could be a leak, paired with all of the item's passages."""
        for word_idx, positions in self.rarest.hits(terms.hashes):
            item_idx = self.rare_item[word_idx]
            doc_idx = np.searchsorted(terms.bounds, positions, "right") - 1
            radius = self.terms.counts[item_idx] + self.slack[item_idx]
            doc_ends = terms.bounds[doc_idx + 1]
            sort_keys = item_idx * len(terms.hashes) + positions
            prefix_sums = np.append(0, np.cumsum(self.rare_share[word_idx]))
            cluster_ends = np.searchsorted(
                sort_keys,
                sort_keys
                + np.minimum(radius + self.slack[item_idx], doc_ends - positions),
            )
            clusters = np.flatnonzero(
                prefix_sums[cluster_ends] - prefix_sums[:-1] >= self.required[item_idx]
            )
            for start in range(0, len(clusters), _CLUSTERS_PER_STEP):
                batch = clusters[start : start + _CLUSTERS_PER_STEP]
                first_windows = windows.at(
                    np.maximum(
                        positions[batch] - radius[batch], terms.bounds[doc_idx[batch]]
                    )
                )
                n_windows = (
                    windows.at(
                        np.minimum(
                            positions[batch] + radius[batch], doc_ends[batch] - 1
                        )
                    )
                    + 1
                    - first_windows
                )
                pair_keys = np.unique(
                    concat_ranges(first_windows, n_windows) * len(self.ids)
                    + np.repeat(item_idx[batch], n_windows)
                )
                pair_windows, pair_items = np.divmod(pair_keys, len(self.ids))
                passage_start, passage_stop = np.searchsorted(
                    self.item, [pair_items, pair_items + 1]
                )
                yield np.repeat(
                    pair_windows, passage_stop - passage_start
                ), concat_ranges(passage_start, passage_stop - passage_start)

    def presence(
        self, item_idx: np.ndarray, columns: np.ndarray, span_lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each span of ``columns``, return the weighted fraction and longest run of item words present in any order."""
        item_lengths = self.terms.counts[item_idx]
        offsets = lengths_to_offsets(item_lengths)[:-1]
        term_idx = concat_ranges(self.terms.bounds[item_idx], item_lengths)
        positions = self.place_of[np.repeat(item_idx, span_lengths), columns]
        seen = np.zeros(len(term_idx), bool)
        seen[(np.repeat(offsets, span_lengths) + positions)[positions >= 0]] = True
        item_starts = np.repeat(offsets, item_lengths)
        flat_idx = np.arange(len(term_idx))
        weights = self.weights[term_idx]
        present = seen[item_starts + self.usual_place[term_idx]]
        run_lengths = flat_idx - np.maximum.accumulate(
            np.where(present, item_starts - 1, flat_idx)
        )
        overlap = np.add.reduceat(weights * present, offsets) / np.add.reduceat(
            weights, offsets
        )
        return overlap, np.maximum.reduceat(run_lengths, offsets)

    def confirmed(
        self,
        terms: Spans,
        columns: np.ndarray,
        windows: _PassageWindows,
        window_idx: np.ndarray,
        passage_idx: np.ndarray,
        known_run: int,
    ) -> Iterator[tuple]:
        """Verify candidates and yield the document index, item index and evidence for each leak.

        ``known_run`` is the number of consecutive words that every candidate is already known to match.
        """
        doc_idx = windows.text[window_idx]
        item_idx = self.item[passage_idx]
        expected_starts = windows.first_term[window_idx] - self.offset[passage_idx]
        item_lengths = self.terms.counts[item_idx]
        starts = np.maximum(
            expected_starts - self.slack[item_idx], terms.bounds[doc_idx]
        )
        stops = np.minimum(
            expected_starts + item_lengths + self.slack[item_idx],
            terms.bounds[doc_idx + 1],
        )
        overlap, max_run = self.presence(
            item_idx, columns[concat_ranges(starts, stops - starts)], stops - starts
        )
        passes_prefilter = self.evidence.is_possible(
            overlap, np.maximum(max_run, known_run)
        )
        for i in np.flatnonzero(
            passes_prefilter & (item_lengths >= self.evidence.min_words)
        ):
            item = item_idx[i]
            span_terms = terms.hashes[starts[i] : stops[i]]
            item_slice = slice(*self.terms.bounds[item : item + 2])
            answer_length = self.answer_words[item]
            subsequence, longest_run, has_answer = align(
                self.terms.hashes[item_slice],
                self.weights[item_slice],
                answer_length,
                span_terms,
            )
            # A contiguous match may extend into the next chunk of a long item, which the alignment does not cover.
            alignment = subsequence, max(longest_run, known_run), has_answer
            if self.evidence.is_shown(overlap[i], *alignment):
                yield doc_idx[i], item, *alignment, self.cosines(
                    windows, window_idx[i], passage_idx[i]
                ).item()

    def matches(
        self, doc_ids: list[int], terms: Spans, min_cosine: float
    ) -> pa.RecordBatch:
        """Return the leaks in a batch of documents. Each search skips (document, item) pairs confirmed by an earlier one."""
        columns, windows, leaks = (
            self.vocabulary.columns(terms.hashes),
            self.windows(terms),
            [],
        )
        searches = [
            (self.near(windows, min_cosine), 0),
            (self.quoting(windows, terms), self.run_words),
            (self.resembling(windows, terms), 0),
        ]
        for candidates, known_run in searches:
            confirmed_keys = np.unique(
                [doc_idx * len(self.ids) + item_idx for doc_idx, item_idx, *_ in leaks]
            )
            for window_idx, passage_idx in candidates:
                pending = np.flatnonzero(
                    ~np.isin(
                        windows.text[window_idx] * len(self.ids)
                        + self.item[passage_idx],
                        confirmed_keys,
                    )
                )
                for start in range(0, len(pending), _CANDIDATES_PER_STEP):
                    batch = pending[start : start + _CANDIDATES_PER_STEP]
                    leaks += self.confirmed(
                        terms,
                        columns,
                        windows,
                        window_idx[batch],
                        passage_idx[batch],
                        known_run,
                    )
        rows = [
            (doc_ids[doc_idx], self.ids[item_idx], *evidence)
            for doc_idx, item_idx, *evidence in leaks
        ]
        return pa.RecordBatch.from_struct_array(
            pa.array(rows, pa.struct(_MATCH_SCHEMA))
        )


def _normalise_text(text: Column) -> Column:
    """Lowercase the text and replace non-ASCII typographic spaces, quotes and dashes with plain spaces."""
    cleaned = regexp_replace(text, r"[\u00a0-\u00bf\u2000-\u206f\u3000-\u3002]", " ")
    return lower(when(octet_length(text) == length(text), text).otherwise(cleaned))


def _split_items(benchmark: DataFrame, min_run: int) -> DataFrame:
    """Split items into chunks. ``onward`` extends a chunk's ``text`` to the end of the last n-gram that starts in it."""
    require_columns(benchmark, ["item_id", "text"], "benchmark")
    answer = (
        coalesce(col("answer").cast("string"), lit(""))
        if "answer" in benchmark.columns
        else lit("")
    )
    columns = {
        "text": _normalise_text(concat_ws(" ", text_or_empty(), answer)),
        "answer": _normalise_text(answer),
    }
    items = benchmark.select(
        col("item_id").cast("long"),
        *[value.alias(name) for name, value in columns.items()],
    )
    tokenised = items.withColumn("words", split("text", r"[\s\p{Punct}\p{Cntrl}]+"))
    with_chunk_count = tokenised.withColumn(
        "parts", ceil(size("words") / MAX_ITEM_WORDS)
    )
    bounds = [
        f"int(size(words) * {part_expr} div parts)"
        for part_expr in ("(part - 1)", "part")
    ]
    chunks = with_chunk_count.withColumn(
        "part", expr("explode(sequence(1, parts))")
    ).selectExpr(
        "item_id",
        f"array_join(slice(words, {bounds[0]} + 1, {bounds[1]} - {bounds[0]}), ' ') AS text",
        f"array_join(slice(words, {bounds[0]} + 1, {bounds[1]} - {bounds[0]} + {min_run - 1}), ' ') AS onward",
        "IF(part = parts, answer, '') AS answer",
    )
    return store(chunks.distinct())


def _build_indexes(
    corpus: Corpus,
    texts: DataFrame,
    benchmark: DataFrame,
    retrieval: RetrievalConfig,
    evidence: LeakThresholds,
) -> Iterator[_ItemIndex]:
    """Lazily fit and yield an index for each block of items, skipping blocks with no words."""
    idf = compute_idf(texts.select("text"), corpus.n_documents)
    is_sampled = (
        uniform(retrieval.seed, "latent space", "doc_id") * corpus.n_bytes
        < retrieval.sample_bytes
    )
    sample = store(texts.where(is_sampled).select("text").hint("rebalance"))
    sample_bytes = max(min(retrieval.sample_bytes, corpus.n_bytes), 1)
    chunks = _split_items(benchmark, evidence.min_run)
    n_chunks, n_bytes = chunks.select(count("*"), F.sum(octet_length("text"))).first()
    item_idf = compute_idf(chunks.select("text"), n_chunks)
    n_blocks = -(-(n_bytes or 0) // retrieval.block_bytes)
    for block_idx in range(n_blocks):
        block = chunks.where(pmod(xxhash64("item_id", "text"), n_blocks) == block_idx)
        items = block.toArrow().sort_by("text")
        if not len(items) or not len(
            hashes := np.unique(extract_terms(items["text"].combine_chunks()).hashes)
        ):
            continue
        vocabulary = Vocabulary(pd.Index(hashes), idf)
        sample_weight = (
            _CORPUS_WEIGHT * min(items["text"].nbytes / sample_bytes, 1.0)
        ) ** 0.5
        training_df = block.select("text", lit(1.0).alias("weight")).union(
            sample.select("text", lit(sample_weight))
        )
        basis = randomised_svd(training_df, vocabulary, retrieval.rank, retrieval.seed)
        yield _ItemIndex(items, vocabulary, basis, item_idf, evidence)


def _batch_indexes(
    indexes: Iterable[_ItemIndex], scan_bytes: int
) -> Iterator[list[_ItemIndex]]:
    """Group consecutive indexes into batches of at most ``scan_bytes``. An oversized index gets its own batch."""
    batch: list[_ItemIndex] = []
    for index in indexes:
        if batch and index.nbytes + sum(other.nbytes for other in batch) > scan_bytes:
            yield batch
            batch = []
        batch.append(index)
    if batch:
        yield batch


def _search(
    texts: DataFrame, indexes: Sequence[_ItemIndex], min_cosine: float
) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_slices(batches):
            doc_ids, terms = batch["doc_id"].to_pylist(), extract_terms(batch["text"])
            yield from (index.matches(doc_ids, terms, min_cosine) for index in indexes)

    return texts.mapInArrow(search_partition, from_arrow_schema(_MATCH_SCHEMA))


@keeps_only_result
def _find_leaks(
    corpus: Corpus,
    benchmark: DataFrame,
    retrieval: RetrievalConfig | None,
    evidence: LeakThresholds | None,
) -> DataFrame:
    """Return one row per leaked (document, item) pair, keeping the match with the strongest evidence."""
    retrieval = retrieval or RetrievalConfig()
    evidence = evidence or LeakThresholds()
    texts = corpus.rows.select("doc_id", _normalise_text(col("text")).alias("text"))
    match_dfs = [
        create_local_table(corpus.sparkSession, [], from_arrow_schema(_MATCH_SCHEMA))
    ]
    for indexes in _batch_indexes(
        _build_indexes(corpus, texts, benchmark, retrieval, evidence),
        retrieval.scan_bytes,
    ):
        match_dfs.append(store(_search(texts, indexes, retrieval.min_cosine)))
    best_matches = (
        union_by_name(match_dfs)
        .groupBy("doc_id", "item_id")
        .agg(F.max(struct(*_MATCH_SCHEMA.names[2:])).alias("evidence"))
    )
    return best_matches.select("doc_id", "item_id", "evidence.*")


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    retrieval: RetrievalConfig | None = None,
    evidence: LeakThresholds | None = None,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``contaminated``, ``n_items`` leaked and per-item evidence in ``leaks``.

    ``benchmark`` has ``item_id``, ``text`` and an optional ``answer``, which is appended to the text. If there is no
    answer, the item's last four words are used. Matching ignores case and punctuation. Items with no words never match,
    duplicate items count once, and items with a null id count as a single item. Items longer than
    :data:`MAX_ITEM_WORDS` are split into evenly sized chunks and count as leaked if any chunk is.
    """
    corpus = Corpus.of(docs)
    grouped_by_doc = _find_leaks(corpus, benchmark, retrieval, evidence).groupBy(
        "doc_id"
    )
    leaks = grouped_by_doc.agg(
        sort_array(collect_list(struct(*_MATCH_SCHEMA.names[1:]))).alias("leaks")
    )
    return (
        corpus.rows.select("doc_id")
        .join(leaks, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "leaks IS NOT NULL AS contaminated",
            "bigint(coalesce(array_size(leaks), 0)) AS n_items",
            "coalesce(leaks, array()) AS leaks",
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    retrieval: RetrievalConfig | None = None,
    evidence: LeakThresholds | None = None,
) -> DataFrame:
    """Drop the rows of ``docs`` whose id is flagged by :func:`flag_contaminated`, preserving all columns."""
    contaminated_ids = _find_leaks(
        Corpus.of(docs), benchmark, retrieval, evidence
    ).select("doc_id")
    return docs.join(measure_and_hint(contaminated_ids), "doc_id", "anti")
