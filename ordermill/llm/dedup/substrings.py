"""Word-level exact substring deduplication using suffix automata.

The most repeated passages in the corpus form one fixed-size reference shard. Its automaton is
broadcast, so their duplicates are matched without a shuffle. The number of other reference shards
grows with the corpus; each is built in the task that receives its candidate matches. First
occurrences are never removed, so they remain available to every later pass.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.corpus import split_batches
from ordermill.llm.dedup.automaton import Passage, SuffixAutomaton
from ordermill.llm.dedup.passages import (
    PASSAGE_SCHEMA,
    WORDS,
    pack_into_shards,
    remove_spans,
    rows_to_arrow_table,
    search_shards,
    find_candidate_passages,
)
from ordermill.llm.hashing import find_true_runs
from ordermill.storage import materialize_and_clean_shuffle

# Each row is either a span to remove (``stop`` is set) or an unresolved passage (``text`` is set).
_MATCH_SCHEMA = f"{PASSAGE_SCHEMA}, stop bigint"
_MAX_BROADCAST_PASSAGE_BYTES = 4096


class _PassageRow(NamedTuple):
    home: int
    doc_key: bytes
    start: int
    text: bytes

    @property
    def passage(self) -> Passage:
        return self.text, (int.from_bytes(self.doc_key) << 32) + self.start


def remove_repeated_words(
    documents: DataFrame,
    *,
    window: int = 20,
    keep_layout: bool = True,
    broadcast_passages: int = 256,
    shard_bytes: int = 1 << 19,
) -> DataFrame:
    """Remove every sequence of ``window`` words that also starts earlier in the corpus.

    "Earlier" means in a document with a smaller id, or at a smaller offset in the same document. Matching
    is exact, ignores whitespace between words, and uses the original input rather than the remaining text.
    Returns ``doc_id``, ``n_words``, ``n_removed``, the merged ``removed`` spans (start and stop, in
    words) and the remaining ``text``, whose words are joined by single spaces unless ``keep_layout`` is set.
    The broadcast shard holds at most ``broadcast_passages`` passages of up to 4 kB; neither that setting
    nor ``shard_bytes`` affects the result.

    Null text is treated as empty, and text shorter than a window is unchanged. Duplicate rows count as one
    document and each get its result. Different texts with the same id are ordered by hash, and null ids
    sort last. Other columns are ignored, and empty input produces an empty result.
    """
    passages = find_candidate_passages(documents, WORDS, window)
    hot_passages = _collect_hot_passages(passages, broadcast_passages)
    in_hot_bucket = F.col("home").isin([row.home for row in hot_passages])
    spans = _match_broadcast(passages.filter(in_hot_bucket), hot_passages, window)
    unresolved = passages.filter(~in_hot_bucket).union(_filter_unresolved(spans))
    while not unresolved.isEmpty():
        shards = pack_into_shards(unresolved, shard_bytes)
        matches = search_shards(
            shards, partial(_match_shard, window=window), _MATCH_SCHEMA
        )
        spans = spans.union(matches)
        unresolved = _explode_windows(_filter_unresolved(matches), window)
    return remove_spans(
        documents, spans.filter("stop IS NOT NULL"), WORDS, keep_layout
    ).selectExpr(
        "doc_id",
        "n_symbols AS n_words",
        "n_removed",
        "removed",
        "CAST(kept AS string) AS text",
    )


def _collect_hot_passages(passages: DataFrame, limit: int) -> list[_PassageRow]:
    """Collect the first document's longest passage from each of the largest buckets, in corpus order."""
    small_passages = passages.filter(F.length("text") <= _MAX_BROADCAST_PASSAGE_BYTES)
    bucket_stats = small_passages.groupBy("home").agg(
        F.expr("min((doc_key, -length(text), start)) AS first"),
        F.expr("sum(length(text)) AS weight"),
    )
    hot_keys = (
        bucket_stats.orderBy(F.desc("weight"), "home")
        .limit(limit)
        .select("first.doc_key", "first.start")
    )
    hot_passages = small_passages.join(
        F.broadcast(hot_keys), ["doc_key", "start"]
    ).distinct()
    return sorted(
        _rows(hot_passages.toArrow()), key=lambda row: (row.doc_key, row.start)
    )


def _match_broadcast(
    passages: DataFrame, hot_passages: list[_PassageRow], window: int
) -> DataFrame:
    broadcast_automaton = passages.sparkSession.sparkContext.broadcast(
        tuple(_build_automaton(hot_passages))
    )

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            automaton = SuffixAutomaton(*broadcast_automaton.value)
            yield from _matches_to_table(
                _find_matches(_rows(batch), automaton, window, is_final=False)
            ).to_batches()

    matches = materialize_and_clean_shuffle(
        passages.mapInArrow(match_batches, _MATCH_SCHEMA)
    )
    broadcast_automaton.destroy()
    return matches


def _match_shard(shard: pa.Table, window: int) -> pa.Table:
    """Match each bucket against its own automaton, as many small automata are much faster than a large one."""
    matches = []
    is_final = shard["parts"][0].as_py() == 1
    for _, (*rows,) in groupby(_rows(shard), lambda row: row.home):
        is_single_window = (
            len(rows) == 1 and rows[0].text.count(WORDS.separator) < window
        )
        if not (is_final and is_single_window):
            matches += _find_matches(rows, _build_automaton(rows), window, is_final)
    return _matches_to_table(matches)


def _build_automaton(rows: list[_PassageRow]) -> SuffixAutomaton:
    """Build a suffix automaton from the first occurrence of each passage; duplicates would add nothing."""
    first_locations = {}
    for row in rows:
        first_locations.setdefault(*row.passage)
    return SuffixAutomaton.build(first_locations.items())


def _find_matches(
    rows: list[_PassageRow], automaton: SuffixAutomaton, window: int, is_final: bool
) -> Iterator[tuple]:
    """Yield maximal spans with an earlier match in the automaton and, unless ``is_final``, the unmatched passages."""
    for row in rows:
        bucket, key, start, text = row
        is_duplicate = automaton.seen_earlier(row.passage, window)
        for run_start, run_stop in find_true_runs(is_duplicate).tolist():
            yield bucket, key, start + run_start, None, start + run_stop + window - 1
        if not is_final:
            words = WORDS.split(text)
            for run_start, run_stop in find_true_runs(~is_duplicate).tolist():
                yield bucket, key, start + run_start, WORDS.join(
                    words[run_start : run_stop + window - 1]
                ), None


def _rows(passages: pa.Table | pa.RecordBatch) -> list[_PassageRow]:
    return list(
        map(_PassageRow, *(passages[name].to_pylist() for name in _PassageRow._fields))
    )


def _matches_to_table(matches: Iterable[tuple]) -> pa.Table:
    int64, binary = pa.int64(), pa.binary()
    return rows_to_arrow_table(
        list(matches), home=int64, doc_key=binary, start=int64, text=binary, stop=int64
    )


def _filter_unresolved(matches: DataFrame) -> DataFrame:
    return matches.filter("stop IS NULL").drop("stop")


def _explode_windows(passages: DataFrame, window: int) -> DataFrame:
    """Explode the passages of split buckets into windows, rebucketed by hash to co-locate equal windows."""
    words = passages.selectExpr(
        "doc_key", "start", "split(CAST(text AS string), ' ') AS words"
    )
    windows = words.selectExpr(
        "*", f"explode(sequence(0, size(words) - {window})) AS shift"
    ).selectExpr(
        "doc_key",
        "start + shift AS start",
        f"CAST(array_join(slice(words, shift + 1, {window}), ' ') AS binary) AS text",
    )
    return windows.selectExpr("xxhash64(text) AS home", "*")
