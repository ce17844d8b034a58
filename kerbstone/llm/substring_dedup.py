"""Exact substring deduplication using suffix arrays.

1. Build a suffix array for each shard of the corpus. Its longest common prefixes identify the
   windows (substrings of `min_bytes` bytes) that are duplicated within the shard.
2. Comparing all pairs of shards would be quadratic, so each distinct window is keyed by an
   *anchor*: its minimizer, the minimum hash over shorter, fixed-length substrings. Equal windows
   share an anchor, as do long runs of adjacent windows, which are shuffled as a single *excerpt*.
3. Hash-partition excerpts whose anchor occurs more than once into buckets a few shards in size.
   Each bucket deduplicates identical excerpts, then sorts and merges them by binary search.
   Hashes are only used for partitioning: every match is verified against the bytes.

Boilerplate can skew the data so that one anchor has more excerpts than fit in a bucket. Those
excerpts are searched recursively, with longer anchors that distinguish their surrounding context.
"""

import math
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbstone.llm.arrays import (
    mix,
    uint64_windows,
    extend_hashes,
    run_boundaries,
    true_runs,
    widen_windows,
)
from kerbstone.llm.batches import (
    Columns,
    arrow_schema,
    read_shard,
    store_shards,
    build_struct_lists,
)
from kerbstone.llm.passages import PASSAGE_SUMMARY_SCHEMA, PassageSearch
from kerbstone.llm.suffix_arrays import repeated_windows, sort_shard_windows
from kerbstone.llm.texts import Texts
from kerbstone.operators.joins import lookup
from kerbstone.operators.rows import union_all
from kerbstone.session import materialize

MIN_BYTES = 400
SHARD_BYTES = 1 << 18

_SHARDS_PER_BUCKET = 4
_SORTS_PER_SHARD = 4
_KEY_BYTES = 8
_RANGES_TYPE = "array<struct<start: long, stop: long>>"
_SPANS_SCHEMA = f"spans {_RANGES_TYPE}"
_SHARD_SUMMARY_SCHEMA = """
    starts array<int>, stops array<int>, anchor array<long>, first array<int>, windows array<int>
"""

_ShardFinaliser = Callable[[pa.Table, pa.ListArray], Columns]


@dataclass(frozen=True)
class SpanExemption:
    """A distributed check on repeated spans, for rules that need too much data for one task.

    `pieces` extracts the strings to check, given a text's bytes and a span's start and stop.
    `passing` receives them as rows with a `text` column and returns the remaining columns, exactly
    once per passing row. A span is exempt if it has at least one piece and all its pieces pass.
    Exempt spans are kept, unless `drops_document` is set, which drops the whole document instead.
    """

    pieces: Callable[[bytes, int, int], Sequence[str]]
    passing: Callable[[DataFrame], DataFrame]
    drops_document: bool = False


def find_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    shard_bytes: int = SHARD_BYTES,
    passage_words: int | None = None,
) -> DataFrame:
    """Find all byte ranges covered by a `min_bytes`-byte substring that occurs more than once.

    Returns `doc_id`, `n_bytes`, the maximal repeated `spans` as byte offsets, and the remaining
    bytes as `kept`. Every occurrence counts, including overlapping ones within a text, and matches
    never cross document boundaries. Duplicate rows match each other, null and short texts have no
    spans, and null ids are preserved. Long texts are sorted in chunks, and `shard_bytes` does not
    affect the result.

    If `passage_words` is set, `passages` lists the maximal byte ranges covered by a repeated
    sequence of that many words, ignoring whitespace differences. Passages do not affect `kept`.
    """

    def build_report(rows: pa.Table, spans: pa.ListArray) -> Columns:
        texts = rows["text"].fill_null(b"").to_pylist()
        deduped_texts = [
            b"".join(_slices_outside_spans(*pair))
            for pair in zip(texts, spans.to_pylist())
        ]
        sizes = list(map(len, texts))
        input_columns = dict(zip(rows.column_names, rows.columns))
        return input_columns | {"n_bytes": sizes, "spans": spans, "kept": deduped_texts}

    rows = docs.selectExpr("bigint(doc_id) AS doc_id", "binary(string(text)) AS text")
    schema = f"doc_id long, n_bytes long, {_SPANS_SCHEMA}, kept binary"
    level = _Level.first(min_bytes, shard_bytes)
    if passage_words is None:
        return _process_repeats(rows, level, build_report, schema)
    passages = PassageSearch(
        passage_words, _SHARDS_PER_BUCKET * shard_bytes // _KEY_BYTES
    )
    return _process_repeats(
        rows,
        level,
        build_report,
        f"{schema}, passages {_RANGES_TYPE}",
        passages=passages,
    )


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    shard_bytes: int = SHARD_BYTES,
    spare: Callable[[bytes, int, int], bool] = lambda text, start, stop: False,
    appeal: SpanExemption | None = None,
) -> DataFrame:
    """Remove the spans found by `find_repeats` from each document, preserving all columns.

    A character that partially overlaps a removed span is removed entirely. Documents left blank
    are dropped, while those that were already null or blank are unchanged. A maximal span is kept
    if `appeal` exempts it or `spare` returns true for its text's bytes, start and stop.
    """

    def remove_spans(rows: pa.Table, spans: pa.ListArray) -> Columns:
        texts = rows["text"].cast(pa.large_binary()).to_pylist()
        keep_mask = np.ones(len(texts), bool)
        for row, row_spans in enumerate(spans.to_pylist()):
            if to_remove := [
                span
                for span in row_spans
                if not spare(texts[row], span["start"], span["stop"])
            ]:
                deduped = "".join(
                    part.decode(errors="ignore")
                    for part in _slices_outside_spans(texts[row], to_remove)
                )
                texts[row], keep_mask[row] = deduped.encode(), bool(deduped.strip())
        column = pa.array(texts, pa.binary()).view(pa.string())
        return {
            "text": column.filter(keep_mask),
            "rest": rows["rest"].filter(keep_mask),
        }

    without_text = F.struct("*").withField("text", F.lit("")).alias("rest")
    rows = docs.select(F.col("text").cast("string"), without_text)
    deduped_df = _process_repeats(
        rows, _Level.first(min_bytes, shard_bytes), remove_spans, rows.schema, appeal
    )
    full_row = F.col("rest").withField("text", F.col("text")).alias("row")
    return deduped_df.select(full_row).select("row.*")


def count_whole_words(text: bytes, start: int, stop: int) -> int:
    """Count the words fully contained in a span, using ASCII whitespace as the delimiter."""
    before = text[start - 1 : start] or b" "
    after = text[stop : stop + 1] or b" "
    return len(re.findall(rb"\s\S+(?=\s)", before + text[start:stop] + after))


def _slices_outside_spans(text: bytes, spans: list[dict]) -> list[bytes]:
    starts = [0, *(span["stop"] for span in spans)]
    stops = [*(span["start"] for span in spans), len(text)]
    return [text[start:stop] for start, stop in zip(starts, stops)]


@dataclass(frozen=True)
class _Level:
    """Sizes for one search level. Anchor lengths after the first are used for skewed anchors."""

    width: int
    shard_bytes: int
    anchor_lengths: tuple[int, ...]

    @classmethod
    def first(cls, width: int, shard_bytes: int) -> "_Level":
        if not 2 <= width <= shard_bytes:
            raise ValueError("min_bytes must lie between 2 and shard_bytes.")
        return cls(
            width, shard_bytes, (math.ceil(width / 4), width - width // 12, width)
        )

    @property
    def sort_bytes(self) -> int:
        """Input bytes per suffix array, sized so that its working arrays fit in the CPU cache."""
        return max(self.width, self.shard_bytes // _SORTS_PER_SHARD)

    @property
    def bucket_excerpts(self) -> int:
        """The number of excerpts of typical length that fit in a bucket."""
        typical_length = self.width + (self.width - self.anchor_lengths[0]) // 2
        return max(64, _SHARDS_PER_BUCKET * self.shard_bytes // typical_length)


def _process_repeats(
    rows: DataFrame,
    level: _Level,
    finaliser: _ShardFinaliser,
    schema: str | StructType,
    appeal: SpanExemption | None = None,
    passages: PassageSearch | None = None,
) -> DataFrame:
    """Apply `finaliser` to each shard's rows and repeated spans, adding `passages` if requested."""

    def summarise(table: pa.Table) -> Columns:
        return {
            **_summarise_shard(level, table),
            **(passages.summarise(table) if passages else {}),
        }

    summary_schema = (
        f"{_SHARD_SUMMARY_SCHEMA}, {PASSAGE_SUMMARY_SCHEMA}"
        if passages
        else _SHARD_SUMMARY_SCHEMA
    )
    shards = store_shards(rows, level.shard_bytes, summarise, summary_schema)
    output_schema = arrow_schema(schema)
    drops_documents = appeal is not None and appeal.drops_document

    def finalise_shard(shard: pa.Table, matches: pa.Table) -> pa.Table:
        table = read_shard(shard)
        offsets = Texts.of(table["text"]).offsets
        spans = _shard_spans(shard, offsets, matches)
        if passages:
            passage_spans = _merge_spans(
                offsets, *passages.locate(table, matches), upheld=[]
            )
            table = table.append_column("passages", passage_spans)
        if drops_documents:
            keep_mask = np.ones(len(table), bool)
            exempt_starts = matches["upheld"].drop_null().to_numpy()
            keep_mask[np.searchsorted(offsets, exempt_starts, "right") - 1] = False
            table = table.filter(keep_mask)
            spans = spans.filter(keep_mask)
        return pa.table(finaliser(table, spans), output_schema)

    matches = _find_cross_shard_repeats(shards, level)
    if appeal:
        # Both consumers of the matches reuse this shuffle, so the buckets are merged only once.
        matches = matches.repartition("shard")
        matches = union_all([matches, _find_exempt_spans(shards, matches, appeal)])
    if passages:
        matches = union_all(
            [matches, passages.matches(shards, _group_by_shard(shards))]
        )
    return (
        _group_by_shard(shards)
        .cogroup(matches.groupBy("shard"))
        .applyInArrow(finalise_shard, schema)
    )


def _shard_spans(
    shard: pa.Table, offsets: np.ndarray, matches: pa.Table
) -> pa.ListArray:
    """Return each text's maximal spans, excluding those whose start is in `matches["upheld"]`."""
    exempt_starts = []
    if "upheld" in matches.column_names:
        exempt_starts = matches["upheld"].drop_null().to_numpy()
    matches = matches.select(["start", "stop"]).drop_null()
    starts, stops = (
        np.concatenate([shard[f"{bound}s"][0].values, matches[bound]])
        for bound in ("start", "stop")
    )
    return _merge_spans(offsets, starts, stops, exempt_starts)


def _find_exempt_spans(
    shards: DataFrame, matches: DataFrame, appeal: SpanExemption
) -> DataFrame:
    """Return each exempt span's `shard`, and its start offset in that shard as `upheld`."""
    schema = "shard long, upheld long, piece int, pieces int, text string"
    output_schema = arrow_schema(schema)
    extract_pieces = appeal.pieces

    def list_pieces(shard: pa.Table, matches: pa.Table) -> pa.Table:
        column, records = read_shard(shard)["text"], []
        offsets = Texts.of(column).offsets
        texts = column.cast(pa.large_binary()).to_pylist()
        for row, spans in enumerate(_shard_spans(shard, offsets, matches).to_pylist()):
            for span in spans:
                pieces = extract_pieces(texts[row], span["start"], span["stop"])
                span_key = shard["stored"][0].as_py(), int(offsets[row]) + span["start"]
                records += [
                    (*span_key, i, len(pieces), piece) for i, piece in enumerate(pieces)
                ]
        return pa.Table.from_pylist(
            [dict(zip(output_schema.names, row)) for row in records], output_schema
        )

    pieces = (
        _group_by_shard(shards)
        .cogroup(matches.groupBy("shard"))
        .applyInArrow(list_pieces, schema)
    )
    # Shuffle reuse means the pieces are computed once, even if the check scans them repeatedly.
    passing_pieces = appeal.passing(pieces.repartition("shard", "upheld"))
    pass_counts = passing_pieces.groupBy("shard", "upheld", "pieces").count()
    return pass_counts.where("count = pieces").select("shard", "upheld")


def _group_by_shard(shards: DataFrame) -> GroupedData:
    """Group stored shards by id, with a fixed projection so that all steps reuse one shuffle."""
    return shards.selectExpr("shard AS stored", "rows", "starts", "stops").groupBy(
        "stored"
    )


def _explode_anchor_runs(shards: DataFrame) -> DataFrame:
    return shards.selectExpr("shard", "inline(arrays_zip(anchor, first, windows))")


def _summarise_shard(level: _Level, rows: pa.Table) -> Columns:
    """Return the spans repeated within a shard and its runs of windows that share an anchor."""
    texts = Texts.of(rows["text"])
    is_repeated = np.zeros(len(texts.data), bool)
    anchor_runs = [np.empty((3, 0), np.int64)]
    for distinct, repeated in sort_shard_windows(texts, level.width, level.sort_bytes):
        is_repeated[repeated] = True
        start = distinct.min()
        data = texts.data[start : distinct.max() + level.width]
        anchors = _compute_minimizers(data, level.anchor_lengths[0], level.width)
        is_distinct = np.zeros(len(anchors), bool)
        is_distinct[distinct - start] = True
        bounds = np.flatnonzero(run_boundaries(anchors) | run_boundaries(is_distinct))
        runs = np.stack([anchors[bounds[:-1]], bounds[:-1] + start, np.diff(bounds)])
        anchor_runs.append(runs[:, is_distinct[bounds[:-1]]])
    starts, stops = true_runs(is_repeated)
    anchor, first, windows = np.ascontiguousarray(np.concatenate(anchor_runs, axis=1))
    offsets = dict(
        starts=starts, stops=stops + level.width - 1, first=first, windows=windows
    )
    return {"anchor": anchor} | {
        name: values.astype(np.int32) for name, values in offsets.items()
    }


def _find_cross_shard_repeats(shards: DataFrame, level: _Level) -> DataFrame:
    """Find the spans (`shard`, `start`, `stop`) whose windows also occur in another shard."""
    shared_anchors = materialize(
        _explode_anchor_runs(shards).groupBy("anchor").count().where("count > 1")
    )
    is_skewed = F.col("count") > level.bucket_excerpts
    totals = dict(shared_anchors.groupBy(is_skewed).agg(F.sum("count")).collect())
    # A full-width anchor identifies a single string, which still repeats in each salted group.
    if True not in totals or len(level.anchor_lengths) == 1:
        return _merge(
            _extract_excerpts(shards, shared_anchors, level),
            level,
            sum(totals.values()),
        )

    next_level = replace(level, anchor_lengths=level.anchor_lengths[1:])
    # Materialize the skewed anchors so Spark knows their size and broadcasts them if they fit.
    skewed_excerpts = _extract_excerpts(
        shards, materialize(shared_anchors.where(is_skewed)), level
    )
    excerpt_spans = _process_repeats(
        skewed_excerpts.repartition("route")
        .sortWithinPartitions("route")
        .drop("route", "windows"),
        next_level,
        lambda rows, spans: {
            "shard": rows["shard"],
            "first": rows["first"],
            "spans": spans,
        },
        f"shard long, first int, {_SPANS_SCHEMA}",
    )
    skewed_matches = excerpt_spans.selectExpr(
        "shard", "first", "inline(spans)"
    ).selectExpr("shard", "first + start AS start", "first + stop AS stop")
    unskewed_excerpts = _extract_excerpts(
        shards, shared_anchors.where(~is_skewed), level
    )
    return _merge(unskewed_excerpts, level, totals.get(False, 0)).union(skewed_matches)


def _extract_excerpts(
    shards: DataFrame, anchor_counts: DataFrame, level: _Level
) -> DataFrame:
    """Return the window runs for the given anchors, with `text` and a partition key, `route`."""
    width = level.width

    def add_excerpt_text(shard: pa.Table, runs: pa.Table) -> pa.Table:
        data = Texts.of(read_shard(shard)["text"]).data
        ranges = zip(runs["first"].to_pylist(), runs["windows"].to_pylist())
        texts = [
            data[first : first + windows + width - 1].tobytes()
            for first, windows in ranges
        ]
        return runs.append_column("text", pa.array(texts, pa.binary()))

    n_salts = F.greatest(F.floor(F.col("count") / level.bucket_excerpts), F.lit(1))
    candidate_runs = lookup(
        _explode_anchor_runs(shards), anchor_counts, ["anchor"], "inner"
    ).select(
        *("shard", "first", "windows"),
        F.xxhash64("anchor", F.pmod(F.xxhash64("shard", "first"), n_salts)).alias(
            "route"
        ),
    )
    schema = f"{candidate_runs.schema.toDDL()}, text binary"
    return (
        _group_by_shard(shards)
        .cogroup(candidate_runs.groupBy("shard"))
        .applyInArrow(add_excerpt_text, schema)
    )


def _merge(excerpts: DataFrame, level: _Level, count: int) -> DataFrame:
    """Partition `count` excerpts into buckets by `route` and find the repeated spans in each."""

    def merge_bucket(bucket: pa.Table) -> pa.Table:
        duplicates, candidates = _split_duplicate_excerpts(bucket)
        first = duplicates["first"].to_numpy().astype(np.int64)
        duplicate_spans = {
            "start": first,
            "stop": first + np.diff(Texts.of(duplicates["text"]).offsets),
        }
        texts = Texts.of(candidates["text"])
        starts, stops = true_runs(
            repeated_windows(texts, level.width, level.sort_bytes)
        )
        excerpt_idx = np.searchsorted(texts.offsets, starts, "right") - 1
        shift = candidates["first"].to_numpy()[excerpt_idx] - texts.offsets[excerpt_idx]
        spans = {"start": starts + shift, "stop": stops + level.width - 1 + shift}
        merged = pa.table({"shard": candidates["shard"].take(excerpt_idx), **spans})
        return pa.concat_tables(
            [pa.table({"shard": duplicates["shard"], **duplicate_spans}), merged]
        )

    bucket = F.pmod("route", F.lit(count // level.bucket_excerpts + 1)).alias("bucket")
    buckets = excerpts.select(bucket, "route", "shard", "first", "text").groupBy(
        "bucket"
    )
    return buckets.applyInArrow(merge_bucket, "shard long, start long, stop long")


def _split_duplicate_excerpts(bucket: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Return exact duplicates, and the distinct excerpts of routes with any non-duplicate."""
    text_codes = bucket["text"].combine_chunks().dictionary_encode().indices.to_numpy()
    _, distinct_idx, counts = np.unique(
        text_codes, return_index=True, return_counts=True
    )
    is_duplicate = counts[text_codes] > 1
    routes = bucket["route"].to_numpy()
    candidate_idx = distinct_idx[np.isin(routes[distinct_idx], routes[~is_duplicate])]
    return bucket.filter(is_duplicate), bucket.take(candidate_idx)


def _compute_minimizers(data: np.ndarray, length: int, width: int) -> np.ndarray:
    """Return the minimum hash over the `length`-byte substrings of each window."""
    prefix_bytes = min(length, 8)
    hashes = mix(
        uint64_windows(data)[: len(data) - prefix_bytes + 1] << 64 - 8 * prefix_bytes
    )
    hashes = widen_windows(
        hashes,
        prefix_bytes,
        length,
        lambda head, tail: extend_hashes(head ^ head >> 29, tail),
    )
    return widen_windows(hashes.view(np.int64), 1, width - length + 1, np.minimum)


def _merge_spans(
    offsets: np.ndarray, starts: np.ndarray, stops: np.ndarray, upheld: Sequence[int]
) -> pa.ListArray:
    """Merge overlapping or adjacent spans per text, then drop those whose start is in `upheld`."""
    order = np.argsort(starts)
    starts = starts[order]
    stops = np.maximum.accumulate(stops[order])
    text_idx = np.searchsorted(offsets, starts, "right") - 1
    is_boundary = run_boundaries(text_idx)
    is_boundary[1:-1] |= starts[1:] > stops[:-1]
    merged = np.stack(
        [text_idx[is_boundary[:-1]], starts[is_boundary[:-1]], stops[is_boundary[1:]]]
    )
    text_idx, starts, stops = merged[:, ~np.isin(merged[1], upheld)]
    return build_struct_lists(
        np.searchsorted(text_idx, np.arange(len(offsets))),
        start=starts - offsets[text_idx],
        stop=stops - offsets[text_idx],
    )
