"""Extract the main text of web pages by removing boilerplate shared across a host's pages.

Each page is tokenized into a stream of words and block-level tags. A host's streams are
concatenated, and a suffix array finds the long substrings that many distinct pages share. The words
that they cover are boilerplate, and the unique runs between them are the main text.

A large host is split into shards, each with its own suffix array. Each shard emits as candidates
the substrings that reach half its proportional share of the page threshold. This has no false
negatives, and few candidates survive aggregation across shards. A second pass counts those exactly,
so the shard size doesn't affect the result.

Every visible block is searched. Words with digits are excluded from the streams, so that pages
which differ only in counters and dates are deduplicated, and templates match regardless of numbers.

Repetition can't detect boilerplate that differs on every page, such as ads and reader comments, or
any boilerplate on a single-page host. In those cases the markup serves as a hint, but the unique
runs determine where the page's main content is.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscan.llm.batches import (
    Batches,
    Words,
    to_binary_array,
    hash_strings,
    combine_hashes,
    lengths_to_offsets,
    get_bytes_and_offsets,
    rebatch_by_bytes,
    expand_run_lengths,
)
from cohortscan.llm.corpus import sanitize_text
from cohortscan.llm.markup import BlockContext, get_main_content_mask, iter_text_blocks
from cohortscan.llm.suffix_array import build_lcp_array, build_suffix_array
from cohortscan.operators.joins import lookup_join
from cohortscan.sources.scratch import materialize

_HOST_SQL = r"""lower(coalesce(regexp_extract(
    url, r'^\s*(?:[A-Za-z][\w+.-]*:)?(?://)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)'), '')) AS host"""
# Content marked up as an article is counted separately from the rest of a host's content.
_GROUP_KEYS = ["host", "marked", "needed"]
# Two words' hashes collide once in 17 million times, and a repeat needs several matches in a row.
_SYMBOL_BYTES = 3


@dataclass(frozen=True)
class BoilerplateConfig:
    """Thresholds for boilerplate detection.

    A repeated substring is boilerplate if it has at least ``min_tokens`` tokens and occurs on at
    least ``min_pages`` distinct pages and ``min_share`` of the host's pages. Articles quote one
    another, so the stricter ``article_`` thresholds apply within article markup. Boilerplate is
    removed where it covers a whole block, or a run of at least ``min_run`` words within a block.
    If ``trust_markup`` is false, only repetition is used.
    """

    min_tokens: int = 8
    min_run: int = 10
    min_pages: int = 3
    min_share: float = 0.01
    article_min_pages: int = 8
    article_min_share: float = 0.6
    trust_markup: bool = True
    shard_bytes: int = 4 << 20


class _Streams(NamedTuple):
    """The concatenated tokens of many pages. Segments alternate between tags and a block's words.

    Each page has two streams: the blocks outside its article markup, followed by those inside.

    Attributes:
        places, blocks: Each block's markup context, and the offset of each page's first block.
        members, symbols: The indices of the tokens in the streams, and their hashes.
        lengths: The number of tokens in each stream.
    """

    tokens: Words
    places: list[BlockContext]
    blocks: np.ndarray
    members: np.ndarray
    symbols: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, pages: pa.StringArray, trust_markup: bool) -> "_Streams":
        segments, contexts, block_offsets = [], [], [0]
        for html in pages.to_pylist():
            for context, *tags_and_text in iter_text_blocks(html):
                contexts.append(context)
                segments += tags_and_text
            block_offsets.append(len(contexts))
        in_article = np.array(
            [trust_markup and ctx.eligible and ctx.zone for ctx in contexts], bool
        )
        tokens = Words.of(pa.array(segments, pa.string()))
        vocab, codes = tokens.encoded()
        has_digit = np.array(pc.match_substring_regex(vocab, "[0-9]"), bool)
        token_indices = np.flatnonzero(~has_digit[codes] | (tokens.row % 2 == 0))
        stream_ids = (2 * expand_run_lengths(np.diff(block_offsets))[0] + in_article)[
            tokens.row[token_indices] // 2
        ]
        token_indices = token_indices[stream_ids.argsort(kind="stable")]
        symbols = (hash_strings(vocab) >> 64 - 8 * _SYMBOL_BYTES).astype("<u4")[
            codes[token_indices]
        ]
        lengths = np.bincount(stream_ids, minlength=2 * len(pages))
        return cls(
            tokens, contexts, np.array(block_offsets), token_indices, symbols, lengths
        )


def _hash_substrings(
    symbols: np.ndarray, lengths: np.ndarray, in_article, width: int
) -> np.ndarray:
    """Hash each sliding window of ``width`` symbols, returning 0 where it overruns its stream."""
    stream_ids, positions = expand_run_lengths(lengths)
    padded = np.append(symbols, np.zeros(width, symbols.dtype))
    keys = np.broadcast_to(in_article, len(lengths)).astype(np.uint64)[stream_ids]
    for start in range(0, width, 2):
        packed = np.zeros(len(symbols), np.uint64)
        for offset in range(start, min(start + 2, width)):
            packed = packed << 32 | padded[offset : offset + len(symbols)]
        keys = combine_hashes(keys, packed)
    return np.where(positions + width <= lengths[stream_ids], keys.view(np.int64), 0)


def _find_known_key_indices(keys: np.ndarray, known_keys: np.ndarray) -> np.ndarray:
    """Return the indices of the ``keys`` found in ``known_keys``, which must be sorted and non-empty."""
    return np.flatnonzero(known_keys[known_keys[:-1].searchsorted(keys)] == keys)


def _count_distinct_pages(
    substring_ids: np.ndarray, page_ids: np.ndarray
) -> np.ndarray:
    """Count the distinct pages containing each substring. Substring ids start at 0."""
    pairs = np.sort(substring_ids << 32 | page_ids)
    return np.bincount(pairs[np.diff(pairs, prepend=-1) > 0] >> 32)


def _concatenate_streams(streams: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = get_bytes_and_offsets(streams.values)
    padded = np.pad(data.reshape(-1, _SYMBOL_BYTES), ((0, 0), (0, 4 - _SYMBOL_BYTES)))
    return padded.ravel().view("<u4"), np.diff(offsets) // _SYMBOL_BYTES


def _tokenize(repeats: BoilerplateConfig, batches: Batches) -> Batches:
    for batch in rebatch_by_bytes(batches, "html"):
        streams = _Streams.of(batch["html"], repeats.trust_markup)
        page_indices, in_article = np.divmod(np.arange(2 * len(batch)), 2)
        symbol_bytes = streams.symbols.view(np.uint8).reshape(-1, 4)[:, :_SYMBOL_BYTES]
        encoded = to_binary_array(
            symbol_bytes.ravel(), _SYMBOL_BYTES * lengths_to_offsets(streams.lengths)
        )
        yield pa.record_batch(
            {
                "host": batch["host"].take(page_indices),
                "marked": in_article == 1,
                "stream": encoded,
            }
        )


def _with_page_counts(shards: pa.RecordBatch, counts: list[tuple]) -> pa.RecordBatch:
    keys, page_counts = (
        pa.array(column, pa.list_(pa.int64())) for column in zip(*counts)
    )
    return (
        shards.select(_GROUP_KEYS)
        .append_column("keys", keys)
        .append_column("pages", page_counts)
    )


def _find_candidate_substrings(width: int, batches: Batches) -> Batches:
    """Yield each shard's substrings whose page count exceeds its ``quota``, with the excess."""
    for batch in batches:
        counts = []
        for in_article, quota, streams in zip(
            batch["marked"], batch["quota"], batch["streams"]
        ):
            symbols, lengths = _concatenate_streams(streams)
            keys = _hash_substrings(symbols, lengths, in_article.as_py(), width)
            suffixes = build_suffix_array(symbols, width)
            suffixes = suffixes[keys[suffixes] != 0]
            # Suffixes with a common prefix are adjacent in the suffix array.
            is_first = build_lcp_array(symbols, suffixes, width) < width
            excess = (
                _count_distinct_pages(
                    np.cumsum(is_first) - 1, expand_run_lengths(lengths)[0][suffixes]
                )
                - quota.as_py()
            )
            counts.append((keys[suffixes[is_first][excess > 0]], excess[excess > 0]))
        yield _with_page_counts(batch, counts)


def _count_candidate_pages(width: int, batches: Batches) -> Batches:
    """Count the pages in each shard that contain each of its host's candidate substrings."""
    for batch in batches:
        counts = []
        for in_article, candidates, streams in zip(
            batch["marked"], batch["keys"], batch["streams"]
        ):
            symbols, lengths = _concatenate_streams(streams)
            keys = _hash_substrings(symbols, lengths, in_article.as_py(), width)
            positions = _find_known_key_indices(keys, candidates.values.to_numpy())
            distinct_keys, substring_ids = np.unique(
                keys[positions], return_inverse=True
            )
            page_ids = lengths_to_offsets(lengths).searchsorted(positions, "right")
            counts.append(
                (distinct_keys, _count_distinct_pages(substring_ids, page_ids))
            )
        yield _with_page_counts(batch, counts)


def _find_frequent_keys(
    shards: DataFrame, count_fn: Callable, condition: str, group_cols: Sequence[str]
) -> DataFrame:
    """Collect, per group, the sorted ``keys`` whose summed page counts satisfy ``condition``.

    Each key occurs on a minimum share of the pages, so the average page length bounds a list's size.
    """
    schema = "host string, marked boolean, needed bigint, keys array<bigint>, pages array<bigint>"
    return materialize(
        shards.mapInArrow(count_fn, schema)
        .selectExpr(*_GROUP_KEYS, "inline(arrays_zip(keys, pages)) AS (key, pages)")
        .groupBy(*_GROUP_KEYS, "key")
        .agg(F.expr("sum(pages) AS pages"))
        .filter(condition)
        .groupBy(*group_cols)
        .agg(F.expr("sort_array(collect_list(key)) AS keys"))
    )


def _build_shards(pages: DataFrame, repeats: BoilerplateConfig) -> DataFrame:
    """Group each host's distinct streams into shards of bounded size. Duplicate pages count once."""
    n_shards_sql = f"1 + sum(octet_length(html)) div {repeats.shard_bytes} AS n_shards"
    shard_counts = materialize(pages.groupBy("host").agg(F.expr(n_shards_sql)))
    streams = pages.select("host", "html").mapInArrow(
        partial(_tokenize, repeats), "host string, marked boolean, stream binary"
    )
    return materialize(
        lookup_join(streams.filter("octet_length(stream) > 0"), shard_counts, "host")
        .groupBy("host", "marked", F.expr("pmod(xxhash64(stream), n_shards) AS shard"))
        .agg(F.expr("collect_set(stream) AS streams"))
        .selectExpr("host", "marked", "streams", "size(streams) AS n_pages"),
        compression="zstd",
    )


def _find_boilerplate_keys(pages: DataFrame, repeats: BoilerplateConfig) -> DataFrame:
    """Return the sorted hash ``keys`` of the boilerplate substrings for each ``host``."""
    shards = _build_shards(pages.filter("host != ''"), repeats)
    threshold_sql = f"""IF(marked,
        greatest({repeats.article_min_pages}, ceil({repeats.article_min_share} * total)),
        greatest({repeats.min_pages}, ceil({repeats.min_share} * total)))"""
    hosts = shards.groupBy("host", "marked").agg(F.expr("sum(n_pages) AS total"))
    hosts = hosts.selectExpr("*", f"bigint({threshold_sql}) AS needed").filter(
        "total >= needed"
    )
    shards = lookup_join(shards, materialize(hosts), ["host", "marked"])
    shards = shards.selectExpr("*", "needed * n_pages div (2 * total) AS quota")

    find_candidates, count_pages = (
        partial(fn, repeats.min_tokens)
        for fn in (_find_candidate_substrings, _count_candidate_pages)
    )
    candidates = _find_frequent_keys(
        shards, find_candidates, "2 * pages >= needed", ["host", "marked"]
    )
    with_candidates = lookup_join(shards, candidates, ["host", "marked"])
    return _find_frequent_keys(
        with_candidates, count_pages, "pages >= needed", ["host"]
    )


def _get_removal_mask(
    is_boilerplate: np.ndarray, tokens: Words, min_run: int
) -> np.ndarray:
    """Return the token indices of boilerplate runs that fill their block or reach ``min_run`` tokens.

    Other runs are kept, as they only border on repeated content.
    """
    positions = np.flatnonzero(is_boilerplate)
    segment_ids = tokens.row[positions]
    run_ids = np.cumsum(
        (np.diff(positions, prepend=-2) > 1) | (np.diff(segment_ids, prepend=-1) > 0)
    )
    return positions[
        np.bincount(run_ids)[run_ids]
        >= np.minimum(tokens.per_row[segment_ids], min_run)
    ]


def _get_boilerplate_mask(
    streams: _Streams, boilerplate_keys: pa.ListArray, width: int
) -> np.ndarray:
    """Return a mask of the tokens covered by a boilerplate substring.

    A token with digits is covered if the nearest words in its block all are.
    """
    tokens, lengths = streams.tokens, streams.lengths
    keys = _hash_substrings(
        streams.symbols, lengths, np.arange(len(lengths)) % 2, width
    )
    is_boilerplate = np.zeros(len(tokens.row) + 1, bool)
    is_numeric = np.ones(len(tokens.row), bool)
    for host_keys, (start, end) in zip(
        boilerplate_keys, pairwise(lengths_to_offsets(lengths)[::2])
    ):
        if host_keys.is_valid:
            positions = start + _find_known_key_indices(
                keys[start:end], host_keys.values.to_numpy()
            )
            is_boilerplate[streams.members[positions[:, None] + np.arange(width)]] = (
                True
            )
    is_numeric[streams.members] = False
    numeric_indices = np.flatnonzero(is_numeric)
    word_indices = np.append(np.flatnonzero(~is_numeric), -1)
    neighbours = word_indices[
        word_indices[:-1].searchsorted(numeric_indices) - [[1], [0]]
    ]
    in_block = (neighbours >= 0) & (
        tokens.row[neighbours] == tokens.row[numeric_indices]
    )
    is_boilerplate[numeric_indices] = in_block.any(0) & (
        is_boilerplate[neighbours] | ~in_block
    ).all(0)
    return is_boilerplate[:-1]


def _extract_main_texts(
    batch: pa.RecordBatch, repeats: BoilerplateConfig
) -> pa.StringArray:
    streams = _Streams.of(batch["html"], repeats.trust_markup)
    tokens = streams.tokens
    block_ids = streams.tokens.row // 2
    is_word = tokens.row % 2 == 1
    n_words = tokens.per_row[1::2]
    is_unique = is_word.copy()
    is_boilerplate = _get_boilerplate_mask(streams, batch["keys"], repeats.min_tokens)
    is_unique[_get_removal_mask(is_boilerplate, tokens, repeats.min_run)] = False
    n_unique = np.bincount(block_ids[is_unique], minlength=len(n_words))
    is_body, keep_whole = np.ones((2, len(n_words)), bool)
    for page in map(slice, streams.blocks, streams.blocks[1:]):
        if repeats.trust_markup:
            is_body[page] = get_main_content_mask(
                streams.places[page], n_unique[page].tolist()
            )
        n_remaining = n_unique[page] @ is_body[page]
        n_total = n_words[page] @ is_body[page]
        keep_whole[page] = n_remaining < min(repeats.min_run, n_total - n_remaining)
    keep_mask = is_body[block_ids] & np.where(keep_whole[block_ids], is_word, is_unique)
    offsets = lengths_to_offsets(keep_mask)[
        lengths_to_offsets(tokens.per_row)[2 * streams.blocks]
    ]
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, tokens.spelled.filter(keep_mask)), " "
    )


def _strip_boilerplate(repeats: BoilerplateConfig, batches: Batches) -> Batches:
    # Each row carries its host's keys, so batches are only split here and never merged.
    for sub_batch in (
        chunk for batch in batches for chunk in rebatch_by_bytes([batch], "html")
    ):
        yield sub_batch.select(["page_id", "url"]).append_column(
            "text", _extract_main_texts(sub_batch, repeats)
        )


def extract_text(
    pages: DataFrame, repeats: BoilerplateConfig = BoilerplateConfig()
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from each row's ``html``.

    Character references are decoded, and words and blocks are joined by single spaces. A page that
    is null, empty or entirely non-content markup has empty text. A page without a URL has no host,
    so it isn't compared with other pages. Empty input returns no rows.

    Duplicate pages don't make each other's text boilerplate, and pages that differ only in numbers
    count once. A body that is mostly repeated content, with fewer than ``min_run`` unique words, is
    treated as a near duplicate and kept intact.
    """
    rows = pages.select(
        F.expr("bigint(page_id) AS page_id"),
        F.expr("string(url) AS url"),
        sanitize_text("html"),
    ).selectExpr("*", _HOST_SQL)
    joined = lookup_join(rows, _find_boilerplate_keys(rows, repeats), "host", "left")
    return joined.mapInArrow(
        partial(_strip_boilerplate, repeats), "page_id bigint, url string, text string"
    )
