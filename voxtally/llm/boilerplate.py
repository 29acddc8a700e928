"""Extract the main text of web pages by removing content repeated across pages of the same host.

A host's pages are concatenated into one token stream. In its suffix array, suffixes that share their first
``min_repeat`` tokens form a contiguous interval. The number of distinct pages in an interval is that n-gram's
page frequency, and a longer repeat is a chain of such n-grams. Paragraphs covered by repeats are boilerplate.

Hosts are skewed (one may hold a third of a crawl), so a partial suffix array is built per block of pages and the
interval counts are merged through ``tallies``. Counts are host-wide regardless of how the pages are partitioned.
A second aggregation round counts each repeat by markup position to distinguish templates from quotations.
"""

from collections import Counter
from collections.abc import Generator, Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxtally.llm.corpus import text_or_empty
from voxtally.llm.html_tokens import Page, Paragraph, Zone
from voxtally.llm.tallies import SUM, AggregationRequest, map_blocks
from voxtally.llm.words import (
    Words,
    combine_hashes,
    run_starts,
    split_batches,
    window_hashes,
)
from voxtally.sources.shipping import ship_package
from voxtally.sources.tables import require_columns

# Inside an article, a repeat is template text if this many pages have it in the same position, regardless of host size.
MIN_TEMPLATE_PAGES = 5
# Higher threshold for repeats with the same markup as the prose, since a few articles begin or end alike by chance.
MIN_PROSE_TEMPLATE_PAGES = 20

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]+)"
_BATCH_BYTES = 2**21
# A page with a smaller fraction of unique text may be a near-duplicate, whose repeats are the article itself.
_MIN_UNIQUE_FRACTION = 1 / 3
# A template paragraph appears on the same side of the text on at least this fraction of its pages.
_MIN_CONSISTENT_FRACTION = 0.9
# Shorter lines, such as a date or a page number, do not reliably mark the article's boundaries.
_MIN_PROSE_WORDS = 8
_BEFORE, _AMID, _AFTER = range(3)


class _RepeatedParagraph(NamedTuple):
    """A repeated paragraph, with a hash of its repeated words and its ``side`` relative to the page's unique text.

    ``like_prose`` means it shares that text's markup context. ``framing`` means the page has enough unique text
    to count as evidence of a template.
    """

    page: int
    paragraph: Paragraph
    wording: int
    side: int
    like_prose: bool
    framing: bool


def extract_main_text(pages: DataFrame, min_repeat: int = 8) -> DataFrame:
    """Return ``page_id``, ``url``, main ``text`` and ``n_repeated`` (paragraphs removed as repeats) per input row.

    A repeat is at least ``min_repeat`` tokens (words and block tags) long. Boilerplate that is not repeated, such
    as reader comments or the menu of a host's only page, is removed if the markup identifies it. Character
    references are decoded, whitespace within a paragraph is collapsed, and paragraphs are joined with newlines.

    Null or empty HTML yields empty text, and pages are never truncated. A page without a host in its ``url`` is
    not compared with other pages. Each page retains its least repeated text, so duplicate pages and duplicate
    rows keep their article. Other columns are ignored, and empty input returns no rows.
    """
    require_columns(pages, ["page_id", "url", "html"])
    ship_package(pages.sparkSession)
    html = F.make_valid_utf8(text_or_empty("html"))
    host = F.nullif(F.lower(F.regexp_extract("url", _HOST_PATTERN, 1)), F.lit(""))
    site = F.xxhash64(F.coalesce(host, html)).alias("site")
    input_df = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        site,
        html.alias("text"),
    )
    tokenized_df = input_df.mapInArrow(
        _tokenize, "page_id long, url string, site long, text string, paragraphs binary"
    )
    block_fn = partial(_extract_block, min_repeat=min_repeat)
    return map_blocks(
        tokenized_df,
        block_fn,
        [SUM, SUM],
        "page_id long, url string, text string, n_repeated long",
    )


def _tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _BATCH_BYTES):
        token_streams, paragraphs = [], []
        for page in map(Page, batch["text"].to_pylist()):
            token_streams.append(" ".join(page.tokens))
            paragraphs.append(np.array(page.paragraphs, np.int32).tobytes())
        tokenized = batch.drop_columns("text").append_column(
            "text", pa.array(token_streams, pa.string())
        )
        yield tokenized.append_column("paragraphs", pa.array(paragraphs, pa.binary()))


def build_suffix_array(
    symbols: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``depth`` symbols using prefix doubling.

    Returns the suffix array and a mask of entries whose common prefix with the previous one is shorter than ``depth``.
    """
    keys, prefix_len = symbols, 1
    while True:
        suffix_array = np.argsort(keys)
        boundaries = run_starts(keys[suffix_array])
        if prefix_len == depth:
            return suffix_array, boundaries
        step = min(prefix_len, depth - prefix_len)
        ranks = np.zeros(len(symbols) + step, np.int64)
        ranks[suffix_array] = np.cumsum(boundaries)
        keys = ranks[:-step] * len(ranks) + ranks[step:]
        prefix_len = prefix_len + step


def _select_suffixes_to_merge(
    words: Words, symbols: np.ndarray, width: int
) -> np.ndarray:
    """Return a mask of the suffixes whose intervals are merged across blocks.

    A suffix is selected if its first ``width`` tokens begin or end with a tag or with their minimum symbol.
    This selection is content-defined and dense enough to cover a repeat.
    """
    first = words.window_starts(width)
    last = first + width - 1
    window_min = symbols.copy()
    for shift in range(1, min(width, len(symbols))):
        np.minimum(window_min[:-shift], symbols[shift:], out=window_min[:-shift])
    is_tag = words.data[words.starts] == ord("<")
    selected = np.zeros(len(symbols), bool)
    selected[first] = (
        is_tag[first]
        | is_tag[last]
        | (np.minimum(symbols[first], symbols[last]) == window_min[first])
    )
    return selected


def _extract_block(
    block: pa.Table, min_repeat: int
) -> Generator[AggregationRequest, np.ndarray, dict]:
    words = Words.of(block["text"])
    sites = block["site"].to_numpy().view(np.uint64)
    page_indices = words.owners()
    # Salt token hashes by host so that the block's suffix array acts as a separate suffix array per host.
    symbols = combine_hashes(sites[page_indices], words.hashes())
    suffix_array, boundaries = build_suffix_array(symbols, min_repeat)
    merge_mask = _select_suffixes_to_merge(words, symbols, min_repeat)[suffix_array]
    suffixes = suffix_array[merge_mask]
    interval_starts = run_starts(np.cumsum(boundaries)[merge_mask])
    intervals = np.cumsum(interval_starts) - 1
    interval_page_keys = np.sort(intervals * len(block) + page_indices[suffixes])
    local_page_counts = np.bincount(
        interval_page_keys[run_starts(interval_page_keys)] // len(block)
    )
    ngram_hashes = window_hashes(symbols, min_repeat)[suffixes[interval_starts]]
    totals = yield AggregationRequest(
        np.append(ngram_hashes, sites),
        np.append(local_page_counts, np.ones(len(block), np.int64)),
    )

    token_freqs = np.ones(len(symbols), np.int64)
    suffix_freqs = totals[intervals]
    for shift in range(min_repeat):
        token_freqs[suffixes + shift] = np.maximum(
            token_freqs[suffixes + shift], suffix_freqs
        )
    candidates = []
    repeats = []
    site_page_counts = totals[len(ngram_hashes) :]
    for page_idx, (token_offset, packed) in enumerate(
        zip(words.bounds, block["paragraphs"].to_pylist())
    ):
        fields = (
            np.frombuffer(packed, np.int32)
            .reshape(-1, len(Paragraph._fields))
            .astype(np.int64)
        )
        fields[:, :2] += token_offset
        paragraph_freqs = _compute_paragraph_frequencies(
            [Paragraph(*row) for row in fields.tolist()], token_freqs
        )
        remaining = _drop_site_wide_paragraphs(
            paragraph_freqs, site_page_counts[page_idx]
        )
        candidates.append((remaining, len(paragraph_freqs)))
        repeats += _find_repeated_paragraphs(page_idx, remaining, symbols, token_freqs)
    template = yield from _detect_template(repeats)

    texts, n_repeated = [], []
    for paragraph_freqs, n_paragraphs in candidates:
        main_paragraphs = _select_main_paragraphs(paragraph_freqs, template)
        spans = (
            words.data[words.starts[para.start] : words.ends[para.end - 1]]
            for para in main_paragraphs
        )
        texts.append(b"\n".join(spans).decode())
        n_repeated.append(n_paragraphs - len(main_paragraphs))
    return {
        "page_id": block["page_id"],
        "url": block["url"],
        "text": texts,
        "n_repeated": n_repeated,
    }


def _compute_paragraph_frequencies(
    paragraphs: Sequence[Paragraph], token_freqs: np.ndarray
) -> dict[Paragraph, int]:
    """Return the page frequency of each paragraph in the page's highest-ranked zone.

    ``token_freqs`` is the number of pages that repeat each token; a paragraph's frequency is the median of its tokens'.
    """
    zone = max((para.zone for para in paragraphs), default=None)
    return {
        para: int(
            np.sort(token_freqs[para.start : para.end])[
                (para.end - para.start - 1) // 2
            ]
        )
        for para in paragraphs
        if para.zone == zone
    }


def _drop_site_wide_paragraphs(
    paragraph_freqs: dict[Paragraph, int], n_site_pages: int
) -> dict[Paragraph, int]:
    """Drop paragraphs repeated on most of the host's pages, which are boilerplate regardless of position."""
    max_freq = max(min(paragraph_freqs.values(), default=1), int(n_site_pages) // 2)
    return {
        para: freq
        for para, freq in paragraph_freqs.items()
        if freq <= max_freq or (para.zone == Zone.ARTICLE and freq < MIN_TEMPLATE_PAGES)
    }


def _find_article(paragraphs: Sequence[Paragraph]) -> Sequence[Paragraph]:
    """Return the paragraphs marked up as the article, falling back to the container with the most text."""
    if paragraphs[0].zone == Zone.ARTICLE:
        return paragraphs
    token_counts = Counter()
    for para in paragraphs:
        token_counts[para.container] += _count_content_tokens(para)
    largest_container = max(token_counts, key=token_counts.get)
    return [para for para in paragraphs if para.container == largest_container]


def _count_content_tokens(paragraph: Paragraph) -> int:
    return 0 if paragraph.mostly_links else paragraph.end - paragraph.start


def _find_repeated_paragraphs(
    page_idx: int,
    paragraph_freqs: dict[Paragraph, int],
    symbols: np.ndarray,
    token_freqs: np.ndarray,
) -> Iterator[_RepeatedParagraph]:
    """Yield paragraphs frequent enough to be template text, with their position relative to the page's unique text."""
    repeated = [
        para
        for para, freq in paragraph_freqs.items()
        if freq >= MIN_TEMPLATE_PAGES and not para.cited
    ]
    if not repeated:
        return
    min_freq = min(paragraph_freqs.values())
    unique = [
        para
        for para, freq in paragraph_freqs.items()
        if freq < MIN_TEMPLATE_PAGES or freq == min_freq
    ]
    min_unique_tokens = _MIN_UNIQUE_FRACTION * sum(
        map(_count_content_tokens, _find_article(list(paragraph_freqs)))
    )
    has_unique_text = (
        min_freq < MIN_TEMPLATE_PAGES
        and sum(map(_count_content_tokens, unique)) >= min_unique_tokens
    )
    uncited = [para for para in unique if not para.cited] or repeated
    prose = [
        para for para in uncited if _count_content_tokens(para) >= _MIN_PROSE_WORDS
    ] or uncited
    prose_contexts = {para.setting for para in prose}
    for para in repeated:
        span = slice(para.start, para.end)
        text_hash = symbols[span][token_freqs[span] >= MIN_TEMPLATE_PAGES].sum()
        side = (
            _BEFORE
            if para.start < prose[0].start
            else _AFTER if para.start > prose[-1].start else _AMID
        )
        yield _RepeatedParagraph(
            page_idx,
            para,
            text_hash,
            side,
            para.setting in prose_contexts,
            has_unique_text,
        )


def _detect_template(
    repeats: Sequence[_RepeatedParagraph],
) -> Generator[AggregationRequest, np.ndarray, set[Paragraph]]:
    """Return the repeats that enough pages have in the same markup context and on the same side of their text.

    A repeat marked up like the article's prose is treated as a quotation if it lies within it or its side varies.
    """
    rows = [
        (page_idx, paragraph.setting, *rest) for page_idx, paragraph, *rest in repeats
    ]
    page_indices, contexts, text_hashes, sides, like_prose, has_unique_text = (
        np.array(rows, np.uint64).reshape(-1, 6).T
    )
    context_keys = combine_hashes(text_hashes, contexts)
    position_keys = combine_hashes(context_keys, sides)
    keys = np.concatenate(
        [context_keys, position_keys, combine_hashes(position_keys, like_prose)]
    )
    # Count each page once per key, even if it contains the paragraph several times.
    counts = np.zeros(len(keys), np.int64)
    counts[
        np.unique(combine_hashes(keys, np.tile(page_indices, 3)), return_index=True)[1]
    ] = 1
    counts[2 * len(repeats) :] *= has_unique_text > 0
    totals = yield AggregationRequest(keys, counts)
    return {
        repeat.paragraph
        for repeat, context_count, position_count, support in zip(
            repeats, *totals.reshape(3, len(repeats))
        )
        if support
        >= (MIN_PROSE_TEMPLATE_PAGES if repeat.like_prose else MIN_TEMPLATE_PAGES)
        and not (
            repeat.like_prose
            and (
                repeat.side == _AMID
                or position_count < _MIN_CONSISTENT_FRACTION * context_count
            )
        )
    }


def _select_main_paragraphs(
    paragraph_freqs: dict[Paragraph, int], template: set[Paragraph]
) -> list[Paragraph]:
    """Return the article without template text, plus the page's least repeated non-link paragraphs outside it."""
    if not paragraph_freqs:
        return []
    min_freq = min(paragraph_freqs.values())
    candidates = [
        para
        for para, freq in paragraph_freqs.items()
        if freq == min_freq or para not in template
    ]
    article = set(_find_article(candidates))
    return [
        para
        for para in candidates
        if para in article
        or (paragraph_freqs[para] == min_freq and not para.mostly_links)
    ]
