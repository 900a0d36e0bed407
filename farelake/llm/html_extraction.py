"""Extract the main text from HTML pages using per-host consensus.

Scoring a page in isolation can pick the wrong container, such as a long unlabelled sidebar next to a short article.
Pages on one host share templates, so each page votes for its best container path, and a second pass extracts the
text using the host's top-ranked paths.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    isnotnull,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from farelake.llm.batches import map_slices
from farelake.llm.documents import whole_text
from farelake.llm.html_blocks import Block, Path, page_blocks
from farelake.operators.joins import lookup_join
from farelake.sources.workspace import materialize

PATHS_PER_HOST = 3
MIN_VOTES = 2

# A container gets full credit for its own text and this fraction of its children's scores, so wrappers rank lower.
_INHERITED_WEIGHT = 0.3
# Penalize paths shared by many containers, which are more likely comments or teasers than an article.
_LIST_ITEMS, _LIST_WEIGHT = 3, 0.25
# Score multiplier for text inside an article element, applied again for text inside the headline's container.
_ARTICLE_WEIGHT = 4
# Expand a container to include a headline if that adds at most this fraction of extra text, all of it preceding.
_HEADLINE_COST = 0.25
_MENU_LINKS, _MENU_DENSITY = 3, 0.6
_PATH_SEPARATOR = ">"
_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*)"


def extract_main_text(pages: DataFrame, min_votes: int = MIN_VOTES) -> DataFrame:
    """Extract the article text from each row of ``pages`` (``page_id``, ``url``, ``html``).

    Returns one row per input row with ``page_id``, ``url``, ``text``, ``n_chars``, ``path`` (the container used)
    and ``by_consensus`` (whether the host's votes selected it). The text excludes menus, page headers, footers,
    sidebars, notices, ads, forms, scripts and comments. Character references are decoded, whitespace is collapsed,
    and each block becomes one line.

    A page with no host, or with none of its host's paths, falls back to its own best container. Null or empty HTML
    yields empty text. Duplicate rows each vote and each get a result, and ties between paths are broken by name.
    Pages are never truncated, other columns are ignored, and empty input returns no rows.

    The per-host paths are broadcast if their measured size is small enough; otherwise the join salts large hosts.
    """
    host = nullif(
        lower(regexp_extract(whole_text("url"), _HOST_PATTERN, 1)), lit("")
    ).alias("host")
    host_pages = pages.select(
        col("page_id").cast("long"), col("url").cast("string"), host, whole_text("html")
    )
    host_paths = materialize(select_host_paths(host_pages, min_votes))

    def extract_batch(batch: pa.RecordBatch) -> list:
        results = map(page_text, batch["html"].to_pylist(), batch["paths"].to_pylist())
        return [batch["page_id"], batch["url"], *zip(*results)]

    pages_with_paths = lookup_join(
        host_pages, host_paths, ["host"], "left", tag=xxhash64("page_id", "url")
    )
    schema = (
        "page_id bigint, url string, text string, path string, by_consensus boolean"
    )
    return map_slices(pages_with_paths, extract_batch, schema, sized_by="html").select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "path",
        "by_consensus",
    )


def select_host_paths(pages: DataFrame, min_votes: int = MIN_VOTES) -> DataFrame:
    """Return the top ``paths`` for each ``host``, ordered by descending vote count and then by name."""

    def compute_votes(batch: pa.RecordBatch) -> list:
        parsed_pages = map(page_blocks, batch["html"].to_pylist())
        return [
            batch["host"],
            [
                _PATH_SEPARATOR.join(find_best_container(blocks)) or None
                for blocks in parsed_pages
            ],
        ]

    with_host = pages.filter(isnotnull("host")).select("host", "html")
    votes = map_slices(
        with_host, compute_votes, "host string, path string", sized_by="html"
    ).dropna()
    rank = row_number().over(Window.partitionBy("host").orderBy(desc("count"), "path"))
    ranked = (
        votes.groupBy("host", "path")
        .count()
        .filter(col("count") >= min_votes)
        .withColumn("place", rank)
    )
    sorted_paths = sort_array(collect_list(struct("place", "path")))["path"]
    return (
        ranked.filter(col("place") <= PATHS_PER_HOST)
        .groupBy("host")
        .agg(sorted_paths.alias("paths"))
    )


def page_text(
    html: str, winning_paths: Sequence[str] | None = None
) -> tuple[str, str, bool]:
    """Return ``(text, path, by_consensus)`` for one page.

    Uses the first of ``winning_paths`` that yields text, falling back to the page's own best container.
    """
    blocks = page_blocks(html)
    for host_path in winning_paths or ():
        if text := _extract_container_text(
            blocks, tuple(host_path.split(_PATH_SEPARATOR))
        ):
            return text, host_path, True
    path = find_best_container(blocks)
    return _extract_container_text(blocks, path), _PATH_SEPARATOR.join(path), False


def find_best_container(blocks: Sequence[Block]) -> Path:
    """Return the top-scoring path, expanded to include its article or headline. An empty path is the whole page."""
    container_counts = Counter(
        path for path, _ in {(block.path, block.container) for block in blocks}
    )
    headlines = {block.path for block in blocks if block.is_headline}
    direct_chars, last_block = Counter(), {}
    for index, block in enumerate(blocks):
        direct_chars[block.path] += (
            0 if block.is_headline else max(len(block.text) - block.link_chars, 0)
        )
        last_block[block.path] = index
    total_chars = Counter()
    end_index = Counter()
    scores = Counter({(): 0})
    for path, num_chars in direct_chars.items():
        weight = _ARTICLE_WEIGHT if any(map(_is_article, path)) else 1
        if not headlines.isdisjoint(_path_and_ancestors(path)[:-1]):
            weight *= _ARTICLE_WEIGHT
        elif container_counts[path] >= _LIST_ITEMS:
            weight *= _LIST_WEIGHT
        for distance, ancestor in enumerate(_path_and_ancestors(path)):
            total_chars[ancestor] += num_chars
            end_index[ancestor] = max(end_index[ancestor], last_block[path])
            scores[ancestor] += num_chars * weight * _INHERITED_WEIGHT**distance

    best = max(scores, key=scores.get)
    ancestors = _path_and_ancestors(best)
    max_chars = (1 + _HEADLINE_COST) * total_chars[best]
    articles = (path for path in ancestors if path and _is_article(path[-1]))
    candidates = (
        path
        for path in ancestors
        if total_chars[path] <= max_chars and end_index[path] == end_index[best]
    )
    with_headline = (
        path
        for path in candidates
        if any(headline[: len(path)] == path for headline in headlines)
    )
    headline_containers = (path for path in ancestors if path and path in headlines)
    return next(chain(articles, with_headline, headline_containers), best)


def _path_and_ancestors(path: Path) -> list[Path]:
    """Return the path followed by its ancestors, ending with the empty root path."""
    return [path[:depth] for depth in range(len(path), -1, -1)]


def _is_article(step: str) -> bool:
    return step.startswith("article")


def _extract_container_text(blocks: Sequence[Block], path: Path) -> str:
    """Join the text blocks under ``path``, skipping menus.

    A run of link-dense blocks counts as a menu if it has several links, or any link when ``path`` is the whole page.
    """
    lines = []
    min_menu_links = _MENU_LINKS if path else 1
    descendants = (block for block in blocks if block.path[: len(path)] == path)
    for is_link_dense, run in groupby(
        descendants, lambda block: block.link_chars >= _MENU_DENSITY * len(block.text)
    ):
        run = list(run)
        if not is_link_dense or sum(block.links for block in run) < min_menu_links:
            lines += (block.text for block in run)
    return "\n".join(lines)
