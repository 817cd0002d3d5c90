"""Extract the main text of web pages by removing each site's template.

Every element subtree is hashed, the hashes are counted per host, and subtrees that recur on many
of a host's pages are removed from all of them. This step needs no markup heuristics. Those are then
used for boilerplate that recurrence misses, such as reader comments or a single-page host's menu.
"""

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.llm import html_outline, page_layout, urls
from shelfcast.llm.arrays import bounded_slices
from shelfcast.llm.documents import utf8
from shelfcast.operators.joins import lookup_join
from shelfcast.sources.scratch import materialize

_HTML_BYTES_PER_STEP = 2 << 20


class RecurrenceThreshold(NamedTuple):
    """The minimum count and fraction of a host's pages on which a template subtree must appear."""

    pages: int
    share: float

    def is_met(self) -> Column:
        page_count = F.col("n_found")
        return (page_count >= self.pages) & (
            page_count >= self.share * F.col("n_pages")
        )


AROUND_CONTENT_THRESHOLD = RecurrenceThreshold(pages=3, share=0.02)
# Articles share text through quotes and revisions, so main content needs a much higher threshold.
WITHIN_CONTENT_THRESHOLD = RecurrenceThreshold(pages=5, share=0.8)


def extract_main_text(
    pages: DataFrame,
    around_threshold: RecurrenceThreshold = AROUND_CONTENT_THRESHOLD,
    within_threshold: RecurrenceThreshold = WITHIN_CONTENT_THRESHOLD,
    use_markup: bool = True,
) -> DataFrame:
    """Return each page's `page_id`, `url`, main `text` and number of `template_blocks` removed.

    The text is the remaining blocks in page order, one per line, with character references decoded
    and whitespace collapsed. It is empty for null HTML. Parsing of malformed HTML is best-effort.
    Duplicate articles count as one page, so they are not mistaken for a template. A page without a
    host has no template. If `use_markup` is false, all visible text outside the template is kept.
    Duplicate rows are preserved, other columns are ignored, and empty input gives an empty result.
    """
    outlines = materialize(_parse_outlines(pages), compression="zstd")
    outlines = outlines.withColumn("site", F.nullif(urls.host("url"), F.lit("")))
    templates = materialize(
        _find_template_hashes(outlines, around_threshold, within_threshold)
    )

    def is_template(subtree: Column) -> Column:
        template_hashes = F.when(subtree["in_story"], F.col("within")).otherwise(
            F.col("around")
        )
        return F.array_contains(template_hashes, subtree["hash"])

    def get_block(i: Column) -> Column:
        return F.struct(
            F.get("standings", i).alias("standing"), F.get("texts", i).alias("text")
        )

    template_ranges = F.transform(
        F.filter("subtrees", is_template),
        lambda tree: F.sequence(tree["first"], tree["last"]),
    )
    remaining_idx = F.array_except(
        F.transform("texts", lambda _, i: i), F.flatten(template_ranges)
    )
    stripped = lookup_join(outlines, templates, ["site"]).withColumn(
        "blocks", F.transform(remaining_idx, get_block)
    )
    main_texts = (
        _top_ranked_texts(F.col("blocks")) if use_markup else F.col("blocks.text")
    )
    return stripped.select(
        "page_id",
        "url",
        F.array_join(main_texts, "\n").alias("text"),
        (F.size("texts") - F.size("blocks")).alias("template_blocks"),
    )


def _parse_outlines(pages: DataFrame) -> DataFrame:
    outline_schema = StructType.fromDDL(html_outline.SCHEMA)
    arrow_schema = to_arrow_schema(outline_schema)
    schema = StructType([*pages.select("page_id", "url").schema, *outline_schema])
    names = schema.names

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch["html"]).to_numpy()
            for row_slice in bounded_slices(sizes, _HTML_BYTES_PER_STEP):
                *passthrough_columns, markup = batch[row_slice].columns
                rows = [
                    html_outline.parse_outline(m.as_py().decode(errors="replace"))
                    for m in markup
                ]
                outlines = pa.RecordBatch.from_pylist(rows, arrow_schema)
                yield pa.record_batch(
                    [*passthrough_columns, *outlines.columns], names=names
                )

    return pages.select("page_id", "url", utf8("html").alias("html")).mapInArrow(
        parse, schema
    )


def _find_template_hashes(
    outlines: DataFrame,
    around_threshold: RecurrenceThreshold,
    within_threshold: RecurrenceThreshold,
) -> DataFrame:
    """Return each site's template hashes for subtrees `around` and `within` the main content.

    Each hash must appear on a fixed fraction of pages, so their number doesn't grow with the site.
    """
    with_site = outlines.where(F.col("site").isNotNull())
    page_counts = materialize(
        with_site.groupBy("site").agg(F.count_distinct("content").alias("n_pages"))
    )
    hash_counts = (
        with_site.select("site", "content", F.explode("subtrees.hash").alias("hash"))
        .groupBy("site", "hash")
        .agg(F.count_distinct("content").alias("n_found"))
        .where(F.col("n_found") >= min(around_threshold.pages, within_threshold.pages))
    )
    recurring = lookup_join(hash_counts, page_counts, ["site"], "inner").where(
        around_threshold.is_met() | within_threshold.is_met()
    )
    return recurring.groupBy("site").agg(
        F.collect_list(F.when(around_threshold.is_met(), F.col("hash"))).alias(
            "around"
        ),
        F.collect_list(F.when(within_threshold.is_met(), F.col("hash"))).alias(
            "within"
        ),
    )


def _top_ranked_texts(blocks: Column) -> Column:
    """Return the text of non-boilerplate blocks with the top markup rank, and null for the rest."""
    top_rank = F.greatest(F.array_max(blocks["standing"]), F.lit(page_layout.UNMARKED))
    return F.zip_with(
        blocks,
        F.array_repeat(top_rank, F.size(blocks)),
        lambda block, rank: F.when(block["standing"] == rank, block["text"]),
    )
