"""Extract the main text of web pages using wrapper induction.

Each host's pages are salted into cohorts of bounded size, which spreads large hosts across tasks. The full visible
trees in a cohort are aligned and merged into one wrapper (``tree_matching``). Text that appears in the same slot on
nearly all pages is treated as template (``page_slots``), and the article is selected from the slots that vary
(``page_content``).

Text frequencies are first computed across the whole host by slot path (the labels from the root to the slot), and
also per layout (the set of slot paths in a page). This identifies the template of a rare layout even when few of
its pages fall in the same cohort.
"""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    lit,
    lower,
    pmod,
    regexp_extract,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from pixloom.llm.page_content import extract_article_text
from pixloom.llm.page_slots import HashedPage, align_cohort
from pixloom.llm.page_trees import parse_page
from pixloom.llm.tasks import (
    BATCH_BYTES,
    packed_row_schema,
    pack_row,
    make_arrow_udf,
    unpack_row,
)
from pixloom.operators.joins import lookup_join
from pixloom.runtime import parallelism
from pixloom.storage import materialize

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:]*)"
_COHORT_KEY = ("host", "cohort")
_ROWS_PER_BATCH = 1024


def extract_main_text(
    pages: DataFrame,
    cohort_pages: int = 64,
    url: str = "url",
    html: str = "html",
    output: str = "text",
) -> DataFrame:
    """Replace ``html`` with its article text: blocks in document order, with whitespace collapsed to single spaces.

    Null, empty or boilerplate-only HTML yields an empty string. Pages without a host are grouped as one host. A
    host with a single page has no template, so only that page's markup and text are used. Duplicate pages each get
    a row but count once for template detection, and ties between candidates are broken by document order. Page
    length, width and depth are unbounded and do not affect the rules; a task holds one cohort's visible text in
    memory. ``pages`` is scanned three times, and each page is parsed twice.
    """
    spark = pages.sparkSession
    host_hash = xxhash64(
        lower(regexp_extract(coalesce(url, lit("")), _HOST_PATTERN, 1))
    )
    packed = pages.select(
        pack_row(html), host_hash.alias("host"), col(html).cast("binary").alias("html")
    )
    packed = packed.withColumn("draw", xxhash64(to_json("row"), "html"))
    cohort_counts = packed.groupBy("host").agg(
        ceil(count("*") / cohort_pages).alias("cohorts")
    )
    joined = lookup_join(
        packed,
        materialize(cohort_counts.filter("cohorts > 1"), "hosts"),
        ["host"],
        ["draw"],
    )
    salted = joined.select(
        "row", "html", "host", pmod("draw", coalesce("cohorts", lit(1))).alias("cohort")
    )
    schema = packed_row_schema(packed, "article STRING")
    arrow_schema = to_arrow_schema(schema)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (batch.cast(arrow_schema) for batch in _extract_rows(batches))

    shuffled = salted.unionByName(
        _host_counts(salted), allowMissingColumns=True
    ).repartition(parallelism(spark), *_COHORT_KEY)
    extracted = shuffled.groupBy(*_COHORT_KEY).applyInArrow(extract, schema)
    result = unpack_row(
        extracted.select(col("row").withField(output, col("article")).alias("row"))
    )
    return result if output == html else result.drop(html)


def extract_cohort(htmls: Iterable[str]) -> list[str]:
    """Induce a wrapper from all pages of a small host and return the main text of each page."""
    pages = [HashedPage(parse_page(html)) for html in htmls]
    unique_pages = {page.identity: page for page in pages}
    counts = Counter(
        key ^ scope
        for page in unique_pages.values()
        for key in page.keys()
        for scope in (0, page.layout)
    )
    texts = _extract_articles(unique_pages, counts)
    return [texts[page.identity] for page in pages]


def _extract_articles(
    pages: Mapping[int, HashedPage], counts: Mapping[int, int]
) -> dict[int, str]:
    aligned_pages = align_cohort(
        [pages[identity] for identity in sorted(pages)], counts
    )
    return {
        aligned.page.identity: extract_article_text(aligned)
        for aligned in aligned_pages
    }


def _extract_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract the articles of one cohort, regardless of batch boundaries.

    HTML is released after parsing, and duplicate rows are stored once with a count.
    """
    counts = {}
    pages = {}
    rows = {}
    row_counts = Counter()
    for batch in batches:
        counts.update(
            (entry["key"], entry["n"])
            for entry in batch["counts"].flatten().to_pylist()
        )
        batch = batch.filter(batch["counts"].is_null())
        for idx, (values, page) in enumerate(
            zip(batch["row"].to_pylist(), _parse_pages(batch["html"]), strict=True)
        ):
            pages.setdefault(page.identity, page)
            key = page.identity, repr(values)
            row_counts[key] += 1
            if key not in rows:
                rows[key] = batch["row"].take([idx])
    texts = _extract_articles(pages, counts)
    max_length = max(map(len, texts.values()), default=0)
    for keys in itertools.batched(
        row_counts.elements(), min(_ROWS_PER_BATCH, 1 + BATCH_BYTES // (1 + max_length))
    ):
        articles = pa.array([texts[identity] for identity, _ in keys], pa.string())
        yield pa.record_batch(
            {"row": pa.concat_arrays([rows[key] for key in keys]), "article": articles}
        )


def _host_counts(pages: DataFrame) -> DataFrame:
    """Return the host-wide page ``counts`` for each cohort's keys, keeping only keys that occur on multiple pages."""

    def hash_pages(htmls: pa.Array) -> pa.Array:
        arrow_type = pa.struct(
            {"page": pa.int64(), "layout": pa.int64(), "keys": pa.list_(pa.int64())}
        )
        return pa.array(
            [(page.identity, page.layout, page.keys()) for page in _parse_pages(htmls)],
            arrow_type,
        )

    hash_udf = make_arrow_udf(
        pages.sparkSession,
        hash_pages,
        "STRUCT<page BIGINT, layout BIGINT, keys ARRAY<BIGINT>>",
    )
    hashed = materialize(
        pages.select(*_COHORT_KEY, hash_udf("html").alias("found")), "keys"
    )
    keys = hashed.select(
        *_COHORT_KEY, "found.page", "found.layout", explode("found.keys").alias("key")
    )
    # Most texts occur only once and need no count, so filter them out before the wider shuffles.
    repeated = materialize(
        keys.groupBy("host", "key").count().filter("count > 1").drop("count"),
        "repeated",
    )
    scoped = explode(array("key", col("key").bitwiseXOR(col("layout"))))
    matched = lookup_join(keys, repeated, ["host", "key"], ["cohort"], "inner").select(
        *_COHORT_KEY, "page", scoped.alias("key")
    )
    counts = materialize(
        matched.groupBy("host", "key")
        .agg(count_distinct("page").alias("n"))
        .filter("n > 1"),
        "counts",
    )
    cohort_keys = lookup_join(
        matched.drop("page").distinct(), counts, ["host", "key"], ["cohort"], "inner"
    )
    return cohort_keys.groupBy(*_COHORT_KEY).agg(
        collect_list(struct("key", "n")).alias("counts")
    )


def _parse_pages(htmls: pa.Array) -> Iterator[HashedPage]:
    return (
        HashedPage(parse_page((html.as_py() or b"").decode(errors="replace")))
        for html in htmls
    )
