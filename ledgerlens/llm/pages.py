"""Main text of web pages by wrapper induction.

The pages of a host share a template. One page of each host lends its tree as
the wrapper; every page is aligned with it by simple tree matching, and a text
that most of the host's different pages have in the same place belongs to the
template. What is left, outside menus, adverts and the like, is the main text.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.dom import Node, Wrapper, align, main_blocks, parse, shape, skeleton, text_blocks
from ledgerlens.session import cut_lineage

#: A text is template if more than this share of a host's different pages have it in the same place.
TEMPLATE_SHARE = 0.5
#: Different pages that must have it.
MIN_PAGES = 3
#: Wrappers up to this size are sent to every executor; beyond it they are joined like any table.
MAX_BROADCAST_BYTES = 32_000_000


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text) - 2**63


@lru_cache(maxsize=64)
def _loaded(wrapper: str) -> Wrapper:
    return Wrapper(*json.loads(wrapper))


def _placed_blocks(page: str | None, wrapper: str | None) -> tuple[Node, dict[int, int]]:
    """A page's tree, and the wrapper's place for each matched text block by its identity."""
    tree = parse(page or "")
    slots: dict[int, int] = {}
    if wrapper:
        shape(tree)
        align(tree, _loaded(wrapper), slots)
    return tree, slots


def _wrappers(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in parts:
        trees = [json.dumps(skeleton(parse(page or "")), separators=(",", ":")) for page in part.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([part.column(0), pa.array(trees, pa.string())], ["site", "wrapper"])


def _places(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Site, page content, place and text (hashed) of each block that matches the wrapper."""
    for part in parts:
        rows = []
        for site, page, wrapper in zip(*(column.to_pylist() for column in part.columns), strict=True):
            tree, slots = _placed_blocks(page, wrapper)
            blocks = text_blocks(tree)
            content = _hash("\n".join(block.text for block in blocks))
            rows += {(site, content, slots[id(block)], _hash(block.text)) for block in blocks if id(block) in slots}
            rows.append((site, content, -1, 0))
        columns = zip(*rows, strict=True) if rows else ([],) * 4
        kinds = (pa.string(), pa.int64(), pa.int32(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["site", "content", "place", "text"])


def _texts(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in parts:
        out = []
        for page, wrapper, template in zip(*(column.to_pylist() for column in part.columns[2:]), strict=True):
            known = {(x["place"], x["text"]) for x in template or ()}
            tree, slots = _placed_blocks(page, wrapper)
            out.append("\n\n".join(
                block.text for block in main_blocks(tree)
                if id(block) not in slots or (slots[id(block)], _hash(block.text)) not in known))
        yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(out, pa.string())], ["page_id", "url", "text"])


def _small_side(table: DataFrame, size: str) -> DataFrame:
    """Mark a table for broadcast if its ``size`` column sums up to little enough."""
    total = table.agg(F.coalesce(F.sum(F.length(size) + 64), F.lit(0))).first()[0]
    return F.broadcast(table) if total <= MAX_BROADCAST_BYTES else table


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars``.

    Takes ``page_id``, ``url`` and ``html``. White space inside a block becomes
    one space; blocks are joined by an empty line. A null or empty page has an
    empty text. A page without a host in its url, or on a host with fewer than
    ``MIN_PAGES`` different pages, is read by its markup alone. Equal pages
    count once for the template. Further columns are ignored.
    """
    host = F.lower(F.regexp_extract("url", "^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    rows = pages.select("page_id", "url", "html", F.when(host != "", host).alias("host"))
    wrappers = cut_lineage(
        rows.where("host is not null and html is not null").groupBy(F.col("host").alias("site")).agg(F.min_by("html", F.struct("page_id", "html")).alias("html"))
        .mapInArrow(_wrappers, "site string, wrapper string"))
    joined = rows.join(_small_side(wrappers, "wrapper"), F.col("host") == F.col("site"), "left")
    places = joined.where("site is not null").select("site", "html", "wrapper").mapInArrow(
        _places, "site string, content long, place int, text long").distinct()
    counts = cut_lineage(places.groupBy("site", "place", "text").agg(F.count("*").alias("pages")).where(F.col("pages") >= MIN_PAGES))
    all_pages = counts.where("place = -1").select("site", F.col("pages").alias("all_pages"))
    templates = cut_lineage(
        counts.where("place >= 0").join(all_pages, "site").where(F.col("pages") > TEMPLATE_SHARE * F.col("all_pages"))
        .groupBy("site").agg(F.collect_list(F.struct("place", "text")).alias("template"))
        .join(wrappers, "site", "right").select("site", "wrapper", "template"))
    return (
        rows.join(_small_side(templates, "wrapper"), F.col("host") == F.col("site"), "left")
        .select("page_id", "url", "html", "wrapper", "template")
        .mapInArrow(_texts, pages.select("page_id", "url", F.lit("").alias("text")).schema)
        .withColumn("n_chars", F.char_length("text").cast("long"))
    )
