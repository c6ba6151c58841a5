"""Links between wiki pages: extraction, redirects, and page rank."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topiclab.session import materialize

_LINK = r"\[\[([^\[\]]*)\]\]"
#: Steps of the page rank that one job takes before its state is stored.
_STEPS = 6


def page_name(name: Column) -> Column:
    """A title as it is compared: underscores are spaces, outer spaces go, the first letter is upper case."""
    name = F.trim(F.translate(name, "_", " "))
    return F.concat(F.upper(F.substring(name, 1, 1)), F.substring(name, F.lit(2), F.length(name)))


def linked_names(body: Column) -> Column:
    """Names of the pages that a text links to, repeats kept; labels and sections are cut off."""
    return F.transform(F.regexp_extract_all(body, F.lit(_LINK), F.lit(1)), lambda link: page_name(F.regexp_extract(link, r"^[^|#]*", 0)))


def named_pages(pages: DataFrame) -> DataFrame:
    """The page that each name leads to: (name, page_id).

    ``pages`` has one row per page: page_id, title, redirect_title.  Of pages
    with the same name the smallest id counts.  Redirects are followed to a
    page that is none.  Each round follows twice as many redirects as the
    one before, so their number grows with the logarithm of the longest chain;
    redirects still open when a round settles none run in circles.  Names that
    lead nowhere are left out.
    """
    names = pages.groupBy(page_name(F.col("title")).alias("name")).agg(
        F.min(F.struct("page_id", page_name(F.col("redirect_title")).alias("next"))).alias("page")).select("name", "page.*")
    names = materialize(names, "page-names")
    settled = names.where("next is null").select("name", "page_id")
    open_ = names.where("next is not null").select("name", "next")
    left = open_.count()
    while left:
        ends = settled.select(F.col("name").alias("next"), "page_id")
        hops = open_.select(F.col("name").alias("next"), F.col("next").alias("after"))
        step = materialize(open_.join(ends, "next", "left").join(hops, "next", "left")
                           .where("page_id is not null or after is not null").select("name", "page_id", F.col("after").alias("next")), "redirects")
        settled = settled.union(step.where("page_id is not null").select("name", "page_id"))
        open_ = step.where("page_id is null").select("name", "next")
        before, left = left, open_.count()
        if left == before:
            break
    return settled


def link_graph(pages: DataFrame) -> DataFrame:
    """Links between pages that are no redirects: (from_page_id, to_page_id, n_links).

    ``pages`` has one row per page: page_id, title, redirect_title and
    ``links``, the names it links to.  Links to the page itself or to nowhere
    give no row.
    """
    links = (pages.where("redirect_title is null").select(F.col("page_id").alias("from_page_id"), F.explode("links").alias("name"))
             .groupBy("from_page_id", "name").agg(F.count("*").alias("n")))
    return (links.join(named_pages(pages).withColumnRenamed("page_id", "to_page_id"), "name").where("from_page_id <> to_page_id")
            .groupBy("from_page_id", "to_page_id").agg(F.sum("n").alias("n_links")))


def page_rank(pages: DataFrame, links: DataFrame, follow: float = 0.85, error: float = 0.0005) -> DataFrame:
    """Share of steps that a reader who follows links forever ends on each page: (page_id, page_rank).

    With chance ``follow`` the reader takes one of the page's links, else goes
    to any page; from a page without links always to any page.  ``pages``
    lists every page_id once, ``links`` every (from_page_id, to_page_id) once.

    Readers start on all pages alike and are followed link by link; ``total``
    adds up all arrivals on a page, ``fresh`` is those of the last step.  A
    reader who jumps to any page starts anew, so only the scale of the totals
    depends on pages without links.  Once every ``fresh`` is below ``error``
    times what a page starts with, no rank is off by more than about
    ``error``, relative.  Arrivals are added up before they are shuffled, so a page
    linked from everywhere costs no more than others.
    """
    out = links.groupBy("from_page_id").agg(F.collect_list("to_page_id").alias("next"))
    ahead = materialize(pages.join(out, pages.page_id == out.from_page_id, "left").select("page_id", "next"), "next-pages")
    state = ahead.select("page_id", F.lit(1.0).alias("total"), F.lit(1.0).alias("fresh"))
    most = 1.0
    while most is not None and most > error:
        for _ in range(_STEPS):
            share = F.col("fresh") * follow / F.size("next")
            stay = F.struct("page_id", "total", F.lit(0.0).alias("fresh"))
            moved = F.transform(F.when(F.col("fresh") > 0, F.col("next")), lambda page: F.struct(page.alias("page_id"), share.alias("total"), share.alias("fresh")))
            state = (state.join(ahead, "page_id").select(F.inline(F.concat(F.array(stay), F.coalesce(moved, F.array()))))
                     .groupBy("page_id").agg(F.sum("total").alias("total"), F.sum("fresh").alias("fresh")))
        state = materialize(state, "page-rank")
        most = state.agg(F.max("fresh")).first()[0]
    arrivals = state.agg(F.sum("total")).first()[0]
    return state.select("page_id", (F.col("total") / F.lit(arrivals)).alias("page_rank"))
