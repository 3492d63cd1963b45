"""Posts, terms, comments, links and site options.

Tables (column names as in the site's own model):

* posts: id, author_id, date, modified, title, content, slug, status, type, parent_id, menu_order
* post_terms: post_id, term_id
* terms: term_id, name, slug, taxonomy, parent_id, count
* comments: id, post_id, parent_id, author, author_url, date, content, approved, type
* links: link_id, url, name, description, visible, rating, updated, target; link_terms: link_id, term_id
* options: name, value, autoload
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siteworks.functions.common import epoch_seconds, ntz
from siteworks.functions.ordering import global_rank

PUBLISHED = "publish"


def seeded_order(c: Column, seed: int) -> Column:
    """A stable pseudo-random order key for ids: the same seed gives the same order."""
    return F.xxhash64(c, F.lit(seed))


def query_posts(posts: DataFrame, post_terms: DataFrame, types: list[str] | None = None,
                authors: list[int] | None = None, search: str = "", include: list[int] | None = None,
                exclude: list[int] | None = None, terms_in: list[int] | None = None,
                terms_not_in: list[int] | None = None) -> DataFrame:
    """Published posts by type, author, search text, id include/exclude and term membership."""
    p = posts.filter(F.col("status") == PUBLISHED)
    if types:
        p = p.filter(F.col("type").isin(types))
    if authors:
        p = p.filter(F.col("author_id").isin(authors))
    if include:
        p = p.filter(F.col("id").isin(include))
    if exclude:
        p = p.filter(~F.col("id").isin(exclude))
    if search:
        needle = F.lower(F.lit(search))
        p = p.filter(F.coalesce(F.lower("title").contains(needle), F.lit(False))
                     | F.coalesce(F.lower("content").contains(needle), F.lit(False)))
    if terms_in:
        p = p.join(post_terms.filter(F.col("term_id").isin(terms_in)).select(F.col("post_id").alias("id")),
                   "id", "left_semi")
    if terms_not_in:
        p = p.join(post_terms.filter(F.col("term_id").isin(terms_not_in)).select(F.col("post_id").alias("id")),
                   "id", "left_anti")
    return p


def any_published(posts: DataFrame, type_: str = "post") -> DataFrame:
    """One row: whether any published post of the type exists (a limit-1 probe)."""
    found = posts.filter((F.col("status") == PUBLISHED) & (F.col("type") == type_)).limit(1)
    return found.agg((F.count(F.lit(1)) > 0).alias("exists"))


def term_ancestors(terms: DataFrame) -> DataFrame:
    """(term_id, ancestor_id) for every ancestor of every term, via the tree flattening."""
    from siteworks.operators.trees import root_paths

    paths = root_paths(terms.select(F.col("term_id").alias("id"), F.col("parent_id").alias("parent")))
    return (paths.filter("reachable").select(F.col("id").alias("term_id"), F.explode("path").alias("ancestor_id"))
            .filter(F.col("term_id") != F.col("ancestor_id")))


def query_terms(terms: DataFrame, taxonomy: str, search: str = "", ids: list[int] | None = None,
                hide_empty: bool = False, parent: int | None = None, child_of: int | None = None) -> DataFrame:
    """Terms of a taxonomy filtered by name search, ids, non-empty, direct parent or any ancestor."""
    t = terms.filter(F.col("taxonomy") == taxonomy)
    if search:
        t = t.filter(F.coalesce(F.lower("name").contains(F.lower(F.lit(search))), F.lit(False)))
    if ids:
        t = t.filter(F.col("term_id").isin(ids))
    if hide_empty:
        t = t.filter(F.col("count") > 0)
    if parent is not None:
        t = t.filter(F.col("parent_id") == parent)
    if child_of is not None:
        below = term_ancestors(terms.filter(F.col("taxonomy") == taxonomy)).filter(F.col("ancestor_id") == child_of)
        t = t.join(below.select("term_id"), "term_id", "left_semi")
    return t


def resolve_paths(paths: DataFrame, terms: DataFrame, taxonomy: str, full_match: bool = True) -> DataFrame:
    """Slug paths ('a/b/c') to the term whose slug chain from the root equals the path;
    without ``full_match`` a miss falls back to the lowest-id term with the leaf slug."""
    from siteworks.operators.trees import root_paths

    t = terms.filter(F.col("taxonomy") == taxonomy)
    rp = root_paths(t.select(F.col("term_id").alias("id"), F.col("parent_id").alias("parent")))
    slugs = t.select(F.col("term_id").alias("sid"), "slug")
    exploded = rp.filter("reachable").select("id", F.posexplode("path").alias("i", "sid"))
    chains = (exploded.join(slugs, "sid").groupBy("id")
              .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("i", "slug"))),
                                            lambda x: x["slug"]), "/").alias("chain")))
    norm = F.regexp_replace(F.regexp_replace(F.lower(F.col("path")), "^/+|/+$", ""), "/+", "/")
    p = paths.select("path", norm.alias("chain"))
    exact = p.join(chains, "chain", "left").groupBy("path").agg(F.min("id").alias("term_id"))
    if full_match:
        return exact
    leaf = (p.select("path", F.element_at(F.split("chain", "/"), -1).alias("slug"))
            .join(t.select("term_id", "slug"), "slug", "left").groupBy("path").agg(F.min("term_id").alias("_leaf")))
    return exact.join(leaf, "path").select("path", F.coalesce("term_id", "_leaf").alias("term_id"))


def related_posts(posts: DataFrame, post_terms: DataFrame, terms: DataFrame, k: int = 6, use_tags: bool = True,
                  seed: int = 0) -> DataFrame:
    """Up to k other published posts sharing a category (or tag) with each published post,
    in seeded pseudo-random order.

    Per term only the first k + 1 posts by the order key are kept before the
    self-join: a post's true top k are each among the first k + 1 of some
    shared term, so the result is exact without a quadratic join.
    """
    taxes = ["category", "post_tag"] if use_tags else ["category"]
    live = posts.filter((F.col("status") == PUBLISHED) & (F.col("type") == "post")).select("id")
    pt = (post_terms.join(terms.filter(F.col("taxonomy").isin(taxes)).select("term_id"), "term_id", "left_semi")
          .join(live.select(F.col("id").alias("post_id")), "post_id", "left_semi").distinct())
    keyed = pt.withColumn("_o", seeded_order(F.col("post_id"), seed))
    w = Window.partitionBy("term_id").orderBy("_o", "post_id")
    heads = keyed.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k + 1) \
        .select("term_id", F.col("post_id").alias("related_id"), "_o")
    cands = (pt.join(heads, "term_id").filter(F.col("post_id") != F.col("related_id"))
             .select("post_id", "related_id", "_o").distinct())
    w2 = Window.partitionBy("post_id").orderBy("_o", "related_id")
    return (cands.withColumn("rank", F.row_number().over(w2).cast("int")).filter(F.col("rank") <= k)
            .select("post_id", "related_id", "rank"))


def adjacent_posts(posts: DataFrame, post_terms: DataFrame | None = None) -> DataFrame:
    """Previous and next published post by (date, id) within the type, optionally within
    each term.

    Uses a distributed global numbering over (type, term, date, id) and joins
    each row to its neighbours' numbers, so there is no one-partition window.
    """
    live = posts.filter(F.col("status") == PUBLISHED).select("id", "type", "date")
    if post_terms is not None:
        live = live.join(post_terms.select(F.col("post_id").alias("id"), "term_id"), "id")
    else:
        live = live.withColumn("term_id", F.lit(-1).cast("bigint"))
    ranked = global_rank(live, [F.col("type"), F.col("term_id"), F.col("date"), F.col("id")], "_g")
    on = ["type", "term_id", "_g"]
    prev = ranked.select("type", "term_id", (F.col("_g") + 1).alias("_g"), F.col("id").alias("previous_id"))
    nxt = ranked.select("type", "term_id", (F.col("_g") - 1).alias("_g"), F.col("id").alias("next_id"))
    out = ranked.join(prev, on, "left").join(nxt, on, "left")
    term = F.col("term_id") if post_terms is not None else F.lit(None).cast("bigint")
    return out.select("id", term.alias("term_id"), "previous_id", "next_id")


def pending_comments(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Per post, comments awaiting approval (approved '0') that are not notes; zero-filled."""
    waiting = (comments.filter((F.col("approved") == "0") & ~F.coalesce(F.col("type") == "note", F.lit(False)))
               .groupBy("post_id").agg(F.count(F.lit(1)).alias("pending")))
    return (posts.select(F.col("id").alias("post_id")).join(waiting, "post_id", "left")
            .select("post_id", F.coalesce("pending", F.lit(0)).cast("bigint").alias("pending")))


def content_facets(posts: DataFrame, type_: str) -> DataFrame:
    """Distinct year-months (newest first) and distinct authors of posts of a type, auto-drafts excluded."""
    p = posts.filter((F.col("type") == type_) & (F.col("status") != "auto-draft"))
    months = p.select(F.date_format("date", "yyyy-MM").alias("value")).distinct()
    months = global_rank(months, [F.col("value").desc()], "position").withColumn("facet", F.lit("month"))
    authors = p.select(F.col("author_id").cast("string").alias("value")).distinct()
    authors = global_rank(authors, [F.col("value").cast("bigint")], "position").withColumn("facet", F.lit("author"))
    return months.unionByName(authors).select("facet", "value", F.col("position").cast("int"))


def archive_counts(posts: DataFrame, grain: str, type_: str = "post") -> DataFrame:
    """Published posts per year, month, ISO week or day (the period's first day)."""
    p = posts.filter((F.col("status") == PUBLISHED) & (F.col("type") == type_))
    d = F.to_date("date")
    period = {"year": F.trunc(d, "year"), "month": F.trunc(d, "month"),
              "week": F.date_trunc("week", F.col("date")).cast("date"), "day": d}[grain]
    return p.groupBy(period.alias("period")).agg(F.count(F.lit(1)).alias("posts"))


def tag_weights(terms: DataFrame, post_terms: DataFrame, n: int = 45, smallest: float = 8.0,
                largest: float = 22.0) -> DataFrame:
    """The n most used tags with a display size scaled linearly between the bounds."""
    tags = terms.filter(F.col("taxonomy") == "post_tag").select("term_id", "name")
    counts = post_terms.join(tags.select("term_id"), "term_id", "left_semi").groupBy("term_id") \
        .agg(F.count(F.lit(1)).alias("uses"))
    top = counts.join(tags, "term_id").orderBy(F.col("uses").desc(), F.col("term_id")).limit(n)
    bounds = top.agg(F.min("uses").alias("_lo"), F.max("uses").alias("_hi"))
    spread = F.col("_hi") - F.col("_lo")
    size = F.when(spread == 0, F.lit(smallest)).otherwise(
        F.lit(smallest) + (F.col("uses") - F.col("_lo")) * F.lit(largest - smallest) / spread)
    return top.crossJoin(bounds).select("term_id", "name", "uses", F.round(size, 2).alias("size"))


def query_links(links: DataFrame, link_terms: DataFrame, as_of, category: list[int] | None = None,
                include: list[int] | None = None, exclude: list[int] | None = None, search: str = "",
                orderby: str = "name", order: str = "asc", hide_invisible: bool = True,
                seed: int = 0) -> DataFrame:
    """Visible links with include (which cancels exclude and category), search on url,
    name and description, ordering by a column, name length or a seeded random key, and
    ``recently_updated`` = updated within 120 minutes of ``as_of``."""
    li = links
    if hide_invisible:
        li = li.filter(F.col("visible") == "Y")
    if include:
        li = li.filter(F.col("link_id").isin(include))
    else:
        if exclude:
            li = li.filter(~F.col("link_id").isin(exclude))
        if category:
            li = li.join(link_terms.filter(F.col("term_id").isin(category)).select("link_id"), "link_id", "left_semi")
    if search:
        s = F.lower(F.lit(search))
        li = li.filter(reduce(lambda a, b: a | b, [F.coalesce(F.lower(c).contains(s), F.lit(False))
                                                   for c in ("url", "name", "description")]))
    key = {"length": F.length("name"), "rand": seeded_order(F.col("link_id"), seed)}.get(orderby, F.col(orderby))
    key = key.desc() if order == "desc" else key.asc()
    li = li.withColumn("recently_updated",
                       F.coalesce(F.col("updated") >= F.timestamp_add("MINUTE", F.lit(-120), ntz(as_of)), F.lit(False)))
    return global_rank(li, [key, F.col("link_id")], "position")


def storage_summary(options: DataFrame, top: int = 20) -> DataFrame:
    """Bytes and count of autoloaded options, and the largest ones (name, bytes, rank)."""
    auto = options.filter(F.col("autoload").isin("yes", "on", "auto-on", "auto"))
    sized = auto.select("name", F.coalesce(F.octet_length("value"), F.lit(0)).cast("bigint").alias("bytes"))
    total = sized.agg(F.sum("bytes").cast("bigint").alias("autoload_bytes"), F.count(F.lit(1)).alias("autoload_count"))
    largest = sized.orderBy(F.col("bytes").desc(), F.col("name")).limit(top)
    largest = largest.withColumn("rank", F.row_number().over(Window.orderBy(F.col("bytes").desc(), F.col("name"))))
    return largest.crossJoin(total)


TIMEOUT_PREFIXES = ["_transient_timeout_", "_site_transient_timeout_"]


def expire_keys(options: DataFrame, as_of) -> tuple[DataFrame, DataFrame]:
    """Remove expired transient timeout rows with the value rows they guard.

    Returns (remaining options, removed names).  A timeout row's value is
    its expiry in epoch seconds.
    """
    cutoff = epoch_seconds(ntz(as_of))
    timeouts = options.filter(reduce(lambda a, b: a | b, [F.col("name").startswith(p) for p in TIMEOUT_PREFIXES]))
    expired = timeouts.filter(F.coalesce(F.col("value").try_cast("bigint") < cutoff, F.lit(False)))
    guarded = F.regexp_replace(F.col("name"), "^(_site_transient|_transient)_timeout_", "$1_")
    doomed = expired.select(F.col("name")).unionByName(expired.select(guarded.alias("name"))).distinct()
    return options.join(doomed, "name", "left_anti"), doomed


def prune_revisions(posts: DataFrame, meta: DataFrame, keep: int, age_days: int, as_of) -> tuple[DataFrame, DataFrame]:
    """Per parent: excess = revisions older than the age minus ``keep``; that many lowest-id
    revisions go (counted among old ones, chosen among all, as the site does), with their meta.
    ``age_days=0`` means no age test; ``keep=0`` removes every old one.  Returns (posts, meta)."""
    rev = posts.filter(F.col("type") == "revision")
    old = F.lit(True) if age_days <= 0 else F.col("date") < F.timestamp_add("DAY", F.lit(-age_days), ntz(as_of))
    w_all = Window.partitionBy("parent_id")
    ranked = (rev.withColumn("_old", F.count_if(old).over(w_all))
              .withColumn("_r", F.row_number().over(w_all.orderBy("id"))))
    gone = ranked.filter(F.col("_r") <= F.col("_old") - F.lit(keep)).select("id")
    return (posts.join(gone, "id", "left_anti"),
            meta.join(gone.select(F.col("id").alias("post_id")), "post_id", "left_anti"))


def revision_history(posts: DataFrame) -> DataFrame:
    """Each revision with its predecessor (previous id of the same parent) and whether it is
    current: the highest-id non-autosave revision whose modified time equals the post's,
    else the last non-autosave revision."""
    rev = posts.filter(F.col("type") == "revision").select("id", "parent_id", "modified", "slug")
    autosave = F.col("slug").contains("autosave")
    parents = posts.filter(F.col("type") != "revision").select(F.col("id").alias("parent_id"),
                                                               F.col("modified").alias("_pm"))
    w = Window.partitionBy("parent_id").orderBy("id")
    r = rev.join(parents, "parent_id", "left").withColumn("previous_id", F.lag("id").over(w))
    pick = (r.groupBy("parent_id")
            .agg(F.max(F.when(~autosave & (F.col("modified") == F.col("_pm")), F.col("id"))).alias("_a"),
                 F.max(F.when(~autosave, F.col("id"))).alias("_b")))
    return (r.join(pick, "parent_id")
            .select("id", "parent_id", "previous_id",
                    (F.col("id") == F.coalesce("_a", "_b")).alias("current")))


def cleanup_report(posts: DataFrame, post_meta: DataFrame, comments: DataFrame, options: DataFrame,
                   as_of, revision_keep: int = 0, revision_age_days: int = 0) -> DataFrame:
    """Removable rows per kind (kinds may overlap)."""
    rev = posts.filter(F.col("type") == "revision")
    old = F.lit(True) if revision_age_days <= 0 else \
        F.col("date") < F.timestamp_add("DAY", F.lit(-revision_age_days), ntz(as_of))
    excess = (rev.groupBy("parent_id").agg(F.count_if(old).alias("_o"))
              .agg(F.sum(F.greatest(F.col("_o") - revision_keep, F.lit(0))).alias("n")))
    orphan_meta = post_meta.join(posts.select(F.col("id").alias("post_id")), "post_id", "left_anti") \
        .agg(F.count(F.lit(1)).alias("n"))
    cutoff = epoch_seconds(ntz(as_of))
    rows = [
        ("revisions", excess),
        ("orphan_post_meta", orphan_meta),
        ("auto_drafts", posts.agg(F.count_if(F.col("status") == "auto-draft").alias("n"))),
        ("trashed_posts", posts.agg(F.count_if(F.col("status") == "trash").alias("n"))),
        ("spam_comments", comments.agg(F.count_if(F.col("approved") == "spam").alias("n"))),
        ("trashed_comments", comments.agg(F.count_if(F.col("approved").isin("trash", "post-trashed")).alias("n"))),
        ("pings", comments.agg(F.count_if(F.col("type").isin("pingback", "trackback")).alias("n"))),
        ("expired_transients", options.agg(F.count_if(
            F.col("name").startswith("_transient_timeout_") & (F.col("value").try_cast("bigint") < cutoff)).alias("n"))),
        ("all_transients", options.agg(F.count_if(F.col("name").startswith("_transient_")).alias("n"))),
    ]
    parts = [df.select(F.lit(kind).alias("kind"), F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("rows"))
             for kind, df in rows]
    return reduce(DataFrame.unionByName, parts)


def export_content(posts: DataFrame, post_terms: DataFrame, types: list[str] | None = None,
                   category: int | None = None, author: int | None = None, start=None, end=None,
                   status: str | None = None) -> DataFrame:
    """The posts an export selects: by type, category, author, date range and status."""
    p = posts
    if types:
        p = p.filter(F.col("type").isin(types))
    if author is not None:
        p = p.filter(F.col("author_id") == author)
    if start is not None:
        p = p.filter(F.col("date") >= ntz(start))
    if end is not None:
        p = p.filter(F.col("date") <= ntz(end))
    if status:
        p = p.filter(F.col("status") == status)
    if category is not None:
        p = p.join(post_terms.filter(F.col("term_id") == category).select(F.col("post_id").alias("id")),
                   "id", "left_semi")
    return p
