"""Allow or block URLs, by listed rules and by combinations of URL parts that
labelled pages show to be bad."""

from __future__ import annotations

import string

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postscope.llm.shared import keep


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased; empty if there is none."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def listed_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` that fits, such as ``example.net/en/``.  A rule
    fits its host and all subdomains where the path starts with the rule's."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, _, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{rest}")
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def url_tokens(url: Column) -> Column:
    """The distinct parts of a URL: scheme, host and its domains, path words
    and query keys.  Numbers all read as ``#``."""
    host, rest = url_host(url), F.regexp_extract(url, r"(?s)^.*?://[^/?#]*(.*)", 1)
    domains = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host="), x))
    words = F.transform(F.regexp_extract_all(F.regexp_replace(rest, r"[0-9]+", "#"), F.lit(r"([^/?#&=.]+=?|#)"), 1), lambda x: F.concat(F.lit("path="), x))
    tokens = F.concat(F.array(F.concat(F.lit("host="), host)), domains, words)
    return F.coalesce(F.array_distinct(tokens), F.array().cast("array<string>"))


def _items(urls: DataFrame, min_rows: int) -> DataFrame:
    """The tokens of at least ``min_rows`` bad pages.  Tokens that always occur together
    share an ``item``, so that they don't multiply the combinations."""
    places = [F.bit_xor(F.xxhash64(F.lit(k), "own")).alias(f"place_{k}") for k in range(2)]
    uses = urls.select("own", "bad", "pages", F.explode("own").alias("token")).groupBy("token")
    tokens = uses.agg(F.sum("bad").alias("bad"), F.sum("pages").alias("pages"), *places).filter(F.col("bad") >= min_rows)
    alike = tokens.groupBy("place_0", "place_1", "pages").agg(F.min("token").alias("item"), F.collect_list("token").alias("tokens"))
    return keep(alike.select("item", "pages", "tokens", F.explode("tokens").alias("token")), "url-items")


def mine_rules(labelled: DataFrame, min_rows: int = 10, min_confidence: float = 0.8) -> DataFrame:
    """Token combinations of which at least ``min_confidence`` of the pages are bad.

    ``labelled`` has ``url`` and ``bad`` (0 or 1; null teaches nothing).  A rule
    needs at least ``min_rows`` bad pages, however many pages there are.  FP-growth
    finds the combinations in the bad pages; the other pages are then looked up
    for each.  Rules that hold another rule with one part fewer are left out.

    Returns ``parts``, each a list of tokens of which a page must have one, and
    ``rarest``, a token of the part that fewest pages have, under which the rule is indexed.
    """
    rows = labelled.filter("bad is not null and url is not null").select(F.array_sort(url_tokens(F.col("url"))).alias("own"), (F.col("bad") == 1).alias("bad"))
    urls = keep(rows.groupBy("own").agg(F.count_if("bad").alias("bad"), F.count("*").alias("pages")), "labelled-urls")
    items = _items(urls, min_rows)
    uses = urls.select("own", "bad", "pages", F.explode("own").alias("token")).join(items.select("token", "item"), "token")
    baskets = keep(uses.groupBy("own", "bad", "pages").agg(F.collect_set("item").alias("items")), "url-baskets")

    bad = keep(rows.filter("bad").join(baskets.filter("bad > 0").select("own", "items"), "own").select("items"), "bad-baskets")
    support = (min_rows - 0.5) / max(bad.count(), min_rows)
    found = keep(FPGrowth(minSupport=support).fit(bad).freqItemsets.withColumn("items", F.array_sort("items")), "url-combinations")
    named = items.select("item", "pages", "tokens").distinct()
    parts = found.select("items", "freq", F.explode("items").alias("item")).join(named, "item").groupBy("items", "freq")
    indexed = keep(parts.agg(F.min_by("item", F.struct("pages", "item")).alias("rarest"), F.collect_list("tokens").alias("parts")), "indexed-combinations")

    fine = baskets.filter("pages > bad").select("items", (F.col("pages") - F.col("bad")).alias("fine"), F.explode("items").alias("rarest"))
    met = fine.withColumnRenamed("items", "own").join(indexed, "rarest").filter(F.size(F.array_except("items", "own")) == 0)
    judged = indexed.join(met.groupBy("items").agg(F.sum("fine").alias("fine")), "items", "left")
    rules = keep(judged.filter(F.col("freq") >= min_confidence * (F.col("freq") + F.coalesce("fine", F.lit(0)))), "url-rules")
    smaller = F.explode(F.transform("items", lambda x: F.array_remove("items", x))).alias("part")
    longer = rules.select("items", smaller).join(rules.select(F.col("items").alias("part")), "part", "left_semi").select("items")
    indexes = named.select(F.col("item").alias("rarest"), F.explode("tokens").alias("token"))
    return rules.join(longer, "items", "left_anti").join(indexes, "rarest").select("parts", F.col("token").alias("rarest"))


def matching_urls(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The distinct ``url`` values that have a token of every part of some mined
    rule, looked up by the rule's rarest part."""
    tokens = urls.filter("url is not null").select("url", url_tokens(F.col("url")).alias("own")).distinct()
    looked_up = tokens.select("url", "own", F.explode("own").alias("rarest")).join(rules, "rarest")
    return looked_up.filter(F.forall("parts", lambda part: F.arrays_overlap(part, F.col("own")))).select("url").distinct()


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: dict[str, str]) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every page.

    ``rules`` maps listed rules to ``allow`` or ``block``; the longest that fits
    decides.  Without one, ``rule`` is null and the mined combinations decide: a page
    that matches any is blocked, others are allowed.  So are pages whose URL is null or has no ``://``.
    """
    bad = matching_urls(pages.select("url"), mine_rules(labelled)).withColumn("mined", F.lit("block"))
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    judged = pages.select("page_id", "url", host.alias("host"), path.alias("path")).join(bad, "url", "left")
    judged = judged.withColumn("rule", listed_rule(F.col("host"), F.col("path"), rules))
    listed = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])[F.col("rule")] if rules else F.lit(None)
    return judged.select("page_id", "host", "path", "rule", F.coalesce(listed, "mined", F.lit("allow")).alias("verdict"))
