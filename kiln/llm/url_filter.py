"""Allow and block decisions on addresses, carried over redirects and canonical links.

A policy rule names a host and a path prefix; the longest that fits a page decides it. Pages without a rule
follow their aliases: addresses joined by canonical links, page refreshes or plain spelling variants form one
component, which is allowed if a rule allows any address in it, blocked if one only blocks, and allowed otherwise.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from html import unescape
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from kiln.llm.common import stored
from kiln.llm.components import components

Policy = Sequence[tuple[str, str, str]]

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
CANONICAL = r"""(?i)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>"""
REFRESH = r"""(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>"""
HREF = r"""(?i)\bhref\s*=\s*["']?([^"'\s>]+)"""
TARGET = r"""(?i)\burl\s*=\s*["']?([^"'\s>]+)"""
BASE = r"""(?i)<base\b[^>]*\bhref\s*=[^>]*>"""
# Query parameters that say where a visitor came from, not what the page shows.
TRACKING = r"(?i)\A(utm_[^=]*|ref|gclid|dclid|fbclid|msclkid|yclid|igshid|mc_cid|mc_eid|_ga)(=|\z)"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host with small letters and the path without query and fragment; both empty if there is no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)\A.*?://", "")).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"\A[^/?#]*", 0), CAPITALS, CAPITALS.lower())
    return host, F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, policy: Policy) -> Column:
    """(rule, verdict) of the longest rule whose host is this one or a parent of it and whose path begins this one."""
    found = F.lit(None).cast("struct<rule string, verdict string>")
    for verdict, rule_host, rule_path in sorted(policy, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        found = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def address(url: Column) -> Column:
    """One number for all usual spellings of an address: with or without www, m, .html, index page, closing slash or tracking."""
    host, path = host_and_path(url)
    path = F.regexp_replace(path, r"(/index)?(\.html?)?/*\z", "")
    query = F.split(F.regexp_extract(url, r"\A[^?#]*\?([^#]*)", 1), "&")
    shown = F.array_join(F.filter(query, lambda q: (q != "") & ~q.rlike(TRACKING)), "&")
    return F.when(host != "", F.xxhash64(F.regexp_replace(host, r"\A(www|m)\.", ""), path, shown))


def _link_targets(html: Column) -> Column:
    """Where a page says it really lives, as written: all its canonical links and refresh targets."""
    found = lambda tag, value: F.transform(F.regexp_extract_all(html, F.lit(tag), F.lit(0)), lambda t: F.regexp_extract(t, value, 1))
    return F.filter(F.concat(found(CANONICAL, HREF), found(REFRESH, TARGET)), lambda t: t != "")


def _resolved(url: str, base: str, targets: list[str]) -> list[str]:
    """The full addresses of the targets written on the page at ``url``, which may set another base for them."""
    found = []
    for target in targets:
        try:
            full = urljoin(urljoin(url, unescape(base)), unescape(target))
        except ValueError:  # not an address
            continue
        if site := re.match(r"[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*", full):
            path = full[site.end():]
            # joined once more, a full address loses its ``..`` steps too
            found.append(urljoin(full, path) if re.match("/(?!/)", path) else full)
    return found


@F.arrow_udf(ArrayType(StringType()))
def _full_targets(url: pa.Array, base: pa.Array, targets: pa.Array) -> pa.Array:
    return pa.array(map(_resolved, url.to_pylist(), base.to_pylist(), targets.to_pylist()), pa.list_(pa.string()))


def judge_pages(pages: DataFrame, policy: Policy) -> DataFrame:
    """page_id, host, path, rule and verdict of every row of ``pages`` (page_id, url, html).

    A null url or one without ``://`` has an empty host and path, no rule and no aliases, and is allowed.
    """
    host, path = host_and_path(F.col("url"))
    placed = pages.select("page_id", "url", "html", host.alias("host"), path.alias("path"))
    base = F.regexp_extract(F.regexp_extract("html", BASE, 0), HREF, 1)
    judged = stored(
        placed.withColumn("targets", _link_targets(F.col("html")))
        .withColumn("match", matching_rule(F.col("host"), F.col("path"), policy))
        .select(
            "page_id", "host", "path", "match", address(F.col("url")).alias("node"),
            F.when(F.size("targets") > 0, F.struct("url", base.alias("base"), "targets")).alias("links"),
        )
    )
    targets = stored(
        judged.where("links IS NOT NULL AND node IS NOT NULL")
        .select("node", F.explode(_full_targets("links.url", "links.base", "links.targets")).alias("target"))
    )
    to_host, to_path = host_and_path(F.col("target"))
    links = stored(targets.select("node", address(F.col("target")).alias("to"), matching_rule(to_host, to_path, policy)["verdict"].alias("to_verdict")))
    judged = judged.drop("links")
    roots = components(links.where("to IS NOT NULL").select(F.col("node").alias("a"), F.col("to").alias("b")))
    verdicts = (
        judged.select("node", F.col("match.verdict").alias("verdict"))
        .unionByName(links.select(F.col("to").alias("node"), F.col("to_verdict").alias("verdict")))
        .where("node IS NOT NULL AND verdict IS NOT NULL").groupBy("node").agg(F.min("verdict").alias("verdict"))
    )
    rooted = lambda df: df.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    # "allow" sorts before "block", so the smallest verdict gives allow the precedence
    groups = rooted(verdicts).groupBy("root").agg(F.min("verdict").alias("alias_verdict"))
    return rooted(judged).join(groups, "root", "left").select(
        "page_id", "host", "path", F.col("match.rule").alias("rule"),
        F.coalesce("match.verdict", "alias_verdict", F.lit("allow")).alias("verdict"),
    )
