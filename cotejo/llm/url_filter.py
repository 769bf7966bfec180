"""Allow or block pages by URL, using built-in Spark functions and any number of rules.

Each URL is expanded into the few ``host-suffix + path-prefix`` expressions that could match a rule.
These are joined to the rules on a 32-bit prefix of their SHA-256 hash. Comparing full digests
filters out collisions, and the longest matching rule determines the verdict.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    inline,
    length,
    lit,
    max_by,
    octet_length,
    regexp_count,
    regexp_extract,
    sha2,
    shiftright,
    struct,
    substring,
    translate,
    unhex,
    when,
)

from cotejo.operators.joins import expanded_join

_HOST_PATTERN = r"://([^/?#]*)"
_PATH_PATTERN = r"://[^/?#]*([^?#]*)"


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame of a few ``(verdict, host, path)`` rules. Read long lists from storage."""
    rows = array(*(struct(*map(lit, rule)) for rule in rules))
    typed_rows = rows.cast("array<struct<verdict string, host string, path string>>")
    return spark.range(0, 1, 1, 1).select(inline(typed_rows))


def _with_digest(
    df: DataFrame, host_col: str, path_col: str, digest_col: str, prefix_bits: int
) -> DataFrame:
    """Add the digest of the unambiguous key ``host#path``, and its leading bits as ``prefix``."""
    hashed = df.withColumn(digest_col, sha2(concat_ws("#", host_col, path_col), 256))
    leading_bits = conv(substring(digest_col, 1, 8), 16, 10).cast("bigint")
    return hashed.withColumns(
        {
            "prefix": shiftright(leading_bits, 32 - prefix_bits),
            digest_col: unhex(digest_col),
        }
    )


def _expand_lookup_expressions(
    parsed_urls: DataFrame, rule_shapes: Sequence[tuple[int, int]]
) -> DataFrame:
    """Emit each URL's host suffix and path prefix for each rule shape (label count, path length)."""
    structs_sql = ", ".join(
        f"struct({n_labels}, {path_length})" for n_labels, path_length in rule_shapes
    )
    shapes_sql = (
        f"inline(cast(array({structs_sql}) AS array<struct<labels int, length int>>))"
    )
    return (
        parsed_urls.selectExpr("host", "path", shapes_sql)
        .where("labels <= regexp_count(host, '[.]') + 1 AND length <= length(path)")
        .selectExpr(
            "host",
            "path",
            "substring_index(host, '.', -labels) AS suffix",
            "left(path, length) AS head",
        )
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    *,
    prefix_bits: int = 32,
    broadcast_bytes: int = 32 << 20,
) -> DataFrame:
    """Return ``(page_id, host, path, rule, verdict)`` for every ``(page_id, url)`` row.

    The host runs from the first ``://`` to a ``/``, ``?`` or ``#`` and has A-Z lower-cased; the
    path runs from there to a ``?`` or ``#``. A ``(verdict, host, path)`` rule matches URLs on its
    host or any subdomain whose path starts with the rule's path. The longest matching ``rule``
    (host plus path) sets the verdict, falling back to ``default``. Rules are broadcast if their
    estimated size is at most ``broadcast_bytes``; otherwise a shuffle join splits skewed hosts.

    A null URL, or one without ``://``, has an empty host and path and matches no rule. Ties in rule
    length go to a block rule, then to the longer host. Rules with no host or an unknown verdict are
    ignored, and a null rule path matches every path. Rules are deduplicated, null ids and duplicate
    pages are preserved, other columns are ignored, and empty input produces empty output.
    """
    valid_rules = (
        rules.where("verdict IN ('allow', 'block') AND host <> ''")
        .select(
            "verdict",
            _lower_ascii(col("host")).alias("rule_host"),
            coalesce("path", lit("")).alias("rule_path"),
        )
        .distinct()
        .withColumn("rule", concat("rule_host", "rule_path"))
    )
    # One row per (label count, path length), so the longest rule bounds the collected size.
    rule_shapes = (
        valid_rules.groupBy(
            regexp_count("rule_host", lit("[.]")) + 1, length("rule_path")
        )
        .agg(F.sum(2 * octet_length("rule") + 128))
        .collect()
    )
    hashed_rules = _with_digest(
        valid_rules, "rule_host", "rule_path", "rule_digest", prefix_bits
    )

    url = coalesce("url", lit(""))
    parsed_urls = pages.select(
        "page_id",
        _lower_ascii(regexp_extract(url, _HOST_PATTERN, 1)).alias("host"),
        regexp_extract(url, _PATH_PATTERN, 1).alias("path"),
    )
    expressions = _expand_lookup_expressions(
        parsed_urls, [shape[:2] for shape in rule_shapes]
    )
    lookups = _with_digest(expressions, "suffix", "head", "digest", prefix_bits)
    if sum(shape[2] for shape in rule_shapes) <= broadcast_bytes:
        candidates = lookups.join(broadcast(hashed_rules), "prefix")
    else:
        candidates = expanded_join(lookups, hashed_rules, ["prefix"])

    # Compare digests inside the aggregate so the optimiser cannot turn them into a join key.
    precedence = when(
        col("digest") == col("rule_digest"),
        struct(length("rule"), col("verdict") == "block", length("rule_host")),
    )
    best_matches = candidates.groupBy("host", "path").agg(
        max_by(struct("rule", "verdict"), precedence).alias("winner")
    )
    return expanded_join(parsed_urls, best_matches, ["host", "path"], "left").select(
        "page_id",
        "host",
        "path",
        "winner.rule",
        coalesce("winner.verdict", lit(default)).alias("verdict"),
    )
