"""Judge urls by a list of allowed and blocked places."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import unused_name

MAX_WORDS = 1 << 17  # the filter's 64-bit words: 1 MB at most, whatever the list's length


def _ascii_lower(column: str) -> str:
    return f"translate({column}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


#: One 64-bit word of the filter per listed place, three bits set in it.
WORD = "pmod(xxhash64({0}), {1})"
MASK = (
    "(shiftleft(1L, hash({0}) & 63) | shiftleft(1L, shiftright(hash({0}), 6) & 63)"
    " | shiftleft(1L, shiftright(hash({0}), 12) & 63))"
)


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", otherwise: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to ``pages``.

    ``rules`` has host, path (starting with ``/``) and verdict.  A rule fits its
    host and all subdomains where the url's path starts with the rule's; of the
    fitting rules the longest (host and path together) wins, then the greater
    text.  Urls that no rule fits get ``otherwise`` and a null rule.

    A url's possible places (each domain above its host with each path start as
    long as some rule's) are looked up in a blocked Bloom filter of the list,
    and only those it may hold go on to the exact join, which removes the false
    ones.  Host and path are empty for a null url or one without ``://``.
    Repeated rows are kept; columns of ``pages`` named like the four new ones
    are replaced.
    """
    spark = pages.sparkSession
    listed = rules.select(
        F.expr(f"{_ascii_lower('host')} || path").alias("place"), F.length("path").alias("n"), "verdict"
    ).where("place is not null").groupBy("place").agg(F.max("n").alias("n"), F.max("verdict").alias("verdict"))
    count, lengths = listed.agg(F.count("*"), F.collect_set("n")).first()
    words = min(MAX_WORDS, max(64, 1 << (count // 4).bit_length()))
    marks = listed.groupBy(F.expr(WORD.format("place", words)).alias("id")).agg(
        F.expr(f"bit_or({MASK.format('place')})").alias("bits")
    )
    bloom = (
        spark.range(words)
        .join(marks, "id", "left")
        .agg(F.sort_array(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0)).alias("bits")))).alias("w"))
        .select(F.col("w.bits"))
        .scalar()
    )
    starts = ", ".join(map(str, sorted(lengths))) or "0"
    places = F.expr(
        f"""flatten(transform(sequence(1, size(split(host, '[.]'))), i ->
              transform(filter(array({starts}), n -> n <= length(path)), n ->
                array_join(slice(split(host, '[.]'), i, size(split(host, '[.]'))), '.')
                || substring(path, 1, n))))"""
    )
    parsed = pages.drop("host", "path", "rule", "verdict").withColumns(
        {
            "host": F.expr(_ascii_lower(f"coalesce(regexp_extract(`{url}`, '://([^/?#]*)', 1), '')")),
            "path": F.expr(f"coalesce(regexp_extract(`{url}`, '://[^/?#]*([^?#]*)', 1), '')"),
        }
    )
    possible = (
        parsed.select("host", "path")
        .distinct()
        .select("host", "path", F.explode(places).alias("place"))
        .withColumn("mask", F.expr(MASK.format("place")))
        .where(F.get(bloom, F.expr(WORD.format("place", words)).cast("int")).bitwiseAND(F.col("mask")) == F.col("mask"))
    )
    found = (
        possible.join(listed, "place")
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length("place").alias("n"), F.col("place").alias("rule"), "verdict")).alias(best := unused_name(parsed, "best")))
    )
    return parsed.join(found, ["host", "path"], "left").select(
        *parsed.columns,
        F.col(best)["rule"].alias("rule"),
        F.coalesce(F.col(best)["verdict"], F.lit(otherwise)).alias("verdict"),
    )
