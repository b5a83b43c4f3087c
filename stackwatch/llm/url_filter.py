"""Judge URLs by a long list of pattern rules, of which each URL meets only a few."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rules on a host with its subdomains and the beginning of a path: (verdict, host, path).
SITE_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
#: Patterns of advertising, tracking and spam hosts, used where no site rule fits:
#: (verdict, regular expression on host and path, words that every match contains whole).
HOST_PATTERNS = (
    ("block", r"^([^/]*[.-])?ads?([.-][^/]*)?(/|$)", ("ads",)),
    ("block", r"^([^/]*[.-])?ad([.-][^/]*)?(/|$)", ("ad",)),
    ("block", r"^([^/]*[.-])?track([.-][^/]*)?(/|$)", ("track",)),
    ("block", r"^([^/]*[.-])?pills([.-][^/]*)?(/|$)", ("pills",)),
    ("block", r"^([^/]*[.-])?casino([.-][^/]*)?(/|$)", ("casino",)),
    ("block", r"^([^/]*[.-])?porn([.-][^/]*)?(/|$)", ("porn",)),
)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RULE_SCHEMA = "rule string, verdict string, pattern string, tokens array<string>, priority int"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty if there is none."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty if there is no host part."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def site_rules(spark: SparkSession, rules=SITE_RULES) -> DataFrame:
    """Rules that fit a host, its subdomains and paths with a given beginning; the longest wins.

    The last word of a path may go on in the URL, so it is no literal token.
    """
    rows = [
        (host + path, verdict, rf"(?s)^([^/]*\.)?{re.escape(host + path)}", re.findall(r"[0-9a-z]+(?=[^0-9a-z])", (host + path).lower()), len(host + path))
        for verdict, host, path in rules
    ]
    return spark.createDataFrame(rows, RULE_SCHEMA)


def host_patterns(spark: SparkSession, patterns=HOST_PATTERNS) -> DataFrame:
    """Patterns that apply where no site rule fits; they have no name in the result."""
    return spark.createDataFrame([(None, verdict, f"(?s){pattern}", list(tokens), 0) for verdict, pattern, tokens in patterns], RULE_SCHEMA)


def filter_list(lines: DataFrame, line: str = "value") -> DataFrame:
    """Rules from the lines of a filter list in the syntax that ad blockers use, as read by ``spark.read.text``.

    ``||host`` fits a host and its subdomains, ``|`` the start or end of the
    address, ``*`` any text and ``^`` a separator or the end; ``@@`` makes an
    exception, which wins over all that blocks. Letters fit in either case. An
    address is host and path here, so a scheme after ``|`` is left out.

    Comments and null or empty lines give no rule. Neither do lines that need more
    than the address: rules for parts of a page (``##``), rules with options
    (``$``), and plain regular expressions. A rule in which no word is sure to be
    whole, such as ``banner*``, has no tokens and has to be left out or
    made more precise before `judge_urls` takes the list.
    """
    text = F.trim(F.col(line))
    usable = (text != "") & ~text.rlike(r"^!|^\[|#[@?$]*#|\$|^(@@)?/.*/$")
    rules = lines.where(usable).select(text.alias("rule")).distinct()
    body = F.regexp_replace(F.regexp_replace("rule", "^@@", ""), r"^\|(https?:)?//", "|")
    host, start, end = body.startswith("||"), body.startswith("|"), body.endswith("|")
    inner = F.regexp_replace(body, r"^\|{1,2}|\|$", "")
    literal = F.regexp_replace(inner, r"[.+?$(){}|\[\]\\]", r"\\$0")
    pattern = F.replace(F.replace(literal, F.lit("^"), F.lit("([^0-9a-zA-Z_.%-]|$)")), F.lit("*"), F.lit(".*"))
    before = F.when(host, r"^([^/]*\.)?").when(start, "^").otherwise("")
    # A word is whole if neither a letter, a digit nor any text can stand next to it.
    bounded = F.lower(F.concat(F.when(start, " ").otherwise("*"), inner, F.when(end, " ").otherwise("*")))
    tokens = F.array_distinct(F.regexp_extract_all(bounded, F.lit("(?<![0-9a-z*])([0-9a-z]+)(?![0-9a-z*])"), F.lit(1)))
    exception = F.col("rule").startswith("@@")
    return rules.select(
        "rule", F.when(exception, "allow").otherwise("block").alias("verdict"), F.concat(F.lit("(?is)"), before, pattern, F.when(end, "$").otherwise("")).alias("pattern"),
        tokens.alias("tokens"), F.when(exception, 2).otherwise(1).alias("priority"),
    )


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every page.

    ``rules`` has a regular expression on host and path for each rule, the
    tokens that every match contains, and a priority. A rule is indexed by the
    one of its tokens that the fewest different URLs hold. Each URL looks up the
    rules of its own tokens, and only those are matched. The highest priority
    wins, and among equals "block", then the smaller rule name. A URL that no
    rule fits gets ``default`` and a null rule, and so does a null URL.

    Every different site and path is judged once, however many pages it has. A
    rule without tokens can't be indexed and is refused.
    """
    if rules.where(F.size("tokens") < 1).limit(1).count():
        raise ValueError("every rule needs a literal token")
    pages = pages.drop("host", "path", "rule", "verdict").withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    sites = pages.select(F.concat("host", "path").alias("site")).distinct()
    words = F.array_distinct(F.split(F.translate("site", UPPER, LOWER), "[^0-9a-z]+"))
    tokens = sites.select("site", F.explode(words).alias("token"))

    # Only tokens of rules are counted; the rules' side is the small one.
    rule_tokens = rules.withColumn("rule_id", F.xxhash64("pattern", "verdict")).withColumn("token", F.explode("tokens"))
    counts = tokens.join(rule_tokens.select("token").distinct(), "token", "left_semi").groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    rarest = (
        rule_tokens.join(counts, "token", "left")
        .groupBy("rule_id")
        .agg(F.min_by(F.struct("token", "rule", "verdict", "pattern", "priority"), F.struct(F.coalesce("n", F.lit(0)), "token")).alias("r"))
        .select("r.*")
    )
    order = F.struct(F.col("priority"), (F.col("verdict") == "block").alias("strict"))
    verdicts = (
        tokens.join(rarest, "token")
        .where("site rlike pattern")
        .groupBy("site")
        .agg(F.max(F.struct(order.alias("order"), F.struct("rule", "verdict").alias("won"))).alias("best"))
        .select(F.col("site").alias("_site"), "best.won.*")
    )
    return (
        pages.join(verdicts, F.concat("host", "path") == F.col("_site"), "left")
        .drop("_site")
        .withColumn("verdict", F.coalesce("verdict", F.lit(default)))
    )
