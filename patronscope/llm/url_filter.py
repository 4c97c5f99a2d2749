"""Match URLs against allowlists and blocklists by hashed expression, using only built-in functions.

A URL expands into expressions: each suffix of its host followed by each prefix of its path, such
as ``example.com/en/``. These are equi-joined to the rules on four bytes of their SHA-256 digests,
so the work per URL doesn't grow with the list. Each match is then verified against the full digest.
"""

import string
from itertools import product

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from patronscope.llm.frames import nest_columns, store, text_or_empty, unnest_columns
from patronscope.operators.joins import MAX_BROADCAST_ROWS, skew_join

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "verdict string, host string, path string"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_PREFIX_HEX_DIGITS = 8
_PAGE_KEY = ["page", "host", "path"]

# Each host suffix and path prefix combination needs its own join, so this limits the plan depth.
_MAX_INLINE_LOOKUPS = 30


def url_host(column: str) -> Column:
    """Extract the ASCII-lower-cased host, from the first ``://`` to ``/``, ``?`` or ``#``, or ''."""
    return _ascii_lower(
        F.regexp_extract(text_or_empty(column), _HOST_AND_PATH_PATTERN, 1)
    )


def url_path(column: str) -> Column:
    """Extract the path, from the end of the host to ``?`` or ``#``, or '' if there is none."""
    return F.regexp_extract(text_or_empty(column), _HOST_AND_PATH_PATTERN, 2)


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    default: str = ALLOW,
    max_broadcast_rules: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` (or null) and the ``verdict`` to every row.

    ``rules`` has the columns of ``RULE_SCHEMA``. A rule matches its host and all subdomains if the
    URL's path starts with the rule's. Precedence goes to the longest rule, then the longer host,
    then ``block``. A rule with a null path matches every path; one without a host or a known verdict
    is ignored.

    A URL that matches no rule, is null or has no ``://`` gets ``default``. The id is only used to
    distribute identical URLs across tasks, so it may be null or duplicated.

    Pages are not shuffled if the rules are broadcast and need few lookups per URL. A list longer
    than ``max_broadcast_rules`` is shuffled, with common expressions such as ``com/`` salted.
    """
    rules = store(_hash_rules(rules))
    rule_stats = rules.agg(
        F.count("*").alias("n_rules"),
        F.zeroifnull(F.max("n_labels")).alias("n_labels"),
        F.zeroifnull(F.max("n_folders")).alias("n_folders"),
        F.collect_set("path_length").alias("path_lengths"),
    ).first()
    parsed_pages = nest_columns(
        pages,
        page=F.xxhash64(id_column),
        host=url_host(url_column),
        path=url_path(url_column),
    )
    can_broadcast = rule_stats.n_rules <= max_broadcast_rules
    n_lookups = rule_stats.n_labels * (
        rule_stats.n_folders + len(rule_stats.path_lengths)
    )
    if can_broadcast and n_lookups <= _MAX_INLINE_LOOKUPS:
        joined = _match_inline(parsed_pages, rules, rule_stats)
    else:
        joined = _match_exploded(parsed_pages, rules, rule_stats, can_broadcast)
    return unnest_columns(
        joined,
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("winner.rule"),
        verdict=F.coalesce("winner.verdict", F.lit(default)),
    )


def _match_inline(
    parsed_pages: DataFrame, rules: DataFrame, rule_stats: Row
) -> DataFrame:
    """Add the best matching rule as ``winner``, using one broadcast join per URL expression."""
    candidate = F.struct("rule_digest", "precedence")
    rules_by_prefix = F.broadcast(
        rules.groupBy("prefix").agg(F.collect_set(candidate).alias("rules"))
    )
    digest_matches = F.filter(
        "rules", lambda rule: rule["rule_digest"] == F.col("digest")
    )
    best_match = F.greatest("winner", F.array_max(digest_matches["precedence"]))

    suffixes = [_host_suffix(F.lit(n + 1)) for n in range(rule_stats.n_labels)]
    prefixes = [_directory_prefix(F.lit(n + 1)) for n in range(rule_stats.n_folders)]
    prefixes += [_path_prefix(F.lit(n)) for n in rule_stats.path_lengths]
    joined = parsed_pages.withColumn(
        "winner", F.lit(None).cast(rules.schema["precedence"].dataType)
    )
    for suffix, prefix in product(suffixes, prefixes):
        joined = (
            _with_hashes(joined, suffix, prefix)
            .join(rules_by_prefix, "prefix", "left")
            .select(*parsed_pages.columns, best_match.alias("winner"))
        )
    return joined


def _match_exploded(
    parsed_pages: DataFrame, rules: DataFrame, rule_stats: Row, can_broadcast: bool
) -> DataFrame:
    """Explode URLs into expressions, match them to rules and join the best back as ``winner``."""
    expressions = _hash_url_expressions(parsed_pages, rule_stats)
    if can_broadcast:
        candidates = expressions.join(F.broadcast(rules), "prefix")
    else:
        prefix_counts = store(
            expressions.groupBy("prefix").agg(F.count("*").alias("n_rows"))
        )
        candidates = skew_join(expressions, rules, prefix_counts, spread_by="page")
    best_matches = (
        candidates.filter(F.col("digest") == F.col("rule_digest"))
        .groupBy(*_PAGE_KEY)
        .agg(F.max("precedence").alias("winner"))
    )
    return parsed_pages.join(best_matches, _PAGE_KEY, "left")


def _hash_rules(rules: DataFrame) -> DataFrame:
    """Return each valid rule's hashes, precedence, host label count and path depth or length."""
    host = _ascii_lower(F.col("host"))
    path = text_or_empty("path")
    rule = F.concat(host, path)
    is_directory = path.endswith("/")
    is_well_formed = host.rlike(r"\A[^/]+\z") & path.rlike(r"\A(/|\z)")
    is_valid = is_well_formed & F.col("verdict").isin(ALLOW, BLOCK)
    return _with_hashes(
        rules.select("verdict", "host", "path").filter(is_valid), host, path
    ).select(
        "prefix",
        F.col("digest").alias("rule_digest"),
        F.struct(
            F.length(rule).alias("length"),
            F.length(host).alias("host_length"),
            (F.col("verdict") == BLOCK).alias("blocks"),
            rule.alias("rule"),
            "verdict",
        ).alias("precedence"),
        (_count_occurrences(host, ".") + 1).alias("n_labels"),
        F.when(is_directory, _count_occurrences(path, "/")).alias("n_folders"),
        F.when(~is_directory, F.length(path)).alias("path_length"),
    )


def _hash_url_expressions(parsed_pages: DataFrame, rule_stats: Row) -> DataFrame:
    """Explode each URL into hashed expressions, bounded by the rules regardless of URL length.

    Path prefixes end after each slash, and at the path lengths of rules without a trailing slash.
    """
    n_labels = F.least(
        _count_occurrences(F.col("host"), ".") + 1, F.lit(rule_stats.n_labels)
    )
    path_depth = F.least(
        _count_occurrences(F.col("path"), "/"), F.lit(rule_stats.n_folders)
    )
    directory_prefixes = F.transform(_sequence_or_empty(path_depth), _directory_prefix)
    fixed_length_prefixes = F.transform(
        F.lit(rule_stats.path_lengths).cast("array<int>"), _path_prefix
    )
    expressions = (
        parsed_pages.select(*_PAGE_KEY)
        .withColumn(
            "host_suffix",
            F.explode(F.transform(_sequence_or_empty(n_labels), _host_suffix)),
        )
        .withColumn(
            "path_prefix",
            F.explode(F.array_union(directory_prefixes, fixed_length_prefixes)),
        )
    )
    return _with_hashes(expressions, F.col("host_suffix"), F.col("path_prefix"))


def _host_suffix(n_labels: Column) -> Column:
    return F.call_function("substring_index", F.col("host"), F.lit("."), -n_labels)


def _directory_prefix(n_slashes: Column) -> Column:
    """Return the path up to and including the nth slash, or null if it has fewer slashes."""
    before_slash = F.call_function(
        "substring_index", F.col("path"), F.lit("/"), n_slashes
    )
    return F.when(before_slash != F.col("path"), F.concat(before_slash, F.lit("/")))


def _path_prefix(length: Column) -> Column:
    return F.left(F.col("path"), length)


def _with_hashes(df: DataFrame, host_suffix: Column, path_prefix: Column) -> DataFrame:
    """Add the expression's SHA-256 ``digest`` and ``prefix``, its leading bytes as an integer."""
    prefix = F.conv(F.substring("digest", 1, _PREFIX_HEX_DIGITS), 16, 10).cast("long")
    digest = F.sha2(F.concat(host_suffix, path_prefix), 256)
    return df.withColumn("digest", digest).withColumn("prefix", prefix)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _count_occurrences(text: Column, character: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(character)))


def _sequence_or_empty(n: Column) -> Column:
    """Return the array 1 to n, or an empty array for 0, where ``sequence`` would count down."""
    return F.array_remove(F.sequence(F.lit(0), n), 0)
